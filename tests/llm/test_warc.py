import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from vela.llm import warc


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    rows = [(1, "http://a/é", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c\r\nX: y", None), (4, "d", ""), (5, "e", "é" * 50_000), (0, "f", "zero"), (None, "g", "<p>one</p>"), (7, "h", "zero")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, payload string").repartition(3)
    warc.write_archives(warc.page_records(pages), path)
    return path, rows


def test_round_trip(spark, archive):
    path, rows = archive
    first = {}
    for i, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", i)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for i, url, html in rows:
        r, raw = got[f"urn:page:{'' if i is None else i}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        repeated = first[html or ""] != i
        assert r.record_type == ("revisit" if repeated else "response")
        assert r.refers_to == (f"urn:page:{first[html or '']}" if repeated else None)
        assert r.payload is None if repeated else bytes(r.payload) == raw
        assert url is None or r.target_uri == url.replace("\r\n", "%0D%0A")


def test_header_predicates_reach_the_reader(spark, archive):
    df = warc.read_archives(spark, archive[0]).where((F.col("record_type") == "revisit") & F.col("record_id").isin("urn:page:2", "urn:page:1"))
    assert [r.record_id for r in df.collect()] == ["urn:page:2"]
    reader = warc.WarcReader({"path": archive[0]})
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) == []
    assert len([r for p in reader.partitions() for b in reader.read(p) for r in b.to_pylist()]) == 4


def test_damaged_payload_is_reported():
    row = dict(record_id="a", record_type="response", target_uri="u", refers_to=None, payload_digest=warc.digest_of(b"x"), payload_bytes=1, payload=b"y")
    data = io.BytesIO(gzip.compress(warc.record_bytes(row, "2000-01-01T00:00:00Z")))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(gzip.open(data)))


def test_no_pages_and_small_payloads(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id int, url string, html string")
    assert {r.record_type for r in warc.page_records(pages, revisit_bytes=3).collect()} == {"response"}
    warc.write_archives(warc.page_records(pages.where("false")), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
