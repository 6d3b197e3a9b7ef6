"""The named queries over small tables, against plain Python versions of the same results."""

import base64
import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest

from vela.llm import queries

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{ROOT}/documents.parquet").to_pylist()}


def rows_of(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_byte_tokens(spark, documents):
    rows = rows_of(queries.byte_tokens(spark, ROOT))
    assert {i: r.decoded_sha256 for i, r in rows.items()} == {i: sha(t) for i, t in documents.items()}
    empty = [r for i, r in rows.items() if not documents[i]]
    assert all((r.n_tokens, r.ids_sha256) == (0, sha("")) for r in empty)


def test_page_archives(spark):
    pages = pq.read_table(f"{ROOT}/pages.parquet").to_pylist()
    first = {}
    for p in sorted(pages, key=lambda p: p["page_id"]):
        first.setdefault(p["html"] or "", p["page_id"])
    rows = rows_of(queries.page_archives(spark, ROOT), "page_id")
    for p in pages:
        r, raw = rows[p["page_id"]], (p["html"] or "").encode()
        repeats = first[p["html"] or ""] != p["page_id"]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected = (len(raw), digest, "revisit" if repeats else "response", first[p["html"] or ""] if repeats else None)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == expected


def test_license_scan(spark, documents):
    for i, r in rows_of(queries.license_scan(spark, ROOT)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), documents[i]))
        phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(labels))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_packed_sequences(spark, documents):
    rows = queries.packed_sequences(spark, ROOT).collect()
    total = {r.doc_id: r.doc_tokens for r in rows}
    assert total.keys() == documents.keys() and sum(total.values()) == sum(r.length for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(b"\x01\x00\x00\x00") for r in rows if r.doc_tokens == 1)


def test_personal_data(spark, documents):
    from tests.llm.test_pii import expected_spans

    for i, r in rows_of(queries.personal_data(spark, ROOT)).items():
        spans = expected_spans(documents[i])
        places = [":".join(map(str, s)) for s in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == sha(",".join(places)) and set(places) <= set(r.spans.split(",")) | {""}


def test_weighted_samples(spark, documents):
    order = sorted(documents, reverse=True)
    rows = rows_of(queries.weighted_samples(spark, ROOT))
    assert rows.keys() == documents.keys()
    by_text = {}
    for i, following in zip(order, [*order[1:], order[0]]):
        r, text = rows[i], documents[i]
        third = len(text) // 3
        edited = text[: len(text) - third] + documents[following][:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert by_text.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1 if edited == text else 0 <= r.near_edited <= 1)
    assert sum(r.near_edited for r in rows.values()) > 0.4 * len(rows) > sum(r.near_next for r in rows.values())


def test_weighted_samples_of_repeated_and_missing_ids(spark, tmp_path):
    rows = [(7, "a b c d e f"), (5, "same words here"), (5, "same words here"), (None, "no id at all"), (None, None), (2, "g h i j k l")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.weighted_samples(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in found) == sorted((str(i), len(t or "")) for i, t in rows)
    twins = [r for r in found if r.doc_id == 5]
    assert twins[0].fingerprint == twins[1].fingerprint and {r.near_next for r in twins} == {0.0, 1.0}


def test_learned_queries(spark, documents):
    langs = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{ROOT}/documents.parquet").to_pylist()}
    rows = rows_of(queries.languages(spark, ROOT))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    test = [r.lang_pred == langs[i] for i, r in rows.items() if r.held_out and langs[i] and documents[i].strip()]
    assert sum(test) >= 0.9 * len(test)
    rows = rows_of(queries.toxic_texts(spark, ROOT))
    assert rows.keys() == documents.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for i, r in rows.items())
