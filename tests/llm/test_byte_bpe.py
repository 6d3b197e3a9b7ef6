import random

from pyspark.sql import functions as F

from vela.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tiktoken_encoding(ranks):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})


def test_ids_are_those_of_the_rank_file_and_decode_to_the_text(docs, texts, no_docs, tokenizers):
    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    expected = tiktoken_encoding(ranks)
    out = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids")).withColumn("raw", byte_bpe.decode(F.col("ids"), ranks))
    rows = out.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == expected.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.raw).decode() == (texts[r.doc_id] or "")
    assert no_docs.select(byte_bpe.encode(F.col("text"), ranks)).collect() == []


def test_random_strings_and_special_token_text(tokenizers):
    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    expected, rng = tiktoken_encoding(ranks), random.Random(1)
    letters = "aaab  \n\r\t.,'!09éßñ日😀́  \x00ſtll"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)] + ["<|endoftext|> a", " " * 97 + "x"]
    for text, ids in zip(made, byte_bpe.encode_texts(made, ranks)):
        assert ids.tolist() == expected.encode_ordinary(text), repr(text)


def test_offsets_cover_split_characters(spark, tokenizers):
    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    df = spark.createDataFrame([("a 😀日b",), ("",), (None,)], "text string")
    df = df.withColumn("ids", byte_bpe.encode(F.col("text"), ranks)).withColumn("o", byte_bpe.offsets(F.col("text"), F.col("ids"), ranks))
    rows = df.collect()
    spans = list(zip(rows[0].o.starts, rows[0].o.ends))
    assert spans[0] == (0, 1) and spans[-1] == (4, 5)
    assert sum(a <= 2 < b for a, b in spans) > 1  # several tokens hold parts of the emoji
    part = byte_bpe.decode_ids(__import__("numpy").array(rows[0].ids[:2]), ranks)
    assert "a 😀日b".encode().startswith(part)
    assert rows[1].o.starts == rows[2].o.starts == []
