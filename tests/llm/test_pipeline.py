import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, folder, rows):
    """Documents as a stage gets them: read from Parquet. Their texts are made up."""
    docs = [(i, text, None, "made", len(text or "")) for i, text in rows]
    spark.createDataFrame(docs, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_documents_without_any_language_stay(spark, tmp_path):
    docs = stored(spark, tmp_path, [(1, "some words"), (2, "río"), (3, "12 34"), (4, None), (5, "")])
    found = corpus_pipeline.identify_languages(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(1, None), (2, None)]


def test_repeated_rows_and_missing_ids_stay_once(spark, tmp_path):
    prose = " ".join(f"word{i}" for i in range(50))
    other = " ".join(f"thing{i}" for i in range(50))
    rows = [(1, prose), (1, prose), (2, prose), (None, prose), (None, other), (None, other), (None, "alone here"), (3, "a b"), (3, "c d")]
    docs = stored(spark, tmp_path, rows)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == sorted([(1, prose), (0, other), (0, "alone here"), (3, "a b"), (3, "c d")])
