import os

import pytest

import corpus_pipeline

PROSE = " ".join(f"w{i} near x{i * 7} found y{i * 13} herons." for i in range(20))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect(spark, tmp_path):
    """The address is made up for the test."""
    texts = [PROSE, PROSE + " Again.", "menu | page | " * 60, PROSE.replace("w", "v").replace("x", "u").replace("y", "t") + "\nmail jo@b.example.com."]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality"]) == {0, 1, 3} and set(kept["near_duplicates"]) == {0, 3}
    assert kept["private_data"][3].endswith("mail [email].")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= {0, 3} and pieces


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_odd_columns_and_rows_pass_every_stage(spark, tmp_path):
    """Extra columns with names that stages use themselves keep their values; null texts and an empty table do no harm."""
    schema = "doc_id long, text string, source string, quality string, size string, doc string, row int, taken int"
    rows = [(1, PROSE, "a", "fine", "XL", "d", 7, 8), (1, PROSE, "a", "fine", "XL", "d", 7, 8), (2, None, None, None, None, None, None, None), (None, "", "a", "", "", "", 0, 0)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", "quality", "size", "doc", "row", "taken"]
        assert [tuple(r)[3:] for r in docs.distinct().collect()] == [rows[0][3:]]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
