"""The corpus pipeline, stage by stage, on rows that the test builds."""

import os

import corpus_pipeline as pipeline
from tests.llm.test_operators import DOCS, invented, texts


def test_stages_on_odd_rows(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2], (None, "no id here", "s1", "x", 3)], DOCS)
    once = pipeline.drop_copies(spark, docs, "")
    kept = [r.text or "" for r in once.collect()]
    assert once.columns == docs.columns
    assert sorted(kept) == sorted({t or "" for t in [*texts, "no id here"]})
    near = pipeline.drop_near_copies(spark, once, "")
    assert near.columns == docs.columns and once.count() - near.count() == 1
    assert pipeline.mix_sources(spark, near, "").columns == docs.columns


def test_columns_with_the_names_of_temporary_ones(spark):
    clash = ["_id", "_sha", "_kept", "kept", "_source", "_position", "__id", "class_id", "size"]
    docs = spark.createDataFrame([(i, invented(i // 2), "a", *["x"] * len(clash)) for i in range(6)],
                                 ", ".join(["doc_id long", "text string", "source string", *(f"{c} string" for c in clash)]))
    for stage, rows in ((pipeline.drop_copies, 3), (pipeline.drop_near_copies, 3), (pipeline.mix_sources, 6)):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == rows


def test_without_labels_no_document_is_toxic(spark, texts, tmp_path):
    docs = spark.createDataFrame([(i, t, "a", "x", None) for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None), (2, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(texts)


def test_mixing_keeps_rows_without_an_id(spark):
    rows = [(i or None, invented(i), "a", "x", None) for i in range(5)]
    mixed = pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.text for r in mixed.collect()) == sorted(r[1] for r in rows)


def test_run_over_a_whole_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = pipeline.run(spark, base).collect()
    known = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert out and all(r.text == known[r.doc_id] for r in out)
