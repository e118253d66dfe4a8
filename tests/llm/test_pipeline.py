"""The corpus pipeline on the small stored tables, stage by stage."""

import corpus_pipeline

from ledgerline.llm.common import stored


def test_every_stage_keeps_the_columns_and_only_drops(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, sf_small), "stage")
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert docs.columns == ["doc_id", "n_tokens", "n_bytes", "ids"]


def test_odd_rows_and_no_rows_pass_every_stage(spark, sf_small):
    schema = spark.read.parquet(f"{sf_small}/documents.parquet").schema
    rows = [(None, None, None, None, None), (1, "", None, "s", 0), (2, "a b c", None, "s", 0), (2, "a b c", None, "s", 0), (None, "d e f", None, "s", 0)]
    for docs, left in ((spark.createDataFrame(rows, schema), 2), (spark.createDataFrame([], schema), 0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, sf_small), "stage")
        assert docs.count() == left


def test_texts_that_share_pairs_but_few_longer_runs_are_kept(spark, sf_small):
    words = [f"w{i}" for i in range(100)]
    changed = ["x" if i % 25 == 12 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join([*words, "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf_small)
    assert {r.doc_id for r in kept.collect()} == {1, 2}
