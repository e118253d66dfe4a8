"""Turn crawled documents into tokens for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on the whole of what the
one before it kept; ``data_dir`` holds the side tables (labels, benchmark).  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_model
from ledgerline.llm.common import stored
from ledgerline.llm.queries import fault_labels, tokenizer_file
from ledgerline.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Near duplicates share most of their runs of so many words.
SHINGLE = 5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not in ``dropped``, which has ``doc_id`` and ``text_hash``."""
    dropped = dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_hash"))
    return docs.join(dropped, same, "left_anti")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality or toxic."""
    judged = quality_model.judge(docs, fault_labels(spark, data_dir))
    return _without(docs, judged.where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; drop documents of which nothing is left.

    Documents that had no words to begin with go too.
    """
    cut = line_dedup.cut_repeated_lines(docs).where(F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of almost equal ones, and one row of it."""
    groups = stored(near_duplicates.near_duplicates(docs, SHINGLE), "near-duplicate-groups")
    kept = _without(docs, groups.where("not kept"))
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of an evaluation benchmark, exact or reworded."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id", "text_hash").distinct())


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, n_bytes, ids)``: token ids, how many, and the bytes of text they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS))
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.octet_length("bytes").cast("long").alias("n_bytes"), "ids")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
