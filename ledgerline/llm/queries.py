"""The text operators applied to the stored tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe,
    collocations,
    decontamination,
    licenses,
    line_dedup,
    near_duplicates,
    passage_dedup,
    quality_model,
    text_rules,
    token_files,
    url_rules,
    vector_search,
)
from ledgerline.llm.known_licenses import DIGESTS, KNOWN
from ledgerline.plans.workspace import new_workspace
from ledgerline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids to byte-plane files and digest what they hold.

    Returns where each document starts in the sequence of ids, how many ids it
    has with its end mark, and their checksum.
    """
    with open(tokenizer_path or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs, folder = read_table(spark, data_dir, "documents"), new_workspace(spark, "tokens")
    token_files.write_tokens(docs, folder, definition, end_id=2)
    return token_files.read_tokens(spark, folder, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def text_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the text rules."""
    return text_rules.judge_texts(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document keeps once passages of earlier documents are cut, as a digest."""
    cut = passage_dedup.cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of almost equal documents that each document belongs to, and whether it is kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def cut_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.cut_repeated_lines(docs, count="n_cut_lines")


def known_license_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences and licence notices that each document is or has."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"), KNOWN, DIGESTS)


#: Sections of sites that are taken or left whatever their pages are like.
URL_POLICY = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the policy list or by rules mined from labelled pages.

    A page is labelled through the document of the same number; low quality and
    toxic ones count as bad.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), labels, URL_POLICY)


def fault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents, with a boolean for each fault."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of low quality or toxic, and whether it is kept."""
    judged = quality_model.judge(read_table(spark, data_dir, "documents"), fault_labels(spark, data_dir))
    return judged.drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of the benchmark, exact or reworded, and which items they hold."""
    leaks = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_hash")


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows nearest to every twentieth row of the embeddings."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
