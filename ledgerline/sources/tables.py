"""Batch readers for the input tables.

Each reader selects the columns it documents, so Parquet scans read no more
than the operators need; Catalyst prunes further and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENT_COLUMNS = ["id", "amt", "t_date", "bu_id", "pi_id", "batch_id", "received_at"]
FILE_COLUMNS = ["file_name", "line_no", "line", "landed_at"]
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "key", "value"]
SEED_COLUMNS = ["bu_id", "pi_id"]
REQUEST_COLUMNS = ["request_id", "kind", "bu_id", "pi_id", "requested_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appended history log: one row per delivered version of a transaction."""
    return read_table(spark, data_dir, "payments").select(*PAYMENT_COLUMNS)


def read_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the landed files, one row per (file_name, line_no)."""
    return read_table(spark, data_dir, "payment_files").select(*FILE_COLUMNS)


def read_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records consumed from the message bus, possibly read more than once."""
    return read_table(spark, data_dir, "payment_messages").select(*MESSAGE_COLUMNS)


def read_lookback_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precomputed lookback seed as stored, repeats and nulls included."""
    return read_table(spark, data_dir, "lookback_pairs").select(*SEED_COLUMNS)


def read_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending interactive requests: 'lookup' (bu_id, pi_id) or 'series' (bu_id)."""
    return read_table(spark, data_dir, "access_requests").select(*REQUEST_COLUMNS)


def read_seed_file(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """A lookback seed delivered as headerless delimited text: ``bu_id<sep>pi_id`` per line."""
    return (
        spark.read.schema("bu_id string, pi_id string")
        .option("sep", sep)
        .option("header", False)
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
