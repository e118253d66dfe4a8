"""Decoding and quarantine of the two raw feeds.

Files arrive as lines in a landing folder; messages as records of a bus with
(topic, partition, offset) positions.  Both carry the same pipe-delimited
five-field line.  A record read twice from the bus is an identical copy, so
records are made distinct on the whole row; hash aggregation removes copies
on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_date
from ledgerline.functions.lines import decode_text, message_problem, message_text

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
FILE_KEY = ["file_name", "line_no"]
FIELDS = ["id", "amt", "t_date", "bu_id", "pi_id"]

REJECT_COLUMNS = [
    "source", "file_name", "line_no", "topic", "kafka_partition", "kafka_offset", "raw", "reason",
]


RECORD_COLUMNS = ["source", "file_name", "line_no", "topic", "kafka_partition", "kafka_offset", "arrival",
                  "text", "problem", "raw"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per bus position; the record key is not used downstream."""
    return messages.select(*MESSAGE_KEY, "kafka_ts", "value").distinct()


def file_records(files: DataFrame) -> DataFrame:
    """Landed lines in the common feed-record shape."""
    return files.select(
        F.lit("file").alias("source"),
        "file_name",
        "line_no",
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.col("landed_at").alias("arrival"),
        F.col("line").alias("text"),
        F.lit(None).cast("string").alias("problem"),
        F.col("line").alias("raw"),
    )


def message_records(messages: DataFrame) -> DataFrame:
    """Bus records in the common feed-record shape; the value is read as UTF-8 text."""
    return messages.select(
        F.lit("message").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        *MESSAGE_KEY,
        F.col("kafka_ts").alias("arrival"),
        message_text(F.col("value")).alias("text"),
        message_problem(F.col("value")).alias("problem"),
        F.col("value").cast("string").alias("raw"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Feed records with the decoded fields, ``valid`` and ``reason``."""
    base = records.select("source", "file_name", "line_no", *MESSAGE_KEY, "arrival", "text", "problem", "raw")
    out = decode_text(base, "text", "problem")
    return out.select("source", "file_name", "line_no", *MESSAGE_KEY, "arrival", *FIELDS, "valid", "reason", "raw")


def decode_message_records(messages: DataFrame) -> DataFrame:
    """Bus records (already distinct, or one micro-batch) decoded."""
    return decode_records(message_records(messages))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed fields and validity per distinct bus record."""
    dec = decode_message_records(distinct_messages(messages))
    return dec.select(*MESSAGE_KEY, *FIELDS, "valid")


def decode_file_lines(files: DataFrame) -> DataFrame:
    """Landed lines decoded."""
    return decode_records(file_records(files))


def rejects(decoded: DataFrame) -> DataFrame:
    """Invalid decoded records with their locators, raw text and reason."""
    return decoded.where(~F.col("valid")).select(*REJECT_COLUMNS)


def reject_bad_lines(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Every feed record that does not decode into a complete transaction."""
    return rejects(decode_file_lines(files)).unionByName(
        rejects(decode_message_records(distinct_messages(messages)))
    )


def valid_updates(decoded: DataFrame) -> DataFrame:
    """Valid decoded feed rows as (id, fields, arrival)."""
    return decoded.where(F.col("valid")).select(*FIELDS, "arrival")


def feed_updates(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid rows of both feeds, each with the time it reached the platform."""
    return valid_updates(decode_file_lines(files)).unionByName(
        valid_updates(decode_message_records(distinct_messages(messages)))
    )


def rejects_summary(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Per source: distinct records, valid ones, invalid ones and distinct valid ids."""
    f = decode_file_lines(files)
    m = decode_message_records(distinct_messages(messages))

    def summarise(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("valid")).alias("n_valid"),
            F.count_distinct(F.when(F.col("valid"), F.col("id"))).alias("n_ids"),
        ).select(
            F.lit(source).alias("source"),
            "n_records",
            "n_valid",
            (F.col("n_records") - F.col("n_valid")).alias("n_invalid"),
            "n_ids",
        )

    return summarise(f, "file").unionByName(summarise(m, "message"))


def consumed_offsets(messages: DataFrame) -> DataFrame:
    """Per topic and partition: distinct offsets, their range and re-read records."""
    return messages.groupBy("topic", "kafka_partition").agg(
        F.count_distinct("kafka_offset").alias("n_records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        (F.count(F.lit(1)) - F.count_distinct("kafka_offset")).alias("n_rereads"),
    )


def rejects_by_reason(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejected records per source, reason and UTC day of arrival, for spotting feed regressions."""
    decoded = decode_file_lines(files).unionByName(decode_message_records(distinct_messages(messages)))
    bad = decoded.where(~F.col("valid"))
    return bad.groupBy("source", F.regexp_replace("reason", "found [0-9]+", "found N").alias("reason"),
                       utc_date("arrival").alias("day")).agg(F.count(F.lit(1)).alias("n_records"))
