"""Decoding of raw transaction lines: ``id|amt|t_date|bu_id|pi_id``.

A line is valid when it has exactly five pipe-separated fields, a non-empty
id, business and instrument, an optionally signed base-10 amount within the
32-bit range, and a real date-time written as ``yyyy-MM-dd HH:mm:ss``,
``yyyy-MM-dd'T'HH:mm:ss`` or ``yyyy-MM-dd`` (midnight), read as UTC.  Fields
are kept exactly as written, spaces included.  Everything here is a Spark
built-in expression, so decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["id", "amt", "t_date", "bu_id", "pi_id"]

AMOUNT_PATTERN = r"\A[+-]?[0-9]+\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_amount(text: Column) -> Column:
    """Integer amount, or null when not a base-10 integer in the 32-bit range."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("int"))


def parse_utc_time(text: Column) -> Column:
    """Instant of one of the three accepted layouts read as UTC, else null.

    A 'Z' offset is appended before parsing so the result is the UTC instant
    regardless of the session time zone.  The strict resolver turns impossible
    dates (2021-02-29, hour 24) into null.
    """
    normal = F.regexp_replace(text, "T", " ")
    normal = F.when(F.length(normal) == 10, F.concat(normal, F.lit(" 00:00:00"))).otherwise(normal)
    parsed = F.try_to_timestamp(F.concat(normal, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(DATE_PATTERN), parsed)


def line_reason(n_fields: Column, raw_id: Column, amt: Column, t_date: Column, raw_bu: Column,
                raw_pi: Column, line: Column) -> Column:
    """First failed check of a split line, or null when the line is valid."""
    return (
        F.when(line.isNull(), F.lit("null value"))
        .when(F.length(line) == 0, F.lit("blank line"))
        .when(n_fields != 5, F.format_string("expected 5 fields, found %d", n_fields))
        .when(F.length(raw_id) == 0, F.lit("empty id"))
        .when(amt.isNull(), F.lit("bad amount"))
        .when(t_date.isNull(), F.lit("bad date"))
        .when(F.length(raw_bu) == 0, F.lit("empty business"))
        .when(F.length(raw_pi) == 0, F.lit("empty instrument"))
    )


def decode_line(line: Column) -> Column:
    """Struct of the five typed fields plus ``valid`` and ``reason``, as one expression.

    Convenient for single columns; ``decode_text`` below evaluates each part
    once per row and is what the feeds use.
    """
    parts = F.split(line, r"\|", -1)
    raw_id, raw_amt, raw_t, raw_bu, raw_pi = (F.get(parts, i) for i in range(5))
    amt = parse_amount(raw_amt)
    t_date = parse_utc_time(raw_t)
    reason = line_reason(F.size(parts), raw_id, amt, t_date, raw_bu, raw_pi, line)
    valid = reason.isNull()
    return F.struct(
        F.when(valid, raw_id).alias("id"),
        F.when(valid, amt).alias("amt"),
        F.when(valid, t_date).alias("t_date"),
        F.when(valid, raw_bu).alias("bu_id"),
        F.when(valid, raw_pi).alias("pi_id"),
        valid.alias("valid"),
        reason.alias("reason"),
    )


def decode_text(df: DataFrame, text: str, problem: str | None = None) -> DataFrame:
    """Add ``id, amt, t_date, bu_id, pi_id, valid, reason`` decoded from column ``text``.

    Split, amount and date are each computed once in their own projection,
    so the optimizer does not copy the parsing into every output column.
    ``problem`` names an optional column holding an earlier reason (such as
    bytes that are not UTF-8) that makes the record invalid.
    """
    keep = list(df.columns)
    parts = df.select(*keep, F.split(F.col(text), r"\|", -1).alias("_p"))
    fields = parts.select(
        *keep, F.size("_p").alias("_n"), *[F.get(F.col("_p"), i).alias(f"_f{i}") for i in range(5)]
    )
    typed = fields.select(
        *keep, "_n", "_f0", "_f3", "_f4",
        parse_amount(F.col("_f1")).alias("_amt"),
        parse_utc_time(F.col("_f2")).alias("_t"),
    )
    reason = line_reason(F.col("_n"), F.col("_f0"), F.col("_amt"), F.col("_t"), F.col("_f3"), F.col("_f4"),
                         F.col(text))
    if problem is not None:
        reason = F.coalesce(F.col(problem), reason)
    checked = typed.select(*keep, "_f0", "_amt", "_t", "_f3", "_f4", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return checked.select(
        *keep,
        F.when(ok, F.col("_f0")).alias("id"),
        F.when(ok, F.col("_amt")).alias("amt"),
        F.when(ok, F.col("_t")).alias("t_date"),
        F.when(ok, F.col("_f3")).alias("bu_id"),
        F.when(ok, F.col("_f4")).alias("pi_id"),
        ok.alias("valid"),
        "reason",
    )


def message_text(value: Column) -> Column:
    """Message bytes as text when they are valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def message_problem(value: Column) -> Column:
    """Reason a message value cannot be read as text, or null."""
    return F.when(value.isNull(), F.lit("null value")).when(~F.is_valid_utf8(value), F.lit("invalid UTF-8"))
