"""Answering pending interactive requests in bulk, with joins instead of loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_requests(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("kind") == "lookup") & F.col("bu_id").isNotNull() & F.col("pi_id").isNotNull())


def series_requests_of(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("kind") == "series") & F.col("bu_id").isNotNull())


def answer_lookups(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per (request, matching transaction); byte-exact key match."""
    req = lookup_requests(requests).select("request_id", "bu_id", "pi_id")
    return req.join(tx, ["bu_id", "pi_id"]).select("request_id", "id", "amt", "t_date", "bu_id", "pi_id")


def answer_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    """One row per (request, month of the requested business's series)."""
    req = series_requests_of(requests).select("request_id", "bu_id")
    return req.join(series, "bu_id").select("request_id", "bu_id", "month", "all_count", "recur_count", "rcr")


def transactions_for_pairs(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions of every requested (bu_id, pi_id) pair, each once."""
    wanted = lookup_requests(requests).select("bu_id", "pi_id").distinct()
    return tx.join(wanted, ["bu_id", "pi_id"], "left_semi").select(*tx.columns)


def first_lookup(requests: DataFrame) -> DataFrame:
    """The lookup request with the smallest request id (a one-row frame)."""
    return requests.where(F.col("kind") == "lookup").orderBy("request_id").limit(1)


def lookup_first_request(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Transactions matching the earliest lookup request, byte for byte."""
    first = first_lookup(requests).select("bu_id", "pi_id")
    return tx.join(first, ["bu_id", "pi_id"], "left_semi").select(*tx.columns)
