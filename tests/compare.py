"""Row-multiset comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["payments", "payment_files", "payment_messages", "lookback_pairs", "access_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat") and not hasattr(v, "hour"):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    exprs = []
    for c in columns:
        if types[c].startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({c}) AS {c}")
        else:
            exprs.append(c)
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in out)


def diff(df: DataFrame, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark={sum(a.values())} duckdb={sum(b.values())} "
        f"only_spark={only_a} only_duckdb={only_b}"
    )
