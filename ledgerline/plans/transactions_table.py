"""The month-partitioned transactions table and its maintenance.

Layout: ``<table>/month=YYYY-MM-01/part-*.parquet`` with one row per id:
the transaction fields plus the version columns (``src``, ``seq``,
``arrival``) that decide later upserts.  Within a month rows are range
partitioned and sorted by (bu_id, pi_id), so a lookup of one business or pair
reads few row groups, and the ``month`` partition prunes whole months.

Upserts are copy-on-write per month: the months whose content changes are
computed first (a bounded list, one entry per calendar month), the new
content is staged and announced under ``_folds``, and only then are those month
partitions replaced.  Until all of them are, readers take the staged content, and
the next job that writes finishes the work first; a job stopped anywhere loses
and doubles nothing.  Streaming ingest instead appends each micro-batch to a log under ``_log`` (ignored by
partition discovery) and readers merge the log on read; compaction folds the
log into the months it touches.  Larger batches of changes, such as a night's, are
kept in the same way under ``_log_months``, partitioned by month like the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import utc_month
from ledgerline.operators.filters import lookup_transactions
from ledgerline.operators.keys import having, lacking, with_hits
from ledgerline.operators.resolve import (
    FEED,
    FIELDS,
    STORED_COLUMNS,
    TRANSACTION_COLUMNS,
    VERSION_COLUMNS,
    resolve,
    resolve_apart,
)
from ledgerline.plans.files import append_row, exists, remove_own
from ledgerline.plans.workspace import new_workspace

STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("amt", T.IntegerType()),
        T.StructField("t_date", T.TimestampType()),
        T.StructField("bu_id", T.StringType()),
        T.StructField("pi_id", T.StringType()),
        T.StructField("src", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("month", T.DateType()),
    ]
)
LOG_SCHEMA = T.StructType([f for f in STORED_SCHEMA.fields if f.name != "month"])
#: A replacement of months: its staging folder and the months it replaces.
FOLD_SCHEMA = "stage string, months array<date>"
SORT_KEY = ["month", "bu_id", "pi_id"]
#: Identifiers are mostly random digits, which zstd stores in about half the space that Spark's default takes.
COMPRESSION = "zstd"
#: Share of the table's rows that ``append_changes`` keeps beside the months before they are rewritten.
MOST_BESIDE = 0.5
#: What a transaction says, in the order that breaks ties between versions.
CONTENT = ["t_date", "amt", "bu_id", "pi_id"]


def _stored(df: DataFrame) -> DataFrame:
    return df.select(
        "id", "amt", "t_date", "bu_id", "pi_id",
        F.col("src").cast("int").alias("src"), "seq", "arrival", "month",
    )


def write_months(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False, placed: bool = False) -> None:
    """Write stored rows partitioned by month, sorted by business and instrument.

    ``placed`` rows are read from files that each hold few months or businesses, and
    are sorted where they are read.
    """
    out = _stored(df) if placed else _stored(df).repartitionByRange(*SORT_KEY)
    writer = out.sortWithinPartitions(*SORT_KEY).write.mode(mode).partitionBy("month")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, compression=COMPRESSION)


def _unfinished(spark: SparkSession, path: str) -> tuple[str, list[dt.date]] | None:
    """Staging folder and months of an announced replacement that was not completed."""
    if not exists(spark, f"{path}/_folds"):
        return None
    folds = spark.read.schema(FOLD_SCHEMA).parquet(f"{path}/_folds")
    if exists(spark, f"{path}/_folds_done"):
        folds = folds.join(spark.read.schema(FOLD_SCHEMA).parquet(f"{path}/_folds_done").select("stage"), "stage", "left_anti")
    row = folds.first()
    return (row["stage"], row["months"]) if row else None


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with version columns (the compacted months only)."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    open_fold = _unfinished(spark, path)
    if open_fold is None:
        return stored
    stage, months = open_fold
    return stored.where(~F.col("month").isin(months)).unionByName(spark.read.schema(STORED_SCHEMA).parquet(f"{stage}/content"))


def _fold_row(stage: str, months: list[dt.date]) -> dict[str, Column]:
    return {"stage": F.lit(stage), "months": F.array(*[F.lit(m) for m in months]).cast("array<date>")}


def _replace_months(spark: SparkSession, path: str, stage: str, months: list[dt.date]) -> dict[dt.date, int]:
    """Put the staged content in place of the given months; returns each month's rows.

    Running it again gives the same months, so an interrupted replacement is
    simply repeated.
    """
    staged = spark.read.schema(STORED_SCHEMA).parquet(f"{stage}/content")
    sizes = {r["month"]: r["n"] for r in staged.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    write_months(staged, path, mode="overwrite", dynamic=True, placed=True)
    for m in months:
        if m not in sizes:
            empty_month(spark, path, m)
    append_row(spark, f"{path}/_folds_done", **_fold_row(stage, months))
    return {m: sizes.get(m, 0) for m in months}


def _announce(spark: SparkSession, path: str, stage: str, months: list[dt.date]) -> dict[dt.date, int]:
    """Record a complete staged replacement, then carry it out."""
    append_row(spark, f"{path}/_folds", **_fold_row(stage, months))
    return _replace_months(spark, path, stage, months)


def recover(spark: SparkSession, path: str) -> None:
    """Complete a replacement of months that an earlier job announced but did not finish."""
    if open_fold := _unfinished(spark, path):
        _replace_months(spark, path, *open_fold)


def log_path(path: str, by_month: bool = False) -> str:
    return f"{path}/_log_months" if by_month else f"{path}/_log"


def read_log(spark: SparkSession, path: str, pending_only: bool = True,
             exclude: tuple[str, int] | None = None) -> DataFrame | None:
    """Versions appended by batches and not yet compacted, or None when there are none.

    The log is partitioned by ``run`` (one per stream checkpoint) and
    ``batch``; compaction records the (run, batch) pairs it folded in
    ``_log_compacted`` instead of deleting them.
    """
    batch_fields = [T.StructField("run", T.StringType()), T.StructField("batch", T.LongType())]
    log = None
    for by_month, fields in ((False, LOG_SCHEMA.fields), (True, STORED_SCHEMA.fields)):
        lp = log_path(path, by_month)
        if exists(spark, lp):
            part = spark.read.schema(T.StructType(fields + batch_fields)).option("basePath", lp).parquet(lp).drop("month")
            log = part if log is None else log.unionByName(part)
    if log is None:
        return None
    done = f"{path}/_log_compacted"
    if pending_only and exists(spark, done):
        log = log.join(spark.read.parquet(done).select("run", "batch"), ["run", "batch"], "left_anti")
    if exclude is not None:
        log = log.where(~((F.col("run") == exclude[0]) & (F.col("batch") == exclude[1])))
    return log


def read_current(spark: SparkSession, path: str, with_versions: bool = False,
                 exclude: tuple[str, int] | None = None, months: list[dt.date] | None = None) -> DataFrame:
    """The table as readers see it: compacted months merged with the log.

    Only ids present in the log are re-resolved.  Other rows are told apart where
    they are read (see ``operators.keys``) and not shuffled; a caller's month filter
    still prunes that scan.  A caller that has located the stored rows of the logged
    ids already passes their ``months``, and only those are searched for them.
    """
    base = read_stored(spark, path)
    log = read_log(spark, path, exclude=exclude)
    if log is not None:
        ids = log.select("id")
        untouched = lacking(base, ids, ["id"])
        searched = base if months is None else base.where(F.col("month").isin(months))
        old = having(searched, ids, ["id"]).drop("month")
        touched = old.unionByName(log.drop("run", "batch"))
        base = untouched.unionByName(resolve(touched).select(*STORED_COLUMNS))
    return base if with_versions else base.select(*TRANSACTION_COLUMNS)


def lookup(spark: SparkSession, path: str, bu_id: str | None, pi_id: str | None) -> DataFrame:
    """All transactions of one business and instrument, compared byte for byte; none for null.

    The filter reaches the months' files, which are sorted by these columns.
    """
    return lookup_transactions(read_current(spark, path), bu_id, pi_id)


def load(spark: SparkSession, versions: DataFrame, path: str) -> None:
    """Replace the stored history by the resolved versions (a rerun replaces, never appends).

    Rows that came from the feeds stay: those in the log, which is left as it
    is, those already folded into the months, and redeliveries of stored rows.
    """
    if not exists(spark, path):
        write_months(resolve_apart(versions), path, mode="overwrite")
        return
    recover(spark, path)
    stored = read_stored(spark, path)
    stage = new_workspace(spark, "load")
    fed = stored.where(F.col("src") == FEED).drop("month")
    again = read_arrivals(spark, path)
    fed = fed if again is None else fed.unionByName(again)
    content = _stored(resolve(versions.unionByName(fed))).repartitionByRange(*SORT_KEY)
    content.write.parquet(f"{stage}/content", compression=COMPRESSION)
    staged = spark.read.schema(STORED_SCHEMA).parquet(f"{stage}/content")
    months = stored.select("month").unionByName(staged.select("month")).distinct().collect()
    _announce(spark, path, stage, sorted(r["month"] for r in months))
    remove_own(spark, stage)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows delivered again unchanged since they were stored, with their later arrival, or None.

    Readers don't need them, as the stored row says the same.  They only matter to
    ``changes``: an older line that comes in late must lose to the redelivery.
    """
    folder = f"{path}/_arrivals"
    return spark.read.schema(LOG_SCHEMA).parquet(folder) if exists(spark, folder) else None


def changes(spark: SparkSession, path: str, incoming_versions: DataFrame, pending: DataFrame | None = None) -> DataFrame:
    """Ids for which an incoming version wins: the new row, ``before``, ``old_months`` and ``same``.

    ``before`` is the content that the id had, null for new ids, and
    ``old_months`` the months where it is stored.  ``same`` marks winners that
    differ from the stored row only in when they arrived.  Versions that lose
    give no row.  ``pending`` are logged versions that readers see already.

    Stored rows of other ids are left out where they are read (see ``operators.keys``).
    One shuffle by id brings what was known and what comes in together, so the work
    sent over the network follows the size of what comes in.
    """
    rank, none = F.struct(*VERSION_COLUMNS, *CONTENT), F.lit(None)
    known = read_stored(spark, path).select("id", rank.alias("old"), "month")
    for more in (read_arrivals(spark, path), pending):
        if more is not None:
            known = known.unionByName(more.select("id", rank.alias("old"), none.cast("date").alias("month")))
    new = incoming_versions.select("id", rank.alias("new"))
    both = having(known, incoming_versions.select("id"), ["id"]).unionByName(new, allowMissingColumns=True)
    met = both.groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"),
                                 F.collect_set("month").alias("old_months"))
    content = {side: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in CONTENT]) for side in ("old", "new")}
    return met.where(F.col("old").isNull() | (F.col("new") > F.col("old"))).select(
        "id", *[F.col(f"new.{c}").alias(c) for c in FIELDS[1:] + VERSION_COLUMNS], utc_month("new.t_date").alias("month"),
        F.when(F.col("old").isNotNull(), content["old"]).alias("before"), "old_months",
        (F.col("old").isNotNull() & (content["old"] == content["new"])).alias("same"))


def fold(spark: SparkSession, path: str, incoming_versions: DataFrame) -> DataFrame:
    """Apply versions to the stored months, rewriting only months whose content changes.

    Returns (month, n_rows) for every rewritten month.
    """
    recover(spark, path)
    stage = new_workspace(spark, "changes")
    changes(spark, path, incoming_versions).write.parquet(stage, compression=COMPRESSION)
    result = fold_changes(spark, path, spark.read.parquet(stage))
    remove_own(spark, stage)
    return result


def fold_changes(spark: SparkSession, path: str, winners: DataFrame) -> DataFrame:
    """Apply stored ``changes`` to the months; doing it again gives the same months.

    The list of affected months is collected: it has at most one entry per calendar
    month.  A winner that only arrived later than an equal stored row changes no
    month; its arrival is kept aside, so that it still beats older arrivals that
    come after it.  Only changed rows are shuffled: the others stay in the order of
    the files that they are read from.
    """
    recover(spark, path)
    changed = winners.where(~F.col("same"))
    months = changed.select(F.col("month").alias("m")).unionByName(
        changed.select(F.explode("old_months").alias("m"))).distinct()
    affected = sorted(r["m"] for r in months.collect())
    later = winners.where(F.col("same") & ~F.col("month").isin(affected))
    if not later.isEmpty():
        later.select(*LOG_SCHEMA.names).write.mode("append").parquet(f"{path}/_arrivals")
    if not affected:
        return spark.createDataFrame([], "month date, n_rows bigint")
    stage = new_workspace(spark, "fold")
    rewritten = winners.where(F.col("month").isin(affected) | ~F.col("same"))
    keep = read_stored(spark, path).where(F.col("month").isin(affected))
    keep = lacking(keep, rewritten.select("id"), ["id"])
    content = _stored(keep).unionByName(_stored(rewritten).repartitionByRange(*SORT_KEY))
    content.write.mode("overwrite").parquet(f"{stage}/content", compression=COMPRESSION)
    sizes = _announce(spark, path, stage, affected)
    remove_own(spark, stage)
    return spark.createDataFrame([(m, sizes[m]) for m in affected], "month date, n_rows bigint")


def empty_month(spark: SparkSession, path: str, month: dt.date) -> None:
    """Replace one month partition by an empty one."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("overwrite").parquet(f"{path}/month={month.isoformat()}")


def append_log(batch_versions: DataFrame, path: str, run: str, batch_id: int) -> None:
    """Write one micro-batch of versions; a retried batch overwrites its own output."""
    out = resolve(batch_versions).drop("month")
    out.write.mode("overwrite").parquet(f"{log_path(path)}/run={run}/batch={batch_id}", compression=COMPRESSION)


def append_changes(spark: SparkSession, path: str, winners: DataFrame, run: str, batch_id: int) -> None:
    """Keep stored ``changes`` beside the months, partitioned like them; doing it again replaces them.

    Readers see them at once.  The months are rewritten when more than ``MOST_BESIDE`` of
    the table's rows are kept beside them, so that what is written follows the changes
    and not the size of the table.
    """
    write_months(winners, f"{log_path(path, by_month=True)}/run={run}/batch={batch_id}")
    if read_log(spark, path).count() > MOST_BESIDE * read_stored(spark, path).count():
        compact(spark, path)


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows of the table as readers see it, found from the ids alone."""
    stored, log = read_stored(spark, path), read_log(spark, path)
    if log is None:
        return stored.count()
    met = with_hits(stored.select("id"), log, ["id"]).where("hit").select("id", F.lit(True).alias("stored"))
    logged = log.select("id", F.lit(False).alias("stored")).unionByName(met)
    new = logged.groupBy("id").agg(F.max("stored").alias("stored")).where("not stored")
    return stored.count() + new.count()


def pending_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per month: logged versions not yet compacted, their distinct ids and the oldest arrival.

    Tells when compaction is due; a month appears once any pending version
    is dated in it.
    """
    log = read_log(spark, path)
    if log is None:
        return spark.createDataFrame([], "month date, n_pending bigint, n_ids bigint, oldest_arrival timestamp")
    return log.groupBy(utc_month("t_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count_distinct("id").alias("n_ids"),
        F.min("arrival").alias("oldest_arrival"),
    )


def _empty_folded(spark: SparkSession, path: str) -> None:
    """Empty the log folders that earlier compactions folded.

    They are left until the next compaction for readers that had started before
    the months were rewritten.
    """
    done = f"{path}/_log_compacted"
    if not exists(spark, done):
        return
    held = read_log(spark, path, pending_only=False).select("run", "batch").distinct()
    for run, batch in held.join(spark.read.parquet(done), ["run", "batch"], "left_semi").collect():
        of_batch = f"run={run}/batch={batch}"
        if exists(spark, f"{log_path(path, by_month=True)}/{of_batch}"):
            write_months(spark.createDataFrame([], STORED_SCHEMA), f"{log_path(path, by_month=True)}/{of_batch}")
        else:
            spark.createDataFrame([], LOG_SCHEMA).write.mode("overwrite").parquet(f"{log_path(path)}/{of_batch}")


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Fold the pending log into the months it changes; returns (month, n_rows) of those months.

    The (run, batch) pairs to fold are listed first and recorded once the months
    are rewritten.  A compaction interrupted half way is run again: folding the
    same versions twice gives the same months.  Nothing is pending afterwards,
    and the next compaction frees the space of the folded versions.
    """
    _empty_folded(spark, path)
    log = read_log(spark, path)
    if log is None:
        return spark.createDataFrame([], "month date, n_rows bigint")
    batches = [tuple(r) for r in log.select("run", "batch").distinct().collect()]
    result = fold(spark, path, log.drop("run", "batch"))
    if batches:
        done = spark.createDataFrame(batches, "run string, batch bigint")
        done.write.mode("append").parquet(f"{path}/_log_compacted")
    return result
