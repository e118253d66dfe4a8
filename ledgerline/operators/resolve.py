"""Resolution of delivered versions into one current row per transaction id.

Every delivered row is a *version* of its transaction, ranked by

    (src, seq, arrival, t_date, amt, bu_id, pi_id)

``src`` is 0 for the stored history log and 1 for the feeds, because feed
rows always arrive after the history.  For the history ``seq`` is the ingest
batch number and ``arrival`` the receive time; for the feeds ``seq`` is 0 and
``arrival`` the landing or broker time.  The remaining fields break ties, with
strings compared byte for byte.  The current row of an id is its greatest
version.

Taking a maximum is commutative, associative and idempotent, so the result
does not depend on row order, on how rows are split into batches, or on
redeliveries.  The maximum is one ``groupBy('id')`` aggregation: partial
aggregation collapses repeated copies of an id before the shuffle, so even
an id delivered millions of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_month
from ledgerline.operators.keys import with_hits

FIELDS = ["id", "amt", "t_date", "bu_id", "pi_id"]
TRANSACTION_COLUMNS = FIELDS + ["month"]
VERSION_COLUMNS = ["src", "seq", "arrival"]
STORED_COLUMNS = FIELDS + VERSION_COLUMNS + ["month"]

HISTORY = 0
FEED = 1


def usable(payments: DataFrame) -> DataFrame:
    """History rows with every transaction field present."""
    cond = F.lit(True)
    for f in FIELDS:
        cond = cond & F.col(f).isNotNull()
    return payments.where(cond)


def incomplete(payments: DataFrame) -> DataFrame:
    """History rows with a missing field: the quarantine of the load job."""
    cond = F.lit(False)
    for f in ["amt", "t_date", "bu_id", "pi_id"]:
        cond = cond | F.col(f).isNull()
    return payments.where(cond | F.col("id").isNull())


def history_versions(payments: DataFrame) -> DataFrame:
    """Versions from the stored history log."""
    return usable(payments).select(
        *FIELDS,
        F.lit(HISTORY).alias("src"),
        F.col("batch_id").cast("bigint").alias("seq"),
        F.col("received_at").alias("arrival"),
    )


def feed_versions(updates: DataFrame) -> DataFrame:
    """Versions from valid feed rows (id, fields, arrival)."""
    return updates.select(
        *FIELDS,
        F.lit(FEED).alias("src"),
        F.lit(0).cast("bigint").alias("seq"),
        "arrival",
    )


def resolve(versions: DataFrame) -> DataFrame:
    """Greatest version per id, with its UTC month; keeps the version columns."""
    rank = F.struct(*VERSION_COLUMNS, "t_date", "amt", "bu_id", "pi_id")
    best = versions.groupBy("id").agg(F.max(rank).alias("v"))
    return best.select(
        "id",
        F.col("v.amt").alias("amt"),
        F.col("v.t_date").alias("t_date"),
        F.col("v.bu_id").alias("bu_id"),
        F.col("v.pi_id").alias("pi_id"),
        *[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS],
        utc_month("v.t_date").alias("month"),
    )


def resolve_apart(versions: DataFrame) -> DataFrame:
    """What ``resolve`` returns, for versions of which most are the only one of their id.

    Hashes of the ids show which may have several versions.  Only those are brought
    together; the others are current as they are, and aren't shuffled.
    """
    hashed = versions.withColumn("id_hash", F.xxhash64("id"))
    repeated = hashed.groupBy("id_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = with_hits(hashed, repeated, ["id_hash"])
    single = marked.where(~F.col("hit")).withColumn("month", utc_month("t_date"))
    return single.select(*STORED_COLUMNS).unionByName(resolve(marked.where("hit")).select(*STORED_COLUMNS))


def versions_like(versions: DataFrame, some: DataFrame) -> DataFrame:
    """Every version of the ids that have at least one among ``some``.

    The current row of an id is one of its versions, so whatever selects ``some``
    finds all current rows it fits here, and only these ids need resolving.
    The condition must be applied again after resolving, as an id's older version
    may fit where its current one doesn't.
    """
    return versions.join(some.select("id").distinct(), "id", "left_semi")


def current_transactions(payments: DataFrame) -> DataFrame:
    """The history log resolved to one row per id (CT)."""
    return resolve(history_versions(payments)).select(*TRANSACTION_COLUMNS)


def merged_versions(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """History and feed versions in one frame, resolved by a single shuffle."""
    return history_versions(payments).unionByName(feed_versions(updates))


def merged_transactions(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """History with both feeds applied, one row per id (MT)."""
    return resolve(merged_versions(payments, updates)).select(*TRANSACTION_COLUMNS)
