"""Consecutive source deliveries: repeated syncs, the history they leave, and what
changed from one delivery to the next.

The HR system delivers its tables again each month.  A later delivery lies beside
the first one under names ending in ``_next``; the job family lookup is shared.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.functions.columns import run_text
from recordsync.operators.history import extend_history, read_history, version_schema, versions_at
from recordsync.plans.employee import (
    DEFAULT_RUN_AT,
    EMPLOYEE_CURRENT_SQL,
    EMPLOYEE_SYNC_SQL,
    Collection,
    HrSources,
    employee_current,
    read_collection,
    read_hr_tables,
    snapshot_path,
    sync_collection,
)
from recordsync.session import fresh_location, fresh_table_name
from recordsync.sources.readers import name_table, read_table
from recordsync.sources.schemas import EMPLOYEE_RECORD, PROFILE_COLUMNS

#: Run time of the sync over the second delivery.
NEXT_RUN_AT = datetime(2027, 2, 5, 6, 0, 0)

#: What a version of an employee record consists of: all but the audit times.
VERSIONED_COLUMNS = [*PROFILE_COLUMNS, "isDeleted"]
EMPLOYEE_VERSION = version_schema(EMPLOYEE_RECORD, "partyId", VERSIONED_COLUMNS)


def deliveries(spark: SparkSession, root: str) -> tuple[HrSources, HrSources]:
    """Both deliveries below ``root``, through names in the catalog."""
    def named(table: str) -> str:
        return name_table(spark, fresh_table_name(table), f"{root.rstrip('/')}/{table}.parquet")

    family = named("job_family_group")
    first, later = ([named(f"{table}{suffix}") for table in ("worker_personal", "employment_job")] for suffix in ("", "_next"))
    return read_hr_tables(spark, *first, family), read_hr_tables(spark, *later, family)


def sync_twice(spark: SparkSession, root: str) -> tuple[Collection, Collection]:
    """Sync both deliveries in turn, each time into new JSON documents; the second
    run starts from what the first one stored."""
    first, second = (Collection(fresh_location(spark, "employee-json"), "json", {"compression": "gzip"}) for _ in range(2))
    before, after = deliveries(spark, root)
    sync_collection(before, first, Collection(snapshot_path(root)), DEFAULT_RUN_AT)
    sync_collection(after, second, first, NEXT_RUN_AT)
    return first, second


def employee_sync_second_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The employee collection after syncs of two deliveries, read back."""
    return read_collection(spark, sync_twice(spark, root)[1])


# --------------------------------------------------------------------------- history

def extend_employee_history(spark: SparkSession, path: str, collection: Collection, run_at: datetime | None) -> bool:
    """Add the collection that the sync of ``run_at`` wrote to the history at ``path``
    (``None``: the collection from before the first run).  False if it was there."""
    return extend_history(path, read_collection(spark, collection), "partyId", VERSIONED_COLUMNS, run_at)


def employee_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each person's record, with the time it held."""
    return read_history(spark, path, EMPLOYEE_VERSION)


def record_syncs(spark: SparkSession, root: str) -> str:
    """Record the stored collection and the syncs of both deliveries in a new history."""
    path = fresh_location(spark, "employee-history")
    first, second = sync_twice(spark, root)
    for collection, run_at in ((Collection(snapshot_path(root)), None), (first, DEFAULT_RUN_AT), (second, NEXT_RUN_AT)):
        extend_employee_history(spark, path, collection, run_at)
    return path


def employee_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history that two syncs leave, read back."""
    return employee_history(spark, record_syncs(spark, root))


def employee_history_at_job(spark: SparkSession, root: str) -> DataFrame:
    """The employee records as they were after the first of two syncs, for audits of
    reports made then: read from the history, since the collection has moved on."""
    history = employee_history(spark, record_syncs(spark, root))
    return versions_at(history, run_text(DEFAULT_RUN_AT)).select(VERSIONED_COLUMNS)


# --------------------------------------------------------------------------- differences

def headcount_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each segment's headcount came about: people who joined, left or moved.

    People are matched by ``partyId``.  One join pairs both profiles of a person, who
    then counts once in the segment before and once in the one after.
    """
    joined = (before.select("partyId", F.struct("segment").alias("old"))
              .join(after.select("partyId", F.struct("segment").alias("new")), "partyId", "full_outer"))
    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    moved = was & now & ~F.col("old.segment").eqNullSafe(F.col("new.segment"))
    counts = {"opening": (was, False), "joined": (~was, True), "moved_in": (moved, True), "moved_out": (moved, False),
              "left": (~now, False), "closing": (now, True)}

    def part(segment: str, there, of_new: bool):
        return F.when(there, F.struct(F.col(segment).alias("segment"), *[
            (when if side == of_new else F.lit(False)).cast("long").alias(name) for name, (when, side) in counts.items()]))

    rows = joined.select(F.explode(F.array(part("old.segment", was, False), part("new.segment", now, True))).alias("row")).where("row is not null")
    return rows.groupBy("row.segment").agg(*[F.sum(f"row.{name}").alias(name) for name in counts])


def headcount_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    """Headcount by segment from the first delivery to the next."""
    return headcount_bridge(*(employee_current(hr) for hr in deliveries(spark, root)))


def row_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``, how many rows of each side have no equal partner on the
    other: ``removed`` and ``added``.  Copies count; rows without a key form a group.

    Rows are matched by two 64-bit checksums over all columns: different rows of one
    key pass as equal only if both agree, about once in 2**128 pairs.  Only checksums
    and keys are shuffled, so the shuffle does not grow with the width of the rows.
    """
    columns = sorted(before.columns)
    both = before.select(*columns, F.lit(1).alias("_side")).unionByName(after.select(*columns, F.lit(-1).alias("_side")))
    # The checksum skips NULLs, so it also covers where they stand.
    content = [*columns, *[F.col(c).isNull() for c in columns]]
    rows = both.select(key, F.xxhash64(*content).alias("_check"), F.xxhash64(F.lit(1), *content).alias("_second_check"), "_side")
    # Few rows repeat within a task: aggregating them before the shuffle would only fill its memory.
    match = [key, "_check", "_second_check"]
    surplus = rows.repartition(*match).groupBy(*match).agg(F.sum("_side").alias("_surplus")).where("_surplus != 0")
    return surplus.groupBy(key).agg(F.sum(F.greatest("_surplus", F.lit(0))).alias("removed"), F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("added"))


def hr_delivery_differences_job(spark: SparkSession, root: str) -> DataFrame:
    """Workers whose source rows differ between the two deliveries."""
    found = []
    for table in ("worker_personal", "employment_job"):
        differing = row_differences(read_table(spark, root, table), read_table(spark, root, f"{table}_next"), "Worker_ID")
        found.append(differing.select(F.lit(table).alias("source_table"), F.col("Worker_ID").alias("worker_id"), "removed", "added"))
    return reduce(DataFrame.unionByName, found)


# --------------------------------------------------------------------------- reference SQL

_NEXT_CURRENT_SQL = EMPLOYEE_CURRENT_SQL.replace("worker_personal", "worker_personal_next").replace("employment_job", "employment_job_next")
_NON_KEY = [c for c in PROFILE_COLUMNS if c != "partyId"]
_NEXT_RUN_SQL = "'2027-02-05 06:00:00.000000'"

EMPLOYEE_SYNC_SECOND_RUN_SQL = f"""
WITH c2 AS ({_NEXT_CURRENT_SQL}), r1 AS ({EMPLOYEE_SYNC_SQL})
SELECT coalesce(c2.partyId, r1.partyId) AS partyId,
       {", ".join(f"CASE WHEN c2.partyId IS NOT NULL THEN c2.{n} ELSE r1.{n} END AS {n}" for n in _NON_KEY)},
       CASE WHEN c2.partyId IS NOT NULL THEN coalesce(r1.createdDate, {_NEXT_RUN_SQL}) ELSE r1.createdDate END AS createdDate,
       {_NEXT_RUN_SQL} AS updatedDate, c2.partyId IS NULL AS isDeleted
FROM c2 FULL OUTER JOIN r1 ON c2.partyId = r1.partyId"""

_RECORD_SQL = ", ".join(VERSIONED_COLUMNS[1:])

EMPLOYEE_HISTORY_SQL = f"""
WITH states AS (
    SELECT 0 AS stage, partyId, {_RECORD_SQL}, updatedDate FROM employee_snapshot
    UNION ALL SELECT 1, partyId, {_RECORD_SQL}, updatedDate FROM ({EMPLOYEE_SYNC_SQL}) r1
    UNION ALL SELECT 2, partyId, {_RECORD_SQL}, updatedDate FROM ({EMPLOYEE_SYNC_SECOND_RUN_SQL}) r2),
marked AS (
    SELECT *, row_number() OVER w = 1 OR row({_RECORD_SQL}) IS DISTINCT FROM lag(row({_RECORD_SQL})) OVER w AS begins
    FROM states WINDOW w AS (PARTITION BY partyId ORDER BY stage))
SELECT partyId, CAST(row_number() OVER w AS INTEGER) AS version, {_RECORD_SQL},
       updatedDate AS valid_from, lead(updatedDate) OVER w AS valid_to
FROM marked WHERE begins WINDOW w AS (PARTITION BY partyId ORDER BY stage)"""

EMPLOYEE_HISTORY_AT_SQL = f"SELECT partyId, {_RECORD_SQL} FROM ({EMPLOYEE_SYNC_SQL}) r1"

HEADCOUNT_BRIDGE_SQL = f"""
WITH b AS (SELECT partyId, segment FROM ({EMPLOYEE_CURRENT_SQL}) x),
     a AS (SELECT partyId, segment FROM ({_NEXT_CURRENT_SQL}) y),
     s AS (SELECT segment FROM b UNION SELECT segment FROM a)
SELECT s.segment,
    (SELECT count(*) FROM b WHERE b.segment IS NOT DISTINCT FROM s.segment) AS opening,
    (SELECT count(*) FROM a WHERE a.segment IS NOT DISTINCT FROM s.segment AND a.partyId NOT IN (SELECT partyId FROM b)) AS joined,
    (SELECT count(*) FROM a JOIN b USING (partyId) WHERE a.segment IS NOT DISTINCT FROM s.segment
        AND a.segment IS DISTINCT FROM b.segment) AS moved_in,
    (SELECT count(*) FROM a JOIN b USING (partyId) WHERE b.segment IS NOT DISTINCT FROM s.segment
        AND a.segment IS DISTINCT FROM b.segment) AS moved_out,
    (SELECT count(*) FROM b WHERE b.segment IS NOT DISTINCT FROM s.segment AND b.partyId NOT IN (SELECT partyId FROM a)) AS left,
    (SELECT count(*) FROM a WHERE a.segment IS NOT DISTINCT FROM s.segment) AS closing
FROM s"""

HR_DELIVERY_DIFFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, worker_id, CAST(sum(removed) AS BIGINT) AS removed, CAST(sum(added) AS BIGINT) AS added FROM (
    SELECT Worker_ID AS worker_id, 1 AS removed, 0 AS added FROM (SELECT * FROM {table} EXCEPT ALL SELECT * FROM {table}_next) r
    UNION ALL
    SELECT Worker_ID, 0, 1 FROM (SELECT * FROM {table}_next EXCEPT ALL SELECT * FROM {table}) a) d
GROUP BY worker_id""" for table in ("worker_personal", "employment_job"))
