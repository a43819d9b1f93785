"""Reporting hierarchy: chain depth, team sizes, loops and spans of control.

A worker's manager comes from their current active job: the active job row
(status A, L, P or S) with the latest hire date (undated last), then the
higher manager id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.operators.dedupe import latest_per_key
from recordsync.operators.hierarchy import chain_paths, chain_tops, reached_from, reporting_cycles_of
from recordsync.plans.employee import ACTIVE_STATUSES
from recordsync.sources.readers import read_table


def active_jobs(job: DataFrame) -> DataFrame:
    """Job rows with a worker and an active status."""
    return job.where(F.col("Worker_ID").isNotNull() & F.col("Employee_Status").isin(list(ACTIVE_STATUSES)))


def manager_edges(job: DataFrame) -> DataFrame:
    """One row per worker with an active job: ``node`` and its manager ``parent``."""
    current = latest_per_key(active_jobs(job).select("Worker_ID", "Hire_Date", "WD_Manager_ID"),
                             ["Worker_ID"],
                             [F.col("Hire_Date").desc_nulls_last(), F.col("WD_Manager_ID").desc_nulls_last()])
    return current.select(F.col("Worker_ID").alias("node"), F.col("WD_Manager_ID").alias("parent"))


def reporting_chain_depth_job(spark: SparkSession, root: str) -> DataFrame:
    """Per worker with an active job: links to the top of their chain and that top."""
    edges = manager_edges(read_table(spark, root, "employment_job")).checkpoint()
    tops = chain_tops(edges)
    return edges.select("node").join(tops, "node").select(
        F.col("node").alias("worker_id"), F.col("depth").cast("int").alias("depth"),
        F.col("top").alias("top_id"))


def reporting_chain_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Per worker with an active job: everyone they report to, up to the top."""
    edges = manager_edges(read_table(spark, root, "employment_job")).checkpoint()
    return chain_paths(edges).select(F.col("node").alias("worker_id"), F.col("path").alias("manager_ids"))


def reporting_tree_size_job(spark: SparkSession, root: str) -> DataFrame:
    """Per manager: direct reports and all distinct workers reporting up to them."""
    edges = manager_edges(read_table(spark, root, "employment_job")).checkpoint()
    totals = reached_from(edges)
    direct = (edges.where(F.col("parent").isNotNull())
              .groupBy(F.col("parent").alias("manager_id")).agg(F.count(F.lit(1)).alias("direct")))
    return direct.join(totals, direct["manager_id"] == totals["node"]).select(
        "manager_id", "direct", F.col("total").cast("bigint").alias("total"))


def reporting_cycles_job(spark: SparkSession, root: str) -> DataFrame:
    """Workers whose reporting line loops back to themselves, with the loop length."""
    edges = manager_edges(read_table(spark, root, "employment_job")).checkpoint()
    cycles = reporting_cycles_of(edges)
    return cycles.select(F.col("node").alias("worker_id"), F.col("cycle_length").cast("int"))


def manager_span_of_control_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct workers with an active job naming each manager."""
    jobs = active_jobs(read_table(spark, root, "employment_job")).where(F.col("WD_Manager_ID").isNotNull())
    return (jobs.select("WD_Manager_ID", "Worker_ID").distinct()
            .groupBy(F.col("WD_Manager_ID").alias("manager_id"))
            .agg(F.count(F.lit(1)).alias("direct_reports")))


# --------------------------------------------------------------------------- reference SQL

_EDGES_SQL = """
SELECT Worker_ID AS node, WD_Manager_ID AS parent FROM (
    SELECT Worker_ID, WD_Manager_ID, row_number() OVER (PARTITION BY Worker_ID
        ORDER BY Hire_Date DESC NULLS LAST, WD_Manager_ID DESC NULLS LAST) AS position
    FROM employment_job
    WHERE Worker_ID IS NOT NULL AND Employee_Status IN ('A', 'L', 'P', 'S')) r
WHERE position = 1"""

# Chains are walked one link per step; a walk stops at a top, or after more
# steps than there are nodes, which only a loop can need.
_WALK_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
walk(start, cur, steps) AS (
    SELECT node, node, 0 FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.steps + 1
    FROM walk w JOIN edges e ON e.node = w.cur
    WHERE e.parent IS NOT NULL AND w.steps <= (SELECT count(*) FROM edges)
)"""

REPORTING_CHAIN_DEPTH_SQL = f"""
{_WALK_SQL},
last AS (SELECT start, max(steps) AS steps FROM walk GROUP BY start)
SELECT l.start AS worker_id,
       CASE WHEN l.steps <= (SELECT count(*) FROM edges) THEN CAST(l.steps AS INTEGER) END AS depth,
       CASE WHEN l.steps <= (SELECT count(*) FROM edges) THEN w.cur END AS top_id
FROM last l JOIN walk w ON w.start = l.start AND w.steps = l.steps"""

REPORTING_CHAIN_PATH_SQL = f"""
{_WALK_SQL}
SELECT start AS worker_id, CASE WHEN max(steps) <= (SELECT count(*) FROM edges)
    THEN coalesce(list(cur ORDER BY steps) FILTER (steps > 0), []) END AS manager_ids
FROM walk GROUP BY start"""

REPORTING_CYCLES_SQL = f"""
{_WALK_SQL}
SELECT start AS worker_id, CAST(min(steps) AS INTEGER) AS cycle_length
FROM walk WHERE steps > 0 AND cur = start GROUP BY start"""

REPORTING_TREE_SIZE_SQL = f"""
{_WALK_SQL},
direct AS (SELECT parent AS manager_id, count(*) AS direct FROM edges WHERE parent IS NOT NULL GROUP BY parent),
reached AS (SELECT DISTINCT cur AS manager_id, start FROM walk WHERE steps > 0 AND cur <> start)
SELECT d.manager_id, d.direct, count(r.start) AS total
FROM direct d LEFT JOIN reached r ON r.manager_id = d.manager_id
GROUP BY d.manager_id, d.direct"""

MANAGER_SPAN_OF_CONTROL_SQL = """
SELECT WD_Manager_ID AS manager_id, count(DISTINCT Worker_ID) AS direct_reports
FROM employment_job
WHERE Worker_ID IS NOT NULL AND Employee_Status IN ('A', 'L', 'P', 'S') AND WD_Manager_ID IS NOT NULL
GROUP BY WD_Manager_ID"""
