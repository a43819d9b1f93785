"""Lapses over arriving documents, in any order and across stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordsync.plans.sales import read_sales
from recordsync.session import fresh_table_name
from recordsync.sources.schemas import SALE_DOCUMENT
from recordsync.streaming.customer_lapses import (
    CUSTOMER_LAPSES_SQL,
    customer_visits,
    lapses,
    refresh_customer_lapses,
    short_visits,
)
from recordsync.streaming.sales_stream import SummaryTable
from tests.oracle import compare, duckdb_over


def test_stops_and_late_documents(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.01")
    docs = read_sales(spark, root)
    part = F.pmod(F.xxhash64("_id"), F.lit(10))
    landing, checkpoint = os.path.join(workdir, "landing"), os.path.join(workdir, "checkpoint")
    table = SummaryTable(fresh_table_name("visits"), os.path.join(workdir, "visits"))
    docs.where(part >= 4).repartition(2).write.parquet(landing)
    refresh_customer_lapses(spark, landing, table, checkpoint, 1)
    docs.where(part < 5).repartition(1).write.mode("append").parquet(landing)
    publish = table.publish

    def stop_after_publishing(*args):
        publish(*args)
        raise RuntimeError("stopped")
    table.publish = stop_after_publishing
    with pytest.raises(Exception, match="stopped"):
        refresh_customer_lapses(spark, landing, table, checkpoint, 1)
    table.publish = publish
    refresh_customer_lapses(spark, landing, table, checkpoint, 1)
    assert compare(lapses(table.read(spark)), duckdb_over(root), CUSTOMER_LAPSES_SQL) is None


def test_late_sales_split_move_and_undo_lapses(spark):
    """Days of invented sales; each next one arrives later."""
    def found(*days):
        start = dt.datetime(2020, 1, 1, 12)
        rows = [(str(d), start + dt.timedelta(days=d), ("n", " A@x ", None, None, None)) for d in days]
        rows += [("z", start + dt.timedelta(days=1000), ("n", "last@x", None, None, None)), ("y", None, ("n", "a@x", None, None, None)), ("x", start, None)]
        docs = spark.createDataFrame([(i, t, None, c, None, None, None, None) for i, t, c in rows], SALE_DOCUMENT)
        visits = spark.createDataFrame([], short_visits(docs).schema)
        for row in docs.select("_id").collect():
            visits = customer_visits(visits.unionByName(short_visits(docs.where(F.col("_id") == row[0])))).select(*visits.columns)
            visits = visits.checkpoint()
        gone = lapses(customer_visits(visits)).where("customer_email = 'a@x'").collect()
        return sorted(((r.last_sale - start).days, (r.lapsed_at - start).days, r.returned_at and (r.returned_at - start).days) for r in gone)
    assert found(0, 400) == [(0, 180, 400), (400, 580, None)]
    assert found(0, 400, 200) == [(0, 180, 200), (200, 380, 400), (400, 580, None)]
    assert found(0, 360, 180) == [(360, 540, None)]
    assert found(0, 361, 180) == [(180, 360, 361), (361, 541, None)]
    assert found(820) == [] and found(819) == [(819, 999, None)]
