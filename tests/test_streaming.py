"""The streaming sales jobs against their batch versions, over a landing
folder that the test fills in two deliveries (the second repeats some
documents of the first)."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from recordsync.plans import sales
from recordsync.session import fresh_table_name
from recordsync.sources.schemas import SALE_DOCUMENT
from recordsync.streaming import sales_stream
from recordsync.streaming.sales_stream import (
    PeriodSummary,
    refresh_store_day_summary,
    stream_customers_at,
    stream_into_archive,
    stream_line_totals,
)


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def _deliveries(spark, data_dir):
    docs = sales.read_sales(spark, os.path.join(data_dir, "sf0.001"))
    bucket = F.abs(F.xxhash64("_id")) % 10
    return docs, docs.where(bucket < 6), docs.where((bucket >= 6) | (bucket == 0))


def _land(df, folder):
    df.repartition(2).write.mode("append").parquet(folder)


def test_streams_equal_their_batch_versions(spark, data_dir, workdir):
    docs, first, later = _deliveries(spark, data_dir)
    landing = os.path.join(workdir, "landing")
    lines, customers = os.path.join(workdir, "lines"), os.path.join(workdir, "customers")
    archive = os.path.join(workdir, "archive")
    table = PeriodSummary(fresh_table_name("stream_case"), os.path.join(workdir, "summary"))
    for delivery in (first, later):
        _land(delivery, landing)
        stream_line_totals(spark, landing, lines, os.path.join(workdir, "cp-lines"), 1)
        stream_customers_at(spark, landing, customers, os.path.join(workdir, "cp-customers"), 1)
        stream_into_archive(spark, landing, archive, os.path.join(workdir, "cp-archive"), 1)
        refresh_store_day_summary(spark, landing, table, os.path.join(workdir, "cp-summary"), 1)
    arrived = first.unionByName(later)
    assert _rows(spark.read.parquet(lines)) == _rows(sales.sales_line_totals(arrived))
    assert _rows(spark.read.parquet(customers)) == _rows(sales.sales_customers_at(spark, arrived))
    assert _rows(spark.read.schema(SALE_DOCUMENT).parquet(archive)) == _rows(sales.dedup_documents(docs))
    assert _rows(table.read(spark)) == _rows(sales.daily_store_revenue(docs))


def test_rerun_without_new_documents_changes_nothing(spark, data_dir, workdir):
    docs, first, _ = _deliveries(spark, data_dir)
    table = PeriodSummary(fresh_table_name("replay_case"), os.path.join(workdir, "summary"))
    landing = os.path.join(workdir, "landing")
    _land(first, landing)
    refresh_store_day_summary(spark, landing, table, os.path.join(workdir, "cp"))
    once = _rows(table.read(spark))
    files = spark.table(table.name).inputFiles()
    assert files
    refresh_store_day_summary(spark, landing, table, os.path.join(workdir, "cp"))
    assert spark.table(table.name).inputFiles() == files
    assert _rows(table.read(spark)) == once


DAYS = "store string, sale_day date, sales long, lines long, revenue decimal(33,2)"


def _day(store, day, sales):
    return store, day and datetime.date.fromisoformat(day), sales, 2 * sales, Decimal(sales)


def _summary(spark, workdir, *batches):
    table = PeriodSummary(fresh_table_name("months_case"), os.path.join(workdir, "summary"))
    for number, rows in enumerate(batches):
        table.add(spark, spark.createDataFrame(rows, DAYS), number)
    return table


def test_a_batch_reads_and_writes_only_its_months(spark, workdir):
    table = _summary(spark, workdir, [_day("a", "2024-01-05", 1), _day("a", "2024-02-01", 2), _day(None, None, 3)],
                     [_day("a", "2024-02-01", 5), _day("b", "2024-02-29", 1), _day("a", "2024-03-01", 1)])
    assert table.written(spark, ["2024-01", "2024-02", "2024-03", "none", "2030-01"]) == {
        "2024-01": 0, "2024-02": 1, "2024-03": 1, "none": 0}
    assert _rows(table.read(spark)) == _rows(spark.createDataFrame(
        [_day("a", "2024-01-05", 1), _day("a", "2024-02-01", 7), _day("b", "2024-02-29", 1), _day("a", "2024-03-01", 1),
         _day(None, None, 3)], DAYS))
    february = spark.table(table.name).where("period = '2024-02'")
    assert {f.split("/")[-2] for f in february.inputFiles()} == {"period=2024-02"}


def test_a_batch_stopped_between_two_months_is_completed_once(spark, workdir):
    both = [_day("a", "2024-01-05", 1), _day("a", "2024-02-01", 2)]
    table = _summary(spark, workdir, both, both[:1])  # the second batch was stopped after its first month
    for _ in range(2):
        table.add(spark, spark.createDataFrame(both, DAYS), 1)
        assert _rows(table.read(spark)) == _rows(spark.createDataFrame([_day("a", "2024-01-05", 2), _day("a", "2024-02-01", 4)], DAYS))


def test_an_empty_batch_gives_an_empty_summary(spark, workdir):
    assert _summary(spark, workdir, []).read(spark).collect() == []


def test_a_refresh_restarted_after_publishing_keeps_its_totals(spark, data_dir, workdir):
    docs, first, later = _deliveries(spark, data_dir)
    table = PeriodSummary(fresh_table_name("restart_case"), os.path.join(workdir, "summary"))
    landing, checkpoint = os.path.join(workdir, "landing"), os.path.join(workdir, "cp")
    _land(first, landing)
    refresh_store_day_summary(spark, landing, table, checkpoint)
    # As after a stop between publishing the batch and noting its end.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    _land(later, landing)
    refresh_store_day_summary(spark, landing, table, checkpoint)
    assert _rows(table.read(spark)) == _rows(sales.daily_store_revenue(docs))


def test_only_summary_columns_are_deduplicated(spark, workdir, monkeypatch):
    # Made up: a sale twice in one batch, once more in the next, and sales without a store, a date, lines or an id.
    paper, buyer = ("paper", None, Decimal("1.50"), 2), (None, "buyer@example.com", None, None, None)
    noon = datetime.datetime(2024, 2, 29, 12)
    rows = {"1": ("1", noon, " Rome", buyer, [paper], None, None, None), "2": ("2", noon, "rome", buyer, None, None, None, None),
            "3": ("3", None, None, None, None, None, None, None), None: (None, noon, None, buyer, [paper, paper], None, None, None)}
    landing, seen = os.path.join(workdir, "landing"), []
    table = PeriodSummary(fresh_table_name("odd_case"), os.path.join(workdir, "summary"))
    monkeypatch.setattr(sales_stream, "store_day_revenue", lambda batch: seen.append(batch.columns) or sales.store_day_revenue(batch))
    for ids in (["1", "1", "2", None], ["1", "3", None]):
        spark.createDataFrame([rows[i] for i in ids], SALE_DOCUMENT).write.mode("append").parquet(landing)
        refresh_store_day_summary(spark, landing, table, os.path.join(workdir, "cp"))
    assert seen == [["_id", "storeLocation", "saleDate", "lines", "sale_total"]] * 2
    assert _rows(table.read(spark)) == _rows(sales.daily_store_revenue(spark.createDataFrame(list(rows.values()), SALE_DOCUMENT)))
