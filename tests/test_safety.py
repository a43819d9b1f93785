"""Stored data survives bad inputs, and checks hold whichever columns are read."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest

from recordsync.operators.relations import lookup_scalar
from recordsync.operators.snapshot import assert_key, ensure_separate
from recordsync.plans import deliveries, employee, sales
from recordsync.sinks.writers import write_upsert

RUN_AT = datetime.datetime(2027, 1, 5)


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def stored(spark, root, workdir):
    path = os.path.join(workdir, "v1")
    employee.sync_employees(spark, root, path, None, RUN_AT)
    return path


def test_unfinished_snapshots_are_refused(spark, root, stored, workdir):
    empty, half, target = (os.path.join(workdir, x) for x in ("empty", "half", "v2"))
    os.mkdir(empty)
    shutil.copytree(stored, half, ignore=shutil.ignore_patterns("*_SUCCESS*"))
    for bad in (empty, half):
        with pytest.raises(ValueError, match="not written to its end"):
            employee.sync_employees(spark, root, target, bad, RUN_AT)
    with pytest.raises(FileNotFoundError):
        employee.sync_employees(spark, root, target, os.path.join(workdir, "none"), RUN_AT)
    assert not os.path.exists(target)


@pytest.fixture
def plain_files(root, workdir):
    """The tables, with the stored collection as a folder that Spark did not write."""
    tables = os.path.join(workdir, "tables")
    os.makedirs(os.path.join(tables, "employee_snapshot.parquet"))
    for name in os.listdir(root):
        if name != "employee_snapshot.parquet":
            os.symlink(os.path.join(root, name), os.path.join(tables, name))
    shutil.copyfile(os.path.join(root, "employee_snapshot.parquet"), os.path.join(tables, "employee_snapshot.parquet", "part-000-0.parquet"))
    return tables


@pytest.mark.parametrize("job", [
    employee.earliest_hires_top5_job,
    employee.employee_changed_fields_job,
    employee.employee_change_feed_job,
    deliveries.employee_history_job,
    deliveries.employee_history_at_job,
    employee.employee_joiners_job,
    employee.employee_leavers_job,
    employee.employee_refresh_job,
    deliveries.employee_sync_second_run_job,
    employee.employee_sync_job,
    employee.employee_sync_summary_job,
    employee.employee_upsert_job,
])
def test_collections_of_plain_files_are_read(spark, root, plain_files, job):
    def rows(tables):
        return sorted(map(repr, job(spark, tables).collect()))
    assert rows(plain_files) == rows(root) != []


def test_plain_files_beside_a_running_write_are_refused(spark, root, plain_files, workdir):
    os.mkdir(os.path.join(plain_files, "employee_snapshot.parquet", "_temporary"))
    with pytest.raises(ValueError, match="not written to its end"):
        employee.sync_employees(spark, root, os.path.join(workdir, "v2"), employee.snapshot_path(plain_files), RUN_AT)


def test_every_spelling_of_the_previous_location_is_refused(spark, root, stored):
    before = spark.read.parquet(stored).count()
    for target in (os.path.relpath(stored), f"file://{stored}", f"{stored}/next", f"{stored}/../v1", os.path.dirname(stored)):
        with pytest.raises(ValueError, match="overlaps"):
            employee.sync_employees(spark, root, target, stored, RUN_AT)
    assert spark.read.parquet(stored).count() == before
    ensure_separate(stored, stored + "-next")


def test_repeated_new_keys_leave_the_target_untouched(spark, workdir):
    target = os.path.join(workdir, "kept")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    old.write.parquet(target)
    for keys in ([3, 3], [3, None]):
        with pytest.raises(ValueError, match="repeated key"):
            write_upsert(spark.createDataFrame([(k, "x") for k in keys], "k int, v string"), old, target, ["k"])
    assert spark.read.parquet(target).count() == 2


def test_checks_survive_column_pruning(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    with pytest.raises(Exception, match="repeated key"):
        assert_key(rows, ["k"]).count()
    with pytest.raises(Exception, match="more than one v"):
        lookup_scalar(spark.createDataFrame([(1,)], "k int"), rows, "k", "v", "found").count()
    assert lookup_scalar(spark.createDataFrame([(2,), (3,)], "k int"), rows, "k", "v", "found").count() == 2


def test_line_counts_do_not_depend_on_ansi_mode(spark, root):
    def counts():
        return sorted(map(tuple, sales.sales_document_validation_job(spark, root).collect()))
    before = counts()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert counts() == before
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
