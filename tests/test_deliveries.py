"""Repeated syncs, version histories and differences between deliveries.

All rows here are made up for the tests."""

from __future__ import annotations

import datetime
import json
import os
import shutil

import pytest

from recordsync.__main__ import main
from recordsync.operators.history import extend_history, read_history, version_schema, versions_at
from recordsync.plans import deliveries, employee
from recordsync.plans.employee import Collection
from recordsync.session import fresh_table_name

FIRST, SECOND, THIRD = (datetime.datetime(2027, month, 5) for month in (1, 2, 3))


def state(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, v string, w int, updatedDate string")


def versions(spark, path, like):
    found = read_history(spark, path, version_schema(like.schema, "k", ["v", "w"]))
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2])


def test_history_of_changes_returns_and_new_keys(spark, workdir):
    path = os.path.join(workdir, "history")
    start = state(spark, ("a", "x", 1, "t0"), ("b", None, None, "t00"), ("c", "", 3, "t0"))
    assert extend_history(path, start, "k", ["v", "w"], None)
    assert extend_history(path, state(spark, ("a", "y", 1, "t1"), ("b", None, None, "t1"), ("c", None, 3, "t1"), ("d", "n", 4, "t1")), "k", ["v", "w"], FIRST)
    last = state(spark, ("a", "x", 1, "t2"), ("b", None, None, "t2"), ("d", "n", 4, "t2"))
    assert extend_history(path, last, "k", ["v", "w"], SECOND)
    want = [("a", 1, "x", 1, "t0", "t1"), ("a", 2, "y", 1, "t1", "t2"), ("a", 3, "x", 1, "t2", None), ("b", 1, None, None, "t00", None),
            ("c", 1, "", 3, "t0", "t1"), ("c", 2, None, 3, "t1", None), ("d", 1, "n", 4, "t1", None)]
    assert versions(spark, path, start) == want
    for run_at in (None, FIRST, SECOND):
        assert not extend_history(path, start, "k", ["v", "w"], run_at)
    assert versions(spark, path, start) == want
    with pytest.raises(ValueError, match="later run"):
        extend_history(path, start, "k", ["v", "w"], datetime.datetime(2027, 1, 20))


def test_versions_at_a_time(spark):
    history = spark.createDataFrame([("a", 1, "t0", "t2"), ("a", 2, "t2", None), ("b", 1, "t1", None)], "k string, version int, valid_from string, valid_to string")
    for at, want in {"s": [], "t0": [("a", 1)], "t1": [("a", 1), ("b", 1)], "t2": [("a", 2), ("b", 1)]}.items():
        assert sorted(tuple(r)[:2] for r in versions_at(history, at).collect()) == want


def test_unfinished_history_runs_are_repeated(spark, workdir):
    path = os.path.join(workdir, "history")
    first, second = state(spark, ("a", "x", 1, "t1")), state(spark, ("a", "y", 1, "t2"))
    extend_history(path, first, "k", ["v", "w"], FIRST)
    before = os.listdir(path)
    extend_history(path, second, "k", ["v", "w"], SECOND)
    run = next(x for x in os.listdir(path) if x not in before)
    half = os.path.join(workdir, "half")
    shutil.copytree(path, half)
    os.remove(os.path.join(half, run, "_SUCCESS"))
    assert len(versions(spark, half, first)) == 1
    assert extend_history(half, second, "k", ["v", "w"], SECOND)
    assert versions(spark, half, first) == versions(spark, path, first)


def test_repeated_keys_are_refused(spark, workdir):
    with pytest.raises(Exception, match="repeated key"):
        extend_history(os.path.join(workdir, "h"), state(spark, ("a", "x", 1, "t"), ("a", "y", 1, "t")), "k", ["v", "w"], FIRST)


def test_second_run_leaves_the_first_result_and_repeats_alike(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first, second = deliveries.sync_twice(spark, root)
    assert any(name.endswith(".json.gz") for name in os.listdir(first.path.removeprefix("file:")))
    stored = employee.read_collection(spark, first)
    assert stored.exceptAll(employee.employee_sync_job(spark, root)).isEmpty()
    again = Collection(second.path + "-again", "json")
    report = employee.sync_collection(deliveries.deliveries(spark, root)[1], again, first, deliveries.NEXT_RUN_AT)
    rows = employee.read_collection(spark, again)
    assert report.tombstones == rows.where("isDeleted").count() > 0
    assert rows.exceptAll(employee.read_collection(spark, second)).isEmpty() and rows.count() == employee.read_collection(spark, second).count()


def test_damaged_json_collections_are_refused(spark, data_dir, workdir):
    root, path = os.path.join(data_dir, "sf0.001"), os.path.join(workdir, "json")
    employee.sync_collection(employee.read_hr(spark, root), Collection(path, "json"), None, FIRST)
    with open(os.path.join(path, "part-x.json"), "w") as f:
        f.write('{"partyId": "made-up", "workdayId"')
    with pytest.raises(Exception, match="MALFORMED"):
        employee.sync_collection(employee.read_hr(spark, root), Collection(path + "2", "json"), Collection(path, "json"), SECOND)


def test_sync_command_reads_the_catalog_and_extends_a_history(spark, data_dir, workdir, capsys):
    root, database = os.path.join(data_dir, "sf0.001"), fresh_table_name("hr")
    assert main(["stage", "--root", root, "--database", database, "--buckets", "2"]) == 0
    history, targets = os.path.join(workdir, "history"), [os.path.join(workdir, x) for x in ("v1", "v2")]
    common = ["--database", database, "--format", "json", "--option", "compression=gzip", "--history", history]
    assert main(["sync", *common, "--target", targets[0], "--run-at", "2027-01-05"]) == 0
    assert main(["sync", *common, "--target", targets[1], "--run-at", "2027-02-05", "--previous", targets[0], "--previous-format", "json"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"target": targets[1], "tombstones": 0}
    rows = deliveries.employee_history(spark, history)
    assert rows.count() == spark.read.json(targets[1]).count() and rows.where("version > 1 or valid_to is not null").isEmpty()


def test_upsert_with_repeated_stored_keys_keeps_the_target(spark, data_dir, workdir):
    root, previous, target = os.path.join(data_dir, "sf0.001"), os.path.join(workdir, "twice"), os.path.join(workdir, "kept")
    stored = spark.read.parquet(os.path.join(root, "employee_snapshot.parquet"))
    stored.unionByName(stored).write.parquet(previous)
    assert main(["upsert", "--root", root, "--previous", os.path.join(root, "employee_snapshot.parquet"), "--target", target]) == 0
    rows = spark.read.parquet(target).count()
    with pytest.raises(ValueError, match="repeated key"):
        main(["upsert", "--root", root, "--previous", previous, "--target", target])
    assert spark.read.parquet(target).count() == rows > 0


def test_refresh_refuses_an_unfinished_collection(spark, data_dir, workdir):
    root, empty, target = os.path.join(data_dir, "sf0.001"), os.path.join(workdir, "empty"), os.path.join(workdir, "v2")
    os.mkdir(empty)
    with pytest.raises(ValueError, match="not written to its end"):
        main(["refresh", "--root", root, "--previous", empty, "--target", target])
    assert not os.path.exists(target)


def test_row_differences_count_copies(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "k int, v string, w double")
    before = rows((1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (2, None, 2.0), (3, "x", None), (None, "n", 0.0), (5, "p", 1.0), (5, "q", 1.0))
    after = rows((1, "a", 1.0), (2, None, 2.0), (3, None, None), (None, "n", 0.0), (None, "n", 0.0), (4, "new", 1.0), (5, "q", 1.0), (5, "p", 1.0))
    found = {tuple(r) for r in deliveries.row_differences(before, after, "k").collect()}
    assert found == {(1, 2, 0), (3, 1, 1), (None, 0, 1), (4, 0, 1)}
    assert {(k, b, a) for k, a, b in found} == {tuple(r) for r in deliveries.row_differences(after, before, "k").collect()}


def test_row_differences_of_odd_values(spark):
    """A NULL in another column differs; zeros of either sign, NaNs, column order and wider numbers don't."""
    nan, empty = float("nan"), (None,) * 4
    before = spark.createDataFrame([(1, "a", None, 0.0), (2, "", None, nan), (3, "a", None, 1.0), empty], "k int, v string, u string, w double")
    after = spark.createDataFrame([(-0.0, None, "a", 1), (nan, None, "", 2), (1.0, "a", None, 3), empty, empty], "w double, u string, v string, k long")
    assert {tuple(r) for r in deliveries.row_differences(before, after, "k").collect()} == {(3, 1, 1), (None, 0, 1)}


def test_headcount_bridge_adds_up(spark):
    before = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", None), ("d", "y"), ("e", None)], "partyId string, segment string")
    after = spark.createDataFrame([("a", "x"), ("b", None), ("c", "x"), ("e", None), ("f", "z")], "partyId string, segment string")
    found = {r[0]: tuple(r)[1:] for r in deliveries.headcount_bridge(before, after).collect()}
    assert found == {"x": (2, 0, 1, 1, 0, 2), None: (2, 0, 1, 1, 0, 2), "y": (1, 0, 0, 0, 1, 0), "z": (0, 1, 0, 0, 0, 1)}
