"""The command-line jobs, run in-process."""

from __future__ import annotations

import json
import os

from recordsync.__main__ import main


def test_sync_command_reports_tombstones(spark, data_dir, workdir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(workdir, "v1")
    assert main(["sync", "--root", root, "--previous", os.path.join(root, "employee_snapshot.parquet"),
                 "--target", target, "--run-at", "2027-01-05T06:00:00"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    written = spark.read.parquet(target)
    assert report["tombstones"] == written.where("isDeleted").count() > 0
    assert {r.updatedDate for r in written.select("updatedDate").distinct().collect()} == {
        "2027-01-05 06:00:00.000000"}


def test_validation_command_writes_a_report(spark, data_dir, workdir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(workdir, "report")
    assert main(["validate-hr", "--root", root, "--target", target]) == 0
    checks = {r.check for r in spark.read.parquet(target).collect()}
    assert "job_orphan_worker" in checks and len(checks) == 11
