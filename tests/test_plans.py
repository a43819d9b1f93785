"""Physical-plan checks: filters and column pruning reach the scans, the
latest-row pick limits rows before its shuffle, and no job runs Python per
row or builds a Cartesian product."""

from __future__ import annotations

import os

import pytest

from recordsync.plans import deliveries, employee, reporting, sales

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture
def plan_text(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain(mode="extended")
        return capsys.readouterr().out
    return text


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_current_profile_pushes_filters_and_prunes(spark, root, plan_text):
    df = employee.employee_current_job(spark, root)
    text = plan_text(df)
    assert "IsNotNull(Party_ID)" in text
    assert "In(Employee_Status, [A,L,P,S])" in text
    physical = text.split("== Physical Plan ==")[1]
    assert "PPID" not in physical
    assert "Supervisory_Org_Descr" not in physical
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [
    employee.employee_current_job, employee.employee_sync_summary_job, employee.employee_changed_fields_job,
    employee.employee_addresses_job, employee.hr_manager_caseload_job, reporting.manager_span_of_control_job,
    sales.sales_line_totals_job, sales.sale_totals_job, sales.sales_daily_store_revenue_job,
    sales.sales_item_revenue_job, sales.sales_top_items_per_store_job, sales.sales_customer_spend_job,
])
def test_no_python_rows_or_cartesian_products(spark, root, job, plan_text):
    text = plan_text(job(spark, root))
    assert not [name for name in FORBIDDEN if name in text]


def test_line_totals_need_no_shuffle(spark, root, plan_text):
    text = plan_text(sales.sales_line_totals_job(spark, root)).split("== Physical Plan ==")[1]
    assert "Exchange" not in text


def test_summaries_aggregate_map_side(spark, root, plan_text):
    text = plan_text(sales.sales_daily_store_revenue_job(spark, root))
    assert "partial_" in text


def test_delivery_differences_read_each_table_once_and_join_nothing(spark, root, plan_text):
    physical = plan_text(deliveries.hr_delivery_differences_job(spark, root)).split("== Physical Plan ==")[1]
    assert physical.count("FileScan") == 4
    assert "Join" not in physical
    assert "Aggregate" not in physical.split("FileScan")[0].rsplit("Exchange", 1)[1]  # scans hold no rows in memory


def test_directory_upserts_do_not_shuffle_the_new_rows_again(spark, root, monkeypatch):
    stored = spark.sparkContext._jsc.getPersistentRDDs
    before, plans, write = set(stored()), [], employee.write_overwrite

    def written(df, target, reads=None):
        write(df, target, reads=reads)
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])

    monkeypatch.setattr(employee, "write_overwrite", written)
    employee.employee_directory_by_party_job(spark, root)
    assert len(plans) == 2
    for plan in plans:
        upsert, kept_rows = plan.split("InMemoryTableScan", 1)
        assert "Exchange" not in upsert and "WindowGroupLimit" in kept_rows
    assert set(stored()) == before


def test_refresh_reads_two_snapshot_fields(spark, root, plan_text):
    text = plan_text(employee.read_created_dates(spark, employee.snapshot_path(root)))
    physical = text.split("== Physical Plan ==")[1]
    assert "ReadSchema: struct<partyId:string,createdDate:string>" in physical


def test_sync_joins_both_sides_without_a_second_shuffle(spark, root, plan_text):
    hr = employee.read_hr(spark, root)
    df = employee.employee_sync(hr, employee.read_snapshot(spark, employee.snapshot_path(root)),
                                employee.DEFAULT_RUN_AT)
    physical = plan_text(df).split("== Physical Plan ==")[1]
    join_at = physical.index("SortMergeJoin")
    # Each side reaches the join straight from its window: no Exchange sits
    # between a Window and the join.
    below = physical[join_at:]
    assert below.count("Exchange hashpartitioning(partyId") + below.count("Exchange hashpartitioning(Party_ID") <= 2


def test_bucketed_sources_join_without_a_shuffle(spark, root, plan_text):
    from recordsync.session import fresh_table_name

    database = fresh_table_name("hr_stage")
    employee.stage_hr(spark, root, database, 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = employee.read_hr_catalog(spark, database)
        pairs = employee.person_job_pairs(staged)
        physical = plan_text(pairs).split("== Physical Plan ==")[1]
        assert "SortMergeJoin" in physical and "Exchange" not in physical
        same = employee.employee_current(staged).exceptAll(employee.employee_current_job(spark, root))
        assert same.isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
