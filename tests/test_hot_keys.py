"""Jobs on tables where one key holds a third of the rows.

The tables are the odd-rows copy with a third of the worker records moved
onto one invented party id, a third of the job rows pointed at one HR
manager and another third at one manager; results must still equal the reference SQL on the same tables.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from recordsync.plans import employee, reporting, sales
from tests.oracle import compare, duckdb_over

HOT_PARTY = "hot-party-made-up-for-the-test"


@pytest.fixture(scope="module")
def hot_root(spark, odd_root, tmp_path_factory):
    source = odd_root
    root = str(tmp_path_factory.mktemp("hot"))
    for name in ("job_family_group", "company_hierarchy", "employee_snapshot", "worker_address"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    personal = spark.read.parquet(os.path.join(source, "worker_personal.parquet"))
    personal = personal.withColumn("Party_ID", F.when(F.col("Worker_ID") % 3 == 0, F.lit(HOT_PARTY))
                                   .otherwise(F.col("Party_ID")))
    job = spark.read.parquet(os.path.join(source, "employment_job.parquet"))
    hot_manager = job.where(F.col("Worker_ID").isNotNull()).agg(F.min("Worker_ID")).first()[0]
    job = job.withColumn("Primary_HR_Manager_Supervisory",
                         F.when(F.xxhash64("Business_Title") % 3 == 0, F.lit(hot_manager))
                         .otherwise(F.col("Primary_HR_Manager_Supervisory")))
    job = job.withColumn("WD_Manager_ID", F.when(F.xxhash64("Business_Title") % 3 == 1, F.lit(hot_manager))
                         .otherwise(F.col("WD_Manager_ID")))
    personal.coalesce(1).write.parquet(os.path.join(root, "worker_personal.dir"))
    job.coalesce(1).write.parquet(os.path.join(root, "employment_job.dir"))
    for name in ("worker_personal", "employment_job"):
        folder = os.path.join(root, f"{name}.dir")
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        shutil.move(os.path.join(folder, part), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", ["employee_current", "duplicate_job_rows", "employee_sync",
                                  "employee_current_count_flags", "hr_manager_caseload", "employee_directory",
                                  "employee_refresh", "employee_directory_by_party"])
def test_hot_keys_keep_results_exact(spark, hot_root, name):
    df = getattr(employee, f"{name}_job")(spark, hot_root)
    problem = compare(df, duckdb_over(hot_root), getattr(employee, f"{name.upper()}_SQL"))
    assert problem is None, problem


@pytest.mark.parametrize("name", ["reporting_chain_depth", "reporting_tree_size", "reporting_cycles",
                                  "manager_span_of_control"])
def test_hot_manager_keeps_reporting_exact(spark, hot_root, name):
    df = getattr(reporting, f"{name}_job")(spark, hot_root)
    problem = compare(df, duckdb_over(hot_root), getattr(reporting, f"{name.upper()}_SQL"))
    assert problem is None, problem


@pytest.fixture(scope="module")
def copied_root(spark, odd_root, tmp_path_factory):
    """Sales documents where one document's copies are a third of all rows."""
    root = str(tmp_path_factory.mktemp("copies"))
    docs = spark.read.parquet(os.path.join(odd_root, "sale_documents.parquet"))
    one = docs.where(F.col("items").isNotNull()).orderBy("_id").limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(docs.count() // 2))).alias("_n")).drop("_n")
    docs.unionByName(copies).repartition(6).write.parquet(os.path.join(root, "sale_documents.dir"))
    folder = os.path.join(root, "sale_documents.dir")
    spark.read.parquet(folder).coalesce(1).write.parquet(os.path.join(root, "single.dir"))
    part = next(f for f in os.listdir(os.path.join(root, "single.dir")) if f.endswith(".parquet"))
    shutil.move(os.path.join(root, "single.dir", part), os.path.join(root, "sale_documents.parquet"))
    return root


@pytest.mark.parametrize("name", ["sales_dedup_documents", "sale_totals", "sales_daily_store_revenue",
                                  "sales_item_revenue", "sales_customer_spend", "sales_document_validation",
                                  "store_distinct_customers", "sales_top_items_per_store"])
def test_a_large_group_of_copies_keeps_sales_exact(spark, copied_root, name):
    df = getattr(sales, f"{name}_job")(spark, copied_root)
    problem = compare(df, duckdb_over(copied_root), getattr(sales, f"{name.upper()}_SQL"))
    assert problem is None, problem
