"""People as other systems need them: nested documents, and why somebody is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.plans.employee import ACTIVE_STATUSES, CURRENT_PROFILES_SQL, HrSources, current_profiles, read_hr
from recordsync.session import fresh_location
from recordsync.sinks.writers import write_overwrite
from recordsync.sources.readers import read_table

#: List -> (source column, field), in the order of fields and of sorting.
DOCUMENT_LISTS = {
    "workers": [("Worker_ID", "workdayId"), ("Legal_First_Name", "firstName"), ("Legal_Last_Name", "lastName"), ("Email_Address_WorkEmail", "email")],
    "jobs": [("Hire_Date", "hireDate"), ("Worker_ID", "workdayId"), ("Business_Title", "businessTitle"), ("Employee_Status", "employeeStatusCode"),
             ("Department_ID", "costCenter"), ("Business_Unit_Descr_Short", "segment")],
    "addresses": [("emp_id", "workdayId"), *((c, c) for c in ("address_type", "addline1", "city", "state", "postal_code", "country"))],
}


def sorted_list(fields: list[str]) -> Column:
    """All rows of a group as structs of ``fields``, ascending by each in turn, NULLs last."""
    order = F.struct(*[x for c in fields for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return F.transform(F.sort_array(F.collect_list(F.struct(order.alias("order"), F.struct(*fields).alias("row")))), lambda x: x["row"])


def employee_documents(personal: DataFrame, job: DataFrame, address: DataFrame) -> DataFrame:
    """One document per party id with its worker records, job rows and addresses.

    Rows are reduced to distinct ones before they are gathered, and each list is built
    on its own, so a person's jobs and addresses never multiply.
    """
    people = personal.where("Party_ID is not null")
    owners = people.select(F.col("Party_ID").alias("partyId"), F.col("Worker_ID").alias("_owner")).distinct()
    documents = None
    for name, rows, key in (("workers", people, "Worker_ID"), ("jobs", job, "Worker_ID"), ("addresses", address, "emp_id")):
        columns = DOCUMENT_LISTS[name]
        held = rows.select(*[F.col(source).alias(field) for source, field in columns], *([F.col("Party_ID").alias("partyId")] if name == "workers" else [])).distinct()
        if name != "workers":
            held = held.join(owners, F.col("workdayId") == F.col("_owner")).drop("_owner")
        lists = held.groupBy("partyId").agg(sorted_list([field for _, field in columns]).alias(name))
        documents = lists if documents is None else documents.join(lists, "partyId", "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return documents


def employee_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the nested documents to a collection keyed by party id, read back."""
    target = fresh_location(spark, "employee-documents")
    write_overwrite(employee_documents(*(read_table(spark, root, t) for t in ("worker_personal", "employment_job", "worker_address"))), target)
    return spark.read.parquet(target)


def sync_omissions(hr: HrSources) -> DataFrame:
    """Per worker number without a current profile, the first reason that applies:
    ``no_worker_record``, ``no_party_id``, ``no_job``, ``no_active_job``, or ``other_record``
    when another record of the person gives the profile, named in ``profile_worker_id``."""
    active = F.coalesce(F.col("Employee_Status").isin(list(ACTIVE_STATUSES)), F.lit(False))
    jobs = hr.job.where("Worker_ID is not null").groupBy(F.col("Worker_ID").alias("worker_id")).agg(F.max(active).alias("active"))
    people = hr.personal.where("Worker_ID is not null").select(F.col("Worker_ID").alias("worker_id"), F.col("Party_ID").alias("party_id"), F.lit(True).alias("known"))
    current = current_profiles(hr).select(F.col("partyId").alias("party_id"), F.col("workdayId").alias("profile"))
    workers = people.join(jobs, "worker_id", "full_outer").join(current, "party_id", "left")
    reason = (F.when(F.col("known").isNull(), "no_worker_record").when(F.col("party_id").isNull(), "no_party_id")
              .when(F.col("active").isNull(), "no_job").when(~F.col("active"), "no_active_job").otherwise("other_record"))
    missing = workers.where(F.col("profile").isNull() | (F.col("profile") != F.col("worker_id"))).withColumn("reason", reason)
    return missing.select("worker_id", "party_id", "reason", F.when(F.col("reason") == "other_record", F.col("profile")).alias("profile_worker_id"))


def employee_sync_omissions_job(spark: SparkSession, root: str) -> DataFrame:
    """Worker numbers that the sync gives no profile, with the reason."""
    return sync_omissions(read_hr(spark, root))


# --------------------------------------------------------------------------- reference SQL

def _list_sql(name: str, table: str) -> str:
    columns = DOCUMENT_LISTS[name]
    row = ", ".join(f"'{field}': {source}" for source, field in columns)
    return f"list({{{row}}} ORDER BY {', '.join(f'{source} ASC NULLS LAST' for source, _ in columns)}) AS {name} FROM {table}"


_OWNED_SQL = "(SELECT DISTINCT p.Party_ID AS owner, {columns} FROM {table} t JOIN worker_personal p ON p.Worker_ID = t.{key} WHERE p.Party_ID IS NOT NULL) x"

EMPLOYEE_DOCUMENTS_SQL = f"""
WITH w AS (SELECT Party_ID AS owner, {_list_sql("workers", "worker_personal")} WHERE Party_ID IS NOT NULL GROUP BY Party_ID),
j AS (SELECT owner, {_list_sql("jobs", _OWNED_SQL.format(columns=", ".join("t." + c for c, _ in DOCUMENT_LISTS["jobs"]), table="employment_job", key="Worker_ID"))}
      GROUP BY owner),
a AS (SELECT owner, {_list_sql("addresses", _OWNED_SQL.format(columns=", ".join("t." + c for c, _ in DOCUMENT_LISTS["addresses"]), table="worker_address", key="emp_id"))}
      GROUP BY owner)
SELECT w.owner AS partyId, workers, coalesce(jobs, []) AS jobs, coalesce(addresses, []) AS addresses
FROM w LEFT JOIN j ON j.owner = w.owner LEFT JOIN a ON a.owner = w.owner"""

EMPLOYEE_SYNC_OMISSIONS_SQL = f"""
WITH c AS (SELECT partyId, workdayId FROM ({CURRENT_PROFILES_SQL}) x),
n AS (SELECT Worker_ID AS worker_id FROM worker_personal UNION SELECT Worker_ID FROM employment_job),
r AS (
    SELECT n.worker_id, p.Party_ID AS party_id, c.workdayId AS profile,
           CASE WHEN p.Worker_ID IS NULL THEN 'no_worker_record' WHEN p.Party_ID IS NULL THEN 'no_party_id'
                WHEN NOT EXISTS (SELECT 1 FROM employment_job j WHERE j.Worker_ID = n.worker_id) THEN 'no_job'
                WHEN NOT EXISTS (SELECT 1 FROM employment_job j WHERE j.Worker_ID = n.worker_id AND j.Employee_Status IN ('A', 'L', 'P', 'S'))
                    THEN 'no_active_job' ELSE 'other_record' END AS reason
    FROM n LEFT JOIN worker_personal p ON p.Worker_ID = n.worker_id LEFT JOIN c ON c.partyId = p.Party_ID
    WHERE n.worker_id IS NOT NULL AND n.worker_id NOT IN (SELECT workdayId FROM c))
SELECT worker_id, party_id, reason, CASE WHEN reason = 'other_record' THEN profile END AS profile_worker_id FROM r"""
