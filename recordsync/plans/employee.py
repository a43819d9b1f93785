"""Employee records: current profile per person, sync, refresh, directory.

The HR source has three tables: worker records (``worker_personal``), job
rows (``employment_job``, several per worker over time) and a job-profile to
job-family-group lookup (``job_family_group``).  The employee collection
(``employee_snapshot``) holds one record per person (``partyId``) as the last
sync left it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.functions.columns import flag_equal, run_text, run_timestamp
from recordsync.operators.dedupe import latest_per_key, spread_rank
from recordsync.operators.relations import (
    flag_more_than,
    flag_reference_exists,
    pair_counts,
    reference_counts,
    resolve_roles,
    role_fan_out,
)
from recordsync.operators.shaping import first_rows, project_list
from recordsync.operators.snapshot import empty_like, ensure_complete, ensure_separate, reconcile, stamp_live, upsert_rows
from recordsync.session import fresh_location
from recordsync.sinks.writers import write_append, write_bucketed, write_overwrite, write_upsert
from recordsync.sources.readers import read_table, scan_documents, scan_path, scan_table
from recordsync.sources.schemas import EMPLOYEE_DOCUMENT, EMPLOYEE_RECORD, PROFILE_COLUMNS

log = logging.getLogger(__name__)

#: Run time used when the caller gives none, so that reruns are reproducible.
#: A scheduled sync passes the real start time of its run.
DEFAULT_RUN_AT = datetime(2027, 1, 5, 6, 0, 0)

#: Job status codes that count as an active job.
ACTIVE_STATUSES = ("A", "L", "P", "S")

#: Source column -> profile field, in profile order.
PROFILE_SOURCE = [
    ("Party_ID", "partyId"),
    ("Worker_ID", "workdayId"),
    ("Guid", "guid"),
    ("Legal_First_Name", "firstName"),
    ("Legal_Last_Name", "lastName"),
    ("Preferred_First_Name", "preferredFirstName"),
    ("Preferred_Last_Name", "preferredLastName"),
    ("Email_Address_WorkEmail", "email"),
    ("Management_Level_Descr", "managementLevel"),
    ("Department_ID", "costCenter"),
    ("Sub_Line_Of_Service_1_Name", "constCenterLevel4"),
    ("Business_Unit_Descr_Short", "segment"),
    ("Employee_Status_Descr", "employeeStatus"),
    ("Employee_Status", "employeeStatusCode"),
    ("Business_Title", "businessTitle"),
    ("Employee_Type_Descr", "employeeType"),
    ("Line_of_Service_Descr", "globalLOS"),
    ("Hire_Date", "hireDate"),
    ("Job_Profile_Descr", "jobProfile"),
    ("Job_Profile_Level_Descr", "jobLevel"),
    ("Job_Family_Descr", "jobFamily"),
    ("Location_ID", "location"),
    ("WD_Position_Time_Type_ID", "positionTimeTypeId"),
    ("WD_Coach_ID", "coachId"),
    ("Primary_HR_Manager_Supervisory", "hrManagerId"),
    ("Job_Family_Group_ID", "jobFamilyGroup"),
]
PERSON_SOURCE = ["Worker_ID", "Party_ID", "Guid", "Legal_First_Name", "Legal_Last_Name",
                 "Preferred_First_Name", "Preferred_Last_Name", "Email_Address_WorkEmail"]
CANDIDATE_COLUMNS = [dst for _, dst in PROFILE_SOURCE]
FLAG_COLUMNS = ["isRelationshipLeader", "isTalentConsultant"]


# --------------------------------------------------------------------------- sources

@dataclass
class HrSources:
    """The three HR source tables."""

    personal: DataFrame
    job: DataFrame
    family: DataFrame


def read_hr(spark: SparkSession, root: str) -> HrSources:
    """Read the HR source tables by name."""
    return HrSources(read_table(spark, root, "worker_personal"),
                     read_table(spark, root, "employment_job"),
                     read_table(spark, root, "job_family_group"))


def stage_hr(spark: SparkSession, root: str, database: str, buckets: int) -> None:
    """Stage the HR sources as catalog tables in ``database``, worker records
    and job rows bucketed by ``Worker_ID``.

    Done once per delivery, it lets every later job join the two on
    ``Worker_ID`` bucket by bucket instead of shuffling both.  The lookup is
    small and is copied as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in ("worker_personal", "employment_job"):
        write_bucketed(read_table(spark, root, name), f"{database}.{name}", ["Worker_ID"], buckets)
    read_table(spark, root, "job_family_group").write.saveAsTable(f"{database}.job_family_group")


def read_hr_catalog(spark: SparkSession, database: str) -> HrSources:
    """The HR sources from catalog tables (for example as staged by :func:`stage_hr`)."""
    return HrSources(spark.table(f"{database}.worker_personal"), spark.table(f"{database}.employment_job"),
                     spark.table(f"{database}.job_family_group"))


def read_hr_tables(spark: SparkSession, personal: str, job: str, family: str) -> HrSources:
    """The HR sources from catalog tables of any name."""
    return HrSources(scan_table(spark, personal), scan_table(spark, job), scan_table(spark, family))


def snapshot_path(root: str) -> str:
    """Where the stored employee collection lies below ``root``."""
    return f"{root.rstrip('/')}/employee_snapshot.parquet"


@dataclass(frozen=True)
class Collection:
    """Where a stored collection lies, and the format and options of its files."""

    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def read_collection(spark: SparkSession, stored: Collection) -> DataFrame:
    """A stored employee collection with its fixed schema, without ``_id``.

    A missing, unreadable or half-written location raises: it is never taken as
    empty.  So does a text file with a record that does not fit the schema.
    """
    ensure_complete(stored.path)
    return scan_documents(spark, stored.path, EMPLOYEE_DOCUMENT, stored.fmt, {"mode": "FAILFAST", **stored.options}).drop("_id")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The employee collection stored as Parquet files at ``path``."""
    return read_collection(spark, Collection(path))


# --------------------------------------------------------------------------- current profile

def profile_candidates(hr: HrSources) -> DataFrame:
    """Active jobs of people with a party id, with their job family group.

    Both filters reach the Parquet scans.  A profile with two family groups
    gives two candidates, which the tie-break orders.
    """
    people = hr.personal.where(F.col("Party_ID").isNotNull()).select(*PERSON_SOURCE)
    jobs = hr.job.where(F.col("Employee_Status").isin(list(ACTIVE_STATUSES)))
    pairs = people.join(jobs, "Worker_ID")
    families = hr.family.select("Job_Profile_ID", "Job_Family_Group_ID")
    with_family = pairs.join(families, "Job_Profile_ID", "left")
    return with_family.select(*[F.col(src).alias(dst) for src, dst in PROFILE_SOURCE])


def _tie_break(first: list[Column]) -> list[Column]:
    rest = [c for c in CANDIDATE_COLUMNS
            if c not in ("partyId", "hireDate", "workdayId", "businessTitle")]
    return first + [F.col("workdayId").desc(), F.col("businessTitle").desc_nulls_last()] + \
        [F.col(c).asc_nulls_last() for c in rest]


def latest_hire_order() -> list[Column]:
    """Latest hire first (undated jobs last), then the higher worker id, then
    the title descending, then every other field ascending: a total order."""
    return _tie_break([F.col("hireDate").desc_nulls_last()])


def undated_first_order() -> list[Column]:
    """As ``latest_hire_order``, except that an undated job wins over dated ones."""
    return _tie_break([F.col("hireDate").desc_nulls_first()])


def current_profiles(hr: HrSources, order: list[Column] | None = None) -> DataFrame:
    """One current profile per ``partyId``, without role flags."""
    return latest_per_key(profile_candidates(hr), ["partyId"], order or latest_hire_order())


def with_self_reference_flags(df: DataFrame) -> DataFrame:
    """Role flags true when the person is their own coach / HR manager."""
    return df.withColumns({
        "isRelationshipLeader": flag_equal("coachId", "workdayId"),
        "isTalentConsultant": flag_equal("hrManagerId", "workdayId"),
    })


#: Role-flag rules: the person is their own coach / HR manager ("self"),
#: more than one job row names them ("count"), or their coach / HR manager is
#: a current person ("exists").
ROLE_FLAG_RULES = ("self", "count", "exists")


def with_role_flags(current: DataFrame, job: DataFrame, rule: str = "self") -> DataFrame:
    """Add ``isRelationshipLeader`` and ``isTalentConsultant`` by one rule."""
    if rule == "self":
        return with_self_reference_flags(current)
    if rule == "count":
        return with_count_flags(current, job)
    if rule == "exists":
        flagged = flag_reference_exists(current, "coachId", current, "workdayId", "isRelationshipLeader")
        return flag_reference_exists(flagged, "hrManagerId", current, "workdayId", "isTalentConsultant")
    raise ValueError(f"role_flags must be one of {ROLE_FLAG_RULES}, not {rule!r}")


def employee_current(hr: HrSources, role_flags: str = "self") -> DataFrame:
    """Current profile per person; role flags by self-reference unless another
    rule is asked for."""
    return with_role_flags(current_profiles(hr), hr.job, role_flags).select(*PROFILE_COLUMNS)


def employee_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per person, self-reference role flags."""
    return employee_current(read_hr(spark, root))


def job_reference_counts(job: DataFrame) -> DataFrame:
    """Per worker id, the job rows (with a worker) naming it as coach / HR manager."""
    return reference_counts(job.where(F.col("Worker_ID").isNotNull()),
                            {"coach_rows": "WD_Coach_ID", "hr_rows": "Primary_HR_Manager_Supervisory"})


def with_count_flags(df: DataFrame, job: DataFrame, key: str = "workdayId") -> DataFrame:
    """Role flags true when more than one job row names the person in the role."""
    counts = job_reference_counts(job)
    joined = df.join(counts, df[key] == counts["id"], "left")
    return joined.withColumns({
        "isRelationshipLeader": flag_more_than(F.col("coach_rows")),
        "isTalentConsultant": flag_more_than(F.col("hr_rows")),
    }).drop("id", "coach_rows", "hr_rows")


def employee_current_count_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per person, role flags by report count."""
    hr = read_hr(spark, root)
    return with_count_flags(current_profiles(hr), hr.job).select(*PROFILE_COLUMNS)


def duplicate_job_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Active-job candidates that lose the current-profile pick, with their place.

    The places are numbered with a range-partitioned rank, so a person with
    a very large number of job rows is spread over many tasks.
    """
    ranked = spread_rank(profile_candidates(read_hr(spark, root)), ["partyId"], latest_hire_order())
    losers = ranked.where(F.col("position") > 1)
    return losers.select("partyId", F.col("position").cast("int"), "workdayId", "hireDate", "businessTitle",
                         "jobFamilyGroup")


def hr_manager_caseload_job(spark: SparkSession, root: str) -> DataFrame:
    """People per HR manager and their share of everyone with an HR manager.

    The per-manager counts are a partial aggregate (the hot manager costs one
    row per task); the total is a scalar subquery over those counts.
    """
    current = current_profiles(read_hr(spark, root))
    per_manager = (current.where(F.col("hrManagerId").isNotNull())
                   .groupBy(F.col("hrManagerId").alias("hr_manager_id"))
                   .agg(F.count(F.lit(1)).alias("employees")))
    total = per_manager.agg(F.sum("employees")).scalar()
    return per_manager.withColumn("share", F.col("employees").cast("double") / total.cast("double"))


def headcount_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Current people per business unit and location."""
    current = current_profiles(read_hr(spark, root))
    return current.groupBy("segment", "location").agg(F.count(F.lit(1)).alias("headcount"))


def employee_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles with every postal address of their worker."""
    current = current_profiles(read_hr(spark, root)).select("partyId", "workdayId")
    addresses = read_table(spark, root, "worker_address")
    joined = current.join(addresses, current["workdayId"] == addresses["emp_id"])
    return joined.select("partyId", "workdayId", "address_type", "addline1", "city", "state",
                         "postal_code", "country")


def role_reference_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per worker record, the job rows naming it as coach and as HR manager."""
    hr = read_hr(spark, root)
    counts = job_reference_counts(hr.job)
    workers = hr.personal.select("Worker_ID")
    joined = workers.join(counts, workers["Worker_ID"] == counts["id"], "left")
    return joined.select("Worker_ID",
                         F.coalesce("coach_rows", F.lit(0)).cast("bigint").alias("coach_rows"),
                         F.coalesce("hr_rows", F.lit(0)).cast("bigint").alias("hr_rows"))


def shared_party_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Party ids carried by two or more worker records, with their worker ids."""
    personal = read_table(spark, root, "worker_personal").where(F.col("Party_ID").isNotNull())
    grouped = personal.groupBy(F.col("Party_ID").alias("partyId")).agg(
        F.count(F.lit(1)).alias("workers"), F.array_sort(F.collect_list("Worker_ID")).alias("worker_ids"))
    return grouped.where(F.col("workers") >= 2)


def distinct_people_job(spark: SparkSession, root: str) -> DataFrame:
    """One worker record per person: the smallest worker id carrying the party id."""
    personal = read_table(spark, root, "worker_personal").where(F.col("Party_ID").isNotNull())
    return personal.groupBy(F.col("Party_ID").alias("partyId")).agg(F.min("Worker_ID").alias("workdayId"))


# --------------------------------------------------------------------------- sync

@dataclass
class SyncReport:
    """What a sync wrote."""

    target: str
    tombstones: int


def employee_sync(hr: HrSources, previous: DataFrame | None, run_at: datetime,
                  role_flags: str = "self") -> DataFrame:
    """Current profiles stamped with audit times plus tombstones for people
    gone from the source: the complete next version of the collection."""
    spark = hr.personal.sparkSession
    prev = previous if previous is not None else empty_like(spark, EMPLOYEE_RECORD)
    current = employee_current(hr, role_flags)
    out = reconcile(current, prev.select(*EMPLOYEE_RECORD.fieldNames()), "partyId",
                    PROFILE_COLUMNS, F.lit(run_text(run_at)))
    return out.select(*EMPLOYEE_RECORD.fieldNames())


def sync_collection(hr: HrSources, target: Collection, previous: Collection | None, run_at: datetime,
                    role_flags: str = "self") -> SyncReport:
    """Write the next version of the employee collection to ``target``.

    The previous version (``None`` for a first load) is left untouched; live rows and
    tombstones go out in one write.  Both may have any file format.  A stopped
    run is repeated as is: it overwrites ``target`` again.
    """
    spark = hr.personal.sparkSession
    ensure_separate(previous.path if previous else None, target.path)
    stored = read_collection(spark, previous) if previous else None
    rows = employee_sync(hr, stored, run_at, role_flags)
    write_overwrite(rows, target.path, target.fmt, target.options, reads=previous.path if previous else None)
    tombstones = read_collection(spark, target).where(F.col("isDeleted")).count()
    log.info("employee sync wrote %s with %d tombstones", target.path, tombstones)
    return SyncReport(target.path, tombstones)


def sync_employees(spark: SparkSession, root: str, target: str, previous_path: str | None,
                   run_at: datetime, role_flags: str = "self") -> SyncReport:
    """:func:`sync_collection` for source tables below ``root`` and collections
    stored as Parquet files."""
    return sync_collection(read_hr(spark, root), Collection(target), Collection(previous_path) if previous_path else None,
                           run_at, role_flags)


def employee_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the sync against the stored collection into a new location and read it back."""
    target = fresh_location(spark, "employee")
    sync_employees(spark, root, target, snapshot_path(root), DEFAULT_RUN_AT)
    return spark.read.schema(EMPLOYEE_RECORD).parquet(target)


def employee_sync_summary(hr: HrSources, previous: DataFrame) -> DataFrame:
    """How many people the sync adds, keeps, brings back, removes and leaves removed."""
    current = current_profiles(hr).select("partyId", F.lit(True).alias("_live"))
    prev = previous.select("partyId", F.col("isDeleted").alias("_was_deleted"))
    joined = current.join(prev, "partyId", "full_outer")
    live = F.coalesce(F.col("_live"), F.lit(False))
    stored = F.col("_was_deleted").isNotNull()
    category = (F.when(live & ~stored, "new")
                .when(live & ~F.col("_was_deleted"), "kept")
                .when(live, "returned")
                .when(~F.col("_was_deleted"), "removed")
                .otherwise("still_removed"))
    counts = joined.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("people"))
    spark = hr.personal.sparkSession
    every = spark.createDataFrame([(c,) for c in ("new", "kept", "returned", "removed", "still_removed")],
                                  "category string")
    return every.join(counts, "category", "left").select(
        "category", F.coalesce("people", F.lit(0)).cast("bigint").alias("people"))


def employee_sync_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """People the sync adds, keeps, brings back, removes and leaves removed."""
    return employee_sync_summary(read_hr(spark, root), read_snapshot(spark, snapshot_path(root)))


def employee_leavers_job(spark: SparkSession, root: str) -> DataFrame:
    """Live stored records whose person left the source: this run's new tombstones."""
    current = current_profiles(read_hr(spark, root)).select("partyId")
    previous = read_snapshot(spark, snapshot_path(root)).where(~F.col("isDeleted"))
    gone = previous.join(current, "partyId", "left_anti")
    return gone.select("partyId", "workdayId", "firstName", "lastName", "email", "createdDate")


def employee_joiners_job(spark: SparkSession, root: str) -> DataFrame:
    """Current people with no record in the collection, deleted or not."""
    current = current_profiles(read_hr(spark, root))
    stored = read_snapshot(spark, snapshot_path(root)).select("partyId")
    new = current.join(stored, "partyId", "left_anti")
    return new.select("partyId", "workdayId", "firstName", "lastName", "email", "hireDate", "segment")


def changed_fields(current: DataFrame, previous: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key present on both sides, the names of the columns whose values
    differ (NULL-safe), in ascending order; unchanged keys are absent."""
    prev = previous.select(F.col(key), *[F.col(c).alias(f"_p_{c}") for c in columns])
    joined = current.select(key, *columns).join(prev, key)
    names = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in sorted(columns)])
    changed = F.filter(names, lambda n: n.isNotNull())
    return (joined.select(F.col(key), changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def employee_changed_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Per person in source and collection, the fields that changed."""
    current = employee_current(read_hr(spark, root))
    previous = read_snapshot(spark, snapshot_path(root))
    return changed_fields(current, previous, "partyId", [c for c in PROFILE_COLUMNS if c != "partyId"])


def change_feed(current: DataFrame, previous: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The records a sync really changes, for consumers that apply changes
    instead of reloading the whole collection.

    One full outer join on the key gives, per key: ``new`` (only current),
    ``returned`` (stored as deleted, current again), ``removed`` (stored live,
    gone from the source) or ``changed`` (stored live, some field differs).
    Unchanged people and people already deleted are absent.
    ``changed_columns`` lists the differing fields for keys on both sides.
    """
    prev = previous.select(F.col(key), F.col("isDeleted").alias("_p_deleted"),
                           *[F.col(c).alias(f"_p_{c}") for c in columns])
    cur = current.select(key, *columns).withColumn("_live", F.lit(True))
    joined = cur.join(prev, key, "full_outer")
    live = F.coalesce(F.col("_live"), F.lit(False))
    stored = F.col("_p_deleted").isNotNull()
    names = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in sorted(columns)])
    differing = F.filter(names, lambda n: n.isNotNull())
    change = (F.when(live & ~stored, "new")
              .when(live & F.col("_p_deleted"), "returned")
              .when(~live & ~F.col("_p_deleted"), "removed")
              .when(live & (F.size(differing) > 0), "changed"))
    return (joined.select(F.col(key), change.alias("change"),
                          F.when(live & stored, differing).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def employee_change_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """The records the next sync really changes, with their kind of change."""
    current = employee_current(read_hr(spark, root))
    previous = read_snapshot(spark, snapshot_path(root))
    return change_feed(current, previous, "partyId", [c for c in PROFILE_COLUMNS if c != "partyId"])


def upsert_employees(hr: HrSources, target: str, previous_path: str, run_at: datetime) -> None:
    """Write a version of the collection in which stamped current profiles replace
    or join the stored records by ``partyId``; stored records missing from the
    source stay as they are.

    Keys are checked before anything is written, so NULL or repeated ones leave
    what ``target`` holds untouched.  The profiles are checkpointed for that.
    """
    previous = read_snapshot(hr.personal.sparkSession, previous_path).select(*EMPLOYEE_RECORD.fieldNames())
    new = stamp_live(employee_current(hr), previous, "partyId", "createdDate", F.lit(run_text(run_at)), PROFILE_COLUMNS)
    write_upsert(new.checkpoint(eager=True), previous, target, ["partyId"], reads=previous_path)


def employee_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert stamped current profiles into a new version of the collection, read back."""
    target = fresh_location(spark, "employee-upsert")
    upsert_employees(read_hr(spark, root), target, snapshot_path(root), DEFAULT_RUN_AT)
    return spark.read.schema(EMPLOYEE_RECORD).parquet(target)


def employee_refresh(hr: HrSources, previous_created: DataFrame, run_at: datetime) -> DataFrame:
    """Variant of the sync: undated jobs win the pick, role flags test whether
    the coach / HR manager is a current person, times are typed, and people
    gone from the source simply disappear.

    The flags compare the profiles with themselves, so the profiles are
    checkpointed once rather than rebuilt for each comparison.
    """
    current = current_profiles(hr, undated_first_order()).checkpoint(eager=True)
    flagged = with_role_flags(current, hr.job, "exists")
    run_value = run_timestamp(run_at)
    return stamp_live(flagged, previous_created, "partyId", "createdDate", run_value, PROFILE_COLUMNS,
                      created_cast="timestamp_ntz")


def read_created_dates(spark: SparkSession, path: str) -> DataFrame:
    """Only ``partyId`` and ``createdDate`` of the stored collection, which must be complete."""
    ensure_complete(path)
    return scan_documents(spark, path, EMPLOYEE_DOCUMENT).select("partyId", "createdDate")


def employee_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a collection with refreshed profiles, read back."""
    previous_path = snapshot_path(root)
    target = fresh_location(spark, "employee-refresh")
    rows = employee_refresh(read_hr(spark, root), read_created_dates(spark, previous_path), DEFAULT_RUN_AT)
    write_overwrite(rows, target, reads=previous_path)
    return spark.read.parquet(target)


def earliest_hires_top5_job(spark: SparkSession, root: str) -> DataFrame:
    """The five refreshed profiles hired first (undated last, ties by partyId)."""
    refreshed = employee_refresh(read_hr(spark, root), read_created_dates(spark, snapshot_path(root)),
                                 DEFAULT_RUN_AT)
    top = first_rows(refreshed.select("partyId", "workdayId", "hireDate"),
                     [F.col("hireDate").asc_nulls_last(), F.col("partyId").asc()], 5)
    return top.select(F.col("position").cast("int"), "partyId", "workdayId", "hireDate")


# --------------------------------------------------------------------------- directory

#: Directory output: (source column, output name), in output order.
DIRECTORY_SOURCE = [
    ("Worker_ID", "Worker_Id"), ("Party_ID", "Party_Id"), ("Guid", "guid"),
    ("Legal_First_Name", "Legal_First_Name"), ("Preferred_First_Name", "Preferred_First_Name"),
    ("Legal_Last_Name", "Legal_Last_Name"), ("Preferred_Last_Name", "Preferred_Last_Name"),
    ("Email_Address_WorkEmail", "Email_Address_WorkEmail"),
    ("Management_Level_Descr", "Management_Level_Descr"),
    ("Business_Unit_Descr_Short", "Business_Unit_Descr_Short"),
    ("Employee_Status_Descr", "Employee_Status_Descr"), ("Employee_Status", "Employee_Status"),
    ("isRelationshipLeader", "isRelationshipLeader"), ("isTalentConsultant", "isTalentConsultant"),
    ("Business_Title", "Business_Title"), ("Department_ID", "costCenter"),
    ("Sub_Line_Of_Service_1_Name", "constCenterLevel4"), ("Employee_Type_Descr", "employeeType"),
    ("Line_of_Service_Descr", "globalLOS"), ("Hire_Date", "hireDate"),
    ("Job_Profile_Descr", "jobProfile"), ("Job_Profile_Level_Descr", "jobLevel"),
    ("Job_Family_Descr", "jobFamily"), ("Location_ID", "Location_ID"), ("Location_Descr", "location"),
    ("WD_Position_Time_Type_ID", "WD_Position_Time_Type_ID"),
]
DIRECTORY_COLUMNS = [dst for _, dst in DIRECTORY_SOURCE] + ["timeInGrade", "updatedDate"]

#: The roles through which each directory row is joined back to the directory.
ROLE_COLUMNS = ["WD_Manager_ID", "WD_Coach_ID", "Primary_HR_Manager_Supervisory"]


def person_job_pairs(hr: HrSources) -> DataFrame:
    """Every worker record with every job row of that worker (NULL ids never match)."""
    return hr.personal.join(hr.job, "Worker_ID")


def directory_rows(hr: HrSources, run_at: datetime, fan_out: bool = True) -> DataFrame:
    """Person-job pairs with text role flags from report counts.

    With ``fan_out`` each pair is repeated once per combination of its
    manager's, coach's and HR manager's directory rows, the row count the
    directory has always had; ``fan_out=False`` gives one row per pair.
    """
    pairs = with_count_flags(person_job_pairs(hr), hr.job, key="Worker_ID")
    pairs = pairs.withColumns({f: F.when(F.col(f), "true").otherwise("false") for f in FLAG_COLUMNS})
    if fan_out:
        pairs = role_fan_out(pairs, "Worker_ID", ROLE_COLUMNS, pair_counts(hr.personal, hr.job, "Worker_ID"))
    return pairs.select(*[F.col(src).alias(dst) for src, dst in DIRECTORY_SOURCE],
                        F.lit("").alias("timeInGrade"), run_timestamp(run_at).alias("updatedDate"))


def employee_directory_job(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows appended to a directory collection, read back."""
    target = fresh_location(spark, "directory")
    write_append(directory_rows(read_hr(spark, root), DEFAULT_RUN_AT), target)
    return spark.read.parquet(target)


def directory_pick_order() -> list[Column]:
    """Order that picks one directory row per person."""
    return ([F.col("hireDate").desc_nulls_last(), F.col("Worker_Id").desc(),
             F.col("Business_Title").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in DIRECTORY_COLUMNS
               if c not in ("Party_Id", "hireDate", "Worker_Id", "Business_Title")])


def directory_by_party(hr: HrSources, run_at: datetime) -> DataFrame:
    """One directory row per ``Party_Id``, ready for a keyed upsert.

    Repeats from the role fan-out are identical, so the pick runs on one row
    per pair instead of the repeated rows.
    """
    rows = directory_rows(hr, run_at, fan_out=False).where(F.col("Party_Id").isNotNull())
    return latest_per_key(rows, ["Party_Id"], directory_pick_order())


def employee_directory_by_party_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the per-person directory rows by ``Party_Id`` (twice: the second
    upsert changes nothing) into a directory collection, read back.

    The rows are kept on disk for both upserts.  Unlike a checkpoint, this keeps
    their partitioning by ``Party_Id``, so no upsert shuffles them again.
    """
    rows = directory_by_party(read_hr(spark, root), DEFAULT_RUN_AT).persist(StorageLevel.DISK_ONLY)
    first, second = (fresh_location(spark, "directory-by-party") for _ in range(2))
    try:
        empty = spark.createDataFrame([], rows.schema)
        write_overwrite(upsert_rows(empty, rows, ["Party_Id"]), first)
        write_overwrite(upsert_rows(spark.read.parquet(first), rows, ["Party_Id"]), second, reads=first)
    finally:
        rows.unpersist()
    return spark.read.parquet(second)


def resolved_roles_job(spark: SparkSession, root: str) -> DataFrame:
    """Person-job pairs with the party ids of their manager, coach and HR manager."""
    hr = read_hr(spark, root)
    pairs = person_job_pairs(hr).select(F.col("Worker_ID").alias("Worker_Id"), *ROLE_COLUMNS)
    directory = person_job_pairs(hr).select("Worker_ID", "Party_ID")
    resolved = resolve_roles(pairs, directory, "Worker_ID", "Party_ID", {
        "WD_Manager_ID": "manager_Party_Id",
        "WD_Coach_ID": "coach_Party_Id",
        "Primary_HR_Manager_Supervisory": "hr_Party_Id",
    })
    return resolved.select("Worker_Id", *ROLE_COLUMNS, "manager_Party_Id", "coach_Party_Id", "hr_Party_Id")


#: Columns of the wide extract; ``Cohort`` is a second name for the
#: compensation grade profile.
WIDE_EXTRACT_SELECT = [
    "Worker_Id", "Party_Id", "Guid", "Legal_First_Name", "Legal_Last_Name", "Preferred_First_Name",
    "Preferred_Last_Name", "PPID", "Management_Level_ID", "Management_Level_Descr", "Hire_Date",
    "Rehire_Date", "Business_Unit_Descr_Short", "Business_Title", "Employee_Type_ID",
    "Employee_Type_Descr", "Job_Profile_ID", "Job_Profile_Descr", "WD_Job_Profile_Level_ID",
    "Job_Family_Descr", "Job_Family_ID", "WD_Position_Time_Type_ID", "Manager_Id", "Global_Network_Id",
    "Professional_Experience_Date", "Primary_HR_Manager_Supervisory", "Location_ID",
    "Global_Network_Descr",
    "Compensation_Grade_Profile_Descr", "Cohort", "Sub_line_of_service_1_name", "Department_ID",
    "Sub_line_of_service_4", "Sub_Line_Of_Service_4_Name", "Sub_line_of_service_3",
    "Sub_line_of_service_3_Name", "Sub_line_of_service_2", "Sub_Line_Of_Service_2_Name",
    "Sub_line_of_service_1", "Line_of_Service_Descr", "Line_of_Service_ID", "Location_Descr",
    "Country_Alpha_3_WorkAddr", "Supervisory_Org", "Supervisory_Org_Descr",
    "Global_Competency_Network_Descr",
]


def wide_extract(personal: DataFrame, job: DataFrame, fan_out: bool = True) -> DataFrame:
    """46 columns for every person-job pair, repeated like the directory."""
    pairs = personal.join(job, "Worker_ID")
    if fan_out:
        pairs = role_fan_out(pairs, "Worker_ID", ROLE_COLUMNS, pair_counts(personal, job, "Worker_ID"))
    pairs = pairs.withColumn("Cohort", F.col("Compensation_Grade_Profile_Descr"))
    return project_list(pairs, WIDE_EXTRACT_SELECT)


def employee_wide_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """The wide extract over the warehouse tables, read by path."""
    base = root.rstrip("/")
    personal = scan_path(spark, f"{base}/worker_personal.parquet")
    job = scan_path(spark, f"{base}/employment_job.parquet")
    return wide_extract(personal, job)


# --------------------------------------------------------------------------- reference SQL
#
# Plain SQL statements of what each job returns, over the source tables as
# views under their own names (DuckDB dialect).  The tests compare every job
# with its statement.  Run time in these statements: 2027-01-05 06:00:00.

_PROFILE_SELECT = """
    p.Party_ID AS partyId, p.Worker_ID AS workdayId, p.Guid AS guid,
    p.Legal_First_Name AS firstName, p.Legal_Last_Name AS lastName,
    p.Preferred_First_Name AS preferredFirstName, p.Preferred_Last_Name AS preferredLastName,
    p.Email_Address_WorkEmail AS email, j.Management_Level_Descr AS managementLevel,
    j.Department_ID AS costCenter, j.Sub_Line_Of_Service_1_Name AS constCenterLevel4,
    j.Business_Unit_Descr_Short AS segment, j.Employee_Status_Descr AS employeeStatus,
    j.Employee_Status AS employeeStatusCode, j.Business_Title AS businessTitle,
    j.Employee_Type_Descr AS employeeType, j.Line_of_Service_Descr AS globalLOS,
    j.Hire_Date AS hireDate, j.Job_Profile_Descr AS jobProfile, j.Job_Profile_Level_Descr AS jobLevel,
    j.Job_Family_Descr AS jobFamily, j.Location_ID AS location,
    j.WD_Position_Time_Type_ID AS positionTimeTypeId, j.WD_Coach_ID AS coachId,
    j.Primary_HR_Manager_Supervisory AS hrManagerId, f.Job_Family_Group_ID AS jobFamilyGroup"""

CANDIDATES_SQL = f"""
SELECT {_PROFILE_SELECT}
FROM worker_personal p
JOIN employment_job j ON j.Worker_ID = p.Worker_ID
LEFT JOIN job_family_group f ON f.Job_Profile_ID = j.Job_Profile_ID
WHERE p.Party_ID IS NOT NULL AND j.Employee_Status IN ('A', 'L', 'P', 'S')"""

_TIE_SQL = """workdayId DESC, businessTitle DESC NULLS LAST, guid ASC NULLS LAST,
    firstName ASC NULLS LAST, lastName ASC NULLS LAST, preferredFirstName ASC NULLS LAST,
    preferredLastName ASC NULLS LAST, email ASC NULLS LAST, managementLevel ASC NULLS LAST,
    costCenter ASC NULLS LAST, constCenterLevel4 ASC NULLS LAST, segment ASC NULLS LAST,
    employeeStatus ASC NULLS LAST, employeeStatusCode ASC NULLS LAST, employeeType ASC NULLS LAST,
    globalLOS ASC NULLS LAST, jobProfile ASC NULLS LAST, jobLevel ASC NULLS LAST,
    jobFamily ASC NULLS LAST, location ASC NULLS LAST, positionTimeTypeId ASC NULLS LAST,
    coachId ASC NULLS LAST, hrManagerId ASC NULLS LAST, jobFamilyGroup ASC NULLS LAST"""

RANKED_CANDIDATES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY partyId ORDER BY hireDate DESC NULLS LAST, {_TIE_SQL}) AS position
FROM ({CANDIDATES_SQL}) c"""

CURRENT_PROFILES_SQL = f"SELECT * EXCLUDE (position) FROM ({RANKED_CANDIDATES_SQL}) r WHERE position = 1"

_CANDIDATE_COLS_SQL = ", ".join(CANDIDATE_COLUMNS)

EMPLOYEE_CURRENT_SQL = f"""
SELECT {_CANDIDATE_COLS_SQL},
       coalesce(coachId = workdayId, false) AS isRelationshipLeader,
       coalesce(hrManagerId = workdayId, false) AS isTalentConsultant
FROM ({CURRENT_PROFILES_SQL}) c"""

REFERENCE_COUNTS_SQL = """
SELECT id, sum(coach) AS coach_rows, sum(hr) AS hr_rows FROM (
    SELECT WD_Coach_ID AS id, 1 AS coach, 0 AS hr FROM employment_job
    WHERE Worker_ID IS NOT NULL AND WD_Coach_ID IS NOT NULL
    UNION ALL
    SELECT Primary_HR_Manager_Supervisory, 0, 1 FROM employment_job
    WHERE Worker_ID IS NOT NULL AND Primary_HR_Manager_Supervisory IS NOT NULL
) r GROUP BY id"""

EMPLOYEE_CURRENT_COUNT_FLAGS_SQL = f"""
SELECT {", ".join("c." + n for n in CANDIDATE_COLUMNS)},
       coalesce(k.coach_rows, 0) > 1 AS isRelationshipLeader,
       coalesce(k.hr_rows, 0) > 1 AS isTalentConsultant
FROM ({CURRENT_PROFILES_SQL}) c LEFT JOIN ({REFERENCE_COUNTS_SQL}) k ON k.id = c.workdayId"""

DUPLICATE_JOB_ROWS_SQL = f"""
SELECT partyId, CAST(position AS INTEGER) AS position, workdayId, hireDate, businessTitle, jobFamilyGroup
FROM ({RANKED_CANDIDATES_SQL}) r WHERE position > 1"""

HR_MANAGER_CASELOAD_SQL = f"""
SELECT hrManagerId AS hr_manager_id, count(*) AS employees,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM ({CURRENT_PROFILES_SQL}) c WHERE hrManagerId IS NOT NULL GROUP BY hrManagerId"""

HEADCOUNT_BY_SEGMENT_SQL = f"""
SELECT segment, location, count(*) AS headcount
FROM ({CURRENT_PROFILES_SQL}) c GROUP BY segment, location"""

EMPLOYEE_ADDRESSES_SQL = f"""
SELECT c.partyId, c.workdayId, a.address_type, a.addline1, a.city, a.state, a.postal_code, a.country
FROM ({CURRENT_PROFILES_SQL}) c JOIN worker_address a ON a.emp_id = c.workdayId"""

ROLE_REFERENCE_COUNTS_SQL = f"""
SELECT p.Worker_ID, coalesce(k.coach_rows, 0) AS coach_rows, coalesce(k.hr_rows, 0) AS hr_rows
FROM worker_personal p LEFT JOIN ({REFERENCE_COUNTS_SQL}) k ON k.id = p.Worker_ID"""

SHARED_PARTY_IDS_SQL = """
SELECT Party_ID AS partyId, count(*) AS workers, list_sort(list(Worker_ID)) AS worker_ids
FROM worker_personal WHERE Party_ID IS NOT NULL GROUP BY Party_ID HAVING count(*) >= 2"""

DISTINCT_PEOPLE_SQL = """
SELECT Party_ID AS partyId, min(Worker_ID) AS workdayId
FROM worker_personal WHERE Party_ID IS NOT NULL GROUP BY Party_ID"""

_RUN_TEXT_SQL = "'2027-01-05 06:00:00.000000'"
_RUN_TS_SQL = "TIMESTAMP '2027-01-05 06:00:00'"
_NON_KEY = [c for c in PROFILE_COLUMNS if c != "partyId"]

EMPLOYEE_SYNC_SQL = f"""
WITH c AS ({EMPLOYEE_CURRENT_SQL}), s AS (SELECT * EXCLUDE (_id) FROM employee_snapshot)
SELECT coalesce(c.partyId, s.partyId) AS partyId,
       {", ".join(f"CASE WHEN c.partyId IS NOT NULL THEN c.{n} ELSE s.{n} END AS {n}" for n in _NON_KEY)},
       CASE WHEN c.partyId IS NOT NULL THEN coalesce(s.createdDate, {_RUN_TEXT_SQL})
            ELSE s.createdDate END AS createdDate,
       {_RUN_TEXT_SQL} AS updatedDate,
       c.partyId IS NULL AS isDeleted
FROM c FULL OUTER JOIN s ON c.partyId = s.partyId"""

EMPLOYEE_SYNC_SUMMARY_SQL = f"""
WITH c AS (SELECT partyId FROM ({CURRENT_PROFILES_SQL}) x),
     s AS (SELECT partyId, isDeleted FROM employee_snapshot),
     j AS (SELECT CASE WHEN s.partyId IS NULL THEN 'new'
                       WHEN c.partyId IS NOT NULL AND NOT s.isDeleted THEN 'kept'
                       WHEN c.partyId IS NOT NULL THEN 'returned'
                       WHEN NOT s.isDeleted THEN 'removed'
                       ELSE 'still_removed' END AS category
           FROM c FULL OUTER JOIN s ON c.partyId = s.partyId)
SELECT k.category, count(j.category) AS people
FROM (VALUES ('new'), ('kept'), ('returned'), ('removed'), ('still_removed')) k(category)
LEFT JOIN j ON j.category = k.category GROUP BY k.category"""

EMPLOYEE_LEAVERS_SQL = f"""
SELECT s.partyId, s.workdayId, s.firstName, s.lastName, s.email, s.createdDate
FROM employee_snapshot s
WHERE NOT s.isDeleted
  AND NOT EXISTS (SELECT 1 FROM ({CURRENT_PROFILES_SQL}) c WHERE c.partyId = s.partyId)"""

EMPLOYEE_JOINERS_SQL = f"""
SELECT c.partyId, c.workdayId, c.firstName, c.lastName, c.email, c.hireDate, c.segment
FROM ({CURRENT_PROFILES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM employee_snapshot s WHERE s.partyId = c.partyId)"""

EMPLOYEE_CHANGED_FIELDS_SQL = f"""
SELECT partyId, changed_columns FROM (
    SELECT c.partyId,
           list_filter([{", ".join(f"CASE WHEN c.{n} IS DISTINCT FROM s.{n} THEN '{n}' END" for n in sorted(_NON_KEY))}],
                       lambda x: x IS NOT NULL) AS changed_columns
    FROM ({EMPLOYEE_CURRENT_SQL}) c JOIN employee_snapshot s ON s.partyId = c.partyId
) d WHERE len(changed_columns) > 0"""

EMPLOYEE_UPSERT_SQL = f"""
WITH n AS (
    SELECT c.*, coalesce(s.createdDate, {_RUN_TEXT_SQL}) AS createdDate,
           {_RUN_TEXT_SQL} AS updatedDate, false AS isDeleted
    FROM ({EMPLOYEE_CURRENT_SQL}) c LEFT JOIN employee_snapshot s ON s.partyId = c.partyId)
SELECT * FROM n
UNION ALL
SELECT * EXCLUDE (_id) FROM employee_snapshot s WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.partyId = s.partyId)"""

_REFRESH_CURRENT_SQL = f"""
SELECT * EXCLUDE (position) FROM (
    SELECT *, row_number() OVER (PARTITION BY partyId ORDER BY hireDate DESC NULLS FIRST, {_TIE_SQL}) AS position
    FROM ({CANDIDATES_SQL}) c) r
WHERE position = 1"""

EMPLOYEE_REFRESH_SQL = f"""
WITH c AS ({_REFRESH_CURRENT_SQL})
SELECT {", ".join("c." + n for n in CANDIDATE_COLUMNS)},
       coalesce(c.coachId IN (SELECT workdayId FROM c), false) AS isRelationshipLeader,
       coalesce(c.hrManagerId IN (SELECT workdayId FROM c), false) AS isTalentConsultant,
       coalesce(CAST(s.createdDate AS TIMESTAMP), {_RUN_TS_SQL}) AS createdDate,
       {_RUN_TS_SQL} AS updatedDate, false AS isDeleted
FROM c LEFT JOIN employee_snapshot s ON s.partyId = c.partyId"""

EARLIEST_HIRES_TOP5_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hireDate ASC NULLS LAST, partyId ASC) AS INTEGER) AS position,
       partyId, workdayId, hireDate
FROM ({_REFRESH_CURRENT_SQL}) c
ORDER BY hireDate ASC NULLS LAST, partyId ASC LIMIT 5"""

_PAIRS_SQL = """
SELECT p.*, j.* EXCLUDE (Worker_ID)
FROM worker_personal p JOIN employment_job j ON j.Worker_ID = p.Worker_ID"""

_FAN_OUT_SQL = """
LEFT JOIN (SELECT Worker_ID FROM pairs) m ON m.Worker_ID = x.WD_Manager_ID
LEFT JOIN (SELECT Worker_ID FROM pairs) c ON c.Worker_ID = x.WD_Coach_ID
LEFT JOIN (SELECT Worker_ID FROM pairs) h ON h.Worker_ID = x.Primary_HR_Manager_Supervisory"""

_DIRECTORY_SELECT_SQL = f"""
x.Worker_ID AS Worker_Id, x.Party_ID AS Party_Id, x.Guid AS guid, x.Legal_First_Name,
x.Preferred_First_Name, x.Legal_Last_Name, x.Preferred_Last_Name, x.Email_Address_WorkEmail,
x.Management_Level_Descr, x.Business_Unit_Descr_Short, x.Employee_Status_Descr, x.Employee_Status,
CASE WHEN coalesce(k.coach_rows, 0) > 1 THEN 'true' ELSE 'false' END AS isRelationshipLeader,
CASE WHEN coalesce(k.hr_rows, 0) > 1 THEN 'true' ELSE 'false' END AS isTalentConsultant,
x.Business_Title, x.Department_ID AS costCenter, x.Sub_Line_Of_Service_1_Name AS constCenterLevel4,
x.Employee_Type_Descr AS employeeType, x.Line_of_Service_Descr AS globalLOS, x.Hire_Date AS hireDate,
x.Job_Profile_Descr AS jobProfile, x.Job_Profile_Level_Descr AS jobLevel, x.Job_Family_Descr AS jobFamily,
x.Location_ID, x.Location_Descr AS location, x.WD_Position_Time_Type_ID, '' AS timeInGrade,
{_RUN_TS_SQL} AS updatedDate"""

EMPLOYEE_DIRECTORY_SQL = f"""
WITH pairs AS ({_PAIRS_SQL})
SELECT {_DIRECTORY_SELECT_SQL}
FROM pairs x {_FAN_OUT_SQL}
LEFT JOIN ({REFERENCE_COUNTS_SQL}) k ON k.id = x.Worker_ID"""

EMPLOYEE_DIRECTORY_BY_PARTY_SQL = f"""
WITH pairs AS ({_PAIRS_SQL}),
d AS (SELECT {_DIRECTORY_SELECT_SQL}
      FROM pairs x LEFT JOIN ({REFERENCE_COUNTS_SQL}) k ON k.id = x.Worker_ID
      WHERE x.Party_ID IS NOT NULL)
SELECT * EXCLUDE (position) FROM (
    SELECT *, row_number() OVER (PARTITION BY Party_Id ORDER BY hireDate DESC NULLS LAST,
        Worker_Id DESC, Business_Title DESC NULLS LAST, guid ASC NULLS LAST,
        Legal_First_Name ASC NULLS LAST, Preferred_First_Name ASC NULLS LAST,
        Legal_Last_Name ASC NULLS LAST, Preferred_Last_Name ASC NULLS LAST,
        Email_Address_WorkEmail ASC NULLS LAST, Management_Level_Descr ASC NULLS LAST,
        Business_Unit_Descr_Short ASC NULLS LAST, Employee_Status_Descr ASC NULLS LAST,
        Employee_Status ASC NULLS LAST, isRelationshipLeader ASC NULLS LAST,
        isTalentConsultant ASC NULLS LAST, costCenter ASC NULLS LAST, constCenterLevel4 ASC NULLS LAST,
        employeeType ASC NULLS LAST, globalLOS ASC NULLS LAST, jobProfile ASC NULLS LAST,
        jobLevel ASC NULLS LAST, jobFamily ASC NULLS LAST, Location_ID ASC NULLS LAST,
        location ASC NULLS LAST, WD_Position_Time_Type_ID ASC NULLS LAST) AS position
    FROM d) r
WHERE position = 1"""

RESOLVED_ROLES_SQL = f"""
WITH pairs AS ({_PAIRS_SQL})
SELECT x.Worker_ID AS Worker_Id, x.WD_Manager_ID, x.WD_Coach_ID, x.Primary_HR_Manager_Supervisory,
       m.Party_ID AS manager_Party_Id, c.Party_ID AS coach_Party_Id, h.Party_ID AS hr_Party_Id
FROM pairs x
LEFT JOIN pairs m ON m.Worker_ID = x.WD_Manager_ID
LEFT JOIN pairs c ON c.Worker_ID = x.WD_Coach_ID
LEFT JOIN pairs h ON h.Worker_ID = x.Primary_HR_Manager_Supervisory"""

EMPLOYEE_WIDE_EXTRACT_SQL = f"""
WITH pairs AS ({_PAIRS_SQL})
SELECT x.Worker_ID AS Worker_Id, x.Party_ID AS Party_Id, x.Guid, x.Legal_First_Name, x.Legal_Last_Name,
       x.Preferred_First_Name, x.Preferred_Last_Name, x.PPID, x.Management_Level_ID,
       x.Management_Level_Descr, x.Hire_Date, x.Rehire_Date, x.Business_Unit_Descr_Short,
       x.Business_Title, x.Employee_Type_ID, x.Employee_Type_Descr, x.Job_Profile_ID,
       x.Job_Profile_Descr, x.WD_Job_Profile_Level_ID, x.Job_Family_Descr, x.Job_Family_ID,
       x.WD_Position_Time_Type_ID, x.Manager_Id, x.Global_Network_Id, x.Professional_Experience_Date,
       x.Primary_HR_Manager_Supervisory, x.Location_ID, x.Global_Network_Descr,
       x.Compensation_Grade_Profile_Descr, x.Compensation_Grade_Profile_Descr AS Cohort,
       x.Sub_Line_Of_Service_1_Name AS Sub_line_of_service_1_name, x.Department_ID,
       x.Sub_line_of_service_4, x.Sub_Line_Of_Service_4_Name, x.Sub_line_of_service_3,
       x.Sub_line_of_service_3_Name, x.Sub_line_of_service_2, x.Sub_Line_Of_Service_2_Name,
       x.Sub_line_of_service_1, x.Line_of_Service_Descr, x.Line_of_Service_ID, x.Location_Descr,
       x.Country_Alpha_3_WorkAddr, x.Supervisory_Org, x.Supervisory_Org_Descr,
       x.Global_Competency_Network_Descr
FROM pairs x {_FAN_OUT_SQL}"""

EMPLOYEE_CHANGE_FEED_SQL = f"""
SELECT partyId, change, changed_columns FROM (
    SELECT coalesce(c.partyId, s.partyId) AS partyId,
           CASE WHEN s.partyId IS NULL THEN 'new'
                WHEN c.partyId IS NOT NULL AND s.isDeleted THEN 'returned'
                WHEN c.partyId IS NULL AND NOT s.isDeleted THEN 'removed'
                WHEN c.partyId IS NOT NULL AND len(d.cols) > 0 THEN 'changed' END AS change,
           CASE WHEN c.partyId IS NOT NULL AND s.partyId IS NOT NULL THEN d.cols END AS changed_columns
    FROM ({EMPLOYEE_CURRENT_SQL}) c FULL OUTER JOIN employee_snapshot s ON c.partyId = s.partyId,
    LATERAL (SELECT list_filter([{", ".join(f"CASE WHEN c.{n} IS DISTINCT FROM s.{n} THEN '{n}' END" for n in sorted(_NON_KEY))}],
                                lambda x: x IS NOT NULL) AS cols) d
) f WHERE change IS NOT NULL"""
