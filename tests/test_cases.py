"""Hand-written cases for the rules that are easy to get wrong.

Every input here is made up for the test; ids and names are invented.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from recordsync.operators.hierarchy import reporting_structure
from recordsync.operators.relations import flag_reference_exists, keep_matching, lookup_left, lookup_scalar
from recordsync.operators.shaping import project_list
from recordsync.operators.snapshot import upsert_rows
from recordsync.operators.sketches import frequent_items
from recordsync.plans import employee as E
from recordsync.plans import sales as S
from recordsync.sources.schemas import EMPLOYEE_RECORD, SALE_DOCUMENT


def table(spark, data_dir, name, rows):
    """Rows (dicts) as a table with the schema of the stored table ``name``."""
    schema = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def hr(spark, data_dir, people, jobs, families=()):
    return E.HrSources(table(spark, data_dir, "worker_personal", people),
                       table(spark, data_dir, "employment_job", jobs),
                       table(spark, data_dir, "job_family_group", list(families)))


def person(wid, party=None):
    return {"Worker_ID": wid, "Party_ID": party if party is not None else f"p{wid}", "Legal_Last_Name": f"L{wid}"}


def job(wid, status="A", hired=dt.date(2020, 1, 1), **extra):
    return {"Worker_ID": wid, "Employee_Status": status, "Hire_Date": hired, "Business_Title": f"T{wid}", **extra}


def test_role_flags_three_meanings(spark, data_dir):
    coach = {1: None, 2: 1, 3: 1, 4: 4, 5: 99}
    src = hr(spark, data_dir, [person(w) for w in coach], [job(w, WD_Coach_ID=c) for w, c in coach.items()])
    by_count = E.with_count_flags(E.current_profiles(src), src.job)
    assert {r.workdayId for r in by_count.where("isRelationshipLeader").collect()} == {1}
    current = E.current_profiles(src)
    exists = flag_reference_exists(current, "coachId", current, "workdayId", "flag")
    assert {r.workdayId for r in exists.where("flag").collect()} == {2, 3, 4}
    own = E.employee_current(src)
    assert {r.workdayId for r in own.where("isRelationshipLeader").collect()} == {4}


def test_null_hire_date_loses_in_current_and_wins_in_refresh(spark, data_dir):
    jobs = [job(1, hired=dt.date(2020, 1, 1)), job(1, hired=dt.date(2022, 1, 1)), job(1, hired=None)]
    src = hr(spark, data_dir, [person(1)], jobs)
    assert E.current_profiles(src).first().hireDate == dt.date(2022, 1, 1)
    assert E.current_profiles(src, E.undated_first_order()).first().hireDate is None


def test_status_filter_comes_before_latest(spark, data_dir):
    src = hr(spark, data_dir, [person(1)], [job(1, "A", dt.date(2020, 1, 1)), job(1, "T", dt.date(2022, 1, 1))])
    assert E.current_profiles(src).first().hireDate == dt.date(2020, 1, 1)


def test_role_fan_out_repeats_rows(spark, data_dir):
    people = [person(1), person(2), person(3)]
    jobs = [job(1, WD_Manager_ID=2, WD_Coach_ID=3), job(2), job(2), job(3), job(3), job(3)]
    src = hr(spark, data_dir, people, jobs)
    rows = E.directory_rows(src, E.DEFAULT_RUN_AT).where("Worker_Id = 1")
    assert rows.count() == 6
    assert E.directory_rows(src, E.DEFAULT_RUN_AT, fan_out=False).where("Worker_Id = 1").count() == 1


def test_semi_join_keeps_one_row(spark, data_dir):
    people = table(spark, data_dir, "worker_personal", [person(1)])
    jobs = table(spark, data_dir, "employment_job", [job(1), job(1)])
    assert keep_matching(people, jobs, "Worker_ID").count() == 1


def test_repeated_lookup_key(spark, data_dir):
    jobs = table(spark, data_dir, "employment_job", [job(1, Job_Profile_ID=7)])
    fam = table(spark, data_dir, "job_family_group", [{"Job_Profile_ID": 7, "Job_Family_Group_ID": "x"},
                                                      {"Job_Profile_ID": 7, "Job_Family_Group_ID": "y"}])
    assert lookup_left(jobs, fam, "Job_Profile_ID").count() == 2
    with pytest.raises(Exception, match="more than one"):
        lookup_scalar(jobs, fam, "Job_Profile_ID", "Job_Family_Group_ID", "g").collect()


def _sync(spark, data_dir, people, previous, run_at):
    src = hr(spark, data_dir, [person(w, p) for w, p in people], [job(w) for w, _ in people])
    return E.employee_sync(src, previous, run_at)


def test_sync_life_cycle_over_three_runs(spark, data_dir, workdir):
    runs = [dt.datetime(2027, 1, d) for d in (1, 2, 3)]
    sets = [[(1, "a"), (2, "b")], [(1, "a"), (3, "c")], [(1, "a"), (2, "b"), (3, "c")]]
    previous = None
    states = []
    for i, (people, run_at) in enumerate(zip(sets, runs)):
        out = _sync(spark, data_dir, people, previous, run_at)
        path = os.path.join(workdir, f"v{i}")
        out.write.parquet(path)
        previous = spark.read.schema(EMPLOYEE_RECORD).parquet(path)
        states.append({r.partyId: r for r in previous.collect()})
    b = [s["b"] for s in states]
    assert [r.isDeleted for r in b] == [False, True, False]
    assert {r.createdDate for r in b} == {"2027-01-01 00:00:00.000000"}
    assert states[2]["c"].createdDate == "2027-01-02 00:00:00.000000"
    assert all(r.updatedDate == "2027-01-03 00:00:00.000000" for r in states[2].values())


def test_sync_first_load_and_empty_source(spark, data_dir):
    run_at = dt.datetime(2027, 1, 1)
    first = _sync(spark, data_dir, [(1, "a"), (2, "b")], None, run_at).collect()
    assert {r.partyId for r in first} == {"a", "b"} and not any(r.isDeleted for r in first)
    previous = spark.createDataFrame(first, EMPLOYEE_RECORD)
    src = hr(spark, data_dir, [], [])
    gone = E.employee_sync(src, previous, run_at).collect()
    assert len(gone) == 2 and all(r.isDeleted for r in gone)


def test_sync_rejects_repeated_previous_keys(spark, data_dir):
    run_at = dt.datetime(2027, 1, 1)
    row = _sync(spark, data_dir, [(1, "a")], None, run_at).collect()[0]
    previous = spark.createDataFrame([row, row], EMPLOYEE_RECORD)
    with pytest.raises(Exception, match="repeated key"):
        _sync(spark, data_dir, [(1, "a")], previous, run_at).collect()


def test_sync_refuses_target_over_previous(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    previous = os.path.join(workdir, "previous")
    spark.read.parquet(E.snapshot_path(root)).write.parquet(previous)
    before = spark.read.parquet(previous).count()
    for target in (previous, os.path.join(previous, "inner")):
        with pytest.raises(ValueError):
            E.sync_employees(spark, root, target, previous, E.DEFAULT_RUN_AT)
    assert spark.read.parquet(previous).count() == before


def test_sync_reports_tombstones_and_reruns_identically(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(workdir, "out")
    report = E.sync_employees(spark, root, target, E.snapshot_path(root), E.DEFAULT_RUN_AT)
    first = sorted(spark.read.parquet(target).collect())
    assert report.tombstones == sum(1 for r in first if r.isDeleted)
    E.sync_employees(spark, root, target, E.snapshot_path(root), E.DEFAULT_RUN_AT)
    assert sorted(spark.read.parquet(target).collect()) == first
    keys = [r.partyId for r in first]
    assert len(keys) == len(set(keys))


def _sale(_id, items):
    return (_id, dt.datetime(2024, 1, 1), "Store", None, items, None, None, None)


def test_match_comes_before_unwind(spark):
    item = ("printer paper", None, Decimal("1.10"), 2)
    other = ("pen", None, Decimal("2.00"), 3)
    docs = spark.createDataFrame([_sale("s1", [item, other]), _sale("s2", []), _sale("s3", None),
                                  _sale("s4", [("Printer Paper", None, Decimal("9"), 1)])], SALE_DOCUMENT)
    totals = sorted(r.totalSale for r in S.sales_line_totals(docs).collect())
    assert totals == [Decimal("2.20"), Decimal("6.00")]


def test_repeated_names_are_kept_once(spark):
    df = spark.createDataFrame([(1, 2)], "Manager_Id long, Other long")
    assert project_list(df, ["Manager_Id", "Manager_ID", "Other"]).columns == ["Manager_Id", "Other"]


def test_upsert_replaces_inserts_and_keeps(spark):
    old = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    new = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    assert dict(upsert_rows(old, new, ["k"]).collect()) == {"a": 1, "b": 2, "c": 2}
    for bad in ([("b", 2), ("b", 3)], [(None, 2)]):
        with pytest.raises(Exception, match="repeated key"):
            upsert_rows(old, spark.createDataFrame(bad, "k string, v int"), ["k"]).collect()


def test_null_keys_never_match(spark, data_dir):
    people = table(spark, data_dir, "worker_personal", [{"Worker_ID": None, "Party_ID": "x"}])
    jobs = table(spark, data_dir, "employment_job", [job(None)])
    assert people.join(jobs, "Worker_ID").count() == 0


def _walk(parent, start):
    seen, cur, steps = {start}, start, 0
    while parent.get(cur) is not None:
        cur = parent[cur]
        steps += 1
        if cur in seen:
            return None
        seen.add(cur)
    return cur, steps


@pytest.mark.parametrize("seed", [1, 2])
def test_reporting_graph_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    n = 60
    parent = {i: (rng.randrange(n + 10) if rng.random() > 0.15 else None) for i in range(n)}
    parent[0], parent[1], parent[2] = 1, 2, 0  # a loop of three
    parent[5] = 5  # a worker managing themself
    edges = spark.createDataFrame(list(parent.items()), "node long, parent long")
    tops, cycles, totals = reporting_structure(edges)
    got_tops = {r.node: (r.top, r.depth) for r in tops.collect() if r.node in parent}
    for w in parent:
        walked = _walk(parent, w)
        assert got_tops[w] == (walked if walked else (None, None))
    got_cycles = {r.node: r.cycle_length for r in cycles.collect()}
    expected_cycles = {}
    for w in parent:
        cur, k = parent.get(w), 1
        while cur is not None and cur != w and k <= n:
            cur, k = parent.get(cur), k + 1
        if cur == w:
            expected_cycles[w] = k
    assert got_cycles == expected_cycles
    got_totals = {r.node: r.total for r in totals.collect()}
    for m in set(p for p in parent.values() if p is not None):
        reached = set()
        for w in parent:
            cur, seen = parent.get(w), set()
            while cur is not None and cur not in seen:
                if cur == m and w != m:
                    reached.add(w)
                seen.add(cur)
                cur = parent.get(cur)
        assert got_totals[m] == len(reached), m


def test_frequent_items_bounds_against_exact_counts(spark):
    rng = random.Random(3)
    values = [f"i{int(rng.paretovariate(1.2))}" for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(4)
    found = {r.item: r.estimate for r in frequent_items(df, "name", 0.05, counters=20).collect()}
    counts: dict[str, int] = {}
    for v in values:
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= set(found)
    for k, est in found.items():
        assert counts[k] <= est <= counts[k] + n / 21


def test_spread_rank_matches_window_rank_on_a_hot_key(spark):
    from recordsync.operators.dedupe import ranked_rows, spread_rank

    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(50)}", rng.randrange(30), rng.random())
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, a int, b double").repartition(5)
    order = [F.col("a").desc(), F.col("b").asc()]
    spread = {(r.k, r.a, r.b): r.position for r in spread_rank(df, ["k"], order, partitions=6).collect()}
    window = {(r.k, r.a, r.b): r.position for r in ranked_rows(df, ["k"], order).collect()}
    assert spread == window


def test_managed_table_write_refuses_an_existing_table(spark):
    from recordsync.session import fresh_table_name
    from recordsync.sinks.writers import write_table

    name = fresh_table_name("copy_case")
    df = spark.createDataFrame([(1,)], "a int")
    write_table(df, name)
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.createDataFrame([(2,)], "a int"), name)
    assert [r.a for r in spark.table(name).collect()] == [1]


def test_json_export_replaces_the_folder(spark, workdir):
    from recordsync.sinks.writers import export_json

    target = os.path.join(workdir, "json")
    export_json(spark.createDataFrame([(1, None)], "a int, b string").repartition(3), target)
    export_json(spark.createDataFrame([(2, "x"), (3, None)], "a int, b string"), target, files=1)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    assert sorted(tuple(r) for r in spark.read.schema("a int, b string").json(target).collect()) == [(2, "x"), (3, None)]


def _party(row):
    return row.partyId


def test_sync_ignores_input_order_and_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = E.read_hr(spark, root)
    shuffled = E.HrSources(base.personal.repartition(7, "Guid"), base.job.repartition(5).orderBy(F.rand(3)),
                           base.family.repartition(2))
    previous = E.read_snapshot(spark, E.snapshot_path(root))
    one = sorted(E.employee_sync(base, previous, E.DEFAULT_RUN_AT).collect(), key=_party)
    two = sorted(E.employee_sync(shuffled, previous.repartition(3), E.DEFAULT_RUN_AT).collect(), key=_party)
    assert one == two


def test_one_pass_reconcile_equals_stamp_plus_soft_delete(spark, odd_root):
    from recordsync.operators.snapshot import reconcile, soft_delete, stamp_live, union_snapshot
    from recordsync.sources.schemas import EMPLOYEE_COLUMNS, PROFILE_COLUMNS

    root = odd_root
    current = E.employee_current(E.read_hr(spark, root))
    previous = E.read_snapshot(spark, E.snapshot_path(root)).select(*EMPLOYEE_COLUMNS)
    run = F.lit("2027-01-05 06:00:00.000000")
    one_pass = reconcile(current, previous, "partyId", PROFILE_COLUMNS, run)
    composed = union_snapshot(stamp_live(current, previous, "partyId", "createdDate", run, PROFILE_COLUMNS),
                              soft_delete(previous, current, "partyId", run)).select(*EMPLOYEE_COLUMNS)
    assert one_pass.select(*EMPLOYEE_COLUMNS).exceptAll(composed).isEmpty()
    assert composed.exceptAll(one_pass.select(*EMPLOYEE_COLUMNS)).isEmpty()


def test_sync_laws_on_stored_data(spark, odd_root):
    root = odd_root
    current = E.current_profiles(E.read_hr(spark, root)).select("partyId")
    previous = E.read_snapshot(spark, E.snapshot_path(root))
    out = E.employee_sync(E.read_hr(spark, root), previous, E.DEFAULT_RUN_AT)
    assert out.count() == out.select("partyId").distinct().count()
    keys = current.union(previous.select("partyId")).distinct()
    assert out.select("partyId").exceptAll(keys).isEmpty() and keys.exceptAll(out.select("partyId")).isEmpty()
    kept = out.alias("o").join(previous.alias("p"), "partyId").where(F.col("p.createdDate").isNotNull())
    assert kept.where(F.col("o.createdDate") != F.col("p.createdDate")).isEmpty()


def test_sync_fails_when_the_previous_snapshot_cannot_be_read(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    missing = os.path.join(workdir, "no-such-snapshot")
    with pytest.raises(Exception, match="(?i)path does not exist|PATH_NOT_FOUND"):
        E.sync_employees(spark, root, os.path.join(workdir, "out"), missing, E.DEFAULT_RUN_AT)
    assert not os.path.exists(os.path.join(workdir, "out"))


def test_scalar_lookup_returns_the_single_value_or_null(spark, data_dir):
    jobs = table(spark, data_dir, "employment_job",
                 [job(1, Job_Profile_ID=7), job(2, Job_Profile_ID=8), job(3, Job_Profile_ID=None)])
    fam = table(spark, data_dir, "job_family_group", [{"Job_Profile_ID": 7, "Job_Family_Group_ID": "x"},
                                                      {"Job_Profile_ID": 9, "Job_Family_Group_ID": "y"},
                                                      {"Job_Profile_ID": 9, "Job_Family_Group_ID": "z"}])
    got = {r.Worker_ID: r.g for r in lookup_scalar(jobs, fam, "Job_Profile_ID", "Job_Family_Group_ID", "g").collect()}
    assert got == {1: "x", 2: None, 3: None}


def test_role_flag_rules_are_selectable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    src = E.read_hr(spark, root)
    by_count = E.employee_current(src, role_flags="count")
    assert by_count.exceptAll(E.employee_current_count_flags_job(spark, root)).isEmpty()
    with pytest.raises(ValueError):
        E.employee_current(src, role_flags="other")
