"""Who is who: worker numbers of one person, and people whose party id is missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.functions.columns import tidy
from recordsync.operators.groups import groups_by_key
from recordsync.sources.readers import read_table


def party_key(column: str) -> Column:
    """A party id as it is compared: without surrounding blanks, lower-cased, NULL if empty."""
    return F.nullif(tidy(column), F.lit(""))


def worker_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Per worker number of both deliveries and the stored collection: the smallest
    number of the same person, and how many numbers and party ids the person has."""
    sources = {"worker_personal": ("Worker_ID", "Party_ID"), "worker_personal_next": ("Worker_ID", "Party_ID"),
               "employee_snapshot": ("workdayId", "partyId")}
    rows = reduce(DataFrame.unionByName, [read_table(spark, root, table).select(F.col(number).alias("worker_id"), party_key(party).alias("party"))
                                          for table, (number, party) in sources.items()])
    return groups_by_key(rows, "worker_id", "party").select(
        F.col("node").alias("worker_id"), F.col("group").alias("person_id"), F.col("nodes").alias("worker_numbers"), F.col("keys").alias("party_ids"))


def near_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(name, other): distinct names of one column each that are one inserted, deleted or
    replaced character apart.

    Two such names are equal once a character is left out of one or both.  Each
    name therefore meets the others under itself and under all its shortened forms.
    Only different names with one shortened form in common meet, however many people
    have them, so no meeting place grows with the data.
    """
    def shortened(df: DataFrame, name: str) -> DataFrame:
        cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, 1, i - 1), F.substring(F.col(name), i + 1, F.length(name))))
        return df.select(name, F.explode(F.array_distinct(F.concat(F.array(name), cut))).alias("form"))

    met = shortened(names.select("name"), "name").join(shortened(others.select(F.col("name").alias("other")), "other"), "form")
    return met.where(F.levenshtein("name", "other", 1) == 1).select("name", "other").distinct()


def likely_party_ids(personal: DataFrame) -> DataFrame:
    """Per worker without a party id: how many party ids people of the same name have, how
    many more those of a near name, and ``party_id``, the one that is left if any.

    Names are compared once each.  Workers without a full name match nobody.
    """
    first, last = (F.nullif(tidy(c), F.lit("")) for c in ("Legal_First_Name", "Legal_Last_Name"))
    people = personal.select(F.col("Worker_ID").alias("worker_id"), party_key("Party_ID").alias("party"), F.concat(first, F.lit(" "), last).alias("name"))
    carried = people.where("party is not null and name is not null").select("name", "party").distinct()
    wanted = people.where("party is null")
    names = wanted.where("name is not null").select("name").distinct()
    near = near_names(names, carried.select("name").distinct()).withColumn("same", F.lit(0))
    matches = near.unionByName(names.select("name", F.col("name").alias("other"), F.lit(1).alias("same")))
    parties = (matches.join(carried.withColumnRenamed("name", "other"), "other").groupBy("name", "party").agg(F.max("same").alias("same")))
    counts = parties.groupBy("name").agg(
        F.sum("same").alias("same_name"), F.sum(1 - F.col("same")).alias("near_name"),
        F.min(F.when(F.col("same") == 1, F.col("party"))).alias("same_party"), F.min(F.when(F.col("same") == 0, F.col("party"))).alias("near_party"))
    party = (F.when(F.col("same_name") == 1, F.col("same_party"))
             .when((F.col("same_name") == 0) & (F.col("near_name") == 1), F.col("near_party")))
    return wanted.join(counts, "name", "left").select(
        "worker_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("same_name", "near_name")], party.alias("party_id"))


def missing_party_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggested party ids for the workers that the sync has to leave out."""
    return likely_party_ids(read_table(spark, root, "worker_personal"))


# --------------------------------------------------------------------------- reference SQL

WORKER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT w, nullif(lower(trim(p)), '') AS p FROM (
        SELECT Worker_ID AS w, Party_ID AS p FROM worker_personal
        UNION ALL SELECT Worker_ID, Party_ID FROM worker_personal_next
        UNION ALL SELECT workdayId, partyId FROM employee_snapshot) x),
reach AS (
    SELECT DISTINCT w AS start, w FROM pairs
    UNION
    SELECT r.start, b.w FROM reach r JOIN pairs a ON a.w = r.w JOIN pairs b ON b.p = a.p)
SELECT r.start AS worker_id, min(r.w) AS person_id, count(DISTINCT r.w) AS worker_numbers, count(DISTINCT p.p) AS party_ids
FROM reach r JOIN pairs p ON p.w = r.w GROUP BY r.start"""

MISSING_PARTY_IDS_SQL = """
WITH people AS (
    SELECT Worker_ID AS worker_id, nullif(lower(trim(Party_ID)), '') AS party,
           nullif(lower(trim(Legal_First_Name)), '') || ' ' || nullif(lower(trim(Legal_Last_Name)), '') AS name
    FROM worker_personal),
matches AS (
    SELECT w.worker_id, c.party, max(CASE WHEN w.name = c.name THEN 1 ELSE 0 END) AS same
    FROM (SELECT * FROM people WHERE party IS NULL) w JOIN (SELECT DISTINCT name, party FROM people WHERE party IS NOT NULL) c
      ON w.name = c.name OR (abs(length(w.name) - length(c.name)) <= 1 AND len(list_filter(range(0, length(w.name) + 1), lambda i:
          left(w.name, i) = left(c.name, i) AND substr(w.name, i + CASE WHEN length(w.name) >= length(c.name) THEN 2 ELSE 1 END)
              = substr(c.name, i + CASE WHEN length(c.name) >= length(w.name) THEN 2 ELSE 1 END))) > 0)
    GROUP BY w.worker_id, c.party),
counts AS (
    SELECT worker_id, sum(same) AS s, sum(1 - same) AS n, min(party) FILTER (same = 1) AS sp, min(party) FILTER (same = 0) AS np
    FROM matches GROUP BY worker_id)
SELECT p.worker_id, CAST(coalesce(s, 0) AS BIGINT) AS same_name, CAST(coalesce(n, 0) AS BIGINT) AS near_name,
       CASE WHEN s = 1 THEN sp WHEN s = 0 AND n = 1 THEN np END AS party_id
FROM people p LEFT JOIN counts c ON c.worker_id = p.worker_id WHERE p.party IS NULL"""
