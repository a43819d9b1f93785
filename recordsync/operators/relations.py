"""Lookups, reporting-line joins and role flags.

Joins carry no hints: small lookups (job families, company rows) fall under
the broadcast threshold from their file statistics, and adaptive execution
re-plans the rest at run time, splitting a skewed key (one HR manager named by
a tenth of all rows) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_left(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add the lookup's columns; NULL on a miss, repeated lookup keys multiply rows."""
    return df.join(lookup, key, "left")


def keep_matching(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other`` (a true semi join)."""
    return df.join(other.select(key), key, "left_semi")


def reference_counts(edges: DataFrame, refs: dict[str, str], id_name: str = "id") -> DataFrame:
    """Per referenced id, how many rows name it in each reference column.

    ``refs`` maps an output count name to the column holding the reference.
    All references are stacked and counted in one aggregate, whose partial
    step combines counts map-side, so a hot id costs one row per task.
    """
    names = list(refs)
    stacked = edges.select(F.explode(F.array(*[
        F.struct(F.col(col).alias(id_name),
                 *[F.lit(1 if n == name else 0).alias(n) for n in names])
        for name, col in refs.items()
    ])).alias("r")).select("r.*").where(F.col(id_name).isNotNull())
    return stacked.groupBy(id_name).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def flag_more_than(count: Column, more_than: int = 1) -> Column:
    """True when a (possibly NULL) count is above ``more_than``."""
    return F.coalesce(count, F.lit(0)) > more_than


def flag_reference_exists(df: DataFrame, ref: str, keys: DataFrame, key: str, name: str) -> DataFrame:
    """``name`` is true when ``df[ref]`` equals some ``keys[key]``; NULL never matches."""
    present = keys.select(F.col(key).alias("_present_key")).where(F.col("_present_key").isNotNull()).distinct()
    joined = df.join(present, df[ref] == present["_present_key"], "left")
    return joined.withColumn(name, F.col("_present_key").isNotNull()).drop("_present_key")


def pair_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per key, how many rows ``left.join(right, key)`` has: the product of
    the two sides' counts, each a partial aggregate, so the join runs on one
    row per key instead of on the rows themselves."""
    a = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_a"))
    b = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_b"))
    return a.join(b, key).select(key, (F.col("_a") * F.col("_b")).alias("_matches"))


def role_fan_out(pairs: DataFrame, key: str, roles: Sequence[str],
                 counts: DataFrame | None = None) -> DataFrame:
    """Repeat each row once per combination of its role matches.

    A row is repeated max(1, m1) x max(1, m2) x ... times, where ``mi`` counts
    the rows of ``pairs`` whose ``key`` equals the row's i-th role column: the
    row count a chain of left joins to ``pairs`` on each role would give, but
    without materialising those joins.  ``counts`` (``key, _matches``, as
    :func:`pair_counts` gives) saves counting ``pairs`` again.  The repeat
    count is worked out on the narrow distinct role combinations (a partial
    aggregate, then one small join per role), so the wide rows are shuffled
    only once, to pick up their count.
    """
    if counts is None:
        counts = (pairs.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("_matches")))
    combos = pairs.select(*roles).distinct()
    factors = []
    for i, role in enumerate(roles):
        c = counts.select(F.col(key).alias(f"_k{i}"), F.col("_matches").alias(f"_m{i}"))
        combos = combos.join(c, combos[role] == c[f"_k{i}"], "left").drop(f"_k{i}")
        factors.append(F.coalesce(F.col(f"_m{i}"), F.lit(1)))
    repeat = factors[0]
    for factor in factors[1:]:
        repeat = repeat * factor
    combos = combos.select(*[F.col(r).alias(f"_r{i}") for i, r in enumerate(roles)],
                           repeat.alias("_repeat"))
    cond = None
    for i, role in enumerate(roles):
        c = pairs[role].eqNullSafe(combos[f"_r{i}"])
        cond = c if cond is None else cond & c
    out = pairs.join(combos, cond, "left")
    return (out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeat").cast("int"))))
            .drop("_copy", "_repeat", *[f"_r{i}" for i in range(len(roles))]))


def resolve_roles(pairs: DataFrame, directory: DataFrame, key: str, value: str,
                  roles: dict[str, str]) -> DataFrame:
    """Attach, per role column, the ``value`` of every directory row whose
    ``key`` equals it (left joins: a role without a match gives one NULL)."""
    out = pairs
    for role_col, out_name in roles.items():
        d = directory.select(F.col(key).alias(f"_rk_{out_name}"), F.col(value).alias(out_name))
        out = out.join(d, out[role_col] == d[f"_rk_{out_name}"], "left").drop(f"_rk_{out_name}")
    return out


def lookup_scalar(df: DataFrame, lookup: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Single-valued lookup: ``name`` is the lookup's ``value`` for the row's
    key, NULL without a match.  A key with two or more lookup rows that some
    row asks for fails the query, as a scalar subquery would."""
    single = lookup.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    joined = df.join(single, key, "left")
    # A filter, unlike a column, stays in the plan whichever columns are read.
    single_valued = F.when(F.col("_n") > 1, F.raise_error(
        F.concat(F.lit(f"lookup {key} has more than one {value} for "), F.col(key).cast("string")))
    ).otherwise(F.lit(True))
    return joined.where(single_valued).withColumn(name, F.col("_v")).drop("_n", "_v")


def lookup_first(lookup: DataFrame, key: str, where: Column, order: Sequence[Column]) -> DataFrame:
    """One lookup row per key: among rows meeting ``where``, the first in ``order``."""
    window = Window.partitionBy(key).orderBy(*order)
    return (lookup.where(where).withColumn("_position", F.row_number().over(window))
            .where(F.col("_position") == 1).drop("_position"))


def as_of(df: DataFrame, versions: DataFrame, key: str, time: str, since: str, order: Sequence[Column]) -> DataFrame:
    """``df`` with the columns of the row of ``versions`` in force for its ``key`` at its
    ``time``: the latest one whose ``since`` is not after it.  Rows with equal ``since``
    are picked by ``order``.  The columns are NULL when no version is in force.

    Each version is given the time at which the next one replaces it, so a row
    meets at most one; versions that start later don't matter.
    """
    first = Window.partitionBy(key, since).orderBy(*order)
    single = versions.where(F.col(since).isNotNull()).withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")
    single = single.withColumn("_until", F.lead(since).over(Window.partitionBy(key).orderBy(since))).withColumnRenamed(key, "_key")
    in_force = (df[key] == F.col("_key")) & (df[time] >= F.col(since)) & (F.col("_until").isNull() | (df[time] < F.col("_until")))
    return df.join(single, in_force, "left").drop("_key", "_until")
