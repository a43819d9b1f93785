"""Column maps, filters and profiling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_names(names: Iterable[str]) -> list[str]:
    """Drop repeated names, compared ignoring case; the first spelling stays."""
    seen: set[str] = set()
    kept = []
    for name in names:
        folded = name.lower()
        if folded not in seen:
            seen.add(folded)
            kept.append(name)
    return kept


def project_list(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select a list of names that may repeat; each name is kept once.

    File formats reject repeated column names, and names resolve
    case-insensitively, so ``Manager_Id`` and ``Manager_ID`` are one column.
    """
    return df.select(*[F.col(n).alias(n) for n in unique_names(names)])


def count_non_null(df: DataFrame) -> DataFrame:
    """Per column, the number of rows where it has a value.

    One aggregate computes every count in a single pass (partial counts are
    combined map-side), then the one-row result is turned into
    ``(column_name, filled)`` rows.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled"))
             for i, c in enumerate(df.columns)]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.filled")


def first_rows(df: DataFrame, order: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 as ``position``.

    ``orderBy().limit()`` plans as a top-k: every task keeps only its best
    ``n`` rows, so only ``n`` rows per task cross the network.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def columns_to_rows(df: DataFrame, name: str = "check", value: str = "failing") -> DataFrame:
    """Turn a one-row table of named counts into ``(name, value)`` rows."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(value))
        for c in df.columns
    ])).alias("r")).select("r.*")
