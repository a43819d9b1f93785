"""Bounded-memory summaries: distinct counts, quantiles, frequent items."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(column: Column | str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; registers merge map-side, so one store
    with most of the rows still sends one small sketch per task."""
    return F.approx_count_distinct(column, rsd=relative_error)


def approx_quantiles(column: Column | str, fractions: list[float], accuracy: int = 10_000) -> Column:
    """Values whose rank is within ``1/accuracy`` of each fraction (GK sketch)."""
    return F.percentile_approx(column, fractions, accuracy)


def _misra_gries(column: str, k: int):
    def summarise(batches):
        counters = pd.Series(dtype="int64")
        decrement = 0
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
                decrement += int(cut)
        yield pd.DataFrame({"item": pd.Series(counters.index, dtype="object"),
                            "count": counters.values.astype("int64"),
                            "decrement": 0, "seen": 0})
        yield pd.DataFrame({"item": [None], "count": [0], "decrement": [decrement], "seen": [seen]})
    return summarise


def frequent_items(df: DataFrame, column: str, share: float, counters: int = 1000) -> DataFrame:
    """Values making up at least ``share`` of the non-NULL values, in one pass.

    Every task keeps a Misra-Gries summary of at most ``counters`` counters
    (batch counts merged into it, then the (k+1)-th largest subtracted), so
    its memory is bounded whatever the data.  Summed over tasks, a value's
    counter plus the total subtracted is never below its true count and at
    most N/(counters+1) above it.  Returns ``item, estimate`` for every value
    whose estimate reaches ``share`` of N: all truly frequent values, and no
    value below ``share - 1/(counters+1)`` of N.
    """
    summaries = df.select(column).mapInPandas(
        _misra_gries(column, counters),
        "item string, count long, decrement long, seen long",
    ).checkpoint(eager=True)
    totals = summaries.agg(F.sum("decrement").alias("d"), F.sum("seen").alias("n"))
    slack = totals.select("d").scalar()
    n = totals.select("n").scalar()
    estimates = (summaries.where(F.col("item").isNotNull()).groupBy("item")
                 .agg(F.sum("count").alias("count"))
                 .select("item", (F.col("count") + slack).alias("estimate")))
    return estimates.where(F.col("estimate") >= F.lit(share) * n)
