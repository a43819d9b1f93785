"""When customers stop buying for half a year, kept up to date as documents arrive.

A customer's sales form visits: runs of sales of which none is more than ``LAPSE``
after the one before.  Visits are all that later documents can change: a late sale
falls within one, extends it, joins two or stands alone.  So the stored table holds a
row for each visit, not for each sale, and any order of arrival ends in the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsync.functions.columns import tidy
from recordsync.streaming.sales_stream import SummaryTable, _run, document_stream

#: A customer lapses this long after a sale that no other follows.
LAPSE_DAYS = 180


def _later(column: str):
    return F.col(column) + F.expr(f"interval {LAPSE_DAYS} days")


def short_visits(docs: DataFrame) -> DataFrame:
    """(customer_email, first_sale, last_sale): each customer's sales of every span of half
    a lapse.  They are aggregated before the shuffle, so an account with very many
    sales, or a document with many copies, leaves a few rows a year."""
    sold = docs.select(tidy("customer.email").alias("customer_email"), "saleDate").where("customer_email is not null and saleDate is not null")
    span = F.floor(F.datediff("saleDate", F.lit("1970-01-01").cast("date")) / (LAPSE_DAYS // 2))
    return sold.groupBy("customer_email", span.alias("span")).agg(
        F.min("saleDate").alias("first_sale"), F.max("saleDate").alias("last_sale")).drop("span")


def customer_visits(parts: DataFrame) -> DataFrame:
    """Join parts of visits (customer_email, first_sale, last_sale) that no lapse separates,
    and add ``lapsed_at`` and ``returned_at``, NULL where that has not happened."""
    by_customer = Window.partitionBy("customer_email").orderBy("first_sale", "last_sale")
    before = F.max("last_sale").over(by_customer.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(F.col("first_sale") <= before + F.expr(f"interval {LAPSE_DAYS} days"), F.lit(False)), 0).otherwise(1)
    numbered = parts.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(by_customer.rowsBetween(Window.unboundedPreceding, 0)))
    visits = numbered.groupBy("customer_email", "visit").agg(F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))
    latest = parts.agg(F.max("last_sale")).scalar()
    back = F.lead("first_sale").over(Window.partitionBy("customer_email").orderBy("visit"))
    visits = visits.withColumn("returned_at", back)
    lapsed = F.col("returned_at").isNotNull() | (latest > _later("last_sale"))
    return visits.select("customer_email", "first_sale", "last_sale", F.when(lapsed, _later("last_sale")).alias("lapsed_at"), "returned_at")


def lapses(visits: DataFrame) -> DataFrame:
    """One row per lapse: the last sale before it, its time, and the next sale if any."""
    return visits.where("lapsed_at is not null").select("customer_email", "last_sale", "lapsed_at", "returned_at")


def refresh_customer_lapses(spark: SparkSession, source: str, table: SummaryTable, checkpoint: str,
                            files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Bring the table of visits up to date with the arrived documents.

    Each batch joins its sales to the stored visits and publishes a new version, which
    readers see at once or not at all.  A batch that is applied again, as after a stop,
    changes nothing, and neither does a document that arrives again.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id <= table.applied_batch(session):
            return
        parts = short_visits(batch)
        if table.exists(session):
            parts = parts.unionByName(table.read(session).select("customer_email", "first_sale", "last_sale"))
        table.publish(session, customer_visits(parts), batch_id)

    return _run(document_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge_batch)
                .option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------- reference SQL

CUSTOMER_LAPSES_SQL = f"""
WITH sold AS (
    SELECT DISTINCT lower(trim(customer.email)) AS customer_email, saleDate AS last_sale
    FROM sale_documents WHERE customer.email IS NOT NULL AND saleDate IS NOT NULL),
following AS (SELECT *, lead(last_sale) OVER (PARTITION BY customer_email ORDER BY last_sale) AS returned_at FROM sold)
SELECT customer_email, last_sale, last_sale + INTERVAL {LAPSE_DAYS} DAY AS lapsed_at, returned_at FROM following
WHERE coalesce(returned_at, (SELECT max(last_sale) FROM sold)) > last_sale + INTERVAL {LAPSE_DAYS} DAY"""
