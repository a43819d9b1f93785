"""Sales jobs over a stream of arriving documents.

Documents land as files in a folder.  Every job keeps its progress in a
checkpoint folder: the file source records which files each batch took and
the sinks record which batches they committed, so a job stopped at any point
and started again neither loses nor repeats a document.  By default a
job runs with ``availableNow``: it takes everything that has arrived, in as
many batches as the source splits it into, and stops, which suits scheduled
incremental refreshes; given a ``trigger`` it keeps running as an always-on
stream and the running query is returned.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsync.operators.snapshot import insert_unseen
from recordsync.plans.sales import per_sale_totals, sales_customers_at, sales_line_totals, store_day_revenue
from recordsync.sources.schemas import SALE_DOCUMENT

#: Store-day summary columns; ``store`` and ``sale_day`` may be NULL groups.
SUMMARY_KEYS = ["store", "sale_day"]


def document_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving sale documents, read with their fixed nested schema."""
    reader = spark.readStream.schema(SALE_DOCUMENT).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source)


def _run(writer, trigger: dict | None = None) -> StreamingQuery | None:
    """Start the query.  Without ``trigger`` it takes everything that has
    arrived and returns when done; with one (for example
    ``{"processingTime": "1 minute"}``) it keeps running and is returned."""
    if trigger is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(**trigger).start()


def append_to(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Append each batch to a Parquet folder, exactly once."""
    return _run(df.writeStream.format("parquet").outputMode("append")
                .option("path", sink).option("checkpointLocation", checkpoint), trigger)


def stream_line_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Printer-paper line totals of arriving documents, appended to ``sink``."""
    return append_to(sales_line_totals(document_stream(spark, source, files_per_batch)), sink, checkpoint, trigger)


def stream_customers_at(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Customers of the report store's arriving sales, appended to a collection."""
    docs = document_stream(spark, source, files_per_batch)
    return append_to(sales_customers_at(spark, docs), sink, checkpoint, trigger)


# --------------------------------------------------------------------------- summary tables

@dataclass
class SummaryTable:
    """A catalog table whose data lives in one version folder per batch.

    A refresh writes a complete new version next to the old ones and then
    points the table at it with ``ALTER TABLE ... SET LOCATION``: readers
    see the previous version until that single catalog change, never a
    half-written one.  The version folder's name carries the batch id, which
    makes re-applying a batch after a restart a no-op.
    """

    name: str
    base: str

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def applied_batch(self, spark: SparkSession) -> int:
        if not self.exists(spark):
            return -1
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'") \
            .select("data_type").first()[0]
        found = re.search(r"/batch=(\d+)/?$", location)
        return int(found.group(1)) if found else -1

    def read(self, spark: SparkSession) -> DataFrame:
        """The current version.  The table is refreshed first: a batch
        publishes from the stream's own session, whose catalog change the
        caller's cached relation has not seen yet."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def publish(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.base.rstrip('/')}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if self.exists(spark):
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {self.name}")
        else:
            spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{path}'")


@dataclass
class PeriodSummary:
    """A catalog table of store-day totals in partitions by period of sale.

    A refresh reads and rewrites only the periods that its documents were sold
    in, so its cost follows the arrivals and not the history.  Each changed
    period is written to a new folder, and its partition is then pointed there:
    readers see a period before or after the change, never half-written.
    Earlier folders are kept.

    ``pattern`` is the date pattern that names a period: months suit very many
    stores, years (``yyyy``) keep the table of a few stores in fewer files.
    """

    name: str
    base: str
    pattern: str = "yyyy-MM"

    def read(self, spark: SparkSession) -> DataFrame:
        """The store-day totals as they stand."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).drop("batch", "period")

    def written(self, spark: SparkSession, periods: list[str]) -> dict[str, int]:
        """The batch that last wrote each of ``periods``; those not stored are left out."""
        stored = spark.table(self.name).where(F.col("period").isin(periods))
        return {row[0]: row[1] for row in stored.groupBy("period").agg(F.max("batch")).collect()}

    def add(self, spark: SparkSession, arrived: DataFrame, batch_id: int) -> None:
        """Add the store-day totals of a batch, once however often it is applied.

        Totals without a day are kept in the period ``none``.  Only the names
        of the periods reach the driver.
        """
        arrived = arrived.withColumns({"batch": F.lit(batch_id).cast("long"),
                                       "period": F.coalesce(F.date_format("sale_day", self.pattern), F.lit("none"))})
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in arrived.schema)
        base = self.base.rstrip("/")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                  f"PARTITIONED BY (period) LOCATION '{base}/table'")
        arrived.persist()
        try:
            periods = [row[0] for row in arrived.select("period").distinct().collect()]
            written = self.written(spark, periods)
            # After a stop, some periods may hold this batch already.
            periods = sorted(p for p in periods if written.get(p, -1) < batch_id)
            if not periods:
                return
            touched = F.col("period").isin(periods)
            rows = merge_summaries(spark.table(self.name).where(touched), arrived.where(touched))
            folder = f"{base}/batch-{batch_id}-{uuid.uuid4().hex}"
            rows.repartition("period").write.partitionBy("period").parquet(folder)
        finally:
            arrived.unpersist()
        places = {p: f"PARTITION (period = '{p}')" for p in periods}
        added = " ".join(f"{places[p]} LOCATION '{folder}/period={p}'" for p in periods if p not in written)
        if added:
            spark.sql(f"ALTER TABLE {self.name} ADD {added}")
        for p in written.keys() & places.keys():
            spark.sql(f"ALTER TABLE {self.name} {places[p]} SET LOCATION '{folder}/period={p}'")
        spark.catalog.refreshTable(self.name)


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add new store-day totals to stored ones (NULL store or day are groups)."""
    counts = old.unionByName(new).groupBy("period", *SUMMARY_KEYS)
    return counts.agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"),
                      F.sum("revenue").cast("decimal(33,2)").alias("revenue"), F.max("batch").alias("batch")).select(new.columns)


def refresh_store_day_summary(spark: SparkSession, source: str, table: PeriodSummary, checkpoint: str,
                              files_per_batch: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery | None:
    """Bring the store-day revenue table up to date with arrived documents.

    Document ids seen in any earlier batch are kept in the stream's state, so
    a document arriving twice counts once; documents are counted on their own
    sale day however late they arrive (there is no watermark, nothing is
    dropped).  Per-sale totals are computed inside each document before the
    de-duplication, so the stream state and shuffles carry narrow rows: only
    what the summary needs, which Spark does not prune across ``foreachBatch``.
    A batch that was published before a stop is read again, which brings the
    stream's state up to it, and changes nothing.
    """
    sales = per_sale_totals(document_stream(spark, source, files_per_batch))
    totals = sales.select("_id", "storeLocation", F.to_date("saleDate").alias("saleDate"), "lines", "sale_total").dropDuplicates(["_id"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.sparkSession, store_day_revenue(batch), batch_id)

    return _run(totals.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------- archive

def ensure_archive(spark: SparkSession, archive: str) -> None:
    """Create an empty archive folder with the document schema if none exists."""
    try:
        spark.read.schema(SALE_DOCUMENT).parquet(archive).limit(0).collect()
    except AnalysisException:
        spark.createDataFrame([], SALE_DOCUMENT).write.mode("errorifexists").parquet(archive)


def merge_into_archive(spark: SparkSession, archive: str, arriving: DataFrame) -> None:
    """Insert the arriving documents whose ``_id`` the archive lacks; keep the
    rest unchanged.  Running it again with the same input inserts nothing."""
    stored = spark.read.schema(SALE_DOCUMENT).parquet(archive)
    insert_unseen(stored, arriving, ["_id"]).write.mode("append").parquet(archive)


def stream_into_archive(spark: SparkSession, source: str, archive: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Merge every batch of arriving documents into the archive by ``_id``.

    A replayed batch finds its documents already archived and adds nothing.
    """
    ensure_archive(spark, archive)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_archive(batch.sparkSession, archive, batch)

    return _run(document_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge_batch)
                .option("checkpointLocation", checkpoint), trigger)
