"""Source readers.

Every reader returns a lazy DataFrame, so later ``select`` and ``where``
calls reach the scan: Parquet gets ``PushedFilters`` and a pruned
``ReadSchema``; JDBC gets the filter in its ``WHERE`` clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return scan_path(spark, f"{root.rstrip('/')}/{name}.parquet", "parquet", schema)


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: T.StructType | None = None,
              options: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table from its folder in any file format."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def name_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Give files a name in the catalog without copying them; dropping the table
    leaves them as they are."""
    spark.catalog.createTable(name, path=path, source=fmt)
    return name


def scan_jdbc(spark: SparkSession, table: str, options: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole relational table by name over JDBC.

    ``options`` carries the URL, driver and credentials and always comes from
    the caller.  For large tables give a numeric ``partition_column`` with its
    bounds: the read then runs as ``num_partitions`` parallel range queries
    instead of one single-task scan.
    """
    reader = (spark.read.format("jdbc").options(**options)
              .option("dbtable", table).option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def scan_delimited(spark: SparkSession, path: str, sep: str = ";",
                   schema: T.StructType | None = None) -> DataFrame:
    """Read delimited text with a header line.

    Without ``schema`` the column types are inferred, which costs an extra
    pass over the files; production jobs should pass the schema.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("encoding", "UTF-8").option("multiLine", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_documents(spark: SparkSession, source: str, schema: T.StructType,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a document collection with its fixed nested schema.

    A missing location raises instead of reading as empty: treating a failed
    read as an empty collection would make every stored record look new.
    """
    return scan_path(spark, source, fmt, schema, options)


def scan_documents_projected(spark: SparkSession, source: str, schema: T.StructType,
                             fields: list[str], fmt: str = "parquet") -> DataFrame:
    """Read only the named fields of a collection (column pruning at the scan)."""
    return scan_documents(spark, source, schema, fmt).select(*fields)


def sql_over_views(spark: SparkSession, text: str, args: dict | None = None,
                   **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them.

    Values go in as named parameters (``:name`` in ``text``), never pasted
    into the statement.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text, args=args)
