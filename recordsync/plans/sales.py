"""Sales documents: flattening, per-sale and per-store summaries, validation.

A sale document carries its lines as a nested ``items`` array.  Documents
loaded twice share an ``_id`` and are identical; summaries count them once.
Store names and customer e-mails are compared after trimming and
lower-casing, so spelling variants of one store or customer group together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsync.functions.columns import tidy
from recordsync.operators.dedupe import ranked_rows
from recordsync.operators.nested import document_totals, element_total, filter_array_any, unwind
from recordsync.operators.shaping import columns_to_rows
from recordsync.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from recordsync.session import fresh_location, fresh_table_name
from recordsync.sinks.writers import write_append, write_overwrite, write_table
from recordsync.sources.readers import scan_documents, sql_over_views
from recordsync.sources.schemas import SALE_DOCUMENT

#: The item the line-total report follows and the store of the customer report.
REPORT_ITEM = "printer paper"
REPORT_STORE = "New York"

#: Type of summed money: sums of sale totals stay at the sale totals' type.
MONEY = "decimal(33,2)"

#: Share of all sold lines above which an item counts as frequent.
FREQUENT_SHARE = 0.01


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales documents with their nested schema."""
    return scan_documents(spark, f"{root.rstrip('/')}/sale_documents.parquet", SALE_DOCUMENT)


def dedup_documents(docs: DataFrame) -> DataFrame:
    """One row per ``_id``.  Planned as an aggregate with a map-side step,
    so a large group of copies collapses before the shuffle."""
    return docs.dropDuplicates(["_id"])


# --------------------------------------------------------------------------- line reports

def sales_line_totals(docs: DataFrame, item: str = REPORT_ITEM) -> DataFrame:
    """Every line of every sale that contains ``item`` (exact name), with its
    own total.  The match comes before the unwind, so all lines of a matching
    sale are kept; no shuffle is needed."""
    matching = filter_array_any(docs.select("saleDate", "items"), "items", "name", item)
    return unwind(matching, "items", "line").select(
        "saleDate", element_total("line").alias("totalSale"))


def sales_line_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-line totals of every sale that contains the report item."""
    return sales_line_totals(read_sales(spark, root))


def flat_lines(docs: DataFrame) -> DataFrame:
    """One row per sold line with sale and customer fields and its position."""
    lines = unwind(docs.select("_id", "saleDate", "storeLocation", "customer", "items"),
                   "items", "line", position="item_index")
    return lines.select(
        "_id", "saleDate", "storeLocation", F.col("customer.email").alias("customer_email"), "item_index",
        F.col("line.name").alias("item_name"), F.col("line.tags").alias("tags"),
        F.col("line.price").alias("price"), F.col("line.quantity").alias("quantity"),
        element_total("line").alias("line_total"))


def sales_flat_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the documents and save the lines as a new managed table, read back."""
    name = fresh_table_name("sale_lines")
    write_table(flat_lines(read_sales(spark, root)), name)
    return spark.table(name)


def sales_customers_at(spark: SparkSession, docs: DataFrame, store: str = REPORT_STORE) -> DataFrame:
    """The customer of each sale at one store (exact name), through a named view."""
    return sql_over_views(spark, "SELECT customer FROM sales WHERE storeLocation = :store",
                          args={"store": store}, sales=docs)


def sales_customers_at_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the store's customers to a customer collection, read back."""
    target = fresh_location(spark, "store-customers")
    write_append(sales_customers_at(spark, read_sales(spark, root)), target)
    return spark.read.parquet(target)


def sales_table_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Save the documents, nested as they are, as a new managed table."""
    name = fresh_table_name("sale_documents_copy")
    write_table(read_sales(spark, root), name)
    return spark.table(name)


def sales_dedup_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales documents with each document id once."""
    return dedup_documents(read_sales(spark, root))


# --------------------------------------------------------------------------- per-sale summaries

def sale_totals(docs: DataFrame) -> DataFrame:
    """Per distinct sale: its line count and the sum of its counted line
    totals (NULL when none is counted), plus the tidied customer e-mail.

    The totals are computed inside each document first; only then are the
    copies of a document removed, so the shuffle carries these few narrow
    columns instead of whole nested documents.
    """
    return dedup_documents(per_sale_totals(docs))


def sale_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Line count and counted total of every distinct sale."""
    return sale_totals(read_sales(spark, root)).drop("customer_email")


def per_sale_totals(docs: DataFrame) -> DataFrame:
    """Per document (copies not yet removed): the narrow per-sale columns."""
    lines, total = document_totals("items")
    return docs.select("_id", "saleDate", "storeLocation", tidy("customer.email").alias("customer_email"),
                       lines.alias("lines"), total.alias("sale_total"))


def daily_store_revenue(docs: DataFrame) -> DataFrame:
    """Sales, lines and revenue per store and calendar day."""
    return store_day_revenue(sale_totals(docs))


def store_day_revenue(totals: DataFrame) -> DataFrame:
    """Store/day summary of distinct per-sale totals."""
    return (totals.groupBy(tidy("storeLocation").alias("store"), F.to_date("saleDate").alias("sale_day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("lines").alias("lines"),
                 F.sum("sale_total").cast(MONEY).alias("revenue")))


def sales_daily_store_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales, lines and revenue per tidied store and calendar day."""
    return daily_store_revenue(read_sales(spark, root))


def sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by store and month with store subtotals and a grand total."""
    totals = sale_totals(read_sales(spark, root)).select(
        tidy("storeLocation").alias("store"), F.date_format("saleDate", "yyyy-MM").alias("month"),
        "sale_total")
    return (totals.rollup("store", "month")
            .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("sales"),
                 F.sum("sale_total").cast(MONEY).alias("revenue"))
            .select(F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).alias("level"),
                    "store", "month", "sales", "revenue"))


def sales_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    """Spend and visit span per customer.  The walk-in account holds a large
    share of the documents; the partial aggregate folds it per task."""
    totals = sale_totals(read_sales(spark, root))
    return (totals.where(F.col("customer_email").isNotNull()).groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("sale_total").cast(MONEY).alias("revenue"),
                 F.min("saleDate").alias("first_sale"), F.max("saleDate").alias("last_sale")))


# --------------------------------------------------------------------------- per-item summaries

def distinct_lines(docs: DataFrame) -> DataFrame:
    """Lines of the distinct documents, with tidied store and item names."""
    lines = unwind(dedup_documents(docs.select("_id", "storeLocation", "items")), "items", "line")
    return lines.select("_id", tidy("storeLocation").alias("store"),
                        tidy("line.name").alias("item_name"), F.col("line.tags").alias("tags"),
                        F.col("line.quantity").alias("quantity"), element_total("line").alias("line_total"))


def sales_item_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and distinct sales per tidied item name."""
    lines = distinct_lines(read_sales(spark, root))
    return lines.groupBy("item_name").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("line_total").alias("revenue"),
        F.count_distinct("_id").alias("sales"))


def sales_top_items_per_store_job(spark: SparkSession, root: str) -> DataFrame:
    """The three items with the highest revenue in each store.

    Revenue per (store, item) is a partial aggregate; the top three per store
    keep a map-side group limit, so the hot store never gathers all its rows.
    """
    lines = distinct_lines(read_sales(spark, root)).where(
        F.col("store").isNotNull() & F.col("item_name").isNotNull())
    revenue = lines.groupBy("store", "item_name").agg(F.sum("line_total").alias("revenue"))
    ranked = ranked_rows(revenue, ["store"], [F.col("revenue").desc_nulls_last(), F.col("item_name").asc()],
                         "rank")
    return ranked.where(F.col("rank") <= 3).select("store", F.col("rank").cast("int"), "item_name", "revenue")


def sales_tag_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per product tag: lines unwound, then their distinct tags."""
    lines = distinct_lines(read_sales(spark, root))
    tagged = lines.select(F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"),
                          "line_total")
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))


# --------------------------------------------------------------------------- distinct customers and sketches

def _store_customers(docs: DataFrame) -> DataFrame:
    return docs.select(tidy("storeLocation").alias("store"), tidy("customer.email").alias("customer_email"))


def store_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers per store (distinct pairs, then counts)."""
    pairs = _store_customers(read_sales(spark, root))
    return pairs.groupBy("store").agg(F.count_distinct("customer_email").alias("customers"))


def store_distinct_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per store, within about 2% (HLL++)."""
    pairs = _store_customers(read_sales(spark, root))
    return pairs.groupBy("store").agg(approx_distinct("customer_email", 0.01).alias("customers_estimate"))


def sale_total_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of sale value per store."""
    totals = sale_totals(read_sales(spark, root)).where(F.col("sale_total").isNotNull())
    q = (totals.groupBy(tidy("storeLocation").alias("store"))
         .agg(F.count(F.lit(1)).alias("sales"), approx_quantiles("sale_total", [0.5, 0.9]).alias("q")))
    return q.select("store", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def item_frequency_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Items making up at least 1% of all sold lines, by one bounded-memory pass."""
    docs = read_sales(spark, root)
    names = unwind(docs.select("items"), "items", "line").select(tidy("line.name").alias("item_name"))
    found = frequent_items(names, "item_name", FREQUENT_SHARE)
    return found.select(F.col("item").alias("item_name"), F.col("estimate").alias("lines_estimate"))


# --------------------------------------------------------------------------- validation

def sales_document_checks(docs: DataFrame) -> DataFrame:
    """Counts of the known problems in the documents as loaded, one row per check."""
    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    def lines(found):
        return F.coalesce(F.sum(F.when(F.col("items").isNotNull(), F.size(found))), F.lit(0)).cast("bigint")

    incomplete = F.filter("items", lambda e: e["name"].isNull() | e["price"].isNull() | e["quantity"].isNull())
    zero = F.filter("items", lambda e: e["quantity"] == 0)
    doc_counts = docs.agg(
        (F.count(F.lit(1)) - F.count_distinct("_id")).alias("repeated_documents"),
        n(F.col("saleDate").isNull()).alias("null_sale_date"),
        n(F.col("storeLocation").isNull()).alias("null_store"),
        n(F.col("customer").isNull()).alias("null_customer"),
        n(F.col("items").isNull()).alias("null_items"),
        n(F.size("items") == 0).alias("empty_items"),
        lines(incomplete).alias("incomplete_lines"),
        lines(zero).alias("zero_quantity_lines"),
    )
    spellings = (docs.where(F.col("storeLocation").isNotNull()).groupBy("storeLocation")
                 .agg(F.count(F.lit(1)).alias("rows")).withColumn("store", tidy("storeLocation")))
    ranked = ranked_rows(spellings, ["store"], [F.col("rows").desc(), F.col("storeLocation").asc()], "_rank")
    untidy = ranked.agg(F.coalesce(F.sum(F.when(F.col("_rank") > 1, F.col("rows"))), F.lit(0))
                        .cast("bigint").alias("untidy_store"))

    return columns_to_rows(doc_counts).unionByName(columns_to_rows(untidy))


def store_spellings(docs: DataFrame) -> DataFrame:
    """Per store, its usual spelling and how many documents use another one.

    The usual spelling is the most frequent stored form among those that are
    equal after trimming and lower-casing, ties to the smaller form; it is
    the value a clean-up would write back.
    """
    per_spelling = (docs.where(F.col("storeLocation").isNotNull()).groupBy("storeLocation")
                    .agg(F.count(F.lit(1)).alias("rows")).withColumn("store", tidy("storeLocation")))
    ranked = ranked_rows(per_spelling, ["store"], [F.col("rows").desc(), F.col("storeLocation").asc()], "_rank")
    return ranked.groupBy("store").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("storeLocation"))).alias("usual_spelling"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("documents"),
        F.coalesce(F.sum(F.when(F.col("_rank") > 1, F.col("rows"))), F.lit(0)).alias("other_spelling_documents"))


def store_spellings_job(spark: SparkSession, root: str) -> DataFrame:
    """Usual spelling and spelling counts per store."""
    return store_spellings(read_sales(spark, root))


def sales_document_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the documents and write the counts as a report, read back."""
    target = fresh_location(spark, "sales-validation")
    write_overwrite(sales_document_checks(read_sales(spark, root)).coalesce(1), target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------- baskets and cohorts

def items_bought_together(docs: DataFrame) -> DataFrame:
    """Per pair of items that some sale holds together: the sales with each and with
    both, and ``lift``, how many times more often than chance they meet.

    The pairs are formed inside each sale, an item with itself standing for its own
    sales and a pair of NULLs for the sale, and are summed up in every task before
    they are shuffled: a very common item costs a row for each partner and task.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda line: tidy(line["name"])), lambda name: name.isNotNull())))
    baskets = dedup_documents(docs.select("_id", names.alias("names"))).where(F.size("names") > 0)
    none = F.lit(None).cast("string")
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 1, F.size("names") - i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = (baskets.select(F.explode(F.concat(F.array(F.struct(none.alias("a"), none.alias("b"))), pairs)).alias("pair"))
               .groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("sales"))).checkpoint(eager=True)
    sales = counted.where("a is null").agg(F.max("sales")).scalar().cast("double")
    first, second = (counted.where("a = b").select(F.col("a").alias(f"item_{x}"), F.col("sales").alias(f"sales_{x}")) for x in "ab")
    both = counted.where("a != b").select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("sales").alias("sales_together"))
    lift = F.col("sales_together") * sales / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return both.join(first, "item_a").join(second, "item_b").select(
        "item_a", "item_b", "sales_a", "sales_b", "sales_together", lift.alias("lift"))


def sales_items_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Items that are sold in the same sale, with how much more often than chance."""
    return items_bought_together(read_sales(spark, root))


def customer_retention(docs: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of its customers bought
    again then, and their share.

    Customers are reduced to one row for each month they bought in, so copies of a
    document and the many sales of one account cost nothing further on.
    """
    month = F.trunc("saleDate", "month")
    active = (docs.select(tidy("customer.email").alias("email"), month.alias("month"))
              .where("email is not null and month is not null").distinct())
    first = F.min("month").over(Window.partitionBy("email"))
    since = active.select(first.alias("cohort_month"), "month").select("cohort_month", (
        12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int").alias("months_since"))
    counted = since.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("share", F.col("customers").cast("double") / size)


def sales_customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """How many customers come back in the months after their first purchase."""
    return customer_retention(read_sales(spark, root))


def customer_master(docs: DataFrame) -> DataFrame:
    """One record per customer: each field's latest value that isn't NULL.

    Every field is one aggregate, summed up in part before the shuffle, so an account
    with very many sales costs a row for each task.
    """
    known = docs.select(tidy("customer.email").alias("customer_email"), "saleDate", "_id", "customer").where("customer_email is not null")
    latest = [F.max(F.when(F.col(f"customer.{f}").isNotNull(), F.struct("saleDate", "_id", F.col(f"customer.{f}").alias("value"))))["value"].alias(f)
              for f in ("name", "segment", "age", "satisfaction")]
    return known.groupBy("customer_email").agg(*latest)


def sales_customer_master_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one trusted record per customer as a collection, read back."""
    target = fresh_location(spark, "customers")
    write_overwrite(customer_master(read_sales(spark, root)), target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------- reference SQL
#
# Plain SQL statements of what each job returns, over the tables as views
# under their own names (DuckDB dialect); the tests compare each job with its
# statement.

_DEDUP_SQL = "SELECT * FROM sale_documents QUALIFY row_number() OVER (PARTITION BY _id) = 1"

_TOTALS_SQL = f"""
WITH d AS ({_DEDUP_SQL}),
l AS (SELECT _id, unnest(items) AS e FROM d),
t AS (SELECT _id, sum(e.price * e.quantity) AS sale_total FROM l GROUP BY _id)
SELECT d._id, d.saleDate, d.storeLocation, d.customer, CAST(coalesce(len(d.items), 0) AS BIGINT) AS lines,
       t.sale_total
FROM d LEFT JOIN t ON t._id = d._id"""

_LINES_SQL = f"""
SELECT _id, lower(trim(storeLocation)) AS store, lower(trim(e.name)) AS item_name, e.tags AS tags,
       e.quantity AS quantity, e.price * e.quantity AS line_total
FROM (SELECT _id, storeLocation, unnest(items) AS e FROM ({_DEDUP_SQL}) d) l"""

SALES_LINE_TOTALS_SQL = """
SELECT saleDate, e.price * e.quantity AS totalSale
FROM (SELECT saleDate, unnest(items) AS e FROM sale_documents
      WHERE len(list_filter(items, lambda x: x.name = 'printer paper')) > 0) l"""

SALES_CUSTOMERS_AT_SQL = "SELECT customer FROM sale_documents WHERE storeLocation = 'New York'"

SALES_TABLE_COPY_SQL = "SELECT * FROM sale_documents"

SALES_DEDUP_DOCUMENTS_SQL = _DEDUP_SQL

SALES_FLAT_LINES_SQL = """
SELECT _id, saleDate, storeLocation, customer_email, CAST(item_index AS INTEGER) AS item_index,
       e.name AS item_name, e.tags AS tags, e.price AS price, e.quantity AS quantity,
       e.price * e.quantity AS line_total
FROM (SELECT _id, saleDate, storeLocation, customer.email AS customer_email,
             unnest(range(1, len(items) + 1)) AS item_index, unnest(items) AS e
      FROM sale_documents) l"""

SALE_TOTALS_SQL = f"SELECT _id, saleDate, storeLocation, lines, sale_total FROM ({_TOTALS_SQL}) t"

SALES_DAILY_STORE_REVENUE_SQL = f"""
SELECT lower(trim(storeLocation)) AS store, CAST(saleDate AS DATE) AS sale_day, count(*) AS sales,
       sum(lines) AS lines, sum(sale_total) AS revenue
FROM ({_TOTALS_SQL}) t GROUP BY 1, 2"""

SALES_ROLLUP_SQL = f"""
SELECT CAST(grouping(store) + grouping(month) AS INTEGER) AS level, store, month,
       count(*) AS sales, sum(sale_total) AS revenue
FROM (SELECT lower(trim(storeLocation)) AS store, strftime(saleDate, '%Y-%m') AS month, sale_total
      FROM ({_TOTALS_SQL}) t) x
GROUP BY ROLLUP (store, month)"""

SALES_CUSTOMER_SPEND_SQL = f"""
SELECT lower(trim(customer.email)) AS customer_email, count(*) AS sales, sum(sale_total) AS revenue,
       min(saleDate) AS first_sale, max(saleDate) AS last_sale
FROM ({_TOTALS_SQL}) t WHERE customer.email IS NOT NULL GROUP BY 1"""

SALES_ITEM_REVENUE_SQL = f"""
SELECT item_name, sum(quantity) AS units, sum(line_total) AS revenue, count(DISTINCT _id) AS sales
FROM ({_LINES_SQL}) l GROUP BY item_name"""

SALES_TOP_ITEMS_PER_STORE_SQL = f"""
SELECT store, CAST("rank" AS INTEGER) AS "rank", item_name, revenue FROM (
    SELECT store, item_name, revenue,
           row_number() OVER (PARTITION BY store ORDER BY revenue DESC NULLS LAST, item_name ASC) AS "rank"
    FROM (SELECT store, item_name, sum(line_total) AS revenue FROM ({_LINES_SQL}) l
          WHERE store IS NOT NULL AND item_name IS NOT NULL GROUP BY store, item_name) r) x
WHERE "rank" <= 3"""

SALES_TAG_REVENUE_SQL = f"""
SELECT tag, count(*) AS lines, sum(line_total) AS revenue
FROM (SELECT unnest(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS tag, line_total
      FROM ({_LINES_SQL}) l) t
GROUP BY tag"""

STORE_DISTINCT_CUSTOMERS_SQL = """
SELECT lower(trim(storeLocation)) AS store, count(DISTINCT lower(trim(customer.email))) AS customers
FROM sale_documents GROUP BY 1"""

SALES_DOCUMENT_VALIDATION_SQL = """
WITH l AS (SELECT unnest(items) AS e FROM sale_documents),
s AS (SELECT storeLocation, lower(trim(storeLocation)) AS store, count(*) AS n
      FROM sale_documents WHERE storeLocation IS NOT NULL GROUP BY storeLocation),
r AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY n DESC, storeLocation ASC) AS position FROM s)
SELECT 'repeated_documents' AS "check", count(*) - count(DISTINCT _id) AS failing FROM sale_documents
UNION ALL SELECT 'null_sale_date', count(*) FROM sale_documents WHERE saleDate IS NULL
UNION ALL SELECT 'null_store', count(*) FROM sale_documents WHERE storeLocation IS NULL
UNION ALL SELECT 'untidy_store', coalesce(sum(n), 0) FROM r WHERE position > 1
UNION ALL SELECT 'null_customer', count(*) FROM sale_documents WHERE customer IS NULL
UNION ALL SELECT 'null_items', count(*) FROM sale_documents WHERE items IS NULL
UNION ALL SELECT 'empty_items', count(*) FROM sale_documents WHERE len(items) = 0
UNION ALL SELECT 'incomplete_lines', count(*) FROM l
    WHERE e IS NULL OR e.name IS NULL OR e.price IS NULL OR e.quantity IS NULL
UNION ALL SELECT 'zero_quantity_lines', count(*) FROM l WHERE e.quantity = 0"""

STORE_SPELLINGS_SQL = """
WITH s AS (SELECT storeLocation, lower(trim(storeLocation)) AS store, count(*) AS n
           FROM sale_documents WHERE storeLocation IS NOT NULL GROUP BY storeLocation),
r AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY n DESC, storeLocation ASC) AS position FROM s)
SELECT store, max(CASE WHEN position = 1 THEN storeLocation END) AS usual_spelling, count(*) AS spellings,
       sum(n) AS documents, coalesce(sum(CASE WHEN position > 1 THEN n END), 0) AS other_spelling_documents
FROM r GROUP BY store"""

SALES_ITEMS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
    SELECT DISTINCT _id, lower(trim(line.name)) AS item
    FROM (SELECT _id, unnest(items) AS line FROM sale_documents) l WHERE line.name IS NOT NULL),
single AS (SELECT item, count(*) AS sales FROM lines GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, any_value(x.sales) AS sales_a, any_value(y.sales) AS sales_b, count(*) AS sales_together,
       count(*) * CAST((SELECT count(DISTINCT _id) FROM lines) AS DOUBLE) / (CAST(any_value(x.sales) AS DOUBLE) * any_value(y.sales)) AS lift
FROM lines a JOIN lines b ON a._id = b._id AND a.item < b.item JOIN single x ON x.item = a.item JOIN single y ON y.item = b.item
GROUP BY a.item, b.item"""

SALES_CUSTOMER_RETENTION_SQL = """
WITH bought AS (
    SELECT DISTINCT lower(trim(customer.email)) AS email, CAST(date_trunc('month', saleDate) AS DATE) AS month
    FROM sale_documents WHERE customer.email IS NOT NULL AND saleDate IS NOT NULL),
cohorts AS (SELECT email, min(month) AS cohort_month FROM bought GROUP BY email)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM cohorts x WHERE x.cohort_month = c.cohort_month) AS share
FROM bought JOIN cohorts c USING (email) GROUP BY cohort_month, date_diff('month', cohort_month, month)"""

SALES_CUSTOMER_MASTER_SQL = f"""
WITH d AS (SELECT lower(trim(customer.email)) AS customer_email, _id, saleDate, customer FROM sale_documents WHERE customer.email IS NOT NULL)
SELECT customer_email, {", ".join(f"""
    first(customer.{f} ORDER BY saleDate DESC NULLS LAST, _id DESC) FILTER (customer.{f} IS NOT NULL) AS {f}""" for f in ("name", "segment", "age", "satisfaction"))}
FROM d GROUP BY customer_email"""
