"""Store the warehouse tables as Parquet and read them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import month_label
from tillroll.schema import TABLE_SCHEMAS, RetailTables, conform, read_tables, table_path


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> None:
    conform(df, TABLE_SCHEMAS[name]).write.mode(mode).parquet(table_path(root, name))


def write_tables(t: RetailTables, root: str, mode: str = "overwrite") -> RetailTables:
    """Write the five tables under ``root`` (replace by default) and return them read back."""
    for name, df in t.as_dict().items():
        write_table(df, root, name, mode)
    return read_tables(t.countries.sparkSession, root)


# Layout for reads that filter invoices by month or cancellation and join
# invoices with their lines: invoices partitioned by month and cancellation,
# both fact tables bucketed and sorted on invoice_no with Bloom filters on
# customer and stock code, the dimensions sorted so that Parquet row-group
# statistics skip most files on point lookups.  A country's customers lie together.
# Its invoices, which the buckets scatter, are read from a second copy of the
# headers, partitioned by country and sorted by date.
CLUSTER_SORT = {
    "countries": ("country_id",),
    "customers": ("country_id", "customer_id"),
    "products": ("stock_code",),
}


def write_clustered(t: RetailTables, root: str, buckets: int, database: str | None = None) -> RetailTables:
    """Store the warehouse laid out for date, flag and join-key access; return it read back.

    ``invoices`` and ``invoice_items`` become bucketed catalog tables with
    their files under ``root``; a reader joining them on invoice_no then needs
    no shuffle.  Bucketing metadata lives in the session catalog.
    """
    spark = t.countries.sparkSession
    prefix = f"{database}." if database else ""
    for name, keys in CLUSTER_SORT.items():
        df = conform(getattr(t, name), TABLE_SCHEMAS[name])
        sorted_ = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        sorted_.write.mode("overwrite").option(f"parquet.bloom.filter.enabled#{keys[-1]}", "true").parquet(table_path(root, name))
    invoices = conform(t.invoices, TABLE_SCHEMAS["invoices"]).withColumn(
        "invoice_month", month_label(F.col("invoice_date"))
    )
    # Ranges split a country with most of the invoices over many tasks, and leave small ones whole.
    by_country = ("country_id", "invoice_date", "invoice_no")
    (
        conform(t.invoices, TABLE_SCHEMAS["invoices"])
        .repartitionByRange(*by_country)
        .sortWithinPartitions(*by_country)
        .write.mode("overwrite")
        .partitionBy("country_id")
        .parquet(table_path(root, "invoices_by_country"))
    )
    # Hash-partitioning on the bucket key first gives each write task one
    # bucket, so the layout holds buckets x months files, not tasks x that.
    (
        invoices.repartition(buckets, "invoice_no")
        .write.mode("overwrite")
        .partitionBy("invoice_month", "is_cancelled")
        .option("parquet.bloom.filter.enabled#customer_id", "true")
        .bucketBy(buckets, "invoice_no")
        .sortBy("invoice_no")
        .option("path", table_path(root, "invoices"))
        .saveAsTable(f"{prefix}{_table_name(root, 'invoices')}")
    )
    (
        conform(t.invoice_items, TABLE_SCHEMAS["invoice_items"])
        .repartition(buckets, "invoice_no")
        .write.mode("overwrite")
        .bucketBy(buckets, "invoice_no")
        .sortBy("invoice_no", "stock_code")
        .option("parquet.bloom.filter.enabled#stock_code", "true")
        .option("path", table_path(root, "invoice_items"))
        .saveAsTable(f"{prefix}{_table_name(root, 'invoice_items')}")
    )
    return read_clustered(spark, root, database)


def _table_name(root: str, name: str) -> str:
    tag = "".join(ch if ch.isalnum() else "_" for ch in root.rstrip("/").rsplit("/", 1)[-1])
    return f"{name}_{tag}"


def register_clustered(spark: SparkSession, root: str, buckets: int, database: str | None = None) -> None:
    """Register a stored clustered layout in this session's catalog (for example after a restart).

    Declares the bucketed tables over their existing files, with the same
    bucket count, sort and month partitions, and recovers the partitions.
    """
    prefix = f"{database}." if database else ""
    invoices = f"{prefix}{_table_name(root, 'invoices')}"
    items = f"{prefix}{_table_name(root, 'invoice_items')}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {invoices} (invoice_no STRING, customer_id BIGINT, country_id INT, "
        "invoice_date TIMESTAMP_NTZ, invoice_month STRING, is_cancelled INT) USING parquet "
        f"PARTITIONED BY (invoice_month, is_cancelled) CLUSTERED BY (invoice_no) SORTED BY (invoice_no) INTO {buckets} BUCKETS "
        f"LOCATION '{table_path(root, 'invoices')}'"
    )
    spark.sql(f"ALTER TABLE {invoices} RECOVER PARTITIONS")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {items} (item_id BIGINT, invoice_no STRING, stock_code STRING, "
        "description STRING, quantity INT, unit_price DECIMAL(10,2), line_total DECIMAL(10,2)) USING parquet "
        f"CLUSTERED BY (invoice_no) SORTED BY (invoice_no, stock_code) INTO {buckets} BUCKETS "
        f"LOCATION '{table_path(root, 'invoice_items')}'"
    )


def read_months(spark: SparkSession, root: str, first: str, last: str, database: str | None = None) -> DataFrame:
    """Invoices from month ``first`` to month ``last`` (``yyyy-MM``); other months' files are not opened."""
    prefix = f"{database}." if database else ""
    invoices = spark.table(f"{prefix}{_table_name(root, 'invoices')}")
    return conform(invoices.where(F.col("invoice_month").between(first, last)), TABLE_SCHEMAS["invoices"])


def read_country(spark: SparkSession, root: str, country_id: int) -> DataFrame:
    """Invoices of one country; other countries' files are not opened."""
    invoices = spark.read.parquet(table_path(root, "invoices_by_country"))
    return conform(invoices.where(F.col("country_id") == country_id), TABLE_SCHEMAS["invoices"])


def read_clustered(
    spark: SparkSession,
    root: str,
    database: str | None = None,
    since: dt.date | None = None,
    before: dt.date | None = None,
) -> RetailTables:
    """The stored tables; with ``since`` or ``before`` only invoices from, or up to but excluding, that date.

    Files of months outside these dates are not opened.
    """
    prefix = f"{database}." if database else ""
    plain = {n: conform(spark.read.parquet(table_path(root, n)), TABLE_SCHEMAS[n]) for n in CLUSTER_SORT}
    invoices, items = (spark.table(f"{prefix}{_table_name(root, n)}") for n in ("invoices", "invoice_items"))
    if since is not None:
        invoices = invoices.where((F.col("invoice_month") >= f"{since:%Y-%m}") & (F.col("invoice_date") >= F.lit(since)))
    if before is not None:
        invoices = invoices.where((F.col("invoice_month") <= f"{before:%Y-%m}") & (F.col("invoice_date") < F.lit(before)))
    facts = {"invoices": conform(invoices, TABLE_SCHEMAS["invoices"]), "invoice_items": conform(items, TABLE_SCHEMAS["invoice_items"])}
    return RetailTables(**plain, **facts)
