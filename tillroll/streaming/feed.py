"""Load the raw export as a stream into the five warehouse tables.

Files of raw lines (in ``line_seq`` order across files) are read with a
declared schema and a streaming checkpoint, so a restart resumes after the
last finished batch.  A micro-batch only adds files, so its cost follows the
batch and not the warehouse:

* its lines, numbered after the previous ones, as a partition of invoice_items;
* partial aggregates of its lines, from which the other four tables follow.

``store_tables`` merges the partial aggregates into customers, products,
invoices and countries, when a run ends or on a schedule.  A batch repeated
after a failure rewrites its own files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import normalize as N
from tillroll.operators.clean import standardize_raw, valid_lines
from tillroll.operators.populations import sales_sums
from tillroll.plans.overview import table_row_counts
from tillroll.schema import RAW_LINES, read_table, read_tables, table_path
from tillroll.session import staged
from tillroll.sources.warehouse import write_table

BatchHook = Callable[[SparkSession, str, int], None]

# So many batches' partial aggregates are merged into one folder, which keeps
# the number of files small.  Must stay the same while a stream lives.
MERGE_EVERY = 100

# Files are gathered into batches of about this size where no number of files is given.
BATCH_BYTES = 128 * 1024 * 1024

# How partial aggregates of the same key combine.
MERGES = {
    "headers": (["invoice_no"], {"cust": F.min, "ctry": F.min, "invoice_date": F.min}),
    "sales": (["invoice_no"], {"lines": F.sum, "units": F.sum, "revenue": F.sum}),
    "customers": (["customer_id", "country"], {"n": F.sum, "first_seen": F.min}),
    "codes": (["stock_code", "description"], {"n": F.sum}),
    "names": (["country_key"], {"name": F.min}),
}


def _batch_path(target: str, name: str, batch_id: int) -> str:
    return f"{target}/_state/{name}/batch={batch_id:09d}"


def _parts(spark: SparkSession, target: str, name: str, first: int, last: int) -> DataFrame:
    stored = spark.read.parquet(f"{target}/_state/{name}")
    return stored.where(F.col("batch").between(first, last)).drop("batch")


def _merged(name: str, parts: DataFrame) -> DataFrame:
    keys, merges = MERGES[name]
    return parts.groupBy(*keys).agg(*[merge(column).alias(column) for column, merge in merges.items()])


def state(spark: SparkSession, target: str, name: str, last: int, only: DataFrame | None = None) -> DataFrame:
    """The aggregates ``name`` over all lines up to batch ``last``, one row per key.

    ``only`` restricts them to its keys before they are merged.
    """
    single = (last + 1) // MERGE_EVERY * MERGE_EVERY
    parts = _parts(spark, target, name, single, last)
    if single:
        parts = parts.unionByName(_parts(spark, target, f"{name}-merged", 0, single - 1))
    if only is not None:
        parts = parts.join(only, only.columns, "left_semi")
    return _merged(name, parts)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Add one micro-batch of raw lines to the lines and partial aggregates under ``target``.

    Only the first batch may find no earlier one: a later one would start over
    and lose all earlier lines, so it fails instead.
    """
    next_item = 1
    if batch_id > 0:
        next_item = spark.read.parquet(_batch_path(target, "finished", batch_id - 1)).first()["next_item_id"]
    items_path = f"{table_path(f'{target}/tables', 'invoice_items')}/batch={batch_id:09d}"
    with staged(valid_lines(standardize_raw(batch)), "batch-lines") as valid:
        N.build_invoice_items(valid, next_item).write.mode("overwrite").parquet(items_path)
        items = spark.read.parquet(items_path)
        partials = {
            "headers": N.first_headers(valid),
            "sales": sales_sums(items.where(F.col("invoice_no").isNotNull())),
            "customers": N.customer_counts(valid),
            "codes": N.description_counts(valid),
            "names": N.country_names(valid),
        }
        for name, part in partials.items():
            part.write.mode("overwrite").parquet(_batch_path(target, name, batch_id))
    if (batch_id + 1) % MERGE_EVERY == 0:
        for name in MERGES:
            recent = _merged(name, _parts(spark, target, name, batch_id + 1 - MERGE_EVERY, batch_id))
            recent.write.mode("overwrite").parquet(_batch_path(target, f"{name}-merged", batch_id))
    finished = spark.createDataFrame([(next_item + items.count(),)], "next_item_id long")
    finished.write.mode("overwrite").parquet(_batch_path(target, "finished", batch_id))


def store_tables(spark: SparkSession, target: str) -> None:
    """Store countries, customers, products and invoices as of the last finished batch.

    They lie with invoice_items under ``target/tables``, as a batch load would store them.
    """
    tables = f"{target}/tables"
    last = spark.read.parquet(f"{target}/_state/finished").agg(F.max("batch")).first()[0]
    write_table(N.number_countries(state(spark, target, "names", last)), tables, "countries", "overwrite")
    countries = read_table(spark, tables, "countries")
    write_table(N.customers_from(state(spark, target, "customers", last), countries), tables, "customers", "overwrite")
    write_table(N.products_from(state(spark, target, "codes", last)), tables, "products", "overwrite")
    write_table(N.invoices_from(state(spark, target, "headers", last), countries), tables, "invoices", "overwrite")


def raw_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """The raw export folder as a stream of all-text lines, oldest files first.

    Every batch costs some seconds however few its lines.  With ``None`` files per
    batch, small files share batches of ``BATCH_BYTES``.
    """
    lines = spark.readStream.schema(RAW_LINES)
    if files_per_batch is None:
        return lines.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    return lines.option("maxFilesPerTrigger", files_per_batch).parquet(source)


def stream_retail_feed(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    after_batch: BatchHook | None = None,
    available_now: bool = True,
):
    """Start the streaming load of ``source`` into ``target``; returns the StreamingQuery.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they arrive.  Call
    ``store_tables`` to bring the keyed tables up to date.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, target)
        if after_batch is not None:
            after_batch(spark, target, batch_id)

    writer = raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_row_counts(spark: SparkSession, target: str) -> DataFrame:
    return table_row_counts(read_tables(spark, f"{target}/tables"))
