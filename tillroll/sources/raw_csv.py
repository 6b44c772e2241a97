"""Read the raw invoice-line CSV export as text, keeping file order.

The file is read with a declared all-text schema (no inference), columns are
taken by position, and a quote inside a quoted field is written doubled.
Missing-value tokens become null.  ``line_seq`` numbers the lines 0.. in file
order without a shuffle: rows are tagged with their file, split offset and
``monotonically_increasing_id``; the row counts per split (one small row per
split) are prefix-summed in (file, offset) order and added back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parse import null_if_missing
from tillroll.operators.clean import RAW_FIELDS

# Header of the export, in file column order.
CSV_HEADER = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")

CSV_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(CSV_HEADER))])


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Raw lines with ``line_seq`` and the eight standard text fields.

    ``multiline`` allows line breaks inside quoted fields and reads each file in
    one task, which suits an export of many files.  Without it large files are
    split, and a record that a line break cuts in two raises an error.
    """
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE" if multiline else "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        *[null_if_missing(F.col(f"_c{i}")).alias(name) for i, name in enumerate(RAW_FIELDS)],
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first")
    )
    # Part files are ordered by number: part-100000 follows part-99999.
    part = F.regexp_extract("_file", r"part-(\d+)[^/]*$", 1).try_cast("long")
    in_order = Window.orderBy(part, "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("_rows").over(in_order)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    # One row per file split: bounded by input size / spark.sql.files.maxPartitionBytes,
    # so it is broadcast and the lines themselves are never shuffled.
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_block"])
    return numbered.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_seq"), *RAW_FIELDS
    )


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Write standardized raw lines as a headered CSV in line_seq order (one file per range)."""
    ordered = raw.orderBy("line_seq").select(
        *[F.col(n).alias(h) for n, h in zip(RAW_FIELDS, CSV_HEADER)]
    )
    (
        ordered.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
