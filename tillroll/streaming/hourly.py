"""Hourly sales revenue over the export as a stream, with a watermark for late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import standardize_raw, valid_lines
from tillroll.functions.text import wall_clock_from_instant, wall_clock_instant
from tillroll.schema import MONEY, REPORT_MONEY
from tillroll.streaming.feed import raw_stream


def hourly_sales(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Sales lines summed per event-time hour; an hour closes ``lateness`` after later lines arrive.

    A sales line has quantity > 0, a positive price once rounded to cents, and
    an invoice number that does not mark a cancellation.  The watermark is the
    latest event time seen minus ``lateness``; an hour is emitted once the
    watermark passes its end, and a line older than the watermark of the
    previous micro-batch is dropped.
    """
    valid = valid_lines(standardize_raw(lines))
    sales = valid.where(
        (F.col("quantity").cast("int") > 0)
        & (F.round("unit_price", 2).cast(MONEY) > 0)
        & (F.col("is_cancelled") == 0)
    )
    # Watermarks need an instant; the zone-less time is read as a UTC wall
    # clock, so no session time zone shifts an hour.
    sales = sales.withColumn("event_time", wall_clock_instant(F.col("invoice_date")))
    return (
        sales.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity").cast("int").cast("long")).alias("units"),
            F.sum("line_total").cast(REPORT_MONEY).alias("revenue"),
        )
        .select(
            wall_clock_from_instant(F.col("hour.start")).alias("hour_start"),
            wall_clock_from_instant(F.col("hour.end")).alias("hour_end"),
            "lines",
            "units",
            "revenue",
        )
    )


def streaming_hourly_revenue_watermark(
    spark: SparkSession, source: str, output: str, checkpoint: str, lateness: str = "2 hours", files_per_batch: int | None = 1
):
    """Append each closed hour to a Parquet sink at ``output`` (exactly once via the checkpoint)."""
    return (
        hourly_sales(raw_stream(spark, source, files_per_batch), lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
