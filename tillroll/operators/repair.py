"""Find and mend the damage that repeated loads leave in the stored lines.

* ``reconcile_retail_feed`` compares an export with the warehouse per invoice.
* ``removable_lines`` finds lines without an invoice and lines that a reload
  appended again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators.normalize import BUILD_INVOICE_ITEMS_SQL, BUILD_INVOICES_SQL, BUILD_COUNTRIES_SQL
from tillroll.operators.normalize import build_countries, build_invoices, typed_items
from tillroll.operators.ranking import rank_within
from tillroll.schema import INVOICE_ITEMS, RetailTables, conform
from tillroll.session import stored

# A line's content: everything but its id and its invoice.
CONTENT = ("stock_code", "description", "quantity", "unit_price", "line_total")


def _named_headers(invoices: DataFrame, countries: DataFrame) -> DataFrame:
    """Headers with their country's folded name in place of its id."""
    names = countries.select("country_id", fold(F.col("name")).alias("country"))
    return invoices.where(F.col("invoice_no").isNotNull()).join(names, "country_id", "left").select(
        "invoice_no", F.struct("customer_id", "invoice_date", "is_cancelled", "country").alias("header")
    )


def reconcile_retail_feed(valid: DataFrame, t: RetailTables) -> DataFrame:
    """Per invoice number of either side: line counts, lines that pair off, and whether the headers agree.

    Lines are counted per distinct content on each side, so repeats combine
    before the shuffle and a pair never has to be formed.
    """
    exported = typed_items(valid).select("invoice_no", *CONTENT, F.lit(1).alias("_new"), F.lit(0).alias("_old"))
    stored = t.invoice_items.select("invoice_no", *CONTENT, F.lit(0).alias("_new"), F.lit(1).alias("_old"))
    per_content = (
        exported.unionByName(stored)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", *CONTENT)
        .agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    )
    lines = per_content.groupBy("invoice_no").agg(
        F.sum("_new").alias("export_lines"),
        F.sum("_old").alias("stored_lines"),
        F.sum(F.least("_new", "_old")).alias("matched_lines"),
    )
    built = build_countries(valid)
    new = _named_headers(build_invoices(valid, built), built).withColumnRenamed("header", "_new")
    old = _named_headers(t.invoices, t.countries).withColumnRenamed("header", "_old")
    same = [F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")) for c in ("customer_id", "invoice_date", "is_cancelled", "country")]
    both = F.col("_new").isNotNull() & F.col("_old").isNotNull()
    headers = new.join(old, "invoice_no", "full").select(
        "invoice_no", reduce(Column.__and__, same, both).alias("header_equal")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("export_lines", "stored_lines", "matched_lines")]
    return lines.join(headers, "invoice_no", "full").select(
        "invoice_no", *counts, F.coalesce("header_equal", F.lit(False)).alias("header_equal")
    )


def _divisors(n: Column) -> Column:
    """Divisors of ``n`` as an array, found up to its square root."""
    low = F.filter(F.sequence(F.lit(1).cast("long"), F.floor(F.sqrt(n)).cast("long")), lambda d: n % d == 0)
    return F.array_union(low, F.transform(low, lambda d: (n / d).cast("long")))


def reloaded_lines(items: DataFrame) -> DataFrame:
    """item_id of every line after the first run of an invoice that is one sequence repeated in full.

    An invoice of n lines can only be k equal runs if every distinct line
    occurs a multiple of k times.  Few invoices pass that count, and only
    their lines are put in order and compared.  The largest fitting k leaves
    the shortest run.
    """
    contents = items.groupBy("invoice_no", *CONTENT).agg(
        F.count(F.lit(1)).alias("_n"), F.min("item_id").alias("content")
    )
    repeated = (
        contents.groupBy("invoice_no")
        .agg(F.min("_n").alias("_least"), F.sum("_n").alias("lines"))
        .where(F.col("_least") > 1)
        .select("invoice_no", "lines", F.explode(_divisors(F.col("_least"))).alias("runs"))
        .where(F.col("runs") > 1)
    )
    possible = (
        repeated.join(contents.select("invoice_no", "_n"), "invoice_no")
        .groupBy("invoice_no", "lines", "runs")
        .agg(F.max(F.col("_n") % F.col("runs")).alias("_rest"))
        .where(F.col("_rest") == 0)
        .select("invoice_no", (F.col("lines") / F.col("runs")).cast("long").alias("length"))
    )
    suspects = items.join(possible.select("invoice_no").distinct(), "invoice_no", "left_semi")
    keyed = suspects.alias("s").join(
        contents.alias("c"),
        reduce(Column.__and__, [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in CONTENT], F.col("s.invoice_no") == F.col("c.invoice_no")),
    )
    placed = rank_within(keyed.select("s.invoice_no", "s.item_id", "content"), "invoice_no", [F.col("item_id").asc()], "place")
    in_run = (F.col("place") - 1) % F.col("length")
    fitting = (
        placed.join(possible, "invoice_no")
        .groupBy("invoice_no", "length", in_run.alias("_at"))
        .agg((F.min("content") == F.max("content")).alias("_equal"))
        .groupBy("invoice_no", "length")
        .agg(F.every("_equal").alias("_equal"))
        .where("_equal")
        .groupBy("invoice_no")
        .agg(F.min("length").alias("length"))
    )
    return placed.join(fitting, "invoice_no").where(F.col("place") > F.col("length")).select("item_id")


def removable_lines(t: RetailTables) -> DataFrame:
    """Stored lines to take out, with all columns and the reason: 'no invoice' or 'reload'."""
    known = t.invoices.select("invoice_no").distinct()
    sound = known.join(_repeating_invoices(t.invoice_items), "invoice_no", "left").where("repeats is null").select("invoice_no")
    # Most invoices are sound, so their lines leave in one join and only the others are looked at further.
    doubtful = stored(t.invoice_items.join(sound, "invoice_no", "left_anti"), "doubtful-lines")
    orphans = doubtful.join(known, "invoice_no", "left_anti").withColumn("reason", F.lit("no invoice"))
    owned = doubtful.join(known, "invoice_no", "left_semi")
    again = owned.join(reloaded_lines(owned), "item_id", "left_semi").withColumn("reason", F.lit("reload"))
    return orphans.unionByName(again)


def _repeating_invoices(items: DataFrame) -> DataFrame:
    """``invoice_no`` and ``repeats`` of invoices in which every line may occur more than once.

    Lines are told apart by a short hash, so an invoice may be named wrongly but none is missed.
    """
    lines = items.select("invoice_no", F.xxhash64(*CONTENT).alias("content"))
    counts = lines.repartition("invoice_no", "content").groupBy("invoice_no", "content").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("invoice_no").agg(F.min("n").alias("repeats")).where("repeats > 1")


def repair_stored_lines(t: RetailTables, target: str) -> DataFrame:
    """Write the removed lines to ``target/removed_items`` and the others to ``target/invoice_items.parquet``.

    Returns the removed lines' id, invoice and reason.  The given tables stay as they are.
    """
    spark = t.invoice_items.sparkSession
    removable_lines(t).write.parquet(f"{target}/removed_items")
    removed = spark.read.parquet(f"{target}/removed_items")
    kept = t.invoice_items.join(removed.select("item_id"), "item_id", "left_anti")
    conform(kept, INVOICE_ITEMS).write.parquet(f"{target}/invoice_items.parquet")
    return removed.select("item_id", "invoice_no", "reason")


# Reference SQL (DuckDB): stored tables as views named after them, raw_lines for the export.
_CONTENT_SQL = ", ".join(CONTENT)

RECONCILE_RETAIL_FEED_SQL = f"""
WITH e AS ({BUILD_INVOICE_ITEMS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY invoice_no, {_CONTENT_SQL}) AS copy FROM e),
o AS (SELECT *, row_number() OVER (PARTITION BY invoice_no, {_CONTENT_SQL}) AS copy FROM invoice_items),
m AS (SELECT n.invoice_no, count(*) AS c FROM n JOIN o ON n.invoice_no = o.invoice_no AND n.copy = o.copy
      AND {" AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in CONTENT)} GROUP BY 1),
hn AS (SELECT h.*, upper(c.name) AS country FROM ({BUILD_INVOICES_SQL}) h
       LEFT JOIN ({BUILD_COUNTRIES_SQL}) c ON h.country_id = c.country_id),
ho AS (SELECT h.*, upper(c.name) AS country FROM invoices h LEFT JOIN countries c ON h.country_id = c.country_id),
k AS (SELECT invoice_no FROM e UNION SELECT invoice_no FROM invoice_items UNION SELECT invoice_no FROM hn
      UNION SELECT invoice_no FROM ho)
SELECT k.invoice_no, coalesce(ec.c, 0) AS export_lines, coalesce(oc.c, 0) AS stored_lines,
       coalesce(m.c, 0) AS matched_lines,
       hn.invoice_no IS NOT NULL AND ho.invoice_no IS NOT NULL AND hn.customer_id IS NOT DISTINCT FROM ho.customer_id
         AND hn.invoice_date IS NOT DISTINCT FROM ho.invoice_date AND hn.is_cancelled IS NOT DISTINCT FROM ho.is_cancelled
         AND hn.country IS NOT DISTINCT FROM ho.country AS header_equal
FROM k LEFT JOIN (SELECT invoice_no, count(*) AS c FROM e GROUP BY 1) ec ON k.invoice_no = ec.invoice_no
LEFT JOIN (SELECT invoice_no, count(*) AS c FROM invoice_items GROUP BY 1) oc ON k.invoice_no = oc.invoice_no
LEFT JOIN m ON k.invoice_no = m.invoice_no LEFT JOIN hn ON k.invoice_no = hn.invoice_no
LEFT JOIN ho ON k.invoice_no = ho.invoice_no
WHERE k.invoice_no IS NOT NULL
"""
