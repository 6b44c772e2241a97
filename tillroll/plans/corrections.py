"""Load an export whose re-sent invoices replace their stored version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge as M
from tillroll.operators import normalize as N
from tillroll.operators.clean import valid_lines
from tillroll.operators.repair import RECONCILE_RETAIL_FEED_SQL, reconcile_retail_feed
from tillroll.schema import REPORT_MONEY, RetailTables, read_tables
from tillroll.session import staged, stored
from tillroll.sources.warehouse import write_table


def apply_feed_corrections(spark: SparkSession, raw: DataFrame, t: RetailTables, target: str) -> DataFrame:
    """Write the warehouse ``t`` as corrected by the export ``raw`` to ``target``; report what happened per exported invoice.

    An exported invoice replaces header and lines of the stored one with the same number
    if anything differs.  Equal ones keep their rows and ids, so applying the same export
    to the result changes nothing.  Countries, customers and products only gain new
    keys.  Valid lines without an invoice number go to ``target/lines_without_invoice``.
    """
    with staged(valid_lines(raw), "staged-lines") as valid:
        valid.where("invoice_no is null").write.parquet(f"{target}/lines_without_invoice")
        changes = stored(_changes(valid.where("invoice_no is not null"), t), "corrections")
        write_table(M.merge_countries(t.countries, N.build_countries(valid)), target, "countries")
        countries = read_tables(spark, target).countries
        write_table(M.merge_customers(t.customers, N.build_customers(valid, countries)), target, "customers")
        write_table(M.merge_products(t.products, N.build_products(valid)), target, "products")

        replaced = changes.where("action <> 'unchanged'").select("invoice_no")
        first_id = t.invoice_items.agg(F.coalesce(F.max("item_id"), F.lit(0)) + 1).scalar()
        sent = valid.join(replaced, "invoice_no", "left_semi")
        for name, new in (
            ("invoices", N.build_invoices(sent, countries)),
            ("invoice_items", N.build_invoice_items(sent, first_id)),
        ):
            write_table(t.table(name).join(replaced, "invoice_no", "left_anti").unionByName(new), target, name)
    return changes


def _changes(valid: DataFrame, t: RetailTables) -> DataFrame:
    compared = reconcile_retail_feed(valid, t).where("export_lines > 0")
    headers = t.invoices.select("invoice_no", F.lit(True).alias("_known"))
    totals = [
        lines.groupBy("invoice_no").agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast(REPORT_MONEY).alias(name))
        for lines, name in ((N.typed_items(valid), "_new"), (t.invoice_items, "_old"))
    ]
    found = compared.join(headers, "invoice_no", "left").join(totals[0], "invoice_no").join(totals[1], "invoice_no", "left")
    same = F.col("header_equal") & (F.col("export_lines") == F.col("stored_lines")) & (F.col("export_lines") == F.col("matched_lines"))
    return found.select(
        "invoice_no",
        F.when(F.col("_known").isNull() & (F.col("stored_lines") == 0), "added").when(same, "unchanged").otherwise("corrected").alias("action"),
        F.col("stored_lines").alias("old_lines"),
        F.col("export_lines").alias("new_lines"),
        (F.col("_new") - F.coalesce("_old", F.lit(0))).cast(REPORT_MONEY).alias("total_change"),
    )


# Reference SQL (DuckDB): stored tables as views named after them, raw_lines for the export.
APPLY_FEED_CORRECTIONS_SQL = f"""
WITH r AS ({RECONCILE_RETAIL_FEED_SQL}),
n AS (SELECT invoice_no, sum(line_total) AS v FROM ({N.BUILD_INVOICE_ITEMS_SQL}) GROUP BY 1),
o AS (SELECT invoice_no, sum(line_total) AS v FROM invoice_items GROUP BY 1)
SELECT invoice_no,
       CASE WHEN stored_lines = 0 AND invoice_no NOT IN (SELECT invoice_no FROM invoices) THEN 'added'
            WHEN header_equal AND export_lines = stored_lines AND export_lines = matched_lines THEN 'unchanged'
            ELSE 'corrected' END AS action,
       stored_lines AS old_lines, export_lines AS new_lines,
       CAST(coalesce(n.v, 0) - coalesce(o.v, 0) AS DECIMAL(20,2)) AS total_change
FROM r LEFT JOIN n USING (invoice_no) LEFT JOIN o USING (invoice_no) WHERE export_lines > 0
"""
