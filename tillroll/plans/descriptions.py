"""Line descriptions that are probably misspellings of other ones, and split a product over several report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators.spelling import similar_texts
from tillroll.schema import RetailTables
from tillroll.session import stored


def similar_descriptions(t: RetailTables, max_edits: int = 2) -> DataFrame:
    """Pairs of descriptions within ``max_edits`` single-character edits; the rarer one comes first.

    Case is ignored and spaces count.  ``same_code`` tells whether lines of one stock
    code have both.
    """
    used = t.invoice_items.where("description is not null").groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    used = used.groupBy(fold(F.col("stock_code")).alias("code"), fold(F.col("description")).alias("text")).agg(F.sum("n").alias("n"))
    used = stored(used, "descriptions")
    texts = stored(used.groupBy("text").agg(F.sum("n").alias("lines")), "description-texts")
    pairs = stored(similar_texts(texts, "text", max_edits), "similar-descriptions")
    # All three grow with the table and are far larger in memory than stored, so none is broadcast.
    used, texts, pairs = used.hint("merge"), texts.hint("merge"), pairs.hint("merge")
    # Looked up by code and text, so the many codes of a common text ("?") never multiply.
    codes = pairs.join(used.select("code", F.col("text").alias("a")), "a").join(
        used.select("code", F.col("text").alias("b")), ["code", "b"], "left_semi"
    )
    both = codes.select("a", "b", F.lit(True).alias("same_code")).distinct()
    counted = pairs.join(texts.select(F.col("text").alias("a"), F.col("lines").alias("a_lines")), "a").join(
        texts.select(F.col("text").alias("b"), F.col("lines").alias("b_lines")), "b"
    )
    first = (F.col("a_lines") < F.col("b_lines")) | ((F.col("a_lines") == F.col("b_lines")) & (F.col("a") > F.col("b")))
    return counted.join(both.hint("merge"), ["a", "b"], "left").select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("description"),
        F.when(first, F.col("b")).otherwise(F.col("a")).alias("similar_to"),
        "edits",
        F.least("a_lines", "b_lines").alias("lines"),
        F.greatest("a_lines", "b_lines").alias("similar_lines"),
        F.coalesce("same_code", F.lit(False)).alias("same_code"),
    )


# Reference SQL (DuckDB) over a view named after the table; compares all pairs.
SIMILAR_DESCRIPTIONS_SQL = """
WITH u AS (SELECT upper(description) AS d, upper(stock_code) AS c, count(*) AS n FROM invoice_items
           WHERE description IS NOT NULL GROUP BY 1, 2),
x AS (SELECT d, CAST(sum(n) AS BIGINT) AS n FROM u GROUP BY d)
SELECT a.d AS description, b.d AS similar_to, CAST(levenshtein(a.d, b.d) AS INTEGER) AS edits,
       a.n AS lines, b.n AS similar_lines,
       EXISTS (SELECT 1 FROM u p JOIN u q ON p.c = q.c WHERE p.d = a.d AND q.d = b.d) AS same_code
FROM x a JOIN x b ON a.d <> b.d AND (a.n < b.n OR (a.n = b.n AND a.d > b.d)) AND abs(length(a.d) - length(b.d)) <= 2
WHERE levenshtein(a.d, b.d) <= 2
"""
