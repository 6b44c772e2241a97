"""Build the five warehouse tables from valid lines (see ``clean.valid_lines``).

Grouping follows the source schema's rules: country names and stock codes are
keys that ignore case (white space is kept), invoice numbers match exactly.
"Most frequent" values are computed in two aggregation steps, first per
(key, value) and then per key, so a key with very many lines is combined
map-side and no task ever holds all of one key's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import fold
from tillroll.operators.clean import cancellation_flag
from tillroll.operators.numbering import number_by_key
from tillroll.operators.ranking import global_rank
from tillroll.schema import COUNTRIES, CUSTOMERS, INVOICE_ITEMS, INVOICES, MONEY, PRODUCTS, conform

# Stock codes of postage, fees and service charges: is_product = 0.  Exact,
# case-sensitive match on the whole code.
NON_PRODUCT_CODES = ("POST", "DOT", "M", "m", "C2", "C3", "D", "S", "B", "PADS", "CRUK", "GIFT")


def country_names(valid: DataFrame) -> DataFrame:
    """One row per country ignoring case: folded key and smallest spelling."""
    texts = valid.where(F.col("country").isNotNull()).select("country").distinct()
    return texts.groupBy(fold(F.col("country")).alias("country_key")).agg(F.min("country").alias("name"))


def number_countries(names: DataFrame) -> DataFrame:
    """Countries numbered 1.. in code-point order of name.

    Names are free text of the export, so they are ranked in distributed form.
    """
    return conform(global_rank(names.select("name"), [F.col("name").asc()], "country_id"), COUNTRIES)


def build_countries(valid: DataFrame) -> DataFrame:
    return number_countries(country_names(valid))


def country_lookup(countries: DataFrame) -> DataFrame:
    """(country_key, country_id) for matching country texts ignoring case."""
    return countries.select(fold(F.col("name")).alias("country_key"), "country_id")


def most_frequent(value: str) -> Column:
    """Over counted values (``n``): the non-null ``value`` counted most, ties to the smallest."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("n")).alias("n"), F.col(value).alias("value"))))


def customer_counts(valid: DataFrame) -> DataFrame:
    """Lines and earliest time per customer id and country text."""
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.min("invoice_date").alias("first_seen"))
    )


def customers_from(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per customer id: most frequent country over its lines and first time seen."""
    per_customer = counts.groupBy("customer_id").agg(
        most_frequent("country").alias("_home"), F.min("first_seen").alias("first_seen_at")
    )
    keyed = per_customer.withColumn("country_key", fold(F.col("_home.value")))
    return conform(keyed.join(country_lookup(countries), "country_key", "left"), CUSTOMERS)


def build_customers(valid: DataFrame, countries: DataFrame) -> DataFrame:
    return customers_from(customer_counts(valid), countries)


def description_counts(valid: DataFrame) -> DataFrame:
    """Lines per stock code and description."""
    return (
        valid.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def products_from(counts: DataFrame, non_product_codes=NON_PRODUCT_CODES) -> DataFrame:
    """Per stock code: most frequent description and the product flag; one row per code ignoring case."""
    flagged = (
        counts.groupBy("stock_code")
        .agg(most_frequent("description").alias("_text"))
        .select(
            "stock_code",
            F.col("_text.value").alias("description"),
            F.when(F.col("stock_code").isin(*non_product_codes), 0).otherwise(1).alias("is_product"),
        )
    )
    # Of codes equal ignoring case, the smallest spelling's row stays.
    smallest = F.min(F.struct("stock_code", "description", "is_product"))
    kept = flagged.groupBy(fold(F.col("stock_code")).alias("_k")).agg(smallest.alias("_p")).select("_p.*")
    return conform(kept, PRODUCTS)


def build_products(valid: DataFrame, non_product_codes=NON_PRODUCT_CODES) -> DataFrame:
    return products_from(description_counts(valid), non_product_codes)


def first_headers(valid: DataFrame) -> DataFrame:
    """Per invoice number: the first customer and country with their line, and the earliest time.

    A hash aggregate per (invoice, country text) comes first, so picking the
    earliest text only sees an invoice's distinct texts.
    """
    with_customer = F.when(F.col("customer_id").isNotNull(), F.col("line_seq"))
    per_text = (
        valid.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", "country")
        .agg(
            F.min("line_seq").alias("_line"),
            F.min(with_customer).alias("_customer_line"),
            F.min_by("customer_id", with_customer).alias("customer_id"),
            F.min("invoice_date").alias("invoice_date"),
        )
    )
    customer = F.struct(F.col("_customer_line").alias("line_seq"), "customer_id")
    country = F.struct(F.col("_line").alias("line_seq"), "country")
    return per_text.groupBy("invoice_no").agg(
        F.min(F.when(F.col("customer_id").isNotNull(), customer)).alias("cust"),
        F.min(F.when(F.col("country").isNotNull(), country)).alias("ctry"),
        F.min("invoice_date").alias("invoice_date"),
    )


def invoices_from(headers: DataFrame, countries: DataFrame) -> DataFrame:
    """Invoice headers with customer 0 as a guest, the country's id and the cancel flag."""
    keyed = headers.select(
        "invoice_no",
        F.nullif(F.col("cust.customer_id"), F.lit(0).cast("long")).alias("customer_id"),
        fold(F.col("ctry.country")).alias("country_key"),
        "invoice_date",
        cancellation_flag(F.col("invoice_no")).alias("is_cancelled"),
    )
    return conform(keyed.join(country_lookup(countries), "country_key", "left"), INVOICES)


def build_invoices(valid: DataFrame, countries: DataFrame) -> DataFrame:
    """Per invoice number: first customer and first country in file order, earliest time, cancel flag."""
    return invoices_from(first_headers(valid), countries)


def typed_items(valid: DataFrame) -> DataFrame:
    """Every valid line with the types and rounding of a stored line, not yet numbered.

    A number too large for its stored type becomes null, which the audit reports.
    """
    return valid.select(
        "line_seq",
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity").try_cast(T.IntegerType()).alias("quantity"),
        F.round("unit_price", 2).try_cast(MONEY).alias("unit_price"),
        "line_total",
    )


def build_invoice_items(valid: DataFrame, first_item_id: int | Column = 1) -> DataFrame:
    """Every valid line as a stored line, numbered from ``first_item_id`` in line_seq order."""
    return conform(number_by_key(typed_items(valid), "line_seq", "item_id", first_item_id), INVOICE_ITEMS)


# Reference SQL (DuckDB) over a view raw_lines, built on the valid lines.
def _valid_sql() -> str:
    from tillroll.operators.clean import VALID_LINES_SQL

    return VALID_LINES_SQL


_V = _valid_sql()

BUILD_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name
FROM (SELECT min(country) AS name FROM {_V} WHERE country IS NOT NULL GROUP BY upper(country))
"""

BUILD_CUSTOMERS_SQL = f"""
WITH cc AS (SELECT customer_id, country, count(*) AS n FROM {_V}
            WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
best AS (SELECT customer_id, country FROM (
           SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC) AS rn FROM cc)
         WHERE rn = 1),
fs AS (SELECT customer_id, min(invoice_date) AS first_seen_at FROM {_V} WHERE customer_id IS NOT NULL GROUP BY 1),
co AS ({BUILD_COUNTRIES_SQL})
SELECT fs.customer_id, co.country_id, fs.first_seen_at
FROM fs LEFT JOIN best ON fs.customer_id = best.customer_id
LEFT JOIN co ON upper(best.country) = upper(co.name)
"""

BUILD_PRODUCTS_SQL = f"""
WITH cd AS (SELECT stock_code, description, count(*) AS n FROM {_V}
            WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
best AS (SELECT stock_code, description FROM (
           SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC) AS rn FROM cd)
         WHERE rn = 1),
codes AS (SELECT DISTINCT stock_code FROM {_V} WHERE stock_code IS NOT NULL),
kept AS (SELECT min(stock_code) AS stock_code FROM codes GROUP BY upper(stock_code))
SELECT k.stock_code, b.description,
       CASE WHEN k.stock_code IN ('POST', 'DOT', 'M', 'm', 'C2', 'C3', 'D', 'S', 'B', 'PADS', 'CRUK', 'GIFT')
            THEN 0 ELSE 1 END AS is_product
FROM kept k LEFT JOIN best b ON k.stock_code = b.stock_code
"""

BUILD_INVOICES_SQL = f"""
WITH h AS (SELECT invoice_no,
                  arg_min(customer_id, line_seq) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
                  arg_min(country, line_seq) FILTER (WHERE country IS NOT NULL) AS country,
                  min(invoice_date) AS invoice_date
           FROM {_V} WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
co AS ({BUILD_COUNTRIES_SQL})
SELECT h.invoice_no, nullif(h.customer_id, 0) AS customer_id, co.country_id, h.invoice_date,
       CASE WHEN starts_with(h.invoice_no, 'C') THEN 1 ELSE 0 END AS is_cancelled
FROM h LEFT JOIN co ON upper(h.country) = upper(co.name)
"""

BUILD_INVOICE_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY line_seq) AS item_id, invoice_no, stock_code, description,
       CAST(trunc(quantity) AS INTEGER) AS quantity, CAST(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
       line_total
FROM {_V}
"""
