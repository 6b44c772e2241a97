"""Declared schemas of the raw export and the five warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Type of every money or percentage figure a report returns.
REPORT_MONEY = T.DecimalType(20, 2)
# Parsed but not yet rounded quantity and price of a raw line.
PARSED_NUMBER = T.DecimalType(18, 6)

# The raw export as stored in Parquet: every field as text, plus its source position.
RAW_LINES = T.StructType(
    [
        T.StructField("line_seq", T.LongType(), False),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

COUNTRIES = T.StructType(
    [T.StructField("country_id", T.IntegerType()), T.StructField("name", T.StringType())]
)
CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("first_seen_at", T.TimestampNTZType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("is_product", T.IntegerType()),
    ]
)
INVOICES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("is_cancelled", T.IntegerType()),
    ]
)
INVOICE_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("line_total", MONEY),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
}
TABLE_NAMES = tuple(TABLE_SCHEMAS)


class RetailTables:
    """The five warehouse tables, held together so reports can take one argument.

    Tables may be given as DataFrames or as loaders that are called on first
    use, so a report touching two tables never lists or plans the other three.
    """

    def __init__(
        self,
        countries: DataFrame | None = None,
        customers: DataFrame | None = None,
        products: DataFrame | None = None,
        invoices: DataFrame | None = None,
        invoice_items: DataFrame | None = None,
        loaders: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        given = dict(
            countries=countries,
            customers=customers,
            products=products,
            invoices=invoices,
            invoice_items=invoice_items,
        )
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loaders = loaders or {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def invoice_items(self) -> DataFrame:
        return self.table("invoice_items")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table from ``root/<name>.parquet`` with its declared types."""
    return conform(spark.read.parquet(table_path(root, name)), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, root: str) -> RetailTables:
    """Read the five warehouse tables stored under ``root``."""
    return RetailTables(
        loaders={name: (lambda n=name: read_table(spark, root, n)) for name in TABLE_NAMES}
    )


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw export stored as ``root/raw_lines.parquet``, all fields as text."""
    return conform(spark.read.parquet(table_path(root, "raw_lines")), RAW_LINES)
