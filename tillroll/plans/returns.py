"""Trace cancelled lines to the sales they take back."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.schema import RetailTables

_KEY = ("customer_id", "code")


def take_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match cancelled units with the latest open sold units, over lines sorted by key and time.

    Only the open sales of the current customer and product are held.
    """
    key, open_sales = None, []
    for batch in batches:
        found = []
        columns = (batch[c].tolist() for c in (*_KEY, "item_id", "quantity"))
        for customer, code, item, quantity in zip(*columns):
            if (customer, code) != key:
                key, open_sales = (customer, code), []
            if quantity > 0:
                open_sales.append([item, quantity])
                continue
            wanted = -quantity
            while wanted and open_sales:
                sale = open_sales[-1]
                units = min(wanted, sale[1])
                found.append((item, sale[0], units))
                wanted -= units
                sale[1] -= units
                if not sale[1]:
                    open_sales.pop()
            if wanted:
                found.append((item, None, wanted))
        yield pd.DataFrame(found, columns=["cancel_item_id", "sale_item_id", "units"]).astype("Int64")


def match_cancellations(t: RetailTables) -> DataFrame:
    """Units of each cancelled line per sale line they take back, the latest open sale first.

    Units without an earlier sale have a null ``sale_item_id``.  Lines of a
    customer and product that never had a cancellation are dropped before the
    sort.  The rest are dealt by customer and product, so a large customer
    spreads over its products, and stream through a stack of open sales.
    """
    headers = t.invoices.where(F.col("customer_id").isNotNull()).select(
        "invoice_no", "customer_id", "invoice_date", "is_cancelled"
    )
    priced = t.invoice_items.where((F.col("unit_price") > 0) & (F.col("quantity") != 0))
    lines = (
        priced.select("item_id", "invoice_no", F.coalesce(fold(F.col("stock_code")), F.lit("")).alias("code"), "quantity")
        .join(headers, "invoice_no")
        .where((F.col("quantity") < 0) == (F.col("is_cancelled") == 1))
    )
    cancelled = lines.where(F.col("quantity") < 0).select(*_KEY).distinct()
    followed = (
        lines.join(cancelled, list(_KEY), "left_semi")
        .repartition(*_KEY)
        .sortWithinPartitions(*_KEY, "invoice_date", "is_cancelled", "item_id")
        .select(*_KEY, "item_id", "quantity")
    )
    return followed.mapInPandas(take_back, "cancel_item_id long, sale_item_id long, units long")
