"""tillroll: retail invoice-line analytics on Apache Spark.

The package loads a raw export of invoice lines into five warehouse tables
(countries, customers, products, invoices, invoice_items), audits and stores
them, and answers questions about sales, products, countries, cancellations,
repeat buying, cohorts, lifetime value and RFM segments.  Every report is a
plain function from DataFrames to a DataFrame, so Catalyst plans the whole
job and nothing passes through the Python driver.
"""

from tillroll.schema import RetailTables, read_tables

__all__ = ["RetailTables", "read_tables"]
