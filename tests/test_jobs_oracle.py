"""Jobs that write tables report the row counts their reference SQL predicts."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same


def test_written_tables_read_back_unchanged(spark, data_dir, scratch_dir):
    from tillroll.schema import read_tables
    from tillroll.sources.warehouse import write_clustered, write_tables

    root = f"{data_dir}/sf0.001"
    given = read_tables(spark, root)
    plain = write_tables(given, f"{scratch_dir}/plain")
    clustered = write_clustered(given, f"{scratch_dir}/clustered", buckets=4)
    for name, df in given.as_dict().items():
        rows = sorted(map(tuple, df.collect()), key=str)
        for stored in (plain, clustered):
            back = stored.as_dict()[name]
            assert back.schema == df.schema
            assert sorted(map(tuple, back.collect()), key=str) == rows, name


def test_clustered_layout_registers_again_in_a_fresh_catalog(spark, data_dir, scratch_dir):
    import contextlib
    import io

    from tillroll.schema import read_tables
    from tillroll.sources.warehouse import _table_name, read_clustered, register_clustered, write_clustered

    root = f"{data_dir}/sf0.001"
    target = f"{scratch_dir}/clustered"
    given = read_tables(spark, root)
    write_clustered(given, target, buckets=4)
    # The tables have explicit locations, so dropping them forgets only the catalog entries.
    for name in ("invoices", "invoice_items"):
        spark.sql(f"DROP TABLE {_table_name(target, name)}")
    register_clustered(spark, target, buckets=4)
    back = read_clustered(spark, target)
    for name in ("invoices", "invoice_items"):
        assert sorted(map(tuple, back.as_dict()[name].collect()), key=str) == sorted(
            map(tuple, given.as_dict()[name].collect()), key=str
        )
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        back.invoices.join(back.invoice_items, "invoice_no").groupBy("invoice_no").count().explain()
    assert "Bucketed: true" in out.getvalue()
