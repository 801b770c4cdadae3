"""Tables that jobs replace: readers keep the old rows until new ones are complete, and layouts save shuffles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import shop
from quarry.sources.published import publish, read_published

from tables import money, write_tables

NOON, D = dt.datetime(2023, 5, 1, 12), dt.date


def test_order_facts_keep_every_order_once(spark, tmp_path):
    orders = [(1, 7, 1, 3, NOON), (1, 7, 1, 3, NOON), (2, None, 9, None, NOON), (3, 8, 2, 1, NOON), (4, 8, 1, 1, NOON)]
    installs = [(1, 5, D(2023, 6, 2)), (1, 5, D(2023, 6, 2)), (1, None, D(2023, 6, 1)), (3, None, None), (99, 5, D(2023, 6, 1))]
    root = write_tables(spark, tmp_path, shop_orders=orders, shop_installs=installs,
                        shop_parts=[(1, "Oil ", "b", money("2.50")), (2, "Wax", "b", None)])
    for _ in range(2):
        facts = shop.shop_order_facts(spark, root, out=str(tmp_path / "facts"))
        assert sorted(tuple(r) for r in facts.collect()) == [
            (1, 7, 1, "Oil ", 3, money("7.50"), NOON, True, D(2023, 6, 1)),
            (2, None, 9, None, None, None, NOON, False, None),
            (3, 8, 2, "Wax", 1, None, NOON, True, None),
            (4, 8, 1, "Oil ", 1, money("2.50"), NOON, False, None),
        ]


def test_a_failed_run_leaves_the_old_table_readable(spark, tmp_path):
    base = str(tmp_path / "table")
    publish(spark.range(5), base)
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, base)
    assert read_published(spark, base).count() == 5
    # A version may be computed from the one it replaces.
    assert publish(read_published(spark, base).where("id > 1"), base).count() == 3
    assert read_published(spark, base).count() == 3
