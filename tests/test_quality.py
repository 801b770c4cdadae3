"""Cleaning jobs: valid and quarantined rows split the distinct input exactly, with the failed checks named."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from quarry.plans import quality


def test_orders_split_is_exact(spark, odd, tmp_path):
    out = str(tmp_path / "orders")
    valid = quality.orders_validated(spark, odd, out=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    ids = duckdb.sql(f"SELECT count(DISTINCT order_id) FROM read_parquet('{odd}/shop_orders.parquet')").fetchall()[0][0]
    assert valid.count() + quarantine.count() == ids
    assert valid.join(quarantine, "order_id", "left_semi").count() == 0
    assert quarantine.where(F.size("failed_checks") == 0).count() == 0
    names = {n for (n,) in quarantine.select(F.explode("failed_checks")).distinct().collect()}
    assert names <= {"customer_id_missing", "part_unknown", "quantity_missing_or_below_1"}
    assert quarantine.where(F.array_contains("failed_checks", "quantity_missing_or_below_1")).where(
        F.col("quantity") >= 1).count() == 0


def test_installs_split_is_exact_and_rerun_replaces(spark, odd, tmp_path):
    out = str(tmp_path / "installs")
    first = quality.installs_validated(spark, odd, out=out).count()
    again = quality.installs_validated(spark, odd, out=out).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    rows = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{odd}/shop_installs.parquet'))").fetchall()[0][0]
    assert first == again
    assert again + quarantine.count() == rows
