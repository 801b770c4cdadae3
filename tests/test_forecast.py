"""Demand forecasts: better than repeating the last month, and blind to the month they are judged by."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.forecast import monthly_forecast
from quarry.plans import shop

from comparing import data_dir
from tables import money, write_tables


def test_forecast_beats_repeating_the_month_before(spark, tmp_path):
    root = data_dir("sf0.1")
    rows = shop.part_demand_forecast(spark, root, out=str(tmp_path)).cache()
    parts = spark.read.parquet(f"{root}/shop_parts.parquet").count()
    assert {r["month"]: r["count"] for r in rows.groupBy("month").count().collect()} == {dt.date(2024, 6, 1): parts, dt.date(2024, 7, 1): parts}
    assert rows.where("units_forecast is null or units_forecast < 0 or isnan(units_forecast)").count() == 0
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").distinct()
    before = orders.where("trunc(ordered_at, 'month') = '2024-05-01'").groupBy("part_id").agg(F.sum("quantity").alias("repeated"))
    own, repeated = rows.where("month = '2024-06-01'").join(before, "part_id", "left").agg(
        F.sum(F.abs(F.col("units_forecast") - F.col("units_actual"))),
        F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - F.col("units_actual")))).first()
    assert own < 0.85 * repeated


def orders(*units: tuple[int, int, int]) -> list[tuple]:
    """Orders of (part, month of 2023, quantity), with made-up ids."""
    return [(i, 1, part, n, dt.datetime(2023, month, 28)) for i, (part, month, n) in enumerate(units)]


def test_the_last_month_never_enters_its_own_forecast(spark, tmp_path):
    past = [(1, m, 4) for m in range(1, 6)] + [(2, 3, 6)]
    parts = [(p, "P", "b", money("1.00")) for p in (1, 2, 3)]
    found = []
    for i, last in enumerate(([(1, 6, 1)], [(1, 6, 900), (2, 6, 50), (1, 6, None)])):
        root = write_tables(spark, tmp_path, shop_parts=parts, shop_orders=orders(*past, *last) + orders(*past)[:1])
        rows = {(r.part_id, r.month.month): r for r in shop.part_demand_forecast(spark, root, str(tmp_path / str(i))).collect()}
        assert len(rows) == 6 and all(rows[p, 7].units_actual is None for p in (1, 2, 3))
        found.append(rows)
    assert all(found[0][p, 6].units_forecast == found[1][p, 6].units_forecast for p in (1, 2, 3))
    assert [found[1][p, 6].units_actual for p in (1, 2, 3)] == [900, 50, 0]
    assert found[1][3, 7].units_forecast == 0 and found[1][1, 7].units_forecast > found[0][1, 7].units_forecast


def test_steady_demand_is_forecast_exactly_and_gaps_count_as_zero(spark):
    units = spark.createDataFrame([(1, m, 10) for m in range(12)] + [(2, m, 6) for m in range(0, 12, 3)], "part long, month long, units long")
    found = {r.part: r.units_forecast for r in monthly_forecast(units, "part", 12).collect()}
    assert found[1] == pytest.approx(10) and 0 < found[2] < 4
    assert monthly_forecast(units, "part", 0).count() == 0 and monthly_forecast(units, "part", 1).count() == 2


def test_no_orders_no_forecast(spark, tmp_path):
    root = write_tables(spark, tmp_path, shop_parts=[(1, "P", "b", None)])
    assert shop.part_demand_forecast(spark, root, str(tmp_path / "out")).count() == 0
