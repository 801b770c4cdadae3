"""Streaming jobs: a table delivered in parts, processed, stopped and resumed, ends equal to the batch answer."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans import shop
from quarry.streaming import jobs


def _split(src_root: str, dst_root: str, name: str, parts: int, upto: int) -> None:
    """Deliver the first ``upto`` of ``parts`` slices of a table as files in a table folder."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    folder = f"{dst_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = f"{folder}/part-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


def _copy(src_root: str, dst_root: str, name: str) -> None:
    os.makedirs(dst_root, exist_ok=True)
    pq.write_table(pq.read_table(f"{src_root}/{name}.parquet"), f"{dst_root}/{name}.parquet")


STATIC = ("shop_orders", "shop_parts", "shop_installers")


@pytest.mark.parametrize("job,batch,table", [
    (jobs.stream_daily_session_outcomes, None, "travel_sessions"),
    (jobs.stream_order_dedup, None, "shop_orders"),
    (jobs.stream_daily_user_posts, None, "social_posts"),
    (jobs.stream_follower_counts, None, "social_follows"),
    (jobs.stream_installer_bonus, shop.installer_bonus_by_installer, "shop_installs"),
    (jobs.stream_part_monthly_value, None, "shop_installs"),
])
def test_resume_counts_no_row_twice(spark, sf001, tmp_path, job, batch, table):
    src = str(tmp_path / "tables")
    out = str(tmp_path / "out")
    if table == "shop_installs":
        for name in STATIC:
            _copy(sf001, src, name)
    _split(sf001, src, table, 4, 2)
    job(spark, src, out=out, max_files_per_trigger=1)
    _split(sf001, src, table, 4, 4)
    first = sorted(map(tuple, job(spark, src, out=out, max_files_per_trigger=1).collect()))
    again = sorted(map(tuple, job(spark, src, out=out).collect()))
    assert first == again
    whole = sorted(map(tuple, job(spark, sf001, out=str(tmp_path / "whole")).collect()))
    assert first == whole
    if job is jobs.stream_order_dedup:
        ids = [r[0] for r in first]
        assert len(ids) == len(set(ids)) == spark.read.parquet(f"{sf001}/shop_orders.parquet").select(
            "order_id").distinct().count()
    elif batch is not None:
        assert first == sorted(map(tuple, batch(spark, sf001).collect()))


def test_matches_come_once_whichever_side_arrives_first(spark, tmp_path):
    src, out = str(tmp_path / "tables"), str(tmp_path / "out")
    noon = lambda day: dt.datetime(2023, 5, day, 12)

    def deliver(table: str, number: int, rows: list[tuple]) -> None:
        schema = jobs.SCHEMAS[table]
        kinds = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "date": pa.date32(), "timestamp_ntz": pa.timestamp("us")}
        os.makedirs(f"{src}/{table}.parquet", exist_ok=True)
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=pa.schema(
            [(f.name, kinds[f.dataType.simpleString()]) for f in schema])), f"{src}/{table}.parquet/{number}.parquet")

    def run() -> list[tuple]:
        return sorted(jobs.stream_order_install_match(spark, src, out=out).collect(), key=str)

    # An order before its install, and installs (one twice, one without a date) before their orders.
    deliver("shop_orders", 0, [(1, 1, 1, 1, noon(3)), (1, 1, 1, 1, noon(3)), (9, 1, 1, 1, noon(3))])
    deliver("shop_installs", 0, [(2, 7, dt.date(2023, 5, 1)), (2, 7, dt.date(2023, 5, 1)), (2, None, None), (8, 7, None)])
    assert run() == []
    deliver("shop_installs", 1, [(1, 7, dt.date(2023, 5, 3)), (2, 7, dt.date(2023, 5, 1))])
    assert run() == [(1, 7, dt.date(2023, 5, 3), noon(3), 0)]
    deliver("shop_orders", 1, [(2, 1, 1, 1, noon(4)), (1, 1, 1, 1, noon(3))])
    want = [(1, 7, dt.date(2023, 5, 3), noon(3), 0), (2, 7, dt.date(2023, 5, 1), noon(4), -3), (2, None, None, noon(4), None)]
    assert run() == want and run() == want


def test_result_stays_readable_when_a_batch_fails_while_writing(spark, sf001, tmp_path):
    src, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _split(sf001, src, "social_posts", 4, 2)
    before = sorted(map(tuple, jobs.stream_daily_user_posts(spark, src, out=out).collect()))
    # The next batch dies while it writes: its folder holds nothing complete yet.
    os.makedirs(f"{out}/result/batch=1/_temporary/0")
    keys, schema = ["post_date", "user_id"], jobs.stream_daily_user_posts(spark, src, out=out).schema
    assert sorted(map(tuple, jobs.read_result(spark, f"{out}/result", schema, keys).collect())) == before
    # After the restart only changed keys are written, and the result is that of the whole table.
    _split(sf001, src, "social_posts", 4, 4)
    after = jobs.stream_daily_user_posts(spark, src, out=out).collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, jobs.stream_daily_user_posts(spark, sf001, out=f"{out}-whole").collect()))
    assert spark.read.parquet(f"{out}/result/batch=1").count() < len(after)
