"""Daily session peaks, feed failures and replacement dates on rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from quarry.plans import shop, travel
from quarry.sources.schemas import SCHEMAS

from tables import day, money, ts, write_tables


def test_sessions_open_at_once(spark, tmp_path):
    def session(name: str, start: dt.datetime | None, end: dt.datetime | None) -> tuple:
        row = {"session_id": name, "user_id": 1, "session_start": start, "session_end": end, "page_clicks": 1}
        return tuple(row.get(c) for c in SCHEMAS["travel_sessions"].names)

    one, two, three = day(1), day(2), day(3)
    rows = [
        session("a", ts(one, 9), ts(one, 11)), session("a", ts(one, 9), ts(one, 11)),
        session("b", ts(one, 10), ts(one, 12)),
        session("c", ts(one, 11), ts(one, 13)),  # starts as a ends: still two at once
        session("d", ts(one, 23), ts(two, 5)), session("e", ts(two, 22), ts(three, 0)),  # e doesn't touch the third day
        session("f", ts(three, 8), ts(three, 8)), session("g", None, ts(three, 9)), session("h", ts(three, 8), None),
    ]
    found = travel.session_daily_peaks(spark, write_tables(spark, tmp_path, travel_sessions=rows)).collect()
    assert sorted(map(tuple, found)) == [(one, 4, 2, ts(one, 10)), (two, 2, 1, ts(two, 0))]
    assert travel.session_daily_peaks(spark, write_tables(spark, tmp_path)).count() == 0


def test_waits_before_a_part_is_bought_again(spark, tmp_path):
    parts = [(1, "Filter", "x", money("1.00")), (2, "Filter", "y", money("1.00")), (3, "Belt", "x", money("1.00"))]
    bought = [(1, 1, 1), (1, 2, 4), (1, 1, 8), (1, 1, 8), (2, 1, 1), (2, 1, 11), (3, 1, 5), (3, 3, 5), (None, 1, 5), (4, 9, 5)]
    orders = [(i, customer, part, 1, ts(day(n))) for i, (customer, part, n) in enumerate(bought)]
    found = shop.part_replacement_dates(spark, write_tables(spark, tmp_path, shop_parts=parts, shop_orders=orders)).collect()
    assert {tuple(r) for r in found} == {
        (1, "Filter", 3, day(8), 4, day(12)),  # 7 days over two waits, rounded up
        (2, "Filter", 2, day(11), 10, day(21)),
        (3, "Filter", 1, day(5), 4, day(9)),  # the smaller of the two waits reaches half of the customers
        (3, "Belt", 1, day(5), None, None),
    }
