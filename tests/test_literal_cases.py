"""Hand-derived answers on tiny tables: ties, NULLs, boundaries and the question-versus-SQL variants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans import shop, travel

from tables import day, money, ts, write_tables

D0 = dt.date(2023, 1, 1)


def _orders(*rows):
    """(order_id, customer_id, part_id, quantity) rows with a fixed order time."""
    return [(o, c, p, q, dt.datetime(2023, 1, 1)) for o, c, p, q in rows]


def _sessions(rows):
    """(session_id, user_id, start, hotel, flight, cancellation) rows."""
    return [(sid, u, st, st, 5, f, h, c) for sid, u, st, h, f, c in rows]


@pytest.fixture
def base(tmp_path):
    return str(tmp_path)


def test_installer_bonus_rounds_once_and_merges_namesakes(spark, base):
    root = write_tables(
        spark, base,
        shop_installers=[(1, "Ann"), (2, "Ann"), (3, "Bo"), (4, "Cy")],
        shop_parts=[(1, "P", "b", money("10.00")), (2, "P", "b", money("15.00")), (3, "P", "b", money("14.00"))],
        shop_orders=_orders((11, 1, 1, 1), (12, 1, 2, 1), (13, 1, 3, 1)),
        shop_installs=[(11, 1, D0), (12, 2, D0), (13, 3, D0)],
    )
    got = [tuple(r) for r in shop.installer_bonus(spark, root).collect()]
    assert got == [("Bo", Decimal(1)), ("Ann", Decimal(3))]
    by_id = {r.installer_id: r.bonus for r in shop.installer_bonus_by_installer(spark, root).collect()}
    assert by_id == {1: Decimal(1), 2: Decimal(2), 3: Decimal(1)}


DERBY = [(1, 1, 2, 10, 12), (2, 2, 3, 12, 12), (3, 1, 3, None, 9)]


def test_league_table_and_personal_best(spark, base):
    root = write_tables(spark, base, shop_installers=[(i, f"i{i}") for i in range(1, 5)], shop_derby=DERBY)
    table = [(r.installer_id, r.num_points) for r in shop.derby_league_table(spark, root).collect()]
    assert table == [(1, 3), (2, 1), (3, 1), (4, 0)]
    best = [tuple(r) for r in shop.derby_personal_best(spark, root).collect()]
    assert best == [(1, 1, 10), (1, 2, 12), (3, 3, 9)]
    h2h = {(r.installer_a, r.installer_b): tuple(r)[2:] for r in shop.derby_head_to_head(spark, root).collect()}
    assert h2h == {(1, 2): (1, 0, 0, 0), (2, 3): (0, 0, 1, 0), (1, 3): (0, 0, 0, 1)}


def test_friday_parts_spend_fills_zero(spark, base):
    root = write_tables(
        spark, base,
        shop_parts=[(1, "P", "b", money("10.00")), (2, "P", "b", money("5.00")), (3, "P", "b", money("7.00"))],
        shop_orders=_orders((1, 1, 1, 1), (2, 1, 2, 1), (3, 1, 3, 1)),
        shop_installs=[(1, 1, dt.date(2023, 11, 3)), (2, 1, dt.date(2023, 11, 3)), (3, 1, dt.date(2023, 11, 9))],
    )
    got = [(r.november_fridays.day, r.parts_total) for r in shop.friday_parts_spend(spark, root).collect()]
    assert got == [(3, Decimal("15.00")), (10, Decimal("0.00")), (17, Decimal("0.00")), (24, Decimal("0.00"))]


def test_top_order_customers_keeps_ties(spark, base):
    root = write_tables(
        spark, base,
        shop_customers=[(1, "A", None, D0), (2, "B", None, D0), (3, "C", None, D0)],
        shop_orders=_orders((1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 1, 1), (4, 2, 1, 1), (5, 3, 1, 1), (6, None, 1, 1)),
    )
    assert sorted(r.preferred_name for r in shop.top_order_customers(spark, root).collect()) == ["A", "B"]


def test_self_install_threshold_is_inclusive_and_per_order(spark, base):
    root = write_tables(
        spark, base,
        shop_customers=[(1, "one", None, D0), (2, "two", None, D0)],
        shop_parts=[(1, "P", "b", money("2000.00")), (2, "P", "b", money("50.00")),
                    (3, "P", "b", money("1999.99")), (4, "P", "b", money("500.00"))],
        shop_orders=_orders((1, 1, 1, 1), (2, 1, 2, 1), (3, 2, 3, 1), (4, 2, 4, 1)),
        shop_installs=[(2, 1, D0), (4, 1, D0)],
    )
    assert [r.customer_id for r in shop.self_install_customers(spark, root).collect()] == [1]


def test_basket_upsell_targets(spark, base):
    root = write_tables(
        spark, base,
        shop_customers=[(c, f"c{c}", None, D0) for c in (1, 2, 3)],
        shop_parts=[(1, "Oil Filter", "b", money("1.00")), (2, "Engine Oil", "b", money("1.00")),
                    (3, "Air Filter", "b", money("1.00")), (4, "oil filter", "b", money("1.00"))],
        shop_orders=_orders((1, 1, 1, 1), (2, 1, 2, None), (3, 2, 1, 1), (4, 2, 2, 1), (5, 2, 3, 1),
                            (6, 3, 1, 1), (7, 3, 1, 1), (8, 3, 4, 1)),
    )
    assert [r.customer_id for r in shop.basket_upsell_targets(spark, root).collect()] == [1]


def test_rolling_quarter_value_and_per_part_variant(spark, base):
    values = [(1, 1, "10"), (1, 2, "20"), (1, 4, "40"), (1, 5, "50"), (2, 1, "5"), (2, 3, "7")]
    parts = [(1, "P", "b", money("1.00")), (2, "P", "b", money("1.00"))]
    orders, installs = [], []
    for i, (part, month, value) in enumerate(values):
        orders.append((i, 1, part, int(value), dt.datetime(2023, 1, 1)))
        installs.append((i, 1, dt.date(2023, month, 15)))
    root = write_tables(spark, base, shop_parts=parts, shop_orders=orders, shop_installs=installs)
    got = [(r.part_id, r.month, int(r.part_summary)) for r in shop.part_rolling_quarter_value(spark, root).collect()]
    assert got == [(1, 4, 60), (1, 2, 30), (1, 1, 10), (2, 3, 12), (2, 1, 5)]
    per = [(r.part_id, r.month, int(r.part_summary))
           for r in shop.part_rolling_quarter_value_per_part(spark, root).collect()]
    assert per == [(1, 4, 60), (1, 2, 30), (1, 1, 10), (2, 1, 5)]


def test_seasonal_rate_with_null_flags(spark, base):
    june = ts(dt.date(2023, 6, 5))
    root = write_tables(spark, base, travel_sessions=_sessions([
        ("a", 1, june, False, False, False), ("b", 1, june, True, False, False), ("c", 1, june, None, None, False)]))
    r = travel.seasonal_abandon_rate(spark, root).collect()[0]
    assert (r["count"], r.summer_abandon_rate, r.other_abandon_rate) == (1, Decimal("0.333"), None)


def test_stddev_bands_and_all_users_variant(spark, base):
    rows, n = [], 0
    for user, abandons in enumerate([0, 1, 2, 3], start=1):
        rows.append((f"s{n}", user, ts(day(1)), True, False, False))
        n += 1
        for _ in range(abandons):
            rows.append((f"s{n}", user, ts(day(1)), False, False, False))
            n += 1
    root = write_tables(spark, base, travel_sessions=_sessions(rows))
    got = {r.distribution_loc: tuple(r)[1:] for r in travel.abandon_stddev_bands(spark, root).collect()}
    assert got == {"middle": (3, 2.0, 2)}
    got = {r.distribution_loc: tuple(r)[1:] for r in travel.abandon_stddev_bands_all_users(spark, root).collect()}
    assert got == {"lt": (1, 0.0, 0), "middle": (2, 1.5, 1), "gt": (1, 3.0, 0)}


def test_top_city_daily_ratio_and_all_days_variant(spark, base):
    users = [(1, "big", "x", D0, D0)]
    rows = [("a0", 1, ts(day(1)), False, False, False)]
    rows += [(f"b{i}", 1, ts(day(1)), True, False, False) for i in range(10)]
    rows += [("c0", 1, ts(day(2)), False, True, False)]
    root = write_tables(spark, base, travel_users=users, travel_sessions=_sessions(rows))
    got = [(r.session_date, r.abandoned, r.booked, r.book_abandon_ratio)
           for r in travel.top_city_daily_book_ratio(spark, root).collect()]
    assert got == [(day(1), 1, 10, Decimal("10.000"))]
    got = [(r.session_date, r.abandoned, r.booked, r.book_abandon_ratio)
           for r in travel.top_city_daily_book_ratio_all_days(spark, root).collect()]
    assert got == [(day(2), 0, 1, Decimal("0.000")), (day(1), 1, 10, Decimal("10.000"))]


def test_ratio_rank_histogram_null_first_and_imputed(spark, base):
    users = [(u, "saskatoon", "ca", D0, D0) for u in range(1, 6)] + [(9, "Saskatoon", "ca", D0, D0)]
    rows, n = [], 0
    for user, (b, a) in enumerate([(1, 0), (2, 0), (1, 1), (2, 1), (3, 1)], start=1):
        for flags in [(True, False)] * b + [(False, False)] * a:
            rows.append((f"s{n}", user, ts(day(1)), flags[0], flags[1], False))
            n += 1
    rows.append(("cancelled", 3, ts(day(1)), False, False, True))
    rows.append(("other-city", 9, ts(day(1)), False, False, False))
    root = write_tables(spark, base, travel_users=users, travel_sessions=_sessions(rows))
    got = [tuple(r) for r in travel.city_ratio_rank_histogram(spark, root).collect()]
    assert got == [(1, 2), (2, 1), (3, 1), (4, 1)]
    got = [tuple(r) for r in travel.city_ratio_rank_histogram_imputed(spark, root).collect()]
    assert got == [(2, 3), (1, 1), (3, 1)]


def test_traveller_return_gaps(spark, base):
    starts = [day(1), day(1), day(3), day(3), day(8)]
    rows = [(f"s{i}", 1, ts(d, 8 + i), True, False, False) for i, d in enumerate(starts)]
    rows.append(("s0", 1, ts(day(1), 8), True, False, False))
    root = write_tables(spark, base, travel_sessions=_sessions(rows))
    got = {r.gap_days: r.returns for r in travel.traveller_return_gaps(spark, root).collect()}
    assert got == {0: 2, 2: 1, 5: 1}


def test_installer_derby_form_rolls_over_five_matches(spark, base):
    # Installer 1 against installer 2: win, loss, draw, win, no result, win.
    times = [(10, 12), (12, 10), (11, 11), (9, 12), (None, 10), (8, 9)]
    root = write_tables(spark, base, shop_derby=[(i + 1, 1, 2, a, b) for i, (a, b) in enumerate(times)])
    rows = sorted((r.match_no, r.result, r.win_share) for r in shop.installer_derby_form(spark, root, block=2).collect()
                  if r.installer_id == 1)
    assert [r[1] for r in rows] == ["win", "loss", "draw", "win", "no_result", "win"]
    assert [round(r[2], 6) for r in rows] == [1.0, 0.5, round(1 / 3, 6), 0.5, 0.4, 0.4]


def test_rework_looks_for_a_later_date_of_the_same_order(spark, base):
    a, b, c = day(1), day(2), day(3)
    root = write_tables(spark, base, shop_installs=[
        (1, 1, a), (1, 1, a), (1, 2, a),       # a repeat, and two installers on one day: nothing later
        (2, 1, a), (2, 2, b), (2, 1, c),       # installed three times
        (3, 1, a), (3, None, b),               # redone by an unknown installer
        (4, 3, None), (4, 3, a), (5, 4, None),
    ])
    got = {tuple(r) for r in shop.installer_rework_rate(spark, root).collect()}
    assert got == {(1, 4, 2, Decimal("0.500")), (2, 2, 1, Decimal("0.500")), (3, 1, 0, Decimal("0.000"))}


def test_cohorts_count_first_bookings_since_sign_up(spark, base):
    jan, feb = dt.date(2023, 1, 20), dt.date(2023, 2, 1)
    user = lambda i, d: (i, "x", "y", None, d)
    root = write_tables(
        spark, base, travel_users=[user(1, jan), user(2, jan), user(3, jan), user(4, feb), user(5, dt.date(2023, 6, 1))],
        travel_sessions=_sessions([
            ("a", 1, dt.datetime(2023, 1, 5), True, False, False),     # before the sign-up
            ("b", 1, dt.datetime(2023, 3, 1), True, False, True), ("b", 1, dt.datetime(2023, 3, 1), True, False, True),
            ("c", 2, dt.datetime(2023, 1, 20, 23), None, True, False),  # on the day itself
            ("d", 3, None, True, True, False), ("e", 4, dt.datetime(2023, 4, 30), False, False, False),
        ]))
    got = sorted(tuple(r) for r in travel.signup_cohort_bookings(spark, root).collect())
    first, second = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert got == [(first, m, 3, n, Decimal(s)) for m, n, s in [(0, 1, "0.333"), (1, 1, "0.333"), (2, 2, "0.667"), (3, 2, "0.667")]] + [
        (second, m, 1, 0, Decimal("0.000")) for m in range(3)]


def test_email_domains_follow_the_last_at_sign(spark, base):
    mails = ["a@X.org", "b@x.org ", "odd@name@x.org", None, "no sign", "nothing@ ", "c@y.org"]
    root = write_tables(
        spark, base, shop_customers=[(i, "n", mail, D0) for i, mail in enumerate(mails)], shop_parts=[(1, "P", "b", money("2.00"))],
        shop_orders=_orders((1, 0, 1, 2), (1, 0, 1, 2), (2, 1, 1, 1), (3, 3, 1, 5), (4, 6, 9, 1), (5, None, 1, 1), (6, 77, 1, 1)))
    got = {tuple(r) for r in shop.email_domain_customers(spark, root).collect()}
    assert got == {("x.org", 3, Decimal("6.00")), (None, 3, Decimal("10.00")), ("y.org", 1, Decimal("0.00"))}
