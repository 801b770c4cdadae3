"""Named queries over the car-part shop tables (``shop_*``).

Each query takes a session and the folder holding the tables and returns a DataFrame. Where a
query's answer can be stated in plain SQL, the SQL sits beside it as ``<NAME>_SQL``: DuckDB SQL over
the tables registered as views under their own names, used by the tests as an independent answer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import line_value, month_index, ratio3
from quarry.operators.commerce import basket_filter, commission, pair_counts, split_spend, unmatched_spend
from quarry.operators.forecast import monthly_forecast
from quarry.operators.ranking import head_to_head, league_table, most_frequent, personal_best, side_entries, match_points
from quarry.operators.timeseries import calendar_rolling_sum, rolling_month_sum, weekday_totals
from quarry.plans.common import installed_lines, order_lines, table_folder
from quarry.session import cut_lineage
from quarry.sources.published import publish
from quarry.sources.tables import Tables

DERBY_SIDES = (("installer_one_id", "installer_one_time"), ("installer_two_id", "installer_two_time"))

# Part names of the upsell rule: customers with both of the first two and none of the third.
UPSELL_HAS = ("Oil Filter", "Engine Oil")
UPSELL_LACKS = ("Air Filter",)


def installer_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Year-end bonus per installer name: 10% of the installed value, rounded once to a whole number.

    Namesakes merge because the bonus is paid per name. Ordered by bonus ascending.
    """
    t = Tables(spark, root)
    per_installer = installed_lines(t).groupBy("installer_id").agg(F.sum("value").alias("value"))
    named = per_installer.join(t.shop_installers.select("installer_id", "name"), "installer_id")
    return commission(named, "name", "value").orderBy(F.asc_nulls_last("bonus"), "name")


INSTALLER_BONUS_SQL = """
SELECT i.name, CAST(ROUND(SUM(p.price * o.quantity) * 0.1, 0) AS DECIMAL(38,0)) AS bonus
FROM shop_installs s
JOIN shop_installers i ON s.installer_id = i.installer_id
JOIN shop_orders o ON s.order_id = o.order_id
JOIN shop_parts p ON o.part_id = p.part_id
GROUP BY i.name
ORDER BY bonus NULLS LAST, i.name
"""


def installer_bonus_by_installer(spark: SparkSession, root: str) -> DataFrame:
    """The same bonus per installer id, so installers sharing a name are paid separately."""
    t = Tables(spark, root)
    per = commission(installed_lines(t), "installer_id", "value")
    return per.join(t.shop_installers.select("installer_id", "name"), "installer_id").select(
        "installer_id", "name", "bonus"
    ).orderBy(F.asc_nulls_last("bonus"), "installer_id")


INSTALLER_BONUS_BY_INSTALLER_SQL = """
SELECT i.installer_id, i.name, CAST(ROUND(SUM(p.price * o.quantity) * 0.1, 0) AS DECIMAL(38,0)) AS bonus
FROM shop_installs s
JOIN shop_installers i ON s.installer_id = i.installer_id
JOIN shop_orders o ON s.order_id = o.order_id
JOIN shop_parts p ON o.part_id = p.part_id
GROUP BY i.installer_id, i.name
ORDER BY bonus NULLS LAST, i.installer_id
"""


def derby_league_table(spark: SparkSession, root: str) -> DataFrame:
    """Derby standings for the whole roster: 3 points a win, 1 a draw; ordered by points, then id."""
    t = Tables(spark, root)
    table = league_table(t.shop_derby, t.shop_installers.select("installer_id", "name"), DERBY_SIDES,
                         roster_key="installer_id", match_id="derby_id")
    return table.orderBy(F.desc("num_points"), "installer_id")


DERBY_LEAGUE_TABLE_SQL = """
WITH sides AS (
  SELECT installer_one_id AS installer_id, installer_one_time AS t, installer_two_time AS o FROM shop_derby
  UNION ALL
  SELECT installer_two_id, installer_two_time, installer_one_time FROM shop_derby
), pts AS (
  SELECT installer_id,
         SUM(CASE WHEN t IS NULL OR o IS NULL THEN 0 WHEN t < o THEN 3 WHEN t = o THEN 1 ELSE 0 END) AS p
  FROM sides GROUP BY installer_id
)
SELECT i.installer_id, i.name, CAST(COALESCE(pts.p, 0) AS BIGINT) AS num_points
FROM shop_installers i LEFT JOIN pts ON i.installer_id = pts.installer_id
ORDER BY num_points DESC, i.installer_id
"""


def derby_personal_best(spark: SparkSession, root: str) -> DataFrame:
    """Each contestant's fastest derby time and its match; ties to the smaller derby id, NULLs last."""
    t = Tables(spark, root)
    best = personal_best(t.shop_derby, "derby_id", DERBY_SIDES)
    return best.select(
        F.col("match_id").alias("derby_id"), F.col("contestant").alias("installer_id"),
        F.col("time").alias("install_time"),
    ).orderBy("installer_id")


def derby_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Win, draw, loss and no-result counts for every pair of installers who met in the derby."""
    t = Tables(spark, root)
    h = head_to_head(t.shop_derby, DERBY_SIDES)
    return h.select(F.col("a").alias("installer_a"), F.col("b").alias("installer_b"),
                    "a_wins", "b_wins", "draws", "no_result")


DERBY_HEAD_TO_HEAD_SQL = """
WITH m AS (
  SELECT least(installer_one_id, installer_two_id) AS a, greatest(installer_one_id, installer_two_id) AS b,
         CASE WHEN installer_one_id < installer_two_id THEN installer_one_time ELSE installer_two_time END AS ta,
         CASE WHEN installer_one_id < installer_two_id THEN installer_two_time ELSE installer_one_time END AS tb
  FROM shop_derby WHERE installer_one_id <> installer_two_id
)
SELECT a AS installer_a, b AS installer_b,
       count(*) FILTER (WHERE ta < tb) AS a_wins,
       count(*) FILTER (WHERE tb < ta) AS b_wins,
       count(*) FILTER (WHERE ta = tb) AS draws,
       count(*) FILTER (WHERE ta IS NULL OR tb IS NULL) AS no_result
FROM m GROUP BY a, b
"""


def friday_parts_spend(spark: SparkSession, root: str) -> DataFrame:
    """Installed parts value on each Friday of November 2023; 0 for a Friday without installs."""
    t = Tables(spark, root)
    november = F.col("install_date").between("2023-11-01", "2023-11-30") & (F.dayofweek("install_date") == 6)
    out = weekday_totals(installed_lines(t, november), "install_date", "value", "fri", "2023-11-01", "2023-11-30",
                         day_name="november_fridays", total_name="parts_total")
    return out.orderBy("november_fridays")


FRIDAY_PARTS_SPEND_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS november_fridays
  FROM generate_series(DATE '2023-11-01', DATE '2023-11-30', INTERVAL 1 DAY) g(d)
  WHERE dayofweek(d) = 5
), v AS (
  SELECT s.install_date, SUM(p.price * o.quantity) AS total
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
  GROUP BY s.install_date
)
SELECT days.november_fridays, CAST(COALESCE(v.total, 0) AS DECIMAL(38,2)) AS parts_total
FROM days LEFT JOIN v ON v.install_date = days.november_fridays
ORDER BY days.november_fridays
"""


def weekday_parts_spend(spark: SparkSession, root: str) -> DataFrame:
    """Installed parts value on every Friday of the whole install history, 0 where nothing was installed.

    The calendar spans the install dates of all install rows, matched to an order or not.
    """
    t = Tables(spark, root)
    dated = t.shop_installs.where(F.col("install_date").isNotNull())
    lo = dated.select(F.min("install_date")).scalar()
    hi = dated.select(F.max("install_date")).scalar()
    out = weekday_totals(installed_lines(t), "install_date", "value", "fri", lo, hi,
                         day_name="friday", total_name="parts_total")
    return out.orderBy("friday")


WEEKDAY_PARTS_SPEND_SQL = """
WITH b AS (SELECT min(install_date) AS lo, max(install_date) AS hi FROM shop_installs),
days AS (
  SELECT CAST(d AS DATE) AS friday FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d) WHERE dayofweek(d) = 5
), v AS (
  SELECT s.install_date, SUM(p.price * o.quantity) AS total
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
  GROUP BY s.install_date
)
SELECT days.friday, CAST(COALESCE(v.total, 0) AS DECIMAL(38,2)) AS parts_total
FROM days LEFT JOIN v ON v.install_date = days.friday ORDER BY days.friday
"""


def top_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Preferred name of every customer tied for the most order rows."""
    t = Tables(spark, root)
    winners = most_frequent(t.shop_orders, "customer_id")
    return winners.join(t.shop_customers.select("customer_id", "preferred_name"), "customer_id").select(
        "preferred_name")


TOP_ORDER_CUSTOMERS_SQL = """
WITH n AS (SELECT customer_id, count(*) AS c FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cu.preferred_name FROM n JOIN shop_customers cu ON cu.customer_id = n.customer_id
WHERE n.c = (SELECT max(c) FROM n)
"""


def self_install_customers(spark: SparkSession, root: str, minimum: str = "2000") -> DataFrame:
    """Customers who spent at least ``minimum`` on order rows the shop never installed."""
    t = Tables(spark, root)
    spend = unmatched_spend(order_lines(t), t.shop_installs, "order_id", "customer_id", "value", minimum)
    return spend.join(t.shop_customers.select("customer_id", "preferred_name"), "customer_id").select(
        "customer_id", "preferred_name").orderBy("customer_id")


def basket_upsell_targets(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought an Oil Filter and Engine Oil but never an Air Filter (exact names)."""
    t = Tables(spark, root)
    qualifying = basket_filter(order_lines(t), "customer_id", "part_name", UPSELL_HAS, UPSELL_LACKS)
    return qualifying.join(t.shop_customers.select("customer_id", "preferred_name"), "customer_id").select(
        "customer_id", "preferred_name").orderBy("customer_id")


def basket_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of part names, the number of customers who bought both."""
    t = Tables(spark, root)
    lines = t.shop_orders.select("customer_id", "part_id").join(t.shop_parts.select("part_id", "name"), "part_id")
    return pair_counts(lines, "customer_id", "name", "name_a", "name_b", "customers")


BASKET_PAIR_COUNTS_SQL = """
WITH held AS (
  SELECT DISTINCT o.customer_id, p.name FROM shop_orders o JOIN shop_parts p ON o.part_id = p.part_id
  WHERE o.customer_id IS NOT NULL AND p.name IS NOT NULL
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS customers
FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.name < b.name
GROUP BY a.name, b.name
"""


def _month_of_year_lines(t: Tables) -> DataFrame:
    return installed_lines(t).where(F.col("install_date").isNotNull()).withColumn("month", F.month("install_date"))


def part_rolling_quarter_value(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Trailing three-month value per part and month of year (years merged), without the latest month overall.

    Sorted by part ascending, then month descending; the first ``limit`` rows.
    """
    t = Tables(spark, root)
    out = rolling_month_sum(_month_of_year_lines(t), "part_id", "month", "value", 3, "global")
    return out.orderBy("part_id", F.desc("month")).limit(limit)


def part_rolling_quarter_value_per_part(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The same trailing value, leaving out each part's own latest installed month instead."""
    t = Tables(spark, root)
    out = rolling_month_sum(_month_of_year_lines(t), "part_id", "month", "value", 3, "per_key")
    return out.orderBy("part_id", F.desc("month")).limit(limit)


_MONTHLY_PART_VALUE_SQL = """
WITH m AS (
  SELECT p.part_id, CAST(month(s.install_date) AS INTEGER) AS month, SUM(p.price * o.quantity) AS v
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
  WHERE s.install_date IS NOT NULL
  GROUP BY p.part_id, month(s.install_date)
), r AS (
  SELECT a.part_id, a.month, CAST(COALESCE(SUM(b.v), 0) AS DECIMAL(38,2)) AS part_summary
  FROM m a LEFT JOIN m b ON a.part_id = b.part_id AND b.month BETWEEN a.month - 2 AND a.month
  GROUP BY a.part_id, a.month
)
"""

PART_ROLLING_QUARTER_VALUE_SQL = _MONTHLY_PART_VALUE_SQL + """
SELECT part_id, month, part_summary FROM r
WHERE month <> (SELECT max(month) FROM m)
ORDER BY part_id, month DESC LIMIT 10
"""

PART_ROLLING_QUARTER_VALUE_PER_PART_SQL = _MONTHLY_PART_VALUE_SQL + """
SELECT r.part_id, r.month, r.part_summary FROM r
WHERE r.month <> (SELECT max(month) FROM m WHERE m.part_id = r.part_id)
ORDER BY r.part_id, r.month DESC LIMIT 10
"""


def part_monthly_rolling_value(spark: SparkSession, root: str) -> DataFrame:
    """Value per part and calendar month, with the trailing three-calendar-month sum; years kept apart."""
    t = Tables(spark, root)
    return calendar_rolling_sum(installed_lines(t), "part_id", "install_date", "value", 3)


PART_MONTHLY_ROLLING_VALUE_SQL = """
WITH m AS (
  SELECT p.part_id, CAST(date_trunc('month', s.install_date) AS DATE) AS month,
         year(s.install_date) * 12 + month(s.install_date) - 1 AS idx, SUM(p.price * o.quantity) AS v
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
  WHERE s.install_date IS NOT NULL
  GROUP BY ALL
)
SELECT a.part_id, a.month, CAST(COALESCE(a.v, 0) AS DECIMAL(38,2)) AS month_value,
       CAST(COALESCE(SUM(b.v), 0) AS DECIMAL(38,2)) AS rolling_value
FROM m a LEFT JOIN m b ON a.part_id = b.part_id AND b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.part_id, a.month, a.v
"""


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: order rows, and the value of installed and of self-installed order rows."""
    t = Tables(spark, root)
    rows = t.shop_orders.select("order_id", "customer_id", "part_id", "quantity").where(
        F.col("customer_id").isNotNull())
    valued = rows.join(t.shop_parts.select("part_id", "price"), "part_id", "left").select(
        "order_id", "customer_id", (F.col("price") * F.col("quantity")).alias("value"))
    per = split_spend(valued, t.shop_installs, "order_id", "customer_id", "value",
                      "installed_spend", "self_install_spend", "orders")
    zero = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    return t.shop_customers.select("customer_id", "preferred_name").join(per, "customer_id", "left").select(
        "customer_id", "preferred_name",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("installed_spend", zero).alias("installed_spend"),
        F.coalesce("self_install_spend", zero).alias("self_install_spend"),
    )


CUSTOMER_SPEND_SUMMARY_SQL = """
WITH inst AS (SELECT DISTINCT order_id FROM shop_installs),
v AS (
  SELECT o.customer_id, p.price * o.quantity AS value, inst.order_id IS NOT NULL AS installed
  FROM shop_orders o LEFT JOIN shop_parts p ON o.part_id = p.part_id LEFT JOIN inst ON inst.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL
), agg AS (
  SELECT customer_id, count(*) AS orders,
         SUM(value) FILTER (WHERE installed) AS i, SUM(value) FILTER (WHERE NOT installed) AS s
  FROM v GROUP BY customer_id
)
SELECT c.customer_id, c.preferred_name, COALESCE(agg.orders, 0) AS orders,
       CAST(COALESCE(agg.i, 0) AS DECIMAL(38,2)) AS installed_spend,
       CAST(COALESCE(agg.s, 0) AS DECIMAL(38,2)) AS self_install_spend
FROM shop_customers c LEFT JOIN agg ON agg.customer_id = c.customer_id
"""


def uninstalled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose order id has no install record, all columns as stored, repeats kept."""
    t = Tables(spark, root)
    return t.shop_orders.join(t.shop_installs.select("order_id"), "order_id", "left_anti")


UNINSTALLED_ORDERS_SQL = """
SELECT o.* FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_installs i WHERE i.order_id = o.order_id)
"""


def installer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per roster installer: installs, installed value, derby matches, points and best time."""
    t = Tables(spark, root)
    installs = t.shop_installs.where(F.col("installer_id").isNotNull()).groupBy("installer_id").agg(
        F.count(F.lit(1)).alias("installs"))
    value = installed_lines(t).groupBy("installer_id").agg(F.sum("value").alias("installed_value"))
    derby = side_entries(t.shop_derby, "derby_id", DERBY_SIDES).groupBy(F.col("contestant").alias("installer_id")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum(match_points()).alias("points"), F.min("time").alias("best_time"))
    zero = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    return (t.shop_installers.select("installer_id", "name")
            .join(installs, "installer_id", "left").join(value, "installer_id", "left").join(derby, "installer_id", "left")
            .select("installer_id", "name",
                    F.coalesce("installs", F.lit(0)).cast("long").alias("installs"),
                    F.coalesce(F.col("installed_value").cast("decimal(38,2)"), zero).alias("installed_value"),
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    F.col("best_time").cast("int").alias("best_time")))


INSTALLER_SCORECARD_SQL = """
WITH ins AS (SELECT installer_id, count(*) AS n FROM shop_installs GROUP BY installer_id),
val AS (
  SELECT s.installer_id, SUM(p.price * o.quantity) AS v
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
  GROUP BY s.installer_id
), sides AS (
  SELECT installer_one_id AS installer_id, installer_one_time AS t, installer_two_time AS o FROM shop_derby
  UNION ALL
  SELECT installer_two_id, installer_two_time, installer_one_time FROM shop_derby
), d AS (
  SELECT installer_id, count(*) AS matches,
         SUM(CASE WHEN t IS NULL OR o IS NULL THEN 0 WHEN t < o THEN 3 WHEN t = o THEN 1 ELSE 0 END) AS points,
         min(t) AS best_time
  FROM sides GROUP BY installer_id
)
SELECT i.installer_id, i.name, COALESCE(ins.n, 0) AS installs,
       CAST(COALESCE(val.v, 0) AS DECIMAL(38,2)) AS installed_value,
       COALESCE(d.matches, 0) AS matches, CAST(COALESCE(d.points, 0) AS BIGINT) AS points,
       CAST(d.best_time AS INTEGER) AS best_time
FROM shop_installers i
LEFT JOIN ins ON ins.installer_id = i.installer_id
LEFT JOIN val ON val.installer_id = i.installer_id
LEFT JOIN d ON d.installer_id = i.installer_id
"""


def installer_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    """Installs and installed value per installer and calendar month, for workload and bonus planning.

    installs counts install rows with a date; installed_value sums price times quantity over those
    installs joined to orders and parts (0 when none match). Columns: installer_id, month, installs,
    installed_value.
    """
    t = Tables(spark, root)
    dated = t.shop_installs.where(F.col("install_date").isNotNull() & F.col("installer_id").isNotNull())
    month = F.trunc("install_date", "month").alias("month")
    counts = dated.groupBy("installer_id", month).agg(F.count(F.lit(1)).alias("installs"))
    values = installed_lines(t).where(F.col("install_date").isNotNull() & F.col("installer_id").isNotNull()).groupBy(
        "installer_id", month).agg(F.sum("value").alias("_v"))
    zero = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    return counts.join(values, ["installer_id", "month"], "left").select(
        "installer_id", "month", "installs", F.coalesce(F.col("_v").cast("decimal(38,2)"), zero).alias("installed_value"))


INSTALLER_MONTHLY_WORKLOAD_SQL = """
WITH c AS (
  SELECT installer_id, CAST(date_trunc('month', install_date) AS DATE) AS month, count(*) AS installs
  FROM shop_installs WHERE install_date IS NOT NULL AND installer_id IS NOT NULL GROUP BY 1, 2
), v AS (
  SELECT s.installer_id, CAST(date_trunc('month', s.install_date) AS DATE) AS month, SUM(p.price * o.quantity) AS v
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
  WHERE s.install_date IS NOT NULL AND s.installer_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.installer_id, c.month, c.installs, CAST(COALESCE(v.v, 0) AS DECIMAL(38,2)) AS installed_value
FROM c LEFT JOIN v ON v.installer_id = c.installer_id AND v.month = c.month
"""


def installer_derby_form(spark: SparkSession, root: str, last: int = 5, block: int = 100000) -> DataFrame:
    """Each installer's derby results in match order, with the win share over their last five matches.

    result is 'win' (strictly smaller time), 'draw', 'loss' or 'no_result' (a NULL time); match_no
    numbers an installer's matches by derby id; win_share is wins over the matches among the last
    ``last`` up to this one (a no_result counts as a match, not a win).

    No window sorts an installer's whole history: matches are numbered inside (installer, block of
    ``block`` derby ids) and offset by prefix sums over blocks; the running win count ``last``
    matches back is found by an equi-join on (installer, match_no - last).
    Columns: installer_id, derby_id, result, match_no, win_share.
    """
    t = Tables(spark, root)
    entries = side_entries(t.shop_derby, "derby_id", DERBY_SIDES).where(F.col("contestant").isNotNull())
    tm, ot = F.col("time"), F.col("other_time")
    result = (F.when(tm.isNull() | ot.isNull(), F.lit("no_result")).when(tm < ot, F.lit("win"))
              .when(tm == ot, F.lit("draw")).otherwise(F.lit("loss")))
    rows = entries.select(F.col("contestant").alias("installer_id"), F.col("match_id").alias("derby_id"),
                          result.alias("result"), F.floor(F.col("match_id") / block).alias("_blk"))
    rows = rows.withColumn("_win", (F.col("result") == "win").cast("long"))
    w = Window.partitionBy("installer_id", "_blk").orderBy("derby_id")
    local = rows.select("*", F.row_number().over(w).alias("_i"),
                        F.sum("_win").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cw"))
    blocks = rows.groupBy("installer_id", "_blk").agg(F.count(F.lit(1)).alias("_n"), F.sum("_win").alias("_wins"))
    wb = Window.partitionBy("installer_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("installer_id", "_blk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_bn"),
                           F.coalesce(F.sum("_wins").over(wb), F.lit(0)).alias("_bw"))
    numbered = local.join(blocks, ["installer_id", "_blk"]).select(
        "installer_id", "derby_id", "result", (F.col("_bn") + F.col("_i")).alias("match_no"),
        (F.col("_bw") + F.col("_cw")).alias("_cum"))
    back = numbered.select("installer_id", (F.col("match_no") + last).alias("match_no"), F.col("_cum").alias("_back"))
    out = numbered.join(back, ["installer_id", "match_no"], "left")
    share = (F.col("_cum") - F.coalesce("_back", F.lit(0))) / F.least(F.col("match_no"), F.lit(last))
    return out.select("installer_id", "derby_id", "result", F.col("match_no").cast("long").alias("match_no"),
                      share.cast("double").alias("win_share"))


INSTALLER_DERBY_FORM_SQL = """
WITH sides AS (
  SELECT derby_id, installer_one_id AS installer_id, installer_one_time AS t, installer_two_time AS o FROM shop_derby
  UNION ALL
  SELECT derby_id, installer_two_id, installer_two_time, installer_one_time FROM shop_derby
), r AS (
  SELECT installer_id, derby_id,
         CASE WHEN t IS NULL OR o IS NULL THEN 'no_result' WHEN t < o THEN 'win' WHEN t = o THEN 'draw' ELSE 'loss' END
           AS result
  FROM sides WHERE installer_id IS NOT NULL
)
SELECT installer_id, derby_id, result,
       row_number() OVER (PARTITION BY installer_id ORDER BY derby_id) AS match_no,
       avg(CASE WHEN result = 'win' THEN 1.0 ELSE 0.0 END)
         OVER (PARTITION BY installer_id ORDER BY derby_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS win_share
FROM r
"""


# Installs more than this many days after the order count as late.
LATE_INSTALL_DAYS = 30


def install_lead_times(spark: SparkSession, root: str, late_after: int = LATE_INSTALL_DAYS) -> DataFrame:
    """Days from order to install per installer and install month, to plan installer capacity.

    Install rows are matched to order rows on order_id (inner; repeated rows count each time they
    match) and kept when installer and install date are known. lead_days is the install date
    minus the order's calendar date. Per (installer_id, month of install): installs, their mean
    lead_days, and late_installs, those more than ``late_after`` days after the order. Copies are
    collapsed into counts on both sides before the join, as for the installed value.
    Columns: installer_id, month, installs, avg_lead_days, late_installs.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.groupBy("order_id").agg(
        F.first("ordered_at").alias("ordered_at"), F.count(F.lit(1)).alias("_no"))
    installs = t.shop_installs.where(F.col("installer_id").isNotNull() & F.col("install_date").isNotNull()).groupBy(
        "order_id", "installer_id", "install_date").agg(F.count(F.lit(1)).alias("_ni"))
    pairs = installs.join(orders, "order_id").select(
        "installer_id", F.trunc("install_date", "month").alias("month"),
        F.datediff("install_date", F.col("ordered_at").cast("date")).alias("_lead"),
        (F.col("_no") * F.col("_ni")).alias("_w"))
    return pairs.groupBy("installer_id", "month").agg(
        F.sum("_w").cast("long").alias("installs"),
        (F.sum(F.col("_lead") * F.col("_w")) / F.sum("_w")).cast("double").alias("avg_lead_days"),
        F.coalesce(F.sum(F.when(F.col("_lead") > late_after, F.col("_w"))), F.lit(0)).cast("long").alias("late_installs"))


INSTALL_LEAD_TIMES_SQL = """
WITH p AS (
  SELECT s.installer_id, CAST(date_trunc('month', s.install_date) AS DATE) AS month,
         s.install_date - CAST(o.ordered_at AS DATE) AS lead
  FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id
  WHERE s.installer_id IS NOT NULL AND s.install_date IS NOT NULL
)
SELECT installer_id, month, count(*) AS installs, avg(lead) AS avg_lead_days,
       count(*) FILTER (WHERE lead > 30) AS late_installs
FROM p GROUP BY installer_id, month
"""


def installer_rework_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each installer's work had to be installed again.

    An install is reworked when its order has an install with a later date, whoever did it, an
    unknown installer included. Equal install rows count once and those without a date not at all.
    Comparing each date with the order's latest one answers this without pairing installs.
    Columns: installer_id, installs, reworked, rework_rate.
    """
    installs = Tables(spark, root).shop_installs.where(F.col("install_date").isNotNull()).distinct()
    latest = F.max("install_date").over(Window.partitionBy("order_id"))
    judged = installs.withColumn("_reworked", F.col("install_date") < latest).where(F.col("installer_id").isNotNull())
    per = judged.groupBy("installer_id").agg(F.count("*").alias("installs"), F.count_if("_reworked").alias("reworked"))
    return per.withColumn("rework_rate", ratio3("reworked", "installs"))


INSTALLER_REWORK_RATE_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_installs WHERE install_date IS NOT NULL),
c AS (
  SELECT installer_id, count(*) AS installs,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM i later WHERE later.order_id = i.order_id AND later.install_date > i.install_date)) AS reworked
  FROM i WHERE installer_id IS NOT NULL GROUP BY installer_id
)
SELECT *, CAST(((2000 * reworked + installs) // (2 * installs)) / 1000.0 AS DECIMAL(18,3)) AS rework_rate FROM c
"""


def shop_order_facts(spark: SparkSession, root: str, out: str | None = None, buckets: int | None = None) -> DataFrame:
    """The order table that shop reports read: one row per order with its part, value and install state.

    Every order is kept, also without a customer, a quantity or a part in the catalogue. ``value``
    is price times quantity. ``installed`` says whether any install names the order, and
    ``first_install_date`` is the earliest known date of one.

    Orders and installs are reduced to one row per order by a single aggregate over both, so
    repeats on either side never multiply and only one shuffle is needed. The table is laid out in
    ``buckets`` by order id (by default as many as the session has shuffle partitions): joins and
    aggregates on ``order_id`` over it need no shuffle. A rerun puts a new version in place of the
    old one, which stays readable until the new one is complete.
    """
    t = Tables(spark, root)
    parts = t.shop_parts.select("part_id", F.col("name").alias("part_name"), "price")
    orders = t.shop_orders.join(parts, "part_id", "left").select(
        "order_id", "customer_id", "part_id", "part_name", "quantity", line_value().cast("decimal(38,2)").alias("value"),
        "ordered_at", F.lit(True).alias("_ordered"))
    installs = t.shop_installs.select("order_id", "install_date", F.lit(True).alias("_installed"))
    kept = ["customer_id", "part_id", "part_name", "quantity", "value", "ordered_at"]
    facts = orders.unionByName(installs, allowMissingColumns=True).groupBy("order_id").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in kept),
        F.coalesce(F.bool_or("_installed"), F.lit(False)).alias("installed"),
        F.min("install_date").alias("first_install_date"),
        F.bool_or("_ordered").alias("_ordered"))
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    facts = facts.where("_ordered").drop("_ordered")
    if buckets and buckets != shuffles:
        facts = facts.repartition(buckets, "order_id")
    return publish(facts, table_folder(spark, root, "shop_order_facts", out), buckets or shuffles, "order_id")


SHOP_ORDER_FACTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT order_id, min(install_date) AS first_install_date FROM shop_installs GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.part_id, p.name AS part_name, o.quantity,
       CAST(p.price * o.quantity AS DECIMAL(38,2)) AS value, o.ordered_at,
       i.order_id IS NOT NULL AS installed, i.first_install_date
FROM o LEFT JOIN shop_parts p ON p.part_id = o.part_id LEFT JOIN i ON i.order_id = o.order_id
"""


def part_demand_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Units of every catalogue part expected next month, and a forecast of the last month to judge it by.

    The last month is that of the latest order. Its forecast rests on earlier orders only, so
    ``units_actual`` beside it shows how far off the method was; the next month's forecast uses the
    last month too and has no actual value yet. An order delivered twice counts once, an unknown
    quantity adds nothing, and parts without orders get 0. Without any order there is no last month
    and the result is empty. The forecasts are written as a table, which a rerun replaces.
    Columns: part_id, month, units_actual, units_forecast.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.groupBy("order_id").agg(
        F.first("part_id").alias("part_id"), F.first("quantity").alias("quantity"), F.first("ordered_at").alias("ordered_at"))
    units = cut_lineage(orders.groupBy("part_id", month_index("ordered_at").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    last = units.agg(F.max("month")).first()[0]
    parts = t.shop_parts.select("part_id")

    def forecast(month: int) -> DataFrame:
        actual = F.coalesce("units", F.lit(0)) if month == last else F.lit(None)
        return (
            parts.join(monthly_forecast(units, "part_id", month), "part_id", "left")
            .join(units.where(F.col("month") == month).select("part_id", "units"), "part_id", "left")
            .select("part_id", F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1)).alias("month"),
                    actual.cast("long").alias("units_actual"), F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast"))
        )

    found = forecast(last).unionByName(forecast(last + 1)) if last is not None else spark.createDataFrame(
        [], "part_id long, month date, units_actual long, units_forecast double")
    return publish(found, table_folder(spark, root, "part_demand_forecast", out))


def email_domain_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers and their order value per e-mail domain, to target campaigns.

    The domain is what follows the last ``@``, without surrounding spaces and in lower case.
    Customers without one share the row whose domain is NULL. Orders are summed per customer before
    they meet the customers; copies of an order count once.
    Columns: email_domain, customers, order_value.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.where(F.col("customer_id").isNotNull()).groupBy("order_id").agg(
        *(F.first(c).alias(c) for c in ("customer_id", "part_id", "quantity")))
    spent = orders.join(t.shop_parts.select("part_id", "price"), "part_id").groupBy("customer_id").agg(
        F.sum(line_value()).alias("_value"))
    # Without an "@", substring_index gives the whole text.
    domain = F.when(F.col("email").contains("@"), F.lower(F.trim(F.substring_index("email", "@", -1))))
    return t.shop_customers.join(spent, "customer_id", "left").groupBy(
        F.when(domain != "", domain).alias("email_domain")
    ).agg(F.count("*").alias("customers"), F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(38,2)").alias("order_value"))


EMAIL_DOMAIN_CUSTOMERS_SQL = """
WITH v AS (
  SELECT o.customer_id, sum(p.price * o.quantity) AS v
  FROM (SELECT DISTINCT * FROM shop_orders) o JOIN shop_parts p ON p.part_id = o.part_id GROUP BY o.customer_id
)
SELECT NULLIF(CASE WHEN c.email LIKE '%@%' THEN lower(trim(regexp_extract(c.email, '[^@]*$'))) END, '') AS email_domain,
       count(*) AS customers, CAST(COALESCE(sum(v.v), 0) AS DECIMAL(38,2)) AS order_value
FROM shop_customers c LEFT JOIN v ON v.customer_id = c.customer_id GROUP BY 1
"""


def part_replacement_dates(spark: SparkSession, root: str) -> DataFrame:
    """When each customer will need each type of part again, by how long they or others wait before rebuying it.

    Orders of one customer, part name and date are one purchase. With two purchases or more the wait is
    the customer's own mean, rounded up; with one it is the median of those who rebought the part, found
    from counts per wait, so no task sorts all buyers of a popular part. Without either it is NULL.
    Columns: customer_id, name, purchases, last_bought, wait_days, due_date.
    """
    t = Tables(spark, root)
    bought = t.shop_orders.where("customer_id is not null").join(t.shop_parts.select("part_id", "name"), "part_id").select(
        "customer_id", "name", F.col("ordered_at").cast("date").alias("day")).distinct()
    buyers = bought.groupBy("customer_id", "name").agg(
        F.count("*").alias("purchases"), F.min("day").alias("_first"), F.max("day").alias("last_bought")
    ).withColumn("_own", F.expr("if(purchases > 1, int((datediff(last_bought, _first) + purchases - 2) div (purchases - 1)), null)"))
    waits = buyers.where("_own is not null").groupBy("name", "_own").agg(F.count("*").alias("_n"))
    of_name = Window.partitionBy("name")
    usual = waits.withColumn("_upto", F.sum("_n").over(of_name.orderBy("_own"))).withColumn("_all", F.sum("_n").over(of_name)).where(
        "2 * _upto >= _all").groupBy("name").agg(F.min("_own").alias("_usual"))
    return buyers.join(usual, "name", "left").withColumn("wait_days", F.coalesce("_own", "_usual")).select(
        "customer_id", "name", "purchases", "last_bought", "wait_days", F.date_add("last_bought", F.col("wait_days")).alias("due_date"))


PART_REPLACEMENT_DATES_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, name, CAST(ordered_at AS DATE) AS day
  FROM shop_orders JOIN shop_parts USING (part_id) WHERE customer_id IS NOT NULL
), c AS (
  SELECT customer_id, name, count(*) AS purchases, max(day) AS last_bought,
    CASE WHEN count(*) > 1 THEN CAST(ceil((max(day) - min(day)) / (count(*) - 1)) AS INTEGER) END AS own
  FROM b GROUP BY customer_id, name
), r AS (
  SELECT name, own, row_number() OVER (PARTITION BY name ORDER BY own) AS i, count(*) OVER (PARTITION BY name) AS n
  FROM c WHERE own IS NOT NULL
), u AS (SELECT name, min(own) AS usual FROM r WHERE 2 * i >= n GROUP BY name)
SELECT customer_id, name, purchases, last_bought, coalesce(own, usual) AS wait_days, last_bought + coalesce(own, usual) AS due_date
FROM c LEFT JOIN u USING (name)
"""
