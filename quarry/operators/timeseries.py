"""Time-series operators: weekday calendars, rolling month sums, running totals, runs and gaps."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import ColumnLike, col, date_lit, date_spine, month_index, weekday_number
from quarry.session import cut_lineage


def _zero():
    return F.lit(Decimal("0.00"))


def weekday_totals(df: DataFrame, date: str, amount: ColumnLike, weekday: str = "fri",
                   start=None, end=None, day_name: str = "day", total_name: str = "total") -> DataFrame:
    """Summed ``amount`` for every ``weekday`` from ``start`` to ``end`` (inclusive); 0 for an empty day.

    ``start`` and ``end`` are dates, ISO strings or date Columns (such as scalar subqueries over
    another table). Without them the calendar runs from the earliest to the latest non-NULL
    ``date`` of ``df``. Rows are summed per day before they meet the calendar, and literal bounds
    become a plain range predicate that Parquet can use to skip data.
    """
    wd = weekday_number(weekday)
    rows = df.where(col(date).isNotNull() & (F.dayofweek(date) == wd))
    if start is None or end is None:
        dated = df.where(col(date).isNotNull())
        start = dated.select(F.min(date)).scalar() if start is None else start
        end = dated.select(F.max(date)).scalar() if end is None else end
    lo = start if isinstance(start, Column) else date_lit(start)
    hi = end if isinstance(end, Column) else date_lit(end)
    rows = rows.where(col(date).between(lo, hi))
    days = df.sparkSession.range(1).select(F.explode(date_spine(lo, hi)).alias(day_name))
    days = days.where(F.dayofweek(day_name) == wd)
    daily = rows.groupBy(col(date).alias(day_name)).agg(F.sum(col(amount)).alias("_sum"))
    return days.join(daily, day_name, "left").select(
        day_name, F.coalesce(F.col("_sum"), _zero()).cast("decimal(38,2)").alias(total_name)
    )


def rolling_sum(df: DataFrame, key: str, period: str, value: str, width: int = 3,
                name: str = "rolling") -> DataFrame:
    """Sum of ``value`` over the period and the ``width - 1`` periods before it, per ``key``.

    ``period`` is an integer where consecutive periods differ by 1. The frame is a RANGE frame, so
    periods missing from the data count as empty without being materialised. An all-NULL frame
    sums to 0.
    """
    w = Window.partitionBy(key).orderBy(period).rangeBetween(-(width - 1), 0)
    return df.withColumn(name, F.coalesce(F.sum(value).over(w), _zero()).cast("decimal(38,2)"))


def rolling_month_sum(df: DataFrame, key: str, month: str, amount: ColumnLike, months: int = 3,
                      drop_latest: str | None = "global", name: str = "part_summary") -> DataFrame:
    """Per (``key``, ``month``): the trailing ``months``-period sum of the monthly ``amount``.

    ``month`` is an integer period. ``drop_latest`` removes the rows of the highest period over all
    keys (``"global"``) or each key's own highest period (``"per_key"``); ``None`` keeps all.
    Only periods present in ``df`` are output.
    """
    monthly = df.groupBy(key, month).agg(F.sum(col(amount)).alias("_v"))
    if drop_latest == "global":
        # Both the sums and the latest month are read from the small monthly table.
        monthly = cut_lineage(monthly)
    out = rolling_sum(monthly, key, month, "_v", months, name)
    if drop_latest == "global":
        out = out.where(F.col(month) != monthly.select(F.max(month)).scalar())
    elif drop_latest == "per_key":
        out = out.withColumn("_last", F.max(month).over(Window.partitionBy(key))).where(F.col(month) != F.col("_last"))
    elif drop_latest is not None:
        raise ValueError(f"drop_latest must be 'global', 'per_key' or None, not {drop_latest!r}")
    return out.select(key, month, name)


def calendar_rolling_sum(df: DataFrame, key: str, date: ColumnLike, amount: ColumnLike, months: int = 3) -> DataFrame:
    """Per ``key`` and calendar month of a non-NULL ``date``: the month's value and the trailing sum.

    Months are numbered continuously across years, so December precedes January.
    Columns: ``key``, ``month`` (first day), ``month_value``, ``rolling_value``.
    """
    rows = df.where(col(date).isNotNull())
    monthly = rows.groupBy(key, month_index(col(date)).alias("_m")).agg(F.sum(col(amount)).alias("_v"))
    out = rolling_sum(monthly, key, "_m", "_v", months, "rolling_value")
    first_day = F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        key,
        first_day.alias("month"),
        F.coalesce(F.col("_v"), _zero()).cast("decimal(38,2)").alias("month_value"),
        "rolling_value",
    )


def cumulative_series(df: DataFrame, key: str, date: str, targets=None,
                      one_row_per_day: bool = False, count_name: str = "posts_made") -> DataFrame:
    """Running count of each key's rows on a gap-free calendar.

    For every key (or every key of ``targets``, a one-column DataFrame or a list of keys) the calendar runs
    from the key's first ``date`` to the last ``date`` of all of ``df``. By default a day with
    n > 1 rows appears n times, each with the end-of-day total; ``one_row_per_day`` gives a plain
    daily series.

    The running total is computed on the sparse days that have rows (one row per key and active
    day, sorted within the key), and each active day then expands to the run of days up to the
    next active day, where the total is constant. No sort ever sees the dense calendar.
    """
    rows = df.select(key, date).where(F.col(key).isNotNull() & F.col(date).isNotNull())
    if isinstance(targets, DataFrame):
        rows = rows.join(targets.select(F.col(targets.columns[0]).alias(key)).distinct(), key, "left_semi")
    elif targets is not None:
        rows = rows.where(F.col(key).isin(list(targets)))
    last = df.select(F.max(date)).scalar()
    daily = rows.groupBy(key, date).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(date)
    active = daily.select(
        key, date, "_n",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long").alias(count_name),
        F.coalesce(F.date_sub(F.lead(date).over(w), 1), last).alias("_until"),
    )
    days = active.select(key, "_n", count_name, F.col(date).alias("_from"),
                         F.explode(date_spine(F.col(date), F.col("_until"))).alias(date))
    if not one_row_per_day:
        copies = F.when(F.col(date) == F.col("_from"), F.col("_n")).otherwise(F.lit(1)).cast("int")
        days = days.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), copies)))
    return days.select(key, date, count_name)


def status_runs(events: DataFrame, date: str, status: str, start=None, end=None, keys: Sequence[str] = (),
                break_on_gap: bool = False) -> DataFrame:
    """Gaps and islands: maximal runs of consecutive rows with the same ``status``.

    Rows are reduced to distinct (keys, date, status) and ordered by date, then status. A run
    breaks where the status changes and, with ``break_on_gap``, also where a calendar day is
    missing. Columns: keys, ``status``, ``start_date``, ``end_date``.
    """
    rows = events.select(*keys, date, status).where(F.col(date).isNotNull())
    if start is not None:
        rows = rows.where(F.col(date) >= date_lit(start))
    if end is not None:
        rows = rows.where(F.col(date) <= date_lit(end))
    rows = rows.distinct()
    w = Window.partitionBy(*keys).orderBy(date, status)
    prev_status = F.lag(status).over(w)
    prev_date = F.lag(date).over(w)
    new_run = prev_status.isNull() | (F.col(status) != prev_status)
    if break_on_gap:
        new_run = new_run | (F.datediff(F.col(date), prev_date) > 1)
    flagged = rows.withColumn("_new", new_run.cast("int"))
    numbered = flagged.withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_run", status).agg(
        F.min(date).alias("start_date"), F.max(date).alias("end_date")
    ).select(*keys, status, "start_date", "end_date")


def activity_gap_days(df: DataFrame, key: str, date: str, a, b, more_than: int = 2) -> DataFrame:
    """Days on which key ``a`` or ``b`` has a row and their row counts differ by more than ``more_than``."""
    both = df.where(F.col(key).isin([a, b]))
    daily = both.groupBy(date).agg(
        F.count_if(F.col(key) == F.lit(a)).alias("_a"), F.count_if(F.col(key) == F.lit(b)).alias("_b")
    )
    return daily.where(F.abs(F.col("_a") - F.col("_b")) > more_than).select(date)


def outcome_runs(df: DataFrame, key: str, ts: str, tie: str, outcome: Column, bucket: str = "day") -> DataFrame:
    """Runs of consecutive rows with the same non-NULL ``outcome`` per ``key``, ordered by ``ts``, then ``tie``.

    Rows with a NULL outcome or timestamp are skipped and do not break runs.
    Columns: ``key``, ``outcome``, ``run_start``, ``run_end``, ``sessions``.

    A key's rows are never sorted in one task. Runs are first found inside (key, ``bucket``)
    slices (``bucket`` is a ``date_trunc`` unit), which splits a hot key over its time span; a
    second window over one row per slice decides whether a slice's first run continues the
    previous slice's last run and numbers the runs globally; runs are then merged by number.
    The per-slice runs are checkpointed, since both later steps read them.
    """
    rows = df.select(key, ts, tie, outcome.alias("outcome")).where(
        F.col("outcome").isNotNull() & F.col(ts).isNotNull()
    ).withColumn("_b", F.date_trunc(bucket, F.col(ts)))
    w = Window.partitionBy(key, "_b").orderBy(ts, tie)
    prev = F.lag("outcome").over(w)
    flagged = rows.withColumn("_new", (prev.isNull() | (prev != F.col("outcome"))).cast("int"))
    numbered = flagged.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = cut_lineage(numbered.groupBy(key, "_b", "_seg", "outcome").agg(
        F.min(ts).alias("run_start"), F.max(ts).alias("run_end"), F.count(F.lit(1)).alias("sessions")))
    slices = segs.groupBy(key, "_b").agg(
        F.max("_seg").alias("_m"), F.min_by("outcome", "_seg").alias("_first"), F.max_by("outcome", "_seg").alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    merge = F.coalesce(F.lag("_last").over(wb) == F.col("_first"), F.lit(False))
    slices = slices.withColumn("_merge", merge.cast("int")).withColumn("_started", F.col("_m") - F.col("_merge"))
    slices = slices.withColumn(
        "_before", F.coalesce(F.sum("_started").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = segs.join(slices.select(key, "_b", "_before", "_merge"), [key, "_b"])
    run_id = F.col("_before") + F.col("_seg") - F.col("_merge")
    return joined.groupBy(key, run_id.alias("_run"), "outcome").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("sessions").alias("sessions")
    ).select(key, "outcome", "run_start", "run_end", F.col("sessions").cast("long").alias("sessions"))
