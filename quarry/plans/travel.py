"""Named queries over the travel booking tables (``travel_*``).

A session is *abandoned* when both booking flags are false and *booked* when either is true; with a
NULL flag it can be neither. Reference SQL for DuckDB sits beside each query as ``<NAME>_SQL``;
three-place ratios are written there in integer thousandths, ``(2000 n + d) // (2 d)``, the same
rounding (halves away from zero) the Spark side uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import abandoned, booked, month_index, month_start, ratio3, ratio3_thousandths, RATIO_TYPE
from quarry.operators.ranking import dense_rank_histogram, largest_groups, rank_by_size
from quarry.operators.segments import daily_outcomes, monthly_rate, seasonal_rate, stddev_bands
from quarry.operators.learning import propensity, segments
from quarry.operators.sketches import approx_quantiles
from quarry.operators.timeseries import outcome_runs
from quarry.sources.tables import Tables

SUMMER = (6, 7, 8)
RANKED_CITY = "saskatoon"


def seasonal_abandon_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions abandoned in June to August against the other months, with the distinct users."""
    s = Tables(spark, root).travel_sessions
    out = seasonal_rate(s, "user_id", "session_start", abandoned(), SUMMER)
    return out.select("count", F.col("season_rate").alias("summer_abandon_rate"),
                      F.col("other_rate").alias("other_abandon_rate"))


SEASONAL_ABANDON_RATE_SQL = """
WITH c AS (
  SELECT count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE month(session_start) IN (6, 7, 8) AND NOT hotel_booked AND NOT flight_booked) AS sa,
         count(*) FILTER (WHERE month(session_start) IN (6, 7, 8)) AS sn,
         count(*) FILTER (WHERE month(session_start) NOT IN (6, 7, 8) AND NOT hotel_booked AND NOT flight_booked) AS oa,
         count(*) FILTER (WHERE month(session_start) NOT IN (6, 7, 8)) AS sno
  FROM travel_sessions
)
SELECT users AS count,
       CASE WHEN sn > 0 THEN CAST(((2000 * sa + sn) // (2 * sn)) / 1000.0 AS DECIMAL(18,3)) END AS summer_abandon_rate,
       CASE WHEN sno > 0 THEN CAST(((2000 * oa + sno) // (2 * sno)) / 1000.0 AS DECIMAL(18,3)) END AS other_abandon_rate
FROM c
"""


def monthly_abandon_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions abandoned in each calendar month."""
    s = Tables(spark, root).travel_sessions
    return monthly_rate(s, "session_start", abandoned()).select("month", "sessions", "abandoned", "abandon_rate")


MONTHLY_ABANDON_RATE_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', session_start) AS DATE) AS month, count(*) AS sessions,
         count(*) FILTER (WHERE NOT hotel_booked AND NOT flight_booked) AS abandoned
  FROM travel_sessions WHERE session_start IS NOT NULL GROUP BY 1
)
SELECT month, sessions, abandoned,
       CAST(((2000 * abandoned + sessions) // (2 * sessions)) / 1000.0 AS DECIMAL(18,3)) AS abandon_rate
FROM c
"""


def abandon_stddev_bands(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least one abandon, banded at one sample deviation around the mean abandon count."""
    s = Tables(spark, root).travel_sessions
    return stddev_bands(s, "user_id", abandoned(), 1.0, include_zero=False)


def abandon_stddev_bands_all_users(spark: SparkSession, root: str) -> DataFrame:
    """The same bands over every user with a session, users who never abandoned included."""
    s = Tables(spark, root).travel_sessions
    return stddev_bands(s, "user_id", abandoned(), 1.0, include_zero=True)


_BANDS_SQL = """
WITH per AS (
  SELECT user_id, count(*) FILTER (WHERE NOT hotel_booked AND NOT flight_booked) AS n
  FROM travel_sessions GROUP BY user_id
), kept AS (SELECT * FROM per {where}),
st AS (SELECT avg(n) AS mu, stddev_samp(n) AS sd FROM kept)
SELECT CASE WHEN n > mu + sd THEN 'gt' WHEN n < mu - sd THEN 'lt' ELSE 'middle' END AS distribution_loc,
       count(*) AS abandon_n, avg(n) AS abandon_avg, CAST(max(n) - min(n) AS BIGINT) AS abandon_range
FROM kept, st GROUP BY 1
"""

ABANDON_STDDEV_BANDS_SQL = _BANDS_SQL.format(where="WHERE n > 0")
ABANDON_STDDEV_BANDS_ALL_USERS_SQL = _BANDS_SQL.format(where="")


def _user_days(t: Tables) -> DataFrame:
    """Abandoned and booked session rows per user and calendar day, before any join to users.

    Reducing a heavy user's sessions to one row per day first keeps the later join to the user
    table from carrying that user's raw rows into one task.
    """
    return daily_outcomes(t.travel_sessions, "session_start", booked(), abandoned(), by=["user_id"])


def _top_city_days(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    t = Tables(spark, root)
    cities = largest_groups(t.travel_users, "home_city", "user_id", top)
    members = t.travel_users.select("user_id", "home_city").join(F.broadcast(cities), "home_city").select("user_id")
    days = _user_days(t).join(members, "user_id")
    return days.groupBy("session_date").agg(F.sum("abandoned").alias("abandoned"), F.sum("booked").alias("booked"))


def top_city_daily_book_ratio(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Daily abandoned and booked sessions of users from the five largest cities; the five latest days with an abandon."""
    daily = _top_city_days(spark, root).where(F.col("abandoned") > 0)
    return daily.orderBy(F.desc("session_date")).limit(days).select(
        "session_date", "abandoned", "booked", ratio3("booked", "abandoned").alias("book_abandon_ratio"))


def top_city_daily_book_ratio_all_days(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """The same figures for the five latest days with any session of those users; ratio 0 without abandons."""
    daily = _top_city_days(spark, root)
    ratio = F.coalesce(ratio3("booked", "abandoned"), F.lit(0).cast(RATIO_TYPE))
    return daily.orderBy(F.desc("session_date")).limit(days).select(
        "session_date", "abandoned", "booked", ratio.alias("book_abandon_ratio"))


_TOP_CITY_DAYS_SQL = """
WITH sizes AS (
  SELECT home_city, count(DISTINCT user_id) AS n FROM travel_users WHERE home_city IS NOT NULL GROUP BY home_city
), top AS (SELECT home_city FROM sizes ORDER BY n DESC, home_city LIMIT 5),
d AS (
  SELECT CAST(s.session_start AS DATE) AS session_date,
         count(*) FILTER (WHERE NOT s.hotel_booked AND NOT s.flight_booked) AS abandoned,
         count(*) FILTER (WHERE s.hotel_booked OR s.flight_booked) AS booked
  FROM travel_sessions s JOIN travel_users u ON s.user_id = u.user_id
  WHERE u.home_city IN (SELECT home_city FROM top) AND s.session_start IS NOT NULL
  GROUP BY 1
)
"""

TOP_CITY_DAILY_BOOK_RATIO_SQL = _TOP_CITY_DAYS_SQL + """
SELECT session_date, abandoned, booked,
       CAST(((2000 * booked + abandoned) // (2 * abandoned)) / 1000.0 AS DECIMAL(18,3)) AS book_abandon_ratio
FROM d WHERE abandoned > 0 ORDER BY session_date DESC LIMIT 5
"""

TOP_CITY_DAILY_BOOK_RATIO_ALL_DAYS_SQL = _TOP_CITY_DAYS_SQL + """
SELECT session_date, abandoned, booked,
       CASE WHEN abandoned > 0 THEN CAST(((2000 * booked + abandoned) // (2 * abandoned)) / 1000.0 AS DECIMAL(18,3))
            ELSE CAST(0 AS DECIMAL(18,3)) END AS book_abandon_ratio
FROM d ORDER BY session_date DESC LIMIT 5
"""


def city_daily_book_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Daily abandoned and booked sessions and their ratio for every home city."""
    t = Tables(spark, root)
    users = t.travel_users.where(F.col("home_city").isNotNull()).select("user_id", "home_city")
    daily = _user_days(t).join(users, "user_id").groupBy("home_city", "session_date").agg(
        F.sum("abandoned").alias("abandoned"), F.sum("booked").alias("booked"))
    return daily.select("home_city", "session_date", "abandoned", "booked",
                        ratio3("booked", "abandoned").alias("book_abandon_ratio"))


CITY_DAILY_BOOK_RATIO_SQL = """
WITH d AS (
  SELECT u.home_city, CAST(s.session_start AS DATE) AS session_date,
         count(*) FILTER (WHERE NOT s.hotel_booked AND NOT s.flight_booked) AS abandoned,
         count(*) FILTER (WHERE s.hotel_booked OR s.flight_booked) AS booked
  FROM travel_sessions s JOIN travel_users u ON s.user_id = u.user_id
  WHERE u.home_city IS NOT NULL AND s.session_start IS NOT NULL
  GROUP BY 1, 2
)
SELECT home_city, session_date, abandoned, booked,
       CASE WHEN abandoned > 0 THEN CAST(((2000 * booked + abandoned) // (2 * abandoned)) / 1000.0 AS DECIMAL(18,3)) END
         AS book_abandon_ratio
FROM d
"""


def _user_ratios(t: Tables, city: str | None) -> DataFrame:
    """Per user with a session (optionally of one exact city): non-cancelled booked over abandoned, in thousandths.

    Sessions are counted per user before the join to the users of the city.
    """
    users = t.travel_users.where(F.col("home_city").isNotNull()).select("user_id", "home_city")
    if city is not None:
        users = users.where(F.col("home_city") == city)
    kept = F.col("cancellation") == F.lit(False)
    per = t.travel_sessions.groupBy("user_id").agg(
        F.count_if(booked() & kept).alias("b"), F.count_if(abandoned() & kept).alias("a"))
    return per.join(users, "user_id").select("home_city", "user_id", ratio3_thousandths("b", "a").alias("k"))


def city_ratio_rank_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Dense-rank Saskatoon users by booked-to-abandoned ratio and count users per rank, most common first."""
    ratios = _user_ratios(Tables(spark, root), RANKED_CITY)
    return dense_rank_histogram(ratios, "k").orderBy(F.desc("rank_count"), "ba_rank")


def city_ratio_rank_histogram_imputed(spark: SparkSession, root: str) -> DataFrame:
    """The same histogram after replacing a missing ratio by the mean of the other users' ratios."""
    ratios = _user_ratios(Tables(spark, root), RANKED_CITY)
    return dense_rank_histogram(ratios, "k", impute=True).orderBy(F.desc("rank_count"), "ba_rank")


def city_ratio_rank_histogram_all_cities(spark: SparkSession, root: str) -> DataFrame:
    """The rank histogram computed separately for every home city at once."""
    ratios = _user_ratios(Tables(spark, root), None)
    return dense_rank_histogram(ratios, "k", partition=["home_city"]).select("home_city", "ba_rank", "rank_count")


_USER_RATIOS_SQL = """
WITH s AS (
  SELECT u.home_city, s.user_id,
         count(*) FILTER (WHERE (s.hotel_booked OR s.flight_booked) AND s.cancellation = false) AS b,
         count(*) FILTER (WHERE NOT s.hotel_booked AND NOT s.flight_booked AND s.cancellation = false) AS a
  FROM travel_sessions s JOIN travel_users u ON s.user_id = u.user_id
  WHERE u.home_city IS NOT NULL {city}
  GROUP BY u.home_city, s.user_id
), r AS (SELECT home_city, user_id, CASE WHEN a > 0 THEN (2000 * b + a) // (2 * a) END AS k FROM s)
"""

CITY_RATIO_RANK_HISTOGRAM_SQL = _USER_RATIOS_SQL.format(city="AND u.home_city = 'saskatoon'") + """
SELECT CAST(dense_rank() OVER (ORDER BY k DESC NULLS FIRST) AS BIGINT) AS ba_rank, count(*) AS rank_count
FROM r GROUP BY k ORDER BY rank_count DESC, ba_rank
"""

CITY_RATIO_RANK_HISTOGRAM_IMPUTED_SQL = _USER_RATIOS_SQL.format(city="AND u.home_city = 'saskatoon'") + """
, m AS (SELECT avg(k) AS mk FROM r), adj AS (SELECT coalesce(CAST(k AS DOUBLE), m.mk) AS v FROM r, m)
SELECT CAST(dense_rank() OVER (ORDER BY v DESC NULLS FIRST) AS BIGINT) AS ba_rank, count(*) AS rank_count
FROM adj GROUP BY v ORDER BY rank_count DESC, ba_rank
"""

CITY_RATIO_RANK_HISTOGRAM_ALL_CITIES_SQL = _USER_RATIOS_SQL.format(city="") + """
SELECT home_city, CAST(dense_rank() OVER (PARTITION BY home_city ORDER BY k DESC NULLS FIRST) AS BIGINT) AS ba_rank,
       count(*) AS rank_count
FROM r GROUP BY home_city, k
"""


def city_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Travellers per stored home city, numbered by size (ties by city name)."""
    u = Tables(spark, root).travel_users
    return rank_by_size(u, "home_city", "user_id", "users", "city_rank").select("home_city", "users", "city_rank")


CITY_USER_COUNTS_SQL = """
SELECT home_city, count(DISTINCT user_id) AS users,
       CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, home_city) AS INTEGER) AS city_rank
FROM travel_users WHERE home_city IS NOT NULL GROUP BY home_city
"""


def _sessions_once(t: Tables) -> DataFrame:
    """Sessions with repeated deliveries removed: rows sharing a session id are equal in all columns."""
    return t.travel_sessions.dropDuplicates(["session_id"])


def user_booking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per traveller: sessions, abandoned, booked, cancelled, first and last session start."""
    s = _sessions_once(Tables(spark, root))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(abandoned()).alias("abandoned"),
        F.count_if(booked()).alias("booked"),
        F.count_if(F.col("cancellation") == F.lit(True)).alias("cancelled"),
        F.min("session_start").alias("first_session"),
        F.max("session_start").alias("last_session"),
    )


USER_BOOKING_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM travel_sessions)
SELECT user_id, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE NOT hotel_booked AND NOT flight_booked) AS abandoned,
       count(*) FILTER (WHERE hotel_booked OR flight_booked) AS booked,
       count(*) FILTER (WHERE cancellation) AS cancelled,
       min(session_start) AS first_session, max(session_start) AS last_session
FROM s GROUP BY user_id
"""


def session_outcome_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive booked or consecutive abandoned sessions per traveller."""
    s = _sessions_once(Tables(spark, root))
    outcome = F.when(booked(), F.lit("booked")).when(abandoned(), F.lit("abandoned"))
    return outcome_runs(s, "user_id", "session_start", "session_id", outcome)


SESSION_OUTCOME_RUNS_SQL = """
WITH s AS (
  SELECT DISTINCT session_id, user_id, session_start,
         CASE WHEN hotel_booked OR flight_booked THEN 'booked'
              WHEN NOT hotel_booked AND NOT flight_booked THEN 'abandoned' END AS outcome
  FROM travel_sessions
), k AS (SELECT * FROM s WHERE outcome IS NOT NULL AND session_start IS NOT NULL),
g AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id)
          - row_number() OVER (PARTITION BY user_id, outcome ORDER BY session_start, session_id) AS grp
  FROM k
)
SELECT user_id, outcome, min(session_start) AS run_start, max(session_start) AS run_end, count(*) AS sessions
FROM g GROUP BY user_id, outcome, grp
"""


def approx_click_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of page clicks per session, per calendar month."""
    s = Tables(spark, root).travel_sessions.where(F.col("session_start").isNotNull())
    monthly = s.withColumn("month", F.trunc(F.col("session_start").cast("date"), "month"))
    out = approx_quantiles(monthly, "month", "page_clicks", {"p50": 0.5, "p90": 0.9}, 10000, "sessions")
    return out.select("month", "sessions", F.col("p50").cast("int").alias("p50"), F.col("p90").cast("int").alias("p90"))


def _session_features(t: Tables) -> DataFrame:
    """Deduplicated sessions with traveller, calendar and habit features.

    The habit feature is the traveller's booking rate over sessions with a known outcome on earlier
    days, so neither a session's own label nor a later one feeds its score; a session without a start
    has no history. It is a running sum over one row per traveller and day, joined back, so an account
    with very many sessions stays split.
    """
    s = _sessions_once(t)
    u = t.travel_users.select("user_id", "home_country", "birthdate")
    start = F.col("session_start")
    minutes = (F.unix_micros(F.col("session_end").cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 6e7
    label = F.when(booked(), F.lit(True)).when(abandoned(), F.lit(False))
    labelled = s.withColumn("booked", label)
    labelled = labelled.withColumn("_day", start.cast("date"))
    daily = labelled.where(F.col("_day").isNotNull()).groupBy("user_id", "_day").agg(
        F.count_if(F.col("booked").isNotNull()).alias("_known"), F.count_if(F.col("booked")).alias("_hits"))
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    habits = daily.select("user_id", "_day", F.sum("_known").over(before).alias("_known"), F.sum("_hits").over(before).alias("_hits"))
    known = F.coalesce("_known", F.lit(0))
    habit = F.when(known > 0, F.col("_hits") / known).otherwise(F.lit(0.5))
    month = F.month(start)
    return labelled.join(habits, ["user_id", "_day"], "left").join(u, "user_id", "left").select(
        "session_id", "user_id", "booked",
        F.col("page_clicks").cast("double").alias("clicks"),
        F.greatest(F.coalesce(minutes, F.lit(0.0)), F.lit(0.0)).alias("minutes"),
        F.coalesce(month.isin(list(SUMMER)).cast("double"), F.lit(0.0)).alias("summer"),
        F.coalesce(month.cast("string"), F.lit("unknown")).alias("month"),
        F.coalesce(F.dayofweek(start), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.months_between(start.cast("date"), F.col("birthdate")) / 12.0, F.lit(0.0)).alias("age"),
        habit.cast("double").alias("habit"),
        F.log1p(known.cast("double")).alias("history"),
        F.coalesce(F.col("home_country"), F.lit("unknown")).alias("home_country"),
    )


SESSION_NUMERIC = ["clicks", "minutes", "summer", "weekday", "age", "habit", "history"]
SESSION_CATEGORICAL = ["month", "home_country"]


def booking_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each session ends in a booking.

    A logistic regression on clicks, session length, season and month, weekday, traveller age and
    country, and the traveller's booking habit on earlier days is trained on sessions whose
    outcome is known (booked or abandoned) and scores every session.
    Columns: session_id, user_id, booked (NULL when unknown), booking_probability.
    """
    feats = _session_features(Tables(spark, root))
    scored, _ = propensity(feats, "booked", SESSION_NUMERIC, SESSION_CATEGORICAL)
    return scored.select("session_id", "user_id", "booked", F.col("probability").alias("booking_probability"))


def traveller_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Behavioural segments of travellers by k-means on session count, abandon share and clicks.

    Columns: user_id, segment, sessions, abandon_share, avg_clicks.
    """
    s = _sessions_once(Tables(spark, root))
    per = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.count_if(abandoned()) / F.count(F.lit(1))).alias("abandon_share"),
        F.avg("page_clicks").alias("avg_clicks"),
    ).withColumn("_log_sessions", F.log1p("sessions"))
    out, _ = segments(per, ["_log_sessions", "abandon_share", "avg_clicks"], k)
    return out.select("user_id", "segment", "sessions", "abandon_share", "avg_clicks")


# Page-click bands of the booking funnel: lower bounds, each band running to the next bound.
CLICK_BANDS = (0, 5, 10, 20)


def session_funnel_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Booking funnel per calendar month and page-click band.

    Sessions are counted once per session id; the band is the largest lower bound of
    ``CLICK_BANDS`` not above the session's clicks. book_rate is booked over all sessions of the
    cell, to 3 places. Columns: month, clicks_from, sessions, booked, abandoned, book_rate.
    """
    s = _sessions_once(Tables(spark, root)).where(F.col("session_start").isNotNull())
    band = F.lit(CLICK_BANDS[0])
    for lower in CLICK_BANDS[1:]:
        band = F.when(F.col("page_clicks") >= lower, F.lit(lower)).otherwise(band)
    cells = s.groupBy(F.trunc(F.col("session_start").cast("date"), "month").alias("month"),
                      band.cast("int").alias("clicks_from")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(booked()).alias("booked"), F.count_if(abandoned()).alias("abandoned"))
    return cells.withColumn("book_rate", ratio3("booked", "sessions"))


SESSION_FUNNEL_BY_CLICKS_SQL = """
WITH s AS (SELECT DISTINCT * FROM travel_sessions WHERE session_start IS NOT NULL),
c AS (
  SELECT CAST(date_trunc('month', session_start) AS DATE) AS month,
         CAST(CASE WHEN page_clicks >= 20 THEN 20 WHEN page_clicks >= 10 THEN 10 WHEN page_clicks >= 5 THEN 5 ELSE 0 END
              AS INTEGER) AS clicks_from,
         count(*) AS sessions,
         count(*) FILTER (WHERE hotel_booked OR flight_booked) AS booked,
         count(*) FILTER (WHERE NOT hotel_booked AND NOT flight_booked) AS abandoned
  FROM s GROUP BY 1, 2
)
SELECT month, clicks_from, sessions, booked, abandoned,
       CAST(((2000 * booked + sessions) // (2 * sessions)) / 1000.0 AS DECIMAL(18,3)) AS book_rate
FROM c
"""


def traveller_return_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How often each traveller comes back after each number of days, to time booking reminders.

    Sessions count once per session id and need a start. For each pair of consecutive sessions of
    a traveller (ordered by start), gap_days is the number of calendar days between their start
    dates; returns counts the pairs per (user_id, gap_days).

    Consecutive sessions on one day are always 0 days apart, so only the first session of each
    active day needs its predecessor: sessions are counted per traveller and day, a window over
    the active days (not over sessions) gives each day's previous active day, and a day with n
    sessions adds n - 1 gaps of 0. Columns: user_id, gap_days, returns.
    """
    s = _sessions_once(Tables(spark, root)).where(F.col("session_start").isNotNull())
    days = s.groupBy("user_id", F.col("session_start").cast("date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy("d")
    days = days.withColumn("_prev", F.lag("d").over(w))
    between = days.where(F.col("_prev").isNotNull()).select(
        "user_id", F.datediff("d", "_prev").alias("gap_days"), F.lit(1).cast("long").alias("k"))
    same_day = days.where(F.col("n") > 1).select("user_id", F.lit(0).alias("gap_days"), (F.col("n") - 1).alias("k"))
    return between.unionByName(same_day).groupBy("user_id", F.col("gap_days").cast("int").alias("gap_days")).agg(
        F.sum("k").cast("long").alias("returns"))


TRAVELLER_RETURN_GAPS_SQL = """
WITH s AS (SELECT DISTINCT session_id, user_id, session_start FROM travel_sessions WHERE session_start IS NOT NULL),
g AS (
  SELECT user_id,
         CAST(session_start AS DATE) - CAST(lag(session_start) OVER (PARTITION BY user_id ORDER BY session_start, session_id)
                                            AS DATE) AS gap_days
  FROM s
)
SELECT user_id, CAST(gap_days AS INTEGER) AS gap_days, count(*) AS returns FROM g WHERE gap_days IS NOT NULL GROUP BY 1, 2
"""


def signup_cohort_bookings(spark: SparkSession, root: str) -> DataFrame:
    """How soon new travellers first book: per sign-up month, the share who have booked after each number of months.

    A traveller's first booking is the earliest booked session on or after the sign-up date. The
    months run from 0 to that of the latest session of anyone, with or without bookings in them.
    Sessions are reduced to one row per traveller and day before they meet the sign-up dates, so an
    account with very many sessions is small in the join.
    Columns: signup_month, months_since, users, booked_users, booked_share.
    """
    t = Tables(spark, root)
    users = t.travel_users.select("user_id", "sign_up_date", month_start("sign_up_date").alias("signup_month"))
    booked_days = t.travel_sessions.where(booked()).select("user_id", F.col("session_start").cast("date").alias("_day")).distinct()
    months = month_index("_day") - month_index("signup_month")
    first = users.join(booked_days, "user_id").where(F.col("_day") >= F.col("sign_up_date")).groupBy("user_id", "signup_month").agg(
        F.min(months).alias("months_since"))
    latest = t.travel_sessions.select(F.max(month_index("session_start"))).scalar()
    grid = users.groupBy("signup_month").agg(F.count("*").alias("users")).withColumn("_last", latest - month_index("signup_month")).where(
        "_last >= 0").select("signup_month", "users", F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("months_since"))
    new = first.groupBy("signup_month", "months_since").agg(F.count("*").alias("_new"))
    so_far = Window.partitionBy("signup_month").orderBy("months_since")
    return grid.join(new, ["signup_month", "months_since"], "left").withColumn(
        "booked_users", F.coalesce(F.sum("_new").over(so_far), F.lit(0))
    ).select("signup_month", F.col("months_since").cast("int").alias("months_since"), "users", "booked_users",
             ratio3("booked_users", "users").alias("booked_share"))


SIGNUP_COHORT_BOOKINGS_SQL = """
WITH u AS (SELECT user_id, sign_up_date, CAST(date_trunc('month', sign_up_date) AS DATE) AS signup_month FROM travel_users),
f AS (
  SELECT u.user_id, min(CAST(s.session_start AS DATE)) AS first_day
  FROM u JOIN travel_sessions s ON s.user_id = u.user_id
  WHERE (s.hotel_booked OR s.flight_booked) AND CAST(s.session_start AS DATE) >= u.sign_up_date GROUP BY u.user_id
), g AS (
  SELECT c.signup_month, CAST(m AS INTEGER) AS months_since, c.users
  FROM (SELECT signup_month, count(*) AS users FROM u GROUP BY 1) c, (SELECT max(session_start) AS hi FROM travel_sessions) h,
       generate_series(0, date_diff('month', c.signup_month, CAST(h.hi AS DATE))) s(m)
), b AS (
  SELECT g.signup_month, g.months_since, g.users,
         (SELECT count(*) FROM u JOIN f ON f.user_id = u.user_id
          WHERE u.signup_month = g.signup_month AND date_diff('month', u.signup_month, f.first_day) <= g.months_since) AS booked_users
  FROM g
)
SELECT *, CAST(((2000 * booked_users + users) // (2 * users)) / 1000.0 AS DECIMAL(18,3)) AS booked_share FROM b
"""


def session_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions were open at once at each day's busiest moment, and when that was first so.

    A session is open from its start up to, but not including, its end, and counts on every date it
    touches. Starts and ends are added up per hour before the hours of a day are put together, so no
    task holds a whole busy day. Sessions without a start or end, or that end no later than they
    start, are left out. Columns: session_date, sessions, peak_sessions, peak_at.
    """
    sessions = Tables(spark, root).travel_sessions.where("session_end > session_start").dropDuplicates(["session_id"])
    days = sessions.select("session_start", "session_end", F.explode(F.expr(
        "sequence(date(session_start), date(session_end - interval 1 microsecond), interval 1 day)")).alias("session_date"))
    opened = F.greatest("session_start", F.col("session_date").cast("timestamp_ntz"))
    changes = F.array(F.struct(opened.alias("at"), F.lit(1).alias("change")), F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("change")))
    moments = (
        days.select("session_date", F.explode(changes).alias("c")).where(F.col("c.at").cast("date") == F.col("session_date"))
        .groupBy("session_date", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("_change"))
    )
    in_hour = Window.partitionBy("session_date", "_hour").orderBy("at")
    hours = (
        moments.withColumn("_hour", F.hour("at")).withColumn("_open", F.sum("_change").over(in_hour))
        .groupBy("session_date", "_hour").agg(F.sum("_change").alias("_change"), F.min(F.struct((-F.col("_open")).alias("less"), "at")).alias("_top"))
    )
    earlier = Window.partitionBy("session_date").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    peaks = hours.select("session_date", F.struct((F.col("_top.less") - before).alias("less"), "_top.at").alias("_top")).groupBy(
        "session_date").agg(F.min("_top").alias("_top"))
    return days.groupBy("session_date").agg(F.count("*").alias("sessions")).join(peaks, "session_date").select(
        "session_date", "sessions", (-F.col("_top.less")).alias("peak_sessions"), F.col("_top.at").alias("peak_at"))


SESSION_DAILY_PEAKS_SQL = """
WITH s AS (SELECT DISTINCT session_id, session_start AS a, session_end AS b FROM travel_sessions WHERE session_end > session_start),
d AS (SELECT a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 microsecond, INTERVAL 1 day)) AS day FROM s),
m AS (SELECT DISTINCT day, greatest(a, day) AS moment FROM d),
n AS (SELECT m.day, m.moment, count(*) AS open FROM m JOIN d ON d.day = m.day AND d.a <= m.moment AND m.moment < d.b GROUP BY m.day, m.moment),
p AS (SELECT day, moment, open, row_number() OVER (PARTITION BY day ORDER BY open DESC, moment) AS r FROM n)
SELECT CAST(p.day AS DATE) AS session_date, (SELECT count(*) FROM d WHERE d.day = p.day) AS sessions, open AS peak_sessions, moment AS peak_at
FROM p WHERE r = 1
"""
