"""Structured Streaming versions of the incremental reports.

Each job reads one table as a file stream, keeps its aggregate (or de-duplication keys) in the
streaming state store, and maintains a result table. Progress lives in a checkpoint folder, so a
stopped job resumes from its saved offsets and state and counts no row twice. No watermark is set:
the reports must cover every row however late it arrives, so state is kept for every key.

Aggregating jobs write only the keys that a micro-batch changed, to a folder of that batch, and
readers take each key's newest row. Nothing written earlier is touched, so the result stays readable
while a batch is written and after a crash there, and a batch replayed after a failure replaces only
its own folder. The folders add up: a result read often can be copied to a plain table from time to
time. Jobs whose rows never change append to a Parquet file sink, whose commit log makes each
micro-batch land exactly once.

``trigger`` defaults to ``availableNow``: process everything present, then stop. Pass
``{"processingTime": "1 minute"}`` to run continuously; the call then returns the running query.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quarry.functions.expressions import abandoned, booked, line_value, month_start
from quarry.session import cut_lineage, input_key, job_folder
from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import Tables, is_file, table_path

CHAR_LIMIT = 25


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``root`` as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a table stored as one
    file is streamed from its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


def _folders(spark: SparkSession, job: str, root: str, out: str | None) -> tuple[str, str]:
    """Result and checkpoint folders of a job; the default is keyed by the input folder."""
    if out:
        base = out.rstrip("/")
    else:
        base = job_folder(spark, "streams", job, input_key(root))
    return f"{base}/result", f"{base}/checkpoint"


def _run(df: DataFrame, keys: list[str] | None, result: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if keys is None:
        writer = writer.outputMode("append").format("parquet").option("path", result)
    else:
        writer = writer.outputMode("update").foreachBatch(
            lambda batch, number: batch.write.mode("overwrite").parquet(f"{result}/batch={number}"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_result(spark: SparkSession, result: str, schema: StructType, keys: list[str] | None) -> DataFrame:
    """A job's current rows: the newest one per key, or all rows where they never change."""
    try:
        if keys is None:
            return spark.read.parquet(result)
        rows = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(result)
    except AnalysisException as error:
        # A stream over an empty table commits no batch and leaves no result yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*(F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c) for c in schema.names))


def maintain(spark: SparkSession, job: str, root: str, stream: DataFrame, keys: list[str] | None,
             out: str | None = None, trigger: dict | None = None):
    """Run ``stream`` into the job's result and return its current rows (or the running query).

    ``keys`` are the columns an aggregate is grouped by; None stands for rows that never change.
    """
    result, checkpoint = _folders(spark, job, root, out)
    query = _run(stream, keys, result, checkpoint, trigger)
    if trigger is not None and "availableNow" not in trigger:
        return query
    query.awaitTermination()
    return read_result(spark, result, stream.schema, keys)


def stream_char_limit_count(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Running count of posts exactly at the 25-character limit."""
    posts = stream_table(spark, root, "social_posts", max_files_per_trigger)
    agg = posts.agg(F.count_if(F.length("content") == CHAR_LIMIT).cast("long").alias("char_limit_posts"))
    found = maintain(spark, "stream_char_limit_count", root, agg, [], out=out, trigger=trigger)
    # An empty table has a count as well: none.
    return found.agg(F.coalesce(F.max("char_limit_posts"), F.lit(0)).alias("char_limit_posts")) if isinstance(found, DataFrame) else found


def stream_daily_user_posts(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Posts per user per day, kept up to date as posts arrive."""
    posts = stream_table(spark, root, "social_posts", max_files_per_trigger)
    agg = posts.groupBy("post_date", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    return maintain(spark, "stream_daily_user_posts", root, agg, ["post_date", "user_id"], out=out, trigger=trigger)


def stream_follower_counts(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None):
    """Distinct followers per followed user; self-follows ignored, a repeated edge counted once."""
    follows = stream_table(spark, root, "social_follows", max_files_per_trigger)
    edges = follows.where(F.col("follower_id") != F.col("followee_id")).select("follower_id", "followee_id")
    agg = edges.dropDuplicates(["follower_id", "followee_id"]).groupBy("followee_id").agg(
        F.count(F.lit(1)).alias("followers"))
    return maintain(spark, "stream_follower_counts", root, agg, ["followee_id"], out=out, trigger=trigger)


def stream_post_like_counts(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Like rows and distinct likers per post, as two maintained tables joined on read.

    Structured Streaming cannot count distinct values inside one aggregation, so one query counts
    like rows per post and a second de-duplicates (post, user) pairs and counts them per post.
    """
    likes = stream_table(spark, root, "social_likes", max_files_per_trigger).where(F.col("post_id").isNotNull())
    rows = likes.groupBy("post_id").agg(F.count(F.lit(1)).alias("like_rows"))
    likers = (likes.where(F.col("user_id").isNotNull()).select("post_id", "user_id")
              .dropDuplicates(["post_id", "user_id"]).groupBy("post_id").agg(F.count(F.lit(1)).alias("likers")))
    base = out.rstrip("/") if out else None
    a = maintain(spark, "stream_post_like_rows", root, rows, ["post_id"], out=base and f"{base}/like_rows", trigger=trigger)
    b = maintain(spark, "stream_post_likers", root, likers, ["post_id"], out=base and f"{base}/likers", trigger=trigger)
    if trigger is not None and "availableNow" not in trigger:
        return a, b
    return a.join(b, "post_id", "left").select(
        "post_id", "like_rows", F.coalesce("likers", F.lit(0)).cast("long").alias("likers"))


def stream_daily_session_outcomes(spark: SparkSession, root: str, out: str | None = None,
                                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Sessions, abandoned and booked per calendar day; a repeated session id counts once."""
    sessions = stream_table(spark, root, "travel_sessions", max_files_per_trigger)
    once = sessions.dropDuplicates(["session_id"]).where(F.col("session_start").isNotNull())
    agg = once.groupBy(F.col("session_start").cast("date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(abandoned()).alias("abandoned"),
        F.count_if(booked()).alias("booked"))
    return maintain(spark, "stream_daily_session_outcomes", root, agg, ["session_date"], out=out, trigger=trigger)


def stream_order_dedup(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    """Append each order id once to an order table, dropping repeated deliveries."""
    orders = stream_table(spark, root, "shop_orders", max_files_per_trigger)
    once = orders.dropDuplicates(["order_id"])
    return maintain(spark, "stream_order_dedup", root, once, None, out=out, trigger=trigger)


def _installed_values(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    """Streamed installs joined to the static orders and parts, with the line value.

    The orders are grouped once, when the job starts, and kept dealt out by order id, so a
    micro-batch neither groups nor shuffles them again. Repeated deliveries of an order are one static row with their number of ``copies``; an
    install's ``value`` is the line value times ``copies``, so sums equal sums over matched pairs.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.groupBy("order_id").agg(
        F.first("part_id").alias("part_id"), F.first("quantity").alias("quantity"), F.count(F.lit(1)).alias("copies"))
    lines = cut_lineage(orders.join(t.shop_parts.select("part_id", "price"), "part_id"))
    installs = stream_table(spark, root, "shop_installs", max_files_per_trigger)
    return installs.join(lines, "order_id").select(
        "order_id", "installer_id", "install_date", "part_id", "copies", (line_value() * F.col("copies")).alias("value"))


def stream_installer_bonus(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None):
    """Each installer's bonus (10% of installed value, rounded once) kept up to date as installs arrive."""
    t = Tables(spark, root)
    values = _installed_values(spark, root, max_files_per_trigger)
    named = values.join(t.shop_installers.select("installer_id", "name"), "installer_id")
    agg = named.groupBy("installer_id", "name").agg(
        F.round(F.sum("value") * F.lit(Decimal("0.1")), 0).cast("decimal(38,0)").alias("bonus"))
    return maintain(spark, "stream_installer_bonus", root, agg, ["installer_id", "name"], out=out, trigger=trigger)


def stream_part_monthly_value(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None):
    """Installed value and install count per part and calendar month, late installs included."""
    values = _installed_values(spark, root, max_files_per_trigger).where(F.col("install_date").isNotNull())
    agg = values.groupBy("part_id", month_start("install_date").alias("month")).agg(
        F.sum("copies").cast("long").alias("installs"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("value"))
    return maintain(spark, "stream_part_monthly_value", root, agg, ["part_id", "month"], out=out, trigger=trigger)


def stream_order_install_match(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None):
    """Match orders with their installs while both keep arriving, whichever comes first.

    Both sides are kept in the state store by order id, without a time limit: an install can follow
    its order, or its order file, by any time. Only the columns of the result are kept. Repeated
    deliveries of an order and equal install rows are dropped before they meet, so a match is made
    once, and the table's commit log writes it once, also after a stop and restart.
    ``wait_days`` counts from the order's calendar date and is negative for an earlier install.
    Columns: order_id, installer_id, install_date, ordered_at, wait_days.
    """
    orders = stream_table(spark, root, "shop_orders", max_files_per_trigger).select("order_id", "ordered_at")
    installs = stream_table(spark, root, "shop_installs", max_files_per_trigger)
    matches = installs.dropDuplicates().join(orders.dropDuplicates(["order_id"]), "order_id").select(
        "order_id", "installer_id", "install_date", "ordered_at",
        F.datediff("install_date", F.col("ordered_at").cast("date")).alias("wait_days"))
    return maintain(spark, "stream_order_install_match", root, matches, None, out=out, trigger=trigger)


# Reference SQL for DuckDB: once the whole table has streamed through, each result equals these.
STREAM_CHAR_LIMIT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE length(content) = 25) AS char_limit_posts FROM social_posts
"""

STREAM_DAILY_USER_POSTS_SQL = """
SELECT post_date, user_id, count(*) AS posts FROM social_posts GROUP BY post_date, user_id
"""

STREAM_FOLLOWER_COUNTS_SQL = """
SELECT followee_id, count(DISTINCT follower_id) AS followers FROM social_follows
WHERE follower_id <> followee_id GROUP BY followee_id
"""

STREAM_POST_LIKE_COUNTS_SQL = """
SELECT post_id, count(*) AS like_rows, count(DISTINCT user_id) AS likers FROM social_likes
WHERE post_id IS NOT NULL GROUP BY post_id
"""

STREAM_DAILY_SESSION_OUTCOMES_SQL = """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE NOT hotel_booked AND NOT flight_booked) AS abandoned,
       count(*) FILTER (WHERE hotel_booked OR flight_booked) AS booked
FROM (SELECT DISTINCT * FROM travel_sessions) s WHERE session_start IS NOT NULL GROUP BY 1
"""

STREAM_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM shop_orders"

STREAM_INSTALLER_BONUS_SQL = """
SELECT i.installer_id, i.name, CAST(ROUND(SUM(p.price * o.quantity) * 0.1, 0) AS DECIMAL(38,0)) AS bonus
FROM shop_installs s
JOIN shop_installers i ON s.installer_id = i.installer_id
JOIN shop_orders o ON s.order_id = o.order_id
JOIN shop_parts p ON o.part_id = p.part_id
GROUP BY i.installer_id, i.name
"""

STREAM_PART_MONTHLY_VALUE_SQL = """
SELECT p.part_id, CAST(date_trunc('month', s.install_date) AS DATE) AS month, count(*) AS installs,
       CAST(COALESCE(SUM(p.price * o.quantity), 0) AS DECIMAL(38,2)) AS value
FROM shop_installs s JOIN shop_orders o ON s.order_id = o.order_id JOIN shop_parts p ON o.part_id = p.part_id
WHERE s.install_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_ORDER_INSTALL_MATCH_SQL = """
SELECT i.order_id, i.installer_id, i.install_date, o.ordered_at, i.install_date - CAST(o.ordered_at AS DATE) AS wait_days
FROM (SELECT DISTINCT * FROM shop_installs) i JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = i.order_id
"""
