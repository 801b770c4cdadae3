"""Cleaning and data-quality jobs: turn raw deliveries into tables and report broken references.

Raw tables arrive with repeated deliveries, NULL keys and references to missing rows. The jobs
here read them with their declared schemas, remove repeats, split valid rows from quarantined
ones (with the names of the failed checks) and write the results as Parquet tables. Each writes
into subfolders it names itself (``table``, or ``valid`` and ``quarantine``) under ``out`` (by
default a folder per job under the session's checkpoint root), replacing only those subfolders on
a rerun, then returns the written table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import input_key, job_folder
from quarry.sources.tables import Tables


def _out(spark: SparkSession, out: str | None, name: str, root: str) -> str:
    """The job's output folder; the default is keyed by the input folder."""
    return out.rstrip("/") if out else job_folder(spark, "tables", name, input_key(root))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _failed(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the checks whose condition is not true (NULL counts as failed)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string")).otherwise(F.lit(name))
                  for name, ok in checks]),
        lambda x: x.isNotNull(),
    )


def write_valid(df: DataFrame, checks: list[tuple[str, Column]], columns: list[str], path: str) -> DataFrame:
    """Write rows that pass every check to ``valid`` and the rest, with ``failed_checks``, to ``quarantine``.

    The checked rows are kept while both are written, so the scan and joins before them run once.
    """
    flagged = df.select(*columns, _failed(checks).alias("failed_checks")).persist()
    _write(flagged.where(F.size("failed_checks") == 0).drop("failed_checks"), f"{path}/valid")
    _write(flagged.where(F.size("failed_checks") > 0), f"{path}/quarantine")
    flagged.unpersist()
    return df.sparkSession.read.parquet(f"{path}/valid")


def orders_validated(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shop orders once per order id, valid ones written as a table and the rest quarantined.

    Valid: a customer id, a part id found in the catalogue, and a quantity of at least 1.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.dropDuplicates(["order_id"])
    parts = t.shop_parts.select("part_id").distinct().withColumn("_known", F.lit(True))
    joined = orders.join(parts, "part_id", "left")
    return write_valid(joined, [
        ("customer_id_missing", F.col("customer_id").isNotNull()),
        ("part_unknown", F.col("_known").isNotNull()),
        ("quantity_missing_or_below_1", F.col("quantity") >= 1),
    ], t.shop_orders.columns, _out(spark, out, "orders_validated", root))


ORDERS_VALIDATED_SQL = """
SELECT DISTINCT o.* FROM shop_orders o
WHERE o.customer_id IS NOT NULL AND o.quantity >= 1 AND o.part_id IN (SELECT part_id FROM shop_parts)
"""


def installs_validated(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct install rows; those naming a known order with an installer and a date are written as a table."""
    t = Tables(spark, root)
    installs = t.shop_installs.distinct()
    orders = t.shop_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    joined = installs.join(orders, "order_id", "left")
    return write_valid(joined, [
        ("order_unknown", F.col("_known").isNotNull()),
        ("installer_id_missing", F.col("installer_id").isNotNull()),
        ("install_date_missing", F.col("install_date").isNotNull()),
    ], t.shop_installs.columns, _out(spark, out, "installs_validated", root))


INSTALLS_VALIDATED_SQL = """
SELECT DISTINCT i.* FROM shop_installs i
WHERE i.installer_id IS NOT NULL AND i.install_date IS NOT NULL AND i.order_id IN (SELECT order_id FROM shop_orders)
"""


def sessions_deduplicated(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Travel sessions once per session id, written as a table."""
    t = Tables(spark, root)
    path = _out(spark, out, "sessions_deduplicated", root)
    _write(t.travel_sessions.dropDuplicates(["session_id"]), f"{path}/table")
    return spark.read.parquet(f"{path}/table")


SESSIONS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM travel_sessions"


def likes_deduplicated(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One like per user and post with the time it was first given and the number of like rows."""
    t = Tables(spark, root)
    likes = t.social_likes.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    once = likes.groupBy("user_id", "post_id").agg(
        F.min("liked_at").alias("first_liked_at"), F.count(F.lit(1)).alias("times"))
    path = _out(spark, out, "likes_deduplicated", root)
    _write(once, f"{path}/table")
    return spark.read.parquet(f"{path}/table")


LIKES_DEDUPLICATED_SQL = """
SELECT user_id, post_id, min(liked_at) AS first_liked_at, count(*) AS times FROM social_likes
WHERE user_id IS NOT NULL AND post_id IS NOT NULL GROUP BY user_id, post_id
"""


def follow_edges_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One follow edge per follower and followee, self-follows dropped, with the first follow time."""
    t = Tables(spark, root)
    f = t.social_follows.where(F.col("follower_id") != F.col("followee_id"))
    edges = f.groupBy("follower_id", "followee_id").agg(F.min("followed_at").alias("followed_at"))
    path = _out(spark, out, "follow_edges_clean", root)
    _write(edges, f"{path}/table")
    return spark.read.parquet(f"{path}/table")


FOLLOW_EDGES_CLEAN_SQL = """
SELECT follower_id, followee_id, min(followed_at) AS followed_at FROM social_follows
WHERE follower_id <> followee_id GROUP BY follower_id, followee_id
"""

# The foreign keys checked by the orphan report: (table, column, parent table, parent key).
REFERENCES = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "part_id", "shop_parts", "part_id"),
    ("shop_installs", "order_id", "shop_orders", "order_id"),
    ("shop_installs", "installer_id", "shop_installers", "installer_id"),
    ("travel_sessions", "user_id", "travel_users", "user_id"),
    ("social_posts", "user_id", "social_users", "user_id"),
    ("social_likes", "user_id", "social_users", "user_id"),
    ("social_likes", "post_id", "social_posts", "post_id"),
    ("social_follows", "follower_id", "social_users", "user_id"),
    ("social_follows", "followee_id", "social_users", "user_id"),
)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per checked foreign key: all rows, rows with a NULL key and rows whose key has no parent row."""
    t = Tables(spark, root)
    parts = []
    for table, column, parent, key in REFERENCES:
        keys = getattr(t, parent).select(F.col(key).alias(column)).distinct().withColumn("_hit", F.lit(True))
        # One row per key meets the parents, however many rows a popular key has.
        counted = getattr(t, table).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).join(keys, column, "left")

        def total(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

        parts.append(counted.agg(
            total(F.lit(True)).alias("rows"),
            total(F.col(column).isNull()).alias("nulls"),
            total(F.col(column).isNotNull() & F.col("_hit").isNull()).alias("orphans"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "orphans"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE c.{column} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})) AS orphans FROM {table} c"
    for table, column, parent, key in REFERENCES
)


def part_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue names that differ from another name only in case or surrounding spaces.

    Basket rules match part names exactly, so 'Air Filter ' and 'air filter' are other names than
    'Air Filter'. For every group of stored names sharing one lower-cased, trimmed key with at
    least two different spellings: each spelling, its parts, and the order rows on those parts.
    Columns: name_key, name, parts, order_rows.
    """
    t = Tables(spark, root)
    key = F.lower(F.trim(F.col("name")))
    names = t.shop_parts.groupBy("name").agg(F.count(F.lit(1)).alias("parts")).withColumn("name_key", key)
    split = names.groupBy("name_key").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    per_part = t.shop_orders.groupBy("part_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = per_part.join(t.shop_parts.select("part_id", "name"), "part_id").groupBy("name").agg(
        F.sum("_rows").alias("_rows"))
    return names.join(split.select("name_key"), "name_key").join(rows, "name", "left").select(
        "name_key", "name", "parts", F.coalesce("_rows", F.lit(0)).cast("long").alias("order_rows"))


PART_NAME_VARIANTS_SQL = """
WITH n AS (SELECT name, lower(trim(name)) AS name_key, count(*) AS parts FROM shop_parts GROUP BY name),
k AS (SELECT name_key FROM n GROUP BY name_key HAVING count(*) > 1),
r AS (SELECT p.name, count(*) AS order_rows FROM shop_orders o JOIN shop_parts p ON o.part_id = p.part_id GROUP BY p.name)
SELECT n.name_key, n.name, n.parts, COALESCE(r.order_rows, 0) AS order_rows
FROM n JOIN k ON k.name_key = n.name_key LEFT JOIN r ON r.name = n.name
"""


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored home cities that differ from another only in case or surrounding spaces, with their users.

    City rankings count home_city values as stored, so ' Saskatoon' and 'saskatoon' are different
    cities there. For every lower-cased, trimmed key with at least two spellings: each spelling
    and its distinct users. Columns: city_key, home_city, users.
    """
    u = Tables(spark, root).travel_users.where(F.col("home_city").isNotNull())
    cities = u.groupBy("home_city").agg(F.countDistinct("user_id").alias("users")).withColumn(
        "city_key", F.lower(F.trim(F.col("home_city"))))
    split = cities.groupBy("city_key").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    return cities.join(split.select("city_key"), "city_key").select("city_key", "home_city", "users")


CITY_NAME_VARIANTS_SQL = """
WITH c AS (
  SELECT home_city, lower(trim(home_city)) AS city_key, count(DISTINCT user_id) AS users
  FROM travel_users WHERE home_city IS NOT NULL GROUP BY home_city
), k AS (SELECT city_key FROM c GROUP BY city_key HAVING count(*) > 1)
SELECT c.city_key, c.home_city, c.users FROM c JOIN k ON k.city_key = c.city_key
"""
