"""Building blocks shared by the named queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import line_value
from quarry.session import input_key, job_folder
from quarry.sources.tables import Tables


def installed_lines(t: Tables, installed: Column | None = None) -> DataFrame:
    """Install rows joined to their order rows and parts (inner), with the line ``value``.

    Repeated rows on either side count each time they match. Copies are collapsed before the join
    instead of being multiplied by it: order rows sharing an ``order_id`` are copies of one order,
    so orders are reduced to one row per id with its number of copies, and equal install rows to
    one row with theirs (both counted map-side, before any shuffle). Each output row stands for
    ``copies`` matched pairs and its ``value`` is the line value times ``copies``, so sums over
    ``value`` equal sums over the pairs. Orders meet the part catalogue first, a join Spark turns
    into a broadcast once it has measured the catalogue. With a condition ``installed`` on the
    install rows, only the orders of those installs are grouped.
    Columns: ``order_id``, ``installer_id``, ``install_date``, ``part_id``, ``copies``, ``value``.
    """
    installs, orders = t.shop_installs, t.shop_orders
    if installed is not None:
        installs = installs.where(installed)
        orders = orders.join(installs.select("order_id"), "order_id", "left_semi")
    orders = orders.groupBy("order_id").agg(
        F.first("part_id").alias("part_id"), F.first("quantity").alias("quantity"), F.count(F.lit(1)).alias("_no"))
    lines = orders.join(t.shop_parts.select("part_id", "price"), "part_id")
    installs = installs.groupBy("order_id", "installer_id", "install_date").agg(F.count(F.lit(1)).alias("_ni"))
    copies = F.col("_no") * F.col("_ni")
    return installs.join(lines, "order_id").select(
        "order_id", "installer_id", "install_date", "part_id", copies.alias("copies"),
        (line_value() * copies).alias("value"),
    )


def order_lines(t: Tables) -> DataFrame:
    """Order rows joined to the catalogue (inner), with the line ``value``."""
    return t.shop_orders.join(t.shop_parts.select("part_id", F.col("name").alias("part_name"), "price"), "part_id").select(
        "order_id", "customer_id", "part_id", "part_name", "quantity", line_value().alias("value")
    )


def table_folder(spark: SparkSession, root: str, name: str, out: str | None) -> str:
    """Where a job keeps the table ``name``: ``out``, or a folder of its own per input folder."""
    return out.rstrip("/") if out else job_folder(spark, "tables", name, input_key(root))
