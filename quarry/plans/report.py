"""The combined report: the nineteen standard business answers of the three databases, in one run.

Each answer is written as Parquet to its own folder under ``out`` in the row order its query
defines (a sorted result is written as range-ordered part files). Only those answer folders are
replaced on a rerun; nothing else under ``out`` is touched. The returned DataFrame lists each answer with the number of rows written, counted from
the written files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import shop, social, travel
from quarry.session import input_key, job_folder

ANSWERS = {
    "installer_bonus": shop.installer_bonus,
    "derby_league_table": shop.derby_league_table,
    "derby_personal_best": shop.derby_personal_best,
    "friday_parts_spend": shop.friday_parts_spend,
    "top_order_customers": shop.top_order_customers,
    "self_install_customers": shop.self_install_customers,
    "basket_upsell_targets": shop.basket_upsell_targets,
    "part_rolling_quarter_value": shop.part_rolling_quarter_value,
    "seasonal_abandon_rate": travel.seasonal_abandon_rate,
    "abandon_stddev_bands": travel.abandon_stddev_bands,
    "top_city_daily_book_ratio": travel.top_city_daily_book_ratio,
    "city_ratio_rank_histogram": travel.city_ratio_rank_histogram,
    "prolific_poster_share": social.prolific_poster_share,
    "co_like_post_recommend": social.co_like_post_recommend,
    "user_cumulative_posts": social.user_cumulative_posts,
    "char_limit_post_count": social.char_limit_post_count,
    "poster_gap_days": social.poster_gap_days,
    "follower_reach": social.follower_reach,
    "daily_top_posters": social.daily_top_posters,
}


def challenge_report(spark: SparkSession, root: str, out: str | None = None, parallel: int = 4) -> DataFrame:
    """Compute and write every standard answer; return (query, rows) per written answer.

    The answers are independent, so up to ``parallel`` of them are submitted at once from driver
    threads and share the cluster's executors instead of leaving them idle between small jobs.
    """
    base = out.rstrip("/") if out else job_folder(spark, "reports", "challenge_report", input_key(root))

    def write(name: str) -> tuple[str, int]:
        path = f"{base}/{name}"
        ANSWERS[name](spark, root).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, ANSWERS))
    return spark.createDataFrame(written, "query string, rows bigint")
