"""Declared schemas of the three product databases.

Tables are read with these schemas instead of inferring them, so a file with a drifted column type
fails at read time instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # car-part shop
    "shop_customers": _schema(("customer_id", _L), ("preferred_name", _S), ("email", _S), ("signup_date", _D)),
    "shop_installers": _schema(("installer_id", _L), ("name", _S)),
    "shop_parts": _schema(("part_id", _L), ("name", _S), ("brand", _S), ("price", _MONEY)),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("part_id", _L), ("quantity", _I), ("ordered_at", _TS)
    ),
    "shop_installs": _schema(("order_id", _L), ("installer_id", _L), ("install_date", _D)),
    "shop_derby": _schema(
        ("derby_id", _L),
        ("installer_one_id", _L),
        ("installer_two_id", _L),
        ("installer_one_time", _I),
        ("installer_two_time", _I),
    ),
    # travel booking site
    "travel_users": _schema(
        ("user_id", _L), ("home_city", _S), ("home_country", _S), ("birthdate", _D), ("sign_up_date", _D)
    ),
    "travel_sessions": _schema(
        ("session_id", _S),
        ("user_id", _L),
        ("session_start", _TS),
        ("session_end", _TS),
        ("page_clicks", _I),
        ("flight_booked", _B),
        ("hotel_booked", _B),
        ("cancellation", _B),
    ),
    # short-post social feed
    "social_users": _schema(("user_id", _L), ("user_name", _S), ("joined_date", _D)),
    "social_posts": _schema(("post_id", _L), ("user_id", _L), ("post_date", _D), ("content", _S)),
    "social_likes": _schema(("user_id", _L), ("post_id", _L), ("liked_at", _TS)),
    "social_follows": _schema(("follower_id", _L), ("followee_id", _L), ("followed_at", _TS)),
    "social_update_failure": _schema(("task_id", _L), ("fail_date", _D)),
    "social_update_success": _schema(("task_id", _L), ("success_date", _D)),
}

TABLE_NAMES = tuple(SCHEMAS)
