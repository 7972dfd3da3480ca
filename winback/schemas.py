"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, TS, I, L, DBL, B = StringType(), DateType(), TimestampNTZType(), IntegerType(), LongType(), DoubleType(), BooleanType()
MONEY = DecimalType(18, 2)


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_FEED_COMMON = [
    ("app_short", S),
    ("customer_user_id", S),
    ("attribution_id", S),
    ("event_name", S),
    ("install_time", S),
    ("event_time", S),
    ("country_code", S),
    ("media_source", S),
    ("campaign", S),
    ("month", D),
]

RETURN_LAYOUT = struct(
    ("app_short", S),
    ("user_id", S),
    ("install_date", D),
    ("install_time", TS),
    ("country_code", S),
    ("media_source", S),
    ("last_active", TS),
)

INPUTS: dict[str, StructType] = {
    "paid_reinstalls": struct(*_FEED_COMMON),
    "organic_reinstalls": struct(*_FEED_COMMON),
    "retargeting_conversions": struct(
        ("app_short", S),
        ("customer_user_id", S),
        ("attribution_id", S),
        ("event_name", S),
        ("retargeting_conversion_type", S),
        ("install_time", S),
        ("event_time", S),
        ("country_code", S),
        ("media_source", S),
        ("campaign", S),
        ("month", D),
    ),
    "activity_snapshots": struct(("project_id", I), ("event_user", S), ("last_active", L), ("hour", L)),
    "app_registry": struct(("app_short", S), ("title", S), ("platform", S), ("project_id", I)),
    "users": struct(
        ("app_short", S),
        ("user_id", S),
        ("player_id", S),
        ("install_datetime", TS),
        ("country", S),
        ("partner_id", I),
    ),
    "user_ids": struct(("user_id", S), ("app_short", S), ("player_id", S)),
    "partners": struct(("partner_id", I), ("media_source", S)),
    "purchases": struct(
        ("purchase_id", L),
        ("app_short", S),
        ("player_id", S),
        ("created", TS),
        ("revenue_usd", MONEY),
        ("product_sku", S),
        ("store", S),
        ("received_at", TS),
    ),
    "hidden_returns": RETURN_LAYOUT,
    "reengagements_attributed": RETURN_LAYOUT,
    "reengagements_network": RETURN_LAYOUT,
}

SWITCHED_RETURNS = StructType(RETURN_LAYOUT.fields + [StructField("switch_date", TS, True)])

TIMELINE = StructType(SWITCHED_RETURNS.fields + [StructField("reinstall_type", S, True)])

COHORT_DIMENSIONS = [
    ("app_short", S),
    ("install_month", D),
    ("first_install_month", D),
    ("country_code", S),
    ("media_source", S),
    ("install_type", S),
    ("reinstall_type", S),
]

COHORT_MART = struct(
    *COHORT_DIMENSIONS,
    ("installs", L),
    *[(f"payers_{h}", L) for h in ("7", "30", "90", "180", "365", "all")],
    *[(f"revenue_{h}", DBL) for h in ("7", "30", "90", "180", "365", "all")],
    *[(f"payers_{h}_minus", L) for h in ("90", "180", "365", "all")],
    *[(f"revenue_{h}_after_r_minus", DBL) for h in ("90", "180", "365", "all")],
)

TYPED_FEED = struct(
    ("feed", S),
    ("app_short", S),
    ("customer_user_id", S),
    ("attribution_id", S),
    ("event_name", S),
    ("retargeting_conversion_type", S),
    ("install_time", S),
    ("event_time", S),
    ("install_ts", TS),
    ("event_ts", TS),
    ("country_code", S),
    ("media_source", S),
    ("campaign", S),
    ("month", D),
    ("valid", B),
)

USER_TIMELINE_ITEM = ArrayType(
    struct(("install_date", D), ("install_time", TS), ("reinstall_type", S), ("switch_date", TS))
)
