"""Declared schemas of the telemetry tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file written with an extra or re-typed column fails loudly at the scan rather
than silently changing a report. Timestamps carry no zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GAMES = _struct(
    ("application_cd", IntegerType()),
    ("application_family_name", StringType()),
)

RESOURCES = _struct(
    ("application_cd", IntegerType()),
    ("resource_cd", StringType()),
    ("resource_group_type_cd", StringType()),
)

LEVELS = _struct(
    ("application_cd", IntegerType()),
    ("room_name", StringType()),
    ("location_name", StringType()),
    ("order_num", IntegerType()),
)

ROUNDS = _struct(
    ("application_cd", IntegerType()),
    ("application_family_name", StringType()),
    ("market_cd", StringType()),
    ("application_version_val", StringType()),
    ("round_start_dt", DateType()),
    ("round_start_dttm", TimestampNTZType()),
    ("round_end_dttm", TimestampNTZType()),
    ("account_id", LongType()),
    ("payer_ind", IntegerType()),
    ("round_uuid", StringType()),
    ("session_uuid", StringType()),
    ("room_stc", _struct(("location", StringType()), ("name", StringType()), ("order", IntegerType()))),
    ("round_result_cd", StringType()),
    ("attempt_num", IntegerType()),
    ("round_moves_stc", _struct(("remaining", IntegerType()), ("used", IntegerType()))),
    ("round_end_map", MapType(StringType(), StringType(), True)),
    ("round_seconds_qty", LongType()),
    ("received_dttm", TimestampNTZType()),
)

ACTION_LINE = _struct(
    ("resourceId", StringType()),
    ("credits", LongType()),
    ("debits", LongType()),
    ("group", _struct(("usage", StringType()))),
)

RESOURCE_ACTION = _struct(
    ("action", StringType()),
    ("dateTime", TimestampNTZType()),
    ("actions", ArrayType(ACTION_LINE, True)),
)

GAME_ACTIVITY = _struct(
    ("application_cd", IntegerType()),
    ("account_id", LongType()),
    ("activity_dt", DateType()),
    ("session_dt", DateType()),
    ("application_family_name", StringType()),
    ("session_uuid", StringType()),
    ("session_start_dttm", TimestampNTZType()),
    ("session_end_dttm", TimestampNTZType()),
    ("resource_action_lst", ArrayType(RESOURCE_ACTION, True)),
    ("received_dttm", TimestampNTZType()),
)

BALANCE_ENTRY = _struct(
    ("group", _struct(("name", StringType()), ("type", StringType()), ("usage", StringType()))),
    ("balance", LongType()),
    ("dateTime", StringType()),
)

ACCOUNT_ACTIVITY = _struct(
    ("activity_dt", DateType()),
    ("account_id", LongType()),
    ("payer_ind", IntegerType()),
    ("application_family_name", StringType()),
    ("application_version_val", StringType()),
    ("market_cd", StringType()),
    ("country_stc", _struct(("name", StringType()))),
    ("max_level_cd", IntegerType()),
    ("lifetime_gross_revenue", DecimalType(18, 4)),
    ("balance_lst", ArrayType(BALANCE_ENTRY, True)),
)

BLACKLIST = _struct(
    ("account_id", LongType()),
    ("application_family", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "games": GAMES,
    "resources": RESOURCES,
    "levels": LEVELS,
    "rounds": ROUNDS,
    "game_activity": GAME_ACTIVITY,
    "account_activity": ACCOUNT_ACTIVITY,
    "blacklist": BLACKLIST,
}
