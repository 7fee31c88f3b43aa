"""From raw app log messages to launches, events, routed topics and rejects.

A redelivered batch repeats whole rows under the same ``log_id``. Jobs whose
answer is a distinct count or an earliest row are unaffected by such copies
and skip a separate dedupe shuffle; jobs that count rows count distinct
``log_id`` inside their own aggregation instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import logs as L

STARTUP = "startup"
EVENT = "event"


def parsed_logs(app_logs: DataFrame) -> DataFrame:
    """log_id, received_at, body and the parsed struct ``j``, parsed once per row.

    The struct is produced by a generator (one-element explode) rather than a
    projection: the optimizer moves filters below projections by inlining
    their expressions, which would repeat the JSON parse in every predicate,
    but it does not inline through a generator.
    """
    return app_logs.select(
        "log_id", "received_at", "body", F.explode(F.array(L.parse_body(F.col("body")))).alias("j")
    )


def _time_parts(ts: Column) -> list[Column]:
    return [
        ts.alias("event_time"),
        F.to_date(ts).alias("log_date"),
        L.utc_hour(ts).alias("log_hour"),
    ]


def may_have_type(body: Column, type_name: str) -> Column:
    """Cheap exact pre-filter before JSON parsing.

    A body whose decoded ``type`` is ``type_name`` holds that word literally,
    unless a letter of it is written as a \\uXXXX escape (the only JSON escape
    that yields a letter). Bodies with neither are skipped without parsing.
    """
    return body.contains(type_name) | body.contains("\\u")


def launches(app_logs: DataFrame) -> DataFrame:
    """Startup logs with a device: one row per received copy.

    A launch is a JSON object with ``type`` exactly 'startup' and ``mid`` a
    non-empty string. ``uid`` is its JSON text, so 7 and "7" are one user.
    """
    p = parsed_logs(app_logs.where(may_have_type(F.col("body"), STARTUP)))
    j = F.col("j")
    mid = L.device_id(j, F.col("body"))
    return p.where((j["type"] == STARTUP) & mid.isNotNull()).select(
        "log_id",
        *_time_parts(F.col("received_at")),
        L.utc_hour_minute(F.col("received_at")).alias("log_hour_minute"),
        mid.alias("mid"),
        j["uid"].alias("uid"),
        j["os"].alias("os"),
        j["area"].alias("area"),
        j["ch"].alias("ch"),
        j["vs"].alias("vs"),
        j["appid"].alias("appid"),
    )


def events(app_logs: DataFrame) -> DataFrame:
    """In-app event logs with a device: one row per received copy.

    Page and item ids are ints when the JSON holds an integer or a string of
    digits, else null.
    """
    p = parsed_logs(app_logs.where(may_have_type(F.col("body"), EVENT)))
    j = F.col("j")
    mid = L.device_id(j, F.col("body"))
    return p.where((j["type"] == EVENT) & mid.isNotNull()).select(
        "log_id",
        *_time_parts(F.col("received_at")),
        mid.alias("mid"),
        j["uid"].alias("uid"),
        j["os"].alias("os"),
        j["area"].alias("area"),
        j["evid"].alias("evid"),
        L.whole_int(j, "pgid", F.col("body")).alias("pgid"),
        L.whole_int(j, "npgid", F.col("body")).alias("npgid"),
        L.whole_int(j, "itemid", F.col("body")).alias("itemid"),
    )


def event_table(app_logs: DataFrame) -> DataFrame:
    """Typed event table: one row per event ``log_id``."""
    return events(app_logs).dropDuplicates(["log_id"]).select(
        "log_id", "event_time", "log_date", "log_hour", "mid", "uid", "os", "area",
        "evid", "pgid", "npgid", "itemid",
    )


def stamp_and_route(app_logs: DataFrame) -> DataFrame:
    """Stamp each JSON-object log with its receipt time and pick its topic.

    ``value`` is the object with ``ts`` set to ``received_at`` in epoch
    milliseconds; every other key keeps its JSON value and type, and an
    earlier ``ts`` is replaced. The topic is 'startup' for ``type`` exactly
    'startup', else 'event'. One row per received copy. The body is parsed
    once, into an open map of variants, which is null unless the body is one
    JSON object.
    """
    p = app_logs.select(
        "log_id", "received_at",
        F.explode(F.array(L.parse_object(F.col("body"), "map<string,variant>"))).alias("m"),
    )
    kind = F.try_variant_get(F.col("m")["type"], "$", "string")
    is_startup = (F.schema_of_variant(F.col("m")["type"]) == F.lit("STRING")) & (kind == STARTUP)
    kept = F.map_filter("m", lambda k, v: k != F.lit("ts"))
    ts = F.create_map(F.lit("ts"), L.epoch_millis(F.col("received_at")).cast("variant"))
    return p.where(F.col("m").isNotNull()).select(
        "log_id",
        F.to_date("received_at").alias("log_date"),
        F.when(F.coalesce(is_startup, F.lit(False)), F.lit(STARTUP)).otherwise(F.lit(EVENT)).alias("topic"),
        F.to_json(F.map_concat(kept, ts)).alias("value"),
    )


def reject_rows(app_logs: DataFrame) -> DataFrame:
    """Rows that cannot be routed or parsed, with the reason and the raw body.

    'not_json': the body is null, empty or not one JSON object.
    'missing_mid': a startup or event object without a non-empty string mid.
    """
    p = parsed_logs(app_logs)
    j = F.col("j")
    reason = F.when(j.isNull(), F.lit("not_json")).when(
        j["type"].isin(STARTUP, EVENT) & L.device_id(j, F.col("body")).isNull(), F.lit("missing_mid")
    )
    return p.select("log_id", "received_at", reason.alias("reason"), F.col("body").alias("raw")).where(
        F.col("reason").isNotNull()
    )


def rejects(app_logs: DataFrame) -> DataFrame:
    """One reject row per failing ``log_id``."""
    return reject_rows(app_logs).dropDuplicates(["log_id"])


def received_between(app_logs: DataFrame, start_utc: Column, end_utc: Column) -> DataFrame:
    """Rows received in [start, end); pushed down to the Parquet scan."""
    return app_logs.where((F.col("received_at") >= start_utc) & (F.col("received_at") < end_utc))
