"""Schema drift detection and arrival delay metrics for the event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.etl.landing import parse_feed, valid_lines
from footfall.functions.envelopes import (
    ENVELOPE_SCHEMA,
    PROPERTIES,
    STRICT_JSON_OPTIONS,
    STRING_PREFIX,
    is_json_object,
    prefix_json_strings,
)
from footfall.functions.moments import hour_start, seconds_between
from footfall.operators.lineage import with_column_once

# The relative rank error of each hourly approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _members(prefixed_json: Column) -> Column:
    return F.from_json(prefixed_json, "map<string, string>", STRICT_JSON_OPTIONS)


def _extract_field_types(members: Column, level: str) -> Column:
    """Return ``(level, field_name, json_type)`` per field of an object with prefixed strings."""

    def describe_field(entry: Column) -> Column:
        first_char = F.left(entry.value, F.lit(1))
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == STRING_PREFIX, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry.key, F.lit(2))
        return F.struct(
            F.lit(level).alias("level"),
            name.alias("field_name"),
            json_type.alias("json_type"),
        )

    return F.coalesce(F.transform(F.map_entries(members), describe_field), F.array())


def detect_schema_drift(feed: DataFrame) -> DataFrame:
    """Profile every key and JSON type at the top level of a payload or in its ``properties``.

    Keys with ``is_declared`` false are dropped on load. Values are parsed as text, so strings are
    prefixed first to distinguish ``"12"`` from ``12``. Spark's variant type would also distinguish
    them, but it rejects payloads with duplicate keys.
    """
    payload = F.col("payload")
    prefixed_json = prefix_json_strings(payload)
    lines = with_column_once(
        feed, "top", F.when(is_json_object(payload), _members(prefixed_json))
    )

    properties_json = F.try_element_at("top", F.lit(f"{STRING_PREFIX}properties"))
    properties = _members(F.when(properties_json.startswith("{"), properties_json))
    fields = F.array_union(
        _extract_field_types(F.col("top"), "top"),
        _extract_field_types(properties, "properties"),
    )

    name = F.col("field_name")
    is_declared = F.when(F.col("level") == "top", name.isin(ENVELOPE_SCHEMA.names))
    return (
        lines.select("received_at", F.inline(fields))
        .groupBy("level", "field_name", "json_type")
        .agg(
            is_declared.otherwise(name.isin(*PROPERTIES)).alias("is_declared"),
            F.count("*").alias("n_lines"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute approximate delay quantiles and the exact maximum, in seconds, per arrival hour."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delay = seconds_between(F.col("time"), F.col("received_at")).cast("double")
    hourly = (
        valid_lines(parse_feed(feed))
        .select(
            hour_start(F.col("received_at")).alias("hour_start"), delay.alias("delay")
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_lines"),
            F.percentile_approx(
                "delay", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
            F.max("delay").alias("max_delay"),
        )
    )
    estimates = (F.col("at")[index].alias(name) for index, name in enumerate(quantiles))
    return hourly.select("hour_start", "n_lines", *estimates, "max_delay")
