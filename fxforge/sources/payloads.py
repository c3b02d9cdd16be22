"""Readers for landed exchange-rate payloads.

A landed row carries the API response body as JSON text. It is parsed once
into Spark's variant type, which keeps every value's JSON type (number, text,
null) so that quoted numbers, nulls and odd shapes are handled per value
instead of nulling a whole payload, as a fixed ``from_json`` map schema would.
All parsing runs inside the JVM; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Schema of a landed payload row, fixed up front (never inferred).
RAW_PAYLOAD_SCHEMA = StructType(
    [
        StructField("raw_id", StringType()),
        StructField("sync_id", LongType()),
        StructField("extracted_at", TimestampNTZType()),
        StructField("meta", StringType()),
        StructField("response", StringType()),
    ]
)

# Source tags and their priority when two feeds quote the same instant:
# latest beats timeseries beats historical.
SOURCE_PRIORITY = {"latest": 3, "timeseries": 2, "historical": 1}

# Timestamp texts accepted for a snapshot's date: 'yyyy-MM-ddTHH:mm:ssZ',
# 'yyyy-MM-dd HH:mm:ss' or a bare 'yyyy-MM-dd' (midnight). ``\\z`` is the very end of the
# text, where ``$`` would also accept a line break before it.
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


# Text that opens a JSON object.
_OBJECT_START = r"^\s*\{"


def parse_response(raw: DataFrame) -> DataFrame:
    """Add ``body``: the response parsed as variant, NULL unless it is a JSON object.

    Text that does not open with '{' is not parsed at all; text that does but
    is not valid JSON parses to NULL. Callers never filter on ``body`` before
    a shuffle: the optimizer would copy the parse into the filter and run it
    twice per row.
    """
    response = F.col("response")
    return raw.withColumn("body", F.when(response.rlike(_OBJECT_START), F.try_parse_json(response)))


def variant_to_double(value: Column) -> Column:
    """JSON number, or numeric text, as double; null, booleans and other text give NULL.

    A JSON boolean converts to exactly 0 or 1, so the value's type is only
    looked up for those two results.
    """
    number = F.try_variant_get(value, "$", "double")
    maybe_boolean = (number == 0) | (number == 1)
    return F.when(maybe_boolean & (F.schema_of_variant(value) == F.lit("BOOLEAN")), F.lit(None)).otherwise(number)


def variant_object_as_doubles(value: Column) -> Column:
    """A JSON object of rates as ``map<string,double>``; NULL when not an object."""
    as_map = F.try_variant_get(value, "$", "map<string,variant>")
    return F.transform_values(as_map, lambda _k, v: variant_to_double(v))


def parse_wall_clock(text: Column) -> Column:
    """Parse a quote time as ``timestamp_ntz`` without consulting any time zone.

    The accepted forms are fixed-width, so after one validating match the
    fields are cut by position; impossible dates (month 13) give NULL.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    has_time = F.length(text) > 10
    stamp = F.try_make_timestamp_ntz(
        part(1, 4),
        part(6, 2),
        part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(18, 2)).otherwise(F.lit(0)),
    )
    return F.when(text.rlike(_TS_PATTERN), stamp)


def parse_day(text: Column) -> Column:
    """A strict, zero-padded 'yyyy-MM-dd' as a date, else NULL."""
    return F.when(text.rlike(_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def snapshot_fields(raw: DataFrame, source_system: str) -> DataFrame:
    """Typed header fields of latest or historical payloads, keeping the parsed body.

    Rows whose response is not a JSON object keep NULL fields and an
    ``_is_object`` flag of false; they yield no rates.
    """
    body = F.col("body")
    return (
        parse_response(raw)
        .select(
            "raw_id",
            "sync_id",
            "extracted_at",
            F.try_variant_get(body, _path("base"), "string").alias("base_currency"),
            parse_wall_clock(F.try_variant_get(body, _path("date"), "string")).alias(
                "rate_timestamp"
            ),
            body,
            F.lit(source_system).alias("source_system"),
            body.isNotNull().alias("_is_object"),
        )
    )


def read_snapshot_rates(raw: DataFrame, source_system: str) -> DataFrame:
    """One typed row per distinct landed snapshot payload, with its full rates map.

    Verbatim copies share a raw_id and are collapsed; re-landed copies with a
    new raw_id stay. The dedup runs after parsing, on typed rows, and rows
    whose response is not a JSON object are set aside after it.
    """
    rates = variant_object_as_doubles(F.try_variant_get(F.col("body"), _path("rates"), "variant"))
    return (
        snapshot_fields(raw, source_system)
        .select(
            "raw_id",
            "sync_id",
            "extracted_at",
            "base_currency",
            "rate_timestamp",
            rates.alias("rates"),
            "source_system",
            "_is_object",
        )
        .dropDuplicates(["raw_id"])
        .where(F.col("_is_object"))
        .drop("_is_object")
    )


def read_timeseries_days(raw: DataFrame) -> DataFrame:
    """One row per distinct time-series payload and top-level day key, with that day's rates."""
    parsed = parse_response(raw)
    days = parsed.select(
        "raw_id",
        "sync_id",
        "extracted_at",
        F.explode(F.try_variant_get(F.col("body"), "$", "map<string,variant>")).alias(
            "day_key", "day_body"
        ),
    )
    return days.select(
        "raw_id",
        "sync_id",
        "extracted_at",
        "day_key",
        parse_day(F.col("day_key")).alias("rate_date"),
        variant_object_as_doubles(F.col("day_body")).alias("rates"),
    ).dropDuplicates(["raw_id", "day_key"])


def allowed_entries(obj: Column, codes: list[str], within: tuple[str, ...] = ()) -> Column:
    """Array of (code, value) for each allowed code present as a key of ``obj``.

    Looks the codes up directly instead of exploding every key, so a payload
    listing 160 currencies costs ten lookups. Keys match exactly as spelled. ``within``
    leads to the object that holds them, if it is an inner one: taken out as a variant of
    its own, it would be copied whole for every code.
    """
    entries = [
        F.struct(
            F.lit(code).alias("target_currency"),
            F.try_variant_get(obj, _path(*within, code), "variant").alias("value"),
        )
        for code in codes
    ]
    return F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
