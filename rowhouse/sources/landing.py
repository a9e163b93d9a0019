"""Landing lines: JSON objects delivered as lines of files in a landing folder.

Each landing row carries (file_name, line_no, arrived_at, payload). ``route`` decides per
line whether it is accepted and, if not, why; ``raw_fields`` maps the feed keys of an
accepted payload to the raw listing columns. Both are column expressions, so they run
the same way in batch jobs and in Structured Streaming.
"""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.text import WS_CLASS, strip_ws
from rowhouse.schema import FEED_KEYS, RAW_FIELDS

CODE_KEY = FEED_KEYS[0]

# All feed keys read as text: a JSON number or boolean keeps its JSON text.
PAYLOAD_SCHEMA = ", ".join(f"`{k}` string" for k in FEED_KEYS)


def run_id_of(file_name: Column) -> Column:
    """The integer after 'run=' in a landing file name, up to the next '/'."""
    return F.regexp_extract(file_name, r"run=([0-9]+)", 1).try_cast("bigint")


def is_json_object(payload: Column) -> Column:
    """True when the payload is exactly one JSON object, with nothing before or after it."""
    single = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    as_value = F.json_object_keys(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull()
    # Spark also reads single quotes as string delimiters; JSON has none outside strings.
    outside = F.regexp_replace(payload, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    no_quotes = ~payload.contains("'") | ~outside.contains("'")
    return F.json_object_keys(payload).isNotNull() & single & as_value & no_quotes


def quoted_numbers(payload: Column) -> Column:
    """The payload with the numbers of feed keys as strings, so that they keep their text."""
    names = "|".join(re.escape(name) for key in FEED_KEYS for name in {key, json.dumps(key)[1:-1]})
    return F.regexp_replace(payload, rf'("(?:{names})"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}}])', '$1"$2"')


def reject_reason(payload: Column) -> Column:
    """'empty', 'not_json_object', 'missing_listing_code' or null (accepted)."""
    code = F.from_json(payload, PAYLOAD_SCHEMA)[CODE_KEY]
    blank = payload.isNull() | payload.rlike("^" + WS_CLASS + "*\\z")
    return (
        F.when(blank, F.lit("empty"))
        .when(~F.coalesce(is_json_object(payload), F.lit(False)), F.lit("not_json_object"))
        .when(code.isNull() | (strip_ws(code) == ""), F.lit("missing_listing_code"))
    )


def route(lines: DataFrame) -> DataFrame:
    """Landing lines with run_id, reason and accepted added."""
    reason = reject_reason(F.col("payload"))
    return lines.withColumn("run_id", run_id_of(F.col("file_name"))).withColumn(
        "reason", reason
    ).withColumn("accepted", F.col("reason").isNull())


def raw_fields(payload: Column) -> list[Column]:
    """The 13 raw listing columns from a payload (missing key or JSON null gives null)."""
    parsed = F.from_json(quoted_numbers(payload), PAYLOAD_SCHEMA)
    return [parsed[k].alias(raw) for k, raw in zip(FEED_KEYS, RAW_FIELDS)]


def with_raw_fields(rows: DataFrame, payload: Column, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` and the 13 raw columns of each payload, which is parsed once for all of them."""
    parsed = rows.select(*keep, F.from_json(quoted_numbers(payload), PAYLOAD_SCHEMA).alias("_parsed"))
    fields = [F.col("_parsed")[k].alias(raw) for k, raw in zip(FEED_KEYS, RAW_FIELDS)]
    return parsed.select(*parsed.columns[:-1], *fields)


def string_code(payload: Column) -> Column:
    """Mã_tin when it is a non-empty JSON string (numbers and other types give null)."""
    value = F.expr(f"try_variant_get(try_parse_json(payload), '$[\"{CODE_KEY}\"]', 'variant')")
    is_string = F.expr(f"schema_of_variant(try_variant_get(try_parse_json(payload), '$[\"{CODE_KEY}\"]', 'variant'))") == "STRING"
    text = F.from_json(payload, PAYLOAD_SCHEMA)[CODE_KEY]
    return F.when(is_string & value.isNotNull() & (text != ""), text)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that are JSON objects, once each, as raw records.

    ``file_name``, ``line_no``, ``run_id`` (null if the name has none), ``first_arrived_at`` and the
    13 raw fields: the same rows as the streaming ingest stores, read in one go.
    """
    objects = lines.where(is_json_object(F.col("payload")))
    once = objects.groupBy("file_name", "line_no").agg(
        F.min_by("payload", F.struct("arrived_at")).alias("payload"), F.min("arrived_at").alias("first_arrived_at")
    )
    run_id = run_id_of(F.col("file_name")).alias("run_id")
    return with_raw_fields(once, F.col("payload"), "file_name", "line_no", run_id, "first_arrived_at")
