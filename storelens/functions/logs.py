"""Column functions for app log bodies.

A body is parsed once with ``from_json`` under a fixed schema. Numbers in
text fields come back as their JSON text, so a uid of 7 and one of "7" are
the same user. Only a JSON string counts as a device id; since a number,
boolean, object or array reads back as text starting with a digit, '-', '{'
or '[' (or as 'true'/'false'), only such texts are parsed again to check the
JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "struct<type:string, mid:string, uid:string, os:string, appid:string, area:string, "
    "ch:string, vs:string, evid:string, pgid:string, npgid:string, itemid:string>"
)


def parse_object(body: Column, schema: str) -> Column:
    """A text that is exactly one JSON object, under a struct or map schema; null for any other text.

    Spark's parser stops at the end of the first value and so overlooks what
    follows it. As the element of an array, a value has to end where the text does,
    unless the text closes the array itself. Texts with a closing bracket are therefore
    also read as the value of an object, where that bracket is an error.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", strict)
    in_object = F.get_json_object(F.concat(F.lit('{"v":'), body, F.lit("}")), "$.v").isNotNull()
    whole = body.rlike(r"\}\s*\z") & F.when(body.contains("]"), in_object).otherwise(True)
    return F.transform(F.array(parsed), lambda a: F.when((F.size(a) == 1) & whole, a[0]))[0]


def parse_body(body: Column) -> Column:
    """Struct of the known keys of a body, null unless the body is one JSON object."""
    return parse_object(body, BODY_SCHEMA)


def device_id(parsed: Column, body: Column) -> Column:
    """``mid`` when it is a non-empty JSON string, kept exactly as sent; else null."""
    text = parsed["mid"]
    ambiguous = text.rlike(r"^[-0-9\[{]") | text.isin("true", "false")
    as_variant = F.from_json(body, "struct<mid:variant>")["mid"]
    is_string = F.when(ambiguous, F.schema_of_variant(as_variant) == F.lit("STRING")).otherwise(F.lit(True))
    return F.when((F.length(text) > 0) & is_string, text)


def whole_int(parsed: Column, key: str, body: Column) -> Column:
    """An int when the key holds an integer or a string of digits only, else null.

    Only a text with a minus sign is parsed again, to tell the number from the string.
    """
    text = parsed[key]
    as_variant = F.from_json(body, f"struct<{key}:variant>")[key]
    is_number = F.when(text.startswith("-"), F.schema_of_variant(as_variant) != F.lit("STRING")).otherwise(True)
    return F.when(text.rlike(r"\A-?[0-9]+\z") & is_number, text.try_cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.date_format(ts, "HH")


def utc_hour_minute(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded down."""
    return F.unix_millis(ts)
