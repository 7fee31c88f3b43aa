"""String, number and date helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: one Han character, or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A phone keeps its first four characters, then always exactly seven asterisks.
PHONE_KEEP = 4
PHONE_MASK = "*" * 7


def tokenize(text: Column) -> Column:
    """Lower-cased search tokens of a text; an empty list for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def matches_all(tokens: Column, query_tokens: Column) -> Column:
    """Every query token occurs among ``tokens``; a query without tokens matches nothing."""
    return (F.size(query_tokens) > 0) & F.forall(
        query_tokens, lambda t: F.array_contains(tokens, t)
    )


def mask_phone(phone: Column) -> Column:
    """First four characters plus seven asterisks; null stays null."""
    return F.concat(F.substring(phone, 1, PHONE_KEEP), F.lit(PHONE_MASK))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def whole_number(text: Column, type_name: str = "int") -> Column:
    """Whole number from text after removing surrounding white space, else null."""
    s = strip(text)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(type_name))


def percent(n: Column, total: Column) -> Column:
    """Percentage of ``n`` in ``total`` to one decimal, halves rounded up; 0.0 when total is 0."""
    return F.coalesce(
        F.floor(F.try_divide(n.cast("double") * 1000.0, total) + 0.5) / 10.0,
        F.lit(0.0),
    ).cast("double")


def age_band(age: Column) -> Column:
    """'under_20', '20_to_30' (both ends inclusive) or 'over_30'; null stays null."""
    return (
        F.when(age < 20, "under_20")
        .when(age <= 30, "20_to_30")
        .when(age > 30, "over_30")
    )


AGE_BANDS = ["under_20", "20_to_30", "over_30"]


def whole_years(born: Column, on: Column) -> Column:
    """Completed years between two dates (a birthday not yet reached this year does not count)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def label(code: Column, labels: dict[str, str]) -> Column:
    """Display label of a code (for example a gender or an age band); null when unknown."""
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def today(tz: str = "UTC") -> Column:
    """The current date in a time zone, for use as a default query day."""
    return F.to_date(F.from_utc_timestamp(F.current_timestamp(), tz))


def camel_name(name: Column) -> Column:
    """A column name in lower case without underscores, the letter after each in upper case (``create_time`` -> ``createTime``)."""
    parts = F.split(F.lower(name), "_")
    upper_first = F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substr(p, F.lit(2)))))
    return F.array_join(upper_first, "")


def camel_keys(m: Column) -> Column:
    """Rename map keys from snake_case to lowerCamel; of keys that become equal, the last one stays."""
    return F.transform_keys(m, lambda k, v: camel_name(k))
