"""Tokenizer that keeps analyzer dictionary words whole.

The dictionary's words are lower-cased, escaped and joined longest first into
one alternation placed ahead of the plain token pattern, so at every token
start the longest dictionary word wins, then a Han character, then a run of
other letters and digits. The pattern is built by Spark as a one-row
aggregate and used as a scalar subquery, so the word list never passes
through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import TOKEN_PATTERN

_REGEX_META = r"([\\\^\$\.\|\?\*\+\(\)\[\]\{\}])"


def dictionary_pattern(words: DataFrame, word_col: str = "word") -> DataFrame:
    """One row, one column ``pattern``: escaped words longest first, then the plain pattern."""
    escaped = F.regexp_replace(F.lower(F.col(word_col)), _REGEX_META, r"\\$1")
    ranked = words.where(F.length(word_col) > 0).select(
        F.struct((-F.length(escaped)).alias("k"), escaped.alias("w")).alias("e")
    )
    joined = F.concat_ws("|", F.transform(F.sort_array(F.collect_set("e")), lambda e: e["w"]))
    return ranked.agg(
        F.when(F.length(joined) > 0, F.concat(joined, F.lit("|" + TOKEN_PATTERN)))
        .otherwise(F.lit(TOKEN_PATTERN))
        .alias("pattern")
    )


def tokenize_with(text: Column, pattern: Column) -> Column:
    """Lower-cased tokens of a text under a pattern; an empty list for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), pattern, 0), F.array().cast("array<string>")
    )
