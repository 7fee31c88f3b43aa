"""Secrets in texts, found through a trigram index and confirmed by regular expressions.

A regular expression is slow on a large corpus, but most rules cannot match
without some fixed text. From each rule a Boolean query over trigrams is derived:
``token=`` needs ``tok`` and ``oke`` and ``ken``. The index lists the documents of
every trigram in these queries. Combining the lists gives each rule's candidates,
and only these are searched. A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.words import bind


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The basic kinds. Letters in ``assign`` names match in either case.
BASE_RULES = [
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Shorter runs than 24 never count, so they are not even collected.
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Published formats of keys that carry their own mark.
MARKED_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]

#: Fixed strings that an expression may branch into before they are cut.
_MOST_STRINGS = 64

#: A trigram, or ("all" or "any", parts); None asks for nothing.
Query = str | tuple[str, tuple] | None


def _both(how: str, parts: list[Query]) -> Query:
    if how == "any" and None in parts:
        return None
    kept = tuple(dict.fromkeys(p for p in parts if p is not None))
    return kept[0] if len(kept) == 1 else (how, kept) if kept else None


def _holds(text: str) -> Query:
    text = text.lower()
    return _both("all", [text[i : i + 3] for i in range(len(text) - 2)])


def _strings(node) -> set[str] | None:
    """All strings that a parsed expression matches, or None if they are too many."""
    out = {""}
    for op, arg in node:
        name = str(op)
        if name == "LITERAL":
            next_ = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            next_ = {chr(a) for _, a in arg}
        elif name == "SUBPATTERN":
            next_ = _strings(arg[3])
        elif name == "BRANCH":
            each = [_strings(b) for b in arg[1]]
            next_ = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            inner = _strings(arg[2])
            next_ = inner and inner | ({""} if arg[0] == 0 else set())
        else:
            next_ = None
        if not next_ or len(out) * len(next_) > _MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, next_)}
    return out


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must hold to match; None if it needs none."""

    def needs(node) -> Query:
        parts, fixed = [], {""}
        for item in node:
            more = _strings([item])
            if more and len(fixed) * len(more) <= _MOST_STRINGS:
                fixed = {a + b for a, b in product(fixed, more)}
                continue
            parts.append(_both("any", [_holds(s) for s in sorted(fixed)]))
            fixed = more or {""}
            if more is None:
                op, arg = str(item[0]), item[1]
                if op == "SUBPATTERN":
                    parts.append(needs(arg[3]))
                elif op == "BRANCH":
                    parts.append(_both("any", [needs(b) for b in arg[1]]))
                elif op == "MAX_REPEAT" and arg[0] > 0:
                    parts.append(needs(arg[2]))
        return _both("all", [*parts, _both("any", [_holds(s) for s in sorted(fixed)])])

    return needs(re._parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def build_index(documents: DataFrame, trigrams: set[str]) -> DataFrame:
    """The inverted index: one row for each of the trigrams and each document that holds it in any case."""
    wanted = F.array(*map(F.lit, sorted(trigrams)))
    held = bind(F.lower("text"), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return documents.select("doc_id", F.explode(held).alias("trigram"))


def find_candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per document (``candidate_id``), the rules whose queries its trigrams meet."""

    def met(query: Query) -> Column:
        if isinstance(query, str):
            return F.array_contains("held", query)
        how, parts = query
        return reduce(lambda a, b: a & b if how == "all" else a | b, map(met, parts))

    kinds = F.array_compact(F.array(*(F.when(met(q), kind) for kind, q in queries.items())))
    return (
        index.groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("held"))
        .select(F.col("doc_id").alias("candidate_id"), kinds.alias("candidate_for"))
        .where(F.size("candidate_for") > 0)
    )


def find_matches(text: Column, rule: Rule, number: int) -> Column:
    """All matches of a rule in order, as ``array<struct<start,number,end,kind>>`` in code points.

    What stands between the matches, and their own lengths, add up to their places. They
    are added up in blocks, since a growing list is copied for each match: a text with
    very many matches has as many blocks as matches in a block.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda s: F.length(s)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), lambda s: F.length(s)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), lambda s: F.length(s)).alias("group_size"),
    )
    span = "struct<start:int,number:int,end:int,kind:string,group_size:int>"
    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["size"]
        new = F.struct(start, F.lit(number), end, F.lit(rule.kind), x["group_size"]).cast(span)
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(new)).alias("found"))

    def in_blocks(matches: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(matches))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(matches), size), lambda first: F.slice(matches, first, size))

    def begins(blocks: Column) -> Column:
        length = lambda block: F.aggregate(block, F.lit(0), lambda sum_, x: sum_ + x["gap"] + x["size"])
        add = lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + length(block)))
        return F.aggregate(blocks, F.array(F.lit(0)), add)

    def place(blocks: Column, starts: Column) -> Column:
        begin = lambda i: F.struct(F.get(starts, i).alias("at"), F.array().cast(f"array<{span}>").alias("found"))
        return F.flatten(F.transform(blocks, lambda block, i: F.aggregate(block, begin(i), step, lambda done: done["found"])))

    # Behind the last match there is a gap without a match.
    matches = F.filter(lengths, lambda x: x["size"].isNotNull())
    placed = bind(
        matches,
        lambda all_: F.when(
            F.size(all_) > 0, bind(in_blocks(all_), lambda blocks: bind(begins(blocks), lambda starts: place(blocks, starts)))
        ).otherwise(F.array().cast(f"array<{span}>")),
    )
    return F.transform(
        F.filter(placed, lambda s: s["group_size"] >= rule.least),
        lambda s: F.struct(*(s[c].alias(c) for c in ("start", "number", "end", "kind"))),
    )


def scan(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``spans``, the secrets in each text by start, then in the order of the rules.

    One row for each input row. A null text has no secrets.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q is not None}
    index = build_index(documents, set().union(*map(_trigrams, indexed.values())))
    candidates = tables.stored(find_candidates(index, indexed), "secret-candidates")
    joined = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        tables.growing(candidates), F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left"
    )
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    found = []
    for number, rule in enumerate(rules):
        search = F.array_contains("candidate_for", rule.kind) if rule.kind in indexed else F.lit(True)
        # Most searched texts hold no match either, which is quickest to see on its own.
        search &= F.col("text").rlike(rule.pattern)
        found.append(F.when(search, find_matches(F.col("text"), rule, number)).otherwise(none))
    return joined.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document: counts of the basic kinds, a digest of their places, and all places."""
    found = scan(tables.read(spark, tables_dir, "documents"), BASE_RULES + MARKED_RULES)
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(_listed(F.filter("spans", lambda s: s["number"] < len(BASE_RULES))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
