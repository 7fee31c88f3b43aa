"""Personal data in texts: exact patterns, and a semi-Markov random field for what they miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. The
random field then looks at the surroundings of digits and @ signs. It scores whole
spans, by features such as their shape and their groups of digits, rather than one
word at a time. Dynamic programming over spans of a bounded length picks the best
division of the text into entities and other tokens, boundaries and types at once.
Its spans are added where no pattern matched.

The model learns from the patterns' own matches in a bounded sample, along with
the same phone numbers as written within their country, which no pattern finds.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<start:int,end:int,kind:string,base:boolean>"

#: Documents with digits or an @ sign whose surroundings the model learns from.
MAX_DOCUMENTS = 1000
#: Distinct surroundings that it learns from, and its passes over them.
#: Longer stretches are never examples; data of one person is shorter.
MAX_EXAMPLE_CHARS = 60
MAX_EXAMPLES = 1500
EPOCHS = 5
#: Least digits of a phone number as written within its country, and of other numbers.
PHONE_DIGITS = 7
NUMBER_DIGITS = 9
#: Dates and amounts have as many digits as short phone numbers. The model learns from these too, for texts that hold few.
NOT_PERSONAL = ("2024-05-16", "16-05-2024", "2024/05/16", "16/05/2024", "16.05.2024", "20240516", "1,250,300", "1,250,300.00", "12500.00")
#: Most tokens in an entity.
MAX_TOKENS = 14
#: What a feature never met in training adds to a span's score.
UNSEEN = -1.0

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the lookbehind states at once.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
_SEED = re.compile(r"[0-9@]\S*")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``local@domain``, leftmost first, in time that follows the length of the text."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at = domain.end() if domain else at + 1
        if domain:
            yield start, free


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all well-formed data, by kind and then by start."""
    out = [(a, b, "email") for a, b in emails(text)] if "@" in text else []
    out += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), m.end(), "card"))
    out += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of the text around digits and @ signs, up to white space. Neighbours with one space between are one."""
    begin = end = -2
    for m in _SEED.finditer(text):
        start = m.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        if start > end + 1:
            if end >= 0:
                yield begin, end
            begin = start
        end = m.end()
    if end >= 0:
        yield begin, end


def _class(c: str) -> str:
    return "9" if c.isdigit() else "a" if c.isalpha() else c


def span_features(tokens: list[str], i: int, j: int) -> list[str]:
    """What the model sees of the span of tokens i to j, as a whole and at its edges."""
    text = "".join(tokens[i:j])
    groups = [len(t) for t in tokens[i:j] if t[0].isdigit()]
    digits = _digits(text)
    shape = "".join("9" if t[0].isdigit() else "a" if t[0].isalpha() else t for t in tokens[i:j])
    marks = "".join(sorted(set(shape) - set("9a")))
    before = _class(tokens[i - 1][-1]) if i else " "
    after = _class(tokens[j][0]) if j < len(tokens) else " "
    valid = ("luhn" if 13 <= len(digits) <= 19 and luhn(digits) else "") + ("@" if text.count("@") == 1 else "")
    return [
        "bias",
        f"shape {shape if '@' not in shape else ''}",
        f"groups {groups[-4:]} {marks}",
        f"digits {len(digits)} {valid}",
        f"marks {marks} {valid}",
        f"edges {before}{_class(text[0])} {_class(text[-1])}{after}",
    ]


class SpanModel:
    """A semi-Markov conditional random field over the tokens of a short stretch of text."""

    def __init__(self):
        self.weights: dict[tuple[str, str], float] = defaultdict(float)
        self.unseen = 0.0

    def _segments(self, tokens: list[str]) -> list[list[tuple[int, str, list[str]]]]:
        """For each end, the spans that may stop there.

        An entity holds nine digits, an @ sign or three dots; a phone number may hold seven digits.
        """
        ends = [[] for _ in range(len(tokens) + 1)]
        for i, first in enumerate(tokens):
            ends[i + 1].append((i, "other", [f"token {_class(first[0])} {min(len(first), 20)}"]))
            if not (first[0].isalnum() or first[0] in "+("):
                continue
            digits = at_signs = dots = 0
            for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1):
                last = tokens[j - 1]
                digits += len(last) if last[0].isdigit() else 0
                at_signs, dots = at_signs + (last == "@"), dots + (last == ".")
                any_kind = digits >= NUMBER_DIGITS or at_signs or digits and dots >= 3
                if (any_kind or digits >= PHONE_DIGITS) and last[0].isalnum():
                    seen = span_features(tokens, i, j)
                    ends[j] += [(i, kind, seen) for kind in (KINDS if any_kind else ("phone",))]
        return ends

    def _score(self, kind: str, seen: list[str]) -> float:
        return sum(self.weights.get((kind, f), self.unseen) for f in seen)

    def learn(self, tokens: list[str], truth: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the likelihood of the true division, whose expected features come from both directions."""
        ends, n = self._segments(tokens), len(tokens)
        scored = [[(i, kind, seen, self._score(kind, seen)) for i, kind, seen in at] for at in ends]
        ahead = [0.0] + [-math.inf] * n
        for j in range(1, n + 1):
            ahead[j] = _log_sum([ahead[i] + s for i, _, _, s in scored[j]])
        after: list[list[float]] = [[] for _ in range(n)] + [[0.0]]
        behind = [-math.inf] * n + [0.0]
        for j in range(n, 0, -1):
            behind[j] = _log_sum(after[j])
            for i, _, _, s in scored[j]:
                after[i].append(behind[j] + s)
        covered = {k for a, b, _ in truth for k in range(a, b)}
        for j in range(1, n + 1):
            for i, kind, seen, s in scored[j]:
                true = i not in covered if kind == "other" else (i, j, kind) in truth
                wrong = true - math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[n]))
                if abs(wrong) > 1e-4:
                    for f in seen:
                        self.weights[kind, f] += rate * wrong

    def spans(self, tokens: list[str]) -> list[tuple[int, int, str]]:
        """The entities of the best division, as ranges of tokens."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "other")]
        for j, at in enumerate(self._segments(tokens)[1:], 1):
            best.append(max((best[i][0] + self._score(kind, seen), i, kind) for i, kind, seen in at))
        out, j = [], len(tokens)
        while j:
            _, i, kind = best[j]
            if kind != "other":
                out.append((i, j, kind))
            j = i
        return out[::-1]

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Entities of a whole text as ranges of characters."""
        for a, b in surroundings(text):
            tokens = _TOKEN.findall(text[a:b])
            places = [a]
            for t in tokens:
                places.append(places[-1] + len(t))
            yield from ((places[i], places[j], kind) for i, j, kind in self.spans(tokens))


def _log_sum(values: list[float]) -> float:
    top = max(values, default=-math.inf)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def fit(stretches: list[str]) -> SpanModel:
    """Train on stretches of text, labelled by the patterns. Without any match the model finds nothing."""
    examples = []
    for text in stretches:
        found = pattern_spans(text)
        examples.append((text, found))
        if len(found) == 1 and found[0][2] == "phone" and " " in text:
            start, end, _ = found[0]
            cut = text.index(" ", start) + 1
            for national in {text[cut:end], text[cut:end].replace("(", "").replace(") ", "-")} if cut < end else ():
                if len(_digits(national)) >= PHONE_DIGITS:
                    examples.append((text[:start] + national + text[end:], [(start, start + len(national), "phone")]))
    examples += [(text, []) for text in NOT_PERSONAL]
    model = SpanModel()
    for epoch in range(EPOCHS if any(found for _, found in examples) else 0):
        for text, found in examples:
            tokens = _TOKEN.findall(text)
            starts, at = {}, 0
            for i, t in enumerate([*tokens, ""]):
                starts[at] = i
                at += len(t)
            model.learn(tokens, {(starts[a], starts[b], kind) for a, b, kind in found}, 0.3 / (1 + epoch))
    model.weights, model.unseen = dict(model.weights), UNSEEN
    return model


def _some_of_each(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Keys of at most so many rows, chosen by a hash: up to half of them with a pattern's match and half without."""
    # Only keys are sorted. They are stored first, so that the patterns run once.
    rows = tables.stored(rows.select(key, "matched"), "sample")
    of = lambda matched: rows.where(F.col("matched") == matched).orderBy(F.xxhash64(key), key).limit(most // 2)
    return of(True).union(of(False)).select(key)


def train(documents: DataFrame) -> SpanModel:
    """Fit the model on a bounded sample of documents, half of them with a pattern's match if there are as many."""

    @F.pandas_udf("boolean")
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(pattern_spans(t)) for t in texts], dtype=bool)

    seeded = documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", matches("text").alias("matched"))
    # The chosen ids are few, so every task can hold them to pick its texts.
    chosen = _some_of_each(seeded.groupBy("doc_id").agg(F.max("matched").alias("matched")), "doc_id", MAX_DOCUMENTS)
    around = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(r"\S*[0-9@]\S*(?: \S*[0-9@]\S*)*"), 0)).alias("part"))
    parts = around.where(F.length("part") <= MAX_EXAMPLE_CHARS).select("part").distinct().withColumn("matched", matches("part"))
    kept = _some_of_each(parts, "part", MAX_EXAMPLES)
    return fit([r.part for r in kept.orderBy(F.xxhash64("part"), "part").collect()])


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind, and whether a pattern found it), by kind and start.

    One row for each input row; places count code points. A null text has none.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def spans(text: str) -> list[tuple[int, int, str, bool]]:
        sure = pattern_spans(text)
        taken = sorted((a, b) for a, b, _ in sure)
        out, k = [(*s, True) for s in sure], 0
        for a, b, kind in sent.value.find(text) if sent.value.weights else ():
            while k < len(taken) and taken[k][1] <= a:
                k += 1
            if k == len(taken) or taken[k][0] >= b:
                out.append((a, b, kind, False))
        return sorted(out, key=lambda s: (KINDS.index(s[2]), s[0]))

    @F.pandas_udf(f"array<{SPAN}>")
    def found(texts: pd.Series) -> pd.Series:
        keys = ("start", "end", "kind", "base")
        return pd.Series([[dict(zip(keys, s)) for s in spans(t)] for t in texts], dtype=object)

    return documents.select("doc_id", found(F.coalesce("text", F.lit(""))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every document: counts of the patterns' matches, a digest of their places, and all places."""
    documents = tables.read(spark, tables_dir, "documents")
    found = find_personal_data(documents, train(documents))
    of_pattern = F.filter("spans", lambda s: s["base"])
    of_kind = lambda kind: F.size(F.filter(of_pattern, lambda s: s["kind"] == kind))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(of_kind(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(of_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
