"""Verdicts on web addresses: rules first, then gradient-boosted trees on the address alone.

A rule such as ``example.org/es/`` allows or blocks a host, its subdomains and all paths
that start like the rule's. For addresses without a rule, a model decides that was trained
on labelled addresses. Its features are lengths, depth, share of digits, entropy, number of
parameters, and how often labelled addresses with the same host ending, top folder or file
ending were blocked. Everything runs inside Spark, without Python workers.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.words import bind

ALLOW, BLOCK = "allow", "block"

#: About so many labelled addresses are used at most, chosen by a hash of the address.
MOST_LABELLED = 20_000
#: A known ending counts as if it had been seen so many more times, with the usual share of blocks.
PRIOR_WEIGHT = 10
TREES, DEPTH = 20, 4

#: The rules of the pages table, longest rule first where several fit.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


class Model(NamedTuple):
    """Trees, and the block rates of address endings they were trained with.

    Without labelled addresses of both verdicts there are no trees, and ``usual`` is the answer.
    """

    trees: GBTClassificationModel | None
    rates: DataFrame | None
    usual: float


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, null if none does.

    Rules are a list kept by people: each one costs a comparison per address. Of two equally
    long rules, the one with the longer host wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        its_host, slash, its_path = rule.partition("/")
        fits = ((host == its_host) | host.endswith("." + its_host)) & path.startswith(slash + its_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character; characters beyond ASCII count as one, so that long texts stay cheap."""
    plain = F.regexp_replace(text, r"[^\x00-\x7F]", "\x7f")

    def bits(t: Column) -> Column:
        share = lambda c: (F.length(t) - F.length(F.replace(t, c, F.lit("")))) / F.length(t)
        parts = F.transform(F.array_distinct(F.split(t, "")), lambda c: bind(share(c), lambda p: F.when(p > 0, -p * F.log2(p)).otherwise(0.0)))
        return F.when(t == "", 0.0).otherwise(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))

    return bind(plain, bits)


def _numbers(url: Column, host: Column, path: Column) -> list[Column]:
    """The features that need no labelled addresses."""
    n = F.length(url)
    digits = n - F.length(F.translate(url, "0123456789", ""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    parameters = F.size(F.array_remove(F.split(query, "&"), ""))
    depth = F.size(F.array_remove(F.split(path, "/"), ""))
    dots = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit("")))
    dashes = F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit("")))
    return [n, F.length(host), F.length(path), depth, F.coalesce(F.try_divide(digits, n), F.lit(0.0)), _entropy(url), _entropy(host), parameters, dots, dashes]


def _endings(host: Column, path: Column) -> list[Column]:
    """What block rates are kept for: the last two names of the host, the top folder, the file ending."""
    return [
        F.concat(F.lit("host "), F.substring_index(host, ".", -2)),
        F.concat(F.lit("folder "), F.get(F.split(path, "/", 3), F.lit(1))),
        F.concat(F.lit("file "), F.regexp_extract(path, r"\.([^./]*)\z", 1)),
    ]


def _with_features(urls: DataFrame, rates: DataFrame, usual: float) -> DataFrame:
    """Adds ``features``. ``rates`` has at most three rows for each labelled address of the sample."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    out = urls.withColumn("features", F.array(*[c.cast("double") for c in _numbers(url, host, path)]))
    for i, ending in enumerate(_endings(host, path)):
        known = F.broadcast(rates.select(F.col("ending").alias(f"ending_{i}"), F.col("rate").alias(f"rate_{i}")))
        out = out.join(known, ending == F.col(f"ending_{i}"), "left")
    known_rates = F.array(*[F.coalesce(f"rate_{i}", F.lit(usual)) for i in range(3)])
    return out.select(*urls.columns, array_to_vector(F.concat("features", known_rates)).alias("features"))


def train(labelled: DataFrame) -> Model:
    """Fits trees to addresses (``url``) and whether each is ``blocked`` (boolean).

    Half of the sample gives the block rates of endings, the other half the trees, so that
    no address is described by its own label. Null labels are ignored.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("label")).distinct()
    total = known.count()
    place = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
    sample = known.where(place < math.ceil(1_000_000 * min(1.0, MOST_LABELLED / max(total, 1))))
    sample = tables.stored(sample.select("url", "label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), "labelled-urls")
    first_half = F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2)) == 0
    usual, kinds = sample.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2 or sample.where(~first_half).agg(F.count_distinct("label")).first()[0] < 2:
        return Model(None, None, usual or 0.0)
    endings = sample.where(first_half).select("label", F.explode(F.array(*_endings(F.col("host"), F.col("path")))).alias("ending"))
    rate = (F.sum("label") + PRIOR_WEIGHT * usual) / (F.count("label") + PRIOR_WEIGHT)
    rates = tables.stored(endings.where("ending IS NOT NULL").groupBy("ending").agg(rate.alias("rate")), "url-endings")
    rows = _with_features(sample.where(~first_half), rates, usual).select("features", "label")
    return Model(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(tables.stored(rows, "url-features")), rates, usual)


def judge(pages: DataFrame, rules: dict[str, str], model: Model) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every row of ``pages``.

    ``score`` is the model's probability of a block, which decides from 0.5 on where no rule
    fits. Null and broken addresses have an empty host and path and are left to the model.
    Other columns of ``pages`` are ignored, and repeated rows are judged alike.
    """
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if model.trees is None:
        scored = urls.withColumn("score", F.lit(model.usual))
    else:
        scored = model.trees.transform(_with_features(urls, model.rates, model.usual)).withColumn("score", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    for text, its_verdict in rules.items():
        verdict = F.when(F.col("rule") == text, its_verdict).otherwise(verdict)
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked; the model learns from the pages that the rules decide."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    rule = matching_rule(host_of(F.col("url")), path_of(F.col("url")), RULES)
    blocked = rule.isin([r for r, verdict in RULES.items() if verdict == BLOCK])
    return judge(pages, RULES, train(pages.select("url", blocked.alias("blocked"))))
