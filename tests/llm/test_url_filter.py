"""Address verdicts against a plain version, and the model on labelled addresses it has not seen.

All addresses are made up for the tests.
"""

import random
import re

from storelens.llm import url_filter

SCHEMA = "page_id long, url string, host string, rule string, features string, label string"
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "", "", "", "") for i, u in enumerate(urls)], SCHEMA)


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def plain_rule(host, path):
    fits = lambda r: ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])
    return max(filter(fits, RULES), key=len, default=None)


def test_rules_and_parts_equal_a_plain_version(spark):
    pick = random.Random(1)
    urls = [None, "", "no address", "://", "http://", "http://ORG/", "http://Éa.Example.org/en/12?x=1", "a://b.org?q=/es/", "x\ny://a.org/\n/z", "http://example.orgs/en/1"]
    parts = ["http", "://", "example", ".", "org", "com", "/", "en", "de", "es", "fr", "1", "?", "#", "a.", "/en/1", "example.org", "/es/"]
    urls += ["http://" * pick.randint(0, 1) + "".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(800)] + ["http://a.org/" + "x1" * 50_000]
    got = {r.page_id: r for r in url_filter.judge(pages(spark, urls), RULES, url_filter.Model(None, None, 0.0)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        assert tuple(got[i])[:5] == (i, host, path, rule, RULES.get(rule, "allow")), url


def labelled(seed, n):
    pick = random.Random(seed)
    name = lambda k: "".join(pick.choices("abcdefghijklmnoprstuvw", k=k))
    out = []
    for _ in range(n):
        if pick.random() < 0.4:
            host = f"{name(4)}-{name(5)}{pick.randint(10, 999)}.{pick.choice(['shop', 'example'])}.{pick.choice(['biz', 'net'])}"
            out.append((f"http://{host}/{pick.randint(1, 10**9)}/?" + "&".join(f"{name(2)}={pick.randint(1, 999)}" for _ in range(4)), True))
        else:
            out.append((f"https://{name(7)}.{pick.choice(['example', 'news'])}.{pick.choice(['org', 'net'])}/{name(5)}/{name(9)}.html", False))
    return out


def test_model_tells_unseen_addresses_apart(spark):
    model = url_filter.train(spark.createDataFrame([*labelled(1, 1500), (None, True), ("http://a.org", None)], "url string, blocked boolean"))
    unseen = labelled(2, 400)
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages(spark, [u for u, _ in unseen]), {}, model).collect()}
    right = sum((verdicts[i] == "block") == blocked for i, (_, blocked) in enumerate(unseen))
    assert right >= 0.95 * len(unseen)
    odd = url_filter.judge(pages(spark, [None, "", "é" * 20_000]), {}, model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_few_or_no_labels(spark):
    for rows, verdict in (([], "allow"), ([("http://a.org/", True)], "block")):
        model = url_filter.train(spark.createDataFrame(rows, "url string, blocked boolean"))
        assert [r.verdict for r in url_filter.judge(pages(spark, ["http://b.org/"]), {}, model).collect()] == [verdict]
    assert url_filter.judge(pages(spark, []), RULES, model).collect() == []
