"""The filter audit against applying the filters one by one. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from storelens.llm import filter_audit

DOCS = "doc_id long, text string, source string, word long, shared long, maybe string, digest string"
LABELS = "doc_id long, quality int, toxic int, digest string"


def plain_faults(rows):
    out = []
    for doc_id, text, _ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        copy = doc_id is not None and any(i is not None and i < doc_id and (u or "") == t for i, u, _ in rows)
        found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), bool(re.search(r"[#$%&*|]", t)), copy]
        out.append({f for f, bad in zip("ABCDE", found) if bad})
    return out


def plain_audit(rows, labels):
    """One tuple per part, order and step, by filtering the documents step by step."""
    has = lambda i, kind: any(d == i is not None and row[kind] == 1 for d, *row in labels)
    faults, out = plain_faults(rows), {}
    for part in {s or "" for _, _, s in rows}:
        docs = [(f, has(i, 0), has(i, 1)) for (i, _, s), f in zip(rows, faults) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone, kept = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                out[part, order, step] = [
                    len(kept), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                ]
                left = kept
        for name in "ABCDE":
            total = sum(v[1] for (p, order, step), v in out.items() if p == part and order[step - 1] == name)
            for (p, order, step), v in out.items():
                if p == part and order[step - 1] == name:
                    v.append(total)
    return {(*k, *v) for k, v in out.items()}


def documents():
    pick = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    text = lambda: " ".join(pick.choices(words[: pick.choice([3, 50, 400])], k=pick.choice([5, 199, 200, 260]))) + pick.choice(["", "", " #", " ABCDEFGH" * 9])
    texts = [text() for _ in range(40)] + [None, "", " \n", "É" * 5000, "A" * 3 + "b" * 147, "A" * 3 + "b" * 146]
    rows = [(i, pick.choice(texts), pick.choice(["web", "mail", "", None])) for i in range(150)]
    return rows + [(None, texts[0], "web"), (None, texts[0], "web"), (3, rows[3][1], "mail"), (3, texts[1], "web"), (-1, "", "web")]


def test_audit_equals_filtering_step_by_step(spark, monkeypatch):
    rows = documents()
    labels = [(i, i % 2, i % 3 - 1) for i in range(0, 100, 2)] + [(4, 1, None), (4, None, 1), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, 1, 1, "", "") for r in rows], DOCS)
    marks = spark.createDataFrame([(*r, "") for r in labels], LABELS)
    want = plain_audit(rows, labels)
    for most in (1 << 23, 2):  # also with a filter far too small for the texts
        monkeypatch.setattr(filter_audit, "MOST_WORDS", most)
        got = filter_audit.audit(filter_audit.fault_counts(docs, marks)).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    empty = filter_audit.audit(filter_audit.fault_counts(docs.limit(0), marks.limit(0)))
    assert empty.collect() == []


def test_unique_texts_are_cleared(spark):
    texts = spark.createDataFrame([(f"text {i}",) for i in range(2000)] + [("twice",)] * 2, "text string")
    shared = filter_audit.repeated_cells(texts, 500)
    marked = filter_audit._maybe_repeated(texts, shared, 500).where("maybe")
    found = [r.text for r in marked.collect()]
    assert found.count("twice") == 2 and len(found) < 100
