"""Conversation repair against trying every short list of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from storelens.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, seq string, letter string, audit string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.strip("\t\n\x0b\x0c\r ")
        out.append("b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "k")
        seen.add((role, text))
    return "".join(out)


def every_repair(rows):
    """(cost, letters, repaired rows) of every repair with at most three made-up turns."""
    marks = faults(rows)
    for places in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(rows) + 1), k) for k in range(4)):
        steps = []
        for i in range(len(rows) + 1):
            steps += [[("I", 3, (r, "")) for r in ("user", "assistant")]] * places.count(i)
            if i < len(rows):
                options = [("D", 4, None)]
                if marks[i] in "kt":
                    extra = 3 * (marks[i] == "t")
                    options += [("K", extra, rows[i])] + [("R", 3 + extra, (r, rows[i][1])) for r in ("user", "assistant")]
                steps.append(options)
        for choice in itertools.product(*steps):
            left = [row for _, _, row in choice if row]
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in left)):
                yield sum(c for _, c, _ in choice), "".join(e for e, _, _ in choice), left


def expected(rows):
    marks = faults(rows)
    cost, audit, left = min(every_repair(rows))
    text = "\n".join(f"{role}:{text}" for role, text in left)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return marks.count("b"), marks.count("d"), marks.count("t"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_the_least_of_all_repairs(spark, monkeypatch):
    monkeypatch.setattr(cr, "PART", 3)
    pick = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No", " \n", "Why? ", "Ünd 好", "Go!"]
    conversations = {None: [("user", "Hi.")], 1: [], 2: [("user", ""), ("user", "a.")], 3: [("system", "Be kind.")]}
    for i in range(4, 60):
        conversations[i] = [(pick.choices(roles, [5, 5, 2, 1, 1])[0], pick.choice(texts) + pick.choice(["", str(j) + "."])) for j in range(pick.randint(1, 4))]
    rows = [(c, t, *row, "x", "y", "z") for c, said in conversations.items() for t, row in enumerate(said)]
    pick.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    report = cr.repair_report(spark.createDataFrame(rows, SCHEMA), every).collect()
    assert {tuple(r) for r in report} == {(c, 0, *expected(said)) for c, said in conversations.items()}


def test_long_conversations_equal_a_plain_shortest_path():
    """A search over all states, row by row, for conversations of many blocks."""
    pick = random.Random(5)
    letters = sorted(cr._MEANING)
    move = {("", "u"): "u", ("", "s"): "s", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    for _ in range(200):
        text = "".join(pick.choices(letters, [4, 1, 0.3, 0.3] * 4, k=pick.randint(5, 40)))
        best = {"": (0, "")}

        def with_made_up(best):
            for _ in range(3):
                for (state, role), then in move.items():
                    if role != "s" and state in best:
                        cost, audit = best[state]
                        best[then] = min(best.get(then, (10**9, "")), (cost + 3, audit + "I"))
            return best

        for letter in text:
            role, fault = cr._MEANING[letter]
            now = {}
            for state, (cost, audit) in with_made_up(best).items():
                options = [(state, cost + 4, "D")]
                if fault in "kt":
                    extra = 3 * (fault == "t")
                    options += [(then, cost + extra + 3, "R") for (s, r), then in move.items() if s == state and r != "s"]
                    options += [(move[state, role], cost + extra, "K")] if (state, role) in move else []
                for then, c, edit in options:
                    now[then] = min(now.get(then, (10**9, "")), (c, audit + edit))
            best = now
        want = min(v for s, v in with_made_up(best).items() if s in ("", "a"))
        got = cr.repair(text)
        assert (got.cost, got.audit) == want


def test_turns_gaps_and_empty_tables(spark):
    rows = [(1, None, "user", "a?"), (1, 3, "assistant", "b."), (1, 7, None, None), (1, 7, "user", "c."), (2, None, "user", "a."), (2, None, "user", "a.")]
    make = lambda data: spark.createDataFrame([(*r, "", "", "") for r in data], SCHEMA)
    report = {r.conv_id: r for r in cr.repair_report(make(rows), make(rows)).collect()}
    assert (report[1].gaps, report[1].blank, report[1].audit) == (3, 1, "KKDKI")
    assert (report[2].gaps, report[2].duplicate, report[2].audit) == (0, 1, "KDI")
    assert cr.repair_report(make([]), make([])).collect() == []
