"""Batches of texts as words and lines, against plain versions. The texts are random and made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa

from storelens.llm import text_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_words(text, gone):
    lines, number = [], 0
    for line in text.split("\n"):
        found = list(WORD.finditer(line))
        kept = [] if found else [line]
        for k, word in enumerate(found):
            begin = word.start() if k else 0
            end = found[k + 1].start() if k + 1 < len(found) else len(line)
            if number not in gone:
                kept.append(line[begin:end])
            number += 1
        if kept:
            lines.append("".join(kept))
    rest = "\n".join(lines)
    return rest if WORD.search(rest) else ""


def test_words_and_their_removal_equal_a_plain_version(monkeypatch):
    pick = random.Random(1)
    parts = ["a", "b", "é", " ", "\n", "\t", "\r", "cd ", "\n\n"]
    for size in [1, 20, 1 << 20] * 300:
        monkeypatch.setattr(text_lines, "BATCH_BYTES", size)
        texts = ["".join(pick.choices(parts, k=pick.choice([0, 1, 5, 30]))) for _ in range(pick.choice([0, 1, 4]))]
        rows = 0
        for part, batch in text_lines.batches(pa.array(texts, pa.string())):
            words = [WORD.findall(t) for t in texts[part]]
            assert np.diff(batch.words).tolist() == [len(w) for w in words]
            pairs = set(zip(sum(words, []), batch.word_hashes.tolist()))
            assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
            share = pick.choice([0.3, 0.7, 1])
            gone = np.array([pick.random() < share for _ in batch.starts], bool)
            marked = [set(np.flatnonzero(gone[a:b])) for a, b in zip(batch.words, batch.words[1:])]
            assert batch.without(gone).to_pylist() == [without_words(t, m) for t, m in zip(texts[part], marked)]
            rows += part.stop - part.start
        assert rows == len(texts)


def test_wrapped_lines_end_at_the_least_hash_nearby():
    pick = random.Random(3)
    texts = [" ".join(pick.choices("abcdefgh", k=n)) for n in (0, 1, 2, 3, 5, 40, 90)]
    ((_, batch),) = text_lines.batches(pa.array(texts))
    lines = batch.wrapped_lines()
    begins = set(lines.words.tolist())
    for a, b in zip(batch.words, batch.words[1:]):
        h = batch.word_hashes[a:b].tolist()
        for i in range(len(h)):
            least = 2 <= i < len(h) - 2 and h[i] < min(h[i - 2 : i]) and h[i] <= min(h[i + 1 : i + 3])
            assert (a + i + 1 in begins) == (least or i == len(h) - 1)


def test_hashes_of_long_spans_do_not_depend_on_their_place():
    values = np.arange(200_000, dtype=np.uint64) % np.uint64(977)
    starts = np.array([0, 977, 977 * 100])
    one, two, three = text_lines.span_hashes(values, starts, starts + [900, 900, 70_000])
    assert one == two != three
    assert three == text_lines.span_hashes(values, np.array([977 * 3]), np.array([977 * 3 + 70_000]))[0]
