"""Text operators against plain versions, on small rows with nulls, copies and clashing columns.

All texts, addresses, numbers and keys are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm import archives, bpe_codec, decontamination, line_dedup, personal_data, quality_rules, secret_scan, simhash, token_counts, toxicity
from storelens.llm.words import WORD
from tests.llm.test_text_lines import without_words

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n string, start string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near our quiet river bank today"
ODD = [None, "", " \n\t", "one", PROSE, PROSE, "é" * 3000, "a " * 4000, "x" * 20000, "Über <|endoftext|> don't stop 你好 12.5"]


def documents(spark, texts):
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "k", "n", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_every_operator_takes_odd_and_empty_tables(spark):
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, "too short")], "item_id long, text string")
    model = personal_data.fit(["+1 (212) 555-0187", "word 12"])
    for texts in (ODD, []):
        docs = documents(spark, texts)
        for result in (
            token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")),
            line_dedup.remove_repeated_lines(docs),
            quality_rules.judge(docs),
            simhash.near_duplicates(docs),
            personal_data.find_personal_data(docs, model),
            toxicity.score(docs, toxicity.Model.fit([], [])),
            bpe_codec.digests(docs, tokenizer_file("byte_bpe_50k.json")),
            secret_scan.scan(docs, secret_scan.BASE_RULES),
        ):
            assert sorted(r.doc_id for r in result.collect()) == list(range(len(texts)))
        assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(i, 1) for i, t in enumerate(texts) if t == PROSE}
        assert quality_rules.good_documents(docs).columns == docs.columns


def test_tokens_equal_the_library(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    pick = random.Random(1)
    parts = [*"abcdest'.,!?019- \n\téÈΣß 　你", "'s", "'ll", "<|endoftext|>", "\r\n", "½", "İ", "\x1c", "”", "the "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 50))) for _ in range(3000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer_file(name))
        want = [library.encode(t, add_special_tokens=False).ids for t in texts]
        with open(tokenizer_file(name), encoding="utf-8") as f:
            spec = f.read()
        if name.startswith("word"):
            machine = token_counts.CountTransducer(spec)
            assert [machine.count(t) for t in texts] == list(map(len, want))
        else:
            codec = bpe_codec.BpeCodec(spec)
            assert [codec.encode(t).tolist() for t in texts] == want
            flat, ends = np.array(sum(want, []), np.int32), np.cumsum([*map(len, want)])
            assert codec.decode(flat, ends).to_pylist() == texts
            some = codec.encode("é€").tolist()
            cut = [some[:1], [], some]
            assert codec.decode(np.array(sum(cut, [])), np.cumsum([*map(len, cut)])).to_pylist() == [library.decode(c, skip_special_tokens=False) for c in cut]


def test_repeated_line_windows_go_but_for_the_first(spark):
    docs = documents(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb\nz", None, "p\nq", "p\nq"])
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert texts == {0: "a\nb\nc\nd", 1: "x\n\ny", 2: "a\nb\nz", 3: None, 4: "p\nq", 5: ""}


def test_passages_inside_long_lines_go_but_for_the_first(spark):
    pick = random.Random(6)
    some = lambda n: " ".join(f"w{pick.randint(0, 10**6)}" for _ in range(n))
    passage = some(55)
    texts = [f"{some(40)} {passage} {some(30)}\n{some(9)}", f"{some(33)}\n{passage}\n{some(25)}", f"{some(7)} {passage}  {some(70)}", f"{some(90)}\n\n {some(5)}"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text == texts[i] for i in range(4)] == [True, False, False, True]
    for i in (1, 2):
        left = got[i].text.split()
        assert len(set(left) & set(passage.split())) < 20
        assert [w for w in left if w not in passage] == [w for w in texts[i].split() if w not in passage]
        assert got[i].n_removed_lines >= 3


def test_short_lines_copied_into_one_long_line_go(spark):
    pick = random.Random(9)
    some = lambda n: " ".join(f"w{pick.randint(0, 10**9)}" for _ in range(n))
    lines = [some(15) for _ in range(3)]
    docs = documents(spark, ["\n".join([some(12), *lines, some(8)]), f"{some(30)} {' '.join(lines)} {some(30)}"])
    first, second = [r.text for r in line_dedup.remove_repeated_lines(docs.withColumnsRenamed({"kept": "repeated", "n": "its_id"})).orderBy("doc_id").collect()]
    assert len(first.split()) == 65 and len(set(second.split()) & set(first.split())) < 15


def test_few_copied_passages_keep_over_a_fifth_of_their_words(spark):
    pick = random.Random(7)
    some = lambda n: [f"w{pick.randint(0, 10**9)}" for _ in range(n)]
    passages = [some(50) for _ in range(400)]
    texts = [" ".join(some(30) + p + some(30)) for p in passages * 2]
    left = {r.doc_id: set(r.text.split()) for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert sum(len(left[400 + i] & set(p)) > 10 for i, p in enumerate(passages)) < 60


def test_line_removal_needs_no_python_workers(spark):
    docs = documents(spark, [PROSE, PROSE])
    for result in (line_dedup.line_windows(docs), line_dedup.remove_repeated_lines(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Scan" in plan and not re.search("Arrow|Python|Pandas", plan)


def test_words_and_lines_are_removed_as_in_a_plain_version(spark):
    pick = random.Random(4)
    parts = ["a", "b", "é", " ", "\n", "\t", "\r", "cd ", "\n\n"]
    rows, want = [], []
    for _ in range(400):
        text = "".join(pick.choices(parts, k=pick.choice([1, 5, 30])))
        counts = [n for line in text.split("\n") if (n := len(re.findall(WORD, line)))]
        lines = [i for i in range(len(counts)) if pick.random() < 0.3]
        words = [i for i in range(sum(counts)) if pick.random() < 0.4]
        of_lines = {sum(counts[:i]) + k for i in lines for k in range(counts[i])}
        rows.append((len(rows), text, lines, words))
        want.append(without_words(text, of_lines | set(words)))
    table = spark.createDataFrame(rows, "i int, text string, own array<int>, wrapped array<int>")
    got = table.select("i", line_dedup._without(F.col("text"), F.col("own"), F.col("wrapped")).alias("rest")).orderBy("i").collect()
    assert [r.rest for r in got] == want


def test_repeated_words_equal_a_count_by_hand(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abc", k=pick.randint(0, 60))) for _ in range(60)]
    got = {r.doc_id: r.n_repeat_words for r in quality_rules.measure(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        assert got[i] == len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)})


def test_thresholds_follow_the_group(spark):
    plain = [(i, f"{PROSE} {i}", "en", "news") for i in range(150)]
    table = [(i, f"{PROSE} {i} " + "| " * 10, "en", "tables") for i in range(200, 350)]
    odd = [(400, f"{PROSE} " + "| " * 10, "en", "news")]
    docs = spark.createDataFrame(plain + table + odd, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality_rules.judge(docs).where("NOT kept").collect()] == [400]


def test_fingerprint_components_equal_brute_force():
    pick = np.random.default_rng(3)
    codes = {int(c) ^ sum(1 << int(b) for b in set(pick.integers(0, 64, 3))) for c in pick.integers(0, 2**63, 60) for _ in range(12)}
    codes = np.array(sorted(codes), np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    first = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    for _ in codes:
        first = np.array([first[row].min() for row in near])
    assert simhash.local_components(codes, 3).tolist() == first.tolist()


def test_near_copies_share_a_component(spark):
    words = [f"w{i}" for i in range(3000)]
    docs = documents(spark, [" ".join(words), " ".join(words).upper().replace(" ", "\n"), " ".join([*words, "end"]), PROSE])
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == [0, 0, 0, 3]
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == [0, 3]


def test_leaks_with_an_edit_are_found(spark):
    words = [f"w{i}" for i in range(80)]
    edited = [*words[:78], "new", "end"]
    halved = [*words[:40], *(f"v{i}" for i in range(40))]
    docs = documents(spark, ["intro " + " ".join(words) + " outro", "a b " + " ".join(edited), " ".join(halved)])
    leaks = decontamination.find_leaks(docs, spark.createDataFrame([(7, " ".join(words).upper())], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in leaks) [0] == (0, 7, 1)
    assert {r.doc_id for r in leaks} == {0, 1} and all(r.similarity >= 0.8 for r in leaks)


def test_documents_shorter_than_the_item_leak_it(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[a:b]) for a, b in ((0, 36), (4, 40), (0, 33), (0, 32), (2, 5))]
    leaks = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert {r.doc_id: (r.similarity, r.first_word) for r in leaks.collect()} == {0: (32 / 36, 0), 1: (32 / 36, 0), 2: (29 / 36, 0)}


def test_personal_data_patterns_and_added_spans():
    text = "mail a.b@c.example.com, 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111, +1 (212) 555-0187"
    assert [(text[a:b], k) for a, b, k in personal_data.pattern_spans(text)] == [
        ("a.b@c.example.com", "email"), ("10.0.0.3", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (212) 555-0187", "phone"),
    ]
    pick = random.Random(4)
    phones = [f"+1 ({pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)}" for _ in range(40)]
    model = personal_data.fit([*phones, *(f"v{i}.{i}" for i in range(40)), *(f"{i}" for i in range(40))])
    text = "call (415) 555-0123 on 2024-05-06"
    assert [(text[a:b], k) for a, b, k in model.find(text)] == [("(415) 555-0123", "phone")]


def test_short_national_phone_numbers_are_told_from_dates_and_prices():
    pick = random.Random(8)
    pair = lambda: f"{pick.randint(10, 99)}"
    phones = [f"+47 {pair()} {pair()} {pair()} {pair()}" for _ in range(40)]
    dates = [f"20{pair()}-0{pick.randint(1, 9)}-{pick.randint(10, 28)}" for _ in range(40)]
    prices = [f"{pick.randint(1, 9)},{pick.randint(100, 999)},{pick.randint(100, 999)}.00" for _ in range(40)]
    model = personal_data.fit([*phones, *dates, *prices])
    text = "call 22 33 44 55 before 2024-05-16 or pay 1,250,300.00 by 2024-06-17"
    assert [(text[a:b], k) for a, b, k in model.find(text)] == [("22 33 44 55", "phone")]


def test_the_model_learns_from_matches_that_are_rare(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "MAX_DOCUMENTS", 20)
    monkeypatch.setattr(personal_data, "MAX_EXAMPLES", 20)
    texts = [f"room {i} of {i + 7}" for i in range(2000)] + [f"call +1 (212) 555-01{i} now" for i in range(10, 18)]
    model = personal_data.train(documents(spark, texts))
    text = "room 12, call (415) 555-0123"
    assert [(text[a:b], k) for a, b, k in model.find(text)] == [("(415) 555-0123", "phone")]


def test_toxicity_on_held_out_texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("aeiourstln", k=6)) for _ in range(300)]
    make = lambda toxic: " ".join(pick.choices(words, k=80) + (["you", pick.choice(["grumblor", "grumblors", "ungrumblor"])] if toxic else []))
    labels = [i % 4 == 0 for i in range(600)]
    texts = [make(t) for t in labels]
    model = toxicity.Model.fit([toxicity.features(t) for t in texts[:400]], labels[:400])
    right = sum((model.score(t) >= 0.5) == label for t, label in zip(texts[400:], labels[400:]))
    assert right >= 190
    assert 0 <= model.score(None) < 0.5


def test_trigram_queries_lose_no_match(spark):
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == ("all", ("aki", "kia"))
    assert secret_scan.trigram_query("[0-9a-f]{24,}") is None
    texts = ["é Password: 'hunter2x' api_key=abcdef", "token=abc", "AKIA" + "A1" * 8, "f" * 24, "APIKEY = abcdefg AKIAX", None]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan(documents(spark, texts), secret_scan.BASE_RULES).collect()}
    assert spans == {0: [("assign", 2, 21), ("assign", 23, 37)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 24)], 4: [("assign", 0, 16)], 5: []}


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_survive_the_conversion(spark, scratch_dir, version):
    middle = {"1": "", "2": "200 - - 0 f.arc "}[version]
    bodies = [b"x" * 200, b"short", b"x" * 200, b"", "\r\n\r\né WARC/1.1\r\n".encode() * 20]
    block = f"{version} 0 test\nfields\n".encode()
    arc = f"filedesc://a 0.0.0.0 20240102 text/plain {len(block)}\n".encode() + block + b"\n"
    for i, body in enumerate(bodies):
        content = f"HTTP/1.1 200 OK\r\nNo: {i}\r\n\r\n".encode() + body
        arc += f"http://a b/{i} 1.2.3.4 20240102030405 text/html {middle}{len(content)}\n".encode() + content + b"\n"
    records = archives.arc_records(spark.createDataFrame([("a.arc", arc)], "path string, content binary"))
    archives.write_warc(archives.with_revisits(records, "url"), f"{scratch_dir}/warc")
    back = {r.headers["WARC-Target-URI"]: r for r in archives.read_warc(spark, f"{scratch_dir}/warc").collect()}
    for i, body in enumerate(bodies):
        record = back[f"http://a b/{i}"]
        assert record.headers["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
        assert record.headers["WARC-Date"] == "2024-01-02T03:04:05Z"
        assert (record.headers["WARC-Type"], bytes(record.payload)) == (("revisit", b"") if i == 2 else ("response", body))
    assert back["http://a b/2"].headers["WARC-Refers-To"] == back["http://a b/0"].headers["WARC-Record-ID"]


def test_repeated_records_keep_one_row_each(spark, scratch_dir):
    block = b"1 0 test\nfields\n"
    arc = b"filedesc://a 0.0.0.0 20240102 text/plain %d\n" % len(block) + block + b"\n"
    content = b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 150
    arc += (b"http://a/ 1.2.3.4 20240102030405 text/html %d\n" % len(content) + content + b"\n") * 3
    files = spark.createDataFrame([("a.arc", arc), ("b.arc", arc)], "path string, content binary")
    archives.write_warc(archives.with_revisits(archives.arc_records(files), "url"), f"{scratch_dir}/repeated")
    read = archives.read_warc(spark, f"{scratch_dir}/repeated").selectExpr(
        "headers['WARC-Record-ID'] AS record_id", "headers['WARC-Refers-To'] AS refers_to_id", "length(payload) AS size"
    )
    rows = archives.with_sources(read).collect()
    assert len(rows) == len({r.record_id for r in rows}) == 6
    assert sorted((r.size, r.source and r.source["size"]) for r in rows if r.source) == [(0, 150)] * 5


def test_secrets_equal_plain_patterns(spark):
    # All secrets here are random and made up for the test.
    pick = random.Random(8)
    parts = ["token=", "Api_Key: '", "secret", " = ", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "x", "é", "\n", " ", "password:abcdef1 "]
    texts = ["".join(pick.choices(parts, k=n)) for n in [0, 1, 5, 20, 60] * 40] + ["password:abcdef1 é" * 3000, None]
    got = {r.doc_id: [(s.start, s.number, s.end) for s in r.spans] for r in secret_scan.scan(documents(spark, texts), secret_scan.BASE_RULES).collect()}
    for i, text in enumerate(texts):
        matches = [(m, n, r) for n, r in enumerate(secret_scan.BASE_RULES) for m in re.finditer(r.pattern, text or "")]
        assert got[i] == sorted((m.start(), n, m.end()) for m, n, r in matches if len(m[r.group]) >= r.least)
