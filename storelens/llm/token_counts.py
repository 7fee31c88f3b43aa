"""Token counts from a finite-state machine compiled out of a BPE vocabulary.

The tokenizer is compiled into a deterministic transducer. A state stands for
what the bytes of a word so far can still turn into, and each transition tells
by how many tokens the count changes when its byte is read. States are made
when a text first reaches them.

White space always returns the machine to its start. A chunk of text therefore
maps every entry state to the same result, but for the characters before its
first white space and after its last one. These maps can be composed in any
grouping, so a long text is counted chunk by chunk and the maps are combined by
a prefix scan.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.byte_letters import byte_letters

#: Characters in a chunk.
CHUNK_CHARS = 1 << 16
#: States and runs of characters that one worker remembers; beyond it, it starts afresh.
REMEMBERED = 600_000
#: Added to a word's last byte, whose tokens end the word.
_LAST = 256

_SPACE = regex.compile(r"\s")


class ChunkMap(NamedTuple):
    """What a chunk does to the count, whatever state it is entered in.

    ``head`` and ``tail`` are the characters before the first and after the
    last white space, which only their neighbours complete. ``tokens`` counts
    all between. ``tail`` is None in a chunk without white space: it is all head.
    """

    head: str
    tokens: int
    tail: str | None


class CountTransducer:
    """Counts the tokens of texts for a word-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self._end = model["end_of_word_suffix"]
        self._rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        special = [t["content"] for t in parsed["added_tokens"]]
        self._specials = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self._letter = [letters[b] for b in range(256)] + [letters[b] + self._end for b in range(256)]
        symbol_of = {letter: i for i, letter in enumerate(self._letter)}
        # Tokens as paths of symbols: node 0 is the root, _token names the token that ends in a node.
        self._child: list[dict[int, int]] = [{}]
        self._token: list[str | None] = [None]
        for token in model["vocab"]:
            body = token.removesuffix(self._end)
            symbols = [symbol_of[c] for c in body]
            if body != token:
                symbols[-1] += _LAST
            node = 0
            for s in symbols:
                if s not in self._child[node]:
                    self._child[node][s] = len(self._child)
                    self._child.append({})
                    self._token.append(None)
                node = self._child[node][s]
            self._token[node] = token
        self._fits: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((0, None, 0),)
        self._state_no = {start: 0}
        self._states = [start]
        self._step: dict[int, tuple[int, int]] = {}
        self._counted: dict[str, int] = {}

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self._end)
        out = list(body)
        if body != token:
            out[-1] += self._end
        return out

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave the two tokens side by side as they are."""
        if (left, right) not in self._fits:
            parts = self._symbols(left) + self._symbols(right)
            while len(parts) > 1:
                rank, i = min((self._rank.get((a, b), len(self._rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(self._rank):
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._fits[left, right] = parts == [left, right]
        return self._fits[left, right]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Make the transition: the next state and the change of the count.

        A state lists every start of a token that may still be under way: its
        node, the token before it, and the count up to there against the count
        of all. Exactly one of the tokens that end with this symbol fits the
        token before it; that one ends the encoding of the text so far.
        """
        under_way = [(self._child[node][symbol], before, n) for node, before, n in self._states[state] if symbol in self._child[node]]
        for node, before, n in under_way:
            token = self._token[node]
            if token is not None and (before is None or self._stay_apart(before, token)):
                change = n + 1
                break
        else:
            raise ValueError(f"the vocabulary has no token for {self._letter[symbol]!r}")
        open_ = tuple((node, before, n - change) for node, before, n in under_way if self._child[node])
        following = ((0, None, 0),) if symbol >= _LAST else (*open_, (0, token, 0))
        if following not in self._state_no:
            self._state_no[following] = len(self._states)
            self._states.append(following)
        step = self._step[state << 9 | symbol] = self._state_no[following], change
        return step

    def _count_word(self, word: str) -> int:
        data = word.encode()
        state = tokens = 0
        for symbol in (*data[:-1], data[-1] + _LAST):
            state, change = self._step.get(state << 9 | symbol) or self._compile(state, symbol)
            tokens += change
        return tokens

    def _count_plain(self, text: str) -> int:
        if not text.isascii():
            # The small sigma takes no special form at the end of a word here.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split also splits at these four, which are no white space to the tokenizer.
        runs = self._words.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        counted, total = self._counted, 0
        for run, times in Counter(runs).items():
            n = counted.get(run)
            if n is None:
                n = counted[run] = sum(map(self._count_word, self._words.findall(run)))
            total += n * times
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _SPACE.search(chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        last = max(chunk.rfind(c) for c in set(_SPACE.findall(chunk)))
        return ChunkMap(chunk[: first.start()], self._count_plain(chunk[first.start() : last]), chunk[last + 1 :])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read one after the other."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.tokens, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.tokens, left.tail + right.head)
        between = self._count_plain(left.tail + right.head)
        return ChunkMap(left.head, left.tokens + between + right.tokens, right.tail)

    def scan(self, maps: list[ChunkMap]) -> ChunkMap:
        """Compose the maps of neighbouring chunks pair by pair, in about log2(n) rounds."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0]

    def count(self, text: str) -> int:
        """Tokens of a whole text. A special token's own string in the text is that one token."""
        if len(self._states) + len(self._counted) > REMEMBERED:
            self._forget()
        parts = self._specials.split(text) if self._specials else [text]
        total = len(parts) - 1
        for part in parts:
            if len(part) <= CHUNK_CHARS:
                total += self._count_plain(part)
            else:
                whole = self.scan([self.chunk_map(part[i : i + CHUNK_CHARS]) for i in range(0, len(part), CHUNK_CHARS)])
                total += self._count_plain(whole.head) + whole.tokens + self._count_plain(whole.tail or "")
        return total


def counter(spark: SparkSession, tokenizer_file: str):
    """A column function from text to its number of tokens. A null text counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    made: list[CountTransducer] = []

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(CountTransducer(spec.value))
        return pa.array([made[0].count(t or "") for t in texts.to_pylist()], pa.int64())

    return n_tokens


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per document, its size in bytes and tokens, and whether it has more than ``limit`` tokens.

    One row for each input row; columns other than ``doc_id`` and ``text`` are
    not looked at.
    """
    tokens = counter(documents.sparkSession, tokenizer_file)
    counted = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document with the 49k word-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(tables.read(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
