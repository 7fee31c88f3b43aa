"""Byte-pair encoding of whole texts, cut where no token can reach across.

A pair of bytes that stands inside no token of the vocabulary marks a certain
cut: no token can span it, so the pieces on both sides can be encoded on their
own and their ids put end to end. Prose repeats its pieces all the time, so a
worker encodes each distinct piece once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm import tables
from storelens.llm.byte_letters import byte_letters

#: Pieces that one worker remembers; beyond it, the memory is cleared and filled again.
REMEMBERED_PIECES = 700_000

#: White space outside ASCII. Its last bytes also end ordinary letters.
_WIDE_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Table [left byte, right byte]: True where a text can always be cut between the two.

    Besides standing inside no token, a cut must not change how the text is
    split into words before encoding. So it never divides a character, never
    follows white space (whose grouping depends on what comes after it), and
    stands before an apostrophe only after an ASCII letter or digit (else the
    apostrophe may belong to a run of punctuation).
    """
    cut = np.ones((256, 256), dtype=bool)
    for token in tokens:
        for left, right in zip(token, token[1:]):
            cut[left, right] = False
    cut[:, 0x80:0xC0] = False
    cut[[*b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "], :] = False
    not_word = [b for b in range(256) if not (b < 128 and chr(b).isalnum())]
    cut[not_word, ord("'")] = False
    return cut


class _KnownPieces(dict):
    """Ids by piece, as the bytes of 32-bit numbers; a piece that is asked for the first time is encoded."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._letters = byte_letters()

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        if text.removeprefix(" ").isalpha():
            # One word, which needs no further splitting: only the merges are left to do.
            ids = [t.id for t in self._model.tokenize(piece.decode("latin-1").translate(self._letters))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self[piece] = found = np.array(ids, np.int32).tobytes()
        return found


class BpeCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        byte_of = {letter: b for b, letter in byte_letters().items()}
        parsed = json.loads(spec)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        tokens = {
            i: bytes(byte_of[c] for c in token)
            for token, i in parsed["model"]["vocab"].items()
            if token not in special
        }
        cut = certain_cuts(list(tokens.values()))
        # Pairs are looked up as one 16-bit number: left byte times 256 plus right byte.
        self._cut = cut.ravel()
        narrow = cut.copy()
        narrow[0x80:, :] = False
        self._narrow_cut = narrow.ravel()
        tokens |= {i: content.encode() for content, i in special.items()}
        self._bytes = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        self._special = {content.encode() for content in special}
        self._specials = re.compile(b"(" + b"|".join(map(re.escape, self._special)) + b")") if special else None
        self._known = _KnownPieces(self._tokenizer)

    def pieces(self, text: str) -> list[bytes]:
        """The text in UTF-8, divided at special tokens and at every certain cut."""
        data = text.encode()
        table = self._cut if text.isascii() or not _WIDE_SPACE.search(text) else self._narrow_cut
        parts = self._specials.split(data) if self._specials else [data]
        out: list[bytes] = []
        for part in parts:
            if part in self._special:
                out.append(part)
            elif part:
                raw = np.frombuffer(part, dtype=np.uint8)
                pairs = raw[:-1].astype(np.uint16) << 8
                pairs |= raw[1:]
                ends = (np.flatnonzero(table[pairs]) + 1).tolist()
                out += [part[a:b] for a, b in zip([0, *ends], [*ends, len(part)])]
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text: those of its pieces, end to end."""
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        return np.frombuffer(b"".join(map(self._known.__getitem__, self.pieces(text))), np.int32)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts that stretches of ids stand for, by their ends; bytes that are not UTF-8 become U+FFFD."""
        found = self._bytes.take(pa.array(ids))
        byte_ends = np.frombuffer(found.buffers()[1], np.int64, len(ids) + 1, found.offset * 8)[np.concatenate([[0], ends])]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(byte_ends), found.buffers()[2]])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())


def _codec_of(spark: SparkSession, tokenizer_file: str):
    """A function that gives each Python worker its one codec; the file is read here and sent along."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    made: list[BpeCodec] = []

    def codec() -> BpeCodec:
        if not made:
            made.append(BpeCodec(spec.value))
        return made[0]

    return codec


def encoder(spark: SparkSession, tokenizer_file: str):
    """A column function from text to its token ids, ``array<int>``. A null text counts as empty."""
    codec = _codec_of(spark, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [codec().encode(t or "") for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode


def decoder(spark: SparkSession, tokenizer_file: str):
    """A column function from token ids back to text. Null ids give the empty text."""
    codec = _codec_of(spark, tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        # Null lists have no ids among the flattened ones.
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return codec().decode(ids.flatten().to_numpy(zero_copy_only=False), ends)

    return decode


def with_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with their ids in ``token_ids`` and the text decoded from these in ``decoded``.

    One row for each input row. Columns of these names that the input already
    has are replaced.
    """
    spark = documents.sparkSession
    ids: Column = encoder(spark, tokenizer_file)("text")
    coded = documents.withColumn("token_ids", ids)
    return coded.withColumn("decoded", decoder(spark, tokenizer_file)("token_ids"))


def digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document, its number of tokens and SHA-256 digests of its ids and of the decoded text."""
    return with_tokens(documents.select("doc_id", "text"), tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digests(tables.read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
