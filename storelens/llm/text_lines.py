"""Texts as words and lines, for whole batches at once.

A batch of texts is one array of bytes. Words, lines and their hashes are found by
array operations over it, so the cost per word is a few nanoseconds. A line is a
run of words. Texts have their own lines, which end at line feeds, and wrapped
lines, which end where the nearest words say so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A wrapped line ends behind a word whose hash is the least among this many words on either side.
REACH = 2
#: Texts are taken together up to this many bytes. A longer text stands alone.
BATCH_BYTES = 1 << 22

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FEED = 0x0A
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for spans in order that do not overlap.

    Each is a polynomial in the values, taken from running sums. The sums are made
    piece by piece, so that a very long text needs little memory beside its own.
    """
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    n_pieces = len(values) // _PIECE + 1
    up = _powers(pow(_BASE, _PIECE, 1 << 64), n_pieces)
    down = _powers(pow(_BASE, -_PIECE, 1 << 64), n_pieces)
    before = np.zeros(1, np.uint64)
    for k in range(n_pieces):
        begin = k * _PIECE
        piece = values[begin : begin + _PIECE].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([before, before + np.cumsum(piece * _UP[: len(piece)] * up[k], dtype=np.uint64)])
        for edges, out in ((starts, at_start), (ends, at_end)):
            low, high = np.searchsorted(edges, [begin, begin + _PIECE])
            out[low:high] = sums[edges[low:high] - begin]
        before = sums[-1:]
    return mixed((at_end - at_start) * _DOWN[starts % _PIECE] * down[starts // _PIECE])


class Lines:
    """Lines of a batch of texts, each a run of words."""

    def __init__(self, first_words: np.ndarray, text_words: np.ndarray):
        #: The first word of each line, and of each text its first line; both end with their total.
        self.words = np.append(first_words, text_words[-1])
        self.texts = np.searchsorted(first_words, text_words)

    def hashes(self, words: np.ndarray) -> np.ndarray:
        return span_hashes(words, self.words[:-1], self.words[1:])

    def words_of(self, numbers: pa.ListArray) -> np.ndarray:
        """Marks the words of some lines, whose numbers are given for each text. Numbers past its last line mark none."""
        lines = np.zeros(len(self.words) - 1, bool)
        texts = np.repeat(np.arange(len(numbers)), np.diff(numbers.offsets.to_numpy()))
        line = self.texts[texts] + numbers.flatten().to_numpy()
        lines[line[line < self.texts[texts + 1]]] = True
        return np.repeat(lines, np.diff(self.words))


class Texts:
    """A batch of texts: ``data`` holds their bytes, ``offsets`` where each begins, and the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~_WHITE[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = np.diff(offsets) > 0
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        starts[first], ends[last] = inside[first], inside[last]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        #: The first word of each text, and the total.
        self.words = np.searchsorted(self.starts, offsets)
        self.word_hashes = span_hashes(data, self.starts, self.ends)
        # Where lines begin in the bytes, with and without words; the end comes last.
        self.line_starts = np.unique(np.concatenate([offsets, np.flatnonzero(data == _FEED) + 1]))

    def own_lines(self) -> Lines:
        """Lines between line feeds, without those that hold no word."""
        line = np.searchsorted(self.line_starts, self.starts, "right")
        return Lines(np.flatnonzero(np.diff(line, prepend=-1)), self.words)

    def wrapped_lines(self) -> Lines:
        """Lines that end by the words alone. The last word of a text always ends one."""
        h, n = self.word_hashes, len(self.word_hashes)
        ends = np.ones(n, bool)
        for k in range(1, REACH + 1):
            ends[k:] &= h[k:] < h[:-k]
            ends[:-k] &= h[:-k] <= h[k:]
        filled = np.diff(self.words) > 0
        first, last = self.words[:-1][filled], self.words[1:][filled] - 1
        for k in range(REACH):
            # Next to the edges of a text there are too few words to tell.
            ends[np.minimum(first + k, last)] = False
            ends[np.maximum(last - k, first)] = False
        ends[last] = True
        return Lines(np.append(0, np.flatnonzero(ends)[:-1] + 1) if n else np.zeros(0, int), self.words)

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without the marked words.

        A word takes the white space behind it along, the first of a line also that before it.
        A line feed goes with the last word of its line. A text without a word left is empty.
        """
        if not len(gone):
            return self._kept(np.zeros(len(self.data), bool))
        line = np.searchsorted(self.line_starts, self.starts, "right") - 1
        opens = np.diff(line, prepend=-1) != 0
        line_begin, line_end = self.line_starts[line], self.line_starts[line + 1]
        fed = self.data[line_end - 1] == _FEED
        begin = np.where(opens, line_begin, self.starts)
        closes = np.append(opens[1:], True)
        end = np.where(closes, line_end - fed, np.append(self.starts[1:], 0))
        lines = np.flatnonzero(opens)
        whole = np.repeat(np.logical_and.reduceat(gone, lines), np.diff(np.append(lines, len(gone))))
        end += whole & closes & fed

        change = np.zeros(len(self.data) + 1, np.int8)
        # Where one removed word follows another, an end and a beginning meet and cancel out.
        change[begin[gone]] += 1
        change[end[gone]] -= 1
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0

        # A line feed parts two lines that stay, so none is left where the last line went.
        last_gone = whole & closes & ~fed
        places = np.flatnonzero(kept)
        text_end = line_end[last_gone]
        text_begin = self.offsets[np.searchsorted(self.offsets, text_end) - 1]
        n_before = np.searchsorted(places, text_end)
        before = places[n_before[n_before > np.searchsorted(places, text_begin)] - 1]
        kept[before[self.data[before] == _FEED]] = False

        left = np.append(0, np.cumsum(~gone))[self.words]
        kept &= np.repeat(np.diff(left) > 0, np.diff(self.offsets))
        return self._kept(kept)

    def _kept(self, kept: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(kept))[self.offsets]
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[kept])]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def batches(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """The texts of a column in batches of bounded size, with the rows of each. Null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BATCH_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield slice(row, end), Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
