"""Words of whole texts as arrays: the shared base of the operators that compare texts.

A batch of texts is read as one run of UTF-8 bytes. A word is a maximal run of "word bytes";
A-Z count as a-z. Each word becomes a 64-bit hash, each run of ``k`` words a hash of those, so
that later steps handle arrays of numbers, never Python strings. Bytes are handled in blocks,
so memory follows the number of words, not a multiple of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 1 << 21
BATCH_BYTES = 1 << 23

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_bytes(not_in_words: bytes) -> np.ndarray:
    """A table of 256 flags: True for the bytes that belong to words."""
    flags = np.ones(256, dtype=bool)
    flags[list(not_in_words)] = False
    return flags


#: Words end at white space only.
SPACED = word_bytes(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = word_bytes(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that equal low bits say nothing of the rest."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans must be in order and not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers(min(len(data), BLOCK_BYTES) + 1)
    at = 0
    while at < len(starts):  # as many spans at a time as fit in a block
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")))
        base, size = starts[at], ends[to - 1] - starts[at]
        if size >= len(up):
            up, down = _powers(size + 1)
        first, last = starts[at:to] - base, ends[at:to] - base
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data[base : base + size]] * up[:size], out=total[1:])
        out[at:to] = mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))
        at = to
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and the last ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of flagged bytes inside one text."""
    inside = flags[data]
    joined = np.zeros(len(data) + 1, dtype=bool)  # the byte belongs to the word of the byte before it
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    return np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1


class Words:
    """The words of a batch of texts.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have an entry for each
    word; the words of text ``i`` are those from ``rows[i]`` up to ``rows[i + 1]``.
    """

    def __init__(self, texts: pa.Array, flags: np.ndarray):
        data, self.offsets = text_bytes(texts)
        self.data = _LOWER[data]
        self.starts, self.ends = word_spans(self.data, self.offsets, flags)
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.rows = np.searchsorted(self.starts, self.offsets)

    def row_of_each(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def text_of(self, first: int, last: int) -> list[bytes]:
        """The words from ``first`` up to ``last``, in lower case."""
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last])]


def segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where white space follows another character: (bytes, cuts, first cut of each text).

    Each segment is a word with the white space before it; the last may be white space alone.
    Where the character before a blank might itself be a wide space, there is no cut.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return data, np.zeros(1, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    word = SPACED[data]
    cut[1:-1] = word[:-1] & ~word[1:]
    wide = np.flatnonzero(cut[:-1] & (np.concatenate([data[:1], data[:-1]]) >= 0x80))
    # The last two bytes of every space beyond ASCII, and of the mark that stands for a space.
    spaces = [0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F, 0x8080, 0x9681]
    cut[wide[np.isin(data[wide - 2].astype(np.int64) * 256 + data[wide - 1], spaces)]] = False
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    return data, cuts, np.searchsorted(cuts, offsets)


def runs_of_words(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``k`` words as (hash, text, first word). A text of fewer words, but not
    none, has one run: all its words. Runs never cross from one text into the next."""
    counts = np.diff(words.rows)
    per_row = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), per_row)
    first = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + words.rows[:-1][row]
    length = np.minimum(counts, k)[row]
    total = length.astype(np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(k, dtype=np.uint64)])
    short = bool(len(length)) and int(length.min()) < k
    for j in range(k):
        part = padded[first + j] * _SPREAD[j]
        total += np.where(j < length, part, np.uint64(0)) if short else part
    return mix(total), row, first


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one text."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        upto = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = upto[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(upto, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
