"""SentencePiece encoding and decoding of whole texts.

A text is read symbol by symbol. For every place, the piece that ends there on the best way so far
is kept, and points back to the piece before it. Only pieces that are still open, at most as long
as the longest piece, can change the way. When none is open across a place, all ways lead through
it: the ids before it are settled and given out, and their places are forgotten.

The vocabulary's rank order decides between ways: pieces merge in order of rank, so a way is valid
if no merge across two of its pieces comes before their own (see ``merges``). That gives the ids
of the ``sentencepiece`` library for its BPE models. No piece goes on past a word's end, so each
different word is encoded once for as long as it is remembered. Words are remembered in plain arrays,
as most of them are rare: what counts is how many fit.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pageflow.llm.merges import UNKNOWN, MergeTransducer
from pageflow.llm.words import segments, slices, span_hashes

SPACE = "▁"
#: Memory for the words that a Python worker remembers before it begins anew, and what each takes besides its ids.
MOST_BYTES = 64_000_000
WORD_BYTES = 16
#: Text that is encoded at a time.
BATCH_BYTES = 1 << 21


def read_pieces(model_file: str) -> list[tuple[str, float, bool]]:
    """(piece, score, usable in texts) for every id of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(model.get_piece_size())]
    return [(model.id_to_piece(i), model.get_score(i), not x) for i, x in enumerate(special)]


def _merged(symbols: Sequence[str], ranks: dict[str, int]) -> list[str]:
    """Join neighbours in order of rank, the leftmost of equals first, until none is left to join."""
    symbols, after, before = list(symbols), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    waiting = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
    heapify(waiting)
    while waiting:
        _, i, joined = heappop(waiting)
        j = after[i]
        if not symbols[i] or j == len(symbols) or symbols[i] + symbols[j] != joined:
            continue  # one of the two has been joined with another neighbour since
        symbols[i], symbols[j], after[i] = joined, "", after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < len(symbols):
                pair = symbols[k] + symbols[after[k]]
                if pair in ranks:
                    heappush(waiting, (ranks[pair], k, pair))
    return [s for s in symbols if s]


class SubwordCodec:
    """Encodes and decodes with the pieces of one model."""

    def __init__(self, pieces: list[tuple[str, float, bool]]):
        self.bytes_from = next(i for i, (piece, _, _) in enumerate(pieces) if piece == "<0x00>")
        usable = [(piece, score, i) for i, (piece, score, ok) in enumerate(pieces) if ok]
        self.ids = {piece: i for piece, _, i in usable}
        # Runs of spaces share one score, so they have no order of rank; they are joined step by step.
        self.ranks = {piece: -score for piece, score, _ in usable if len(piece) > 1}
        plain = sorted((x for x in usable if not x[0].startswith(SPACE * 2)), key=lambda x: (len(x[0]) > 1, -x[1]))
        vocabulary, ranks = [], {}
        for piece, score, _ in plain:
            parts = tuple(_merged(list(piece), ranks)) if len(piece) > 1 else None
            if parts is None or len(parts) == 2:
                vocabulary.append((piece, parts))
                if parts:
                    ranks[piece] = -score
        self.transducer = MergeTransducer(vocabulary, any_pair=True)
        self.place_ids = [self.ids[token] for token, _ in vocabulary]
        text_of = [p.replace(SPACE, " ").encode() if ok else b"" for p, _, ok in pieces]
        for b in range(256):
            text_of[self.bytes_from + b] = bytes([b])
        self.piece_bytes = np.frombuffer(b"".join(text_of), dtype=np.uint8)
        self.piece_sizes = np.array([len(t) for t in text_of], dtype=np.int32)
        self.piece_starts = (np.cumsum(self.piece_sizes) - self.piece_sizes).astype(np.int32)
        # The words remembered: their hashes in order, where the ids of each start in ``held``, and how many they are.
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts = self.sizes = self.held = np.zeros(0, dtype=np.int32)

    def _ids(self, word: str) -> list[int]:
        """The ids of one word, in which each space is already marked."""
        if SPACE * 2 in word:
            found = [(self.ids.get(piece), piece) for piece in _merged(list(word), self.ranks)]
        else:
            tokens = self.transducer.encode(word)
            if UNKNOWN not in tokens:
                return [self.place_ids[token] for token in tokens]
            found, at = [], 0
            for token in tokens:
                piece = word[at] if token == UNKNOWN else self.transducer.tokens[token]
                found.append((None if token == UNKNOWN else self.place_ids[token], piece))
                at += len(piece)
        out: list[int] = []
        for number, piece in found:
            out.extend([number] if number is not None else [self.bytes_from + b for b in piece.encode()])
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where those of each text begin and the last end."""
        data, cuts, rows = segments(texts)
        keys = span_hashes(data, cuts[:-1], cuts[1:])
        begins = np.zeros(len(keys), dtype=bool)
        begins[rows[:-1][np.diff(rows) > 0]] = True
        keys = np.where(begins, ~keys, keys)  # a text's first word gets a space before it
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        old = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.known)
        old[inside] = self.known[at[inside]] == keys[inside]
        starts, sizes = np.zeros(len(keys), dtype=np.int32), np.zeros(len(keys), dtype=np.int32)
        starts[old], sizes[old] = self.starts[at[old]], self.sizes[at[old]]

        new, raw = np.flatnonzero(~old), data.tobytes()
        froms = first[new]
        spans = zip(begins[froms].tolist(), cuts[froms].tolist(), cuts[froms + 1].tolist(), new.tolist())
        words = sorted(((" " * begin + raw[a:b].decode()).replace(" ", SPACE), i) for begin, a, b, i in spans)
        fresh, ends = array("i"), []
        for word, _ in words:  # in order, so that common beginnings are read once
            fresh.extend(self._ids(word))
            ends.append(len(fresh))
        order = np.array([i for _, i in words], dtype=np.int64)
        sizes[order] = np.diff(ends, prepend=0)
        starts[order] = len(self.held) + np.array(ends, dtype=np.int64) - sizes[order]
        held = np.concatenate([self.held, np.array(fresh, dtype=np.int32)])
        self._remember(keys, starts, sizes, held, new, at[new])
        return _gather(held, starts, sizes, place, rows)

    def _remember(self, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, held: np.ndarray, new: np.ndarray, at: np.ndarray) -> None:
        """Keep the ``new`` ones of the words just read, or, when memory is full, only the words just read."""
        if held.nbytes + WORD_BYTES * (len(self.known) + len(new)) <= MOST_BYTES:
            self.known, self.held = np.insert(self.known, at, keys[new]), held
            self.starts, self.sizes = np.insert(self.starts, at, starts[new]), np.insert(self.sizes, at, sizes[new])
            return
        n = int(np.searchsorted(np.cumsum(sizes * np.int64(held.itemsize) + WORD_BYTES), MOST_BYTES, side="right"))
        self.held, ends = _gather(held, starts, sizes, np.arange(n), np.arange(n + 1))
        self.known, self.starts, self.sizes = keys[:n].copy(), ends[:-1].astype(np.int32), sizes[:n].copy()

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The text of each row of ids, without the space that encoding puts first."""
        data, ends = _gather(self.piece_bytes, self.piece_starts, self.piece_sizes, ids, bounds)
        raw, ends = data.tobytes(), ends.tolist()
        return [raw[a + 1 : b] for a, b in zip(ends[:-1], ends[1:])]


def _gather(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, place: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Line up the parts of ``values`` named by ``place``; ``rows`` bounds the places of each row, the result its values."""
    own = sizes[place]
    upto = np.concatenate([[0], np.cumsum(own, dtype=np.int64)])
    index = np.repeat(starts[place] - upto[:-1], own) + np.arange(upto[-1])
    return values[index], upto[rows]


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_ids, ids, decoded (the text that the ids give back).

    Null texts give no ids and a null text, empty texts no ids and an empty text. Characters
    without a piece are encoded as their bytes. The sign that marks spaces (U+2581) comes back as
    a space. Repeated rows each give a row; other columns are ignored. ``model_file`` is read
    once, by the driver; by default piece_bpe_32k.model in $TOKENIZER_DIR.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": pieces})

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps the shared value from task to task, and with it the codec and its words.
        kept = shared.value
        codec = kept["codec"] = kept.get("codec") or SubwordCodec(kept["pieces"])
        for batch in slices(batches, size=BATCH_BYTES):
            texts = batch.column("text")
            ids, bounds = codec.encode(texts)
            decoded = pa.array(codec.decode(ids, bounds), pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), lists, decoded.cast(pa.string())],
                names=["doc_id", "n_ids", "ids", "decoded"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_ids long, ids array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(convert, schema)
