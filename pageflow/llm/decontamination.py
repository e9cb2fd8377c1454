"""Benchmark passages in training texts: find them, and cut them out.

The word windows of the benchmark items form a hash set that every task holds. Each task scans
the word windows of its documents, and checks every hit word by word. The documents are neither
shuffled nor sorted.

The hash set is only sent to the tasks in blocks of a bounded size: a larger benchmark is split
into several blocks of items, and the documents pass by one block after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.words import ALPHANUMERIC, Words, runs_of_words, slices
from pageflow.session import cut_lineage

WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows every task holds at once.
BLOCK_TEXT_BYTES = 8_000_000
_SLOTS = 1 << 20


def passage_index(items: list[tuple[str | None, str]], k: int = WINDOW_WORDS) -> dict:
    """The word windows of benchmark items (id, text): in full with their ids, and their hashes by length."""
    words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    hashes, rows, firsts = runs_of_words(words, k)
    sizes = np.minimum(np.diff(words.rows), k)
    windows: dict[bytes, set] = {}
    for row, first in zip(rows.tolist(), firsts.tolist()):
        window = b" ".join(words.text_of(first, first + int(sizes[row])))
        windows.setdefault(window, set()).add(items[row][0])
    lengths = np.unique(sizes[sizes > 0]).tolist()
    return {"windows": windows, "hashes": {size: np.unique(hashes[sizes[rows] == size]) for size in lengths}}


def passage_blocks(benchmark: DataFrame, k: int) -> tuple[int, Iterator[dict]]:
    """How many blocks of ``BLOCK_TEXT_BYTES`` the benchmark needs, and their indexes one by one."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null")
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return n, (passage_index([tuple(r) for r in items.filter(block == i).collect()], k) for i in range(n))


class _Scanner:
    """Finds the windows of an index in the words of a batch of texts."""

    def __init__(self, index: dict):
        self.windows, self.hashes, self.slots = index["windows"], index["hashes"], {}
        for size, own in self.hashes.items():
            self.slots[size] = np.zeros(_SLOTS, dtype=bool)
            self.slots[size][own % np.uint64(_SLOTS)] = True

    def hits(self, words: Words) -> dict[int, tuple[set, set]]:
        """For each text with occurrences: the positions of its words inside them, and the items."""
        found: dict[int, tuple[set, set]] = {}
        for size, own in self.hashes.items():
            hashes, rows, firsts = runs_of_words(words, size)
            likely = np.flatnonzero(self.slots[size][hashes % np.uint64(_SLOTS)])
            same = own[np.minimum(np.searchsorted(own, hashes[likely]), len(own) - 1)] == hashes[likely]
            for i in likely[same].tolist():
                row, first = int(rows[i]), int(firsts[i])
                last = min(first + size, int(words.rows[row + 1]))
                items = self.windows.get(b" ".join(words.text_of(first, last)))
                if items is not None:
                    hit, ids = found.setdefault(row, (set(), set()))
                    hit.update(range(first - int(words.rows[row]), last - int(words.rows[row])))
                    ids.update(items)
        return found


def _marking(shared, with_text: bool):
    """Adds a block's hits to those of earlier blocks."""

    def mark(batches):
        scanner = _Scanner(shared.value)
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            hit, items = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            for row, (positions, ids) in scanner.hits(words).items():
                hit[row] = sorted(positions.union(hit[row] or ()))
                items[row] = sorted(ids.difference([None]).union(items[row] or ()))
            out = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(np.diff(words.rows).astype(np.int64)),
                "hit": pa.array(hit, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(out | ({"text": batch.column("text")} if with_text else {}))

    return mark


def find_passages(docs: DataFrame, benchmark: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items, hit.

    Words are runs of letters and digits, in lower case. A window is ``k`` words in a row of an
    item; an item of fewer words is one window, an item without words has none. ``hit`` lists the
    positions of the document's words inside any occurrence of a window, ``items`` the different
    item ids whose windows occur, sorted as text; ``items_sha256`` is the digest of these ids
    joined by commas. Null and empty texts have no words. Items with a null id hit words but
    aren't listed. Repeated rows each give a row. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, hit array<int>, items array<string>"
    none = F.lit(None)
    found = docs.select("doc_id", "text", none.cast("array<int>").alias("hit"), none.cast("array<string>").alias("items"))
    n, blocks = passage_blocks(benchmark, k)
    for i, index in enumerate(blocks):
        more = i + 1 < n
        found = found.mapInArrow(_marking(context.broadcast(index), more), schema + ", text string" * more)
        found = cut_lineage(found) if more else found
    hit, items = F.coalesce("hit", F.array().cast("array<int>")), F.coalesce("items", F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", hit.alias("hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
        "items",
        "hit",
    )


def _without_words(text: str, positions: set) -> str:
    """``text`` without the words at these positions; each cut leaves a line break."""
    words, raw = Words(pa.array([text]), ALPHANUMERIC), text.encode()
    parts, at = [], 0
    for p in sorted(positions):
        if p - 1 not in positions:
            parts.append(raw[at : words.starts[p]])
        at = words.ends[p]
    return b"\n".join([*parts, raw[at:]]).decode()


def _cutting(shared, counted: bool):
    def cut(batches):
        scanner = _Scanner(shared.value)
        for batch in slices(batches):
            hits = scanner.hits(Words(batch.column("text"), ALPHANUMERIC))
            if not hits:
                yield batch
                continue
            texts, keep = batch.column("text").to_pylist(), np.ones(batch.num_rows, dtype=bool)
            for row, (positions, _) in hits.items():
                while positions:  # words that a cut brings together may form a window again
                    texts[row] = _without_words(texts[row], positions)
                    left = Words(pa.array([texts[row]]), ALPHANUMERIC)
                    positions = scanner.hits(left).get(0, (None,))[0]
                keep[row] = len(left.hashes) > 0
            names = batch.schema.names
            batch = batch.set_column(names.index("text"), batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))
            if counted:
                lengths = pa.compute.utf8_length(batch.column("text")).cast(batch.schema.field("n_chars").type)
                changed = np.zeros(batch.num_rows, dtype=bool)
                changed[list(hits)] = True
                lengths = pa.compute.if_else(pa.array(changed), lengths, batch.column("n_chars"))
                batch = batch.set_column(names.index("n_chars"), batch.schema.field("n_chars"), lengths)
            yield batch.filter(pa.array(keep))

    return cut


def cut_passages(docs: DataFrame, benchmark: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every occurrence of a benchmark window cut out of the texts.

    Null and empty texts stay. Documents of which no word is left are dropped; those without occurrences stay as they are,
    whatever their other columns hold. ``n_chars``, where there is one, follows the new text.
    """
    context = docs.sparkSession.sparkContext
    while True:
        n, blocks = passage_blocks(benchmark, k)
        for index in blocks:
            docs = docs.mapInArrow(_cutting(context.broadcast(index), "n_chars" in docs.columns), docs.schema)
            docs = cut_lineage(docs) if n > 1 else docs
        # A cut for one block may bring words of another block's window together.
        if n == 1 or not find_passages(docs, benchmark, k).filter("contaminated").limit(1).count():
            return docs
