"""Hard negatives: for an anchor and a row of its label, rows of other labels that score almost as high.

Scores are exact inner products of whole numbers, worked out by table lookups. The components of an
anchor are taken in groups of eight. For each group a table holds the sums of all 256 subsets. A
candidate's components are stored as bit planes: one byte holds one bit of eight components, and
so is the place in the table of what that bit adds to the score. The planes' sums are shifted and
added up. A table holds the sums of many anchors side by side, so one lookup serves them all.

Anchors go to the tasks in blocks of a bounded number. For each block, the candidates pass by twice
where they lie: first to find each anchor's positives, then the negatives in the range of scores
that the positives set. A task hands on only its best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.session import cut_lineage
from pageflow.sources.tables import spread

#: Anchors that every task holds at once.
ANCHORS_AT_ONCE = 50_000
#: Candidates that are packed and scored together, and the anchors whose tables are made at a time.
PACKED_ROWS = 2048
TABLE_ANCHORS = 128
PACKED = "ids binary, labels binary, anchor binary, planes binary, n_planes int"


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers (rows x components, a multiple of 8) as (planes, rows, bytes); the last plane is the sign."""
    highest = int(max(numbers.max(initial=0), -(numbers.min(initial=0) + 1)))
    return np.stack([np.packbits((numbers >> b) & 1, axis=1, bitorder="little") for b in range(highest.bit_length() + 1)])


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``bit_planes`` took apart."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    worth = [1 << b for b in range(len(planes) - 1)] + [-(1 << (len(planes) - 1))]
    return np.tensordot(np.array(worth, dtype=np.int64), bits, 1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums of its 256 subsets for all anchors: (groups, 256, anchors)."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), dtype=anchors.dtype)
    for d in range(8):
        sums[:, 1 << d : 2 << d] = sums[:, : 1 << d] + parts[:, d, None]
    return sums


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of all candidates and anchors: (candidates, anchors)."""
    total = np.zeros((planes.shape[1], tables.shape[2]), dtype=tables.dtype)
    for b in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, places in zip(tables, planes[b].T):
            total += table[places]
        if b == len(planes) - 1:
            np.negative(total, out=total)
    return total


def _score_type(anchors: np.ndarray, planes: np.ndarray) -> type:
    """The smallest type that holds every score."""
    most = int(np.abs(anchors).max(initial=0)) * anchors.shape[1] << len(planes)
    if most >= 1 << 62:
        raise ValueError("vector components are too large for exact scores")
    return np.int32 if most < 1 << 30 else np.int64


def _matrix(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """``values`` of all lists as rows, filled up with zeros to a multiple of eight."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = -(-max(int(lengths.max(initial=0)), 1) // 8) * 8
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _pack(scale: int):
    """Turns rows into blocks of candidates, each by ascending vec_id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PACKED_ROWS) for b in batches for at in range(0, b.num_rows, PACKED_ROWS)):
            ids, labels, anchor = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "is_anchor"))
            lists = batch.column("embedding")
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            if np.abs(values).max(initial=0) >= 1 << 31:
                raise ValueError("vector components are too large for exact scores")
            order = np.argsort(ids)
            planes = bit_planes(_matrix(lists, values)[order])
            parts = [ids[order], labels[order], anchor[order], planes]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x.tobytes()], pa.binary()) for x in parts), pa.array([len(planes)], pa.int32())],
                names=["ids", "labels", "anchor", "planes", "n_planes"],
            )

    return pack


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "labels"))
            planes = np.frombuffer(row["planes"], dtype=np.uint8).reshape(row["n_planes"], len(ids), -1)
            yield ids, labels, np.frombuffer(row["anchor"], dtype=bool), planes


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, labels, anchor, planes in _unpacked(batches):
        numbers = from_planes(planes[:, anchor])
        arrays = [pa.array(ids[anchor]), pa.array(labels[anchor]), pa.array(list(numbers.astype(np.int32)), pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["anchor_id", "label", "numbers"])


class _Best:
    """The highest scores met so far and their ids, ``k`` for each of ``n`` lists; of equal scores, the smaller id."""

    def __init__(self, n: int, k: int):
        self.least = np.iinfo(np.int64).min
        self.scores, self.ids = np.full((n, k), self.least), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, lists: slice, found: np.ndarray, ids: np.ndarray) -> None:
        """``found``: a row of scores for each list, for candidates in ascending order of id. It is changed."""
        least, every = np.iinfo(found.dtype).min, np.arange(len(found))
        values, names = [self.scores[lists]], [self.ids[lists]]
        for _ in range(min(self.scores.shape[1], found.shape[1])):
            at = found.argmax(1)
            best = found[every, at]
            values.append(np.where(best == least, self.least, best.astype(np.int64))[:, None])
            names.append(np.where(best == least, np.iinfo(np.int64).max, ids[at])[:, None])
            found[every, at] = least
        values, names = np.concatenate(values, 1), np.concatenate(names, 1)
        order = np.lexsort((names, ~values))[:, : self.scores.shape[1]]
        self.scores[lists], self.ids[lists] = (np.take_along_axis(x, order, 1) for x in (values, names))


def _padded(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Anchors as long as the candidates: missing components count as zero."""
    width = planes.shape[2] * 8
    return np.pad(anchors[:, :width], ((0, 0), (0, max(width - anchors.shape[1], 0))))


def _find_positives(shared, k: int):
    def find(batches):
        ids, labels, numbers = shared.value  # by ascending label
        best = _Best(len(ids), k)
        for others, their_labels, _, planes in _unpacked(batches):
            own = _padded(numbers, planes)
            own = own.astype(_score_type(own, planes))
            for label in np.intersect1d(labels, their_labels):
                same = np.flatnonzero(their_labels == label)
                first, last = np.searchsorted(labels, [label, label + 1])
                for at in range(first, last, TABLE_ANCHORS):
                    lists = slice(at, min(at + TABLE_ANCHORS, last))
                    found = np.ascontiguousarray(scores(planes[:, same], subset_sums(own[lists])).T)
                    found[ids[lists, None] == others[same]] = np.iinfo(found.dtype).min
                    best.add(lists, found, others[same])
        list_, place = np.nonzero(best.scores != best.least)
        arrays = [ids[list_], best.ids[list_, place], best.scores[list_, place]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["anchor_id", "positive_id", "positive_score"])

    return find


def _find_negatives(shared, k: int):
    def find(batches):
        # Positives, and the range of scores that each of them sets, have a row for each anchor.
        ids, labels, numbers, positives, their_scores, lowest, highest = shared.value
        best = [_Best(len(ids), k) for _ in range(positives.shape[1])]
        for others, their_labels, _, planes in _unpacked(batches):
            own = _padded(numbers, planes)
            own = own.astype(_score_type(own, planes))
            for at in range(0, len(ids), TABLE_ANCHORS):
                lists = slice(at, min(at + TABLE_ANCHORS, len(ids)))
                found = np.ascontiguousarray(scores(planes, subset_sums(own[lists])).T)
                least = np.iinfo(found.dtype).min
                found[labels[lists, None] == their_labels] = least
                for j, own_best in enumerate(best):
                    fits = (found >= lowest[lists, j, None]) & (found <= highest[lists, j, None])
                    own_best.add(lists, np.where(fits, found, least), others)
        for j, own_best in enumerate(best):
            list_, place = np.nonzero(own_best.scores != own_best.least)
            arrays = [ids[list_], positives[list_, j], own_best.ids[list_, place], their_scores[list_, j], own_best.scores[list_, place]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return find


def _first(found: DataFrame, of: list[str], kind: str, k: int) -> DataFrame:
    """The ``k`` highest-scoring rows for each value of ``of``, numbered by ``rank``; of equal scores, the smaller id."""
    order = Window.partitionBy(*of).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _for_anchors(packed: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """The hard negatives of one block of anchors."""
    context = packed.sparkSession.sparkContext
    lists = anchors.column("numbers").combine_chunks()
    labels = anchors.column("label").to_numpy()
    order = np.argsort(labels, kind="stable")
    ids, labels = anchors.column("anchor_id").to_numpy()[order], labels[order]
    numbers = _matrix(lists, lists.flatten().to_numpy(zero_copy_only=False))[order].astype(np.int32)
    found = packed.mapInArrow(
        _find_positives(context.broadcast((ids, labels, numbers)), positives), "anchor_id long, positive_id long, positive_score long"
    )
    table = _first(found, ["anchor_id"], "positive", positives).toArrow()
    by_id = np.argsort(ids)
    row = by_id[np.searchsorted(ids[by_id], table.column("anchor_id").to_numpy())]
    place = row, table.column("rank").to_numpy() - 1
    names, their_scores = np.zeros((2, len(ids), positives), dtype=np.int64)
    lowest, highest = np.ones_like(names), np.zeros_like(names)  # nothing fits where there is no positive
    names[place], their_scores[place] = table.column("positive_id").to_numpy(), table.column("positive_score").to_numpy()
    lowest[place], highest[place] = -(-percent[0] * their_scores[place] // 100), percent[1] * their_scores[place] // 100
    shared = context.broadcast((ids, labels, numbers, names, their_scores, lowest, highest))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = packed.mapInArrow(_find_negatives(shared, negatives), schema)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(columns)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    scale: int = 256,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within a range of scores.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` says which of them are anchors. Each
    component x counts as floor(``scale`` * x). An anchor's positives are its ``positives``
    highest-scoring other rows of the same label. A negative's score must lie between the two
    ``percent`` of the positive's. Equal scores are ordered by vec_id.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Rows with a null id, label, vector or component, or with a component that is not finite, take no
    part. Of rows with the same vec_id, the one with the smallest label and vector counts. Shorter
    vectors count as if zeros followed. Components too large for exact 64-bit scores fail the job.
    Other columns are ignored.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    label = F.col("label").cast("long").alias("label")
    row = F.struct(label, F.col("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")
    packed = spread(cut_lineage(rows.mapInArrow(_pack(scale), PACKED)), 1.0)
    anchors = packed.mapInArrow(_anchors, "anchor_id long, label long, numbers array<int>")
    n = anchors.count() // ANCHORS_AT_ONCE + 1
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(n))
    found = [_for_anchors(packed, anchors.filter(block == i).toArrow(), positives, negatives, percent) for i in range(n)]
    return reduce(DataFrame.unionAll, [cut_lineage(part) for part in found]) if n > 1 else found[0]
