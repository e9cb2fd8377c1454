"""A factorization machine over hashed terms: a text classifier that learns pairs of terms.

A text's score is a bias, a weight for each of its terms, and for each pair of terms the product
of two short vectors. The sum over all pairs takes linear time:
``sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2)``.

Terms are the distinct words of the whole text and their first letters, which inflected forms
share, hashed into slots; and optionally the text's structure: its length, its shares of digits,
marks and blanks, its repeated words and marks, the length of its words, each as one of a few
levels.

Words that say nothing alone may say much together, so every term that enough documents have is
learnt. What keeps the others from being learnt by heart is decay: the less a term's documents differ
between the labels, the more its weight and its vector are drawn to zero.

Training reads a bounded sample of labelled rows, whose terms come to the driver; scoring runs
over all rows where they lie, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.words import ALPHANUMERIC, Words, mix, slices

SLOTS = 1 << 18
#: Labelled rows that a model learns from, at most.
SAMPLE_ROWS = 8000
FACTORS = 4
#: Gradient steps, and the rows that each of them reads.
STEPS = 300
STEP_ROWS = 500
DECAY = 1e-5
#: Further decay of the weights and the vectors of terms that don't tell the labels apart alone.
CHANCE_DECAY = (0.03, 0.002)
#: Terms with a chi-squared up to this get all of the further decay, others less by its square.
CHANCE_CHI_SQUARED = 10.0
#: Terms that fewer documents of the sample have are left out: they would only be learnt by heart.
LEAST_DOCUMENTS = 4

_LEVELS = 16
_MEASURES = 11
#: Bytes at the start of a word that count as its stem.
STEM_BYTES = (4, 5)


def _byte_kinds() -> np.ndarray:
    """For each byte: 0 letter, 1 digit, 2 blank, 3 line break, 4 sentence mark, 5 other mark, 6 beyond ASCII."""
    kinds = np.full(256, 5, dtype=np.uint8)
    for kind, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\r\n", b".,;:!?'\"-()", b"", bytes(range(128, 256))]):
        kinds[list(members)] = kind
    return kinds


def _structure(words: Words) -> np.ndarray:
    """The structure of each text, as one slot for each measure."""
    n, counts, sizes = len(words.rows) - 1, np.diff(words.rows), np.diff(words.offsets)
    full = np.flatnonzero(sizes)
    measures = np.zeros((n, _MEASURES))
    kinds = _byte_kinds()[words.data]
    for kind in range(1, 7):
        if len(full):
            share = np.add.reduceat(kinds == kind, words.offsets[:-1][full], dtype=np.int64) / sizes[full]
            measures[full, kind - 1] = np.sqrt(share) * 1.5
    measures[:, 6] = np.log2(counts + 1) / 16
    measures[:, 7] = np.bincount(words.row_of_each(), words.ends - words.starts, n) / np.maximum(counts, 1) / 16
    measures[:, 8] = np.sqrt(sizes / np.maximum(counts, 1) / 32)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.row_of_each()[1:] == words.row_of_each()[:-1])
    measures[:, 9] = np.sqrt(np.bincount(words.row_of_each()[1:][again], minlength=n) / np.maximum(counts, 1))
    doubled = np.zeros(len(kinds), dtype=bool)
    doubled[1:] = (kinds[1:] == 5) & (words.data[1:] == words.data[:-1])
    if len(full):
        measures[full, 10] = np.sqrt(np.add.reduceat(doubled, words.offsets[:-1][full], dtype=np.int64) / sizes[full]) * 2
    levels = np.minimum((measures * _LEVELS).astype(np.int64), _LEVELS - 1)
    return SLOTS + np.arange(_MEASURES) * _LEVELS + levels


def _stems(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first bytes of all words that are longer, as (text, slot)."""
    longer = np.flatnonzero(words.ends - words.starts > size)
    packed = np.full(len(longer), size, dtype=np.uint64)
    for j in range(size):
        packed = (packed << np.uint64(8)) | words.data[words.starts[longer] + j]
    return words.row_of_each()[longer], (mix(packed) % np.uint64(SLOTS)).astype(np.int64)


def terms(texts: pa.Array, structure: bool, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text as (text, slot) pairs in the order of the texts.

    ``known``: flags of the slots that matter; others are left out.
    """
    words = Words(texts, ALPHANUMERIC)
    found = [(words.row_of_each(), (words.hashes % np.uint64(SLOTS)).astype(np.int64))]
    row, slot = (np.concatenate(x) for x in zip(*found, *(_stems(words, size) for size in STEM_BYTES)))
    if known is not None:
        keep = known[slot]
        slot, row = slot[keep], row[keep]
    pairs = row * (SLOTS + _MEASURES * _LEVELS) + slot
    if structure:
        own = _structure(words) + np.arange(len(texts))[:, None] * (SLOTS + _MEASURES * _LEVELS)
        own = own.reshape(-1) if known is None else own[known[own % (SLOTS + _MEASURES * _LEVELS)]]
        pairs = np.concatenate([pairs, own.reshape(-1)])
    return np.divmod(np.unique(pairs), SLOTS + _MEASURES * _LEVELS)


def _sums(row: np.ndarray, slot: np.ndarray, n: int, weights: np.ndarray, vectors: np.ndarray):
    """For ``n`` texts: the linear part, and the sums of each factor over the terms."""
    linear = np.bincount(row, weights[slot], n)
    return linear, np.stack([np.bincount(row, v[slot], n) for v in vectors]), np.bincount(row, (vectors**2).sum(0)[slot], n)


def _scale(row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """What a term and a pair of terms count in each text: less in a long one, so that length alone doesn't decide.

    The sum over pairs grows with the number of terms far faster than that over terms, so it is
    divided by that number itself.
    """
    size = np.maximum(np.bincount(row, minlength=n), 1)
    return size**-0.25, 1 / size


def _logits(model: dict, row: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
    linear, factors, squares = _sums(row, slot, n, model["weights"], model["vectors"])
    single, double = _scale(row, n)
    return model["bias"] + single * linear + 0.5 * double * ((factors**2).sum(0) - squares)


def _chance(row: np.ndarray, slot: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """For each term, from 0 to 1, how well chance explains that its share of documents differs between the labels."""
    with_term, n, ones = np.bincount(slot, minlength=size), max(len(labels), 1), labels.sum()
    expected = with_term * ones / n
    spread = expected * (1 - ones / n) * (1 - with_term / n)
    chi_squared = (np.bincount(slot, labels[row], size) - expected) ** 2 / np.maximum(spread, 1e-9)
    return np.minimum(1, (CHANCE_CHI_SQUARED / np.maximum(chi_squared, 1e-9)) ** 2)


def fit(row: np.ndarray, slot: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> dict:
    """Learn from the terms of labelled texts (0 or 1) by gradient steps, each over some of the texts in turn."""
    n, size = len(labels), SLOTS + _MEASURES * _LEVELS
    single, double = _scale(row, n)
    used = np.flatnonzero(np.bincount(slot, minlength=size) >= LEAST_DOCUMENTS)
    chance, m = _chance(row, slot, labels, size)[used], len(used)
    place = np.full(size, -1)
    place[used] = np.arange(m)
    keep = place[slot] >= 0
    row, slot = row[keep], place[slot[keep]]
    parts, turns = [], max(round(n / STEP_ROWS), 1)
    for turn in range(turns):
        own = row % turns == turn
        parts.append((row[own] // turns, slot[own], labels[turn::turns], single[turn::turns], double[turn::turns]))
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    start = np.random.default_rng(3).normal(0, 0.05, FACTORS * m)
    values = np.concatenate([[np.log(share / (1 - share))], np.zeros(m), start])
    decay = np.concatenate([[0], DECAY + CHANCE_DECAY[0] * chance, np.tile(DECAY + CHANCE_DECAY[1] * chance, FACTORS)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if n else 1):
        row, slot, truth, x, x_pair = parts[step % turns]
        weights, vectors = values[1 : m + 1], values[m + 1 :].reshape(FACTORS, m)
        linear, factors, squares = _sums(row, slot, len(truth), weights, vectors)
        logits = values[0] + x * linear + 0.5 * x_pair * ((factors**2).sum(0) - squares)
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - truth) / len(truth)
        own = error * x_pair
        pull = np.bincount(slot, own[row], m)
        slopes = [np.bincount(slot, (own * f)[row], m) - pull * v for f, v in zip(factors, vectors)]
        slope = np.concatenate([[error.sum()], np.bincount(slot, (error * x)[row], m), *slopes]) + decay * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
    weights, vectors = np.zeros(size, dtype=np.float32), np.zeros((FACTORS, size), dtype=np.float32)
    weights[used], vectors[:, used] = values[1 : m + 1], values[m + 1 :].reshape(FACTORS, m)
    known = np.zeros(size, dtype=bool)
    known[used] = True
    return {"bias": float(values[0]), "weights": weights, "vectors": vectors, "known": known}


def _different(row: np.ndarray, slot: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One text for each label of each group of copies, told by four hash minima of their terms.

    Copies would make every word they share look as telling as the label itself. Copies with
    different labels tell most: only the words that changed can explain the label.
    """
    filled, starts = np.unique(row, return_index=True)
    least = np.zeros((len(labels), 5), dtype=np.uint64)
    least[:, 4] = labels
    for j in range(4 if len(row) else 0):
        least[filled, j] = np.minimum.reduceat(mix(slot.astype(np.uint64) + np.uint64((j + 1) << 32)), starts)
    return np.sort(np.unique(least, axis=0, return_index=True)[1])


def _to_terms(structure: bool):
    def convert(batches):
        for batch in slices(batches):
            row, slot = terms(batch.column("text"), structure)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(slot.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], names=["label", "terms"])

    return convert


def train(labelled: DataFrame, structure: bool = False, sample_rows: int = SAMPLE_ROWS) -> dict:
    """A model from rows of ``text`` and ``label`` (0 or 1).

    At most ``sample_rows`` rows are learnt from: those whose text has the smallest hash, so that
    the same rows give the same model. Rows with a null text or label are left out. Without rows,
    the model gives every text the same score.
    """
    rows = labelled.select("text", F.col("label").cast("int")).filter("text is not null and label is not null")
    sample = rows.mapInArrow(_to_terms(structure), "label int, terms array<int>")
    table = sample.orderBy(F.xxhash64("terms")).limit(sample_rows).toArrow()
    lists = table.column("terms").combine_chunks()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    slot = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    labels = table.column("label").to_numpy().astype(np.float64)
    kept = _different(row, slot, labels)
    place = np.full(len(lists), -1)
    place[kept] = np.arange(len(kept))
    own = place[row] >= 0
    return fit(place[row[own]], slot[own], labels[kept]) | {"structure": structure}


def probabilities(model: dict, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 for each text; a null text counts as empty."""
    row, slot = terms(texts, model["structure"], model["known"])
    return 1 / (1 + np.exp(-np.clip(_logits(model, row, slot, len(texts)), -500, 500)))


def score(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id and score (the probability of label 1) for every document; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in slices(batches):
            found = probabilities(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def keep_below(docs: DataFrame, model: dict, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(probabilities(shared.value, batch.column("text")) < threshold))

    return docs.mapInArrow(kept, docs.schema)
