"""Near-copies: documents whose sets of word runs ("shingles") are nearly the same.

1. Every document gets many universal hash minima of its shingles. Bands of minima that agree
   make two documents candidates; one bit of every minimum is kept to test candidates cheaply.
2. Equal shingle sets count as one. In every band bucket each set is compared with the bucket's
   smallest member; links are confirmed on the full sets.
3. Components of these links are found by large-star and small-star steps. Buckets whose members
   already hang together need no more work. In the others, all members of different components
   are compared, so no link that a band shows is lost. Large buckets are compared block by block,
   in tasks that give out links only, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.components import connected_components
from pageflow.llm.words import SPACED, Words, mix, runs_of_words, slices
from pageflow.session import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Two sets of similarity 0.75 share no band once in 200,000 pairs.
BANDS = 32
BAND_MINIMA = 4
MINIMA = BANDS * BAND_MINIMA
#: Of 128 one-bit minima, two sets of similarity 0.75 differ in 16 on average; a difference of
#: more than 37 is over five standard deviations away.
MOST_DIFFERENT_BITS = 37
#: Buckets up to this size are compared as pairs of rows, larger ones in blocks of so many sets.
SMALL_BUCKET = 32
BLOCK_SETS = 1024
#: Stored steps have no more partitions than this for each core.
TASKS_PER_CORE = 4

_FACTORS = np.random.default_rng(23).integers(0, 2**63, (2, MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHTS = np.random.default_rng(29).integers(0, 2**63, BAND_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CACHED = 1 << 15


def shingle_sets(texts: pa.Array, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted: hashes, and where each text's begin."""
    hashes, row, _ = runs_of_words(Words(texts, SPACED), k)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``MINIMA`` universal hash minima for each set; no set may be empty."""
    out = np.empty((len(bounds) - 1, MINIMA), dtype=np.uint64)
    at = 0
    while at < len(out):  # a few sets at a time, so that the numbers stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CACHED, side="right")) - 1)
        part, starts = hashes[bounds[at] : bounds[to]], bounds[at:to] - bounds[at]
        hashed = np.empty_like(part)
        for j in range(MINIMA):
            np.multiply(part, _FACTORS[0, j], out=hashed)
            np.add(hashed, _FACTORS[1, j], out=hashed)
            out[at:to, j] = np.minimum.reduceat(hashed, starts)
        at = to
    return out >> np.uint64(32)


def _signatures(batches):
    for batch in slices(batches):
        hashes, bounds = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        kept = np.append(bounds[:-1][full], bounds[-1])
        sets = np.zeros(len(sizes), dtype=np.uint64)
        bands = np.zeros((len(full), BANDS), dtype=np.uint64)
        bits = np.zeros((2, len(sizes)), dtype=np.uint64)
        if len(full):
            sets[full] = mix(np.add.reduceat(mix(hashes), kept[:-1]) + sizes[full].astype(np.uint64))
            least = minima(hashes, kept)
            grouped = least.reshape(len(full), BANDS, BAND_MINIMA)
            bands = mix((grouped * _WEIGHTS).sum(axis=2, dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64))
            packed = np.packbits((least & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
            bits[:, full] = packed.T
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes.astype(np.int64)),
                pa.array(sets.view(np.int64), mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64))),
                pa.array(bits[0].view(np.int64)),
                pa.array(bits[1].view(np.int64)),
            ],
            names=["doc_id", "text_key", "n_shingles", "set_id", "bands", "bits_a", "bits_b"],
        )


def _full_sets(batches):
    for batch in slices(batches):
        hashes, bounds = shingle_sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), lists], names=["set_id", "shingles"])


def _bits_agree(a: str, b: str):
    different = F.bit_count(F.col(f"{a}bits_a").bitwiseXOR(F.col(f"{b}bits_a"))) + F.bit_count(
        F.col(f"{a}bits_b").bitwiseXOR(F.col(f"{b}bits_b"))
    )
    return different <= MOST_DIFFERENT_BITS


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sets that are similar enough on their full shingles."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    sizes = F.size("_a") + F.size("_b")
    compared = pairs.join(one, "a").join(other, "b").select("a", "b", shared.alias("shared"), sizes.alias("sizes"))
    return compared.filter(100 * F.col("shared") >= SIMILAR_PERCENT * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _links_in_block(table: pa.Table) -> pa.Table:
    """Links between sets of different components, no more than it takes to join these."""
    lists = table.column("shingles").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ids, groups = table.column("set_id").to_numpy(), table.column("component").to_numpy().copy()
    owners, n = np.repeat(np.arange(len(ids)), sizes), len(ids)
    codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    holders = owners[np.argsort(codes, kind="stable")]  # the sets that hold each shingle, one after the other
    counts = np.bincount(codes)
    starts, bounds, found = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes, []
    for i in range(n):
        own = codes[bounds[i] : bounds[i] + sizes[i]]
        each = counts[own]
        at = np.repeat(starts[own] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        shared = np.bincount(holders[at], minlength=n)
        similar = 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes - shared)
        linked = np.flatnonzero(similar & (groups != groups[i]))
        joined, first = np.unique(groups[linked], return_index=True)
        linked = linked[first]
        groups[np.isin(groups, joined)] = groups[i]
        found.append((np.full(len(linked), ids[i]), ids[linked]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare all members of each bucket: any two of its blocks meet in a task of their own."""
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"), F.col("other")
    placed = members.select("band", "set_id", "component", blocks.alias("blocks")).withColumn("own", own)
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = [F.col("band"), F.least("own", other).alias("low"), F.greatest("own", other).alias("high")]
    rows = meeting.select(*keys, "set_id", "component").join(sets, "set_id")
    return rows.groupBy("band", "low", "high").applyInArrow(_links_in_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that the document is linked with, over any number of
    links, itself included; ``kept`` marks the document that has it. Two documents are linked if
    their 5-word shingle sets have a similarity of 0.75 or more. A text of one to four words is
    one shingle. Empty and null texts have no shingles and are linked with nothing. Repeated rows
    each give a row; rows that repeat a doc_id may all be kept. A null doc_id takes part in links
    but is a component's id only where there is no other. Other columns of ``docs`` are ignored.
    """
    key_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = cut_lineage(
        keyed.mapInArrow(
            _signatures,
            f"doc_id {key_type}, text_key long, n_shingles long, set_id long, bands array<long>, bits_a long, bits_b long",
        )
    )
    nodes = signed.filter("set_id is not null").groupBy("set_id").agg(
        F.first("bands").alias("bands"), F.first("bits_a").alias("bits_a"), F.first("bits_b").alias("bits_b")
    )
    # Every set meets its buckets by id alone, in one shuffle; only sets that share a bucket bring their bits.
    placed = nodes.select("set_id", F.explode("bands").alias("band")).repartition("band")
    buckets = (
        placed.groupBy("band")
        .agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
        .filter("hub != last")
        .drop("last")
    )
    members = cut_lineage(placed.join(buckets, "band").join(nodes.select("set_id", "bits_a", "bits_b"), "set_id"), TASKS_PER_CORE)

    # One text for each set in a bucket gives the set in full.
    ids = members.select("set_id").distinct()
    sources = (
        signed.join(ids, "set_id")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("source"))
        .select("set_id", F.col("source.doc_id").alias("_id"), F.col("source.text_key").alias("_key"))
    )
    sets = cut_lineage(
        keyed.join(sources, keyed["doc_id"].eqNullSafe(sources["_id"]) & (keyed["text_key"] == sources["_key"]))
        .select("set_id", "text")
        .mapInArrow(_full_sets, "set_id long, shingles array<long>")
        .dropDuplicates(["set_id"]),
        TASKS_PER_CORE,
    )

    hub_bits = members.filter("set_id = hub").select("hub", F.col("bits_a").alias("hub_bits_a"), F.col("bits_b").alias("hub_bits_b"))
    near_hubs = (
        members.filter("set_id != hub")
        .select("set_id", "hub", "bits_a", "bits_b")
        .distinct()
        .join(hub_bits.dropDuplicates(["hub"]), "hub")
        .filter(_bits_agree("", "hub_"))
    )
    links = cut_lineage(_confirmed(near_hubs.select(F.col("set_id").alias("a"), F.col("hub").alias("b")), sets), TASKS_PER_CORE)
    found = connected_components(links, "a", "b")

    # What the hubs left apart: candidates in the same bucket, but not yet in one component.
    placed = members.join(found, members["set_id"] == found["node"], "left").select(
        "band", "set_id", "hub", "bits_a", "bits_b", F.coalesce("component", "set_id").alias("component")
    )
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members")
    )
    placed = cut_lineage(placed.join(mixed.filter("x != y").select("band", "members"), "band"), TASKS_PER_CORE)
    small = placed.filter(F.col("members") <= SMALL_BUCKET)
    one, other = small.alias("one"), small.alias("other")
    rest = (
        one.join(
            other,
            (F.col("one.band") == F.col("other.band"))
            & (F.col("one.component") < F.col("other.component"))
            & _bits_agree("one.", "other."),
        )
        .filter("one.set_id != one.hub and other.set_id != one.hub")
        .select(F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b"))
        .distinct()
    )
    large = _links_in_blocks(placed.filter(F.col("members") > SMALL_BUCKET), sets)
    more = cut_lineage(_confirmed(rest, sets).union(large), TASKS_PER_CORE)
    found = connected_components(found.union(more), "node", "component")  # found components are links already

    labels = (
        signed.filter("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("least"))
        .join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    names = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = labels.join(names, "component").select("set_id", "component_id")
    return (
        signed.join(labels, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without near-copies: of each group the document with the smallest doc_id stays.

    All columns are kept. Documents with a null doc_id and empty texts stay.
    """
    gone = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
