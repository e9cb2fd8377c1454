"""Order MinHash fingerprints: how alike two texts are, the order of their parts included.

A text's parts are its words; a word of more than 20 characters, as in scripts without spaces, counts
as its single characters. Every part with the one before it is a k-mer. K-mers that occur again
count as different ones, by the number of their occurrence. Each of the fingerprint's places takes
the smallest two hashes of its share of the k-mers, puts them in the order in which they stand in
the text, and hashes the two together. Two texts agree on a place
if they share these k-mers and have them in the same order, so moved passages lower the likeness,
which plain MinHash doesn't see. That follows the edit distance.

In short texts many places have a share of fewer than two k-mers, which has no order. Such a place
takes the smallest two of all the text's k-mers instead, by a hash of its own.

All steps are column expressions over arrays of numbers, worked out where the texts lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.columns import once
from pageflow.session import cut_lineage

LONGEST_WORD = 20
PLACES = 64
#: The code below looks two k-mers back, so it holds for two only.
PER_PLACE = 2
#: All k-mers of texts up to this number are kept, for places to draw from. Of longer texts, one in ten
#: thousand has a place to fill; it draws from the smallest of each place.
SHORT_KMERS = 1024
#: A number holds 39 bits of a k-mer's hash, of which the first 6 give the place, and its position in
#: 24 bits. (Positions beyond 16 million run over into the hash, alike for equal texts.)
_POSITION_BITS = 24
_PLACE_SHIFT = 63 - 6
_LAST_POSITION = (1 << _POSITION_BITS) - 1
_HASH_BITS = (1 << 63) - 1 - _LAST_POSITION
EMPTY = -1


def _packed(digest: Column, position: Column) -> Column:
    return digest.bitwiseAND(F.lit(_HASH_BITS)) + position


def _kmer(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _place(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_SHIFT)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(_LAST_POSITION))


def _in_order(a: Column, b: Column) -> Column:
    """16 bits of the hash of two k-mers in text order."""
    digest = F.when(_position(a) <= _position(b), F.xxhash64(_kmer(a), _kmer(b))).otherwise(F.xxhash64(_kmer(b), _kmer(a)))
    return F.shiftrightunsigned(digest, 48).cast("int")


def _same_kmer(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b) < 1 << _POSITION_BITS


def _same_place(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b) < 1 << _PLACE_SHIFT


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the fingerprint of ``text`` as ``PLACES`` numbers, all ``EMPTY`` for an empty text."""
    own = rows.columns
    whole = F.coalesce(text, F.lit(""))
    rows = once(rows, _words=F.when(whole == "", F.array().cast("array<string>")).otherwise(F.split(whole, " ")))
    cut = F.flatten(F.transform("_words", lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
    some_long = F.exists("_words", lambda w: F.length(w) > LONGEST_WORD)
    rows = once(rows, _parts=F.when(some_long, cut).otherwise(F.col("_words"))).drop("_words")
    kmers = F.transform("_parts", lambda x, i: _packed(F.xxhash64(x, F.get("_parts", i - 1)), i))
    rows = once(rows, _kmers=F.sort_array(kmers)).drop("_parts")

    # What can matter: the smallest of each place, and k-mers that occur again (equal ones stand
    # together). The latter may hide a smallest one behind them, so the next after them stays too.
    def matters(x: Column, i: Column) -> Column:
        one, two, after = F.get("_kmers", i - 1), F.get("_kmers", i - 2), F.get("_kmers", i + 1)
        among_least = (i < PER_PLACE) | ~_same_place(x, two) | _same_kmer(one, two)
        return (F.size("_kmers") <= SHORT_KMERS) | among_least | _same_kmer(x, one) | _same_kmer(x, after)

    rows = once(rows, _some=F.filter("_kmers", matters)).drop("_kmers")

    def again(x: Column, i: Column) -> Column:
        return (i > 0) & _same_kmer(x, F.get("_some", i - 1))

    # All but the first of equal k-mers get a new hash, by their number.
    starts = F.filter(F.transform("_some", lambda x, i: F.when(~again(x, i), i)), lambda i: i.isNotNull())
    rows = once(rows, _starts=starts)
    numbers = F.transform(
        "_starts", lambda at, k: F.sequence(F.lit(0), F.coalesce(F.get("_starts", k + 1), F.size("_some")) - at - 1)
    )
    rows = once(rows, _numbers=F.flatten(numbers)).drop("_starts")

    def numbered(x: Column, i: Column) -> Column:
        number = F.get("_numbers", i)
        return F.when(number == 0, x).otherwise(_packed(F.xxhash64(_kmer(x), number), _position(x)))

    rows = once(rows, _all=F.sort_array(F.transform("_some", numbered))).drop("_some", "_numbers")
    least = F.filter("_all", lambda x, i: (i < PER_PLACE) | ~_same_place(x, F.get("_all", i - PER_PLACE)))
    rows = once(rows, _least=least)

    def pair_of(x: Column, i: Column) -> Column:
        """The place and its value, at the first of a place's two k-mers; null elsewhere."""
        after = F.get("_least", i + 1)
        first = (i == 0) | (_place(x) != _place(F.get("_least", i - 1)))
        return F.when(first & (_place(after) == _place(x)), F.struct(_place(x).cast("int"), _in_order(x, after)))

    places = F.map_from_entries(F.filter(F.transform("_least", pair_of), lambda e: e.isNotNull()))
    rows = once(rows, _places=places).drop("_least")

    def drawn(place: Column) -> Column:
        """The value of the smallest two of all k-mers by the place's own hash."""
        own = F.transform("_all", lambda x: _packed(F.xxhash64(_kmer(x), place), _position(x)))
        least = F.array(F.slice(F.sort_array(own), 1, PER_PLACE))
        return F.get(F.transform(least, lambda two: _in_order(F.get(two, 0), F.get(two, 1))), 0)

    numbers = F.sequence(F.lit(0), F.lit(PLACES - 1))
    filled = F.transform(numbers, lambda p: F.coalesce(F.element_at("_places", p), drawn(p)))
    filled = F.when(F.size("_all") == 0, F.array_repeat(F.lit(EMPTY), PLACES)).otherwise(filled)
    return once(rows, **{name: filled}).select(*own, name)


def likeness(a: str, b: str) -> Column:
    """The share of places on which two fingerprints agree, from 0 to 1; two empty ones are alike."""
    pairs = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    same = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
    return F.when(F.size(used) == 0, F.lit(1.0)).otherwise(same / F.size(used))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hex digits, four a place; dashes where a place is empty."""
    return F.array_join(F.transform(fingerprint, lambda v: F.when(v == EMPTY, "----").otherwise(F.lpad(F.hex(v), 4, "0"))), "")


def neighbours(rows: DataFrame) -> DataFrame:
    """(doc_id, previous, needed) for each different id: the next smaller id (the largest for the
    smallest), and a quarter of the characters of that id's text.

    Ids are sorted in ranges. Only the last id of each range is looked at across ranges.
    """
    needed = F.max(F.floor(F.length("text") / 4)).cast("int").alias("needed")
    ids = rows.groupBy("doc_id").agg(needed).repartitionByRange("doc_id")
    ranged = cut_lineage(ids.withColumn("own", F.struct("doc_id", "needed")).withColumn("range", F.spark_partition_id()))
    # One row for each range: few, whatever the number of ids.
    last = ranged.groupBy("range").agg(F.max("own").alias("last"))
    lasts = last.agg(F.array_sort(F.collect_list(F.struct("range", "last"))).alias("lasts"))

    def before(x: Column, i: Column) -> Column:
        earlier = F.element_at("lasts", F.when(i == 0, -1).otherwise(i))
        return F.struct(x["range"].alias("range"), earlier["last"].alias("across"))

    across = lasts.select(F.inline(F.transform("lasts", before)))
    within = F.lag("own").over(Window.partitionBy("range").orderBy("doc_id"))
    found = ranged.withColumn("within", within).join(F.broadcast(across), "range")
    previous = F.coalesce("within", "across")
    return found.select("doc_id", previous["doc_id"].alias("previous"), previous["needed"].alias("needed"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of an edited text, and how alike they are.

    The edited text has the last quarter of the document's characters replaced by as many of the
    first characters of the next document, in order of doc_id (or by all it has); the last
    document is followed by the first. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the next
    document, 0 to 1).

    Null texts count as empty; empty texts have empty fingerprints, which are alike. Where a doc_id
    is repeated, each row is compared with the next id's smallest text. Rows with a null doc_id
    are compared with an empty text. Other columns are ignored.
    """
    all_rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = all_rows.filter("doc_id is not null")
    rows = with_fingerprint(known, "text", "_own")
    # Both joins need the rows by doc_id, so texts move once; of the next text, only the part in use moves again.
    start = F.substring("text", F.lit(1), F.col("needed")).alias("_following")
    following = rows.join(neighbours(known), "doc_id").select(F.col("previous").alias("doc_id"), start, F.col("_own").alias("_next"))
    if known.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        following = following.groupBy("doc_id").agg(F.min(F.struct("_following", "_next")).alias("_s")).select("doc_id", "_s.*")
    both = rows.join(following, "doc_id", "left")
    alone = with_fingerprint(all_rows.filter("doc_id is null"), "text", "_own")
    both = both.unionByName(alone, allowMissingColumns=True).withColumn("_following", F.coalesce("_following", F.lit("")))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("_following", F.lit(1), quarter))
    both = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), "_own", "_next", edited.alias("_edited_text"))
    both = with_fingerprint(both, "_edited_text", "_edited")
    blank = F.array_repeat(F.lit(EMPTY), PLACES)
    return both.withColumn("_next", F.coalesce("_next", blank)).select(
        "doc_id",
        "n_chars",
        F.sha2("_edited_text", 256).alias("edited_sha256"),
        as_text("_own").alias("fingerprint"),
        as_text("_edited").alias("edited_fingerprint"),
        likeness("_own", "_edited").alias("near_edited"),
        likeness("_own", "_next").alias("near_next"),
    )
