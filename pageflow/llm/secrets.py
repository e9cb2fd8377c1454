"""Credentials left in texts: known forms, and strings too random to be words.

Known forms are found by patterns. Besides, every long run of letters, digits and signs with
letters in it is a candidate: a window slides over it, the counts of its characters are kept up to
date as one enters and one leaves, and the highest Shannon entropy of a window decides. The fewer
characters an alphabet has, the less entropy its random strings carry, so each has its own limit.
Words written together reach the entropy of random letters, but have more vowels: candidates
without digits must also be poor in vowels. Candidates on the allow-list (sample keys, counted-up
digits) are passed over.

All steps are column expressions: texts are scanned where they lie, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.columns import once

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
ACCESS_KEY = r"(AKIA[A-Z0-9]{16,})"
HEX_KEY = r"([0-9a-f]{24,})"
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
#: Candidates that contain one of these are no secrets.
ALLOWED = r"(?i)example|sample|dummy|placeholder|0123456789|abcdefgh|(.)\1{7}"
WINDOW = 20
#: Least entropy in bits a character, over a window of 20, by the characters a candidate consists of.
#: About one in a hundred random strings of 20 characters stays below.
LEAST_ENTROPY = {
    "^[0-9a-fA-F]+$": 2.9,
    "^([a-z]+|[A-Z]+)$": 3.2,
    "^([a-z0-9]+|[A-Z0-9]+)=*$": 3.35,
    "^[A-Za-z]+$": 3.55,
    "[a-z].*[A-Z]|[A-Z].*[a-z]": 3.6,
}
#: For letters of one case with signs between them: paths and titles in links, rather than keys.
SIGNS_ENTROPY = 3.8
#: Of random letters a fifth are vowels, of words more than a third.
MOST_VOWELS = 0.25
KINDS = ("assign", "access", "hex", "entropy")


def _spans(kind: str) -> Column:
    """Every match of a kind as (start, rank, stop, found), in code points, from what lies between the matches."""
    empty = F.array().cast("array<struct<start:int,rank:int,stop:int,found:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop"), part["found"].alias("found"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    parts = F.filter(
        F.arrays_zip(F.col(f"_{kind}_gaps").alias("gap"), F.col(f"_{kind}").alias("found")), lambda x: x["found"].isNotNull()
    )
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row of an ASCII text."""
    codes = F.transform(F.split(text, ""), F.ascii)

    def slide(state: Column, code: Column) -> Column:
        full = F.size(state["inside"]) == window
        leaving = F.when(full, state["inside"][0]).otherwise(F.lit(-1))
        entering = F.element_at(state["counts"], code + 1)
        after = state["sum"] - _weight(entering) + _weight(entering + 1)
        # The one that leaves is counted after the one that enters, which may be the same character.
        there = F.when(full, F.element_at(state["counts"], leaving + 1) + (leaving == code).cast("int")).otherwise(F.lit(1))
        after = after - _weight(there) + _weight(there - 1)
        counts = F.transform(state["counts"], lambda n, i: n + (i == code).cast("int") - (i == leaving).cast("int"))
        inside = F.concat(F.when(full, F.slice(state["inside"], 2, window)).otherwise(state["inside"]), F.array(code))
        entropy = F.log2(F.lit(float(window))) - after / window
        best = F.when(F.size(inside) == window, F.greatest(state["best"], entropy)).otherwise(state["best"])
        return F.struct(inside.alias("inside"), counts.alias("counts"), after.alias("sum"), best.alias("best"))

    start = F.struct(
        F.array().cast("array<int>").alias("inside"),
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(0.0).alias("best"),
    )
    return F.aggregate(codes, start, slide, lambda state: state["best"])


def _random(found: Column) -> Column:
    limit = F.coalesce(*[F.when(found.rlike(of), least) for of, least in LEAST_ENTROPY.items()], F.lit(SIGNS_ENTROPY))
    letters, vowels = (F.length(F.regexp_replace(found, f"(?i)[^{x}]", "")) for x in ("a-z", "aeiou"))
    words = ~found.rlike("[0-9]") & (vowels > MOST_VOWELS * letters)
    scored = (letters > 0) & ~words & ~found.rlike(ALLOWED)
    return F.when(scored, highest_entropy(found) >= limit).otherwise(F.lit(False))


def _has_value(span: Column) -> Column:
    return F.length(F.regexp_extract(span["found"], ASSIGNMENT, 2)) >= LEAST_VALUE


def _apart(span: Column) -> Column:
    """Whether no secret of a known form overlaps the span."""
    return ~F.exists("base", lambda b: (b["start"] < span["stop"]) & (span["start"] < b["stop"]))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_entropy.

    ``spans`` lists kind:start:end of every secret, in code points with the end left out, by start
    and then kind; ``base_sha256`` is the digest of that list without the kind ``entropy``. An
    assignment needs a value of six characters or more. Entropy adds only candidates that no other
    secret overlaps. Null texts count as empty; repeated rows each give a row; other columns are
    ignored.
    """
    patterns = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX_KEY, "entropy": CANDIDATE}
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    scanned = {f"_{kind}": F.regexp_extract_all("_text", F.lit(p), 0) for kind, p in patterns.items()}
    rows = once(rows, **scanned)
    gaps = {
        f"_{kind}_gaps": F.when(F.size(f"_{kind}") > 0, F.split("_text", p, -1)).otherwise(F.array().cast("array<string>"))
        for kind, p in patterns.items()
    }
    rows = once(rows, **gaps).drop("_text")
    rows = once(rows, **{kind: _spans(kind) for kind in KINDS}).select("doc_id", *KINDS)
    rows = once(rows, base=F.array_sort(F.concat(F.filter("assign", _has_value), F.col("access"), F.col("hex"))))
    rows = once(rows.select("doc_id", "base", "entropy"), more=F.filter("entropy", lambda s: _apart(s) & _random(s["found"])))
    return rows.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("base", "more"))).alias("spans"),
        F.size("more").cast("long").alias("n_entropy"),
    )
