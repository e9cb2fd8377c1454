"""Quality rules as a cascade: a document is rejected by the first rule it fails.

Which documents are rejected doesn't depend on the order of the rules; the work does. So every
rule is first timed on a sample, where the share of documents it rejects is counted too. The rules
then run in order of rejections for the time they take: cheap ones that reject much come first, and
expensive ones only see what the others let through.

The counts that the rules build on (words, symbols, repeated lines and words) are worked out once
for every document. All steps are column expressions, without a shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.columns import once

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW_WORDS = 3
LEAST_WORDS = 50
#: Documents that the rules are timed on. Only the order of the rules depends on them.
SAMPLE_ROWS = 1000

#: For each rule, what a document that fails it looks like, from the columns of ``measured``.
RULES: dict[str, Callable[[], Column]] = {
    "word length": lambda: ~F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words")),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.size("lines"),
    "capitals": lambda: 2 * F.length(F.regexp_replace("text", r"\P{Lu}+", "")) > F.col("word_chars"),
    "doubled marks": lambda: 10 * F.regexp_count("text", F.lit("[!?]{2,}")) > F.col("n_words"),
    "words without letters": lambda: 5 * F.size(F.filter("words", lambda w: ~w.rlike(r"\p{L}"))) > F.col("n_words"),
    "list items": lambda: 10 * F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•]"))) > 9 * F.size("lines"),
    "unfinished lines": lambda: 10 * F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))) > 3 * F.size("lines"),
}


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words inside windows that occur twice or more in ``words``.

    Equal windows are brought together by sorting their hashes, each with the window's position in
    its lowest bits, and then compared word by word. Neighbours are paired by shifted arrays, which
    costs far less than looking them up one by one.
    """
    own = rows.columns
    rows = once(rows, _keys=F.transform("words", lambda w: F.xxhash64(w)), _bits=F.length(F.bin(F.size("words"))))
    n = F.greatest(F.size("_keys") - (WINDOW_WORDS - 1), F.lit(0))
    keys = F.slice("_keys", 1, n)
    for j in range(1, WINDOW_WORDS):
        keys = F.zip_with(keys, F.slice("_keys", j + 1, n), lambda a, b: F.xxhash64(a, b))

    def packed(key: Column, i: Column) -> Column:
        return F.call_function("shiftleft", key, F.col("_bits")).bitwiseOR(i.cast("long"))

    positions = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    rows = once(rows, _sorted=F.sort_array(F.transform(keys, packed)), _positions=positions).drop("_keys")

    def pair(x: Column, after: Column) -> Column:
        """The positions of a window and the next in the list if they are equal, else null."""
        a, b = (v.bitwiseAND(F.col("_positions")).cast("int") for v in (x, after))
        same = F.call_function("shiftrightunsigned", x.bitwiseXOR(after), F.col("_bits")) == 0
        for j in range(WINDOW_WORDS):
            same = same & (F.get("words", a + j) == F.get("words", b + j))
        return F.when(same, F.array(a, b))

    pairs = F.filter(F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")), pair), lambda x: x.isNotNull())
    rows = once(rows, _at=F.sort_array(F.array_distinct(F.flatten(pairs))))
    # A window covers its words up to where the next repeated window begins.
    covered = F.transform("_at", lambda p, i: F.least(F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.select(*own, total.alias("n_repeat_words"))


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text, words, lines (those with a word), and the counts of both.

    Words end at white space. ``word_chars``: characters in words. ``n_symbols``: characters of
    ``SYMBOLS``. ``n_dup_lines``: lines equal to an earlier one. ``n_repeat_words``: words in
    three-word windows that occur more than once. Null texts count as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", f"[{BLANKS}]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "")
    rows = once(rows, words=words, lines=lines)
    rows = rows.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    return _repeated_words(rows)


def _base_failed() -> Column:
    """Too few words, or more than half of them repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of the rules by rejections for their time, both measured on ``sample_rows`` documents.

    The sample is made of the first documents that Spark reads.
    """
    sample = measured(docs.limit(sample_rows)).filter(~_base_failed()).persist()
    try:
        sample.count()

        def run(fails: Column) -> tuple[int, float]:
            counted = sample.agg(F.count_if(fails))
            counted.first()  # compiles the code
            start = time.perf_counter()
            return counted.first()[0], time.perf_counter() - start

        idle = run(F.col("n_words") < 0)[1]
        found = {name: run(fails()) for name, fails in RULES.items()}
    finally:
        sample.unpersist()
    return sorted(found, key=lambda name: found[name][0] / max(found[name][1] - idle, 1e-3), reverse=True)


def apply_rules(docs: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per document: its counts, base_failed, kept, and rejected_by.

    A document fails the base if it has fewer than 50 words or more than half of them repeated; then
    no rule is looked at. Otherwise the rules run in ``order`` up to the first that the document
    fails, which ``rejected_by`` names. Null and empty texts have no words, so they fail the base;
    repeated rows each give a row; other columns are ignored.
    """
    rows = once(measured(docs), base_failed=_base_failed())
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:
        verdict = verdict.when(RULES[name](), F.lit(name))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = once(rows, rejected_by=verdict)
    return judged.select("doc_id", *counts, "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")
