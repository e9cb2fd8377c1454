"""Quality rules against a plain count, in any order."""

import random
import re

import pytest

from pageflow.llm import quality_rules

BLANK = " \t\n\x0b\x0c\r"


def texts(seed):
    """Made-up texts with repeated words, lines and symbols."""
    pick = random.Random(seed)
    few = [f"w{i}" for i in range(12)]
    parts = [*few, "###", "a|b", "É", "日本", "😀", "DOG", "!!", "12", "- x", "..."]
    out = ["", None, " \n\t", "one", "a b c", "a a a a", "x" * 5000, "no break 　 space"]
    for _ in range(300):
        words = few if pick.random() < 0.5 else parts + [f"z{pick.randrange(10**6)}" for _ in range(200)]
        out.append("".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(pick.randrange(160))))
    passage = " ".join(f"p{i}" for i in range(20_000))
    return [*out, passage, passage + " " + passage, "same line\n" * 3000]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(BLANK)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def fails(text):
    """The rules that a text fails, by a plain reading."""
    n, chars, symbols, dup_lines, repeated = counts(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(BLANK)]
    if n < 50 or 100 * repeated > 50 * n:
        return {"base"}
    found = {
        "word length": not 3 * n <= chars <= 10 * n,
        "symbols": symbols / n > 0.1,
        "repeated lines": dup_lines / len(lines) > 0.3,
        "capitals": sum(c.isupper() for c in text) > chars / 2,
        "doubled marks": len(re.findall("[!?]{2,}", text)) / n > 0.1,
        "words without letters": sum(not any(c.isalpha() for c in w) for w in words) / n > 0.2,
        "list items": sum(x.strip(BLANK)[0] in "-*•" for x in lines) / len(lines) > 0.9,
        "unfinished lines": sum(x.rstrip(BLANK).endswith(("...", "…")) for x in lines) / len(lines) > 0.3,
    }
    return {name for name, failed in found.items() if failed}


@pytest.mark.parametrize("turn", [1, -1])
def test_counts_and_verdicts_equal_a_plain_reading(spark, turn):
    rows = [(i, t, 7, "x") for i, t in enumerate(texts(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, words string")
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs, list(quality_rules.RULES)[::turn]).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        r, failed = found[key], fails(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.kept == (not failed) and r.base_failed == (failed == {"base"})
        assert r.rejected_by is None if r.kept else r.rejected_by in failed


def test_cheap_rules_that_reject_much_come_first(spark):
    # Made-up texts: half of them full of symbols, none of them failing another rule.
    words = [" ".join(f"word{n}x{i}" for i in range(300)) for n in range(200)]
    docs = spark.createDataFrame([(i, t.replace(" ", " # ") if i % 2 else t) for i, t in enumerate(words)], "doc_id long, text string")
    order = quality_rules.rule_order(docs)
    assert sorted(order) == sorted(quality_rules.RULES)
    assert "symbols" in order[:2]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.apply_rules(docs, quality_rules.rule_order(docs)).count() == 0
