"""Near-copies against a comparison of all pairs."""

import random

import pytest

from pageflow.llm import components, near_dedup
from pageflow.llm.components import connected_components
from pageflow.session import cut_lineage


def shingles(text):
    for space in "\t\n\v\f\r":
        text = (text or "").replace(space, " ")
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((key, len(s), least[g], key == least[g]) for (key, _), s, g in zip(rows, sets, group))


def copies(seed, groups=12, size=14):
    """Made-up texts: groups of copies with a few words replaced, so that similarities lie around the limit."""
    pick, rows = random.Random(seed), []
    for _ in range(groups):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([3, 6, 40, 120]))]
        for _ in range(size):
            changed = list(words)
            for _ in range(pick.randrange(3)):
                changed[pick.randrange(len(changed))] = f"x{pick.randrange(5000)}"
            rows.append((len(rows) * 3 + 1, " ".join(changed)))
    return rows + [(2, ""), (5, None), (8, " \n"), (11, "one"), (14, "ONE"), (17, "É two")]


@pytest.mark.parametrize("small_bucket", [32, 1])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 5)
    rows = copies(small_bucket)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in found) == expected(rows)


def test_stage_keeps_one_of_each_group_and_all_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, None, "z")], "doc_id long, text string, set_id string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_component_steps_are_stored_in_few_partitions(spark, monkeypatch):
    """Hundreds of nearly empty partitions would each leave files in every later shuffle."""
    stored = []

    def store(df, *args, **named):
        stored.append(cut_lineage(df, *args, **named))
        return stored[-1]

    monkeypatch.setattr(components, "cut_lineage", store)
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = spark.createDataFrame([(1, 2), (2, 3), (8, 9)], "a long, b long")
        found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
    assert max(df.rdd.getNumPartitions() for df in stored) <= 2 * spark.sparkContext.defaultParallelism
