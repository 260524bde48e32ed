"""Near duplicates against brute force over all pairs."""

import random
import re

import pyarrow as pa
import pytest

from quarry.llm.near_duplicates import NearDuplicateRule, keep_one_of_each, near_duplicates, shingle_sets


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def components(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)], doc_id == least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "X", "x"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 90))) for _ in range(120)]
    for edits in (1, 1, 2, 3, 5, 8):
        for base in texts[:40]:
            words = base.split(" ")
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(words))
    # One family of many copies that differ a little from each other.
    base = [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(150)] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += ["", " \t", "one", "ONE", "one two", "one  two"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, similarity", [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, words, similarity):
    rows = corpus()
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, node binary")
    # Small blocks and one leader, so that the search inside large buckets has work to do.
    small = [NearDuplicateRule(words, similarity, leaders=1, block=700, group=group) for group in (1, 16)]
    for rule in [NearDuplicateRule(words, similarity), *small]:
        assert sorted(tuple(r) for r in near_duplicates(docs, rule).collect()) == components(rows, words, similarity)


def test_twins_among_pages_of_one_template_are_found(spark):
    """Made-up pages share most of their words; some have a near copy, the others no link."""
    rng = random.Random(9)
    template = [f"t{i}" for i in range(160)]
    rows = []
    for i in range(400):
        page = template + [f"p{i}x{j}" for j in range(40)]
        rows.append((len(rows), " ".join(page)))
        if i % 5 == 0:
            page[rng.randrange(200)] = "edited"
            rows.append((len(rows), " ".join(page)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for rule in (NearDuplicateRule(), NearDuplicateRule(leaders=1, block=5000, group=1)):
        assert sorted(tuple(r) for r in near_duplicates(docs, rule).collect()) == components(rows, 5, 80)


def test_nulls_repeated_rows_and_empty_tables(spark):
    text = "a b c d e f g h"
    rows = [(5, text), (5, text), (7, text.upper()), (None, text), (None, "other words stand here alone today"), (8, None), (None, None)]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, kept string")
    out = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert out == sorted([(5, 5, True), (5, 5, True), (7, 5, False), (None, 5, False), (None, None, True), (8, 8, True),
                          (None, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
    kept = keep_one_of_each(docs.filter("doc_id is not null"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [5, 8]


def test_long_text_has_all_its_shingles():
    text = " ".join(str(i) for i in range(700_000))
    assert len(next(shingle_sets(pa.array([text]), 5))) == 700_000 - 4
