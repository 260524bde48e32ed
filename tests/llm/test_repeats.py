"""Repeated passages against a plain Python version."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm.repeats import document_repeats, find_repeats, remove_repeats


def expected(rows, window):
    texts = [(10 ** 19 if doc_id is None else doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((None if doc == 10 ** 19 else doc, len(words), len(gone), left))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "X", "x", "ß,"]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    shared = [prose(n) for n in (9, 10, 11, 14, 30, 49, 50, 51, 80, 200)]
    texts = []
    for _ in range(250):
        words = prose(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(shared)
            cut = rng.randint(0, 6)
            words += part[cut:len(part) - rng.randint(0, 6)] + prose(rng.randint(0, 30))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[:20] + ["a " * 200, "a " * 70, "a b " * 90, None, "", " \t", shared[-1][0]]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    return rows + [rows[3], (rows[5][0], texts[9]), (None, texts[0]), (None, texts[0]), (-4, texts[1])]


@pytest.mark.parametrize("window", [10, 50, 3])
def test_equals_plain_version(spark, window):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, cuts string").repartition(7)
    out = remove_repeats(docs, window)
    assert out.columns == docs.columns
    found = find_repeats(docs, window).select("others.doc_id", "n_words", F.expr("aggregate(repeats, 0, (t, r) -> t + r.end - r.start)"), "cuts")
    want = expected(rows, window)
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == sorted((w[:3] for w in want), key=str)
    assert sorted(((r.doc_id, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in out.collect()), key=str) == sorted(
        ((w[0], w[3]) for w in want), key=str)


def test_digests_and_empty_table(spark, tmp_path):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = [(*w[:3], hashlib.sha256(w[3].encode()).hexdigest()) for w in expected(rows, 50)]
    assert sorted((tuple(r) for r in document_repeats(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
    assert find_repeats(docs.limit(0)).count() == 0
