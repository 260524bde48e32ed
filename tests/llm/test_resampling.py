"""Importance resampling against a plain Python version."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from quarry.llm.checksums import run_crcs, word_crcs
from quarry.llm.resampling import ResamplingRule, draw, importance_scores, kth_key


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def expected(docs, target, percent=5):
    corpus, wanted = [0] * 10000, [0] * 10000
    for counts, texts in ((corpus, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[0]:
                counts[bucket] += 1
    s_all, t_all = sum(corpus), sum(wanted)
    gains = [math.floor(1000 * math.log((t + 1) * (s_all + 10000) / ((s + 1) * (t_all + 10000)))) for s, t in zip(corpus, wanted)]
    rows = []
    for doc_id, text in docs:
        found, n_words = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n_words])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_checksums_of_words_and_runs():
    words = [b"a", b"", b"x" * 63, b"y" * 64, b"z" * 65, b"q" * 5000, "größe".encode(), b"w" * 128]
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words])
    start = end - [len(w) for w in words]
    runs = run_crcs(word_crcs(data, start, end), end - start, 3)
    for n, found in enumerate(runs, 1):
        assert found.tolist() == [zlib.crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]


def test_equals_plain_version(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)] + ["Ärger", "XX", "x-y", "9"]
    docs = [(i * 7 - 50, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(500)]
    docs += [(10 ** 17 + i, "same words " * 12) for i in range(40)] + [(-9, None), (-8, ""), (None, "no id"), (-7, "l" * 70_000 + " end")]
    target = [" ".join(rng.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, rank string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 100):
        rule = ResamplingRule(percent=percent)
        out = draw(importance_scores(frame, goal, rule), rule).select("doc_id", "n_features", "weight", "score", "rank")
        assert sorted((tuple(r) for r in out.collect()), key=str) == expected(docs, target, percent)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b " * 15)] * 50, "doc_id long, text string")
    ranks = [r["rank"] for r in draw(importance_scores(rows, rows.limit(0))).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 50
    assert draw(importance_scores(rows.limit(0), rows)).count() == 0


def test_every_place_is_found(spark):
    keys = [(x % 7, x % 3) for x in range(60)]
    frame = spark.createDataFrame([(k,) for k in keys], "key struct<score:long,doc_id:long>")
    for k in (1, 2, 17, 59, 60):
        assert kth_key(frame, k, pivots=2) == sorted(keys)[k - 1]
