"""Registered classifiers and the fare model search, on planted signals and against their counts."""

import random

import numpy as np
import pandas as pd

from quarry.functions.hashing import seeded_unit
from quarry.plans import taxi_models, text_models, vectors


def _metrics(rows):
    return {r.metric: r.value for r in rows.collect()}


def _held_out(spark, ids, share):
    return spark.createDataFrame([(int(i),) for i in ids], "id long").filter(seeded_unit("id", 0) < share).count()


def test_spam_filter_finds_a_planted_word(spark, scratch_dir):
    # Texts and labels are made up for the test: "zork" stands in toxic texts only.
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(200)]
    texts, toxic = [], []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(20)]
        toxic.append(i % 3 == 0)
        texts.append(" ".join(words + ["Zork"] * 3 * toxic[-1]))
    texts[5], toxic = None, [int(t) for t in toxic]
    pd.DataFrame({"doc_id": range(400), "text": texts}).to_parquet(f"{scratch_dir}/documents.parquet")
    labels = pd.DataFrame({"doc_id": range(400), "toxic": toxic}).astype({"toxic": "Int32"})
    labels.loc[7, "toxic"] = None
    # Document 8 has two labels that differ, document 9 the same one twice.
    labels = pd.concat([labels, pd.DataFrame({"doc_id": [8, 9], "toxic": [1 - toxic[8], toxic[9]]})]).astype({"toxic": "Int32"})
    labels.assign(quality=1).to_parquet(f"{scratch_dir}/labels.parquet", index=False)
    got = _metrics(text_models.spam_filter(spark, scratch_dir))
    held = _held_out(spark, [i for i in range(400) if i not in (7, 8)], 0.3)
    assert (got["n_test"], got["n_train"]) == (held, 398 - held)
    assert got["auc"] > 0.95 and got["accuracy"] > 0.9 and got["weighted_f1"] > 0.9


def test_kernel_classifier_separates_rings(spark, scratch_dir):
    rng = np.random.default_rng(4)
    angle, label = rng.uniform(0, 2 * np.pi, 600), np.arange(600) % 2
    v = rng.normal(0, 0.1, (600, vectors.DIM))
    v[:, 0] += (3 + 9 * label) * np.cos(angle)
    v[:, 1] += (3 + 9 * label) * np.sin(angle)
    pd.DataFrame({"vec_id": range(600), "embedding": list(v), "label": label}).to_parquet(f"{scratch_dir}/embeddings.parquet")
    got = _metrics(vectors.vector_kernel_svm(spark, scratch_dir))
    held = _held_out(spark, range(600), 0.2)
    assert (got["n_test"], got["n_train"]) == (held, 600 - held)
    # No straight line does better than about three in four here.
    assert got["accuracy"] > 0.95 and got["macro_f1"] > 0.95


def test_fare_model_search_has_one_good_best_model(spark, sf001):
    rows = taxi_models.taxi_fare_model_search(spark, sf001).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == len({r.model for r in rows}) >= 2 and len(best) == 1
    assert best[0].cv_rmse == min(r.cv_rmse for r in rows) and 0 < best[0].test_wape <= 0.2
