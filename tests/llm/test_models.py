"""Classifiers and mixing: held-out accuracy on the document tables, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, quality, toxicity
from quarry.llm.hashed_text import sample_features
from quarry.sources import read_table

ODD = "doc_id long, text string, lang string, n_chars int, junk string"


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def odd_rows(spark):
    return spark.createDataFrame([(1, None, None, 1, "a"), (1, "", "en", 1, "a"), (None, "Hi.", "en", None, None), (2, "Hi.", None, 1, None),
                                  (2, "Hi.", None, 1, None), (3, "word " * 300_000, "xx", 1, "b")], ODD)


def test_label_model_recovers_planted_labellers():
    random = np.random.default_rng(1)
    junk = random.random(40_000) < 0.2
    accuracy = np.array([0.95, 0.9, 0.85, 0.7])
    votes = np.where(random.random((40_000, 4)) < accuracy, junk[:, None], random.random((40_000, 4)) < 0.02).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_label_model(patterns, counts)
    assert abs(model.share[1] - 0.2) < 0.03
    assert np.abs(model.rates[1, :, 1] - accuracy).max() < 0.05


def test_quality_agrees_with_labels_it_never_saw(spark, sf01):
    scored = quality.document_quality(spark, sf01).join(read_table(spark, sf01, "labels"), "doc_id")
    rates = scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rates}
    assert kept[1] > 0.995 and kept[0] < 0.02


def test_toxicity_on_held_out_documents(spark, sf01):
    scored = toxicity.document_toxicity(spark, sf01).join(read_table(spark, sf01, "labels"), "doc_id").filter("held_out")
    rates = {r.toxic: r.hit for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("hit")).collect()}
    # A tenth of the labels in this table name no toxic word at all, so no text classifier can reach them.
    assert rates[1] > 0.85 and rates[0] < 0.04


def test_unseen_spellings_share_subwords():
    texts = [f"{a} {b}" for a in ("good", "plain", "quiet", "warm") for b in ("day", "house", "river", "grumblefoot", "grumblefoots")]
    labels = np.array([int("grumble" in t) for t in texts])
    model = toxicity.train_toxicity(texts, labels)
    import pyarrow as pa
    scores = toxicity.text_scores(pa.array(["plain day", "warm grumblefot", ""]), model)
    assert scores[1] > 0.7 and scores[0] < 0.3 and scores[2] < 0.7


def test_mix_reaches_its_targets_and_keeps_everything(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    model = mixing.fit_domains(docs, "lang")
    targets = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    for least in (1.0, 0.0):
        mix = mixing.fit_mix(docs, model, targets, least=least)
        assert max(abs(mix.totals[k] - v) for k, v in targets.items()) < 0.002
        rated = mixing.with_rates(docs.select("text"), mix)
        share = {r.mix_domain: r.n for r in rated.groupBy("mix_domain").agg(F.sum(F.col("mix_rate") * F.col("mix_tokens")).alias("n")).collect()}
        assert abs(share["en"] / sum(share.values()) - 0.4) < 0.03
        assert rated.agg(F.min("mix_rate")).first()[0] >= least
    mixed = mixing.mix_documents(docs, targets=targets)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()


def test_rare_domains_take_part_in_the_mix(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text", "lang")
    # Made-up texts of a language with 4 in 10,000 documents.
    rare = [(-i, " ".join(["zażółć gęślą jaźń", "źdźbło trawy", "święto łąki", "żółw śpi"][j % 4] for j in range(i, 60 + i))) for i in range(1, 5)]
    docs = docs.union(spark.createDataFrame([(i, text, "pl") for i, text in rare], "doc_id long, text string, lang string"))
    model = mixing.fit_domains(docs, "lang")
    assert model.domains == ["de", "en", "es", "fr", "pl"]
    mix = mixing.fit_mix(docs, model)
    rated = mixing.with_rates(docs, mix).filter("lang = 'pl' or mix_domain = 'pl'").collect()
    assert sorted(r.doc_id for r in rated) == [-4, -3, -2, -1] and all(r.mix_domain == "pl" and r.mix_rate > 2 for r in rated)
    with pytest.raises(ValueError, match="xx"):
        mixing.fit_mix(docs, model, {"en": 0.5, "xx": 0.5})


def test_odd_rows_and_empty_tables(spark):
    docs = odd_rows(spark)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 0), (3, 0)], "doc_id long, toxic int")
    for rows in (docs, docs.limit(0)):
        count = rows.count()
        kept = quality.keep_good_texts(rows)
        assert kept.columns == docs.columns and (not count or kept.filter("doc_id in (1, 2)").count() == 4)
        assert toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels, F.lit(True))).count() == count
        mixed = mixing.mix_documents(rows)
        assert mixed.columns == docs.columns and mixed.count() >= count


def test_copies_are_one_training_row(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("the same words again").alias("text"), F.lit("en").alias("lang"))
    docs = docs.union(spark.createDataFrame([(-1, "ein anderer Text", "de")], "doc_id long, text string, lang string"))
    rows, labels, counts = sample_features(docs, "lang", "string", mixing.FEATURES, None)
    assert len(rows) == 2 and dict(zip(labels, counts)) == {"en": 20_000, "de": 1}
    assert mixing.fit_domains(docs, "lang").domains == ["de", "en"]
