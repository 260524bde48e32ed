"""The corpus pipeline end to end on the small tables."""

import importlib.util
import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import read_table

TOP = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", os.path.join(TOP, "corpus_pipeline.py"))
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_stages_keep_clean_documents_and_columns(spark, sf001, pipeline):
    docs = read_table(spark, sf001, "documents")
    labels = read_table(spark, sf001, "labels")
    sizes = [docs.count()]
    for name, stage in pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf001).cache()
        sizes.append(docs.count())
        if name != "sharding":
            assert docs.columns == before.columns
        if name == "quality":
            good = labels.filter("quality = 1")
            assert docs.join(good, "doc_id", "left_semi").count() == before.join(good, "doc_id", "left_semi").count()
    assert sizes[1] < sizes[0] and sizes[2] < sizes[1] and sizes[4] >= sizes[3] and sizes[5] == sizes[4]
    spread = docs.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0]
    assert spread <= 1


def test_odd_ids_and_clashing_names(spark, odd, pipeline):
    long = " ".join(f"word{i} stands here" for i in range(40))
    rows = [(i, f"{long} number {(i or 0) % 5} of a plain text about rivers, bridges and rain.") for i in (1, 2, None, None, 2, 7)]
    rows += [(2, "Another text under the same number, which says something else about cats and their long days."), (9, None), (None, "")]
    names = ["junk", "twin", "row_key", "_time", "mix_rate", "others", "number", "near"]
    docs = spark.createDataFrame([(*r, "en", *[f"{name} {i}" for name in names]) for i, r in enumerate(rows)],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in names))
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == columns + (["shard", "slot"] if name == "sharding" else [])
        # A classifier fitted on nine rows may reject any of them, so the other stages get them all.
        docs = docs if name == "quality" else kept
    left = docs.distinct().collect()
    assert sum("rivers" in (r.text or "") for r in left) == 1 and sum("cats" in (r.text or "") for r in left) == 1
    assert sum(not r.text for r in left) == 2 and all(r["others"].startswith("others ") for r in left)
