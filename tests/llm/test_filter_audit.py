"""Filter audit against a plain Python version, with files that arrive one after another."""

import random
import re
from collections import defaultdict
from itertools import permutations

from quarry.llm.filter_audit import document_filter_audit, filter_interactions, update_counters


def expected(rows, labels):
    """Play every order through on every document."""
    good = {d for d, quality, _ in labels if d is not None and quality == 1}
    toxic = {d for d, _, bad in labels if d is not None and bad == 1}
    least = defaultdict(lambda: 10 ** 19)
    for doc_id, text, _ in rows:
        least[text or ""] = min(least[text or ""], 10 ** 18 if doc_id is None else doc_id)
    out = defaultdict(lambda: [0] * 7)
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, bad in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", bool(re.search(r"[#$%&*|]", text))), ("E", least[text] < (10 ** 18 if doc_id is None else doc_id))) if bad}
        first = defaultdict(int)
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                cell = out[part or "", "".join(order), step]
                if name in fails:
                    cell[2 if gone else 1] += 1
                    cell[3] += fails == {name}
                    cell[4] += not gone and doc_id in good
                    cell[5] += not gone and doc_id in toxic
                    first[name] += not gone
                    gone = True
                cell[0] += not gone
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part or "", "".join(order), step][6] += first[name]
    return sorted((*key, *cell) for key, cell in out.items())


def corpus():
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["tree", "Oak", "birch", "x1", "ELM", "ash!", "é", f"n{rng.randint(0, 99)}"]) for _ in range(rng.randint(0, 90)))
             + rng.choice(["", "", "#"]) for _ in range(60)]
    rows = [(i, rng.choice(texts + [None, ""]), rng.choice(["web", "web", "news", None, ""])) for i in range(300)]
    rng.shuffle(rows)
    rows += [rows[0], rows[0], (None, texts[0], "web"), (None, texts[0], "web"), (-5, texts[1], "late"), (7, "lone text", "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    return rows, labels + labels[:3] + [(None, 1, 1)]


def test_smaller_ids_that_arrive_later(spark, tmp_path):
    rows, marks = corpus()
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    folder, root = str(tmp_path / "docs"), str(tmp_path / "state")
    for upto in (200, len(rows)):
        part = spark.createDataFrame([(*r, "own") for r in rows[0 if upto == 200 else 200:upto]], "doc_id long, text string, source string, mask string")
        part.repartition(3).write.mode("append").parquet(folder)
        found = filter_interactions(update_counters(spark, folder, labels, root, batches=2, groups=5))
        assert sorted(tuple(r) for r in found.collect()) == expected(rows[:upto], marks)


def test_one_file_and_empty_table(spark, tmp_path):
    rows, marks = corpus()
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.toPandas().astype({"doc_id": "Int64"}).to_parquet(tmp_path / "documents.parquet")
    assert sorted(tuple(r) for r in document_filter_audit(spark, str(tmp_path)).collect()) == expected(rows, marks)
    docs.limit(0).write.parquet(str(tmp_path / "empty"))
    labels = spark.read.parquet(str(tmp_path / "labels.parquet"))
    assert update_counters(spark, str(tmp_path / "empty"), labels, str(tmp_path / "none")).count() == 0
