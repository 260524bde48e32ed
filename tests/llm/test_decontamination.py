"""Benchmark passages against a plain word-by-word search."""

import hashlib
import random
import re

from quarry.llm.decontamination import document_contamination, find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    own = words(text)
    hit, found = set(), set()
    for item, passage in items:
        said = words(passage)
        k = min(size, len(said))
        windows = {tuple(said[i:i + k]) for i in range(len(said) - k + 1)} if k else set()
        for i in range(len(own) - k + 1):
            if tuple(own[i:i + k]) in windows:
                hit.update(range(i, i + k))
                found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def tables(spark):
    rng = random.Random(3)
    vocabulary = ["the", "a", "Élan", "42", "x", "ünder", "of", "B"]
    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 5, 12, 30]))) for i in range(30)] + [(7, "the the the the"), (99, None)]
    items = [(i, t) for i, t in items if t is None or len(words(t)) != 1]
    docs = [(i, text(rng.randint(0, 80)), "x", 1) for i in range(200)]
    docs += [(300, "intro " + items[-3][1] + " outro", "x", 1), (301, None, None, None), (302, "", "x", 0), (302, "", "x", 0)]
    return docs, items, (spark.createDataFrame(docs, "doc_id long, text string, items string, n_chars int"),
                         spark.createDataFrame(items, "item_id long, text string"))


def test_hits_equal_a_plain_search_in_one_pass_and_in_several(spark):
    docs, items, (left, right) = tables(spark)
    expected = sorted((d[0], *plain(d[1], items, 5)) for d in docs)
    for limit in (1 << 20, 100):
        rows = find_contamination(left, right, window=5, max_bytes=limit).collect()
        assert sorted((r.doc_id, r.n_words, r.hit_words, r["items"]) for r in rows) == expected


def test_passages_are_cut_and_other_texts_stay(spark):
    test = "One two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Vorwärts: {test}! Und so weiter, mehr als genug Wörter für einen Text hier drin.", 9),
                                  (2, test, 9), (3, "clean text", 9), (4, None, 9)], "doc_id long, text string, n_chars long")
    out = {r.doc_id: r for r in remove_contamination(docs, spark.createDataFrame([(1, test)], "item_id int, text string")).collect()}
    assert out[1].text == "Vorwärts: ! Und so weiter, mehr als genug Wörter für einen Text hier drin."
    assert out[1].n_chars == len(out[1].text)
    assert 2 not in out and (out[3].text, out[3].n_chars, out[4].text) == ("clean text", 9, None)


def test_digest_and_empty_tables(spark, tmp_path):
    docs, items, (left, right) = tables(spark)
    left.write.parquet(str(tmp_path / "documents.parquet"))
    right.write.parquet(str(tmp_path / "benchmark.parquet"))
    for r in document_contamination(spark, str(tmp_path)).filter("doc_id = 300").collect():
        count, hit, found = plain(docs[-4][1], items, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (count, len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert find_contamination(left, right.limit(0)).filter("size(hit_words) > 0").count() == 0
    assert find_contamination(left.limit(0), right).count() == 0
