"""Personal data and secrets against Python's regular expressions; every text here is made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import credentials, private_data

TEXT = "doc_id long, text string"


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def personal(text):
    def digits(x):
        return re.sub("[^0-9]", "", x)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)]
    return found(text, rules)


def secrets(text):
    assign = (r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"
              r"[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    rules = [("assign", assign, lambda m: len(m[1]) >= 6), ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
             ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return found(text, rules)


def found(text, rules):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, test) in enumerate(rules)
             for m in re.finditer(pattern, text) if test(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def noise(seed, count, atoms):
    rng = random.Random(seed)
    return ["".join(rng.choice(atoms) for _ in range(rng.randint(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("module, reference, atoms", [
    (private_data, personal, ["a", "B.c", "@", "@", ".", "-", " ", "_", "%", "+", "1", "25", "4111", "1111", ".7", "255.", "é",
                              "😀", "\n", "x@y.zz", "10.0.0.1", "4111 1111 1111 1111", "+49 (30) 555", "(", ")", "٣"]),
    (credentials, secrets, ["token", "PassWord", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "deadbeef", "AKIA", "XYZ9",
                            "0123456789abcdef", "é", "😀", "\n", "/", "_", "ſecret", "secret"])])
def test_base_spans_equal_a_plain_search(spark, module, reference, atoms):
    texts = noise(5, 1500, atoms) + [None, "", "😀 +1 (555) 010-9999", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8.9"]
    query = module.private_spans if module is private_data else module.secret_spans
    rows = query(spark.createDataFrame(list(enumerate(texts)), TEXT)).select("doc_id", "base").collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.base)
        assert got == reference(texts[row.doc_id] or ""), repr(texts[row.doc_id])


def test_very_long_runs_are_searched_in_linear_time(spark):
    texts = ["a" * 300_000 + " x@y.z", "1" * 300_000, "1." * 150_000, "x@" + "b." * 100_000 + "c", "a@b.cc " * 20_000,
             "token=" + "a" * 300_000, "AKIA" * 75_000, "f" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    counts = {r.doc_id: r.n for r in private_data.private_spans(docs).select("doc_id", F.size("base").alias("n")).collect()}
    assert (counts[0], counts[1], counts[3], counts[4]) == (1, 0, 1, 20_000)
    for r in credentials.secret_spans(docs).select("doc_id", "base").collect():
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) == secrets(texts[r.doc_id])


def test_term_that_stands_with_one_entity_only_is_reported(spark):
    fill = ["alpha beta", "gamma delta", "omega sigma", "kappa lambda"]
    rows = [(i, f"{f} the astronaut wrote from jo@moon.org about {f}") for i, f in enumerate(fill)]
    rows += [(10 + i, f"{f} about mail{i}@earth.org about {f}") for i, f in enumerate(fill)]
    rows += [(20 + i, "about the weather, alpha beta gamma delta omega sigma kappa lambda wrote from") for i in range(30)]
    docs = spark.createDataFrame(rows, TEXT)
    out = {r.doc_id: r for r in private_data.private_spans(docs).collect()}
    terms = {s.value for s in out[0].spans if s.kind == "term"}
    assert terms == {"astronaut"}
    assert not any(s.kind == "term" for i in range(10, 50) if i in out for s in out[i].spans)
    text = private_data.sanitise(F.col("text"), F.col("spans"))
    clean = docs.join(private_data.private_spans(docs), "doc_id").filter("doc_id = 0").select(text).first()[0]
    assert clean == "alpha beta the [...] wrote from [EMAIL] about alpha beta"


def test_disclosing_term_is_marked_wherever_it_stands(spark):
    fill = ["alpha beta", "gamma delta", "omega sigma", "kappa lambda"]
    far = " common words" * 20
    rows = [(i, f"mail jo@moon.org{far} {f} Astronaut {f}") for i, f in enumerate(fill)]
    rows += [(10, "nobody is named but the astronaut, the ASTRONAUT"), (11, "nobody is named but the astronaut, the ASTRONAUT")]
    rows += [(20 + i, f"nobody is named{far} mail alpha beta gamma delta omega sigma kappa lambda moon") for i in range(300)]
    out = {r.doc_id: [(s.start, s.end, s.value) for s in r.spans if s.kind == "term"]
           for r in private_data.private_spans(spark.createDataFrame(rows, TEXT)).collect()}
    assert len(out) == len(rows)
    assert out[10] == out[11] == [(24, 33, "astronaut"), (39, 48, "ASTRONAUT")]
    assert all([v for _, _, v in out[i]] == ["Astronaut"] for i in range(4)) and not any(out[20 + i] for i in range(300))


def test_copies_of_one_passage_are_no_evidence(spark):
    docs = spark.createDataFrame([(i, "the astronaut wrote from jo@moon.org") for i in range(50)] + [(99, "other words")], TEXT)
    assert {len(r.spans) for r in private_data.private_spans(docs).filter("doc_id < 50").collect()} == {1}


def test_weak_parts_count_only_together(spark):
    far = " word" * 200
    rows = [(0, "user: mary"), (1, "pwd: abcd"), (2, "user: mary\npwd: abcd"), (3, "user: mary" + far + " pwd: abcd"),
            (4, "user: mary user: paul"), (5, "pwd: abcd" + " word" * 55 + " host: db.local"), (6, None),
            (7, "user: mary token=abcdef")]
    out = {r.doc_id: {s.kind for s in r.spans} for r in credentials.secret_spans(spark.createDataFrame(rows, TEXT)).collect()}
    assert out == {0: set(), 1: set(), 2: {"identifier", "secret"}, 3: set(), 4: set(), 5: {"secret", "endpoint"}, 6: set(),
                   7: {"identifier", "assign"}}


def test_digests_and_clashing_columns(spark, tmp_path):
    docs = spark.createDataFrame([(None, "mail a@b.cc", 1, "x"), (3, "mail a@b.cc", 1, "x"), (3, "mail a@b.cc", 1, "x"),
                                  (4, "", None, None)], "doc_id long, text string, base int, spans string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = private_data.document_private_data(spark, str(tmp_path)).collect()
    digest = hashlib.sha256(b"email:5:11").hexdigest()
    assert sorted((str(r.doc_id), r.n_email, r.base_sha256) for r in rows) == sorted(
        [("None", 1, digest), ("3", 1, digest), ("3", 1, digest), ("4", 0, hashlib.sha256(b"").hexdigest())])
    assert len(credentials.document_secrets(spark, str(tmp_path)).collect()) == 4
    assert private_data.private_spans(docs.limit(0)).count() == 0 and credentials.secret_spans(docs.limit(0)).count() == 0
