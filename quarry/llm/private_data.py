"""Personal data in texts, and the terms that give the persons away.

Patterns find the identifiers themselves: e-mail addresses, IP addresses, payment-card numbers and
telephone numbers. Removing those is not enough where a term keeps company with one identifier only:
whoever reads the term can infer who was meant. The information a term reveals is estimated from the
whole corpus. With p(e) the share of documents that mention entity e and p(e | t) the same share among
the documents that contain term t, the term discloses

    pmi(e; t) / ic(e) = log(p(e | t) / p(e)) / -log p(e)

of the entity's information: 1 when the term occurs with this entity only, 0 when it says nothing.
Terms at or above a threshold are reported wherever they stand, also in documents that never name the
entity: those are the texts in which the term gives it away. They are removed or replaced by a general label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import count_kind, find_spans, in_order, let, mask_spans, spans_text
from quarry.session import materialize
from quarry.sources import read_table

KINDS = ["email", "ip", "card", "phone", "term"]
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_VALID = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
_TERM = r"\p{L}{4,}+"
#: Addresses are matched too, so that the words inside them are not taken for terms.
_WORDS = r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++|" + _TERM
_PART = 1024
#: Rows of a table that is sent to every executor at most.
_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class DisclosureRule:
    """When a term gives an entity away.

    Term and entity count as together in every document that holds both. A pair needs at least ``share`` of
    the entity's information and ``contexts`` different surroundings, so that copies of one passage are no
    evidence: either of the identifier, with the term within ``reach`` characters (at most 1024) before or
    after it, or of the term in different texts that name the entity.
    """

    reach: int = 60
    contexts: int = 3
    share: float = 0.8


def identifier_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans of a text, in order of start."""
    digits = F.regexp_replace
    email = find_spans(text, _EMAIL, "email", F.contains(text, F.lit("@")))
    ip = F.filter(find_spans(text, _IP, "ip", text.rlike(r"[0-9]\.[0-9]")), lambda s: s["value"].rlike(_IP_VALID))
    card = F.filter(find_spans(text, _CARD, "card", text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")), lambda s: let(
        digits(s["value"], "[^0-9]", ""),
        lambda d: F.length(d).between(12, 19) & F.when(F.length(d) <= 19, F.call_function("luhn_check", d)).otherwise(F.lit(False))))
    phone = F.filter(find_spans(text, _PHONE, "phone", F.contains(text, F.lit("+"))), lambda s: F.length(
        digits(s["value"], "[^0-9]", "")).between(9, 15))
    return in_order(F.concat(email, ip, card, phone), KINDS)


def _cut(parts: Column, start: Column, length: Column) -> Column:
    """``length`` (at most a part's) characters from ``start`` of a text cut into parts of ``_PART`` characters."""
    first = (start / _PART).cast("int")
    both = F.concat(F.coalesce(F.get(parts, first), F.lit("")), F.coalesce(F.get(parts, first + 1), F.lit("")))
    return F.substring(both, start % _PART + 1, length)


def _terms(text: Column) -> Column:
    """The terms of a text in order, in lower case, without those inside e-mail addresses."""
    mixed = F.filter(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0)), lambda w: ~F.contains(w, F.lit("@")))
    plain = F.regexp_extract_all(text, F.lit(_TERM), F.lit(0))
    return F.transform(F.when(F.contains(text, F.lit("@")), mixed).otherwise(plain), F.lower)


def _terms_near(parts: Column, span: Column, reach: int) -> Column:
    """Terms that stand whole within ``reach`` characters of a span."""
    begin = F.greatest(span["start"] - reach, F.lit(0))
    # A word cut by the edge of the surroundings is left out.
    before = F.regexp_replace(_cut(parts, begin, span["start"] - begin), r"^\p{L}+", "")
    after = F.regexp_replace(_cut(parts, span["end"], F.lit(reach)), r"\p{L}+$", "")
    return F.concat(_terms(before), _terms(after))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` checkpointed, and sent to every executor in joins if they are few."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def disclosing_terms(rows: DataFrame, rule: DisclosureRule) -> DataFrame:
    """The terms (``term``, each once) that give away an entity named anywhere in ``rows`` (text)."""
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0))
    near = let(parts, lambda p: F.transform("base", lambda s: F.struct(
        F.lower(s["value"]).alias("entity"), _terms_near(p, s, rule.reach).alias("near"))))
    # Equal texts say the same, so each text with identifiers is looked at once.
    texts = materialize(rows.select("text", identifier_spans(F.col("text")).alias("base")).filter(F.size("base") > 0)
                        .select(F.md5("text").alias("text_key"), near.alias("mentions"), _terms(F.col("text")).alias("words"))
                        .groupBy("text_key").agg(F.first("mentions").alias("mentions"), F.first("words").alias("words"),
                                                 F.count("*").alias("copies")))
    mentions = texts.select("text_key", "copies", F.inline("mentions"))
    close = (mentions.select("entity", F.xxhash64("near").alias("context"), F.explode("near").alias("term"))
             .groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"))
             .filter(F.col("contexts") >= rule.contexts))
    total = float(max(2, rows.count()))
    named = mentions.select("text_key", "copies", "entity").distinct()
    # An entity without close terms needs as many texts as a pair needs surroundings; one in all documents is no secret.
    entities = (named.groupBy("entity").agg(F.sum("copies").alias("entity_docs"), F.count("*").alias("texts"))
                .join(close.select("entity", F.lit(True).alias("close")).distinct(), "entity", "left")
                .filter((F.col("close") | (F.col("texts") >= rule.contexts)) & (F.col("entity_docs") < total)))
    needed = rule.share * F.log(total / F.col("entity_docs"))
    placed = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.xxhash64(
        F.slice("words", F.greatest(i - 3, F.lit(1)), F.lit(9))).alias("place")))
    words = texts.select("text_key", F.inline(placed)).groupBy("text_key", "term").agg(F.min("place").alias("place"))
    terms = (rows.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("term_docs")))
    # Even if every document of the entity held it, a more frequent term would say too little.
    together = (named.join(entities.select("entity", "entity_docs"), "entity").join(words, "text_key").join(terms, "term")
                .filter(F.log(total / F.col("term_docs")) >= needed - 1e-9)
                .groupBy("entity", "term", "entity_docs", "term_docs")
                .agg(F.sum("copies").alias("both"), F.count_distinct("place").alias("places")))
    given = F.log(F.col("both") * total / (F.col("term_docs") * F.col("entity_docs")))
    return (together.filter(given >= needed).join(close, ["entity", "term"], "left")
            .filter(F.greatest("places", "contexts") >= rule.contexts).select("term").distinct())


def private_spans(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Per row: doc_id, ``base`` (identifier spans) and ``spans`` (those and the disclosing terms).

    ``docs`` has doc_id and text; every row gives one row, repeated rows and null ids included. Null
    and empty texts have no spans. Positions are code points, ends exclusive.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The id beside the text's digest keeps many copies of one text from meeting in one task.
    keyed = rows.withColumn("key", F.struct("doc_id", F.md5("text").alias("text_key")))
    held = _stored(keyed.select("key", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
                   .join(_stored(disclosing_terms(rows, rule)), "term")
                   .groupBy("key").agg(F.collect_set("term").alias("terms")))
    found = F.filter(find_spans(F.col("text"), _WORDS, "term", F.col("terms").isNotNull()),
                     lambda s: F.array_contains("terms", F.lower(s["value"])))
    marked = materialize(keyed.join(held, "key", "left").select(
        "doc_id", identifier_spans(F.col("text")).alias("base"), found.alias("terms")))
    return marked.select("doc_id", "base", F.when(F.size("terms") > 0, in_order(F.concat("base", "terms"), KINDS))
                         .otherwise(F.col("base")).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with identifiers replaced by their kind and disclosing terms removed."""
    return mask_spans(text, spans, lambda s: F.when(s["kind"] == "term", F.lit("[...]"))
                      .otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the identifier spans, and all spans as text."""
    found = private_spans(read_table(spark, sf_dir, "documents"))
    counts = [count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
