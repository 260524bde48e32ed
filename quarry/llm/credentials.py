"""Secrets in texts, with credentials put together from parts.

Some patterns are enough by themselves: assignments to password-like names, cloud access keys and long
hexadecimal strings. Others are ordinary text unless they come together: a user name, a short secret
and a host name within a few lines are a working login. Such weak candidates are reported only where a
complementary part stands within ``reach`` characters of them. The parts meet in a join on text and
block of positions, after each block has been reduced to its outermost positions per role, so a text
with very many parts makes no pairs of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import SPAN, count_kind, find_spans, in_order, mask_spans, spans_text
from quarry.session import materialize
from quarry.sources import read_table

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
REACH = 300
_ASSIGN = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)")
_ACCESS = r"AKIA[A-Z0-9]++"
_HEX = r"[0-9a-f]{24,}+"
_IDENTIFIER = r"(?i)\b(?:user|username|user_id|login|account|client_id)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9@._-]{3,}+"
_SECRET = r"(?i)\b(?:pass|pwd|pw|pin|auth|private_key|credential)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]{4,}+"
_ENDPOINT = r"(?i)\b(?:(?:host|hostname|server|endpoint|url)[\"']?\x20*+[:=]\x20*+[\"']?|[a-z][a-z0-9+]{1,9}://)[A-Za-z0-9.:/_-]{4,}+"
#: Which part of a credential each kind of span is.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "secret": "secret",
         "endpoint": "endpoint"}


def strong_spans(text: Column) -> Column:
    """Secrets that need no other evidence, in order of start."""
    assign = F.filter(find_spans(text, _ASSIGN, "assign", text.rlike(_ASSIGN)),
                      lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 6)
    access = F.filter(find_spans(text, _ACCESS, "access", F.contains(text, F.lit("AKIA"))),
                      lambda s: F.length(s["value"]) >= 20)
    return in_order(F.concat(assign, access, find_spans(text, _HEX, "hex", text.rlike(_HEX))), KINDS)


def weak_spans(text: Column) -> Column:
    """Parts of credentials that mean nothing alone; all of them are assignments or addresses."""
    maybe = text.rlike(r"[:=]")
    return F.concat(find_spans(text, _IDENTIFIER, "identifier", maybe), find_spans(text, _SECRET, "secret", maybe),
                    find_spans(text, _ENDPOINT, "endpoint", maybe))


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """Weak parts with a part of another role whose start is at most ``reach`` away: text_key, span columns."""
    roles = sorted(set(ROLES.values()))
    blocks = parts.groupBy("text_key", F.floor(F.col("start") / reach).alias("at"), "role").agg(
        F.min("start").alias("low"), F.max("start").alias("high"))
    # Every block tells its neighbours where its parts of each role begin and end.
    told = blocks.select("text_key", "role", "low", "high", F.explode(F.array(
        F.col("at") - 1, F.col("at"), F.col("at") + 1)).alias("block"), F.col("at"))
    spread = told.groupBy("text_key", "block").agg(*[
        column for role in roles for column in (
            F.max(F.when((F.col("role") == role) & (F.col("at") <= F.col("block")), F.col("high"))).alias(f"{role}_before"),
            F.min(F.when((F.col("role") == role) & (F.col("at") >= F.col("block")), F.col("low"))).alias(f"{role}_after"))])
    weak = parts.filter("weak").withColumn("block", F.floor(F.col("start") / reach))
    near = [(F.col("role") != role) & (F.coalesce(F.abs(F.col("start") - F.col(f"{role}_{side}")) <= reach, F.lit(False)))
            for role in roles for side in ("before", "after")]
    return weak.join(spread, ["text_key", "block"]).filter(reduce(Column.__or__, near)).select(
        "text_key", "start", "end", "kind", "value")


def secret_spans(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per row: doc_id, ``base`` (strong spans) and ``spans`` (those and the linked weak parts).

    ``docs`` has doc_id and text; every row gives one row, repeated rows and null ids included. Null
    and empty texts have no spans. Positions are code points, ends exclusive.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = rows.withColumns({"base": strong_spans(F.col("text")), "weak": weak_spans(F.col("text"))})
    found = materialize(marked.select("doc_id", "base", "weak", F.when(F.size("weak") > 0, F.md5("text")).alias("text_key")))
    texts = found.filter("text_key is not null").groupBy("text_key").agg(
        F.first(F.struct("base", "weak")).alias("held"))
    role = F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), F.col("kind"))
    parts = (texts.select("text_key", F.lit(False).alias("weak"), F.inline("held.base"))
             .union(texts.select("text_key", F.lit(True), F.inline("held.weak"))).withColumn("role", role))
    extra = _linked(parts, reach).groupBy("text_key").agg(
        F.collect_set(F.struct("start", "end", "kind", "value")).alias("extra"))
    plain = found.filter("text_key is null").select("doc_id", "base", F.col("base").alias("spans"))
    joined = found.filter("text_key is not null").join(extra, "text_key", "left").select(
        "doc_id", "base", in_order(F.concat("base", F.coalesce("extra", F.array().cast(f"array<{SPAN}>"))), KINDS).alias("spans"))
    return plain.union(joined)


def remove_secrets(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[SECRET]``."""
    return mask_spans(text, spans, lambda s: F.lit("[SECRET]"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the strong spans, and all spans as text."""
    found = secret_spans(read_table(spark, sf_dir, "documents"))
    counts = [count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
