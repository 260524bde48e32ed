"""Mixing a corpus to target weights when documents belong to domains only softly.

A classifier fitted on labelled texts gives every document a probability per domain. Each document gets
a rate, the number of times it should be used, such that the expected tokens per domain come as close
as possible to the targets: least squares, solved by projected gradient steps that keep rates above a
floor. A step changes a document's rate only through its probabilities, so documents with equal
(rounded) probabilities share a rate. The steps therefore run on the table of distinct probability
vectors, and a document's rate is found again from the short list of gradients alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_unit
from quarry.llm.hashed_text import TextFeatures, sample_features, softmax, text_unit, train_linear
from quarry.llm.words import NON_SPACE, find_words, pieces
from quarry.session import materialize
from quarry.sources import read_table

#: Different labelled texts that the classifier is fitted on at most (about).
TRAINING_ROWS = 3000
#: Probabilities are rounded to this many parts.
PARTS = 32
#: Groups of documents with equal probabilities that one task takes in each step.
GROUPS_PER_TASK = 50_000
FEATURES = TextFeatures(NON_SPACE.normal, bits=11)


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def parts(self, column: pa.Array) -> np.ndarray:
        """Each text's domain probabilities in whole parts that add up to ``PARTS``."""
        share = softmax(FEATURES.scores(column, self.weights, self.bias)) if len(column) else np.zeros((0, len(self.domains)))
        parts = np.floor(share * PARTS + 0.5).astype(np.int64)
        parts[np.arange(len(parts)), share.argmax(axis=1)] += PARTS - parts.sum(axis=1)
        return parts


@dataclass
class Mix:
    """A fitted mix: the gradients give every document's rate, ``totals`` the expected share per domain."""

    model: DomainModel
    targets: dict[str, float]
    least: float
    totals: dict[str, float] = field(default_factory=dict)
    gradients: list[np.ndarray] = field(default_factory=list)

    def rates(self, parts: np.ndarray) -> np.ndarray:
        return _rates(parts, self.gradients, self.least)


def _rates(parts: np.ndarray, gradients: list[np.ndarray], least: float) -> np.ndarray:
    rates = np.full(len(parts), max(1.0, least))
    for gradient in gradients:
        rates = np.maximum(least, rates - parts @ gradient / PARTS)
    return rates


def count_words(column: pa.Array) -> np.ndarray:
    counts = [np.diff(find_words(data, offsets, NON_SPACE).first) for _, _, data, offsets in pieces(column)]
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)


def fit_domains(labelled: DataFrame, domain: str, rows: int = TRAINING_ROWS) -> DomainModel:
    """Fit the classifier on rows of ``labelled`` (text and ``domain``) that have a label.

    Every domain of the table takes part. Half of the about ``rows`` training texts are dealt evenly to the
    domains and half by their size; the bias then makes up for the small domains' larger part. Copies of a
    text are one training row with their number as its weight. Null texts count as empty; without any
    label there is one nameless domain.
    """
    known = labelled.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col(domain).cast("string").alias("domain"))
    known = known.filter("domain is not null").withColumn("unit", text_unit())
    found = sorted(known.groupBy("domain").agg(F.count("*").alias("n"), F.min("unit").alias("first")).collect())
    if not found:
        return DomainModel([""], np.zeros((1, FEATURES.size), np.float32), np.zeros(1))
    domains, sizes = [r.domain for r in found], np.array([r.n for r in found], float)
    part = rows / 2 * (1 / len(found) + sizes / sizes.sum()) / sizes
    # The text with the lowest number is always in, so no domain is left without a row.
    upto = known.sparkSession.createDataFrame([(r.domain, max(float(p), r.first)) for r, p in zip(found, part)], "domain string, upto double")
    chosen = known.join(F.broadcast(upto), "domain").filter("unit <= upto")
    matrix, labels, counts = sample_features(chosen, "domain", "string", FEATURES, None)
    member = np.array(labels)[:, None] == np.array(domains)
    weights, bias = train_linear(matrix, member, counts)
    return DomainModel(domains, weights, bias + np.log(sizes / sizes.sum()) - np.log(counts @ member / counts.sum()))


def fit_mix(docs: DataFrame, model: DomainModel, targets: dict[str, float] | None = None, power: float = 0.7,
            least: float = 1.0, steps: int = 60, tolerance: float = 1e-4) -> Mix:
    """Rates for ``docs`` (text) that bring the domains' expected token shares to ``targets``.

    Without targets, each domain's present share is raised to ``power``, which lifts small domains. With
    ``least`` = 1 every document is used at least once and the corpus grows as far as the targets need;
    with 0 documents may be left out and the corpus keeps its size. Targets must name domains of the model.
    Null texts count as empty, columns other than ``text`` are ignored, and an empty table gives an even mix.
    """
    if unknown := sorted(set(targets or ()) - set(model.domains)):
        raise ValueError(f"no labelled documents for the target domains {', '.join(unknown)}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = shared.value.parts(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(parts.tolist(), pa.list_(pa.int64())), pa.array(count_words(batch.column(0)), pa.int64())],
                                             names=["parts", "tokens"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    groups = materialize(texts.mapInArrow(measure, "parts array<long>, tokens long").groupBy("parts").agg(F.sum("tokens").alias("tokens")))
    # The groups are few and tiny, and every step starts a task for each of their partitions.
    groups = groups.coalesce(1 + groups.count() // GROUPS_PER_TASK)

    def totals(gradients: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            each = np.zeros(len(model.domains))
            for batch in batches:
                parts = np.array(batch.column(0).to_pylist(), np.int64).reshape(-1, len(each))
                each += (_rates(parts, gradients, least) * batch.column(1).to_numpy()) @ parts / PARTS
            yield pa.RecordBatch.from_arrays([pa.array([each.tolist()], pa.list_(pa.float64()))], names=["tokens"])
        return np.sum([r["tokens"] for r in groups.mapInArrow(run, "tokens array<double>").collect()], axis=0)  # one row a task

    now = totals([])
    every = max(now.sum(), 1.0)
    now = now / every
    wanted = np.array([targets.get(d, 0.0) for d in model.domains]) if targets else now ** power
    wanted = wanted / max(wanted.sum(), 1e-12)
    mix = Mix(model, dict(zip(model.domains, wanted.tolist())), least)
    goal = wanted * (least * np.max(now / np.maximum(wanted, 1e-3), initial=1.0) if least > 0 else 1.0)
    reached = now
    for _ in range(steps):
        gap = (reached - goal) / np.maximum(now, 1e-9)
        if np.abs(reached - goal).max() < tolerance or (now == 0).all():
            break
        mix.gradients.append(np.where(now > 0, gap, 0.0))
        before, reached = reached, totals(mix.gradients) / every
        if np.abs(reached - before).max() < tolerance / 100:
            break
    mix.totals = dict(zip(model.domains, (reached / max(reached.sum(), 1e-12)).tolist()))
    return mix


def with_rates(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with ``mix_domain`` (the likeliest), ``mix_tokens`` (words) and ``mix_rate`` of each text.

    Columns of ``docs`` that have these names are replaced. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(mix)
    own = docs.drop("mix_domain", "mix_tokens", "mix_rate")
    names = own.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = shared.value.model.parts(batch.column(place))
            best = [shared.value.model.domains[i] for i in parts.argmax(axis=1)]
            new = [pa.array(best, pa.string()), pa.array(count_words(batch.column(place)), pa.int64()), pa.array(shared.value.rates(parts), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*names, "mix_domain", "mix_tokens", "mix_rate"])

    schema = own.select("*", F.lit("").alias("mix_domain"), F.lit(0).cast("long").alias("mix_tokens"), F.lit(0.0).alias("mix_rate")).schema
    return own.mapInArrow(run, schema)


def copies(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean is ``rate``: the fraction is rounded up for that share of keys."""
    return (F.floor(rate) + (seeded_unit(key, "mix") < rate - F.floor(rate)).cast("long")).cast("int")


def mix_documents(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says and at least once, mixed by ``domain``.

    Rows without a domain or text take part with what the classifier makes of them.
    """
    others = [name for name in docs.columns if name != "text"]
    rated = with_rates(docs.select("text", F.struct(*others).alias("others")), fit_mix(docs, fit_domains(docs, domain), targets))
    key = F.coalesce(F.col("others.doc_id").cast("string"), F.md5(F.coalesce("text", F.lit(""))))
    times = F.array_repeat(F.lit(0), copies(F.col("mix_rate"), key))
    used = rated.select("text", "others", F.explode(times))
    return used.select(*[(F.col("text") if name == "text" else F.col("others")[name]).alias(name) for name in docs.columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's likeliest language domain, tokens, rate and number of uses under the mix."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    rated = with_rates(docs.select("doc_id", "text"), fit_mix(docs, fit_domains(docs, "lang")))
    key = F.coalesce(F.col("doc_id").cast("string"), F.md5(F.coalesce("text", F.lit(""))))
    return rated.select("doc_id", F.col("mix_domain").alias("domain"), F.col("mix_tokens").alias("n_tokens"),
                        F.col("mix_rate").alias("rate"), copies(F.col("mix_rate"), key).alias("copies"))
