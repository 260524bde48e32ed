"""Pattern matches with code-point positions, as plain column expressions.

Spark's regular-expression functions return matched strings but not where they are. Splitting a text
on the same pattern gives the gaps between its matches, and the running total of gap and match
lengths gives every position.

Patterns for long texts should use possessive quantifiers and start only at the edge of a run (or at
``\\G``, the end of the match before), so the work stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,`end`:int,kind:string,value:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas use it for every element."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def running_total(numbers: Column) -> Column:
    """Inclusive running totals of a non-empty int array, summed in blocks of about sqrt(n) elements."""
    def by_block(values: Column, block: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), ((F.size(values) - 1) / block).cast("int")),
                           lambda j: _total(F.slice(values, j * block + 1, block)))

        def upto(blocks: Column) -> Column:
            return F.transform(values, lambda _, i: _total(F.slice(blocks, F.lit(1), (i / block).cast("int")))
                               + _total(F.slice(values, (i / block).cast("int") * block + 1, i % block + 1)))
        return let(sums, upto)
    return let(numbers, lambda values: let(F.ceil(F.sqrt(F.size(values))).cast("int"),
                                           lambda block: by_block(values, block)))


def find_spans(text: Column, pattern: str, kind: str, when: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: array of (start, end, kind, value), end exclusive.

    ``when`` is a cheap test that must hold for a text to have any match; other texts are not searched.
    """
    found = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))

    def place(parts: Column) -> Column:
        steps = F.transform(parts["hits"], lambda hit, i: F.length(F.get(parts["gaps"], i)) + F.length(hit))
        return let(running_total(steps), lambda ends: F.transform(parts["hits"], lambda hit, i: F.struct(
            (F.get(ends, i) - F.length(hit)).alias("start"), F.get(ends, i).alias("end"),
            F.lit(kind).alias("kind"), hit.alias("value"))))

    none = F.array().cast(f"array<{SPAN}>")
    spans = let(found, lambda parts: F.when(F.size(parts["hits"]) > 0, place(parts)).otherwise(none))
    test = text.isNotNull() if when is None else F.coalesce(when, F.lit(False))
    return F.when(test, spans).otherwise(none).cast(f"array<{SPAN}>")


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Sort spans by start and then by their kind's place in ``kinds``."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]).alias("rank"), s["end"],
                                                  s["kind"], s["value"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``label(span)``; of overlapping spans the earlier one counts.

    ``spans`` must be in order of start.
    """
    def clean(all_spans: Column) -> Column:
        reach = F.transform(all_spans, lambda s, i: F.struct(
            s["start"], s["end"], label(s).alias("label"),
            F.coalesce(F.array_max(F.transform(F.slice(all_spans, F.greatest(i - 7, F.lit(1)), F.least(i, F.lit(8))),
                                               lambda p: p["end"])), F.lit(0)).alias("before")))
        return let(reach, lambda parts: F.concat(
            F.array_join(F.transform(parts, lambda s: F.concat(
                F.substring(text, s["before"] + 1, F.greatest(s["start"] - s["before"], F.lit(0))),
                F.when(s["start"] >= s["before"], s["label"]).otherwise(F.lit("")))), ""),
            F.substring(text, F.coalesce(F.array_max(F.transform(parts, lambda s: s["end"])), F.lit(0)) + 1,
                        F.length(text))))
    return F.when(F.size(spans) > 0, let(spans, clean)).otherwise(text)


def without_cuts(text: Column, cuts: Column) -> Column:
    """``text`` without the byte ranges ``cuts`` (array of start, end), which are in order and don't overlap.

    Ranges must begin and end between characters.
    """
    data = F.encode(text, "UTF-8")
    left = F.transform(F.concat(F.array(F.lit(0)), cuts["end"]), lambda start, i: F.decode(F.substring(
        data, start + 1, F.coalesce(F.get(cuts["start"], i), F.octet_length(text)) - start), "UTF-8"))
    return F.when(F.size(cuts) > 0, F.array_join(left, "")).otherwise(text)
