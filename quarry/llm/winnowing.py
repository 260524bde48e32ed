"""Document fingerprints by winnowing, as column expressions.

A text is cut into word pieces, every run of ``gram`` pieces gets a rolling hash, and every window of
``window`` consecutive hashes contributes its smallest one, the rightmost where several are equal.
Each selected hash keeps its position. Any passage of ``gram + window - 1`` pieces that two texts
share therefore puts at least one common hash into both fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import let

GRAM = 3
WINDOW = 5
#: Scripts that are written without spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: Single characters of unspaced scripts, so that pieces don't depend on where a sentence begins, and otherwise
#: runs without white space, cut after 12 characters.
PIECE = rf"[{_UNSPACED}]|[\S&&[^{_UNSPACED}]]{{1,12}}"
_PLACES = (1 << 31) - 1


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The selected hashes of a text as longs: hash in the upper 32 bits, then the inverted position.

    Packing the inverted position below the hash makes the plain minimum of a window the rightmost of
    its smallest hashes. A text of fewer than ``gram`` pieces has one hash over all of them; null and
    blank texts have none.
    """
    def packed(value: Column, place: Column) -> Column:
        return F.shiftleft(value.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR((F.lit(_PLACES) - place).cast("long"))

    def hashes(pieces: Column) -> Column:
        rolling = F.transform(F.sequence(F.lit(0), F.size(pieces) - gram),
                              lambda i: packed(F.xxhash64(*[F.get(pieces, i + j) for j in range(gram)]), i))
        return F.when(F.size(pieces) >= gram, rolling).otherwise(
            F.array(packed(F.xxhash64(F.array_join(pieces, " ")), F.lit(0))))

    def smallest(values: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(values) - window),
                              lambda i: F.least(*[F.get(values, i + j) for j in range(window)]))
        return F.when(F.size(values) >= window, F.array_distinct(windows)).otherwise(F.array(F.array_min(values)))

    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return let(pieces, lambda p: F.when(F.size(p) > 0, let(hashes(p), smallest))
               .otherwise(F.array().cast("array<bigint>")))


def marks(selected: Column) -> Column:
    """The hashes of a fingerprint without their positions."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, 31)))


def positions(selected: Column) -> Column:
    """The piece positions of a fingerprint's hashes, in order."""
    return F.transform(selected, lambda x: (F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES))).cast("int"))


def fingerprint_text(selected: Column) -> Column:
    """A fingerprint as ``position:hash`` pairs joined with commas."""
    return F.array_join(F.transform(selected, lambda x: F.concat_ws(
        ":", (F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES))).cast("string"), F.lower(F.hex(F.shiftright(x, 31))))), ",")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes, 0 to 1; two empty fingerprints are alike."""
    def shared(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["a"], sets["b"]))
        total = F.size(sets["a"]) + F.size(sets["b"]) - common
        return F.when(total > 0, common / total).otherwise(F.lit(1.0))
    return let(F.struct(marks(one).alias("a"), marks(other).alias("b")), shared)


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with a ``selected`` column: the fingerprint of each ``text`` (see ``fingerprint``).

    An existing ``selected`` is replaced. Null and blank texts have an empty fingerprint.
    """
    return docs.withColumn("selected", fingerprint(F.col("text"), gram, window))


def compare_fingerprints(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with two structs: ``fingerprints`` of the columns ``text`` and ``others``, as
    ``position:hash`` pairs, and ``near``, the likeness of each of ``others`` to ``text``.

    Existing columns of these names are replaced. Null texts count as empty, and two empty texts are alike.
    """
    names = [text, *others]
    kept = [name for name in rows.columns if name not in ("fingerprints", "near")]
    found = rows.select(*kept, F.struct(*[fingerprint(F.col(name)).alias(name) for name in names]).alias("near"))
    return found.select(*kept, F.struct(*[fingerprint_text(F.col("near")[name]).alias(name) for name in names]).alias("fingerprints"),
                        F.struct(*[likeness(F.col("near")[text], F.col("near")[name]).alias(name) for name in others]).alias("near"))
