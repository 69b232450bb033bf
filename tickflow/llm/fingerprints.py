"""Document fingerprints by a threshold-scaled sketch.

Every five-word shingle has a hash, and a fingerprint holds all hashes below a
fixed fraction of their range.  Two documents judge every shingle alike, so
what they share shows in their fingerprints in proportion, however unequal
they are in length, and fingerprints merge by union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import BLANKS

WORDS = 5
#: One shingle in so many is kept.
SCALE = 8
#: Bits of a hash, a multiple of four.
BITS = 52
#: Documents that are put in order together, and the most such parts.
PART, PARTS = 4096, 1 << 16


def sketch(text: str, scale: int = SCALE) -> Column:
    """Sorted distinct shingle hashes of a text column below ``1 / scale`` of their range.

    A text of fewer than five words is one shingle.  If no hash is that low,
    the lowest one stands for the text; only a text without words, or a null,
    has none.
    """
    window = ", ".join(f"get(w, i + {k})" for k in range(WORDS))
    return F.expr(f"""
        transform(array(array_remove(split(coalesce({text}, ''), r'[{BLANKS}]+'), '')), w ->
          transform(array(transform(if(size(w) = 0, array(), sequence(0, greatest(0, size(w) - {WORDS}))),
                                    i -> shiftrightunsigned(xxhash64({window}), {64 - BITS}))), h ->
            transform(array(array_sort(array_distinct(filter(h, x -> x < {(1 << BITS) // scale})))), low ->
              if(size(low) = 0 and size(h) > 0, array(array_min(h)), low))[0])[0])[0]""")


def merged(one: str, other: str) -> Column:
    """Sketch of two texts together."""
    return F.array_sort(F.array_union(one, other))


def containment(one: str, other: str) -> Column:
    """Estimated share of ``one``'s shingles that ``other`` has too; without any in both, 1, and in ``one`` alone, 0."""
    return F.when(F.size(one) > 0, F.size(F.array_intersect(one, other)) / F.size(one)).otherwise((F.size(other) == 0).cast("double"))


def likeness(one: str, other: str) -> Column:
    """Estimated share of the smaller text that the other contains."""
    return F.when(F.size(one) <= F.size(other), containment(one, other)).otherwise(containment(other, one))


def written(hashes: str) -> Column:
    """A sketch as text, every hash with the same number of hexadecimal digits."""
    return F.expr(f"array_join(transform({hashes}, x -> lpad(lower(hex(x)), {BITS // 4}, '0')), '')")


def with_next(rows: DataFrame, id_col: str, columns: list[str], part: int = PART) -> DataFrame:
    """Add struct ``next`` with the ``columns`` of the row that follows by falling id; the first follows the last.

    Rows are put in order in parts of about equal size, and the first row of
    each part is also given to the part before it.  Null ids come last; rows
    that repeat an id follow each other in order of the columns.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63))
    ids = rows.select(place.alias("place"))
    parts = min(PARTS, ids.count() // part + 1)
    shares = [k / parts for k in range(1, parts)]
    cuts = sorted(set(ids.agg(F.percentile_approx("place", shares, max(10_000, 4 * parts))).first()[0] or [])) if shares else []
    # The number of cuts up to an id, by halving.
    cut = f"array({', '.join(f'{c}L' for c in cuts)})"
    number = F.expr(f"""aggregate(sequence(0, {len(cuts).bit_length()}), struct(0 as low, {len(cuts)} as high), (s, _) ->
        if(get({cut}, shiftright(s.low + s.high, 1)) <= place, struct(shiftright(s.low + s.high, 1) + 1 as low, s.high as high),
           struct(s.low as low, shiftright(s.low + s.high, 1) as high)), s -> s.low)""") if cuts else F.lit(0)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each part.
    tops = ids.select("place", number.alias("part")).groupBy("part").agg(F.max("place").alias("top")).select(
        "top", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.first("part").over(everything)).alias("to"))
    dealt = (rows.withColumn("place", place).withColumn("part", number).join(F.broadcast(tops), F.col("place") == F.col("top"), "left")
             .withColumn("at", F.explode(F.expr("if(to is null, array(struct(part as part, 0 as copy)),"
                                                " array(struct(part as part, 0 as copy), struct(to as part, 1 as copy)))"))))
    following = Window.partitionBy("at.part").orderBy("at.copy", F.desc("place"), *columns)
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(following)).where("at.copy = 0").select(*rows.columns, "next")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and see how much of it shows after an edit.

    The edit replaces the last half of a text (rounded down) by as much of the
    beginning of the next document by falling id, or all of it; the last
    document is followed by the first.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of the text to its edited form (``near_edited``) and to the next
    document (``near_next``).  A null text counts as empty, rows that repeat
    an id follow each other in order of their texts, a null id comes last,
    other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("own", sketch("text")), "doc_id", ["text", "own"])
    half = "int(length(text) / 2)"
    edited = pairs.withColumn("edited", F.expr(
        f"concat(substring(text, 1, length(text) - {half}), substring(next.text, 1, {half}))"))
    return edited.withColumn("changed", sketch("edited")).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written("own").alias("fingerprint"), written("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next.own").alias("near_next"))
