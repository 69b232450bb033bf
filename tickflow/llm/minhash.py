"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document's set holds its distinct shingles of five words.  Equal sets are
folded into one representative first, so copies cost nothing further on.
Representatives that share a band of their signature are candidates; a link
is confirmed on the full sets only.

A bucket of a few documents gives its pairs.  Documents that meet in larger
buckets are put together as families, and each family is compared in square
tiles: a task holds two blocks of it and returns only what joins them.  So the
rows in between stay in proportion to the documents, and no link is missed
for want of comparing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import Groups, components, runs, stored, tiles

WORDS = 5
SLOTS = 128
#: Slots in a band.  With 32 bands of 4, a pair at 0.75 is missed with a chance of about 5e-6.
ROWS = 4
#: Largest bucket that gives its pairs; members of larger ones form families.
PAIRED = 8
#: Documents in a block of a family.
BLOCK = 256
#: Bits that mark the documents to compare; beyond some 100 million of them the filter lets most texts pass.
FILTER_BITS = 1 << 27
#: Elements that are drawn at once, which bounds memory for very long texts.
CHUNK = 1 << 16
#: Words whose hashes a task keeps, in about 20 MB.
KNOWN_WORDS = 100_000
#: Odd increment of the splitmix64 sequence.
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, turn: int = 0) -> np.ndarray:
    """The splitmix64 finaliser, a bijection that spreads every bit; each ``turn`` gives another one."""
    x = x + np.uint64(_STEP * turn % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, kept while the words recur."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: dict[bytes, int], words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    A-Z count as lower case.  A text of fewer words is one shingle; a text
    without words, or null, has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, "u8")
    values = np.fromiter(map(hashes.__getitem__, parts), "u8", len(parts))
    n = max(1, len(values) - words + 1)
    total = np.full(n, min(words, len(values)), "u8")
    for i in range(min(words, len(values))):
        total += mix(values[i:i + n], i + 1)
    return np.unique(mix(total))


def super_minhash(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes, as 32-bit integers.

    Every element visits the slots in a random order of its own, by one
    Fisher-Yates step at a time, and offers the value ``step + random`` to the
    slot it reaches.  Once all slots hold less than the next step number, no
    later offer can win, so large sets stop after a step or two.  Values are
    fixed-point numbers: the step above 24 random bits.
    """
    signature = np.full(slots, 2**32 - 1, "u8")
    for start in range(0, len(elements), CHUNK):
        part = elements[start:start + CHUNK]
        order = np.tile(np.arange(slots, dtype="u1"), (len(part), 1))
        row = np.arange(len(part))
        for step in range(slots):
            if int(signature.max()) >> 24 < step:
                break
            drawn = mix(part, step + 1)
            other = step + ((drawn >> np.uint64(32)) % np.uint64(slots - step)).astype("i8")
            slot = order[row, other]
            order[row, other] = order[:, step]
            np.minimum.at(signature, slot, (np.uint64(step) << np.uint64(24)) | (drawn & np.uint64(0xFFFFFF)))
    return signature.astype("<u4")


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``signature``."""
    def signed(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, same, found = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), hashes)
                sizes.append(len(own))
                same.append(hashlib.md5(own.tobytes()).digest())
                found.append(super_minhash(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same), pa.array(found, pa.binary())],
                ["doc_id", "n_shingles", "same", "signature"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        signed, "doc_id long, n_shingles long, same binary, signature binary")


def _banded(reps: DataFrame, rows: int = ROWS) -> DataFrame:
    """One row per representative and band: ``doc_id`` and ``bucket``."""
    bands = SLOTS // rows
    return reps.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * (4 * rows) + 1, F.lit(4 * rows))))).alias("bucket"))


def _only_likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose hashed id is marked in a bitmap of ``ids``: all that are among them, and few others.

    The bitmap has a fixed size, 16 MB, so it can go to every task whatever
    the input, and most other texts need no shuffle to be sorted out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("part"))
            .where(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(texts.columns))


def _overlap(x: str, y: str, percent: int):
    """Whether two sets, given as arrays of distinct numbers, overlap by ``percent`` of their union."""
    common = F.size(F.array_intersect(x, y))
    return 100 * common >= percent * (F.size(x) + F.size(y) - common)


def _family_links(percent: int):
    """Compare all pairs of a tile by their full sets; yields the forest of the links found."""
    def linked(batches):
        for tile in runs(batches, ["family", "i", "j"]):
            i, j = tile["i"].iat[0], tile["j"].iat[0]
            ids, own = tile["doc_id"].to_numpy(), tile["own"].to_numpy()
            sizes = tile["elements"].map(len).to_numpy()
            starts = np.cumsum(sizes) - sizes
            # Elements by number, so that one look-up counts what a set shares with all others.
            values, numbers = np.unique(np.concatenate(tile["elements"].tolist()), return_inverse=True)
            groups, marks = Groups(), np.zeros(len(values), bool)
            for k in np.flatnonzero(own == i):
                mine = numbers[starts[k]:starts[k] + sizes[k]]
                marks[mine] = True
                common = np.add.reduceat(marks[numbers], starts, dtype="i8")
                marks[mine] = False
                near = (100 * common >= percent * (sizes + sizes[k] - common)) & (own == j)
                for other in ids[near].tolist():
                    groups.link(int(ids[k]), other)
            yield groups.forest()
    return linked


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id that links reach, itself included) and
    ``kept`` (whether it is that id).  Texts without words and null texts link
    with nothing.  Rows that repeat an id share a component; a row with a null
    id is kept, is its own component (null) and links with nothing.  Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    reps = stored(linkable.groupBy("same").agg(F.min(F.struct("doc_id", "signature")).alias("m"))
                  .select("same", "m.doc_id", "m.signature"), "representatives")

    banded = _banded(reps)
    buckets = stored(banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1"), "buckets")
    members = stored(banded.join(buckets, "bucket"), "members")
    together = members.where(f"n <= {PAIRED}").groupBy("bucket").agg(F.sort_array(F.collect_set("doc_id")).alias("d"))
    pairs = stored(together.select(F.explode(F.expr(
        "flatten(transform(d, (a, i) -> transform(slice(d, i + 2, size(d)), b -> struct(a, b))))")).alias("p"))
        .select("p.a", "p.b").distinct(), "pairs")
    families = stored(components(members.where(f"n > {PAIRED}").selectExpr("first as a", "doc_id as b"))
                      .toDF("doc_id", "family"), "families")

    def sets(batches):
        hashes = WordHashes()
        for batch in batches:
            own = [shingles(t.as_py(), hashes).view("i8") for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, own)], dtype="i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, "i8"), *own]))], ["doc_id", "elements"])

    involved = stored(pairs.selectExpr("a as doc_id").union(pairs.selectExpr("b")).union(families.select("doc_id")).distinct(), "involved")
    full = stored(_only_likely(texts, involved).join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(sets, "doc_id long, elements array<long>"), "sets")
    # Compared row by row, as a batch of pairs with both their sets would take memory in step with the texts.
    paired = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b").where(_overlap("x", "y", percent)).select("a", "b")
    grouped = tiles(families.join(full, "doc_id"), "family", "doc_id", BLOCK).mapInPandas(
        _family_links(percent), "a long, b long")
    same = linkable.join(reps.selectExpr("same", "doc_id as rep"), "same").where("doc_id <> rep").selectExpr("rep as a", "doc_id as b")

    found = components(paired.union(grouped).union(same))
    return (signed.join(found.toDF("doc_id", "c"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("c", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
