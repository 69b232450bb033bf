"""Phrase collocations: word pairs to five-word phrases that occur together far more often than by chance.

Texts are gathered into shards of one language, in which words are numbers.
Pairs of frequent words are counted first, and a bitmap of fixed size marks
those that are frequent.  Triples of marked pairs are then tallied by hash, and
a second bitmap marks those that may be frequent.  Every place where a marked
triple stands gives a run: these three words and up to two that follow, as long
as the triples are marked.  A part of a frequent phrase is frequent itself, so
every longer frequent phrase begins one run wherever it stands; what is marked
by chance adds runs or lengthens them, but changes no count.  Equal runs of a task's shards are counted together, and all runs that
begin with the same two words meet in one task, in order, where the phrases are
counted.  So most places in the texts move only a pair, once for each shard.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import stored
from tickflow.llm.minhash import mix

#: Least number of occurrences of a phrase, and most words in it.
LEAST, LONGEST = 100, 5
#: Phrases returned for each language.
BEST = 2000
#: Words in a shard, a few more if a text ends beyond; its runs take about 200 MB to count.
SHARD = 1 << 21
#: Rows that a shard returns at once.
ROWS = 1 << 16
#: Lanes in which numbers are given to frequent words; each has room for 33 million.
LANES = 64
#: Bits that mark the frequent pairs, as a power of two: 8 MB; beyond some 50 million pairs most others pass too.
MARK_BITS = 26
#: Bits of a bitmap that one row holds.
PART = 1 << 15
RUN = "pair long, middle long, last long, n long"
#: Small letters for A-Z, and one mark for everything that ends a piece.
_LETTERS = bytes(ord(".") if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def packed(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers."""
    return len(numbers).to_bytes(8, "little") + pa.compress(numbers.astype("<i4").tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], 4 * int.from_bytes(data[:8], "little"), codec="zstd"), "<i4")


class Shard:
    """Texts as word numbers in order of appearance; 0 ends a piece."""

    def __init__(self) -> None:
        self.numbers, self.parts, self.size = {b".": 0}, [], 0

    def add(self, text: str) -> None:
        words = text.encode().translate(_LETTERS).replace(b".", b" . ").split()
        numbers = self.numbers
        self.parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i4", len(words)))
        self.parts.append(np.zeros(1, "i4"))
        self.size += len(words) + 1


def _sharded(batches):
    """Shards of a partition: ``shard``, ``lang``, ``words`` with their ``counts``, and the ``text`` in word numbers."""
    partition, made, held = TaskContext.get().partitionId(), 0, {}

    def row(lang, shard):
        text = np.concatenate(shard.parts)
        counts = np.bincount(text, minlength=len(shard.numbers))[1:]
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([partition << 12 | made], pa.int64()), "lang": pa.array([lang], pa.string()),
            "words": pa.array([[w.decode() for w in list(shard.numbers)[1:]]], pa.list_(pa.string())),
            "counts": pa.array([counts], pa.list_(pa.int64())), "text": pa.array([packed(text)], pa.binary())})

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            shard = held.setdefault(lang, Shard())
            shard.add(text.as_py())
            if shard.size >= SHARD:
                yield row(lang, held.pop(lang))
                made += 1
    for lang in list(held):
        yield row(lang, held.pop(lang))
        made += 1


def _numbered(batches):
    """The text of every shard as numbers of frequent words, 0 for all else, with a few more at its end."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = unpacked(batch.column("text")[row].as_py())
            here, ids = (batch.column(c)[row].values.to_numpy() for c in ("places", "ids"))
            number = np.zeros(int(max(text.max(), here.max())) + 1, "i8")
            number[here] = ids
            yield np.append(number[text], np.zeros(LONGEST, "i8"))


def _pairs(batches):
    """Pairs of frequent words, with the number ``n`` of places where each stands in its shard."""
    for x in _numbered(batches):
        at = np.flatnonzero((x[:-1] > 0) & (x[1:] > 0))
        pairs, n = np.unique(x[at] << 32 | x[at + 1], return_counts=True)
        for start in range(0, len(pairs), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c[start:start + ROWS]) for c in (pairs, n)], ["pair", "n"])


def _mark(keys: np.ndarray) -> np.ndarray:
    """Places of 64-bit keys in a bitmap."""
    return (mix(keys.astype("u8")) >> np.uint64(64 - MARK_BITS)).astype("i8")


def _has(marks: np.ndarray, place: np.ndarray) -> np.ndarray:
    return marks[place >> 3] >> (place & 7).astype("u1") & 1


def _bitmap(parts: DataFrame) -> np.ndarray:
    """Put a bitmap together from the ``marks`` of each ``part``; its size does not depend on the texts."""
    parts = parts.toArrow()
    marks = np.zeros(((1 << MARK_BITS) // PART, PART // 8), "u1")
    for part, own in zip(parts["part"].to_pylist(), parts["marks"]):
        marks[part] = np.frombuffer(own.as_buffer(), "u1")
    return marks.ravel()


def _marked(pairs: DataFrame) -> np.ndarray:
    """Bitmap of ``pairs``."""
    place = F.pandas_udf(lambda pair: pd.Series(_mark(pair.to_numpy())), "long")("pair")
    return _bitmap(pairs.select(place.alias("place")).groupBy(F.floor(F.col("place") / PART).alias("part"))
                   .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(PART - 1))).alias("marks")))


def _joined(x: np.ndarray, marks: np.ndarray | None) -> np.ndarray:
    """Where two frequent words stand together and, with ``marks``, their pair is marked."""
    joined = (x[:-1] > 0) & (x[1:] > 0)
    if marks is not None:
        at = np.flatnonzero(joined)
        joined[at] = _has(marks, _mark(x[at] << 32 | x[at + 1]))
    return joined


def _triple_mark(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places in a bitmap of the triples that begin ``at`` these words."""
    return _mark(mix((x[at] << 32 | x[at + 1]).astype("u8")) ^ x[at + 2].astype("u8"))


def _tallies(batches, marks: np.ndarray, enough: int):
    """Tally the triples of marked pairs by their place in a bitmap, up to ``enough``.

    Triples that share a place are tallied together, so none gets less than its own number.
    """
    tally = np.zeros(1 << MARK_BITS, "u1")
    for x in _numbered(batches):
        joined = _joined(x, marks)
        places, n = np.unique(_triple_mark(x, np.flatnonzero(joined[:-1] & joined[1:])), return_counts=True)
        tally[places] = np.minimum(tally[places] + n, enough)
    tally = tally.reshape(-1, PART)
    parts = np.flatnonzero(tally.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int64()), pa.array([pa.compress(tally[k], codec="zstd", asbytes=True) for k in parts], pa.binary())], ["part", "tally"])


def _marked_triples(numbered: DataFrame, marks: np.ndarray, least: int) -> np.ndarray:
    """Bitmap of all triples that occur ``least`` times, and of a few that share a place with others."""
    enough = min(least, 255)  # a tally is one byte

    def summed(rows: pa.Table) -> pa.Table:
        total = np.zeros(PART, "i8")
        for tally in rows["tally"]:
            total += np.frombuffer(pa.decompress(tally.as_py(), PART, codec="zstd"), "u1")
        return pa.table({"part": rows["part"][:1], "marks": pa.array([np.packbits(total >= enough, bitorder="little").tobytes()], pa.binary())})

    tallies = numbered.mapInArrow(partial(_tallies, marks=marks, enough=enough), "part long, tally binary")
    return _bitmap(tallies.groupBy("part").applyInArrow(summed, "part long, marks binary"))


def _counted(run: list[np.ndarray]) -> list[np.ndarray]:
    """Sort runs, and add up the last column where all others are equal."""
    order = np.lexsort(run[-2::-1])
    *run, n = (column[order] for column in run)
    starts = np.flatnonzero(np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in run])))
    return [*(c[starts] for c in run), np.add.reduceat(n, starts)]


def _runs(batches, marks: np.ndarray | None = None, triples: np.ndarray | None = None):
    """Runs of two to five frequent words, with the number ``n`` of places where each begins in the task's shards.

    ``pair`` holds the first two words, ``middle`` the next two and ``last``
    the fifth; 0 stands where a run has no more words.  With ``marks`` and
    ``triples``, a run has three words at least, and goes on only while its
    pairs and triples are marked.
    """
    def rows():
        found = pa.RecordBatch.from_arrays([pa.array(c) for c in _counted([np.concatenate(c) for c in zip(*held)])], ["pair", "middle", "last", "n"])
        for start in range(0, found.num_rows, ROWS):
            yield found.slice(start, ROWS)

    held = []
    for x in _numbered(batches):
        joined = _joined(x, marks)
        longer = joined[:-1] & joined[1:]
        if triples is not None:
            at = np.flatnonzero(longer)
            longer[at] = _has(triples, _triple_mark(x, at))
        at = np.flatnonzero(joined if triples is None else longer)
        if len(at):
            third = x[at + 2] * longer[at]
            fourth = x[at + 3] * ((third > 0) & longer[at + 1])
            last = x[at + 4] * ((fourth > 0) & longer[at + 2])
            held.append(_counted([x[at] << 32 | x[at + 1], third << 32 | fourth, last, np.ones(len(at), "i8")]))
        if sum(len(run[0]) for run in held) >= SHARD:
            yield from rows()
            held = []
    if held:
        yield from rows()


def _begun(least: int):
    """Count the phrases that sorted runs begin with, and keep those that occur ``least`` times.

    Pairs come counted, as runs of two words; longer runs add nothing to them.
    A phrase at an end of a batch may go on in another one, so it is kept with any count.
    """
    def begun(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            pair, middle, last, n = (c.to_numpy() for c in batch.columns)
            yield batch.filter(pa.array(middle == 0))
            changed, none = np.zeros(len(n) - 1, bool), np.zeros(len(n), "i8")
            for phrase, end in (([pair, middle >> 32 << 32, none], middle), ([pair, middle, none], middle & 0xFFFFFFFF), ([pair, middle, last], last)):
                for column in phrase:
                    changed |= column[1:] != column[:-1]
                starts = np.append(0, np.flatnonzero(changed) + 1)
                counts = np.add.reduceat(n, starts)
                keep = counts >= least
                keep[[0, -1]] = True
                keep &= end[starts] > 0  # only runs that are long enough
                yield pa.RecordBatch.from_arrays([*(pa.array(c[starts[keep]]) for c in phrase), pa.array(counts[keep])], batch.schema.names)
    return begun


def _frequent(rows: DataFrame, keys: list[str], place: str, least: int) -> DataFrame:
    """Rows whose ``n`` adds up to ``least`` over all shards, with the sum ``f`` and an ``id`` for equal ``keys``.

    The id is the first shard that has them with their place there.
    """
    same = Window.partitionBy(*keys)
    here = F.shiftleft("shard", 32).bitwiseOR(F.col(place).cast("long"))
    return (rows.withColumn("f", F.sum("n").over(same)).where(F.col("f") >= least)
            .withColumn("id", F.min(here).over(same)).withColumn("first", F.col("id") == here))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, its number of ``words`` and occurrences ``f``, and the number ``n`` of words by ``lang``."""
    texts = docs.where(F.length(text_col) > 0).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = stored(texts.mapInArrow(_sharded, "shard long, lang string, words array<string>, counts array<long>, text binary"), "shards")
    totals = stored(shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")), "totals")
    listed = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    words = stored(_frequent(listed.selectExpr("shard", "lang", "place + 1 as place", "w.words as phrase", "w.counts as n"),
                             ["lang", "phrase"], "place", least), "words")
    # Numbers from 1 that fit 32 bits, given out in lanes; frequent words get small ones, which pack well.
    lane = F.pmod(F.xxhash64("id"), F.lit(LANES))
    place = F.row_number().over(Window.partitionBy(lane).orderBy(F.desc("f"), "id"))
    known = stored(words.where("first").select("lang", "phrase", "f", "id", ((place - 1) * LANES + lane + 1).alias("number")), "known")
    own = (words.select("shard", "place", "id").join(known.select("id", "number"), "id").groupBy("shard")
           .agg(F.collect_list(F.struct("place", "number")).alias("w")).selectExpr("shard", "w.place as places", "w.number as ids"))
    tasks = (totals.agg(F.sum("n")).first()[0] or 0) // SHARD + 1
    numbered = stored(shards.select("shard", "text").join(own, "shard"), "numbered")
    pairs = stored(numbered.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "pairs")
    marks = _marked(pairs)
    runs = numbered.mapInArrow(partial(_runs, marks=marks, triples=_marked_triples(numbered, marks, least)), RUN)
    runs = runs.union(pairs.selectExpr("pair", "0L", "0L", "n"))
    begun = runs.repartition(tasks, "pair").sortWithinPartitions("pair", "middle", "last").mapInArrow(_begun(least), RUN)
    phrases = stored(begun.groupBy("pair", "middle", "last").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "phrases")

    low = lambda name: F.col(name).bitwiseAND(F.lit(0xFFFFFFFF))
    parts = [F.shiftright("pair", 32), low("pair"), F.shiftright("middle", 32), low("middle"), F.col("last")]
    named = phrases.select("f", *[part.alias(f"n{k}") for k, part in enumerate(parts)])
    for k in range(LONGEST):
        word = known.select(F.col("number").alias(f"n{k}"), F.col("phrase").alias(f"w{k}"), *(["lang"] if k == 0 else []))
        named = named.join(word, f"n{k}", "inner" if k < 2 else "left")
    texts = [f"w{k}" for k in range(LONGEST)]
    named = named.select("lang", F.concat_ws(" ", *texts).alias("phrase"), F.size(F.array_compact(F.array(*texts))).alias("words"), "f")
    return known.select("lang", "phrase", F.lit(1).alias("words"), "f").union(named), totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, best: int = BEST) -> DataFrame:
    """The phrases of two to five words that hold together best, by language.

    A-Z count as small letters; ``[.,;:!?]`` and line ends cut a text into
    pieces, blanks and tabs cut these into words.  ``a`` counts a phrase's
    occurrences, at least ``least``, and ``n`` all words of the language.
    Every cut into two parts with ``l`` and ``r`` occurrences gives the score
    ``floor(1000 a n / (l r))``, and the cut with the lowest counts, the first
    of equals.  Phrases that never occur outside a longer one are left out.
    Returns the first ``best`` of each language by score, then ``a``, both
    descending, then phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.  A null language counts as ``und``, a null
    text as empty; repeated rows count again; an empty table gives no rows;
    other columns are ignored.
    """
    every, totals = frequent_phrases(docs, text_col, lang_col, least)
    every = stored(every, "frequent")
    part = lambda name: every.select("lang", F.col("phrase").alias(name), F.col("f").alias(name[0]))
    inner = "substring_index(phrase, ' ', words - 1)", "substring_index(phrase, ' ', 1 - words)"
    # One word more is enough: a phrase between a phrase and a longer one occurs as often as both.
    within = (every.where("words > 2").select("lang", F.explode(F.array(*map(F.expr, inner))).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    cuts = stored(every.where("words > 1").join(within, ["lang", "phrase"], "left").where("longer is null or longer < f")
                  .select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "words")
                  .selectExpr("*", "substring_index(phrase, ' ', k) as left", "substring_index(phrase, ' ', k - words) as rest"), "cuts")
    score = F.expr("1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    # The totals are one row for each language.
    scored = (cuts.join(part("left"), ["lang", "left"]).join(part("rest"), ["lang", "rest"]).join(F.broadcast(totals), "lang")
              .withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("m")).select("lang", "phrase", "m.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
