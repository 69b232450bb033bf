"""Byte-level BPE over a corpus: frequent words are encoded once, wherever they stand.

The words of all texts are counted.  A bounded number of the most frequent ones
is encoded once, and goes to every task.  There the texts are split again; the
few words that are not among these are encoded on the spot, which costs less
than to move them to their ids and back.  So no text leaves its task.  The ids
are decoded through the table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import gather, stored

#: Unicode's White_Space property, spelled out because Java's \s is ASCII only.
_WS = r"\t-\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: The vocabulary's split pattern.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
#: Most words that every task holds, in about 30 MB; all others are encoded where they stand.
HEAD_WORDS = 1_000_000
#: Most bytes of these words and their ids, and the longest of them in bytes.
HEAD_BYTES, LONG_WORD = 1 << 26, 64


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merge the pair of lowest rank, leftmost first, until none is left.

    A heap of candidate pairs keeps this near-linear for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # ends[i]: end of the part that starts at i, 0 once merged away
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(word):
            end = ends[ends[i]]
            if (rank := ranks.get(word[i:end])) is not None:
                heapq.heappush(heap, (rank, i, end))

    for i in range(len(word) - 1):
        offer(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle == len(word) or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[i], ends[middle] = end, 0
        if end < len(word):
            before[end] = i
        offer(i)
        offer(before[i])
    ids, i = [], 0
    while i < len(word):
        ids.append(ranks[word[i:ends[i]]])
        i = ends[i]
    return ids


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2^28 in one to four bytes each: seven bits a byte, all but the last byte marked."""
    sevens = np.stack([numbers >> 21 | 128, numbers >> 14 | 128, numbers >> 7 | 128, numbers & 127], axis=1).astype("u1")
    used = np.stack([numbers >> 21 > 0, numbers >> 14 > 0, numbers >> 7 > 0, numbers >= 0], axis=1)
    return sevens[used].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    sevens = np.frombuffer(data, "u1").astype("i8")
    lasts = np.flatnonzero(sevens < 128)
    sizes = np.diff(lasts, prepend=-1)
    places = np.repeat(lasts, sizes) - np.arange(len(sevens))
    return np.add.reduceat((sevens & 127) << 7 * places, lasts - sizes + 1) if len(lasts) else lasts


def _cut(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each of ``ends`` and the next."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype("i4")), pa.py_buffer(data)])


def pretokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))


def encode_vocabulary(texts: DataFrame, text_col: str, ranks, head_words: int) -> DataFrame:
    """The most frequent words, at most ``head_words``, with their number of tokens ``size`` and packed ``ids``."""
    def encoded(batches):
        table = ranks.value
        for batch in batches:
            ids = [np.array(encode_word(w.encode(), table)) for w in batch["word"]]
            yield pd.DataFrame({"word": batch["word"], "size": [len(i) for i in ids], "ids": [packed(i) for i in ids]})

    words = texts.select(F.explode(pretokens(F.col(text_col))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # Long words, and words that stand only once, are encoded where they stand.
    words = stored(words.where((F.col("n") > 1) & (F.octet_length("word") <= LONG_WORD)), "vocabulary")
    # Words are counted by size of their count, so that the head holds whole classes and stays within its bounds.
    size = F.floor(F.log2(F.col("n").cast("double")) * 16).cast("int")
    classes = words.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.sum(F.octet_length("word")).alias("bytes"))
    left, room, cut = head_words, HEAD_BYTES, None
    for row in classes.orderBy(F.desc("size")).collect():
        left, room = left - row["words"], room - 5 * row["bytes"]  # a byte gives at most one id of four bytes
        if min(left, room) < 0:
            break
        cut = row["size"]
    head = words.where(size >= cut if cut is not None else F.lit(False))
    return head.select("word").mapInPandas(encoded, "word string, size int, ids binary")


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
           head_words: int = HEAD_WORDS) -> DataFrame:
    """Encode and decode every text: ``id_col``, ``ids`` and ``decoded`` as binary, one row per input row.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text counts
    as empty and gives no ids.  Repeated rows and repeated or null ids each
    keep their own row; an empty table gives an empty result.  Other columns
    of ``docs`` are ignored, whatever their names.
    """
    spark = docs.sparkSession
    table = load_ranks(rank_path)
    ranks = spark.sparkContext.broadcast(table)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    top = encode_vocabulary(texts, "text", ranks, head_words).toArrow().combine_chunks()
    head = spark.sparkContext.broadcast((
        pa.array(top["word"].to_pylist(), pa.string()), unpacked(b"".join(top["ids"].to_pylist())).astype("<u4"),
        np.concatenate([[0], np.cumsum(top["size"].to_numpy())]).astype("int64")))
    del top

    token_bytes = sorted(table, key=table.get)
    slots = np.array(sorted(table.values()))
    sizes = np.zeros(int(slots[-1]) + 1, "int64")
    sizes[slots] = [len(t) for t in token_bytes]
    tokens = spark.sparkContext.broadcast((
        np.frombuffer(b"".join(token_bytes), "u1"), np.concatenate([[0], np.cumsum(sizes)])))

    def encoded(batches):
        known, head_ids, head_ends = head.value
        for batch in batches:
            words = batch.column("words")
            flat = words.flatten()
            codes = pc.fill_null(pc.index_in(flat, value_set=known), -1).to_numpy(zero_copy_only=False).astype("int64")
            # The batch's own words follow the frequent ones.
            is_rare = codes < 0
            own = flat.filter(pa.array(is_rare)).dictionary_encode()
            own_ids = [encode_word(w.encode(), ranks.value) for w in own.dictionary.to_pylist()]
            own_ends = np.cumsum([0, *map(len, own_ids)])
            own_ids = np.fromiter(itertools.chain.from_iterable(own_ids), "<u4", own_ends[-1])
            rare = own.indices.to_numpy()
            counts = np.empty(len(codes), "int64")
            counts[~is_rare] = np.diff(head_ends)[codes[~is_rare]]
            counts[is_rare] = np.diff(own_ends)[rare]
            at_rare = np.repeat(is_rare, counts)
            ids = np.empty(len(at_rare), "<u4")
            ids[~at_rare] = gather(head_ids, head_ends, codes[~is_rare])
            ids[at_rare] = gather(own_ids, own_ends, rare)
            # Where each text ends, in words, in ids and in bytes.
            ends = np.cumsum([0, *pc.list_value_length(words).to_pylist()])
            ends = np.append(0, np.cumsum(counts))[ends]
            token_text, token_ends = tokens.value
            bytes_at = np.append(0, np.cumsum(np.diff(token_ends)[ids]))[ends]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _cut(ids, 4 * ends), _cut(gather(token_text, token_ends, ids), bytes_at)], ["id", "ids", "decoded"])

    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.select("id", pretokens(F.col("text")).alias("words"))
            .mapInArrow(encoded, f"id {id_type}, ids binary, decoded binary")
            .withColumnRenamed("id", id_col))


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes, per text."""
    return encoded.select(
        id_col, F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
