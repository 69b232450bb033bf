"""Quality classification by hierarchical empirical Bayes.

A document is judged by its own text and by the company it keeps.  A logistic
model, fitted to labelled documents, gives each text its evidence: which words
and runs of letters it uses, and a few traits of its form.  Grouped
sums of that evidence then give every host, and every path on it, a rate of
good documents; sparse ones are shrunk towards the level above, by as much as
the spread between the groups of that level suggests.  The path's rate moves
the document's odds.  A document never counts towards its own path's rate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import BLANKS, stored, word_count
from tickflow.llm.minhash import WordHashes

#: Labelled documents that the model is fitted to, at most; those with the smallest hashes.
SAMPLE = 20_000
#: A document is rejected if its chance of being good is below this.
LIMIT = 0.5
#: Most that the company may move a document's log odds, so that it settles doubtful cases only.
COMPANY = 2.0

#: Buckets that words, and runs of four bytes, are hashed to.
BUCKETS = 1 << 16
#: Bytes of a text that are looked at at once, which bounds memory for very long texts.
CHUNK = 1 << 20
#: A text's uses of its buckets add up to this.
WHOLE = 1 << 30


def traits(text: Column) -> list[Column]:
    """What the model sees of a text, each between 0 and about 1."""
    text = F.coalesce(text, F.lit(""))
    words = F.greatest(word_count(text), F.lit(1))
    rest = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda count, whole: F.least(F.lit(1.0), count / whole)
    return [
        share(F.length(text) - F.length(F.translate(text, "#*$%&<>", "")), words),
        share(F.length(text) - F.length(F.translate(text, "|", "")), words),
        share(F.length(text) - F.length(F.translate(text, "!", "")), words),
        share(size - rest(r"\p{Lu}+"), size),
        # Words that repeat the one before them.
        share(size - rest(rf"(?<=[{BLANKS}])([^{BLANKS}]++)[{BLANKS}](?=\1(?:[{BLANKS}]|$))"), size),
        share(F.length(text) - F.length(F.translate(text, "0123456789", "")), size),
        F.when(words < 10, 1.0).otherwise(0.0),
    ]


def buckets(text: str | None, hashes: dict[bytes, int]) -> list[list[np.ndarray]]:
    """Buckets of a text's words and of its runs of four bytes, A-Z as lower case, each in pieces."""
    data = (text or "").encode().lower()
    words = np.fromiter(map(hashes.__getitem__, data.split()), "u8") >> np.uint64(48)
    runs = []
    for start in range(0, max(0, len(data) - 3), CHUNK):
        b = np.frombuffer(data[start:start + CHUNK + 3], "u1").astype("u4")
        run = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
        runs.append(((run * np.uint32(2654435761)) >> np.uint32(16)).astype("i8"))
    return [[words.astype("i8")] if len(words) else [], runs]


def _uses(batches):
    """Add up how much the texts of each fold and label use every bucket; a text counts the same whatever its length."""
    hashes, sums = WordHashes(), {}
    for batch in batches:
        for fold, label, text in zip(batch["fold"], batch["quality"], batch["text"]):
            for kind, pieces in enumerate(buckets(text, hashes)):
                if pieces:
                    counts = sum(np.bincount(p, minlength=BUCKETS) for p in pieces)
                    total = sums.setdefault((fold, label, kind), np.zeros(BUCKETS, "i8"))
                    total += counts * WHOLE // counts.sum()
    for (fold, label, kind), total in sums.items():
        at = np.flatnonzero(total)
        yield pd.DataFrame({"fold": fold, "quality": label, "kind": kind, "bucket": at, "uses": total[at]})


def leanings_of_buckets(sample: DataFrame) -> np.ndarray:
    """How far each bucket speaks for good texts, from -1 to 1, by fold left out (or none: the last) and kind.

    Buckets that are rarely used lean little.  Without both kinds of labels nothing leans.
    """
    found = (sample.mapInPandas(_uses, "fold int, quality int, kind int, bucket int, uses long")
             .groupBy("fold", "quality", "kind", "bucket").agg(F.sum("uses").alias("uses")).toArrow())
    uses = np.zeros((2, 2, 2, BUCKETS))
    uses[tuple(found[c].to_numpy() for c in ("fold", "quality", "kind", "bucket"))] = found["uses"].to_numpy()
    leanings = np.zeros((3, 2, BUCKETS))
    for k, own in enumerate((uses[1], uses[0], uses.sum(axis=0))):
        total = own.sum(axis=2, keepdims=True)
        if total.all():
            bad, good = own / total
            leanings[k] = (good - bad) / (good + bad + 1 / BUCKETS)
    return leanings


def leaning(leanings: np.ndarray):
    """Function of columns: how the words and the runs of letters of a text lean on average, with the fold to leave out."""
    leanings = leanings.astype("f4")

    def lean(texts: pd.Series, folds: pd.Series) -> pd.DataFrame:
        hashes, rows = WordHashes(), []
        for text, fold in zip(texts, folds):
            rows.append([sum(float(leanings[fold, kind][p].sum(dtype="f8")) for p in pieces) / max(1, sum(map(len, pieces)))
                         for kind, pieces in enumerate(buckets(text, hashes))])
        return pd.DataFrame(rows, columns=["words", "runs"], dtype="f8")

    return F.pandas_udf(lean, "words double, runs double")


def fitted(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, sample: int = SAMPLE):
    """Evidence of a text as a function of its column: log odds by a ridge-penalised logistic regression.

    A labelled text is held against what the other half of them taught about
    words, so that the regression learns how far to trust words it has not seen.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("labelled"), "quality")
              .dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(sample))
    # The labels are bounded by the sample, so they travel and the texts stay.
    labelled = stored(docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled")).select(
        F.pmod(F.xxhash64("labelled", F.lit(1)), F.lit(2)).cast("int").alias("fold"),
        (F.col("quality") > 0).cast("int").alias("quality"), F.col(text_col).alias("text")), "labelled")
    leanings = leanings_of_buckets(labelled)
    known = labelled.withColumn("leaning", leaning(leanings)("text", "fold")).select(
        F.col("quality").cast("double"), "leaning.*", *[t.alias(f"t{k}") for k, t in enumerate(traits(F.col("text")))]).toPandas()
    x = np.column_stack([known.iloc[:, 1:].to_numpy("f8"), np.ones(len(known))])
    y, weights = known["quality"].to_numpy("f8"), np.zeros(x.shape[1])
    ridge = np.diag([0.01] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50 if len(known) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break

    def evidence(text: Column) -> Column:
        own = leaning(leanings)(text, F.lit(2))
        return sum((t * float(w) for t, w in zip([own["words"], own["runs"], *traits(text)], weights)), F.lit(float(weights[-1])))
    return evidence


def _strength(groups: DataFrame, rate: str, n: str, good: str) -> float:
    """Documents that the level above is worth, from the spread of the groups' rates (method of moments)."""
    m = groups.where(f"{n} > 0").agg(
        F.sum(n).alias("n"), F.sum(F.pow(F.col(n), 2)).alias("n2"), F.count("*").alias("k"),
        F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - F.col(rate), 2)).alias("spread"),
        (F.sum(F.col(n) * F.col(rate) * (1 - F.col(rate))) / F.sum(n)).alias("noise")).first()
    if not m["n"] or m["k"] < 2 or not m["noise"]:
        return 100.0
    between = (m["spread"] - m["k"] * m["noise"]) / m["n"]
    return float(min(1e4, max(1.0, m["noise"] / between - 1))) if between > 0 else 1e4


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
             text_col: str = "text", limit: float = LIMIT, columns: list[str] | None = None) -> DataFrame:
    """Judge every document: struct ``row`` with the input row, ``evidence``, ``company``, ``quality`` and ``kept``.

    ``row`` holds only ``columns`` if they are given.  It is stored with its
    evidence, so that each text is read and judged once.

    ``host`` and ``path`` name the groups that a document belongs to.
    ``evidence`` are the log odds by its text alone, ``company`` what its
    path adds, ``quality`` the resulting chance of being good.  Null texts
    count as empty, null hosts and paths as groups of their own; labels that
    are null are left out, and without any label all documents score 0.5 and
    are kept.  Repeated rows count as documents of their own; an empty table
    gives an empty result.
    """
    evidence = fitted(docs, labels, id_col, text_col)
    judged = stored(docs.select(F.struct(*(columns or ["*"])).alias("row"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                                F.coalesce(path.cast("string"), F.lit("")).alias("path"), evidence(F.col(text_col)).alias("evidence")), "judged")
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = float((total[1] or 0.0) + 0.5) / float((total[0] or 0) + 1)
    hosts = hosts.withColumn("overall", F.lit(overall))
    pull = _strength(hosts, "overall", "host_n", "host_good")
    rated = stored(paths.join(hosts, "host").withColumn(
        "host_rate", (F.col("host_good") + pull * overall) / (F.col("host_n") + pull)), "rates")
    path_pull = _strength(rated, "host_rate", "n", "good")

    odds = lambda p: F.log(p / (1 - p))
    own = F.col("good")  # of the document's path, without the document itself
    company = odds((own - F.col("self") + path_pull * F.col("host_rate")) / (F.col("n") - 1 + path_pull)) - odds(F.lit(overall))
    return (judged.withColumn("self", good).join(rated.select("host", "path", "n", "good", "host_rate"), ["host", "path"])
            .withColumn("company", F.greatest(F.lit(-COMPANY), F.least(F.lit(COMPANY), company)))
            .withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + F.col("company")))))
            .select("row", "evidence", "company", "quality", (F.col("quality") >= limit).alias("kept")))
