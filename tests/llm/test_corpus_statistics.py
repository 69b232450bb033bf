"""Fingerprints, phrases and whitening against plain Python on rows the tests build."""

import collections
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickflow.llm import fingerprints, phrases, whitening

SCHEMA = "doc_id long, text string, lang string, part string, next string, n long"


@pytest.mark.parametrize("part", [3, 4096])
def test_fingerprints_of_edited_texts(spark, monkeypatch, part):
    monkeypatch.setattr(fingerprints.with_next, "__defaults__", (part,))
    random = np.random.default_rng(5)
    long = lambda n: " ".join(f"w{k}" for k in random.integers(0, 5000, n))
    texts = [None, "", " \n", "one", "é", "two words", "ab cd ef gh ij", long(3000), long(40), long(900), "😀" * 9, long(2000)]
    rows = [(k * k, t, None, "x", "y", 1) for k, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.compare_edited(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    order = sorted(found, reverse=True)
    text = {r[0]: r[1] or "" for r in rows}
    for i, j in zip(order, order[1:] + order[:1]):
        half = len(text[i]) // 2
        edited = text[i][:len(text[i]) - half] + text[j][:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_next <= 1 and (found[i].fingerprint == "") == (not text[i].split())
        if len(text[i]) > 5000 and len(text[j]) > len(text[i]) / 2:
            assert abs(found[i].near_edited - 0.5) < 0.15 and found[i].near_next < 0.05
    assert fingerprints.compare_edited(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_repeated_and_missing_ids_have_a_next_text(spark):
    rows = [(1, "a", "", "", "", 0), (1, "b", "", "", "", 0), (None, "c", "", "", "", 0), (5, "d", "", "", "", 0)]
    found = fingerprints.with_next(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text"), "doc_id", ["text"], 1).collect()
    assert {r.text: r.next.text for r in found} == {"d": "a", "a": "b", "b": "c", "c": "d"}


def test_sketches_estimate_containment_and_merge(spark):
    words = [f"w{k}" for k in np.random.default_rng(6).integers(0, 9000, 20_000)]
    row = (" ".join(words), " ".join(words[:1000]), " ".join(words[5000:]))
    found = (spark.createDataFrame([row], "a string, b string, c string").select(*[fingerprints.sketch(c).alias(c) for c in "abc"])
             .withColumn("bc", fingerprints.merged("b", "c"))
             .select(fingerprints.containment("b", "a"), fingerprints.containment("a", "b"), fingerprints.containment("a", "bc")).first())
    assert found == pytest.approx((1, 0.05, 0.8), abs=0.04)


def plain_phrases(rows, least, best):
    """Count all phrases, score and sort them, by the definitions."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    found = []
    for lang, f in counts.items():
        chosen = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q in chosen for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and f[q] >= f[q[i:j]]}
        scored = []
        for p in chosen - inside:
            cuts = [(1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, rest) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, rest, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("shard", [60, 1 << 21])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    random = np.random.default_rng(9)
    known = ["New York City", "as far as i can tell", "À la carte", "the the the", "un deux, trois", "a\tb", "😀 é"]
    pick = lambda: random.choice(known) if random.random() < 0.3 else f"w{int(random.zipf(1.4)) % 40}"
    rows = [("".join(pick() + random.choice([" ", " ", " ", "  ", ". ", "\n", " "]) for _ in range(30)), ["en", "fr", None][k % 3]) for k in range(120)]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("alone", "xx")]
    df = spark.createDataFrame([(k, t, lang, "x", "y", 1) for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.collocations(df, least=4, best=50).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 4, 50) and len(found) > 60


def test_runs_are_no_more_than_words():
    x = np.tile(np.arange(1, 40), 50)
    row = {"text": [phrases.packed(x)], "places": [list(range(1, 40))], "ids": [list(range(1, 40))]}
    found = pa.Table.from_batches(phrases._runs([pa.RecordBatch.from_pydict(row)])).to_pandas()
    assert len(found) <= 39 + phrases.LONGEST and found["n"].sum() == len(x) - 1


def test_pairs_that_are_rare_give_no_runs(spark, monkeypatch):
    """Sixty words in random order: all are frequent, but of their pairs only one is."""
    moved, begun = spark.sparkContext.accumulator(0), phrases._begun

    def counted(least):
        def rows(batches):
            for batch in batches:
                moved.add(batch.num_rows)
                yield from begun(least)([batch])
        return rows

    monkeypatch.setattr(phrases, "_begun", counted)
    words = [f"w{k}" for k in np.random.default_rng(4).integers(0, 60, 6000)]
    rows = [(1, " ".join(words), None, "", "", 1), (2, "w1 w2. " * 50, None, "", "", 1)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=30).collect()
    assert [r.phrase for r in found] == ["w1 w2"] and 0 < moved.value < 10


def test_triples_that_are_rare_lengthen_no_runs(spark, monkeypatch):
    """Twelve words in random order: all their pairs are frequent, but of their triples only one is."""
    moved, begun = spark.sparkContext.accumulator(0), phrases._begun

    def counted(least):
        def rows(batches):
            for batch in batches:
                moved.add(batch.num_rows)
                yield from begun(least)([batch])
        return rows

    monkeypatch.setattr(phrases, "_begun", counted)
    words = [f"w{k}" for k in np.random.default_rng(4).integers(0, 12, 12_000)]
    rows = [(1, " ".join(words), None, "", "", 1), (2, "w1 w2 w3. " * 50, None, "", "", 1)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), least=40).collect()
    assert [r.phrase for r in found if r.phrase.count(" ") > 1] == ["w1 w2 w3"] and 144 <= moved.value < 160


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert phrases.collocations(spark.createDataFrame([(1, "one two", None, "", "", 1)], SCHEMA)).isEmpty()


VECTORS = "vec_id long, embedding array<double>, component string, vector int"


def test_whitening_equals_a_dense_solution(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 40)) @ random.normal(size=(40, 40)) * 0.2
    x[:, 7] = x[:, 3]  # one direction without any variance
    odd = [(900, None), (901, []), (902, [float("nan")] * 40), (903, [None] * 40), (904, [float("inf")] + [0.0] * 39)]
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(x)] + [(k, v, "x", 1) for k, v in odd]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3)).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * x).astype("i8") + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    white = found["whitened"].to_numpy().reshape(300, 32)
    assert np.abs(np.abs(white) - np.abs(centred @ axes / np.sqrt(values))).max() < 1e-8
    assert np.allclose(found["explained"][:32], values / np.trace(centred.T @ centred / 300), rtol=1e-9)
    assert found["deviation"].tolist()[::32] == ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {300} and found["identity_error"].max() < 1e-9


def test_whitening_of_few_equal_and_huge_vectors(spark):
    none = [[], [(1, [1.0, 2.0], "", 0)], [(k, [1.0, 2.0], "", 0) for k in range(5)]]
    assert all(whitening.whiten(spark.createDataFrame(rows, VECTORS)).isEmpty() for rows in none)
    # Equal variance in all directions, and numbers whose squares pass 64 bits.
    rows = [(k, [s * 1e12 if i == k // 2 else 0.0 for i in range(4)], "", 0) for k, s in enumerate([1, -1] * 4)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == 32 and {r.explained for r in found} == {0.25} and found[0].identity_error < 1e-9
    assert {r.deviation for r in found} == {None}


def test_polynomial_and_roots_are_exact():
    random = np.random.default_rng(1)
    a = random.integers(-9, 9, (9, 5))
    matrix = (a @ a.T).astype(object)
    p = 2**31 - 1
    found = [int(c) if c < p // 2 else int(c) - p for c in whitening.polynomial_modulo(matrix[:4, :4], p)]
    assert found == np.rint(np.poly(matrix[:4, :4].astype("f8"))).astype("i8").tolist()
    # (x - 7)^2 (x - 5) x^2
    assert whitening.largest_roots([1, -19, 119, -245, 0, 0], 8, 4, 0) == [7, 7, 5, 0]
