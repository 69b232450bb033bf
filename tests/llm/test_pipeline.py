"""Every stage of the corpus pipeline on small, odd rows, each judged on its own input."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, spans int"
WORDS = " ".join(f"word{k}" for k in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test, password included.
    texts = [(1, WORDS), (2, WORDS), (3, None), (4, ""), (5, "my password=hunter2hunter2 é"), (None, "no id"), (7, "twice here"), (7, "twice here"), (8, WORDS + " end")]
    rows = [(i, t, "en" if k % 2 else None, [None, "a", "b"][k % 3], None if t is None else len(t), "s", "r", 1) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


def kept(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())


def test_stages_keep_columns_and_clean_rows(spark, docs, sf_dir):
    found = {name: stage(spark, docs, sf_dir) for name, stage in pipeline.STAGES}
    assert all(df.schema.names == docs.schema.names for df in list(found.values())[:-1])
    assert kept(found["near duplicates"]) == [(False, i) for i in (1, 3, 4, 5, 7, 7)] + [(True, 0)]
    clean = {r.doc_id: r for r in found["secrets"].collect()}
    assert len(clean) == 8 and clean[5].text == "my [SECRET] é" and clean[5].n_chars == 13 and clean[3].text is None and clean[1].text == WORDS
    mixed = found["source mix"].collect()
    assert {(r.size, r.row, r.spans) for r in mixed} == {("s", "r", 1)} and {3, 4} <= {r.doc_id for r in mixed}
    assert {r.n_tokens for r in found["tokens"].where("doc_id in (3, 4)").collect()} == {0} and found["tokens"].count() == 9


def test_stages_take_empty_tables(spark, docs, sf_dir):
    assert all(stage(spark, docs.limit(0), sf_dir).isEmpty() for _, stage in pipeline.STAGES)
