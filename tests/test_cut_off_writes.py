"""Writes that stopped midway, and texts that only look like JSON or times."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions.json import parse_iso_time
from tickflow.operators import frames as fr
from tickflow.operators import ingest as ing
from tickflow.operators.records import parse_messages
from tickflow.plans import batch as b
from tickflow.sources import tables as tb


def cut_off(folder):
    """Leave a copy of a finished attempt as a write that stopped: some of its files and no mark of success."""
    attempt = next(os.path.join(folder, d) for d in os.listdir(folder) if d.startswith("attempt="))
    half = os.path.join(folder, "attempt=a0")
    os.mkdir(half)
    shutil.copy(next(os.path.join(attempt, f) for f in sorted(os.listdir(attempt)) if f.startswith("part-")), half)
    return half


def test_cut_off_batch_is_written_again(spark, tmp_path):
    rows, path = spark.range(100).repartition(4), str(tmp_path / "table")
    assert tb.read_batches(spark, path, rows.schema).isEmpty()
    assert tb.write_batch(rows, path, 3)
    cut_off(os.path.join(path, "batch=3"))
    os.makedirs(os.path.join(path, "batch=4", "attempt=a1", "_temporary"))
    assert not tb.write_batch(rows, path, 3)
    assert tb.write_batch(rows, path, 4)
    assert tb.read_batches(spark, path, rows.schema).count() == 200
    assert {r.batch for r in tb.read_log(spark, path).select("batch").distinct().collect()} == {3, 4}


def test_cut_off_version_is_not_current(spark, sf_dir, tmp_path):
    trades, out = tb.read_trades(spark, sf_dir), str(tmp_path / "by_day")
    first = b.rewrite_by_day(trades, out)
    os.makedirs(os.path.join(out, "version=1", "attempt=a0", "day=2026-03-10"))
    assert b.current_version(spark, out).endswith(first.removeprefix(str(tmp_path)))
    b.rewrite_by_day(trades, out)
    assert spark.read.parquet(b.current_version(spark, out)).count() == trades.count()


# Deliberately odd texts, made up for the test.
OBJECTS = {
    '{"symbol":"A","volume":1}': True, ' \n{"symbol":"A"}\n': True, "{}": True, '{"symbol":5,"price":"x"}': True,
    '{"symbol":"A"}{"x":1}': False, '{"symbol":"A"} junk}': False, '{"a":1},"b":{}': False, "[1]": False, "1": False,
    "{'symbol':'A'}": False, '{"symbol":"A"': False, "": False, '{"a":1}} junk {': False,
}


def test_only_whole_objects_parse(spark):
    rows = spark.createDataFrame([(0, k, "A", t, None) for k, t in enumerate(OBJECTS)], schemas.TOPIC_RECORDS)
    found = {r.value: not r.corrupt for r in parse_messages(rows).collect()}
    assert found == OBJECTS


def test_volume_is_the_top_level_one(spark):
    text = '{"m":{"volume":3},"symbol":"A","volume":10.0}'
    row = parse_messages(spark.createDataFrame([(0, 0, "A", text, None)], schemas.TOPIC_RECORDS)).first()
    assert (row.volume, row.volume_literal) == (10.0, "10.0")


@pytest.mark.parametrize("text, valid", [
    ("2026-03-20T10:00:00+00:00", True), ("2026-03-20T10:00:00.123456Z", True), ("2026-03-20T10:00:00", False), ("2026", False),
    ("12:30", False), ("2026-03-20T10:00:00 America/New_York", False), ("2026-13-20T10:00:00Z", False)])
def test_times_need_a_date_and_an_offset(spark, text, valid):
    assert (spark.range(1).select(parse_iso_time(F.lit(text))).first()[0] is not None) == valid


def test_frame_type_and_elements_one_by_one(spark):
    raw = ['{"data":[{"type":5}],"type":"trade"}', '{"type":"trade","data":[1,{"s":"A","p":2.5}]}', '{"type":5}']
    frames = spark.createDataFrame([(k, None, t) for k, t in enumerate(raw)], schemas.FEED_FRAMES)
    assert [r.frame_type for r in fr.frame_report(frames).orderBy("frame_no").collect()] == ["trade", "trade", None]
    found = fr.flatten_frames(frames.where("frame_no = 1")).orderBy("elem_index").collect()
    assert [(r.elem_index, r.symbol, r.price) for r in found] == [(0, None, None), (1, "A", 2.5)]


def test_offsets_that_do_not_fit_are_an_error(spark):
    ids = spark.sql(f"select 0 as p, {2**44} as o").select(ing.record_id(F.col("p"), F.col("o")))
    with pytest.raises(Exception, match="offset of"):
        ids.collect()
