"""What streams keep between micro-batches: ranges of positions read, and snapshots of live views."""

import collections
import os

import numpy as np

from tests.compare import assert_same_rows, rows_of
from tickflow.sources import tables as tb
from tickflow.streaming import live, seen


def test_replays_in_any_order_are_dropped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "STRETCH_BITS", 5)
    path, random = str(tmp_path / "seen"), np.random.default_rng(3)
    known = set()
    for batch_id in range(5):
        offsets = random.integers(0, 100, 60).tolist() if batch_id < 4 else list(range(100)) * 2
        rows = [(k % 2, k, f"v{k}") for k in offsets]
        batch = spark.createDataFrame(rows, "partition int, offset long, value string")
        for _ in range(2):  # a micro-batch may run again
            found = collections.Counter((r.partition, r.offset, r.value) for r in seen.unseen(batch, path, batch_id).collect())
            assert found == {row: 1 for row in set(rows) - known}
            seen.note(batch, path, batch_id)
        known |= set(rows)


def test_ranges_grow_with_gaps_only(spark, tmp_path):
    path = str(tmp_path / "seen")
    for batch_id, (start, end) in enumerate([(0, 3000), (5000, 9000), (3000, 4000)]):
        seen.note(spark.range(start, end).selectExpr("1 as partition", "id as offset"), path, batch_id)
    newest = tb.finished_batches(spark, path)[2]
    assert sorted((r.first, r.last) for r in spark.read.parquet(newest).collect()) == [(0, 3999), (5000, 8999)]


def test_reads_need_a_snapshot_and_the_batches_since(spark, tmp_path):
    path = str(tmp_path / "view")
    change = lambda batch_id, rows: tb.write_batch(spark.createDataFrame(rows, "k string, v int"), path, batch_id)
    change(0, [("a", 1), ("b", 1)])
    change(1, [("b", 2), ("c", None)])
    live.compact(spark, path, ["k"])
    assert_same_rows(rows_of(live.read_current(spark, path, ["k"])), [("a", 1), ("b", 2), ("c", None)])
    change(2, [("c", 3)])
    # The next snapshot is cut off, so the one before still counts.
    os.makedirs(os.path.join(path, live.SNAPSHOTS, "batch=2", "attempt=a0", "_temporary"))
    current = live.read_current(spark, path, ["k"])
    assert_same_rows(rows_of(current), [("a", 1), ("b", 2), ("c", 3)])
    files = current.inputFiles()
    assert any(live.SNAPSHOTS in f for f in files) and not any("/view/batch=0" in f or "/view/batch=1" in f for f in files)
    live.compact(spark, path, ["k"])
    assert {live.SNAPSHOTS in f for f in live.read_current(spark, path, ["k"]).inputFiles()} == {True}
