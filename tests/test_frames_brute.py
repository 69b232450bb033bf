"""Frame jobs on the landed tables against Python's own JSON reader."""

from __future__ import annotations

import json

import pytest

from tickflow.operators import frames as fr
from tickflow.sources import tables as tb


def python_frames(spark, folder):
    out = []
    for r in tb.read_frames(spark, folder).collect():
        try:
            f = json.loads(r.raw)
        except ValueError:
            f = None
        out.append((r, f if isinstance(f, dict) else None))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_frame_report_matches_python(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    got = {r.frame_no: r for r in fr.frame_report(tb.read_frames(spark, folder)).collect()}
    for r, f in python_frames(spark, folder):
        g = got[r.frame_no]
        assert g.parsed == (f is not None), r.raw[:200]
        want_type = f.get("type") if f is not None and isinstance(f.get("type"), str) else None
        assert g.frame_type == want_type, r.raw[:200]
        data = f.get("data") if f is not None else None
        assert g.n_elements == (len(data) if isinstance(data, list) else None), r.raw[:200]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_flatten_matches_python(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    got = {(r.frame_no, r.elem_index): r for r in fr.flatten_frames(tb.read_frames(spark, folder)).collect()}
    expected = {}
    for r, f in python_frames(spark, folder):
        if f is None or f.get("type") != "trade" or not isinstance(f.get("data"), list):
            continue
        for i, e in enumerate(f["data"]):
            e = e if isinstance(e, dict) else {}
            num = (lambda x: float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None)
            expected[(r.frame_no, i)] = (e.get("s"), num(e.get("p")), num(e.get("v")), e.get("t"))
    assert set(got) == set(expected)
    for k, (s, p, v, t) in expected.items():
        g = got[k]
        assert (g.symbol, g.price, g.volume, g.vendor_ts) == (s, p, v, t), k
