"""Physical plans keep filters at the scan, use top-k operators, and stay in the JVM."""

from __future__ import annotations

import pytest

from tickflow.plans import batch as b


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_text(b.volume_per_minute(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at," in plan


def test_only_needed_columns_are_read(spark, sf_dir):
    plan = plan_text(b.price_range(spark, sf_dir))
    assert "ReadSchema: struct<symbol:string,price:decimal(12,4)>" in plan


def test_top_n_and_top_k_per_day(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_text(b.recent_trades(spark, sf_dir))
    assert "WindowGroupLimit" in plan_text(b.top_movers_daily(spark, sf_dir))


def test_aggregates_combine_before_the_shuffle(spark, sf_dir):
    plan = plan_text(b.vwap(spark, sf_dir))
    assert "partial_sum" in plan and "partial_count" in plan


@pytest.mark.parametrize("name", [
    "latest_prices", "vwap", "price_range", "volume_per_minute", "ohlc_minute_bars", "late_trades",
    "price_as_of_alerts", "parse_trade_records", "flatten_frames", "trailing_window_stats",
    "backfill_alerts_from_trades", "volume_spike_scan", "trade_log", "alert_message_fields",
    "offset_gaps", "feed_silences", "read_feed_frames", "symbol_case_variants"])
def test_no_python_in_batch_plans(spark, sf_dir, name):
    plan = plan_text(getattr(b, name)(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
