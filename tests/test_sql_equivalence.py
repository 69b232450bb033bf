"""Every query with an SQL statement of its result returns what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck
from tickflow.operators import alert_history as ah
from tickflow.operators import frames as fr
from tickflow.operators import history as hi
from tickflow.operators import records as rc
from tickflow.operators import trades as tr
from tickflow.plans import batch as b

CASES = {
    "latest_prices": (b.latest_prices, tr.LATEST_PRICES_SQL),
    "vwap": (b.vwap, tr.VWAP_SQL),
    "vwap_rounded": (b.vwap_rounded, tr.VWAP_ROUNDED_SQL),
    "price_range": (b.price_range, tr.PRICE_RANGE_SQL),
    "price_range_long": (b.price_range_long, tr.PRICE_RANGE_LONG_SQL),
    "volume_per_minute": (b.volume_per_minute, tr.VOLUME_PER_MINUTE_SQL),
    "volume_series": (b.volume_series, tr.VOLUME_SERIES_SQL),
    "recent_trades": (b.recent_trades, tr.RECENT_TRADES_SQL),
    "ohlc_minute_bars": (b.ohlc_minute_bars, tr.OHLC_MINUTE_BARS_SQL),
    "daily_symbol_stats": (b.daily_symbol_stats, tr.DAILY_SYMBOL_STATS_SQL),
    "vwap_since": (b.vwap_since, tr.VWAP_SINCE_SQL),
    "top_volume_symbols": (b.top_volume_symbols, tr.TOP_VOLUME_SYMBOLS_SQL),
    "top_movers_daily": (b.top_movers_daily, tr.TOP_MOVERS_DAILY_SQL),
    "zero_volume_share": (b.zero_volume_share, tr.ZERO_VOLUME_SHARE_SQL),
    "stored_duplicates": (b.stored_duplicates, tr.STORED_DUPLICATES_SQL),
    "hourly_activity_profile": (b.hourly_activity_profile, tr.HOURLY_ACTIVITY_PROFILE_SQL),
    "watchlist_coverage": (b.watchlist_coverage, tr.WATCHLIST_COVERAGE_SQL),
    "unlisted_symbols": (b.unlisted_symbols, tr.UNLISTED_SYMBOLS_SQL),
    "late_trades": (b.late_trades, hi.LATE_TRADES_SQL),
    "recent_alerts": (b.recent_alerts, ah.RECENT_ALERTS_SQL),
    "alert_counts_daily": (b.alert_counts_daily, ah.ALERT_COUNTS_DAILY_SQL),
    "repeated_alerts": (b.repeated_alerts, ah.REPEATED_ALERTS_SQL),
    "latest_alert_per_symbol": (b.latest_alert_per_symbol, ah.LATEST_ALERT_PER_SYMBOL_SQL),
    "alert_rate_by_symbol": (b.alert_rate_by_symbol, ah.ALERT_RATE_BY_SYMBOL_SQL),
    "price_as_of_alerts": (b.price_as_of_alerts, ah.PRICE_AS_OF_ALERTS_SQL),
    "record_replays": (b.record_replays, rc.RECORD_REPLAYS_SQL),
    "producer_retries": (b.producer_retries, rc.PRODUCER_RETRIES_SQL),
    "offset_gaps": (b.offset_gaps, rc.OFFSET_GAPS_SQL),
    "partition_skew": (b.partition_skew, rc.PARTITION_SKEW_SQL),
    "retained_records": (b.retained_records, rc.RETAINED_RECORDS_SQL),
    "feed_silences": (b.feed_silences, fr.FEED_SILENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, sf_dir, odd_dir, name, which):
    folder = sf_dir if which == "sf" else odd_dir
    job, sql = CASES[name]
    df = job(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    # Doubles must match exactly: every double here is a correctly rounded result.
    assert_same_rows(rows_of(df), expected, rel=0.0)


def test_as_floats(spark, sf_dir):
    df = tr.as_floats(b.price_range(spark, sf_dir))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "double", "double", "double"]


@pytest.mark.parametrize("bucket", [60, 3_600, 86_400 * 30])
def test_as_of_lookup_bucket_sizes_agree(spark, odd_dir, bucket):
    from tickflow.operators import alert_history
    from tickflow.sources import tables as tb
    df = alert_history.price_as_of_alerts(tb.read_alerts(spark, odd_dir), tb.read_trades(spark, odd_dir), bucket)
    expected = duck(odd_dir).execute(ah.PRICE_AS_OF_ALERTS_SQL).fetchall()
    assert_same_rows(rows_of(df), expected)
