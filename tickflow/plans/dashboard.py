"""All six dashboard panels for one moment, as one long DataFrame.

Panels: latest prices, rounded VWAP, price range, volume series, recent
alerts and recent trades.  Each row carries its panel name, its position
within the panel and the panel row as JSON, so a client can render every
panel from one result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators import alert_history as ah
from tickflow.operators import trades as tr


def _newest(name: str, rows: DataFrame, n: int, order: list[str], columns: list[str]) -> DataFrame:
    """Panel of the ``n`` newest rows; the id that settles ties is not shown."""
    newest = [F.desc(c) for c in order]
    return _panel(name, rows.orderBy(*newest).limit(n), newest, columns)


def _panel(name: str, df: DataFrame, order: list, columns: list[str] | None = None) -> DataFrame:
    body = F.to_json(F.struct(*[F.col(c) for c in columns or df.columns]), {"ignoreNullFields": "false"})
    pos = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order))
    return df.select(F.lit(name).alias("panel"), pos.cast("int").alias("position"), body.alias("row"))


def snapshot(trades: DataFrame, alerts: DataFrame, as_of: str | dt.datetime | None = None,
             lookback: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    panels = [
        _panel("latest_prices", tr.latest_prices(trades), ["symbol"]),
        _panel("vwap", tr.vwap_rounded(trades), ["symbol"]),
        _panel("price_range", tr.price_range(trades), ["symbol"]),
        _panel("volume_series", tr.volume_series(trades, lookback, as_of), ["minute", "symbol"]),
        _newest("recent_alerts", alerts, 20, ah.RECENT_ALERT_ORDER, ah.RECENT_ALERT_COLUMNS),
        _newest("recent_trades", trades, 50, tr.RECENT_TRADE_ORDER, tr.RECENT_TRADE_COLUMNS),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
