"""Many alerts seen as few: incidents of alerts that follow one another, and what other settings would have raised."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.messages import PRICE_SPIKE, VOLUME_SPIKE
from tickflow.operators.alerts import price_fires, volume_fires
from tickflow.operators.run_audit import first_stored
from tickflow.operators.window import trailing_features

#: Seconds without an alert that end an incident, and for which a cooldown silences a symbol.
PAUSE = 300
#: Seconds of trading before its first alert that belong to an incident.
LEAD = 60


def piece_of(time: Column, seconds: int) -> Column:
    """Number of the stretch of ``seconds`` that a time falls in."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def runs_of_events(events: DataFrame, time: str, pause: int, *measures: Column) -> DataFrame:
    """Number the runs of a symbol's events that no pause longer than ``pause`` seconds interrupts.

    Events in one stretch of that length are always in one run.  They are put
    together first, so only a few rows per symbol are put in order: one per
    ``symbol`` and ``piece``, with ``run``, ``first_at``, ``last_at`` and ``measures``.
    """
    pieces = events.groupBy("symbol", piece_of(F.col(time), pause).alias("piece")).agg(
        F.min(time).alias("first_at"), F.max(time).alias("last_at"), *measures)
    order = Window.partitionBy("symbol").orderBy("piece")
    begins = F.unix_micros("first_at") - F.lag(F.unix_micros("last_at")).over(order) > pause * 1_000_000
    return pieces.withColumn("_begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn(
        "run", F.sum("_begins").over(order)).drop("_begins")


def alert_incidents(trades: DataFrame, alerts: DataFrame, pause: int = PAUSE, lead: int = LEAD) -> DataFrame:
    """Incidents of a detector run: a symbol's alerts up to a pause, with the trading from ``lead`` seconds before.

    An alert that was stored twice counts once, at the time of its trade or,
    without one, when it was created.  Incidents lie further apart than
    ``lead``, so a trade belongs to one at most; it finds it by the stretch
    of time that both fall in.
    """
    if lead > pause:
        raise ValueError("incidents would share trades")
    stored = first_stored(trades)
    once = alerts.groupBy("message_no", "alert_type").agg(F.min_by(F.struct("symbol", "created_at"), "id").alias("a"))
    timed = once.join(stored.select("message_no", "ingested_at"), "message_no", "left").select(
        "a.symbol", "alert_type", F.coalesce("ingested_at", "a.created_at").alias("at"))
    count = lambda kind: F.count_if(F.col("alert_type") == kind)
    incidents = (runs_of_events(timed, "at", pause, count(PRICE_SPIKE).alias("price"), count(VOLUME_SPIKE).alias("volume"))
                 .groupBy("symbol", "run").agg(F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"),
                                               F.sum("price").alias("price_alerts"), F.sum("volume").alias("volume_alerts")).drop("run"))

    since = F.timestamp_micros(F.unix_micros("started_at") - lead * 1_000_000)
    spans = incidents.select("symbol", "started_at", "ended_at", since.alias("since")).withColumn(
        "piece", F.explode(F.sequence(piece_of(F.col("since"), pause), piece_of(F.col("ended_at"), pause))))
    trading = (stored.select("symbol", "ingested_at", "price", F.col("volume").alias("v"), piece_of(F.col("ingested_at"), pause).alias("piece"))
               .join(spans, ["symbol", "piece"]).where("ingested_at between since and ended_at")
               .groupBy("symbol", "started_at").agg(F.count(F.lit(1)).alias("trades"), F.sum("v").alias("volume"),
                                                    F.min("price").alias("low"), F.max("price").alias("high")))
    return incidents.join(trading, ["symbol", "started_at"], "left").fillna(0, ["trades", "volume"]).select(
        "symbol", "started_at", "ended_at", "price_alerts", "volume_alerts", "trades", "volume", "low", "high")


ALERT_INCIDENTS_SQL = """
WITH t AS (SELECT * FROM run_trades QUALIFY row_number() OVER (PARTITION BY message_no ORDER BY id) = 1),
a AS (SELECT a.symbol, a.alert_type, coalesce(t.ingested_at, a.created_at) AS moment
      FROM (SELECT * FROM run_alerts QUALIFY row_number() OVER (PARTITION BY message_no, alert_type ORDER BY id) = 1) a
      LEFT JOIN t USING (message_no)),
marked AS (SELECT *, moment - lag(moment) OVER (PARTITION BY symbol ORDER BY moment) > INTERVAL 300 SECOND AS begins FROM a),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY symbol ORDER BY moment) AS run FROM marked),
i AS (SELECT symbol, min(moment) AS started_at, max(moment) AS ended_at, count(*) FILTER (alert_type = 'price_spike') AS price_alerts,
             count(*) FILTER (alert_type = 'volume_spike') AS volume_alerts FROM numbered GROUP BY symbol, run)
SELECT i.*, count(t.id) AS trades, CAST(coalesce(sum(t.volume), 0) AS BIGINT) AS volume, min(t.price) AS low, max(t.price) AS high
FROM i LEFT JOIN t ON t.symbol = i.symbol AND t.ingested_at BETWEEN i.started_at - INTERVAL 60 SECOND AND i.ended_at GROUP BY ALL
"""

WINDOWS = (30, 60, 120, 300)
PRICE_PERCENTS = (1, 2, 3, 5)
VOLUME_MULTIPLES = (3, 5, 10)
SETTING = ["alert_type", "window_s", "threshold"]


def alerts_by_setting(trades: DataFrame, windows=WINDOWS, percents=PRICE_PERCENTS, multiples=VOLUME_MULTIPLES) -> DataFrame:
    """Replay a detector run: ``symbol``, ``ingested_at`` and the ``settings`` under which a trade raises an alert.

    Each window's figures are worked out once and held against all of its thresholds.
    """
    run = first_stored(trades).where("symbol <> ''").select(
        "symbol", "message_no", "ingested_at", F.col("price").cast("double").alias("price"), F.col("volume").cast("double").alias("volume"))
    raised = None
    for window in windows:
        setting = lambda kind, threshold: F.struct(
            F.lit(kind).alias("alert_type"), F.lit(window).alias("window_s"), F.lit(threshold).alias("threshold"))
        fired = F.array(*[F.when(price_fires(float(p)), setting(PRICE_SPIKE, p)) for p in percents],
                        *[F.when(volume_fires(float(m)), setting(VOLUME_SPIKE, m)) for m in multiples])
        found = trailing_features(run, window, "ingested_at", ["message_no"]).select(
            "symbol", "ingested_at", F.array_compact(fired).alias("settings")).where(F.size("settings") > 0)
        raised = found if raised is None else raised.union(found)
    return raised


def _after_cooldown(seconds: int):
    """Count alerts that are sorted by setting, symbol, run and time, and those that a cooldown leaves."""
    keys = [*SETTING, "symbol", "run"]

    def counted(batches):
        current, free_from = None, 0
        for batch in batches:
            if not len(batch):
                continue
            columns, times, rows = [batch[k].to_numpy() for k in keys], batch["at"].to_numpy(), []
            cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                key, kept = tuple(c[start] for c in columns), 0
                if key != current:
                    current, free_from = key, times[start]
                while (start_at := start + int(np.searchsorted(times[start:end], free_from))) < end:
                    free_from, kept = times[start_at] + seconds * 1_000_000, kept + 1
                rows.append((*key[:4], end - start, kept))
            yield pd.DataFrame(rows, columns=[*keys[:4], "alerts", "notices"])
    return counted


def compare_settings(raised: DataFrame, windows=WINDOWS, percents=PRICE_PERCENTS, multiples=VOLUME_MULTIPLES,
                     cooldown: int = PAUSE) -> DataFrame:
    """Per setting, the alerts of ``alerts_by_setting``, their symbols, and the notices that a cooldown leaves of them.

    A cooldown never outlasts a pause of its own length, so each run of a
    symbol's alerts between such pauses is gone through on its own, as a
    stream that holds one batch at a time.  Settings without alerts have zeros.
    """
    runs = runs_of_events(raised, "ingested_at", cooldown).select("symbol", "piece", "run")
    alerts = (raised.withColumn("piece", piece_of(F.col("ingested_at"), cooldown)).join(runs, ["symbol", "piece"])
              .select("symbol", "run", F.unix_micros("ingested_at").alias("at"), F.inline("settings")))
    keys = [*SETTING, "symbol", "run"]
    counts = (alerts.repartition(*keys).sortWithinPartitions(*keys, "at")
              .mapInPandas(_after_cooldown(cooldown), "alert_type string, window_s int, threshold int, symbol string, alerts long, notices long")
              .groupBy(*SETTING).agg(F.sum("alerts").alias("alerts"), F.count_distinct("symbol").alias("symbols"), F.sum("notices").alias("notices")))
    settings = [(kind, w, t) for w in windows for kind, some in ((PRICE_SPIKE, percents), (VOLUME_SPIKE, multiples)) for t in some]
    every = raised.sparkSession.createDataFrame(settings, "alert_type string, window_s int, threshold int")
    return every.join(counts, SETTING, "left").fillna(0)
