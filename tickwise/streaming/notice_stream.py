"""Alert notices per rule and symbol, sent while metric windows stream in.

Rules are looked at every 30 seconds. An alert fires from the third look in a row that
finds a flagged window of the last minute. It then opens a cycle: a first notice
after a short wait, a repeated one every hour, and one that it is over. Where an alert stands
and what it waits for is state of its rule and symbol, kept in the stream's checkpoint.
Event-time timers continue cycles in which no more windows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.operators.alerts import HOLD_SECONDS, LOOKBACK_SECONDS, RULE_TEXT, STEP_SECONDS
from tickwise.sources import store
from tickwise.streaming.replay import BatchWriter

_SECOND = 1_000_000
STEP, LOOKBACK, HOLD = STEP_SECONDS * _SECOND, LOOKBACK_SECONDS * _SECOND, HOLD_SECONDS * _SECOND
FIRST_WAIT, CHECK_EVERY, REPEAT_AFTER = 30 * _SECOND, 300 * _SECOND, 3600 * _SECOND
#: Windows with equal starts can arrive in different batches, so none may be late before the next minute.
WATERMARK = "1 minute"

NOTICE_SCHEMA = ("rule string, symbol string, notified_at timestamp, status string, fired_at timestamp, subject string, "
                 "summary string, details string")


class Alert(NamedTuple):
    """Where an alert stands; all times in microseconds.

    ``flagged`` is the start of the last flagged window, ``tick`` the next look (none while nothing is waited for), ``since``
    the first look of the current row of true ones, ``fired_at`` the opening of the current cycle.
    """

    flagged: int | None = None
    tick: int | None = None
    since: int | None = None
    fired_at: int | None = None
    first_notice: int | None = None
    last_notice: int | None = None


_STATE_SCHEMA = ", ".join(f"{name} long" for name in Alert._fields)


def look_until(alert: Alert, end: int, notices: list[tuple[int, str, int]]) -> Alert:
    """The alert after all looks before ``end``; adds ``(notified_at, status, fired_at)`` to ``notices``."""
    flagged, tick, since, fired_at, first, last = alert
    while tick is not None and tick < end:
        true = flagged > tick - LOOKBACK
        since = (tick if since is None else since) if true else None
        firing = true and tick - since >= HOLD
        if fired_at is None:
            if firing:
                fired_at = tick
            elif not true:
                tick = None
                break
        elif first is None:
            if tick - fired_at >= FIRST_WAIT:
                if firing:
                    first = last = tick
                    notices.append((tick, "firing", fired_at))
                else:
                    fired_at = None
        elif (tick - first) % CHECK_EVERY == 0:
            if not firing:
                notices.append((tick, "resolved", fired_at))
                fired_at = first = last = None
            elif tick - last >= REPEAT_AFTER:
                last = tick
                notices.append((tick, "firing", fired_at))
        tick += STEP
    return Alert(flagged, tick, since, fired_at, first, last)


def see_window(alert: Alert, start: int, flag: bool, notices: list[tuple[int, str, int]]) -> Alert:
    """The alert after a window that starts at ``start``, no earlier than those before it."""
    alert = look_until(alert, start, notices)
    if not flag:
        return alert
    return alert._replace(flagged=start, tick=-(-start // STEP) * STEP if alert.tick is None else alert.tick)


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    alert = Alert(*state.get) if state.exists else Alert()
    notices: list[tuple[int, str, int]] = []
    passed = state.getCurrentWatermarkMs() * 1000
    if state.hasTimedOut:
        alert = look_until(alert, passed + 1, notices)
    else:
        windows = pd.concat([batch[["start", "flag"]] for batch in batches]).sort_values("start", kind="stable")
        for start, flag in zip(windows["start"].tolist(), windows["flag"].tolist()):
            alert = see_window(alert, start, flag, notices)
    if alert.tick is None:
        state.remove()
    else:
        state.update(tuple(alert))
        state.setTimeoutTimestamp(max(alert.tick, passed + 1000) // 1000)
    times, statuses, opened = zip(*notices) if notices else ((), (), ())
    yield pd.DataFrame({"rule": pd.Series([key[0]] * len(notices), dtype=object),
                        "symbol": pd.Series([key[1]] * len(notices), dtype=object),
                        "notified": pd.Series(times, dtype="int64"), "status": pd.Series(statuses, dtype=object),
                        "fired": pd.Series(opened, dtype="int64")})


def _windows(metrics: DataFrame, rule: str, flag: str) -> DataFrame:
    return (metrics.filter(F.col("window_start").isNotNull()).withWatermark("window_start", WATERMARK)
            .select(F.lit(rule).alias("rule"), "symbol", "window_start", F.unix_micros("window_start").alias("start"),
                    F.coalesce(flag, F.lit(False)).alias("flag")))


def _text(part: int) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for rule, text in RULE_TEXT.items() for x in (rule, text[part])]), F.col("rule"))


def alert_notices(trade_metrics: DataFrame, spread_metrics: DataFrame) -> DataFrame:
    """Streaming notices, a row each, from both metric tables as streams in the order of ``window_start``.

    Windows without a flag are kept up to the state: they tell that time has passed. A notice is sent once the windows of both
    tables have passed its time. Windows without a start are left out; those without a symbol form an alert of their own.
    """
    windows = _windows(trade_metrics, "volatility", "volatility_alert").unionByName(
        _windows(spread_metrics, "spread", "spread_warning"))
    notices = windows.groupBy("rule", "symbol").applyInPandasWithState(
        _follow, "rule string, symbol string, notified long, status string, fired long", _STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    named = F.coalesce("symbol", F.lit("unnamed symbol"))
    over = F.col("status") == "resolved"
    return notices.select(
        "rule", "symbol", F.timestamp_micros("notified").alias("notified_at"), "status",
        F.timestamp_micros("fired").alias("fired_at"),
        F.concat(_text(0), F.lit(" for "), named, F.when(over, F.lit(" is over")).otherwise(F.lit(""))).alias("subject"),
        _text(1).alias("summary"),
        F.concat(named, F.lit(": firing since "), F.date_format(F.timestamp_micros("fired"), "yyyy-MM-dd HH:mm:ss"),
                 F.when(over, F.lit(" UTC, now over.")).otherwise(F.lit(" UTC."))).alias("details"))


def notice_sink(spark: SparkSession, folder: str, checkpoint: str) -> BatchWriter:
    """Writes each batch of notices to ``folder``; a repeated batch replaces its first attempt."""
    run = store.stream_run(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_attempt(batch, folder, batch_id, run=run())

    return write


def start_notice_stream(trade_metrics: DataFrame, spread_metrics: DataFrame, folder: str, checkpoint: str,
                        trigger: dict | None = None, write: BatchWriter | None = None) -> StreamingQuery:
    """Keep the notices of both metric streams in ``folder`` (or give them to ``write``)."""
    return (alert_notices(trade_metrics, spread_metrics).writeStream.outputMode("append")
            .foreachBatch(write or notice_sink(trade_metrics.sparkSession, folder, checkpoint))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def notice_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice sent so far."""
    return store.read_attempts(spark, folder, NOTICE_SCHEMA, partition_cols=()).drop(store.BATCH_COLUMN, store.ATTEMPT_COLUMN)
