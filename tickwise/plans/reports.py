"""Dashboard, alerting and baseline jobs over the stored metric tables.

The dashboards show the half hour up to ``now``; alert rules are evaluated
every 30 s over the same range. The defaults below are the range and symbols
of the standard overview; every job takes them as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import alerts, baselines, dashboard, metrics
from tickwise.session import checkpoint_root
from tickwise.sources.tables import read_table

NOW = "2025-03-10 01:30:00"
RANGE_START = "2025-03-10 01:00:00"
RANGE_END = "2025-03-10 01:30:00"
CHART_SYMBOLS = ["KRLUSDT", "VEXUSDT", "MOAUSDT"]


def _tm(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_metrics")


def _sm(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spread_metrics")


def stored_range(spark: SparkSession, root: str) -> tuple[str, str]:
    """From the first minute with a stored metric window to the end of the last one; a single moment if there is none."""
    starts = _tm(spark, root).select("window_start").union(_sm(spark, root).select("window_start"))
    end = F.date_trunc("minute", F.max("window_start")) + F.expr("INTERVAL 1 MINUTE")
    found = starts.agg(*[F.date_format(t, "yyyy-MM-dd HH:mm:ss") for t in
                         (F.date_trunc("minute", F.min("window_start")), end)]).first()
    return (found[0], found[1]) if found[0] else (NOW, NOW)


def flag_trade_metrics(spark: SparkSession, root: str, threshold: float = metrics.VOLATILITY_THRESHOLD) -> DataFrame:
    """Stored trade windows' flags recomputed with an absolute volatility threshold."""
    return metrics.flag_trade_metrics(_tm(spark, root), threshold)


def flag_spread_metrics(spark: SparkSession, root: str, multiplier: float = metrics.SPREAD_MULTIPLIER) -> DataFrame:
    """Stored spread windows' warning recomputed against their own minimum spread."""
    return metrics.flag_spread_metrics(_sm(spark, root), multiplier)


def recent_flag_counts(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    """Windows of the last five minutes with each anomaly flag, over all symbols."""
    return dashboard.recent_flag_counts(_tm(spark, root), _sm(spark, root), now)


def series_summary(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per-symbol totals and last values of the dashboard series over the range."""
    return dashboard.series_summary(_tm(spark, root), _sm(spark, root), start, end)


def current_vwap(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    """Latest VWAP per symbol from the last two minutes of windows."""
    return dashboard.current_vwap(_tm(spark, root), now)


def vwap_series(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """VWAP per trade window over the range, oldest first."""
    return dashboard.vwap_series(_tm(spark, root), start, end)


def trade_count_series(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END,
                       symbols: list[str] | None = None) -> DataFrame:
    """Trade count per window, one column per chart symbol."""
    return dashboard.trade_count_series(_tm(spark, root), start, end, symbols or CHART_SYMBOLS)


def spread_series(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END,
                  symbols: list[str] | None = None) -> DataFrame:
    """Mean spread per 30-second window, one column per chart symbol."""
    return dashboard.spread_series(_sm(spark, root), start, end, symbols or CHART_SYMBOLS)


def volatility_timeline(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Deviation where the volatility alert is set, null elsewhere."""
    return dashboard.volatility_timeline(_tm(spark, root), start, end)


def anomaly_events(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END,
                   n: int = 100) -> DataFrame:
    """The newest flagged trade windows with a readable label."""
    return dashboard.anomaly_events(_tm(spark, root), start, end, n)


def spread_warning_events(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END,
                          n: int = 50) -> DataFrame:
    """The newest warned spread windows with their statistics."""
    return dashboard.spread_warning_events(_sm(spark, root), start, end, n)


def latest_trades(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest landed trades."""
    return dashboard.latest_trades(read_table(spark, root, "trades"), n)


def latest_metrics(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The newest trade-metric windows."""
    return dashboard.latest_metrics(_tm(spark, root), n)


def evaluate_alerts(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Both alert rules evaluated at every 30-second tick of the range."""
    return alerts.evaluate_alerts(spark, _tm(spark, root), _sm(spark, root), start, end)


def alert_states(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Held alert state per rule and tick."""
    return alerts.alert_states(evaluate_alerts(spark, root, start, end))


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Timed firing and resolution messages per alert name, over all stored metric windows."""
    return alerts.alert_notifications(alert_states(spark, root, *stored_range(spark, root)))


def volume_spikes(spark: SparkSession, root: str, multiplier: float = baselines.VOLUME_MULTIPLIER) -> DataFrame:
    """Windows whose volume exceeds twice the trailing five-minute mean."""
    return baselines.volume_spikes(_tm(spark, root), multiplier)


def relative_volatility(spark: SparkSession, root: str,
                        multiplier: float = baselines.VOLATILITY_MULTIPLIER) -> DataFrame:
    """Windows whose deviation exceeds twice the trailing five-minute mean."""
    return baselines.relative_volatility(_tm(spark, root), multiplier)


def relative_spread(spark: SparkSession, root: str, multiplier: float = baselines.SPREAD_MULTIPLIER) -> DataFrame:
    """Spread windows whose mean exceeds three times the trailing five-minute median."""
    return baselines.relative_spread(_sm(spark, root), multiplier)


def signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stored windows breaking their enabled signal's own thresholds."""
    return baselines.signal_alerts(_tm(spark, root), _sm(spark, root), read_table(spark, root, "signals"))


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Signal alerts fanned out to the members of subscribed groups."""
    return baselines.route_alerts(signal_alerts(spark, root), read_table(spark, root, "groups"),
                                  read_table(spark, root, "members"))


def evaluate_and_notify_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate both rules every 30 s over all stored metric windows, hold them for a minute and produce the notification rows.

    The evaluations are checkpointed once (to the session's shared checkpoint
    folder) because both the held states and the notification episodes read them.
    """
    checkpoint_root(spark)
    evaluations = alerts.evaluate_alerts(spark, _tm(spark, root), _sm(spark, root), *stored_range(spark, root))
    states = alerts.alert_states(evaluations.checkpoint(eager=True))
    return alerts.alert_notifications(states)
