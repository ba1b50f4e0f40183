"""Alert rules over the metric tables: evaluation, held states and notifications.

Two rules run every 30 s: ``volatility`` counts trade windows with
``volatility_alert`` and ``spread`` counts spread windows with
``spread_warning``, over all symbols, whose start lies in the minute up to the
tick. A rule fires once its condition has held for a minute. Each flagged
window is mapped to the few ticks that see it (at most lookback/step + 1), so
evaluation is a bounded explode and an aggregate, never a join of every tick
with every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.ordering import prefix_sum
from tickwise.operators.dashboard import ts

RULES = ("volatility", "spread")
STEP_SECONDS = 30
LOOKBACK_SECONDS = 60
HOLD_SECONDS = 60

# Titles and annotations of the two rules, as shown in notifications.
RULE_TEXT = {
    "volatility": ("Volatility Alert", "Trade prices spread further than usual within a minute",
                   "At least one tracked symbol had a volatile minute just now."),
    "spread": ("Spread Warning", "The gap between bids and asks has widened",
               "At least one tracked symbol had wide quotes just now."),
}


def _tick_count(start: str, end: str, step: int) -> int:
    import datetime as dt
    a = dt.datetime.fromisoformat(start)
    b = dt.datetime.fromisoformat(end)
    return int((b - a).total_seconds() // step) + 1


def flagged_windows(trade_m: DataFrame, spread_m: DataFrame) -> DataFrame:
    """(rule, window_start) of every flagged window of either table."""
    vol = trade_m.filter(F.col("volatility_alert")).select(F.lit("volatility").alias("rule"), "window_start")
    spr = spread_m.filter(F.col("spread_warning")).select(F.lit("spread").alias("rule"), "window_start")
    return vol.unionByName(spr)


def tick_grid(spark: SparkSession, start: str, end: str, step: int = STEP_SECONDS,
              rules: tuple[str, ...] = RULES) -> DataFrame:
    """Every (rule, tick) from ``start`` to ``end`` inclusive, every ``step`` seconds."""
    n = _tick_count(start, end, step)
    return (spark.range(n).select(
        F.explode(F.array(*[F.lit(r) for r in rules])).alias("rule"),
        (ts(start) + F.make_dt_interval(secs=F.col("id") * F.lit(step))).alias("tick")))


def evaluate_alerts(spark: SparkSession, trade_m: DataFrame, spread_m: DataFrame, start: str, end: str,
                    step: int = STEP_SECONDS, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Per rule and tick: flagged windows with ``tick - lookback < window_start <= tick``, and ``count > 0``.

    Every tick has a row; no data means a count of 0 and a false condition.
    """
    n = _tick_count(start, end, step)
    step_us = step * 1_000_000
    d = F.unix_micros(F.col("window_start")) - F.unix_micros(ts(start))
    first = F.greatest(F.ceil(d / F.lit(step_us)), F.lit(0)).cast("bigint")
    last = F.least(F.ceil((d + F.lit(lookback * 1_000_000)) / F.lit(step_us)) - 1, F.lit(n - 1)).cast("bigint")
    near = F.col("window_start").between(ts(start) - F.make_dt_interval(secs=F.lit(lookback)), ts(end))
    seen = (flagged_windows(trade_m.filter(near), spread_m.filter(near))
            .select("rule", first.alias("k0"), last.alias("k1"))
            .filter(F.col("k0") <= F.col("k1"))
            .select("rule", F.explode(F.sequence("k0", "k1")).alias("k"))
            .groupBy("rule", "k").agg(F.count(F.lit(1)).alias("flagged"))
            .select("rule", (ts(start) + F.make_dt_interval(secs=F.col("k") * F.lit(step))).alias("tick"),
                    "flagged"))
    return (tick_grid(spark, start, end, step).join(seen, ["rule", "tick"], "left")
            .select("rule", "tick", F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"))
            .withColumn("condition", F.col("flagged") > 0))


def alert_states(evaluations: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Per rule and tick: ``normal``, ``pending`` or ``firing``, with the start of the current true run.

    A false tick is normal and resets the run; a true tick is pending until
    ``tick - run_start >= hold`` and firing from then on. Runs are numbered by
    a running count of false ticks in (rule, tick) order, computed as a
    distributed prefix sum, and each run's start is a grouped minimum.
    """
    flagged = evaluations.withColumn("_false", F.when(F.col("condition"), 0).otherwise(1))
    runs = prefix_sum(flagged, ["rule", "tick"], "_false", "_run")
    starts = (runs.filter(F.col("condition")).groupBy("rule", "_run")
              .agg(F.min("tick").alias("_start")))
    held = F.col("tick") - F.col("run_start") >= F.make_dt_interval(secs=F.lit(hold_seconds))
    return (runs.join(starts, ["rule", "_run"], "left")
            .withColumn("run_start", F.when(F.col("condition"), F.col("_start")))
            .select("rule", "tick",
                    F.when(~F.col("condition"), F.lit("normal")).when(held, F.lit("firing"))
                    .otherwise(F.lit("pending")).alias("state"),
                    "run_start"))


def _rule_text(rule: Column, index: int) -> Column:
    expr = F.lit(None).cast("string")
    for name, text in RULE_TEXT.items():
        expr = F.when(rule == F.lit(name), F.lit(text[index])).otherwise(expr)
    return expr


def alert_notifications(states: DataFrame, group_wait: int = 30, group_interval: int = 300,
                        repeat_interval: int = 3600, step: int = STEP_SECONDS) -> DataFrame:
    """Timed notification messages per alert name from the rule states.

    Each firing episode (an unbroken run that reached ``firing``) sends a
    first notice ``group_wait`` after it starts firing, repeats every
    ``repeat_interval`` while it lasts, and sends a resolution notice at the
    first ``group_interval`` step after the first notice that falls at or
    after the first normal tick. An episode still firing at the last tick has
    no resolution row.
    """
    firing = (states.filter(F.col("state") == "firing")
              .groupBy("rule", "run_start")
              .agg(F.min("tick").alias("fired_at"), F.max("tick").alias("last_firing")))
    # States come from a regular grid of ``step`` seconds: a run resolves at the tick after its
    # last firing tick when that tick is normal; past the end of the grid it is still open.
    following = states.filter(F.col("state") == "normal").select(
        "rule", (F.col("tick") - F.make_dt_interval(secs=F.lit(step))).alias("last_firing"),
        F.col("tick").alias("resolved_at"))
    bounds = states.groupBy("rule").agg(F.max("tick").alias("last_tick"))
    resolved = firing.join(following, ["rule", "last_firing"], "left").join(bounds, "rule")
    first = F.col("fired_at") + F.make_dt_interval(secs=F.lit(group_wait))
    episodes = resolved.withColumn("first_notice", first)
    until = F.coalesce(F.col("resolved_at"), F.col("last_tick"))
    repeats = F.floor((F.unix_micros(until) - F.unix_micros("first_notice") - 1) / F.lit(repeat_interval * 1_000_000))
    firing_rows = episodes.select(
        "rule", "run_start", F.lit("firing").alias("status"),
        F.explode(F.sequence(F.lit(0), F.greatest(repeats.cast("int"), F.lit(0)))).alias("k"), "first_notice") \
        .select("rule", "run_start", "status",
                (F.col("first_notice") + F.make_dt_interval(secs=F.col("k") * F.lit(repeat_interval))).alias("notify_at"))
    steps = F.ceil((F.unix_micros("resolved_at") - F.unix_micros("first_notice")) / F.lit(group_interval * 1_000_000))
    resolved_rows = (episodes.filter(F.col("resolved_at").isNotNull())
                     .select("rule", "run_start", F.lit("resolved").alias("status"),
                             (F.col("first_notice") + F.make_dt_interval(
                                 secs=F.greatest(steps, F.lit(0)) * F.lit(group_interval))).alias("notify_at")))
    rows = firing_rows.unionByName(resolved_rows)
    title = _rule_text(F.col("rule"), 0)
    return rows.select(
        F.col("rule"), title.alias("alertname"), "run_start", "status", "notify_at",
        F.format_string("%s: %s", title, F.when(F.col("status") == "firing", F.lit("started")).otherwise(F.lit("over")))
        .alias("subject"),
        F.format_string("%s (%s)\n%s. %s", title, F.col("status"), _rule_text(F.col("rule"), 1),
                        _rule_text(F.col("rule"), 2)).alias("body"))
