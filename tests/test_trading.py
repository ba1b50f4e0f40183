"""Trading jobs against their reference SQL and on hand-built cases."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from tests.compare import assert_same
from tickwise.operators import candles, fills, quote_match
from tickwise.plans import trading
from tickwise.plans.sql import reference_sql

JOBS = {"trade_quote_match": trading.trade_quote_match, "price_candles": trading.price_candles,
        "fill_volume": trading.fill_volume}
T0 = dt.datetime(2025, 3, 9, 23, 59)
TRADES = ("symbol string, event_time timestamp, ingestion_timestamp timestamp, event_type string, trade_id long, "
          "price decimal(20,8), quantity decimal(20,8), is_buyer_maker boolean, first_trade_id long, last_trade_id long")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(JOBS[name](spark, root), root, reference_sql()[name])


@pytest.mark.parametrize("seconds", [1, 7, 1000])
def test_quotes_are_carried_over_any_stretch(spark, seconds):
    draw = random.Random(seconds)
    quotes = [(draw.choice("AB"), T0 + dt.timedelta(seconds=draw.randint(5, 60)), k, Decimal(draw.randint(1, 9)), Decimal(draw.randint(1, 9)))
              for k in range(40)]
    trades = [(draw.choice(["A", "B", "C"]), T0, T0 + dt.timedelta(seconds=draw.randint(0, 90)), "trade", k, Decimal(5), Decimal(1), True, None, None)
              for k in range(80)]
    found = quote_match.match_quotes(
        spark.createDataFrame(trades, TRADES),
        spark.createDataFrame(quotes, "symbol string, ingestion_timestamp timestamp, update_id long, best_bid_price decimal(20,8), "
                                      "best_ask_price decimal(20,8)"), seconds).collect()
    assert len(found) == len(trades)
    for row in found:
        symbol, _, arrived, *_ = trades[row.trade_id]
        best = max((q for q in quotes if q[0] == symbol and q[1] <= arrived), key=lambda q: (q[1], q[2]), default=None)
        want = (best[1], best[3], best[4], abs(10 - best[3] - best[4])) if best else (None,) * 4
        assert (row.quote_time, row.bid, row.ask, row.effective_spread) == want


def test_repeats_are_found_in_overlapping_and_odd_ranges(spark):
    def row(symbol, kind, trade_id, first=None, last=None):
        return symbol, T0, T0, kind, trade_id, Decimal(1), Decimal(2), False, first, last
    ranges = [row("A", "aggTrade", 1, 10, 40), row("A", "aggTrade", 2, 12, 15), row("A", "aggTrade", 3, 60, 50),
              row("A", "aggTrade", 4, None, 90), row("B", "aggTrade", 5, 100, 100)]
    singles = [row(s, "trade", k) for s in ("A", "B", "C") for k in (9, 10, 16, 40, 41, 55, 100)]
    marked = fills.mark_repeats(spark.createDataFrame(ranges + singles + [row("A", "other", 20)], TRADES)).collect()
    assert len(marked) == len(ranges) + len(singles)
    assert sorted(r.symbol for r in marked if r.repeated) == ["A", "A", "A", "B"]


def test_short_candles_add_up_to_long_ones(spark):
    found = candles.price_candles(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "trades.parquet"))).collect()
    totals = {s: [sum(getattr(r, c) for r in found if r.window_seconds == s) for c in ("volume", "buy_volume", "trade_count")]
              for s in candles.LENGTHS}
    assert totals[60] == totals[300] == totals[3600] and totals[60][2] > 0


def test_no_trades(spark):
    none = spark.createDataFrame([], TRADES)
    assert candles.price_candles(none).count() == fills.fill_volume(none).count() == 0
