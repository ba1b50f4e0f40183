"""Trade-metric arithmetic against exact Decimal brute force on generated ticks."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from tickwise.operators import metrics

getcontext().prec = 60
EIGHT = Decimal("0.00000001")


def _brute(ticks):
    out = {}
    for sym in sorted({t[0] for t in ticks}):
        rows = [t for t in ticks if t[0] == sym]
        qs = [q for _, _, p, q in rows if q is not None]
        ps = [p for _, _, p, q in rows if p is not None]
        vol = sum(qs, Decimal(0))
        num = sum((p * q for _, _, p, q in rows if p is not None and q is not None), Decimal(0))
        vwap = (num / vol).quantize(EIGHT, ROUND_HALF_UP) if vol != 0 else None
        if ps:
            n = len(ps)
            var = (n * sum(p * p for p in ps) - sum(ps) ** 2) / (n * n)
            sd = var.sqrt().quantize(EIGHT, ROUND_HALF_UP)
            alert = var > 4
        else:
            sd, alert = None, False
        out[sym] = (len(rows), vol.quantize(EIGHT), vwap, max(ps) if ps else None, min(ps) if ps else None, sd, alert)
    return out


def test_metrics_match_decimal_brute_force(spark):
    rng = random.Random(11)
    ticks = []
    for i in range(2000):
        sym = f"S{rng.randint(0, 39)}"
        scale = [Decimal("0.00001"), Decimal("1"), Decimal("40000")][i % 3]
        price = None if rng.random() < 0.05 else (scale * Decimal(rng.randint(1, 10 ** 8)) / 10 ** 8
                                                  + scale).quantize(EIGHT)
        qty = None if rng.random() < 0.03 else Decimal(rng.randint(0, 10 ** 10)) / 10 ** 8
        ticks.append((sym, dt.datetime(2024, 1, 1, 0, 0, rng.randint(0, 59)), price, qty))
    df = spark.createDataFrame(ticks, "symbol string, event_time timestamp, price decimal(20,8), qty decimal(20,8)")
    got = {r.symbol: (r.trade_count, r.total_volume, r.vwap, r.price_high, r.price_low, r.price_stddev,
                      r.volatility_alert) for r in metrics.trade_metrics(df).collect()}
    assert got == _brute(ticks)
