"""Trading jobs over the landed trades and quotes: candles, fills and execution quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import candles, fills, quote_match
from tickwise.sources.tables import read_table


def trade_quote_match(spark: SparkSession, root: str) -> DataFrame:
    """Every landed trade with the best bid and ask that stood when it arrived, and its effective spread."""
    return quote_match.match_quotes(read_table(spark, root, "trades"), read_table(spark, root, "book_ticker"))


def price_candles(spark: SparkSession, root: str) -> DataFrame:
    """1-minute, 5-minute and 1-hour candles with the volume that buyers initiated."""
    return candles.price_candles(read_table(spark, root, "trades"))


def fill_volume(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume per minute and symbol, with fills counted once that are reported twice."""
    return fills.fill_volume(read_table(spark, root, "trades"))
