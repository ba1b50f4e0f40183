"""Typing bus records into tick rows.

Trade payloads carry ``e`` kind, ``E`` event ms, ``s`` symbol, ``t`` (trade) or
``a`` (aggTrade) id, ``p``/``q`` price and size as text, ``T`` trade ms, ``m``
buyer-is-maker, ``f``/``l`` id range and the ``ingestion_timestamp`` stamp.
Quote payloads carry ``u`` update id, ``s``, ``b``/``B`` bid and size, ``a``/``A``
ask and size, and the stamp. Every function here parses a payload once and drops
re-delivered copies afterwards, when only the typed columns are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import own_text, text_field, true_or_false, whole_number, with_object
from tickwise.functions.numeric import to_price
from tickwise.functions.time import iso_to_timestamp, millis_to_timestamp
from tickwise.sources.bus import POSITION, QUOTES_TOPIC, TRADES_TOPIC, topic_records

PAYLOAD = "_payload"


def _p() -> Column:
    return F.col(PAYLOAD)

TRADE_COLUMNS = ["event_time", "ingestion_timestamp", "symbol", "event_type", "trade_id", "price",
                 "quantity", "is_buyer_maker", "first_trade_id", "last_trade_id"]
QUOTE_COLUMNS = ["ingestion_timestamp", "symbol", "update_id", "best_bid_price", "best_bid_qty",
                 "best_ask_price", "best_ask_qty"]


def with_payload(records: DataFrame) -> DataFrame:
    """Records with ``_payload``: the value parsed as a JSON object (null otherwise)."""
    return with_object(records, "value", PAYLOAD)


def _trade_kind() -> Column:
    return F.coalesce(text_field(_p(), "e"), F.lit("trade"))


def trade_fields() -> dict[str, Column]:
    """Trades-table columns of a parsed trade payload (kind defaults to ``trade``)."""
    kind = _trade_kind()
    is_trade = kind == F.lit("trade")
    return {
        "event_time": millis_to_timestamp(whole_number(_p(), "T")),
        "ingestion_timestamp": iso_to_timestamp(own_text(_p(), "ingestion_timestamp")),
        "symbol": own_text(_p(), "s"),
        "event_type": kind,
        "trade_id": F.when(is_trade, whole_number(_p(), "t")).otherwise(whole_number(_p(), "a")),
        "price": to_price(text_field(_p(), "p")),
        "quantity": to_price(text_field(_p(), "q")),
        "is_buyer_maker": true_or_false(_p(), "m"),
        "first_trade_id": F.when(~is_trade, whole_number(_p(), "f")),
        "last_trade_id": F.when(~is_trade, whole_number(_p(), "l")),
    }


def quote_fields() -> dict[str, Column]:
    """Book-ticker columns of a parsed quote payload (keys are case-sensitive)."""
    return {
        "ingestion_timestamp": iso_to_timestamp(own_text(_p(), "ingestion_timestamp")),
        "symbol": own_text(_p(), "s"),
        "update_id": whole_number(_p(), "u"),
        "best_bid_price": to_price(text_field(_p(), "b")),
        "best_bid_qty": to_price(text_field(_p(), "B")),
        "best_ask_price": to_price(text_field(_p(), "a")),
        "best_ask_qty": to_price(text_field(_p(), "A")),
    }


def _typed(records: DataFrame, topic: str, fields: dict[str, Column]) -> DataFrame:
    parsed = with_payload(topic_records(records, [topic])).filter(_p().isNotNull())
    return parsed.select(*POSITION, *[c.alias(n) for n, c in fields.items()]).distinct()


def normalize_trades(records: DataFrame) -> DataFrame:
    """Every distinct ``ticks.trades`` record that is a JSON object, typed as a trades row.

    Missing or mistyped fields become nulls; nothing is dropped here.
    """
    return _typed(records, TRADES_TOPIC, trade_fields())


def normalize_quotes(records: DataFrame) -> DataFrame:
    """Every distinct ``ticks.quotes`` record that is a JSON object, typed as a book-ticker row."""
    return _typed(records, QUOTES_TOPIC, quote_fields())


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(ok.isNull(), F.lit(name)) for name, ok in checks]))


def tick_reasons() -> Column:
    """Why a record cannot become a table row: ``[json]`` or the failing column names."""
    trade = trade_fields()
    quote = quote_fields()
    trade_reasons = _reasons([(n, trade[n]) for n in
                              ["event_time", "symbol", "trade_id", "price", "quantity", "is_buyer_maker",
                               "ingestion_timestamp"]])
    quote_reasons = _reasons([(n, quote[n]) for n in QUOTE_COLUMNS])
    return (F.when(_p().isNull(), F.array(F.lit("json")))
            .when(F.col("topic") == TRADES_TOPIC, trade_reasons)
            .otherwise(quote_reasons))


def reject_invalid_ticks(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct tick records that cannot be landed, with the reasons in column order.

    ``carry`` names further record columns to return.
    """
    parsed = with_payload(topic_records(records))
    return (parsed.select(*POSITION, *carry, tick_reasons().alias("reasons"))
            .filter(F.size("reasons") > 0).distinct())


def parse_trade_ticks(records: DataFrame, distinct: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Metric ticks of trade records with a symbol, timed by event time ``E``.

    Every kind is kept (``e`` as given); price and size are null unless finite numbers.
    With ``distinct`` each bus position counts once; streams deduplicate in their window
    instead. ``carry`` names further record columns to return.
    """
    parsed = with_payload(topic_records(records, [TRADES_TOPIC])).filter(_p().isNotNull())
    found = (parsed.select(
        *POSITION, *carry,
        millis_to_timestamp(whole_number(_p(), "E")).alias("event_time"),
        text_field(_p(), "s").alias("symbol"),
        text_field(_p(), "e").alias("kind"),
        to_price(text_field(_p(), "p")).alias("price"),
        to_price(text_field(_p(), "q")).alias("qty"))
        .filter(F.col("symbol").isNotNull()))
    return found.distinct() if distinct else found


def parse_quote_spreads(records: DataFrame, distinct: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bid, ask and ``spread = ask - bid`` of quote records with a symbol; options as for trades."""
    parsed = with_payload(topic_records(records, [QUOTES_TOPIC])).filter(_p().isNotNull())
    bid = to_price(text_field(_p(), "b"))
    ask = to_price(text_field(_p(), "a"))
    found = (parsed.select(
        *POSITION, *carry,
        iso_to_timestamp(text_field(_p(), "ingestion_timestamp")).alias("ingestion_timestamp"),
        text_field(_p(), "s").alias("symbol"),
        bid.alias("bid"), ask.alias("ask"))
        .filter(F.col("symbol").isNotNull()))
    return ((found.distinct() if distinct else found)
            .withColumn("spread", (F.col("ask") - F.col("bid")).cast("decimal(21,8)")))


def mid_prices(records: DataFrame) -> DataFrame:
    """Mid price ``(bid + ask) / 2`` of each distinct quote with a symbol and numeric bid and ask."""
    quotes = parse_quote_spreads(records).filter(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    return quotes.select(*POSITION, "ingestion_timestamp", "symbol",
                         ((F.col("bid") + F.col("ask")) / F.lit(2)).cast("decimal(22,9)").alias("mid"))
