"""JSON payload access.

A payload is parsed once into a VARIANT and every field is read from it, so a
record costs one parse however many fields a job needs. Field names are
case-sensitive: ``e``/``E``, ``t``/``T``, ``b``/``B`` and ``a``/``A`` differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import computed


_END = "end of record"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: Column | str) -> Column:
    """The text as a VARIANT when it is one valid JSON object, else null."""
    text = _col(text)
    return _object(text, _parsed(text))


def with_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with column ``text`` parsed as ``name``, by one parse per row whatever is read from it."""
    parsed = computed(rows, {"_parsed": _parsed(F.col(text))})
    return computed(parsed, {name: _object(F.col(text), F.col("_parsed"))}).drop("_parsed")


def _parsed(text: Column) -> Column:
    """The text and an end mark behind it as an array. The parser ignores what follows a complete value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))


def _object(text: Column, parsed: Column) -> Column:
    """The first element if it is an object and the end mark is the next one."""
    alone = F.try_variant_get(parsed, "$[1]", "string") == F.lit(_END)
    return F.when(F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")) & alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_object(text: Column | str) -> Column:
    """True when the text is valid UTF-8 and parses as a JSON object."""
    text = _col(text)
    return F.coalesce(F.is_valid_utf8(text) & parse_object(text).isNotNull(), F.lit(False))


def field(payload: Column, name: str, type_: str = "string") -> Column:
    """Member ``name`` of a parsed object cast to ``type_``; null when absent or uncastable."""
    return F.try_variant_get(payload, f"$['{name}']", type_)


def kind_of(payload: Column, name: str) -> Column:
    """The type of member ``name``, such as STRING, BOOLEAN or BIGINT; null when absent."""
    return F.schema_of_variant(field(payload, name, "variant"))


def whole_number(payload: Column, name: str) -> Column:
    """Member ``name`` as a long when it is a whole JSON number, else null."""
    text = field(payload, name)
    return F.when(F.regexp_like(text, F.lit(r"^-?[0-9]+$")) & (kind_of(payload, name) != "STRING"), text.try_cast("bigint"))


def true_or_false(payload: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON boolean, else null."""
    return F.when(kind_of(payload, name) == "BOOLEAN", field(payload, name, "boolean"))


def own_text(payload: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else null."""
    return F.when(kind_of(payload, name) == "STRING", field(payload, name))


def text_field(payload: Column, name: str) -> Column:
    """Member ``name`` as text: strings unquoted, other values as JSON text, null when absent."""
    return field(payload, name, "string")
