"""Text helpers: white-space stripping, HTML escaping, display initials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: ASCII spaces, tabs, line ends and Unicode separators.
_WS = r"[\s\p{Z}\u0085\u200b\ufeff]"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and line ends included (unlike ``trim``)."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def has_visible_text(text: Column) -> Column:
    """True when the text has a character that is not white space."""
    return F.coalesce(F.regexp_like(text, F.lit(rf"[^\s\p{{Z}}]")), F.lit(False))


def html_escape(text: Column, apostrophe: str = "&#x27;") -> Column:
    """Escape ``&``, ``<``, ``>``, ``"`` and ``'`` for HTML (ampersand first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", apostrophe)):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def initials(name: Column) -> Column:
    """Upper-cased first letters of the first two words of a name, or ``?`` without words."""
    words = F.filter(F.split(strip_ws(F.coalesce(name, F.lit(""))), rf"{_WS}+"), lambda w: w != F.lit(""))
    first_two = F.slice(words, 1, 2)
    letters = F.transform(first_two, lambda w: F.upper(F.substring(w, 1, 1)))
    return F.when(F.size(words) > 0, F.array_join(letters, "")).otherwise(F.lit("?"))
