"""Columns that are computed once, however often later steps use them.

Spark moves filters and expressions down to the columns they are made of, and computes these again wherever they are
named. That is a gain for cheap columns and a loss for a parsed text or a long calculation. A generated row of one
element is a step that nothing is moved through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``rows`` with ``columns`` added, each computed once per row."""
    made = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(made)))
