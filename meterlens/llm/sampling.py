"""Bounded samples for fitting a model, drawn by hash.

``orderBy(draw).limit(n)`` alone makes every task send n rows, so that what reaches the
driver grows with the table. Here a filter first leaves a few times the wanted rows in the
whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that pass the filter, on average, for each one wanted.
SLACK = 4


def drawn_early(draw: Column, wanted: int, total: Column) -> Column:
    """True for about ``SLACK * wanted`` of ``total`` rows, those with the smallest 64-bit hash ``draw``."""
    return draw.cast("double") / F.lit(2.0**64) + 0.5 <= F.lit(float(SLACK * wanted)) / total


def sample_rows(rows: DataFrame, draw: Column, wanted: int, usable: str) -> DataFrame:
    """The ``wanted`` rows with the smallest hash ``draw`` among those for which ``usable`` holds.

    All usable rows come back if the table has no more than ``SLACK * wanted`` rows. Where
    fewer than one row in ``SLACK`` is usable, a larger table can give fewer than wanted.
    """
    early = rows.filter(drawn_early(draw, wanted, F.lit(max(rows.count(), 1)))).filter(usable)
    return early.orderBy(draw).limit(wanted)
