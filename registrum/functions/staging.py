"""Evaluating costly column expressions once per row.

Catalyst collapses adjacent projections, inlining an aliased expression into each
place a later projection uses it. For a regular expression over long text that is
read several times (a label value used for the title and again for the phase), the
regex then runs once per use. A one-row generator is a plan boundary the optimizer
does not inline through, so columns added here are computed exactly once and later
expressions read the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    staged = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(staged)))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    A rule that tests one input many times (an ordered list of substring rules,
    a vote over a list) would otherwise re-evaluate the input expression for each
    test. Binding it as the element of a one-element array and mapping ``body``
    over that array keeps the work on the JVM and computes the input once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
