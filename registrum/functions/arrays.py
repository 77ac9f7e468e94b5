"""Keyword-list cleaning as higher-order array expressions (no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import sql_fragments as _sql

from .staging import let
from .text import blank_if_null, quote_regex, strip_markup, utrim


def _dedupe_ignoring_case(items: Column) -> Column:
    """Drop blanks and later case-repeats, keeping the first spelling and order.

    The cleaned list and its lower-cased copy are each computed once, not once
    per element that is tested against them.
    """
    return let(
        items,
        lambda kept: let(
            F.transform(kept, lambda x: F.lower(x)),
            lambda lowered: F.filter(
                kept, lambda x, i: (x != "") & (F.array_position(lowered, F.lower(x)) == i + 1)
            ),
        ),
    )


def clean_array(col: Column, markup: bool = False) -> Column:
    """Trim each element (or strip markup first), drop blanks and case-repeats.

    NULL or empty lists give []. Idempotent.
    """
    base = F.coalesce(col, F.array().cast("array<string>"))
    if markup:
        items = F.transform(base, lambda x: strip_markup(x))
    else:
        items = F.transform(base, lambda x: utrim(blank_if_null(x)))
    return _dedupe_ignoring_case(items)


def split_clean(col: Column, sep: str = ";") -> Column:
    """Split on a literal separator, strip markup from each piece, drop blanks.

    Order and repeats stay. '' or NULL gives [].
    """
    text = blank_if_null(col)
    pieces = F.transform(F.split(text, quote_regex(sep), -1), lambda x: strip_markup(x))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.filter(pieces, lambda x: x != "")
    )


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.array().cast("array<string>"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

CLEANED_CONDITION_LISTS_SQL = (
    f"SELECT record_id, {_sql.clean_array('conditions')} AS conditions_plain, "
    f"{_sql.clean_array('conditions', markup=True)} AS conditions_markup FROM trial_records"
)
