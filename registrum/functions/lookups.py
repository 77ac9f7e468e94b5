"""Small dimension tables folded into expressions as literal maps.

A lookup table such as the country list or the source priorities has a fixed, small
size. Rather than joining every trial row against it (a shuffle, or a broadcast
join followed by a re-aggregation of exploded arrays), it is read once, checked
against a row bound, and turned into a ``map`` literal that Catalyst constant-folds
into the projection. A table over the bound is an error, not a silent slowdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAX_LOOKUP_ROWS = 10_000


def read_pairs(df: DataFrame, key: str, value: str, max_rows: int = MAX_LOOKUP_ROWS) -> dict:
    """Bounded read of a (key, value) dimension. Duplicate keys keep the smallest value."""
    rows = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias(value))
        .limit(max_rows + 1)
        .collect()
    )
    if len(rows) > max_rows:
        raise ValueError(f"lookup table on {key!r} has more than {max_rows} keys")
    return {r[key]: r[value] for r in rows}


def read_two_way(df: DataFrame, a: str, b: str, max_rows: int = MAX_LOOKUP_ROWS) -> tuple[dict, dict]:
    """Both directions of a small two-column table from one bounded read:
    (a -> b, b -> a). Duplicate keys keep the smallest value, as in :func:`read_pairs`."""
    rows = (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(a, b)
        .distinct()
        .limit(max_rows + 1)
        .collect()
    )
    if len(rows) > max_rows:
        raise ValueError(f"lookup table on {a!r}, {b!r} has more than {max_rows} rows")
    forward: dict = {}
    backward: dict = {}
    for r in rows:
        x, y = r[a], r[b]
        forward[x] = min(forward.get(x, y), y)
        backward[y] = min(backward.get(y, x), x)
    return forward, backward


def map_literal(pairs: dict, key_type: str = "string", value_type: str = "string") -> Column:
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    items = []
    for k in sorted(pairs):
        items += [F.lit(k), F.lit(pairs[k])]
    return F.create_map(*items).cast(f"map<{key_type},{value_type}>")


def lookup(map_col: Column, key: Column) -> Column:
    """Value for ``key``, NULL when absent or when ``key`` is NULL."""
    return F.when(key.isNotNull(), F.try_element_at(map_col, key))


def lookup_or_keep(map_col: Column, key: Column) -> Column:
    return F.coalesce(lookup(map_col, key), key)


# ---------------------------------------------------------------- expected results as DuckDB SQL

COUNTRY_CODES_AND_NAMES_SQL = (
    "WITH n2c AS (SELECT map(list(name), list(code)) AS m FROM country_codes), "
    "c2n AS (SELECT map(list(code), list(name)) AS m FROM country_codes), "
    "coded AS (SELECT record_id, list_transform(countries, lambda x: coalesce(n2c.m[x], x)) AS codes "
    "FROM trial_records, n2c) "
    "SELECT record_id, codes, list_transform(codes, lambda x: coalesce(c2n.m[x], x)) AS names FROM coded, c2n"
)
