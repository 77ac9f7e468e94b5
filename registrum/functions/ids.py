"""Trial identifiers: the dedupe key and EudraCT numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import sql_fragments as _sql

# A EudraCT number: '20', two digits, '-', six digits, '-', two digits, with ASCII
# boundaries only, so a non-ASCII letter next to it still counts as a boundary.
# Written with explicit classes so Java and Python regex engines read it alike.
EUDRACT_PATTERN = r"(?<![A-Za-z0-9_])20[0-9]{2}-[0-9]{6}-[0-9]{2}(?![A-Za-z0-9_])"


def normalise_id(col: Column) -> Column:
    """Dedupe key: every '-' removed, then lower-cased. No trimming."""
    return F.lower(F.replace(col, F.lit("-"), F.lit("")))


def extract_registry_id(col: Column) -> Column:
    """Leftmost EudraCT number in the text, or NULL when there is none."""
    return F.nullif(F.regexp_extract(col, EUDRACT_PATTERN, 0), F.lit(""))


# ---------------------------------------------------------------- expected results as DuckDB SQL

DEDUPE_KEYS_SQL = f"SELECT record_id, {_sql.normalise_id('id')} AS dedupe_key FROM trial_records WHERE id IS NOT NULL"

FIRST_EUDRACT_SQL = (
    "SELECT page_id, nullif(regexp_extract(body, "
    f"'(?:^|[^A-Za-z0-9_])({_sql.EUDRACT})(?:[^A-Za-z0-9_]|$)', 1), '') AS first_id FROM landed_pages"
)
