"""White space, markup and snippet helpers on string columns.

All white-space handling uses the Unicode White_Space property (``(?U)\\s`` in Java
regular expressions), so U+00A0 from ``&nbsp;`` and other Unicode spaces are
treated like ASCII blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import sql_fragments as _sql

_TRIM_PATTERN = r"(?U)^\s+|\s+\z"
_RUNS_PATTERN = r"(?U)\s+"
_TAG_PATTERN = r"<[^>]+>"


def quote_regex(text: str) -> str:
    """Quote ``text`` so a Java regular expression matches it literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def blank_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def utrim(col: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def collapse_ws(col: Column) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    return utrim(F.regexp_replace(col, _RUNS_PATTERN, " "))


def strip_markup(col: Column) -> Column:
    """Replace each ``<...>`` with a space and collapse white space.

    Entities and script text stay as they are. NULL gives ''. Idempotent.
    """
    return collapse_ws(F.regexp_replace(blank_if_null(col), _TAG_PATTERN, " "))


def context_snippet(col: Column, needle: str, n: int) -> Column:
    """Up to ``n`` characters on each side of the first exact ``needle``; '' if absent."""
    pos = F.instr(col, needle)  # 1-based, 0 when absent
    start = F.greatest(pos - F.lit(n), F.lit(1))
    end = F.least(F.length(col) + F.lit(1), pos + F.lit(n))  # exclusive, 1-based
    return F.when(col.isNull() | (pos == 0), F.lit("")).otherwise(
        F.substring(col, start, end - start)
    )


def extract_class_field(col: Column, cls: str) -> Column:
    """First non-blank text after a class attribute ``cls`` in raw markup.

    Tried in order: ``class="cls"``, ``class='cls'`` and ``cls">`` with ``cls``
    lower-cased, each found case-insensitively. The value is the text after the next
    ``>`` up to the next ``<`` (or the end), cleaned by :func:`strip_markup`.
    """
    patterns = [f'class="{cls}"', f"class='{cls}'", f'{cls.lower()}">']
    body = blank_if_null(col)
    values = []
    for p in patterns:
        regex = "(?isu)(?=" + quote_regex(p) + ")[^>]*>([^<]*)"
        values.append(F.nullif(strip_markup(F.regexp_extract(body, regex, 1)), F.lit("")))
    return F.coalesce(*values, F.lit(""))


# ---------------------------------------------------------------- expected results as DuckDB SQL

STRIPPED_PAGE_TEXT_SQL = f"SELECT page_id, {_sql.strip_markup('body')} AS text FROM landed_pages"

PROTOCOL_SNIPPETS_SQL = (
    "SELECT page_id, CASE WHEN body IS NULL OR p = 0 THEN '' "
    "ELSE substring(body, greatest(p - 40, 1), least(length(body) + 1, p + 40) - greatest(p - 40, 1)) END AS snippet "
    "FROM (SELECT page_id, body, strpos(body, 'Trial protocol:') AS p FROM landed_pages)"
)


def _class_value_sql(pattern: str) -> str:
    # The text after the next '>' from the pattern's first case-insensitive
    # occurrence, up to the next '<'.
    tail = "([^<]*)" if pattern.endswith(">") else "[^>]*>([^<]*)"
    regex = "(?is)\\Q" + pattern.replace("'", "''") + "\\E" + tail
    extracted = "regexp_extract(coalesce(body, ''), '" + regex + "', 1)"
    return f"nullif({_sql.strip_markup(extracted)}, '')"


OUTCOME_FIELD_SQL = (
    "SELECT page_id, coalesce("
    + ", ".join(_class_value_sql(p) for p in ('class="outcome"', "class='outcome'", 'outcome">'))
    + ", '') AS value FROM landed_pages"
)
