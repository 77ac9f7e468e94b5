"""Registry date text to DATE by the first matching of a list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import utrim

# (whole-text shape, Spark datetime pattern), in the order they are tried. The shape
# makes each format match the whole text with two-digit fields written in full;
# Spark's parser then rejects impossible calendar dates. Month names are read
# case-insensitively.
DATE_FORMATS: list[tuple[str, str]] = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$", "d MMMM yyyy"),
    (r"^[A-Za-z]+ [0-9]{4}$", "MMMM yyyy"),
    (r"^[0-9]{4}$", "yyyy"),
    (r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$", "dd-MMM-yyyy"),
    (r"^[0-9]{4}-[0-9]{2}$", "yyyy-MM"),
]
# Dates in the WHO search grid are read with the 1st, 2nd, 5th and 6th formats only.
GRID_DATE_FORMATS = [DATE_FORMATS[i] for i in (0, 1, 4, 5)]


def parse_dates(col: Column, formats=DATE_FORMATS) -> Column:
    """First format giving a valid date wins; otherwise NULL."""
    text = utrim(col)
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_date(text, pattern)) for shape, pattern in formats]
    )


def parse_grid_dates(col: Column) -> Column:
    return parse_dates(col, GRID_DATE_FORMATS)
