"""Field rules for EUCTR result-block text, as native regular expressions.

A block is the flattened text of one search result. Values follow ``Label:`` and run
to the next known label; the protocol line lists ``CC (Status)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


from .staging import let
from .text import blank_if_null, collapse_ws, quote_regex, utrim
from .vocab import normalise_status

# The labels that end a value. 'Phase' and starred spellings are not among them.
STOP_LABELS = [
    "EudraCT Number",
    "Sponsor Protocol Number",
    "Start Date",
    "Sponsor Name",
    "Full Title",
    "Medical condition",
    "Population Age",
    "Gender",
    "Trial protocol",
    "Trial results",
    "Disease",
    "Version",
]

# Country/status pair of a protocol line: two capitals, optional blanks, '(...)'.
PAIR_PATTERN = r"([A-Z]{2})[\t\n\f\r ]*\(([^)]+)\)"
# Fallback country code: the first two capitals followed by '('.
RAW_CODE_PATTERN = r"([A-Z]{2})[\t\n\f\r ]*\("
# A phase token in free text; there is no closing boundary on purpose.
PHASE_TOKEN_PATTERN = r"(?i)phase[\t\n\f\r ]+(I{1,3}V?|[1-4][abc]?(?:[/\-][1-4])?)"


def _stop_lookahead(exclude: str | None) -> str:
    stops = [s for s in STOP_LABELS if exclude is None or s.lower() != exclude.lower()]
    return "(?=" + "|".join(quote_regex(s + ":") for s in stops) + r"|\z)"


def extract_label(text: Column, label: str) -> Column:
    """Value after the first ``label:`` (else ``label*:``), found ignoring case, up to
    the earliest later ``S:`` of another stop label. Trimmed and collapsed; '' if absent.
    """
    stop = _stop_lookahead(label)
    plain = "(?is)" + quote_regex(label + ":") + "(.*?)" + stop
    starred = "(?is)" + quote_regex(label + "*:") + "(.*?)" + stop
    body = blank_if_null(text)
    raw = F.when(body.rlike("(?i)" + quote_regex(label + ":")), F.regexp_extract(body, plain, 1)).otherwise(
        F.regexp_extract(body, starred, 1)
    )
    return collapse_ws(raw)


def protocol_segment(text: Column) -> Column:
    """Text after the first 'trial protocol:' up to the next stop label; NULL if none."""
    body = blank_if_null(text)
    pattern = "(?is)" + quote_regex("trial protocol:") + "(.*?)" + _stop_lookahead(None)
    return F.when(body.rlike("(?i)" + quote_regex("trial protocol:")), utrim(F.regexp_extract(body, pattern, 1)))


def protocol_pairs(segment: Column) -> tuple[Column, Column]:
    """(distinct codes in first-seen order, every status as written)."""
    empty = F.array().cast("array<string>")
    seg = blank_if_null(segment)
    codes = F.when(segment.isNull(), empty).otherwise(F.array_distinct(F.regexp_extract_all(seg, F.lit(PAIR_PATTERN), 1)))
    statuses = F.when(segment.isNull(), empty).otherwise(F.regexp_extract_all(seg, F.lit(PAIR_PATTERN), 2))
    return codes, statuses


def raw_protocol_code(text: Column) -> Column:
    """First code written as two capitals before '(' after 'trial protocol:'; NULL if none."""
    pattern = "(?s)(?i:" + quote_regex("trial protocol:") + ").*?" + RAW_CODE_PATTERN
    return F.nullif(F.regexp_extract(blank_if_null(text), pattern, 1), F.lit(""))


def majority_vote(statuses: Column) -> Column:
    """Most frequent trimmed vote; ties go to the smallest string. NULL if no votes.

    ``statuses`` is read once per distinct vote, so pass a column, not a costly
    expression.
    """
    def winner(votes: Column) -> Column:
        ranked = F.array_sort(
            F.transform(
                F.array_distinct(votes),
                lambda v: F.struct(
                    (-F.size(F.filter(votes, lambda x: x == v))).alias("neg_votes"), v.alias("vote")
                ),
            )
        )
        return F.when(F.size(votes) > 0, F.element_at(ranked, 1).getField("vote"))

    return let(F.transform(statuses, lambda s: utrim(s)), winner)


def majority_status(statuses: Column) -> Column:
    """Normalised majority vote, or 'unknown' when there are no votes."""
    return let(
        majority_vote(statuses),
        lambda winner: F.when(winner.isNull(), F.lit("unknown")).otherwise(normalise_status(winner)),
    )


def phase_from_title(title: Column) -> Column:
    """Phase token as written ('II', '1/2', ...), or '' when there is none."""
    return F.regexp_extract(blank_if_null(title), PHASE_TOKEN_PATTERN, 1)


def eligibility_tags(population: Column, gender: Column) -> Column:
    """['Population: A', 'Gender: G'] leaving out blank values."""
    return F.array_compact(
        F.array(
            F.when(population != "", F.concat(F.lit("Population: "), population)),
            F.when(gender != "", F.concat(F.lit("Gender: "), gender)),
        )
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

TITLE_PHASE_TOKENS_SQL = (
    f"SELECT record_id, regexp_extract(coalesce(title, ''), '{PHASE_TOKEN_PATTERN}', 1) AS phase_token "
    "FROM trial_records"
)
