"""Status and phase vocabularies as ordered rule lists.

Each rule list is plain data, so a team can swap in another list without touching
the builder. The default lists keep the long-standing mapping of stored trials,
quirks included: "Not yet recruiting" contains "recruit" and so becomes
"recruiting", and "Phase III" contains "phase i" and so becomes "phase_1". The
corrected lists read negations first and match whole phase tokens; they are opt-in
so that existing stored values do not change meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import sql_fragments as _sql

from .staging import let
from .text import blank_if_null, utrim

# Recruitment status: (substrings, result); the first rule with any substring wins.
STATUS_RULES: list[tuple[tuple[str, ...], str]] = [
    (("recruit",), "recruiting"),
    (("complet",), "completed"),
    (("terminat", "stopped"), "terminated"),
    (("not yet", "planned"), "not_yet_recruiting"),
    (("suspend",), "suspended"),
    (("withdraw",), "withdrawn"),
]
STATUS_EMPTY = "unknown"

# Phase: (substrings, exact values, result); the first matching rule wins.
PHASE_RULES: list[tuple[tuple[str, ...], tuple[str, ...], str]] = [
    (("phase 1", "phase i"), ("1", "i"), "phase_1"),
    (("phase 2", "phase ii"), ("2", "ii"), "phase_2"),
    (("phase 3", "phase iii"), ("3", "iii"), "phase_3"),
    (("phase 4", "phase iv"), ("4", "iv"), "phase_4"),
]
# Combined phases: every listed substring must be present.
PHASE_COMBINED_RULES: list[tuple[tuple[str, ...], str]] = [
    (("1", "2"), "phase_1_2"),
    (("2", "3"), "phase_2_3"),
]
PHASE_NOT_APPLICABLE = ("", "n/a", "not applicable")

# Opt-in corrected status rules: negations are tested before "recruit", and the
# normalised spellings match themselves, so applying the rules twice equals once.
CORRECTED_STATUS_RULES: list[tuple[tuple[str, ...], str]] = [
    (("not yet", "not_yet", "planned"), "not_yet_recruiting"),
    (("not recruiting", "not_recruiting", "no longer recruiting"), "not_recruiting"),
    (("recruit",), "recruiting"),
    (("complet",), "completed"),
    (("terminat", "stopped"), "terminated"),
    (("suspend",), "suspended"),
    (("withdraw",), "withdrawn"),
]

# Opt-in corrected phase rules: whole tokens, combined phases first, so "Phase III"
# is phase 3 and "Phase 1/2" is phase 1/2. (pattern on the trimmed, lower-cased
# text, result); the first matching pattern wins, otherwise the text is kept.
_PHASE_WORD = r"(?:phase[ _]*)?"
_JOIN = r"[ ]*[/&,+-][ ]*"
CORRECTED_PHASE_RULES: list[tuple[str, str]] = [
    (rf"^{_PHASE_WORD}(?:1|i){_JOIN}{_PHASE_WORD}(?:2|ii)$|^phase_1_2$", "phase_1_2"),
    (rf"^{_PHASE_WORD}(?:2|ii){_JOIN}{_PHASE_WORD}(?:3|iii)$|^phase_2_3$", "phase_2_3"),
    (rf"^{_PHASE_WORD}(?:1|i)[abc]?$", "phase_1"),
    (rf"^{_PHASE_WORD}(?:2|ii)[abc]?$", "phase_2"),
    (rf"^{_PHASE_WORD}(?:3|iii)[abc]?$", "phase_3"),
    (rf"^{_PHASE_WORD}(?:4|iv)[abc]?$", "phase_4"),
    (r"^(?:|n/a|na|not applicable|not_applicable)$", "not_applicable"),
]


def _lowered(col: Column) -> Column:
    return F.lower(utrim(blank_if_null(col)))


def normalise_status(col: Column, rules=STATUS_RULES) -> Column:
    """Map raw status text to the status vocabulary, one pass."""
    return let(_lowered(col), lambda r: _status_rules(r, rules))


def _status_rules(r: Column, rules) -> Column:
    expr = None
    for needles, result in rules:
        cond = None
        for n in needles:
            c = r.contains(n)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.when(r == "", F.lit(STATUS_EMPTY)).otherwise(r)


def normalise_phase(col: Column, rules=PHASE_RULES, combined=PHASE_COMBINED_RULES) -> Column:
    """Map raw phase text to the phase vocabulary; applying it twice equals once."""
    return let(_lowered(col), lambda r: _phase_rules(r, rules, combined))


def _phase_rules(r: Column, rules, combined) -> Column:
    expr = None
    for needles, exact, result in rules:
        cond = r.isin(*exact)
        for n in needles:
            cond = cond | r.contains(n)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    for needles, result in combined:
        cond = None
        for n in needles:
            c = r.contains(n)
            cond = c if cond is None else (cond & c)
        expr = expr.when(cond, F.lit(result))
    return expr.when(r.isin(*PHASE_NOT_APPLICABLE), F.lit("not_applicable")).otherwise(r)



def normalise_status_corrected(col: Column) -> Column:
    """Status with the corrected rules: negations first; idempotent."""
    return normalise_status(col, CORRECTED_STATUS_RULES)


def normalise_phase_corrected(col: Column, rules=CORRECTED_PHASE_RULES) -> Column:
    """Phase with whole-token rules, combined phases first; idempotent."""

    def chain(r: Column) -> Column:
        expr = None
        for pattern, result in rules:
            cond = r.rlike(pattern)
            expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
        return expr.otherwise(r)

    return let(_lowered(col), chain)

# ---------------------------------------------------------------- expected results as DuckDB SQL

STATUS_PASSES_SQL = (
    f"SELECT record_id, status_once, {_sql.normalise_status('status_once')} AS status_twice "
    f"FROM (SELECT record_id, {_sql.normalise_status('status')} AS status_once FROM trial_records)"
)

PHASE_VOCABULARY_SQL = f"SELECT record_id, {_sql.normalise_phase('phase')} AS phase_norm FROM trial_records"
