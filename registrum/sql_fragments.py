"""DuckDB spellings of the column rules, for stating expected results as plain SQL.

Several jobs carry a SQL statement (a module constant ending in ``_SQL``, next to
the job's code) that computes the same result over the input tables registered
as views under their names. The statements share these fragments so each rule
is written once. They are test material only; no job runs them.
"""

from __future__ import annotations

# Unicode white space as RE2 spells it (Java's (?U)\s is the White_Space property).
WS = r"[\s\x0B\x{85}\p{Z}]"
EUDRACT = "20[0-9]{2}-[0-9]{6}-[0-9]{2}"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"coalesce({x}, '')"


def strip_markup(x: str) -> str:
    return utrim(f"regexp_replace(regexp_replace({blank(x)}, '<[^>]+>', ' ', 'g'), '{WS}+', ' ', 'g')")


def normalise_id(x: str) -> str:
    return f"lower(replace({x}, '-', ''))"


def normalise_status(x: str) -> str:
    r = f"lower({utrim(blank(x))})"
    return (
        f"(SELECT CASE WHEN contains(r, 'recruit') THEN 'recruiting' "
        f"WHEN contains(r, 'complet') THEN 'completed' "
        f"WHEN contains(r, 'terminat') OR contains(r, 'stopped') THEN 'terminated' "
        f"WHEN contains(r, 'not yet') OR contains(r, 'planned') THEN 'not_yet_recruiting' "
        f"WHEN contains(r, 'suspend') THEN 'suspended' "
        f"WHEN contains(r, 'withdraw') THEN 'withdrawn' "
        f"WHEN r = '' THEN 'unknown' ELSE r END FROM (SELECT {r} AS r))"
    )


def normalise_phase(x: str) -> str:
    r = f"lower({utrim(blank(x))})"
    return (
        f"(SELECT CASE WHEN contains(r, 'phase 1') OR contains(r, 'phase i') OR r IN ('1', 'i') THEN 'phase_1' "
        f"WHEN contains(r, 'phase 2') OR contains(r, 'phase ii') OR r IN ('2', 'ii') THEN 'phase_2' "
        f"WHEN contains(r, 'phase 3') OR contains(r, 'phase iii') OR r IN ('3', 'iii') THEN 'phase_3' "
        f"WHEN contains(r, 'phase 4') OR contains(r, 'phase iv') OR r IN ('4', 'iv') THEN 'phase_4' "
        f"WHEN contains(r, '1') AND contains(r, '2') THEN 'phase_1_2' "
        f"WHEN contains(r, '2') AND contains(r, '3') THEN 'phase_2_3' "
        f"WHEN r IN ('', 'n/a', 'not applicable') THEN 'not_applicable' ELSE r END FROM (SELECT {r} AS r))"
    )


def clean_array(x: str, markup: bool = False) -> str:
    each = strip_markup("e") if markup else utrim(blank("e"))
    items = f"list_transform(coalesce({x}, []::VARCHAR[]), lambda e: {each})"
    return (
        f"(SELECT list_filter(t, lambda v, i: v <> '' AND "
        f"list_position(list_transform(t, lambda w: lower(w)), lower(v)) = i) FROM (SELECT {items} AS t))"
    )


def priority(source: str) -> str:
    """Priority of a (trimmed) source; unlisted sources rank after all listed ones.

    ``source`` must be qualified with its table alias, so it cannot bind to the
    priority table's own column.
    """
    return (
        f"coalesce((SELECT min(p.priority) FROM source_priorities p WHERE p.source = {source}), "
        f"(SELECT coalesce(max(priority), 0) + 1 FROM source_priorities))"
    )


def form_escape(x: str) -> str:
    return f"replace(url_encode({x}), '%20', '+')"


def cleaned_records(table: str = "trial_records") -> str:
    """clean_trials over ``table``: every row, same columns."""
    return (
        f"SELECT record_id, run_id, {utrim(blank('source'))} AS source, query, page_no, pos, "
        f"{utrim(blank('id'))} AS id, {utrim(blank('title'))} AS title, "
        f"{normalise_status('status')} AS status, {normalise_phase('phase')} AS phase, "
        f"{utrim(blank('sponsor'))} AS sponsor, start_date, end_date, "
        f"{clean_array('conditions')} AS conditions, {clean_array('interventions')} AS interventions, "
        f"{clean_array('countries')} AS countries, {utrim(blank('source_url'))} AS source_url, ingested_at "
        f"FROM {table}"
    )


RECORD_COLUMNS_SQL = (
    "id, source, title, status, phase, sponsor, start_date, end_date, "
    "conditions, interventions, countries, source_url, ingested_at"
)


def curated_batch(table: str = "trial_records", partition: str = "") -> str:
    """transform_trials over ``table``; ``partition`` adds leading window keys (per run)."""
    keys = f"{partition}, " if partition else ""
    return (
        f"SELECT * EXCLUDE (_prio, _r) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {keys}{normalise_id('id')} "
        f"ORDER BY _prio, ingested_at NULLS LAST, page_no, pos, record_id) AS _r FROM ("
        f"SELECT * REPLACE (CASE WHEN title = '' THEN 'Title unavailable' ELSE title END AS title), "
        f"{priority('c.source')} AS _prio FROM ({cleaned_records(table)}) c WHERE c.id <> '')) WHERE _r = 1"
    )
