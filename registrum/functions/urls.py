"""Detail-page addresses per registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import sql_fragments as _sql

EUCTR_TRIAL_BASE = "https://www.clinicaltrialsregister.eu/ctr-search/trial/"
EUCTR_SEARCH_BASE = "https://www.clinicaltrialsregister.eu/ctr-search/search?query="
WHO_TRIAL_BASE = "https://trialsearch.who.int/Trial2.aspx?TrialID="
ISRCTN_BASE = "https://www.isrctn.com/"


def form_escape(col: Column) -> Column:
    """Query-string escaping: letters, digits and ``-_.~`` kept, space as '+',
    every other UTF-8 byte as upper-case %XX.

    Spark's ``url_encode`` keeps ``*`` and escapes ``~``; both are patched.
    """
    return F.replace(
        F.replace(F.url_encode(col), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")
    )


def euctr_url(trial_id: Column, code: Column) -> Column:
    """Trial page with a country suffix, else the search page for the id."""
    return F.when(
        code.isNotNull() & (code != ""), F.concat(F.lit(EUCTR_TRIAL_BASE), trial_id, F.lit("/"), code)
    ).otherwise(F.concat(F.lit(EUCTR_SEARCH_BASE), trial_id))


def who_url(trial_id: Column) -> Column:
    return F.concat(F.lit(WHO_TRIAL_BASE), form_escape(trial_id))


def isrctn_url(trial_id: Column) -> Column:
    return F.concat(F.lit(ISRCTN_BASE), trial_id)


def build_source_url(source: Column, trial_id: Column, first_country_code: Column) -> Column:
    """Address by registry; ``first_country_code`` is the code of the first country."""
    return (
        F.when(source == "EUCTR", euctr_url(trial_id, first_country_code))
        .when(source == "WHO_ICTRP", who_url(trial_id))
        .when(source == "ISRCTN", isrctn_url(trial_id))
        .otherwise(F.lit(""))
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

DETAIL_URLS_SQL = (
    "WITH n2c AS (SELECT map(list(name), list(code)) AS m FROM country_codes), "
    f"r AS (SELECT record_id, source, {_sql.utrim('id')} AS id, "
    "CASE WHEN len(countries) > 0 THEN n2c.m[countries[1]] END AS code FROM trial_records, n2c) "
    "SELECT record_id, CASE "
    f"WHEN source = 'EUCTR' AND coalesce(code, '') <> '' THEN '{EUCTR_TRIAL_BASE}' || id || '/' || code "
    f"WHEN source = 'EUCTR' THEN '{EUCTR_SEARCH_BASE}' || id "
    f"WHEN source = 'WHO_ICTRP' THEN '{WHO_TRIAL_BASE}' || {_sql.form_escape('id')} "
    f"WHEN source = 'ISRCTN' THEN '{ISRCTN_BASE}' || id ELSE '' END AS url FROM r WHERE id <> ''"
)
