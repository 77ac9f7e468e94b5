"""A whole batch run: landed pages in, one merged stored trials table out.

    landed pages -> triage -> (first landings, chain cuts, failed sources)
                 -> extract (HTML parse once, XML natively) -> union
                 -> transform_trials -> upsert at run_ts -> publish snapshot

Pages past the page cap are labelled for the quarantine but never parsed; the others
are parsed once. The parse output is written to the run's folder, which cuts the lineage so a lost executor never re-parses pages, and both
the page facts and the extraction read it. Page-level decisions use slim rows.
The merged table is published as a new snapshot whose ``_SUCCESS`` marker is
written last; a manifest per run_ts makes a restart return the same table.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utrim
from ..operators.curate import stage_counts, transform_trials
from ..operators.report import run_summary
from ..operators.store import (
    DEFAULT_RUN_TS,
    latest_snapshot,
    path_exists,
    publish_snapshot,
    read_text_file,
    read_trials_table,
    upsert_trials,
    write_text_file,
    written_batch,
)
from ..schemas import EXTRACTED_COLUMNS
from ..sources.chain import chain_cuts, failed_chains, first_landing_facts, html_ok, labelled, page_facts_from_parsed, within_cap
from ..sources.euctr import with_block_ids, block_trials, first_per_id
from ..sources.isrctn import elements_from_parsed, parsed_exports, trials_from_elements
from ..sources.layouts import trials_from_own
from ..sources.pages import CHAIN_KEY, FETCH_KEY, who_has_next
from ..sources.parse import parse_result_pages
from ..sources.registry import SourceSet, default_sources
from ..sources.who import who_trials_from_grid


def _stamp(ts) -> str:
    """A name for the run time: its UTC microseconds, or the text as given."""
    if not isinstance(ts, dt.datetime):
        return str(ts).replace(" ", "T")
    utc = ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return str((utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))


@dataclass(frozen=True)
class ExtractedPages:
    """What a run found in its pages: slim facts of each page, the parsed HTML pages, and the trials."""

    facts: DataFrame
    parsed: DataFrame
    trials: DataFrame


def extract_pages(
    pages: DataFrame, country_codes: DataFrame, sources: SourceSet, folder: str, max_pages=1
) -> ExtractedPages:
    """Label all pages, parse those within the cap once, and extract their trials.

    The parsed pages, the parsed exports and the facts are written under ``folder``, so a
    lost executor never parses a page again.
    """
    spark, rules, readers = pages.sparkSession, sources.page_rules(), sources.readers()
    max_pages = sources.page_caps(max_pages)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ok_html = labelled(pages.where(within_cap(max_pages)), rules).where(html_ok(rules, list(readers)))
    carry = ("page_id", *FETCH_KEY, "http_status", "fetched_at")
    parsed = stored(
        parse_result_pages(
            ok_html.withColumn("_who_next", who_has_next(F.col("body"), F.col("page_no"))),
            carry=(*carry, "label", "_who_next"),
            rules=rules,
            readers=readers,
        ),
        "parsed",
    )
    exports = stored(parsed_exports(pages, carry=carry, rules=rules), "exports")
    export_facts = exports.select(
        "page_id",
        *FETCH_KEY,
        "http_status",
        "label",
        F.lit(False).alias("has_next"),
        F.coalesce(F.size(F.col("trials")), F.lit(0)).alias("n_trials"),
    )
    facts = stored(
        page_facts_from_parsed(parsed, pages.where(rules != "ISRCTN"), rules, list(readers)).unionByName(export_facts),
        "facts",
    )

    blocks = parsed.where(rules == "EUCTR").select(
        "page_id", "source", "fetched_at", F.inline(first_per_id(with_block_ids(F.col("blocks"))))
    )
    trials = (
        block_trials(blocks, country_codes)
        .unionByName(who_trials_from_grid(parsed.where(rules == "WHO_ICTRP")))
        .unionByName(trials_from_elements(elements_from_parsed(exports), sources.trial_url))
    )
    if readers:
        trials = trials.unionByName(trials_from_own(parsed, sources.trial_url))
    for registry in sources.with_own_extractor():
        trials = trials.unionByName(registry.extract(pages, country_codes).select(*EXTRACTED_COLUMNS))
    return ExtractedPages(facts, parsed, trials.select(*EXTRACTED_COLUMNS))


def trials_of_kept_pages(found: ExtractedPages, sources: SourceSet, max_pages=1) -> DataFrame:
    """The trials of pages that their search chain keeps and whose search did not fail, with run_id and page_no."""
    rules = sources.page_rules()
    cuts = chain_cuts(found.facts, sources.page_caps(max_pages), rules).where("kept").select("page_id", *FETCH_KEY)
    failed = failed_chains(found.facts, rules).select("run_id", "source", "query")
    kept = cuts.join(failed, ["run_id", "source", "query"], "left_anti").select("page_id", "run_id", "page_no")
    return found.trials.join(kept, "page_id").select(*EXTRACTED_COLUMNS, "run_id", "page_no")


def rejected_pages(facts: DataFrame) -> DataFrame:
    """page_id and label of the pages that triage rejects."""
    return facts.where(F.col("label") != "ok").select("page_id", "label")


def crawl_report(pages: DataFrame, country_codes: DataFrame, folder: str, sources: SourceSet | None = None) -> DataFrame:
    """Per search of each crawl: pages landed, rejected, without trials and read by a fallback layout, and trials."""
    return search_figures(pages, country_codes, folder, sources).drop("fetched_pages")


def search_figures(pages: DataFrame, country_codes: DataFrame, folder: str, sources: SourceSet | None = None) -> DataFrame:
    """The columns of ``crawl_report`` and fetched_pages, the pages with status 200.

    A page landed again counts once. ``folder`` takes the parsed pages. Trials are
    counted by page first, so a search with most of the pages is spread over tasks.
    """
    sources = sources or default_sources()
    found = extract_pages(pages, country_codes, sources, folder, max_pages=None)
    per_page = found.trials.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("title") == "").alias("untitled"),
        F.count_if(F.col("start_date").isNull()).alias("undated"),
    )
    later_layout = F.exists("blocks", lambda b: b.getField("tier") > 1)
    fallback = found.parsed.where(later_layout).select("page_id", F.lit(True).alias("fallback"))
    counted = first_landing_facts(found.facts).join(per_page, "page_id", "left").join(fallback, "page_id", "left")
    rejected = ~F.col("label").isin("ok", "no_records")
    return counted.groupBy(*CHAIN_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(rejected).alias("rejected_pages"),
        F.count_if(~rejected & F.col("trials").isNull()).alias("empty_pages"),
        F.count_if("fallback").alias("fallback_pages"),
        F.count_if(F.col("http_status") == 200).alias("fetched_pages"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("trials", "untitled", "undated")],
    )


def registry_run(
    spark: SparkSession,
    pages: DataFrame,
    stored: DataFrame,
    country_codes: DataFrame,
    priorities: DataFrame,
    root: str,
    run_ts=DEFAULT_RUN_TS,
    max_pages=1,
    stored_unique: bool = True,
    sources: SourceSet | None = None,
) -> DataFrame:
    """Run the whole batch and return the published stored table (16 columns).

    ``stored_unique`` says the stored table holds one row per (id, source), as
    every published snapshot does; pass False to drop copies of a key first.
    ``sources`` holds the registries to read, the built-in ones by default.

    Writes under ``root``: ``trials/`` snapshots, ``quarantine/``, ``summary/``,
    ``stage_counts/`` and a manifest per run_ts. If the manifest for ``run_ts``
    exists, the run already published and its table is returned as it is.
    """
    root = root.rstrip("/")
    stamp = _stamp(run_ts)
    manifest_path = f"{root}/runs/{stamp}.json"
    done = read_text_file(spark, manifest_path)
    if done:
        return read_trials_table(spark, json.loads(done)["snapshot"])

    work = f"{root}/work/{stamp}"
    n = 0
    while path_exists(spark, f"{work}-{n}"):
        n += 1
    work = f"{work}-{n}"

    sources = sources or default_sources()
    found = extract_pages(pages, country_codes, sources, work, max_pages)
    batch_in = trials_of_kept_pages(found, sources, max_pages)
    batch_in.write.mode("errorifexists").parquet(f"{work}/extracted")
    batch_in = spark.read.parquet(f"{work}/extracted")

    curated = transform_trials(
        batch_in, sources.with_priorities(priorities), order_columns=("ingested_at", "page_no", "pos", "page_id"), keep=()
    )
    batch = written_batch(spark, curated, f"{work}/batch")
    merged = upsert_trials(stored, batch, run_ts, target_unique=stored_unique)
    snapshot = publish_snapshot(spark, merged, f"{root}/trials")

    rejected_pages(found.facts).write.mode("errorifexists").parquet(f"{work}/quarantine")
    run_summary(batch).write.mode("errorifexists").parquet(f"{work}/summary")
    stage_counts(batch_in.withColumn("id", utrim(F.col("id")))).write.mode("errorifexists").parquet(
        f"{work}/stage_counts"
    )
    write_text_file(
        spark,
        manifest_path,
        json.dumps({"run_ts": str(run_ts), "snapshot": snapshot, "work": work}),
    )
    return read_trials_table(spark, snapshot)


def published_table(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_snapshot(spark, f"{root.rstrip('/')}/trials")
    return read_trials_table(spark, path) if path else None
