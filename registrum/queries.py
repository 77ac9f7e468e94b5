"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input tables
(``landed_pages``, ``trial_records``, ``stored_trials``, ``country_codes`` and
``source_priorities`` as Parquet) and returns the job's DataFrame with default
parameters. The operators they call take DataFrames and parameters, so the same
work runs on any tables of the same shape.

Jobs that take a ``root`` folder keep their progress there: called again with the same
root after a stop, they go on from what they had published. Without one they start anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables as T
from .functions import arrays, dates, euctr, ids, lookups, text, urls, vocab
from .operators import curate, history, reconcile, report, sketches, store, stored, value_index
from .plans import backfill, crawls, replay, run
from .streaming import chains
from .streaming import pages as streaming_pages
from .streaming import trials as streaming_trials
from .sources import euctr as euctr_src
from .sources import chain, isrctn, layouts, pages, registry, who


# ---------------------------------------------------------------- curation of records


def clean_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Every trial record with text trimmed of Unicode white space, status and phase mapped to the
    vocabularies once, and the three keyword lists cleaned; nothing is dropped.
    """
    return curate.clean_trials(T.trial_records(spark, folder))


def drop_blank_ids(spark, folder):
    """record_id and id of the records whose id is not blank after trimming; blank ids cannot be
    deduplicated or stored.
    """
    return curate.drop_blank_ids(T.trial_records(spark, folder)).select("record_id", "id")


def default_title(spark, folder):
    """record_id and the trimmed title, with a fixed placeholder for blank or missing titles, so no
    trial is dropped for lacking one.
    """
    return curate.default_title(T.trial_records(spark, folder)).select("record_id", "title")


def source_priority(spark, folder):
    """record_id, source and the dedupe priority of the source; sources the priority table does not
    list rank last.
    """
    recs = T.trial_records(spark, folder)
    return curate.source_priority(recs, T.source_priorities(spark, folder)).select("record_id", "source", "priority")


def priority_dedupe(spark, folder):
    """The winning record per normalised id (dashes removed, lower case): best source priority, then
    first seen.
    """
    return curate.priority_dedupe(T.trial_records(spark, folder), T.source_priorities(spark, folder))


def transform_trials(spark, folder):
    """The curated batch: cleaned records, blank ids dropped, titles defaulted, one whole record per
    normalised id.
    """
    return curate.transform_trials(T.trial_records(spark, folder), T.source_priorities(spark, folder))


def stage_counts(spark, folder):
    """Row counts per source and for the raw, cleaned and deduplicated stages of the curated batch."""
    return curate.stage_counts(T.trial_records(spark, folder))


def run_summary(spark, folder):
    """Curated trials per source, per status and in total, from one grouping-sets aggregate."""
    return report.run_summary(transform_trials(spark, folder))


def preview_trials(spark, folder):
    """The first 25 curated trials by source and id as short display rows."""
    return report.preview_trials(transform_trials(spark, folder))


# ---------------------------------------------------------------- column rules on records


def normalise_status(spark, folder):
    """Each record's status mapped once and twice, showing how a second pass moves 'planned' to
    'recruiting'.
    """
    once = vocab.normalise_status(F.col("status"))
    return (
        T.trial_records(spark, folder)
        .select("record_id", once.alias("status_once"))
        .select("record_id", "status_once", vocab.normalise_status(F.col("status_once")).alias("status_twice"))
    )


def normalise_phase(spark, folder):
    """Each record's phase mapped to the phase vocabulary."""
    return T.trial_records(spark, folder).select("record_id", vocab.normalise_phase(F.col("phase")).alias("phase_norm"))


def normalise_id(spark, folder):
    """The dedupe key of every non-NULL id: dashes removed, lower-cased, spaces kept."""
    recs = T.trial_records(spark, folder).where(F.col("id").isNotNull())
    return recs.select("record_id", ids.normalise_id(F.col("id")).alias("dedupe_key"))


def clean_array(spark, folder):
    """Each record's condition list cleaned plainly and with markup stripped: blanks and case repeats
    dropped, first spelling and order kept.
    """
    return T.trial_records(spark, folder).select(
        "record_id",
        arrays.clean_array(F.col("conditions")).alias("conditions_plain"),
        arrays.clean_array(F.col("conditions"), markup=True).alias("conditions_markup"),
    )


def phase_from_title(spark, folder):
    """The phase token written in each record's title, or '' when there is none."""
    return T.trial_records(spark, folder).select(
        "record_id", euctr.phase_from_title(F.col("title")).alias("phase_token")
    )


def country_lookup(spark, folder):
    """Each record's countries mapped name to code and back, unknown values passed through."""
    by_name, by_code = lookups.read_two_way(T.country_codes(spark, folder), "name", "code")
    name_to_code, code_to_name = lookups.map_literal(by_name), lookups.map_literal(by_code)
    recs = T.trial_records(spark, folder).select(
        "record_id", F.transform("countries", lambda c: lookups.lookup_or_keep(name_to_code, c)).alias("codes")
    )
    names = F.transform("codes", lambda c: lookups.lookup_or_keep(code_to_name, c))
    return recs.select("record_id", "codes", names.alias("names"))


def build_source_urls(spark, folder):
    """The detail-page address of each record with an id, built per registry from its id and first country."""
    name_to_code = lookups.map_literal(lookups.read_pairs(T.country_codes(spark, folder), "name", "code"))
    recs = T.trial_records(spark, folder).withColumn("_id", text.utrim(F.col("id"))).where(F.col("_id") != "")
    first = F.when(F.size("countries") > 0, F.element_at("countries", 1))
    code = lookups.lookup(name_to_code, first)
    return recs.select(
        "record_id", urls.build_source_url(F.col("source"), F.col("_id"), code).alias("url")
    )


# ---------------------------------------------------------------- landed pages


def scan_landed_pages(spark, folder):
    """The landed pages of the chosen sources and search terms (all by default), read with the fixed
    schema.
    """
    return pages.scan_landed_pages(T.landed_pages(spark, folder))


def dedupe_relanded_pages(spark, folder):
    """One landing per fetch (run, source, search term, page): the one with the lowest page_id."""
    return pages.dedupe_relanded_pages(T.landed_pages(spark, folder))


def page_triage(spark, folder):
    """Labels of every landed page; rejected pages are written to a quarantine table.

    The labels are written once and both the quarantine and the result read them,
    so no page is parsed twice.
    """
    root = store.new_folder(spark, "page_triage")
    pages.page_triage(T.landed_pages(spark, folder)).write.parquet(f"{root}/labels")
    labels = spark.read.schema("page_id bigint, source string, label string").parquet(f"{root}/labels")
    pages.quarantine(labels).write.parquet(f"{root}/quarantine")
    return labels


def strip_markup(spark, folder):
    """Each page body with tags replaced by spaces and white space collapsed."""
    return T.landed_pages(spark, folder).select("page_id", text.strip_markup(F.col("body")).alias("text"))


def context_snippet(spark, folder):
    """Up to 40 characters on each side of the first 'Trial protocol:' in each page body."""
    return T.landed_pages(spark, folder).select(
        "page_id", text.context_snippet(F.col("body"), "Trial protocol:", 40).alias("snippet")
    )


def extract_class_field(spark, folder):
    """The first non-blank text after an 'outcome' class attribute in each page body."""
    value = text.extract_class_field(F.col("body"), "outcome")
    return T.landed_pages(spark, folder).select("page_id", value.alias("value"))


def extract_registry_id(spark, folder):
    """The first EudraCT number in each page body, or NULL."""
    return T.landed_pages(spark, folder).select("page_id", ids.extract_registry_id(F.col("body")).alias("first_id"))


def euctr_record_blocks(spark, folder):
    """The result blocks of ok EUCTR pages, from the first layout tier that yields a trial."""
    return euctr_src.euctr_record_blocks(T.landed_pages(spark, folder))


def first_per_page(spark, folder):
    """The first block of each trial id within each EUCTR page."""
    return euctr_src.first_per_page(T.landed_pages(spark, folder))


def extract_labelled_fields(spark, folder):
    """The labelled values (title, sponsor, start date, condition, age, gender, phase) of every EUCTR
    block.
    """
    blocks = euctr_src.euctr_record_blocks(T.landed_pages(spark, folder))
    return blocks.select("page_id", "pos", *[c.alias(n) for n, c in euctr_src.labelled_fields(F.col("text")).items()])


def protocol_countries(spark, folder):
    """The country codes and the status votes of each EUCTR block's protocol line."""
    blocks = euctr_src.euctr_record_blocks(T.landed_pages(spark, folder))
    codes, statuses = euctr.protocol_pairs(euctr.protocol_segment(F.col("text")))
    return blocks.select("page_id", "pos", codes.alias("codes"), statuses.alias("statuses"))


def majority_status(spark, folder):
    """The normalised majority status vote of each EUCTR block."""
    blocks = euctr_src.euctr_record_blocks(T.landed_pages(spark, folder))
    _, statuses = euctr.protocol_pairs(euctr.protocol_segment(F.col("text")))
    # The vote reads its list several times, so the list is its own column first.
    votes = blocks.select("page_id", "pos", statuses.alias("statuses"))
    return votes.select("page_id", "pos", euctr.majority_status(F.col("statuses")).alias("status"))


def eligibility_tags(spark, folder):
    """The population and gender tags of each EUCTR block."""
    blocks = euctr_src.euctr_record_blocks(T.landed_pages(spark, folder))
    pop = euctr.extract_label(F.col("text"), "Population Age")
    gender = euctr.extract_label(F.col("text"), "Gender")
    return blocks.select("page_id", "pos", euctr.eligibility_tags(pop, gender).alias("tags"))


def euctr_trials(spark, folder):
    """One trial record per kept EUCTR result block of the ok search pages."""
    return euctr_src.euctr_trials(T.landed_pages(spark, folder), T.country_codes(spark, folder))


def who_grid_trials(spark, folder):
    """One trial record per seven-cell row of the WHO result grid of the ok portal pages."""
    return who.who_grid_trials(T.landed_pages(spark, folder))


def parse_dates(spark, folder):
    """The date text of each WHO grid row parsed by all eight formats and by the grid's four."""
    rows = who.grid_rows(T.landed_pages(spark, folder)).where(F.col("id") != "")
    return rows.select(
        "page_id",
        "pos",
        "date_text",
        dates.parse_dates(F.col("date_text")).alias("date8"),
        dates.parse_grid_dates(F.col("date_text")).alias("date4"),
    )


def xml_trials(spark, folder):
    """One trial record per trial element of the well-formed ISRCTN exports."""
    return isrctn.xml_trials(T.landed_pages(spark, folder))


def field_fallbacks(spark, folder):
    """The fallback-resolved title, address, conditions and date text of each ISRCTN trial element."""
    return isrctn.field_fallbacks(T.landed_pages(spark, folder))


def split_clean(spark, folder):
    """Each ISRCTN trial's free-text conditions split on ';' and cleaned, repeats kept."""
    return isrctn.freetext_parts(T.landed_pages(spark, folder), ";")


def union_sources(spark, folder):
    """Every extracted trial row of all three registries, duplicates kept."""
    return registry.union_sources(T.landed_pages(spark, folder), T.country_codes(spark, folder))


def next_page_flag(spark, folder):
    """Whether each page fetched with status 200 links to the next page of its search."""
    return chain.next_page_flags(T.landed_pages(spark, folder))


def page_chain(spark, folder):
    """Whether each first landing is kept by its search chain (cap of one page per search)."""
    return chain.page_chain(T.landed_pages(spark, folder))


def drop_failed_sources(spark, folder):
    """The search runs whose source failed, with the reason, so their rows are left out."""
    return chain.drop_failed_sources(T.landed_pages(spark, folder))


# ---------------------------------------------------------------- stored table reads


def active_trials(spark, folder):
    """The live (not soft-deleted) rows of the stored table."""
    return stored.active_trials(T.stored_trials(spark, folder)).select(
        "id", "source", "title", "status", "updated_at", "is_deleted"
    )


def get_trial(spark, folder):
    """The record columns of live stored trials for a list of keys (by default every key whose id ends
    in '7').
    """
    st = T.stored_trials(spark, folder)
    return stored.get_trials(st, stored.default_get_keys(st))


def filter_trials(spark, folder):
    """Live stored trials by status and start-date range (recruiting or completed, 2015 to 2020 by
    default).
    """
    return stored.filter_trials(T.stored_trials(spark, folder))


def array_search(spark, folder):
    """Live stored trials whose conditions hold 'Asthma' or 'Lung cancer'."""
    return stored.array_search(T.stored_trials(spark, folder))


def count_trials(spark, folder):
    """The number of live stored rows."""
    return stored.count_trials(T.stored_trials(spark, folder))


def count_by_source(spark, folder):
    """The number of live stored rows per source."""
    return stored.count_by_source(T.stored_trials(spark, folder))


def trials_by_country(spark, folder):
    """Live stored trials per listed country, each trial counted once per country, with the number of
    sources.
    """
    return stored.trials_by_country(T.stored_trials(spark, folder))


def trials_by_condition(spark, folder):
    """Live stored trials per lower-cased condition keyword."""
    return stored.trials_by_condition(T.stored_trials(spark, folder))


def cross_source_duplicates(spark, folder):
    """Normalised ids stored live under more than one source, which per-run dedupe cannot prevent."""
    return stored.cross_source_duplicates(T.stored_trials(spark, folder))


def value_index_search(spark, folder, column="conditions", values=("Asthma", "Lung cancer"), mode="any"):
    """Live trials that list a given condition, found in a value index published with the stored table,
    so that the search reads only the parts that hold its values.
    """
    root = store.new_folder(spark, "searchable_trials")
    value_index.publish_value_index(spark, store.publish_snapshot(spark, T.stored_trials(spark, folder), root))
    return value_index.search_published(spark, root, column, values, mode)


# ---------------------------------------------------------------- merging and runs


def _batch(spark, folder):
    return curate.transform_trials(T.trial_records(spark, folder), T.source_priorities(spark, folder))


def upsert_trials(spark, folder):
    """Merge of the curated batch at the default run_ts, published as a snapshot.

    The batch is written first, so it is curated once. The stored table holds one row
    per (id, source), so copies of a key need not be dropped.
    """
    root = store.new_folder(spark, "upsert_trials")
    batch = store.written_batch(spark, _batch(spark, folder), f"{root}/batch")
    merged = store.upsert_trials(
        T.stored_trials(spark, folder), batch, store.DEFAULT_RUN_TS, target_unique=True
    )
    return store.read_trials_table(spark, store.publish_snapshot(spark, merged, root))


def audit_columns(spark, folder):
    """The created, updated and deleted stamps and the action of every key the default merge touches or
    keeps.
    """
    audit = store.audit_columns(T.stored_trials(spark, folder), _batch(spark, folder), store.DEFAULT_RUN_TS)
    return audit.select("id", "source", "created_at", "updated_at", "is_deleted", "action")


def upsert_outcomes(spark, folder):
    """How many stored keys the default merge inserts, updates, updates while soft-deleted, and keeps."""
    audit = store.audit_columns(T.stored_trials(spark, folder), _batch(spark, folder), store.DEFAULT_RUN_TS)
    return store.upsert_outcomes(audit)


def merge_changes(spark, folder):
    """Which record columns the default merge changes, per stored key it updates."""
    return store.merge_changes(T.stored_trials(spark, folder), _batch(spark, folder), target_unique=True)


def status_transitions(spark, folder):
    """Stored keys whose status the default merge changes, counted by old and new status."""
    return store.status_transitions(T.stored_trials(spark, folder), _batch(spark, folder), target_unique=True)


def run_history(spark, folder):
    """Per extracted run, in replay order: curated rows, keys inserted and keys updated."""
    return history.run_history(
        T.trial_records(spark, folder), T.stored_trials(spark, folder), T.source_priorities(spark, folder),
        backfill.DEFAULT_TS,
    )


def write_trials_table(spark, folder):
    """Write stored_trials as a marked snapshot and read the newest marked one back."""
    root = store.new_folder(spark, "trials_table")
    table = store.with_empty_lists(T.stored_trials(spark, folder))
    store.publish_snapshot(spark, table, root)
    return store.read_published(spark, root)


def backfill_runs(spark, folder, root=None):
    """Replay every run in (run_ts, run_id) order into the stored table.

    All pending runs are folded into one merge, which gives the same table as
    merging them one by one but rewrites the stored table once. The progress log
    lists every run it applied, so a restart applies only the runs not listed;
    ``backfill.backfill_runs(..., runs_per_step=n)`` publishes every n runs
    instead, for finer restart points at the price of more rewrites.
    """
    root = root or store.new_folder(spark, "backfill_runs")
    return backfill.backfill_runs(
        spark, T.trial_records(spark, folder), T.stored_trials(spark, folder), T.source_priorities(spark, folder), root
    )


def registry_run(spark, folder, root=None):
    """A whole batch run from landed pages to a newly published stored table, with quarantine,
    summaries and safe restart.
    """
    root = root or store.new_folder(spark, "registry_run")
    return run.registry_run(
        spark,
        T.landed_pages(spark, folder),
        T.stored_trials(spark, folder),
        T.country_codes(spark, folder),
        T.source_priorities(spark, folder),
        root,
    )


#: Pages of the registry NATREG: a section for each trial, a span for each value.
NATREG_LAYOUT = layouts.ElementLayout(
    trial_class="study",
    id_attribute="data-no",
    classes={
        "title": "title", "status": "status", "phase": "phase", "sponsor": "sponsor", "start": "start",
        "conditions": "condition", "interventions": "intervention", "countries": "country",
    },
)


def own_layout_registry_run(spark, folder, root=None):
    """The stored table after a run that also reads NATREG, a registry with its own page layout and next links."""
    sources = registry.default_sources().register_layout(
        "NATREG", NATREG_LAYOUT, lambda trial_id: F.concat(F.lit("https://natreg.example/"), trial_id)
    )
    return run.registry_run(
        spark,
        T.landed_pages(spark, folder).unionByName(T.natreg_pages(spark, folder)),
        T.stored_trials(spark, folder),
        T.country_codes(spark, folder),
        T.source_priorities(spark, folder),
        root or store.new_folder(spark, "own_layout_registry_run"),
        sources=sources,
    )


def replay_crawls(spark, folder, root=None):
    """The stored table after extracting every landed crawl again and merging the crawls in time order."""
    return replay.replay_crawls(
        spark,
        T.landed_pages(spark, folder),
        T.stored_trials(spark, folder),
        T.country_codes(spark, folder),
        T.source_priorities(spark, folder),
        root or store.new_folder(spark, "replay_crawls"),
    )


def crawl_report(spark, folder):
    """What landed, was rejected and was extracted in each search of each crawl, to notice a registry
    that changed its page layout.
    """
    pages_df, codes = T.landed_pages(spark, folder), T.country_codes(spark, folder)
    return run.crawl_report(pages_df, codes, store.new_folder(spark, "crawl_report"))


def status_history(spark, folder):
    """The status of every trial at each extracted run and before it, to date when it changed state."""
    return history.status_history(
        T.run_records(spark, folder), T.stored_trials(spark, folder), T.source_priorities(spark, folder),
        backfill.DEFAULT_TS,
    )


def trial_versions(spark, folder):
    """Every version of each extracted trial record with the time span in which it was valid; merges overwrite them."""
    return history.trial_versions(T.run_records(spark, folder), T.source_priorities(spark, folder), backfill.DEFAULT_TS)


def trials_as_of(spark, folder):
    """For every fetched record the version of its trial that was valid then, to see what the fetch found changed."""
    return history.trials_as_of(T.run_records(spark, folder), trial_versions(spark, folder))


def layout_alerts(spark, folder):
    """Crawls in which a search yields far fewer titled trials per page than before, as after a layout change."""
    return crawls.layout_alerts(T.crawl_pages(spark, folder), T.country_codes(spark, folder), store.new_folder(spark, "layout_alerts"))


def retired_trials_report(spark, folder):
    """Trials soft-deleted per registry and crawl, to notice a listing that came in incomplete."""
    return crawls.retired_trials_report(
        T.crawl_pages(spark, folder), T.country_codes(spark, folder), T.source_priorities(spark, folder),
        store.new_folder(spark, "retired_trials_report"),
    )


def reconciled_status(spark, folder):
    """One status for each EUCTR trial whose countries disagree, by how far each country can be trusted."""
    blocks = euctr_src.first_per_page(T.landed_pages(spark, folder))
    return reconcile.reconciled_status(reconcile.country_votes(blocks))


# ---------------------------------------------------------------- estimates and links


def approx_distinct_trials(spark, folder):
    """Estimated distinct normalised ids per source and overall, from mergeable sketches."""
    return sketches.distinct_trial_keys(T.trial_records(spark, folder))


def approx_top_conditions(spark, folder):
    """The 20 most frequent condition keywords, estimated by a frequent-items sketch."""
    return sketches.top_conditions(T.trial_records(spark, folder), k=20)


# ---------------------------------------------------------------- streams


def _landing(folder: str, name: str) -> str:
    """A glob naming one table file, so the file stream source can watch it."""
    return T.table_path(folder, name)[:-1] + "[t]"


def stream_triage_pages(spark, folder, root=None):
    """Page labels computed as pages land, with rejects appended to a quarantine sink."""
    root = root or store.new_folder(spark, "stream_triage_pages")
    return streaming_pages.stream_triage_pages(spark, _landing(folder, "landed_pages"), root)


def stream_landed_pages(spark, folder, root=None):
    """Trial rows extracted as pages land, one landing per fetch, with rejects quarantined."""
    root = root or store.new_folder(spark, "stream_landed_pages")
    codes = T.country_codes(spark, folder)
    return streaming_pages.stream_landed_pages(spark, _landing(folder, "landed_pages"), codes, root)


def stream_page_chain(spark, folder, root=None):
    """Which pages belong to the unbroken chain of their search, decided as they land in any order."""
    root = root or store.new_folder(spark, "stream_page_chain")
    return chains.stream_page_chain(spark, _landing(folder, "crawl_pages"), root)


def stream_upsert_trials(spark, folder, root=None):
    """The stored table after merging extracted runs as they land, in run order whatever the arrival order."""
    root = root or store.new_folder(spark, "stream_upsert_trials")
    return streaming_trials.stream_upsert_trials(
        spark,
        _landing(folder, "trial_records"),
        T.stored_trials(spark, folder),
        T.source_priorities(spark, folder),
        root,
    )


def custom_source(spark, folder):
    """The curated batch from all landed pages with one more registry registered.

    Trials the WHO portal lists under CTRI numbers are registered as their own
    source 'CTRI', ranked with WHO_ICTRP; the union, dedupe and output columns do
    not change. Ties between the two go to the source name.
    """
    sources = registry.default_sources().register("CTRI", registry.portal_prefix_registry("CTRI", "CTRI/"), 3)
    pages_df = T.landed_pages(spark, folder)
    extracted = sources.extract_all(pages_df, T.country_codes(spark, folder))
    priorities = sources.with_priorities(T.source_priorities(spark, folder))
    return curate.transform_trials(
        extracted, priorities, order_columns=("ingested_at", "page_id", "pos", "source"), keep=()
    )
