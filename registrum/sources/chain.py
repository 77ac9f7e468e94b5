"""Search chains: next-page links, page cuts and failed sources.

A chain is one search of one run, (run_id, source, query), ordered by page_no.
All decisions here are made on one slim row of facts per page (label, next
link, trial count); bodies are parsed once and never shuffled. ``rules`` names the
registry whose page rules a source follows: its own, unless a run says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utrim
from .euctr import with_block_ids, first_per_id
from .pages import CHAIN_KEY, FETCH_KEY, euctr_has_next, first_landings, triage_label, who_has_next
from .parse import parse_result_pages

DEFAULT_MAX_PAGES = 1
NO_CAP = 2**31 - 1
FACT_COLUMNS = ["page_id", *FETCH_KEY, "http_status", "label", "has_next", "n_trials"]


def own_rules(rules: Column | None = None) -> Column:
    """``rules``, or the row's own source where none are given."""
    return F.col("source") if rules is None else rules


def labelled(pages: DataFrame, rules: Column | None = None) -> DataFrame:
    """The pages with their triage label."""
    return pages.withColumn("label", triage_label(own_rules(rules), F.col("http_status"), F.col("body")))


def html_ok(rules: Column | None = None, own: Sequence[str] = ()) -> Column:
    """Pages whose HTML is parsed: ok pages of EUCTR, WHO_ICTRP and the registries ``own`` with page readers."""
    return own_rules(rules).isin("EUCTR", "WHO_ICTRP", *own) & (F.col("label") == "ok")


def page_facts(pages: DataFrame) -> DataFrame:
    """One slim row per landed page: fetch key, status, label, has_next, n_trials.

    Ok EUCTR and WHO pages go through the HTML parse; every other page gets its
    facts from native expressions. The two branches are unioned, not joined.
    """
    parsed = parse_result_pages(
        labelled(pages).where(html_ok()).withColumn("_who_next", who_has_next(F.col("body"), F.col("page_no"))),
        carry=("page_id", *FETCH_KEY, "http_status", "label", "_who_next"),
    )
    return page_facts_from_parsed(parsed, pages)


def page_facts_from_parsed(
    parsed: DataFrame, pages: DataFrame, rules: Column | None = None, own: Sequence[str] = ()
) -> DataFrame:
    """Page facts from an existing parse of the ok HTML pages plus the other pages.

    Pages of the registries ``own`` take theirs from what their page readers found.
    """
    rules = own_rules(rules)
    read = F.col("own").isNotNull()
    with_id = F.filter(F.col("own.trials"), lambda t: utrim(F.coalesce(t.getField("id"), F.lit(""))) != "")
    euctr_rows = F.size(first_per_id(with_block_ids(F.col("blocks"))))
    who_rows = F.size(F.filter(F.col("grid"), lambda r: utrim(F.get(r.getField("cells"), 2)) != ""))
    parsed_facts = parsed.select(
        "page_id",
        *FETCH_KEY,
        "http_status",
        F.when(read, F.col("own.label")).otherwise(F.col("label")).alias("label"),
        F.when(read, F.col("own.has_next"))
        .when(rules == "EUCTR", euctr_has_next(F.col("links")))
        .otherwise(F.col("_who_next"))
        .alias("has_next"),
        F.when(read, F.size(with_id)).when(rules == "EUCTR", euctr_rows).otherwise(who_rows).alias("n_trials"),
    )
    other_facts = labelled(pages, rules).where(~html_ok(rules, own)).select(
        "page_id",
        *FETCH_KEY,
        "http_status",
        "label",
        F.when((rules == "WHO_ICTRP") & (F.col("http_status") == 200), who_has_next(F.col("body"), F.col("page_no")))
        .otherwise(F.lit(False))
        .alias("has_next"),
        F.lit(0).alias("n_trials"),
    )
    return parsed_facts.unionByName(other_facts)


def next_page_flags(pages: DataFrame) -> DataFrame:
    """page_id and has_next of every page with http_status 200."""
    return page_facts(pages.where(F.col("http_status") == 200)).select("page_id", "has_next")


def first_landing_facts(facts: DataFrame) -> DataFrame:
    """Facts of the lowest page_id of each fetch key (re-landed copies dropped)."""
    w = Window.partitionBy(*FETCH_KEY).orderBy(F.col("page_id").asc())
    return facts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _max_pages_col(max_pages) -> Column:
    if isinstance(max_pages, dict):
        expr = None
        for src, n in max_pages.items():
            n = NO_CAP if n is None else n
            expr = F.when(F.col("source") == src, F.lit(n)) if expr is None else expr.when(F.col("source") == src, F.lit(n))
        return expr.otherwise(F.lit(DEFAULT_MAX_PAGES)) if expr is not None else F.lit(DEFAULT_MAX_PAGES)
    return F.lit(int(max_pages))


def within_cap(max_pages=DEFAULT_MAX_PAGES) -> Column:
    """Whether a page's number is within its source's cap; None sets no cap."""
    if max_pages is None:
        return F.lit(True)
    return F.col("page_no") <= _max_pages_col(max_pages)


def chain_steps(facts: DataFrame, rules: Column | None = None) -> DataFrame:
    """page_id, fetch key, ``ok`` and ``leads_on`` of each page: whether it can be kept, and whether the next one can.

    A WHO 'no_records' page is ok and empty. A page leads on if it is ok, links to a next
    page and isn't empty; an empty WHO page 1 doesn't stop its chain, and ISRCTN searches
    have one page.
    """
    rules = own_rules(rules)
    ok = F.col("label").isin("ok", "no_records")
    filled = (F.col("n_trials") > 0) | ((rules == "WHO_ICTRP") & (F.col("page_no") == 1))
    return facts.select("page_id", *FETCH_KEY, ok.alias("ok"), (ok & F.col("has_next") & filled & (rules != "ISRCTN")).alias("leads_on"))


def chain_cuts(facts: DataFrame, max_pages=DEFAULT_MAX_PAGES, rules: Column | None = None) -> DataFrame:
    """page_id and kept for the first landing of every fetch within the cap.

    Page p is kept when p is within the source's cap, pages 1..p all exist, p is
    ok (a WHO 'no_records' page is ok and empty), and every earlier page was ok,
    linked to a next page and was not empty (an empty WHO page 1 does not stop the
    chain). ISRCTN chains stop after page 1.
    """
    # Only pages within their source's cap reach the chain window: a search with
    # millions of pages still puts at most the cap's number of rows in one window
    # partition. The first-landing window is keyed by the whole fetch key on purpose:
    # sharing the chain key's partitioning would save one shuffle of these slim rows
    # but put every page of a hot search in one task.
    f = chain_steps(first_landing_facts(facts.where(within_cap(max_pages))), rules)
    chain = Window.partitionBy(*CHAIN_KEY).orderBy("page_no")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    staged = f.withColumn("_seq", F.row_number().over(chain)).withColumn(
        "_prev_ok", F.coalesce(F.bool_and("leads_on").over(before), F.lit(True))
    )
    kept = (F.col("_seq") == F.col("page_no")) & F.col("ok") & F.col("_prev_ok")
    return staged.select("page_id", *CHAIN_KEY, "page_no", kept.alias("kept"))


def page_chain(pages: DataFrame, max_pages=DEFAULT_MAX_PAGES) -> DataFrame:
    """page_id and kept for the first landing of every fetch.

    Pages past the cap are never kept, so their bodies are neither read nor parsed.
    """
    within = within_cap(max_pages)
    beyond = first_landings(pages.where(~within)).select("page_id", F.lit(False).alias("kept"))
    return chain_cuts(page_facts(pages.where(within)), max_pages).select("page_id", "kept").unionByName(beyond)


def failed_chains(facts: DataFrame, rules: Column | None = None) -> DataFrame:
    """run_id, source, query and reason of every failed chain.

    ISRCTN fails when page 1 is missing or not ok; WHO_ICTRP when page 1 is
    missing or labelled http_error or no_grid. EUCTR chains never fail.
    """
    rules = own_rules(rules)
    f = first_landing_facts(facts)
    chains = f.groupBy(*CHAIN_KEY).agg(
        F.max(F.when(F.col("page_no") == 1, F.col("label"))).alias("first_label"),
        F.max((F.col("page_no") == 1).cast("int")).alias("has_first"),
    )
    reason = F.when(F.col("has_first") == 0, F.lit("missing")).otherwise(F.col("first_label"))
    failed = (
        (rules == "ISRCTN") & ((F.col("has_first") == 0) | (F.col("first_label") != "ok"))
    ) | (
        (rules == "WHO_ICTRP")
        & ((F.col("has_first") == 0) | F.col("first_label").isin("http_error", "no_grid"))
    )
    return chains.where(failed).select(*CHAIN_KEY, reason.alias("reason"))


def drop_failed_sources(pages: DataFrame) -> DataFrame:
    """Failed chains, found from page labels alone (no HTML parse needed)."""
    facts = labelled(pages).select("page_id", *FETCH_KEY, "http_status", "label")
    return failed_chains(facts)
