"""The registries a run reads, as data: name -> page extractor and priority.

A further registry is added in one place: by a page reader for its own layout, or, where
its pages look like those of a known registry, by that registry's name. Where its trials
come from pages that other registries own, an extractor (a function from the landed-page
table to extracted trial rows) does. Triage, search chains,
extraction, curation, merge and reports do not name it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.urls import isrctn_url
from ..schemas import EXTRACTED_COLUMNS
from .euctr import euctr_trials
from .isrctn import elements_from_parsed, parsed_exports, trials_from_elements
from .layouts import PageReader, trials_from_own
from .parse import parse_result_pages
from .who import who_grid_trials

Extractor = Callable[[DataFrame, DataFrame], DataFrame]
BUILT_IN: dict[str, Extractor] = {
    "EUCTR": euctr_trials,
    "WHO_ICTRP": lambda pages, _codes: who_grid_trials(pages),
}


@dataclass(frozen=True)
class Registry:
    """A registry: its source name, page extractor and dedupe priority (None ranks it last).

    ``like`` names the built-in registry whose page rules it follows, ``read_page`` reads
    pages of its own layout, and ``trial_url`` builds the address of a trial whose page
    gives none.
    """

    name: str
    extract: Extractor
    priority: int | None
    like: str | None = None
    trial_url: Callable[[Column], Column] | None = None
    read_page: PageReader | None = None


@dataclass
class SourceSet:
    """The registries of a run, kept in registration order."""

    registries: dict[str, Registry] = field(default_factory=dict)

    def register(self, name: str, extract: Extractor, priority: int) -> SourceSet:
        self.registries[name] = Registry(name, extract, priority)
        return self

    def register_like(
        self, name: str, like: str, priority: int, trial_url: Callable[[Column], Column] | None = None
    ) -> SourceSet:
        """Add a registry whose pages follow the rules of the built-in registry ``like``."""

        def extract(pages: DataFrame, codes: DataFrame) -> DataFrame:
            own = pages.where(F.col("source") == name)
            if like == "ISRCTN":
                return trials_from_elements(elements_from_parsed(parsed_exports(own, rules=F.lit(like))), trial_url or isrctn_url)
            rows = BUILT_IN[like](own.withColumn("source", F.lit(like)), codes)
            return rows.withColumn("source", F.lit(name))

        self.registries[name] = Registry(name, extract, priority, like, trial_url)
        return self

    def register_layout(
        self, name: str, read_page: PageReader, trial_url: Callable[[Column], Column], priority: int | None = None
    ) -> SourceSet:
        """Add a registry whose pages have a layout of their own.

        ``read_page`` gives the triage label, next link and trials of each page that was
        fetched with success (see ``layouts``). All pages of its searches are read, up to
        the first that is rejected, empty or without a next link.
        """

        def extract(pages: DataFrame, _codes: DataFrame) -> DataFrame:
            own = pages.where((F.col("source") == name) & (F.col("http_status") == 200))
            return trials_from_own(parse_result_pages(own, readers={name: read_page}).where("own.label = 'ok'"), trial_url)

        self.registries[name] = Registry(name, extract, priority, name, trial_url, read_page)
        return self

    def readers(self) -> dict[str, PageReader]:
        """The page readers of the registries with a layout of their own."""
        return {r.name: r.read_page for r in self.registries.values() if r.read_page}

    def page_caps(self, max_pages):
        """``max_pages`` with no cap for the registries that have their own layout."""
        if max_pages is None or not self.readers():
            return max_pages
        given = max_pages if isinstance(max_pages, dict) else {name: max_pages for name in self.registries}
        return given | {name: None for name in self.readers() if not isinstance(max_pages, dict) or name not in max_pages}

    def page_rules(self) -> Column:
        """The built-in registry whose page rules the row's source follows."""
        rules = F.col("source")
        for r in self.registries.values():
            if r.like and r.like != r.name:
                rules = F.when(F.col("source") == r.name, F.lit(r.like)).otherwise(rules)
        return rules

    def trial_url(self, trial_id: Column) -> Column:
        """The address of a trial whose export gives none, by the row's source."""
        url = isrctn_url(trial_id)
        for r in self.registries.values():
            if r.trial_url:
                url = F.when(F.col("source") == r.name, r.trial_url(trial_id)).otherwise(url)
        return url

    def with_own_extractor(self) -> list[Registry]:
        """The registries whose pages follow no built-in rules."""
        return [r for r in self.registries.values() if r.like is None]

    def extract_all(self, pages: DataFrame, country_codes: DataFrame) -> DataFrame:
        """Union of every registry's extracted rows, duplicates kept."""
        frames = [r.extract(pages, country_codes).select(*EXTRACTED_COLUMNS) for r in self.registries.values()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def priorities(self, spark) -> DataFrame:
        """The registered priorities alone, as a (source, priority) table."""
        rows = [(r.name, r.priority) for r in self.registries.values() if r.priority is not None]
        return spark.createDataFrame(rows, "source string, priority int")

    def with_priorities(self, priorities: DataFrame) -> DataFrame:
        """Listed priorities, plus registered ones for sources the table lacks."""
        extra = self.priorities(priorities.sparkSession)
        return priorities.unionByName(extra.join(priorities.select("source"), "source", "left_anti")).select(
            "source", F.col("priority").cast("int")
        )


def default_sources() -> SourceSet:
    """EUCTR, ISRCTN and WHO_ICTRP, ranked in that order."""
    return (
        SourceSet()
        .register_like("EUCTR", "EUCTR", 1)
        .register_like("ISRCTN", "ISRCTN", 2)
        .register_like("WHO_ICTRP", "WHO_ICTRP", 3)
    )


def union_sources(pages: DataFrame, country_codes: DataFrame, sources: SourceSet | None = None) -> DataFrame:
    """Every extracted row of every registry, one output row per input row."""
    return (sources or default_sources()).extract_all(pages, country_codes)


def portal_prefix_registry(name: str, prefix: str) -> Extractor:
    """An extractor for a registry whose trials the WHO portal lists under ids
    starting with ``prefix``: those grid rows, relabelled with the registry name."""

    def extract(pages: DataFrame, _codes: DataFrame) -> DataFrame:
        rows = who_grid_trials(pages).where(F.col("id").startswith(prefix))
        return rows.withColumn("source", F.lit(name))

    return extract
