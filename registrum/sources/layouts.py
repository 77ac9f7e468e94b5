"""Page rules for registries with a layout of their own.

A page reader is a function from a parsed page to what a run needs of it: a triage
label, whether a page follows, and the trials as raw text. It runs within the one HTML
parse that reads all registries' pages; every field rule afterwards is a native
expression, the same for all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import clean_array
from ..functions.dates import parse_dates
from ..functions.text import utrim
from ..functions.vocab import normalise_phase, normalise_status
from ..schemas import EXTRACTED_COLUMNS
from . import html

TEXT_FIELDS = ("title", "status", "phase", "sponsor", "start")
LIST_FIELDS = ("conditions", "interventions", "countries")


@dataclass
class PageContents:
    """What a page reader finds: each trial is a dict of ``id``, TEXT_FIELDS and LIST_FIELDS (any may be missing)."""

    trials: list[dict] = field(default_factory=list)
    has_next: bool = False
    label: str = "ok"


PageReader = Callable[[html.Node], PageContents]


@dataclass(frozen=True)
class ElementLayout:
    """A reader for pages with one element for each trial and one inside it for each value.

    ``trial_class`` marks the trials and ``id_attribute`` holds their ids. ``classes``
    names the class of each field's elements; of a text field the first one counts. A
    link with the relation ``next_relation`` leads to the following page.
    """

    trial_class: str
    id_attribute: str
    classes: dict[str, str]
    next_relation: str = "next"

    def __call__(self, root: html.Node) -> PageContents:
        found = PageContents()
        for element in html.elements(root):
            if element.tag == "a" and self.next_relation in element.attrs.get("rel", "").lower().split():
                found.has_next = True
            if html.has_class(element, self.trial_class):
                found.trials.append(self.read_trial(element))
        return found

    def read_trial(self, element: html.Node) -> dict:
        inner = list(html.elements(element))[1:]
        values = {name: [html.text_of(e) for e in inner if html.has_class(e, css)] for name, css in self.classes.items()}
        trial = {name: (texts if name in LIST_FIELDS else "".join(texts[:1])) for name, texts in values.items()}
        return {"id": element.attrs.get(self.id_attribute, ""), **trial}


def trials_from_own(parsed: DataFrame, trial_url: Callable[[Column], Column]) -> DataFrame:
    """One trial record for each trial with a non-blank id that a page reader found.

    ``parsed`` is a result of the HTML parse; pages of other registries give no rows.
    ``trial_url`` builds a trial's address from its id.
    """
    rows = parsed.select("page_id", "source", "fetched_at", F.posexplode("own.trials").alias("pos", "t"))
    text = {name: utrim(F.coalesce(F.col("t")[name], F.lit(""))) for name in ("id", *TEXT_FIELDS)}
    staged = rows.select("page_id", "source", "pos", "fetched_at", "t", *[c.alias(n) for n, c in text.items()])
    return (
        staged.where(F.col("id") != "")
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            "id",
            "source",
            "title",
            normalise_status(F.col("status")).alias("status"),
            normalise_phase(F.col("phase")).alias("phase"),
            "sponsor",
            parse_dates(F.col("start")).alias("start_date"),
            F.lit(None).cast("date").alias("end_date"),
            *[clean_array(F.col("t")[name], markup=True).alias(name) for name in LIST_FIELDS],
            trial_url(F.col("id")).alias("source_url"),
            F.col("fetched_at").alias("ingested_at"),
        )
        .select(*EXTRACTED_COLUMNS)
    )
