"""Parsing landed HTML result pages inside Arrow-batched tasks.

One ``mapInArrow`` pass turns each page into a row of small arrays: EUCTR result
blocks (for the first layout tier that yields a trial), EUCTR links, WHO grid rows, and
what the page reader of a registry with its own layout finds. Pages stay independent, so the pass is narrow: no shuffle, and it scales
with the number of tasks.
"""

from __future__ import annotations

import inspect
import re

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import EUDRACT_PATTERN
from . import html as _html

# Page columns passed through the parse unchanged by default, so nothing is joined back.
CARRIED = ("page_id", "source", "page_no", "fetched_at")
PARSED_FIELDS = (
    "blocks array<struct<tier:int,pos:int,text:string,href:string>>, "
    "links array<struct<href:string,text:string>>, "
    "grid array<struct<pos:int,cells:array<string>>>, "
    "own struct<label:string,has_next:boolean,trials:array<struct<id:string,title:string,status:string,phase:string,"
    "sponsor:string,start:string,conditions:array<string>,interventions:array<string>,countries:array<string>>>>"
)

# Elements whose text stands for a trial found only through its link.
LINK_CONTAINERS = frozenset(("table", "tr", "div", "li", "article"))
TRIAL_LINK_MARK = "/ctr-search/trial/"
GRID_ID = "GridView1"
GRID_CELLS = 7
# Spark hands a task up to 10,000 pages in one batch.
PAGES_AT_ONCE = 50

_ID = re.compile(EUDRACT_PATTERN)


def _euctr_tiers(els):
    """Candidates (pos, text, href) of each layout tier, lazily, in tier order."""
    tables = [e for e in els if e.tag == "table" and _html.has_class(e, "result")]
    yield 1, [(i, _html.text_of(e), "") for i, e in enumerate(tables)], False
    rows = [e for e in els if e.tag == "tr"]
    yield 2, [(i, _html.text_of(e), "") for i, e in enumerate(rows)], False
    links = [e for e in els if e.tag == "a" and TRIAL_LINK_MARK in e.attrs.get("href", "")]
    cands = []
    for i, a in enumerate(links):
        box = _html.closest(a, LINK_CONTAINERS)
        cands.append((i, _html.text_of(box if box is not None else a), a.attrs.get("href", "")))
    yield 3, cands, True


def euctr_blocks(root):
    """Blocks of the first tier with any candidate holding a EudraCT number.

    Tiers 1 and 2 take the id from the element text, tier 3 from the link. Only
    candidates with an id are returned; ``pos`` counts every candidate of the tier.
    """
    els = list(_html.elements(root))
    for tier, cands, from_href in _euctr_tiers(els):
        found = [
            {"tier": tier, "pos": pos, "text": text, "href": href}
            for pos, text, href in cands
            if _ID.search(href if from_href else text)
        ]
        if found:
            return found, els
    return [], els


def grid_rows(els):
    """Rows of the first GridView1 table with no th and exactly seven td of their own.

    Cells of a table inside a cell belong to that table's rows, which count as well.
    """
    grid = next((e for e in els if e.tag == "table" and e.attrs.get("id") == GRID_ID), None)
    if grid is None:
        return []
    out = []
    pos = 0
    for row in _html.elements(grid):
        if row.tag != "tr":
            continue
        cells = [d for d in _html.elements(row) if d.tag in ("td", "th") and _html.closest(d, ("tr",)) is row]
        if len(cells) != GRID_CELLS or any(d.tag == "th" for d in cells):
            continue
        out.append({"pos": pos, "cells": [_html.text_of(c) for c in cells]})
        pos += 1
    return out


def parse_page(layout: str, body: str, readers=None):
    """(blocks, links, grid, own) of one page; the lists are empty and ``own`` is None where the layout has none."""
    root = _html.parse(body or "")
    if readers and layout in readers:
        found = readers[layout](root)
        return [], [], [], {"label": found.label, "has_next": found.has_next, "trials": found.trials}
    if layout == "EUCTR":
        blocks, els = euctr_blocks(root)
        links = [
            {"href": e.attrs["href"], "text": _html.text_of(e)} for e in els if e.tag == "a" and "href" in e.attrs
        ]
        return blocks, links, [], None
    if layout == "WHO_ICTRP":
        return [], [], grid_rows(list(_html.elements(root))), None
    return [], [], [], None


def _parsed_fields():
    import pyarrow as pa

    return [
            (
                "blocks",
                pa.list_(
                    pa.struct(
                        [("tier", pa.int32()), ("pos", pa.int32()), ("text", pa.string()), ("href", pa.string())]
                    )
                ),
            ),
            ("links", pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())]))),
            ("grid", pa.list_(pa.struct([("pos", pa.int32()), ("cells", pa.list_(pa.string()))]))),
            (
                "own",
                pa.struct(
                    [
                        ("label", pa.string()),
                        ("has_next", pa.bool_()),
                        (
                            "trials",
                            pa.list_(
                                pa.struct(
                                    [(c, pa.string()) for c in ("id", "title", "status", "phase", "sponsor", "start")]
                                    + [(c, pa.list_(pa.string())) for c in ("conditions", "interventions", "countries")]
                                )
                            ),
                        ),
                    ]
                ),
            ),
    ]


def parse_batches(batches, carried=CARRIED, readers=None):
    """The parsed pages of ``batches``, PAGES_AT_ONCE at a time, so a task never holds those of a whole batch."""
    import pyarrow as pa

    fields = _parsed_fields()
    for batch in (whole.slice(first, PAGES_AT_ONCE) for whole in batches for first in range(0, whole.num_rows, PAGES_AT_ONCE)):
        out = {n: [] for n, _ in fields}
        layouts = batch.column("_rules").to_pylist()
        bodies = batch.column("_body").to_pylist()
        for layout, body in zip(layouts, bodies):
            for name, found in zip(out, parse_page(layout, body, readers)):
                out[name].append(found)
        arrays = [batch.column(c) for c in carried] + [pa.array(out[n], type=t) for n, t in fields]
        names = list(carried) + [n for n, _ in fields]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def parse_result_pages(pages: DataFrame, carry=CARRIED, rules: Column | None = None, readers=None) -> DataFrame:
    """The ``carry`` columns plus blocks, links, grid and own of each HTML result page.

    ``pages`` needs the carried columns, source and body; filter it first, since
    filters do not pass through the Python stage. ``rules`` names the registry whose
    page layout a page has; by default that is its source. ``readers`` maps registries
    with a layout of their own to their page readers.
    """
    from . import layouts
    from . import parse as this_module

    # Ship this helper with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(_html)
    cloudpickle.register_pickle_by_value(this_module)
    cloudpickle.register_pickle_by_value(layouts)
    for reader in (readers or {}).values():
        module = inspect.getmodule(reader) or inspect.getmodule(type(reader))
        if module is not None and module.__name__ != "__main__":
            cloudpickle.register_pickle_by_value(module)
    carry = tuple(carry)
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = ", ".join(f"{c} {types[c]}" for c in carry) + ", " + PARSED_FIELDS

    def run(batches):
        return parse_batches(batches, carry, readers)

    layout = F.col("source") if rules is None else rules
    return pages.select(*carry, layout.alias("_rules"), F.col("body").alias("_body")).mapInArrow(run, schema)
