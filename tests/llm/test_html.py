from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.llm import html
from registrum.llm.boosting import fit_trees, log_odds

#: Prose made up for the tests.
PROSE = ["Some rivers, like this one, run north. They are cold and wide in spring, when the snow melts on the hills above the town. " * 8]


@pytest.fixture(scope="module")
def model():
    return html.train(PROSE)


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    assert np.mean((log_odds(trees, x[3000:]) > 0) == y[3000:]) > 0.97


def test_articles_of_unseen_layouts(model):
    layouts, right = html.Layouts(PROSE, seed=77), 0.0
    for _ in range(200):
        source = layouts.page()
        page = html.Page(source)
        marked = [True] + ["data-article" in m[3] for m in html.MARKUP.finditer(source) if m[2] and not m[1] and m[2] not in html.VOID | html.INLINE]
        want = "\n\n".join(t for e, t, _ in page.blocks if marked[e])
        right += html.main_text(page, log_odds(model, html.node_features(page))) == want
    assert right >= 0.8 * 200


PARAGRAPH = "The river runs north, and it is cold and wide in spring when the snow melts above the town. " * 3


def test_page_parts_and_white_space(spark, model):
    page = f"""<!DOCTYPE html><html><head><title>no</title><style>p {{}}</style></head><body><nav><ul><li><a href=/>Home</a><li><a href="/a>b">News</a></ul></nav>
    <!-- <p>no</p> --><div class="cookie-notice">We use cookies.</div><article><h1>The  river &amp; the&nbsp;town</h1><p>{PARAGRAPH}<br><b>Bold</b>ly <script>if (a < b) x("</p>")</script>
    <p>Second &lt;one&gt; {PARAGRAPH}</article><section id=comments><p>Nice one!</p></section><footer>&copy; someone</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<"), (5, "</p></div><p"), (6, "<script>never closed"), (7, "<div>" * 3000 + "deep"), (8, page)]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("old"))
    found = {r.page_id: r.text for r in html.extract_text(df, model).collect()}
    text = " ".join(PARAGRAPH.split())
    assert found[1] == f"The river & the town\n\n{text} Boldly\n\nSecond <one> {text}" == found[8]
    assert [found[i] for i in (2, 3, 6)] == ["", "", ""] and len(found) == 8


def test_hidden_is_the_name_of_an_attribute_and_no_word_in_a_value(model):
    for attribute in ('style="overflow: hidden"', "title='The hidden valley'", 'data-x="a class=nav hidden"'):
        page = html.Page(f"<body><article {attribute}><p>{PARAGRAPH}</p></article></body>")
        assert html.main_text(page, log_odds(model, html.node_features(page))) == PARAGRAPH.strip()
    for attribute in ("hidden", 'title="x" hidden', "HIDDEN=''", 'aria-hidden="true"'):
        assert html.Page(f"<div {attribute}>x</div>").elements[1].hidden


def test_scripts_end_at_their_own_end_tag_only():
    for script in ("for(i=0;i<n;i++){f(i)}", "x = '<!--'", "if(a<b)x='</p>'", "s='<a title=\"'"):
        page = html.Page(f"<body><script>{script}</SCRIPT ><article><p>First.</p><script>{script}</script><p>Second.</p></article>")
        assert [text for _, text, _ in page.blocks] == ["First.", "Second."]


def test_model_without_pages(spark):
    assert html.fit(spark.createDataFrame([], "page_id long, html string"))


def test_a_page_cut_off_within_a_tag_of_many_attributes(model):
    tag = "<div " + " ".join(f'data-a{i}="some value {i}" b{i}=\'x\'' for i in range(100))
    for end in ("", ' class="', " title='it", ' "'):
        page = html.Page(f"<article><p>First words.</p>{tag}{end}")
        assert [t for _, t, _ in page.blocks] == ["First words."]
