"""The main text of web pages, by boosted trees over the nodes of the page.

Every element is described by the text it holds, its links, its place among its
siblings and the words of its tag, class and id. Boosted trees give the odds that it
belongs to the article, provided that the element around it does. The page is then
read from the root: dropping an element drops all that it contains, so an element
can't be kept inside one that is dropped, and the choice is the likeliest one for the
page as a whole.
"""

from __future__ import annotations

import html as entities
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Tree, fit_trees, log_odds
from .scratch import map_batches

#: Attributes are matched without second tries, so a page that ends within a tag costs no more than others; that tag is dropped.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?][^>]*>""", re.S)
#: Whole attributes, so that no word inside a value is taken for a name.
ATTRIBUTES = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements whose content is no text of the page.
UNREAD = frozenset("script style noscript template iframe object svg math head title select textarea button canvas audio video".split())
#: Of these, the ones that hold characters only.
RAW = frozenset("script style textarea title iframe noscript".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: Elements that end an open paragraph.
BLOCKS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An element of the first kind ends an open one of the second, up to the nearest of the third.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}

#: Words of tags, classes and ids that pages commonly use for their parts.
ARTICLE_WORDS = "article content main post entry story body text prose blog".split()
OTHER_WORDS = (
    "nav menu header footer sidebar aside ad ads advert advertisement sponsor sponsored banner cookie consent notice alert popup modal comment comments reply discussion"
    " disqus share social related recommended promo newsletter subscribe signup form search login breadcrumb breadcrumbs pagination pager tags meta author bio widget toolbar"
    " copyright legal disclaimer navigation topbar masthead links feedback"
).split()
WORDS = {w: i for i, w in enumerate(ARTICLE_WORDS + OTHER_WORDS)}
SHAPE = ("characters", "link_share", "blocks", "block_length", "sentence_marks", "page_share", "parent_share", "depth", "position", "siblings", "heading", "paragraph", "item")


class Element:
    __slots__ = ("tag", "parent", "words", "children", "hidden")

    def __init__(self, tag: str, parent: int, words: frozenset, hidden: bool):
        self.tag, self.parent, self.words, self.hidden = tag, parent, words, hidden


class Page:
    """Elements in page order (an element's parent comes before it) and the text blocks between them."""

    def __init__(self, html: str):
        self.elements = [Element("", -1, frozenset(), False)]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._read(html)

    def _read(self, html: str) -> None:
        stack, parts, linked, at = [0], [], 0, 0
        names = [""]
        links = 0

        def flush():
            nonlocal linked
            if parts:
                text = " ".join(entities.unescape("".join(parts)).split())
                if text:
                    self.blocks.append((stack[-1], text, linked))
                parts.clear()
            linked = 0

        def close(k: int):
            flush()
            del stack[k:], names[k:]

        found = MARKUP.finditer(html)
        while m := next(found, None):
            closing, tag = m[1], (m[2] or "").lower()
            if m.start() > at:
                parts.append(html[at : m.start()])
                linked += (m.start() - at) * (links > 0)
            at = m.end()
            if not tag:
                continue
            if tag in INLINE:
                links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
                continue
            if tag in ("br", "wbr", "img"):
                parts.append(" " if tag != "wbr" else "")
                continue
            if closing:
                if tag in names:
                    close(len(names) - 1 - names[::-1].index(tag))
                else:
                    flush()
                continue
            flush()
            if tag in BLOCKS and "p" in names:
                close(len(names) - 1 - names[::-1].index("p"))
            elif tag in CLOSES:
                ends, within = (x.split() for x in CLOSES[tag])
                for k in range(len(names) - 1, 0, -1):
                    if names[k] in within:
                        break
                    if names[k] in ends:
                        close(k)
                        break
            if tag in RAW:
                end = RAW_ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
                found = MARKUP.finditer(html, at)
                continue
            if tag in VOID:
                continue
            words, hidden = attribute_words(tag, m[3])
            self.elements.append(Element(tag, stack[-1], words, hidden or tag in UNREAD))
            stack.append(len(self.elements) - 1)
            names.append(tag)
            links = 0
        if at < len(html):
            parts.append(html[at:])
        flush()


def attribute_words(tag: str, attributes: str) -> tuple[frozenset, bool]:
    """The known words of an element's tag, class, id and role, and whether it is hidden."""
    words, hidden = [tag], False
    if attributes:
        for name, a, b, c in ATTRIBUTES.findall(attributes):
            name, value = name.lower(), a or b or c
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                hidden = True
            elif name in ("class", "id", "role"):
                words += re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())
    return frozenset(WORDS[w] for w in words if w in WORDS), hidden


def node_features(page: Page) -> np.ndarray:
    """One row for each element."""
    n = len(page.elements)
    parent = [e.parent for e in page.elements]
    characters, links, blocks, marks = ([0] * n for _ in range(4))
    for element, text, linked in page.blocks:
        characters[element] += len(text)
        links[element] += min(linked, len(text))
        blocks[element] += 1
        marks[element] += text.count(". ") + text.count(",") + text.endswith((".", "!", "?"))
    for i in range(n - 1, 0, -1):
        for column in (characters, links, blocks, marks):
            column[parent[i]] += column[i]
    depth, position, siblings = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
        position[i] = siblings[parent[i]]
        siblings[parent[i]] += 1
    out = np.zeros((n, len(SHAPE) + len(WORDS)), np.float32)
    own, up = np.array(characters, float), np.maximum(np.array(parent), 0)
    some = np.maximum(own, 1)
    out[:, : len(SHAPE)] = np.column_stack(
        [
            np.log1p(own), np.array(links) / some, blocks, own / np.maximum(blocks, 1), np.array(marks) / some, own / some[0], own / some[up], depth,
            np.array(position) / np.maximum(np.array(siblings)[up], 1), np.array(siblings)[up],
            [e.tag in ("h1", "h2", "h3", "h4", "h5", "h6") for e in page.elements], [e.tag == "p" for e in page.elements], [e.tag == "li" for e in page.elements],
        ]
    )
    for i, e in enumerate(page.elements):
        for w in e.words:
            out[i, len(SHAPE) + w] = 1
    return out


def main_text(page: Page, odds: np.ndarray) -> str:
    """The blocks of all kept elements in page order.

    An element stays if the likeliest choice that keeps it, those for its children
    included, is likelier than dropping it.
    """
    n = len(page.elements)
    keep = odds.tolist()
    sure = np.logaddexp(0, odds).tolist()
    for i in range(n - 1, 0, -1):
        if page.elements[i].hidden:
            keep[i] = -1e9
        else:
            keep[page.elements[i].parent] += max(0.0, keep[i]) - sure[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[page.elements[i].parent] and keep[i] > 0
    return "\n\n".join(text for element, text, _ in page.blocks if kept[element])


class Layouts:
    """Pages in many layouts around given prose, of which it is known which elements are the article.

    They stand in for hand-labelled pages: real prose, and markup as sites write it.
    """

    PARTS = {
        "menu": ["nav", "nav|menu", "ul|nav", "div|menu", "div|navigation", "header|masthead", "div|header topbar", "div|breadcrumbs", "header"],
        "short": ["div|ad", "div|ads", "aside|advert", "div|banner", "div|cookie-notice", "div|cookie-consent", "div|notice", "div|sponsored", "section|promo", "div|alert", "div|popup", "div|newsletter", "div|share social"],
        "form": ["form", "form|search", "form|subscribe", "div|signup form", "form|newsletter", "div|login"],
        "side": ["aside", "aside|sidebar", "div|sidebar", "div|related", "section|recommended", "div|widget", "div|links"],
        "comments": ["section|comments", "div|comments", "div|comment-list", "ol|comments", "div|disqus discussion", "section|replies comment", "div|feedback comments"],
        "footer": ["footer", "div|footer", "footer|legal", "div|copyright footer", "section|disclaimer"],
    }
    ARTICLES = ["article", "article|post", "main", "div|content", "div|post-content", "div|entry-content", "div|article-body", "section|story", "div|main-text", "div", "div|x1", "section"]

    def __init__(self, prose: list[str], seed: int = 5):
        self.random = random.Random(seed)
        self.words = [w for t in prose for w in t.split()[:400]] or ["some", "plain", "words."]

    def sentence(self, least: int, most: int) -> str:
        n = self.random.randint(least, most)
        at = self.random.randrange(max(1, len(self.words) - n))
        return entities.escape(" ".join(self.words[at : at + n]))

    def wrap(self, kind: str, inner: str, mark: str = "") -> str:
        tag, _, name = kind.partition("|")
        where = self.random.choice(["class", "class", "id"])
        return f"<{tag}{mark}" + (f' {where}="{name}"' if name else "") + f">{inner}</{tag}>"

    def part(self, kind: str) -> str:
        r, say = self.random, self.sentence
        if kind == "menu":
            inner = "".join(f'<li><a href="/">{say(1, 2)}</a></li>' for _ in range(r.randint(2, 9)))
            inner = f"<ul>{inner}</ul>"
        elif kind == "form":
            inner = f"<label>{say(1, 4)}</label><input><p>{say(2, 12)}</p>"
        elif kind == "side":
            inner = f"<h3>{say(1, 4)}</h3>" + "".join(r.choice([f'<p><a href="/">{say(2, 9)}</a></p>', f"<p>{say(3, 25)}</p>"]) for _ in range(r.randint(1, 5)))
        elif kind == "comments":
            inner = "".join(r.choice([f"<p>{say(3, 60)}</p>", f'<div class="comment"><b>{say(1, 2)}</b><p>{say(3, 60)}</p></div>']) for _ in range(r.randint(1, 6)))
        else:
            inner = r.choice([say(2, 20), f"<p>{say(2, 20)}</p>"])
        return self.wrap(r.choice(self.PARTS[kind]), inner)

    def page(self) -> str:
        """HTML whose article elements carry the attribute ``data-article``."""
        r = self.random
        mark = " data-article"
        title = f"<h1{mark}>{self.sentence(2, 12)}</h1>"
        body = r.choice([[title]] * 4 + [[f"<header{mark}>{title}</header>"], []])
        longest = r.choice([4, 30, 120, 120])
        for _ in range(r.choice([1, 1, 2, 4, 8, 16])):
            body.append(r.choice([f"<p{mark}>{self.sentence(1, longest)}</p>"] * 8 + [f"<h2{mark}>{self.sentence(1, 6)}</h2>", f"<ul{mark}><li{mark}>{self.sentence(2, 20)}</li></ul>", f"<blockquote{mark}>{self.sentence(5, 40)}</blockquote>"]))
        for kind in ("short", "side", "form", "comments"):
            if r.random() < 0.2:
                body.insert(r.randint(0, len(body)), self.part(kind))
        article = self.wrap(r.choice(self.ARTICLES), "".join(body), mark)
        before = [self.part(k) for k in ("menu", "short", "short", "side", "form") if r.random() < 0.5]
        after = [self.part(k) for k in ("comments", "side", "short", "form", "footer", "menu") if r.random() < 0.5]
        page = "".join([*before, article, *after])
        for _ in range(r.choice([0, 0, 1, 2])):
            page = f"<div{mark}{r.choice(['', ' class=container', ' id=page', ' id=wrapper'])}>{page}</div>"
        return f"<html{mark}><body{mark}>{page}</body></html>"


def train(prose: list[str], pages: int = 900) -> list[Tree]:
    layouts = Layouts(prose)
    features, labels = [], []
    for _ in range(pages):
        source = layouts.page()
        page = Page(source)
        wanted = [True] + ["data-article" in m[3] for m in MARKUP.finditer(source) if m[2] and not m[1] and m[2] not in VOID | INLINE]
        asked = [i for i, e in enumerate(page.elements) if i and wanted[e.parent]]
        features.append(node_features(page)[asked])
        labels += [wanted[i] for i in asked]
    return fit_trees(np.concatenate(features), np.array(labels, float))


def fit(pages: DataFrame, sampled: int = 200) -> list[Tree]:
    """A model trained on layouts around the prose of at most ``sampled`` pages, picked by a hash of page_id.

    The prose only fills made-up layouts, so the first 100,000 characters of a page and 400
    words of its longest block are enough.
    """
    rows = pages.where("html IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").select("page_id").limit(sampled)
    prose = pages.join(F.broadcast(rows), "page_id", "left_semi").select("page_id", F.substring("html", 1, 100_000).alias("html")).toPandas().sort_values("page_id")
    return train([max((t for _, t, _ in Page(h).blocks), key=len, default="") for h in prose["html"][:sampled]])


def extract_text(df: DataFrame, model: list[Tree], html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the article's text in place of the column ``html``.

    Character references are decoded, white space within a block becomes one space, and
    blocks follow each other in page order with an empty line between. NULL and empty
    pages, and pages without an article, give an empty text.
    """
    carried = [c for c in df.columns if c not in (html, text)]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, 50):
                batch = whole.slice(first, 50)
                pages = [Page(h or "") for h in batch.column(html).to_pylist()]
                features = [node_features(p) for p in pages]
                odds = np.split(log_odds(shared.value, np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts = [main_text(p, o) for p, o in zip(pages, odds)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(texts, pa.string())], names=[*carried, text])

    return map_batches(df, run, df.select(*carried).withColumn(text, F.lit("")).schema)
