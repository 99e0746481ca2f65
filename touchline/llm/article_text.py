"""The main text of web pages, from flat blocks and a decision tree.

A page is cut into blocks at every tag that starts or ends one. Each block is described by its words
and link density, those of its neighbours, and the kind of element around it. A small decision
tree, trained on the blocks of a few labelled pages, tells the article from everything else.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Classes that tell what a wrapper has or how it is laid out, not what it is.
_LAYOUT = re.compile(r"^(?:has|no|not|with|without|show|hide|enable|disable|supports?|layout|content-sidebar)[_-]|^content-sidebar$|[_-](?:fixed|sticky|static|visible|enabled|disabled|open|closed|on|off|layout|page)$", re.I)
#: Hints at lists whose entries may be articles of their own, but never the page's.
_LISTED = re.compile(r"comment|disqus|related|repl(?:y|ies)|promo|sponsor|advert", re.I)
#: Elements whose content is never text for readers: up to the end of the page if the end tag is
#: missing, and only where the element has an end tag. All else in a page's head is free of text.
_RAW, _SILENT = r"script|style", r"title|noscript|template|svg|iframe|select|textarea|button|object|canvas"
#: Elements inside a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold an article, those that never do, and neutral ones that a class or id may explain.
_ARTICLE, _OTHER = frozenset(("article", "main")), frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog"))
_NEUTRAL = frozenset(("div", "section", "ul", "ol", "table", "p", "figure"))
_HINT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: What a silent element holds: anything but its own tags, or a whole element of its kind.
_INSIDE = r"[^<]++|<(?!/?(?P=silent)\b)"
#: What stands in a tag after its name. A tag that is never closed ends before the next one.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<raw>{_RAW})\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|$)|<svg\b[^<>]*/>"
    rf"|<(?P<silent>{_SILENT})\b[^<>]*>(?:{_INSIDE}|<(?P=silent)\b[^<>]*/>|<(?P=silent)\b[^<>]*>(?:{_INSIDE})*+</(?P=silent)\s*>)*+</(?P=silent)\s*>"
    rf"|<!\[CDATA\[|<[!?][^<>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|(?=<)|$)",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "in_article", "in_other")

#: Labelled pages: the blocks of the article are those between [[ and ]].
LABELLED = (
    "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><div class=ad>Buy now and save on shoes.</div><article>[[<h1>Floods in the valley</h1><p>The river rose by two metres during the night and reached the old mill.</p><p>Stay calm.</p><p><a href=/m>Map</a></p><p><a href=/p>Photos</a></p><p>Volunteers filled bags with sand until the morning, said the mayor of the town.</p>]]</article><footer>All rights reserved. Contact us</footer>",
    "<header><a href=/>The Paper</a> Since 1901</header><main>[[<h1>A quiet season</h1><p>Ok.</p><p>Few guests came to the coast this year, and many hotels closed early in September.</p><p>See <a href=/x>the figures of last year</a>.</p>]]<div class=comments><p>I was there in August and it was lovely, the beach was empty and clean.</p></div></main><aside><p>Read our guide to the best hotels on the northern coast of the country.</p></aside>",
    "<div id=menu><a href=/a>Start</a> <a href=/b>Blog</a> <a href=/c>About</a></div><div id=content>[[<h2>How to prune roses</h2><p>Cut the stems in late winter, just above a bud that faces outward, with clean shears.</p><p>Remove dead wood first, then thin the centre so that air can move between the stems.</p>]]</div><div class=sidebar><p>Sign up for our letter and get a free guide to your garden every month.</p></div><div>Imprint <a href=/i>Privacy</a></div>",
    "<div><a href=/1>Politics</a></div><div><a href=/2>Sport</a></div><div>[[<p>The council met on Monday to discuss the new bridge, which will cost more than planned.</p><p>Members asked for a second opinion before the vote, which is now expected in the spring.</p>]]</div><div class=cookie-notice><p>We use cookies to make this site better for you and for our partners.</p></div><form><p>Search the whole archive of the paper here</p></form><div><a href=/3>Terms</a> <a href=/4>Jobs</a></div>",
    "<nav><a href=/>Top</a></nav><article>[[<h1>Note</h1><p>Short.</p><p><a href=/s>Source</a></p><p><a href=/t>Letter</a></p>]]</article><footer><p>This long footer tells who runs the site, where the office is and how letters reach it.</p></footer>",
    "<article>[[<h1>Cut short</h1><p>This page breaks off before its article ends.</p><p>Last</p>]]",
    "<div>[[<p>The whole page is one long paragraph that tells a story without any frame around it.</p>]]</div>",
    "<article>[[<p>One.</p><p><a href=/l>Read the full report of the year</a>.</p>]]<aside><p>More stories that our readers liked this week, picked by hand for you.</p></aside>[[<p>End.</p>]]</article><div class=related><a href=/r>Another story</a></div>",
    "<div class='wrap has-sidebar header-fixed'><div class=header><a href=/>The Gazette</a></div><div class=text>[[<h1>A new ferry</h1><p>The ferry crosses the strait four times a day and carries sixty cars on each trip.</p><p>Tickets are sold on board.</p>]]</div><div class=sidebar><p>Plan your next trip with our free map of all the islands in the north.</p></div></div>",
    "<div class='page sidebar'><article>[[<h1>Bread</h1><p>Knead the dough for ten minutes and let it rest in a warm place until it has doubled.</p><p>Bake it.</p>]]</article><section class=comments><article><p>I tried this on Sunday and the whole family asked for more of it.</p></article></section></div>",
    "<div class=page><div class=nav><a href=/>Island News</a></div><div class=body>[[<h1>New school opens</h1><p>The school on the hill has room for ninety pupils and a kitchen where they cook their own lunch.</p><p>Lessons start in August.</p>]]</div><div class=sidebar><p>Find out when the next boat leaves for the mainland and what a ticket costs this summer.</p></div></div>",
    # Plain pages, whose elements say nothing: only the words of a block and its neighbours tell.
    "<div>The Morning Post</div><div>Monday edition</div><div>[[<p>The harbour was closed for two days after the storm had damaged the northern pier and three cranes.</p><p>Ships waited outside the bay until the water was calm enough for the pilots to board them.</p><p>Nobody was hurt.</p><p>The owners expect that repairs will take until the end of the month and cost two million.</p>]]</div><div>Copyright The Morning Post</div>",
    "<div>Save on new tyres today</div><div>[[<p>Children in the village learn to read with the help of a retired teacher who visits them twice a week.</p><p>She brings books from the town library and lets everyone choose one for the days until her next visit.</p>]]</div><div>All rights reserved</div><div>Printed on recycled paper</div>",
    "<div>Garden World</div><div>[[<p>Tomatoes need warm soil, so wait until the nights are mild before you plant them outside in the open.</p><p>Water them early in the morning and keep the leaves dry, because wet leaves invite disease.</p><p>Pick them ripe.</p><p>Fruit that is still green in October ripens indoors if you store it next to an apple in a box.</p>]]</div><div>Order our seeds now</div><div>Made with care</div>",
    "<div>Your holiday starts here</div><div>Book now</div><div>[[<p>The old railway line through the hills is now a path for walkers and cyclists, forty kilometres long.</p><p>It crosses nine bridges and passes through two tunnels, which are lit until ten in the evening.</p>]]</div><div>Terms apply</div><div>Follow us everywhere</div>",
    "<div>City Science Letter</div><div>[[<p>Researchers have counted the bees on the roofs of the city and found more species than in the fields around it.</p><p>They believe that flowers on balconies bloom for a longer part of the year than those on farmland do.</p><p>The count goes on.</p><p>Next spring the group wants to find out how far the insects fly between the parks and the river.</p>]]</div><div>Imprint and contact</div>",
    "<div>Win a new phone</div><div>[[<p>The museum shows paintings that were hidden in a cellar for eighty years and found by a plumber last winter.</p><p>Experts cleaned them for months before the colours of the sky and the sea could be seen again.</p>]]</div><div>Only while stocks last</div>",
)


def _hint(attributes: str) -> int:
    """2 if a class, id or role names a list of comments, teasers and the like, 1 if it names
    something else beside the article, and 0 if it does neither."""
    names = [n for found in _NAMED.findall(attributes) for n in "".join(found).split() if _HINT.search(n) and not _LAYOUT.search(n)]
    return 2 if any(map(_LISTED.search, names)) else int(bool(names))


def blocks(page: str) -> list[tuple[str, tuple[int, float, bool, bool]]]:
    """Text of each block of a page in order, with its words, link density and surroundings."""
    out: list[tuple[str, tuple[int, float, bool, bool]]] = []
    parts: list[str] = []
    linked: list[str] = []
    # Open elements, each with what holds inside it: in an article, in another element, and the hint.
    around: list[tuple[str, bool, bool, int]] = []
    at, links = 0, 0

    def close() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            count = len(html.unescape(" ".join(linked)).split())
            _, article, other, hint = around[-1] if around else ("", False, False, 0)
            out.append((" ".join(words), (len(words), min(1.0, count / len(words)), article, other or hint > 0)))
        parts.clear()
        linked.clear()

    for tag in _TOKEN.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            if links:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if tag["end"] else 1)) if name == "a" else links
            continue
        close()
        links = 0
        if name not in _ARTICLE and name not in _OTHER and name not in _NEUTRAL:
            continue
        if tag["end"]:
            # An end tag closes what was left open inside its element, and nothing if there is none.
            places = [k for k, (n, *_) in enumerate(around) if n == name]
            if places:
                del around[places[-1] :]
        else:
            if name == "p" and around and around[-1][0] == "p":
                around.pop()
            _, article, other, hint = around[-1] if around else ("", False, False, 0)
            if name in _ARTICLE:
                # An article outweighs what its wrappers are called, unless it is an entry of a list.
                article, hint = True, 2 if hint == 2 else 0
            else:
                other, hint = other or name in _OTHER, max(hint, _hint(tag["attributes"]))
            around.append((name, article, other, hint))
    if at < len(page):
        parts.append(page[at:])
    close()
    return out


def features(found: list[tuple[str, tuple]]) -> np.ndarray:
    """A row of ``FEATURES`` for each block."""
    own = np.array([f for _, f in found], float).reshape(-1, 4)
    beyond = np.zeros((1, 2))
    return np.hstack([own[:, :2], np.vstack([beyond, own[:-1, :2]])[: len(own)], np.vstack([own[1:, :2], beyond])[-len(own) :] if len(own) else own[:, :2], own[:, 2:]])


def train_tree(rows: np.ndarray, kept: np.ndarray, depth: int = 5):
    """A tree of ``(feature, threshold, below, at_least)`` with verdicts as leaves, by Gini impurity."""
    if depth == 0 or kept.all() or not kept.any():
        return bool(2 * kept.sum() >= len(kept))
    impurity = lambda x: 2 * x.sum() * (len(x) - x.sum()) / max(1, len(x))
    # Thresholds lie half-way between two values that occur.
    halves = [(f, (v[1:] + v[:-1]) / 2) for f in range(rows.shape[1]) for v in [np.unique(rows[:, f])]]
    options = [(impurity(kept[rows[:, f] < t]) + impurity(kept[rows[:, f] >= t]), f, t) for f, cuts in halves for t in cuts]
    if not options:
        return bool(2 * kept.sum() >= len(kept))
    _, f, t = min(options)
    low = rows[:, f] < t
    return f, float(t), train_tree(rows[low], kept[low], depth - 1), train_tree(rows[~low], kept[~low], depth - 1)


def labelled_blocks(pages: tuple[str, ...] = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features of all blocks of labelled pages, and which belong to the article."""
    rows, kept = [], []
    for page in pages:
        inside = False
        plain = blocks(re.sub(r"\[\[|\]\]", "", page))
        rows.append(features(plain))
        # The marks stand between blocks, so they are blocks of their own here.
        for text, _ in blocks(page.replace("[[", "<hr>[[<hr>").replace("]]", "<hr>]]<hr>")):
            if text in ("[[", "]]"):
                inside = text == "[["
            else:
                kept.append(inside)
    return np.vstack(rows), np.array(kept)


@cache
def _default_tree():
    return train_tree(*labelled_blocks())


def main_text(page: str | None, tree) -> str:
    """The article's blocks, joined by single spaces."""
    found = blocks(page or "")
    out = []
    for (text, _), row in zip(found, features(found).tolist(), strict=True):
        node = tree
        while not isinstance(node, bool):
            node = node[3] if row[node[0]] >= node[1] else node[2]
        if node:
            out.append(text)
    return " ".join(out)


def extract_text(pages: DataFrame, markup: str = "html", into: str = "text", tree=None) -> DataFrame:
    """Replace the column ``markup`` by ``into``, the main text of each page.

    ``tree`` defaults to one trained on ``LABELLED``. Character references are decoded and white space
    inside a block becomes one space. A page that is null, empty or has no article gives an empty text.
    """
    tree = _default_tree() if tree is None else tree

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n for n in batch.schema.names if n not in (markup, into)]
            text = pa.array([main_text(x.as_py(), tree) for x in batch.column(markup)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], text], [*names, into])

    return pages.mapInArrow(run, StructType([*[f for f in pages.schema if f.name not in (markup, into)], StructField(into, StringType())]))
