"""The main text of web pages, as the best-scoring stretch of words and tags.

A page is a row of words and tags. Words score positive and tags negative, and one
linear scan finds the stretch with the highest total. Words in links cost too
outside an article, so lists of links fall below zero and end a stretch. What each
tag costs is learned from labelled pages: tags that stand inside main text cost
little, those at its borders several words. So are the elements whose words are
left out wherever they stand, such as adverts: by tag and names taken together, so
that a name alone removes no article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is no text of the page at all.
RAW = ("script", "style", "noscript", "template", "textarea", "title")
#: Elements that stay inside a line of text; every other tag ends a block. A line break counts as white space.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that a tag costs for each unit of its log odds to stand outside main text, and at least.
TAG_COST, LEAST_COST = 4.0, 0.1
#: What a word in a link scores outside an article.
LINKED = -0.5
#: Log odds below which an element's words are left out, and above which its links count as text.
LEFT_OUT, TRUSTED = -1.0, 2.0

#: Made-up pages that show where main text is. ``*`` marks the elements that hold it.
LABELLED_PAGES = (
    "<header>logo search</header><nav><ul><li><a>home</a></li></ul></nav><*article><h1>title</h1><p>text of the <b>first</b> part</p><p>text <a>with a link</a></p><ul><li>one</li></ul></article><aside>more</aside><footer>contact</footer>",
    "<div class='menu'>home news</div><div class='sidebar'>latest</div><*div class='content'><h2>title</h2><div>text</div><blockquote>words</blockquote><table><tr><th>a</th><td>b</td></tr></table></div><div class='comment'><p>I agree</p></div><form><label>name</label></form><div>imprint</div>",
    "<div class='cookie'>we use cookies</div><div class='ad'>buy</div><*main><p>text <i>and</i> <em>more</em></p><div><div>text</div></div><pre>code</pre><figure><figcaption>words</figcaption></figure></main><div class='advert'>buy</div><div class='advertisement'>buy</div><div class='banner'>sale</div>",
    "<div class='navigation'>up</div><div class='navbar'>up</div><div class='breadcrumb'>home</div><*section><h3>title</h3><section><p>text</p></section><ol><li>one</li></ol><dl><dt>a</dt><dd>b</dd></dl></section><section>latest</section><div class='disqus'>reply</div><div class='related'>see also</div><div class='share'>share</div><div class='social'>share</div>",
    "<div class='header'>name</div><div class='nav'>up</div><div class='topbar'>up</div><*div><h4>title</h4><div>text <strong>and</strong> <span>more</span></div></div><div>up</div><div class='newsletter'>news</div><div class='subscribe'>news</div><div class='promo'>sale</div><div class='sponsored'>sale</div><div class='popup'>join</div><div class='modal'>join</div><div class='login'>sign in</div><dialog>join</dialog>",
    "<div class='consent'>accept</div><div class='gdpr'>accept</div><div class='alert'>closed</div><div class='notice'>closed</div><*article class='post'><h1>title</h1><section><div>text</div></section></article><div class='reply'>I agree</div><div class='replies'>I agree</div><div class='response'>I agree</div><div class='widget'>tags</div><div class='copyright'>rights</div><menu>up</menu><select>one</select><button>go</button>",
    "<div class='footer'>imprint</div><*article class='entry'><p>text</p></article><*article class='story'><p>text</p></article><*main class='main'><div>text</div></main><*main><p>text</p></main><*main><p>text</p></main>",
)

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote that opens a value runs to the next one, over any tags between them.
    r"""|<(/?)(\*?[a-z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)"""
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Parts of a name that say what else the page has, not what the element is.
_BESIDES = frozenset(("has", "with", "without", "no"))


class Weights(NamedTuple):
    """What labelled pages teach: log odds of tags and names to hold main text, and each tag's cost in words."""

    holds: dict[str, float]
    costs: dict[str, float]

    def of(self, tag: str, attributes: str) -> float:
        """Log odds that an element holds main text. In a compound name the last known part counts."""
        odds = self.holds.get(tag, 0.0)
        for name in names(attributes):
            known = [self.holds[part] for part in name if part in self.holds]
            odds += known[-1] if known else 0.0
        return odds


def pieces(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """The page's tags and texts: tag name, whether it closes, its attributes, or the text."""
    for m in _PIECE.finditer(page):
        if m[3]:
            yield m[3].lower(), bool(m[2]), m[4], ""
        elif m[5]:
            yield "", False, "", m[5]


def names(attributes: str) -> set[tuple[str, ...]]:
    """The element's classes, ids and roles, each as its parts in the singular, marked with a dot."""
    if not attributes:
        return set()
    split = ([part.lower() for part in _PART.findall(name)] for found in _NAMES.findall(attributes) for name in "".join(found).split())
    return {tuple("." + part.removesuffix("s") for part in parts) for parts in split if _BESIDES.isdisjoint(parts)}


def learn(labelled: Iterable[str]) -> Weights:
    """Weights from pages whose outermost elements either hold main text, marked ``*``, or hold none."""
    holds, lacks, within, outside = Counter(), Counter(), Counter(), Counter()
    for page in labelled:
        above: list[str] = []
        for tag, closes, attributes, text in pieces(page):
            if text:
                continue
            if closes:
                while above and above.pop().lstrip("*") != tag:
                    pass
                continue
            name = tag.lstrip("*")
            parts = [part for found in names(attributes) for part in found]
            if above and above[0].startswith("*"):
                within[name] += 1
            elif tag != name:
                outside[name] += 1
                holds.update([*parts, name])
            elif not above:  # an element with names teaches about these alone
                outside.update([] if parts else [name])
                lacks.update(parts or [name])
            if name not in VOID:
                above.append(tag)
    odds = lambda yes, no: {f: math.log((yes[f] + 0.5) / (no[f] + 0.5)) for f in yes.keys() | no.keys()}
    return Weights(odds(holds, lacks), {tag: max(LEAST_COST, TAG_COST * o) for tag, o in odds(outside, within).items()})


class _Inside:
    """Whether the scan is inside an element that was entered, by counting open elements of its name."""

    def __init__(self) -> None:
        self.tag, self.depth = "", 0

    def enter(self, tag: str) -> None:
        self.tag, self.depth = tag, 1

    def passes(self, tag: str, closes: bool) -> None:
        self.depth += 0 if tag != self.tag else -1 if closes else 1
        # A paragraph also ends where the next block begins.
        if not self.depth or (self.tag == "p" and tag not in INLINE):
            self.tag = ""


def extract(page: str, weights: Weights) -> str:
    """The main text: blocks in page order, one per line, with references decoded and white space joined."""
    score = best = 0.0
    begin, span = 0, (0, 0)
    blocks: list[list[str]] = [[]]  # texts between block tags
    left_out, trusted, linked = _Inside(), _Inside(), False
    for tag, closes, attributes, text in pieces(page):
        if text:
            if left_out.tag:
                continue
            blocks[-1].append(text)
            score += len(text.split()) * (LINKED if linked and not trusted.tag else 1)
            if score > best:
                best, span = score, (begin, len(blocks))
            continue
        if tag not in INLINE:
            blocks.append([])
        if left_out.tag:
            left_out.passes(tag, closes)
            if left_out.tag or closes:
                continue
        if trusted.tag:
            trusted.passes(tag, closes)
        if tag == "br":
            blocks[-1].append(" ")
        elif tag == "a" or tag not in INLINE:
            linked = tag == "a" and not closes
        if not closes and tag not in VOID and tag not in ("html", "body"):
            odds = weights.of(tag, attributes)
            if odds < LEFT_OUT:
                left_out.enter(tag)
                continue
            if odds > TRUSTED and not trusted.tag:
                trusted.enter(tag)
        score -= weights.costs.get(tag, LEAST_COST)
        if score <= 0:
            score, begin = 0.0, len(blocks) - 1
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks[slice(*span)])
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, labelled: Iterable[str] = LABELLED_PAGES) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    The whole of ``html`` is read; null html, and pages without main text, give an
    empty text. ``labelled`` pages look like ``LABELLED_PAGES``. Repeated rows each
    keep their row; other columns are ignored.
    """
    weights = learn(labelled)

    def texts(batches):
        for batch in batches:
            found = [extract(page or "", weights) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = pages.select("page_id", "url", "html")
    return columns.mapInArrow(texts, f"page_id {columns.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
