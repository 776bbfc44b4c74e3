"""Main text of web pages by belief propagation over the element tree.

Every block element of a page is either main text or not. What an element
looks like - its tag, class and id, and how much of its text is links - speaks
for one or the other, and parents and children tend to agree. Both
strengths are learned from labelled pages. One pass of messages up the tree
and one down give each element's exact marginal probability.

Character references are decoded, white space becomes single spaces, and the
text of all main elements is joined in page order. Null and empty pages give
an empty text; unclosed and stray tags are repaired as browsers do in the
common cases; an empty table gives an empty result; repeated rows are
extracted once each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from tasklane.llm.labelled_pages import labelled_pages
from tasklane.llm.tables import text_of

LINK_HINT = 1.0

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r"\bdata-(main|rest)\b")
_WORD = re.compile(r"[a-z]+")
# Elements whose content is never page text.
_UNREAD = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
# Of these, the ones that hold characters only, to the end of the page if they are never closed.
_RAW = {"script", "style"}
# Elements that are part of the text around them.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output q ruby rt"
    " rp s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS_ITEMS = {"ul", "ol", "dl", "table"}


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    attributes: str = ""
    own: int = 0  # characters of text directly in it
    linked: int = 0  # of these, inside links


def _after_unread(html: str, tag: str, at: int) -> int:
    """Where the content of an unread element ends; ``at`` itself if it is never closed."""
    depth = 1
    for m in re.compile(rf"<(/?){re.escape(tag)}(?![\w-])[^>]*(?:>|\Z)", re.I).finditer(html, at):
        if m[1]:
            depth -= 1
        elif tag not in _RAW and not m[0].endswith("/>"):
            depth += 1
        if not depth:
            return m.end()
    return len(html) if tag in _RAW else at


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements, parents first, and the texts in page order with their element."""
    elements, texts, open_ = [Element("", -1)], [], [0]
    at, links, end = 0, 0, len(html)
    while at < end:
        m = _MARKUP.search(html, at)
        stop = m.start() if m else end
        if stop > at:
            text = unescape(html[at:stop])
            texts.append((open_[-1], text))
            if n := len(text.strip()):
                e = elements[open_[-1]]
                e.own += n
                e.linked += n * (links > 0)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag not in _INLINE:
                texts.append((open_[-1], " "))
                for k in range(len(open_) - 1, 0, -1):
                    if elements[open_[k]].tag == tag:
                        del open_[k:]
                        break
        elif tag in _UNREAD:
            if tag in _RAW or not m[3].endswith("/"):
                at = _after_unread(html, tag, at)
        elif tag == "a":
            links += 1
        elif tag not in _INLINE:
            texts.append((open_[-1], " "))
            if tag in _VOID:
                continue
            links = 0
            if elements[open_[-1]].tag == "p":
                open_.pop()
            for k in range(len(open_) - 1, 0, -1):
                held = elements[open_[k]].tag
                if held in _ENDS.get(tag, ()):
                    del open_[k:]
                    break
                if held in _HOLDS_ITEMS:
                    break
            elements.append(Element(tag, open_[-1], m[3]))
            open_.append(len(elements) - 1)
    return elements, texts


def features(e: Element) -> tuple[list[str], list[str]]:
    """What an element is called, and what its text looks like."""
    called = ["tag " + e.tag]
    if e.attributes:
        for m in _NAMES.finditer(e.attributes):
            called += {"name " + w for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())}
    looks = [f"links {3 * e.linked // e.own}"] if e.own else []
    return called, looks


@dataclass
class PageModel:
    """Log-odds for main text per feature, and how states pass from parent to child."""

    weights: dict[str, float] = field(default_factory=dict)
    stays_main: float = 0.9
    turns_main: float = 0.1

    def marginals(self, elements: list[Element]) -> list[float]:
        """Log-odds that each element is main text, given the whole page."""
        n, weights = len(elements), self.weights.get
        siblings = Counter(e.parent for e in elements if e.own)
        up = [0.0] * n
        for k, e in enumerate(elements):
            called, looks = features(e)
            # Texts of one parent resemble each other: together they count once.
            up[k] = sum(weights(f, 0.0) for f in called) + sum(weights(f, 0.0) for f in looks) / max(1, siblings[e.parent])
        mm, rm = self.stays_main, self.turns_main
        sent = [0.0] * n
        for k in range(n - 1, 0, -1):
            odds = exp(max(-30.0, min(30.0, up[k])))
            sent[k] = log((mm * odds + 1 - mm) / (rm * odds + 1 - rm))
            up[elements[k].parent] += sent[k]
        total = up
        total[0] -= 30.0  # the page itself is not main text
        for k in range(1, n):
            odds = exp(max(-30.0, min(30.0, total[elements[k].parent] - sent[k])))
            total[k] += log((odds * mm + rm) / (odds * (1 - mm) + 1 - rm))
        return total

    def text(self, html: str) -> str:
        elements, texts = parse(html)
        main = [x > 0 for x in self.marginals(elements)]
        return " ".join("".join(t if main[k] else " " for k, t in texts).split())


def train(pages: list[str], rounds: int = 60, rate: float = 0.3) -> PageModel:
    """Learn from pages whose elements carry data-main and data-rest marks.

    How often the state changes from parent to child is counted. The weights
    follow the gradient of the likelihood: for each feature, how often it
    stands on main text, less how often the current marginals expect it to.
    """
    steps: Counter = Counter()
    known = []
    for html in pages:
        elements, _ = parse(html)
        state = [False]
        for e in elements[1:]:
            mark = _LABEL.search(e.attributes)
            state.append(mark[1] == "main" if mark else state[e.parent])
            steps[state[e.parent], state[-1]] += 1
        known.append((elements, state))
    model = PageModel(
        stays_main=(steps[True, True] + 1) / (steps[True, True] + steps[True, False] + 2),
        turns_main=(steps[False, True] + 1) / (steps[False, True] + steps[False, False] + 2),
    )
    weights = model.weights
    for _ in range(rounds):
        for f in weights:  # what few pages support stays small
            weights[f] *= 0.995
        for elements, state in known:
            for e, main, odds in zip(elements, state, model.marginals(elements)):
                error = main - 1 / (1 + exp(max(-30.0, min(30.0, -odds))))
                if abs(error) > 0.01 and e.parent >= 0:
                    called, looks = features(e)
                    for f in called + looks:
                        weights[f] = weights.get(f, 0.0) + rate * error
                    for f in looks:  # a hint, never enough to cut a paragraph out of the text around it
                        weights[f] = max(-LINK_HINT, min(LINK_HINT, weights[f]))
    return model


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """One row per page: page_id, url, text (empty if there is none) and n_chars."""
    model = model or train(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [model.text(html) for html in b["html"].to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["page_id"], b["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"]
            )

    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", pages["url"].cast("string").alias("url"), text_of(pages, "html").alias("html"))
    return rows.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars bigint")
