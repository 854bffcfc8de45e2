"""Main text of web pages by tag-path ratios.

Every text block hangs on a path of tags from the root.  Blocks of an article
share few paths and hold long, punctuated text, while menus and boxes hang on
others and hold little.  The length and punctuation of the text on each path
are added up, shared between neighbouring paths, fused into one score, and the
paths that reach a part of the best score are kept.  So is all else in the
element that holds the densest paths, such as short lists and tables.  A box whose class or id
names a surrounding, such as a sidebar, is left out beside an article.  Elsewhere
it counts for a tenth and by itself, unless it holds most of the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Elements whose start and end separate blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements that never have content, and those that are never part of an article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object option script select style svg template textarea title".split()
)

#: What a head may hold; anything else begins the body.  Drawings and formulas may close themselves.
HEADED, FOREIGN = frozenset("base head link meta noscript script style template title".split()), frozenset(["math", "svg"])

#: Whole ids of sections that hold readers' comments.
REPLIES = frozenset(["comments", "respond"])

#: The page itself, headings and paragraphs: their class and id describe what they say, not where they stand.
WRITTEN = frozenset("html body h1 h2 h3 h4 h5 h6 p pre".split())

#: Words in an element's class or id that name what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)

#: Elements that hold an article, and those that a new one of the same group ends.
LANDMARKS = frozenset(["article", "main"])
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Elements that divide a page into parts; lists, tables and quotes belong to the text around them.
PARTS = frozenset("body center div html section".split())

#: Elements nested deeper than this add no step to the path, as in browsers.
DEEPEST = 512

#: A path is content if its smoothed score reaches this part of the page's best.
PART_OF_BEST = 0.3

#: What counts of the score of a box that is named as a surrounding.
NAMED_SHARE = 0.1

_PUNCTUATION = re.compile(r"[.,;:!?。、，！？؟।]")
_NAME = re.compile(r"[a-z]+")


@dataclass(slots=True)
class _Element:
    """An open or closed element: what it is, and what it holds."""

    tag: str
    parent: _Element | None
    depth: int = 0
    never: bool = False
    in_landmark: bool = False
    named: bool = False
    chars: int = 0
    landmark: bool = False

    def around(self) -> Iterator[_Element]:
        """The elements that hold this one, from the innermost to the page."""
        element = self.parent
        while element is not None:
            yield element
            element = element.parent


class _Blocks(HTMLParser):
    """Collects (path, text, element) of each block outside the elements that are never part of an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, _Element]] = []
        self.root = _Element("", None)
        self.open: list[_Element] = []
        self.text: list[str] = []
        self.landmarks: list[_Element] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inside = self.open[-1] if self.open else self.root
            inside.chars += len(text)
            self.found.append((tuple(e.tag for e in self.open if e.tag in BLOCKS), text, inside))
        self.text = []

    def shut(self, at: int) -> None:
        if any(e.tag in BLOCKS for e in self.open[at:]):
            self.flush()
        for e in reversed(self.open[at:]):
            e.parent.chars += e.chars
            if e.tag in LANDMARKS and not e.named and e.chars:
                self.landmarks.append(e)
        del self.open[at:]

    def close(self) -> None:
        super().close()
        self.flush()
        self.shut(0)
        largest = max(self.landmarks, key=lambda e: e.chars, default=None)
        for landmark in self.landmarks:  # teasers in a box beside the article are none
            if landmark is largest or not any(e.named and e.chars <= self.root.chars / 2 for e in landmark.around()):
                for e in landmark.around():
                    e.landmark = True

    def end_head(self) -> None:
        """Ends a head that has no end tag."""
        for at, e in enumerate(self.open[:3]):
            if e.tag == "head":
                self.shut(at)
                break

    def handle_starttag(self, tag, attrs):
        if tag not in HEADED:
            self.end_head()
        if tag in BLOCKS:
            self.flush()
            ended = ENDS.get(tag, set()) | {"p"}
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag in ended:
                    self.shut(at)
                    break
                if self.open[at].tag in BLOCKS:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID or len(self.open) >= DEEPEST:
            return
        parent = self.open[-1] if self.open else self.root
        element = _Element(tag, parent, parent.depth + 1, parent.never or tag in NEVER, parent.in_landmark or tag in LANDMARKS)
        if tag in BLOCKS and tag not in WRITTEN:
            element.named = _is_named(tag, dict(attrs), parent.in_landmark)
        self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        if tag not in FOREIGN:  # a slash does not close an HTML element
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.shut(at)
                return

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and not data.isspace():
            self.end_head()
        if not (self.open and self.open[-1].never):
            self.text.append(data)


def _is_named(tag: str, attrs: dict[str, str | None], in_landmark: bool) -> bool:
    """Whether an element's tag, class or id says that it stands around an article; a section's id repeats its heading."""
    kinds = set(_NAME.findall((attrs.get("class") or "").lower()))
    names = kinds if tag == "section" or "section" in kinds else kinds.union(_NAME.findall((attrs.get("id") or "").lower()))
    if tag in LANDMARKS:
        return "comment" in names
    if tag == "section" and (attrs.get("id") or "").lower() in REPLIES:
        return True
    return bool(names & AROUND) or (not in_landmark and (tag == "header" or "header" in names))


def _box(element: _Element | None, most: float) -> tuple[_Element | None, bool]:
    """The outermost element around a block that is named as a surrounding, and whether it stands beside an article.

    An element that holds an article is none, nor is one with over ``most`` characters unless it stands beside an article.
    """
    box, large, beside = None, None, False
    while element is not None:
        if element.landmark:
            beside = bool(box or large)
            break
        if element.named:
            box, large = (element, large) if element.chars <= most else (box, element)
        element = element.parent
    return box, beside


def _in_form(element: _Element, most: float) -> bool:
    """Whether a block is part of a form; one around an article or over ``most`` characters is the page's own."""
    return any(e.tag == "form" and not e.landmark and e.chars <= most for e in (element, *element.around()))


def _up_to(element: _Element, depth: int) -> _Element:
    """The element at ``depth`` that ``element`` stands in, or itself if it is no deeper."""
    while element.depth > depth:
        element = element.parent
    return element


def _container(blocks: list[tuple[_Element, int]]) -> _Element:
    """The innermost part of the page that holds all ``blocks``, given with their lengths, and any other text."""
    shared = blocks[0][0]
    for block, _ in blocks[1:]:
        shared, block = _up_to(shared, block.depth), _up_to(block, shared.depth)
        while shared is not block:
            shared, block = shared.parent, block.parent
    chars = sum(n for _, n in blocks)
    while shared.parent and (shared.tag not in PARTS or shared.chars <= chars):
        shared = shared.parent
    return shared


def _ratios(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], float]:
    """The mean length of the blocks on each path, times one more than their mean number of punctuation marks."""
    nodes, chars, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in blocks:
        nodes[path] += 1
        chars[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
    return {path: chars[path] / n * (1 + marks[path] / n) for path, n in nodes.items()}


def _shares(path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], float]]:
    """The elements around a path, and the share of its score that it gives to and takes from each.

    It is halved with each element between, but whole within an article.
    """
    for n in range(len(path) + 1):
        whole = bool(LANDMARKS.intersection(path[:n]))
        yield path[:n], 1.0 if whole else 0.5 ** max(len(path) - n - 1, 0)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; empty without any."""
    if not isinstance(html, str) or not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    boxes: dict[int, list[tuple[tuple[str, ...], str]]] = defaultdict(list)
    blocks = []
    for path, text, element in page.found:
        box, beside = _box(element, page.root.chars / 2)
        if not beside and not _in_form(element, page.root.chars / 2):
            blocks.append((path, text, id(box) if box else None, element))
            boxes[blocks[-1][2]].append((path, text))
    ratio = _ratios(boxes.pop(None, []))
    around: dict[tuple[str, ...], float] = defaultdict(float)
    for path, r in ratio.items():
        for element, share in _shares(path):
            around[element] = max(around[element], r * share)
    smooth = {path: max(around[element] * share for element, share in _shares(path)) for path in ratio}
    named = {box: NAMED_SHARE * max(_ratios(held).values()) for box, held in boxes.items()}
    least = PART_OF_BEST * max([*smooth.values(), *named.values()], default=0)
    densest = PART_OF_BEST * max(ratio.values(), default=0)
    dense = [(element, len(text)) for path, text, box, element in blocks if box is None and ratio[path] >= densest]
    content = None if not dense or page.root.landmark else _container(dense)

    def kept(path: tuple[str, ...], box: int | None, element: _Element) -> bool:
        if box is not None:
            return named[box] >= least
        return smooth[path] >= least or element.in_landmark or (content is not None and _up_to(element, content.depth) is content)

    return "\n\n".join(text for path, text, box, element in blocks if kept(path, box, element))


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars`` to the columns ``keep`` (default: all but the HTML).

    Null, empty and text-free pages give an empty text.  Every row is handled by
    itself and whole, so repeated pages give repeated results; columns already
    named ``text`` or ``n_chars`` are replaced.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c not in (html, "text", "n_chars")]
    source = pages.select(*keep, F.col(html).alias("__html"))
    schema = StructType([source.schema[c] for c in keep] + [StructField("text", StringType()), StructField("n_chars", LongType())])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch.pop("__html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    return source.mapInPandas(extract, schema)
