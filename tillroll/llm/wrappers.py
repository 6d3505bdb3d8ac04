"""Main text of web pages by wrapper induction over pages of one host.

Pages of a host share a template.  Their element trees are aligned by simple tree matching.  An
element whose text stands in the aligned element of other articles too is constant and belongs to
the template; the smallest element around most of the text that varies is the content slot.  Every
page then gives what varies in that slot.

Adverts and reader comments vary as articles do, so their names and headings tell them apart.
Names decide more only where a page has no like to be aligned with.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sizes import broadcast_if_small
from tillroll.session import checkpoint_root

GROUP_PAGES = 64

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins del kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_HIDDEN = frozenset("head script style noscript template nav footer aside form button select option textarea input "
                    "iframe object svg canvas dialog menu".split())
#: Class names of parts that vary from page to page and are no article text.
_HIDDEN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored comment comments comment-list comments-area replies disqus "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar side-bar cookie-banner cookie-notice cookie-consent".split())
#: Class names that mostly, but not always, mean parts of the template.
_DOUBTFUL_NAMES = frozenset("notice alert banner popup modal promo share social related newsletter subscribe consent cookies "
                            "footer masthead widget".split())
_COMMENT_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\)| \d+)?:?", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                            "nav ol p pre section table ul".split())
_ARTICLES = ("article", "main")


class Node:
    """An element: its label (tag and class), what is known of it, and its texts and children in order."""

    __slots__ = ("tag", "label", "hidden", "doubtful", "constant", "items")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.label = tag, f"{tag}.{names}" if names else tag
        own = set(names.lower().split()) if names and tag not in ("html", "body") else ()
        self.hidden = tag in _HIDDEN or bool(own and own & _HIDDEN_NAMES)
        self.doubtful = bool(own and own & _DOUBTFUL_NAMES)
        self.constant = False
        self.items: list[str | Node] = []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS_PARAGRAPH:
            self._close("p", stop=_ENDS_PARAGRAPH - {"p"})
        elif tag in ("li", "td", "th", "tr", "dt", "dd"):
            self._close(tag, stop={"ul", "ol", "table", "dl"} | ({"tr"} if tag in ("td", "th") else set()))
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else ""
        node = Node(tag, names)
        self.open[-1].items.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def _close(self, tag, stop=frozenset()):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        self.open[-1].items.append(data)

    def parse_marked_section(self, i, report=1):
        """Reads ``<![...>`` as a comment, as browsers do; the base class fails on unknown ones."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)


def parse(html: str) -> Node:
    """The element tree of a page; broken and cut-off markup gives the tree of what is there."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    _hide_comments(builder.root)
    return builder.root


def _hide_comments(root: Node) -> None:
    """Hides elements that a heading introduces as reader comments, and what follows such a heading in its element."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        inner = [i for i in node.items if isinstance(i, Node) and i.tag not in _INLINE]
        for place, item in enumerate(inner):
            if item.tag in _HEADINGS and _COMMENT_HEADING.fullmatch(own_text(item)):
                if place == 0 and node.tag not in ("root", "html", "body", *_ARTICLES):
                    node.hidden = True
                for later in inner[place:]:
                    later.hidden = True
                break
        waiting.extend(inner)


def own_text(node: Node) -> str:
    """The text of an element itself, inline markup included, without the blocks inside it."""
    found, waiting = [], [node]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            found.append(item)
        elif item is node or (item.tag in _INLINE and not item.hidden):
            waiting.extend(reversed(item.items))
            if item.tag == "br":
                found.append(" ")
    return " ".join("".join(found).split())


def blocks(node: Node) -> list[str]:
    """Texts of the visible blocks below a node, in page order, with single spaces, without constant ones."""
    found, words = [], []

    def flush():
        text = " ".join("".join(words).split())
        if text:
            found.append(text)
        words.clear()

    waiting = [(iter(node.items), False, node.constant)]
    while waiting:
        items, block, constant = waiting[-1]
        item = next(items, None)
        if item is None:
            waiting.pop()
            if block:
                flush()
        elif isinstance(item, str):
            if not constant:
                words.append(item)
        elif item.tag == "br":
            words.append(" ")
        elif not item.hidden:
            inside = item.tag not in _INLINE
            if inside:
                flush()
            waiting.append((iter(item.items), inside, item.constant if inside else constant))
    flush()
    return found


class Shape:
    """A tree for matching: runs of equal siblings are one child, and inline markup is part of the text."""

    __slots__ = ("label", "texts", "children", "size")

    def __init__(self, label: str, nodes: list[Node], depth: int = 0):
        self.label, self.texts, runs = label, {}, []
        for node in nodes:
            if text := own_text(node):
                self.texts.setdefault(text, []).append(node)
            for item in node.items:
                if isinstance(item, Node) and item.tag not in _INLINE and not item.hidden and depth <= 40:
                    if runs and runs[-1][0] == item.label:
                        runs[-1][1].append(item)
                    else:
                        runs.append((item.label, [item]))
        self.children = [Shape(name, own, depth + 1) for name, own in runs]
        self.size = sum(len(text) * len(own) for text, own in self.texts.items()) + sum(c.size for c in self.children)


def match(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the pairs below the roots."""
    if a.label != b.label:
        return 0, []
    rows = [[(0, ())] * (len(b.children) + 1)]
    for x in a.children:
        row = [(0, ())]
        for j, y in enumerate(b.children):
            best = max(rows[-1][j + 1], row[j], key=lambda c: c[0])
            if x.label == y.label:
                size, _ = match(x, y) if x.children and y.children else (1, ())
                if rows[-1][j][0] + size > best[0]:
                    best = (rows[-1][j][0] + size, (rows[-1][j][1], (x, y)))
            row.append(best)
        rows.append(row)
    total, chain = rows[-1][-1]
    pairs = []
    while chain:
        chain, pair = chain
        pairs.append(pair)
    return total + 1, pairs


class Alignment:
    """Two pages' shapes laid over each other, with the text in which they differ below each pair."""

    def __init__(self, a: Shape, b: Shape):
        self.a, self.b = a, b
        self.inner = [Alignment(*pair) for pair in match(a, b)[1]]
        aligned = sum(part.a.size for part in self.inner)
        self.common = [text for text in a.texts if text in b.texts]
        own = sum(len(text) * len(nodes) for text, nodes in a.texts.items() if text not in b.texts)
        # Children without a partner differ as a whole.
        self.differing = own + sum(c.size for c in a.children) - aligned + sum(part.differing for part in self.inner)

    def constants(self) -> Iterator[Node]:
        """Elements of the first page whose text the second one has in the same place."""
        for text in self.common:
            yield from self.a.texts[text]
        for part in self.inner:
            yield from part.constants()

    def slot(self) -> tuple[str, ...]:
        """Labels from the root down to the smallest element around most of the differing text.

        An article is not divided, and a heading stays with the text beside it.
        """
        path, here = [], self
        while here.differing and here.a.label.partition(".")[0] not in _ARTICLES:
            if any(part.differing and part.a.label.partition(".")[0] in _HEADINGS for part in here.inner):
                break
            inner = max((part for part in here.inner if part.a.children or part.b.children), key=lambda part: part.differing, default=None)
            if inner is None or inner.differing < 0.8 * self.differing:
                break
            here = inner
            path.append(here.a.label)
        return tuple(path)


def induce(pages: list[Node], partners: int = 6, tries: int = 12) -> tuple[str, ...] | None:
    """Marks what is constant in each page and returns the content slot most pages agree on, if any.

    Each page is aligned with the next ``partners`` pages that hold another article; pages that have
    most of their text in common hold the same one and tell nothing.  A text is constant if all
    partners, at least two, have it.
    """
    shapes = [Shape("root", [page]) for page in pages]
    votes = Counter()
    for i, shape in enumerate(shapes):
        seen, found = Counter(), 0
        for step in range(1, min(tries + 1, len(shapes))):
            aligned = Alignment(shape, shapes[(i + step) % len(shapes)])
            if 2 * aligned.differing < shape.size:
                continue
            votes[aligned.slot()] += 1
            seen.update(set(aligned.constants()))
            found += 1
            if found == partners:
                break
        if found >= 2:
            for node, n in seen.items():
                node.constant = n == found
    votes.pop((), None)
    return votes.most_common(1)[0][0] if votes else None


def _follow(page: Node, path: tuple[str, ...]) -> list[Node]:
    """All elements at the end of a path of labels, in page order."""
    found = [page]
    for label in path:
        found = [i for node in found for i in node.items if isinstance(i, Node) and i.label == label]
    return found


def _walk(node: Node) -> Iterator[Node]:
    """The visible elements below a node, in page order."""
    waiting = [node]
    while waiting:
        node = waiting.pop()
        yield node
        waiting.extend(i for i in reversed(node.items) if isinstance(i, Node) and not i.hidden)


def _named(page: Node, tag: str) -> list[Node]:
    """The visible elements of a tag that lie in no other one of that tag."""
    found, inside = [], set()
    for node in _walk(page):
        if node.tag == tag and id(node) not in inside:
            found.append(node)
            inside.update(id(n) for n in _walk(node))
    return found


def main_text(page: Node, slot: tuple[str, ...] | None) -> str:
    """Blocks of the content slot, which can be several equal siblings.

    A page without the slot is read by its article (or main) elements if it has any, else as a whole.
    """
    found = _follow(page, slot) if slot else []
    if not found:
        for node in _walk(page):
            node.hidden = node.hidden or node.doubtful
        found = next(filter(None, (_named(page, tag) for tag in _ARTICLES)), [page])
    if found[0].tag not in _ARTICLES:
        # Outside an article, a header belongs to the page.
        for node in [n for root in found for n in _walk(root)]:
            if node.tag not in _ARTICLES:
                node.items = [i for i in node.items if isinstance(i, str) or i.tag != "header"]
    return "\n\n".join(text for node in found for text in blocks(node))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` (blocks joined by an empty line) and ``n_chars``.

    Pages are matched within their host, in groups of about 64 dealt by hash, so a host of any size
    is spread over tasks.  A page without a like is read by its article element.  Null and empty
    pages have an empty text; broken markup is read as browsers do.  Rows with a null URL form a host
    of their own; repeated rows are returned as often as they occur.  Other columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    sizes = rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"))
    dealt = rows.join(broadcast_if_small(sizes.checkpoint()), "host").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "groups")).drop("groups")

    def extract(group: pa.Table) -> pa.Table:
        different = {html: parse(html) for html in dict.fromkeys(group["html"].to_pylist()) if html}
        slot = induce(list(different.values()))
        found = {html: main_text(tree, slot) for html, tree in different.items()}
        texts = [found.get(html, "") for html in group["html"].to_pylist()]
        return group.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string())).append_column(
            "n_chars", pa.array([len(text) for text in texts], pa.int64()))

    kinds = dict(rows.dtypes)
    found = dealt.groupBy("host", "part").applyInArrow(
        extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"page_id": id_col, "url": url_col})
