"""Main text of web pages by composite text density.

Every node of a page's tree gets its density: characters outside links per
tag.  The node whose children's densities sum to the most is the heart of the
text.  The lowest density on the way from the page's body to that node is the
threshold that any other part beside the way has to reach.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.llm.words import texts

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u "
    "var wbr".split()
)

#: Elements that do not end a run of loose text.
LINE_PARTS = INLINE | VOID - {"hr"}

#: Elements that are never part of an article's text.
LEFT_OUT = frozenset(
    "head script style noscript template nav footer aside form button select textarea input iframe object svg canvas "
    "menu dialog".split()
)

#: Words in a class, id or role that mark menus, notices, adverts, sidebars and comments.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|"
    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor|sponsored|"
    r"subscribe|widget)(?=$|[\s_-])"
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that mark an article as such.
ARTICLES = frozenset(["article", "main"])


class Node:
    """An element with its parts in page order: nodes and pieces of text."""

    def __init__(self, tag: str, parent: Node | None = None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.in_article = tag in ARTICLES or (parent is not None and parent.in_article)
        self.parts: list[Node | str] = []
        self.tags = int(tag not in INLINE or tag == "a")
        self.chars = 0
        self.density = 0.0
        self.density_sum = 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, however badly its tags are closed.

    ``depths`` lists, for each tag, how deep its open elements lie, so that
    no tag has to search the elements it stands in.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.nodes = [self.root]
        self.open = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._end("p", within=("article", "section", "div", "main", "td", "li", "blockquote", "aside"))
        if tag == "li":
            self._end("li", within=("ul", "ol", "menu"))
        parent = self.open[-1]
        node = Node(tag, parent, is_left_out(tag, dict(attrs), parent))
        parent.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag``, with all that it holds, unless one of ``within`` lies in it."""
        depth = self._depth(tag)
        if depth and all(self._depth(other) <= depth for other in within):
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()

    def _depth(self, tag: str) -> int:
        """Depth of the innermost open ``tag``, 0 for none."""
        depths = self.depths.get(tag)
        return depths[-1] if depths else 0


def is_left_out(tag: str, attrs: dict[str, str | None], parent: Node) -> bool:
    """Whether an element is page furniture by its name or its class, id or role."""
    if tag in LEFT_OUT or "hidden" in attrs:
        return True
    if tag == "header":
        return not parent.in_article
    if tag in ARTICLES:
        return False
    return any(MARKED.search(attrs.get(name) or "") for name in ("class", "id", "role"))


def measure(nodes: list[Node]) -> None:
    """Set the densities of all nodes; ``nodes`` lists parents before children.

    Inline elements belong to the text of their block and have no density of their own.
    """
    for node in reversed(nodes):
        inner = [part for part in node.parts if isinstance(part, Node) and not part.left_out]
        inside = [part for part in inner if part.tag in INLINE]
        own = sum(len(part.strip()) for part in node.parts if isinstance(part, str)) + sum(p.chars for p in inside)
        node.tags += sum(part.tags for part in inner)
        node.chars = 0 if node.tag == "a" else own + sum(part.chars for part in inner if part.tag not in INLINE)
        node.density = node.chars / max(node.tags, 1)
        node.density_sum = own / max(node.tags, 1) + sum(part.density for part in inner if part.tag not in INLINE)


def main_parts(root: Node, nodes: list[Node]) -> Iterator[Node | str | None]:
    """The parts of the page that hold its main text, in page order; None ends a block.

    An article that is marked as such is taken whole, and headings beside the
    way are kept.  Text that stands loose in an element on the way is held to
    the threshold together with the inline elements around it.
    """
    shown = [root]
    for node in nodes[1:]:
        node.left_out = node.left_out or node.parent.left_out
        if not node.left_out:
            shown.append(node)
    heart = max((node for node in shown if node.tag not in INLINE), key=lambda node: node.density_sum)
    outer = heart
    while outer is not None:
        heart = outer if outer.tag in ARTICLES else heart
        outer = outer.parent
    way = [heart]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
    threshold = min(node.density for node in way if node.tag not in INLINE)
    on_way = set(way[1:])

    loose: list[Node | str] = []
    ahead: list[Node | str | None] = [None, root]
    while ahead:
        part = ahead.pop()
        if isinstance(part, str) or (part is not None and part not in on_way and part.tag in LINE_PARTS):
            loose.append(part)
            continue
        if loose_density(loose) >= threshold:
            yield from [None, *loose, None]
        loose = []
        if part in on_way:
            ahead += [None, *reversed(part.parts)]
        elif part is heart or (part and not part.left_out and (part.density >= threshold or part.tag in HEADINGS)):
            yield part


def loose_density(parts: list[Node | str]) -> float:
    """Characters outside links per tag of a line of text with its inline elements."""
    inside = [part for part in parts if isinstance(part, Node) and not part.left_out]
    chars = sum(len(part.strip()) for part in parts if isinstance(part, str)) + sum(part.chars for part in inside)
    return chars / max(sum(part.tags for part in inside), 1)


def blocks(part: Node | str | None, block: list[str]) -> Iterator[str]:
    """Finished blocks of text; ``block`` collects the pieces of the one that is open."""
    stack = [part]
    while stack:
        part = stack.pop()
        if part is None:
            yield "".join(block)
            block.clear()
        elif isinstance(part, str):
            block.append(part)
        elif not part.left_out:
            edge = [] if part.tag in INLINE else [None]
            stack += [*edge, *reversed(part.parts), *edge]


def main_text(html: str) -> str:
    """The article of a page: white space inside a block is one blank, and so is each break between blocks."""
    page = PageTree(html)
    measure(page.nodes)
    open_block: list[str] = []
    found = [block for part in main_parts(page.root, page.nodes) for block in blocks(part, open_block)]
    found.append("".join(open_block))
    return " ".join(word for block in found for word in block.split())


def extract_text(pages: DataFrame, html_col: str = "html", output_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``output_col`` instead of the markup column.

    A null or empty page has an empty text.  A column of that name is
    replaced.  Repeated rows stay, and an empty table gives an empty one.
    """
    kept = [name for name in pages.columns if name not in (html_col, output_col)]
    pages = pages.select(*[f"`{name}`" for name in [*kept, html_col]])
    schema = pages.drop(html_col).schema.add(output_col, "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html) for html in texts(batch.column(html_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())],
                                             names=[*kept, output_col])

    return pages.mapInArrow(extract, schema)
