"""Page parsing inside tasks: HTML bodies to raw strings per product tile or card.

Spark's `xpath` rejects ordinary HTML, so bodies are parsed with the standard
library's `html.parser` inside `mapInArrow`.  The parsers only locate elements
and hand back their raw attribute values and texts; every field rule (prices,
titles, URLs, sizes) is a column expression applied afterwards in the JVM.
Bodies are taken one by one, so a task's memory doesn't grow with its pages.

Tree building follows common HTML parser behavior: void elements never take
children, an end tag closes the nearest open element of that name (and any
elements opened inside it), and an end tag with no open match is ignored, so
an unclosed tile extends to where its parent closes.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Executed inside tasks; shipped by value so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
                           "meta", "param", "source", "track", "wbr"})
# Elements whose text may follow rules of its own.
TEXT_ELEMENTS = frozenset({"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript", "plaintext", "xmp"})
# Tags as nearly all pages write them: attributes have values in double quotes.
PLAIN_START = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?:[ \n]+[a-zA-Z][a-zA-Z0-9_:-]*="[^"]*")*)[ \n]*>')
PLAIN_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9_:-]*)="([^"]*)"')
PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")


NO_CLASSES: frozenset[str] = frozenset()


class Node:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = frozenset(attrs["class"].split()) if "class" in attrs else NO_CLASSES

    def iter(self) -> Iterator["Node"]:
        """Descendant elements in document order (not including self)."""
        stack = self.children[::-1]
        while stack:
            n = stack.pop()
            if isinstance(n, Node):
                yield n
                stack += n.children[::-1]

    def find_all(self, tag: str | tuple[str, ...] | None = None, cls: str | None = None) -> list["Node"]:
        return [n for n in self.iter() if _matches(n, tag, cls)]

    def strings(self, skip=None) -> Iterator[str]:
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                yield c
            elif skip is None or not skip(c):
                if c.tag not in ("script", "style", "template"):
                    stack.extend(reversed(c.children))

    def text(self, sep: str = "", strip: bool = False, skip=None) -> str:
        parts = self.strings(skip)
        if strip:
            parts = (p.strip() for p in parts)
            return sep.join(p for p in parts if p)
        return sep.join(parts)


def _matches(n: Node, tag, cls) -> bool:
    if tag is not None and (n.tag != tag if isinstance(tag, str) else n.tag not in tag):
        return False
    if cls is None:
        return True
    if isinstance(cls, str):
        return cls in n.classes
    return any(c in n.classes for c in cls)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {})
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def parse_starttag(self, i):
        """Plain tags are read at once; all others take the library's slower way, with the same result."""
        plain = PLAIN_START.match(self.rawdata, i)
        tag = plain and plain[1].lower()
        if not plain or tag in TEXT_ELEMENTS:
            return super().parse_starttag(i)
        self.lasttag = tag
        self.handle_starttag(tag, [(k.lower(), unescape(v)) for k, v in PLAIN_ATTRIBUTE.findall(plain[2])] if plain[2] else ())
        return plain.end()

    def parse_endtag(self, i):
        plain = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if not plain:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    def handle_starttag(self, tag, attrs):
        values: dict[str, str] = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        node = Node(tag, values)
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # A bare "<" reaches this method as a piece of its own; the text around it is one text.
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)

    def parse_marked_section(self, i, report=1):
        """Sections such as `<![x[...]>` mean nothing in HTML and are skipped like comments."""
        return self.parse_bogus_comment(i)


def parse_html(body: str | None) -> Node:
    b = _Builder()
    b.feed(body or "")
    b.close()
    return b.root


def _first(nodes: list[Node], tag: str | None, cls: str | tuple[str, ...]) -> Node | None:
    """The first of an element's descendants with this tag and one of these classes."""
    for n in nodes:
        if _matches(n, tag, cls):
            return n
    return None


def _attr(n: Node | None, name: str) -> str | None:
    return None if n is None else n.attrs.get(name)


def _text_or_none(n: Node | None, sep: str = " ") -> str | None:
    return None if n is None else n.text(sep, strip=True)


TOGETHER = 1 << 20        # characters of bodies whose rows leave a task at once


def page_rows(find: Callable[[Node], list[dict]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does: the rows that `find` makes of each body, with the page's other columns.

    A body becomes text only in its turn, and its rows leave with those of a few others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parsed = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                page = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                body = page.pop("body") or ""
                rows += [page | row for row in find(parse_html(body))]
                parsed += len(body)
                if parsed >= TOGETHER:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, parsed = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


# ---- hoka listing tiles -------------------------------------------------------

TILE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("crawl_id", pa.int64()), ("category", pa.string()), ("position", pa.int32()),
     ("pid", pa.string()), ("has_link", pa.bool_())]
    + [(name, pa.string()) for name in ("href", "img_title", "img_alt", "img_src", "img_data_src", "img_srcset",
                                        "img_data_srcset", "link_text", "sale_text", "sale_alt_text", "original_text",
                                        "original_alt_text", "sizes_attr")])


def _tile_row(tile: Node) -> dict:
    nodes = list(tile.iter())
    link = _first(nodes, "a", "js-pdp-link")
    img = _first(nodes, "img", "tile-image")
    link_text = None
    if link is not None:
        link_text = link.text(" ", strip=True,
                              skip=lambda n: n.tag == "span" and "product-group" in n.classes)
    return {
        "pid": tile.attrs.get("data-pid"),
        "has_link": link is not None,
        "href": _attr(link, "href"),
        "img_title": _attr(img, "title"),
        "img_alt": _attr(img, "alt"),
        "img_src": _attr(img, "src"),
        "img_data_src": _attr(img, "data-src"),
        "img_srcset": _attr(img, "srcset"),
        "img_data_srcset": _attr(img, "data-srcset"),
        "link_text": link_text,
        "sale_text": _text_or_none(_first(nodes, "span", "sales")),
        "sale_alt_text": _text_or_none(_first(nodes, None, ("price-sales", "ProductPrice"))),
        "original_text": _text_or_none(_first(nodes, "span", "original-price")),
        "original_alt_text": _text_or_none(_first(nodes, None, ("price-standard", "Price--compareAt"))),
        "sizes_attr": tile.attrs.get("data-all-sizes"),
    }


def product_tiles(page: Node) -> list[dict]:
    """One row per `div.product` with a non-empty `data-pid`, numbered in body order."""
    tiles = [tile for tile in page.find_all("div", "product") if tile.attrs.get("data-pid")]
    return [{"position": i, **_tile_row(tile)} for i, tile in enumerate(tiles, 1)]


# ---- hoka detail pages --------------------------------------------------------

# What a size element may say its size in, as raw values: attributes, its text, and its labels.
SIZE_VALUES = {"attr_value": "data-attr-value", "data_value": "data-value", "value": "value", "label": "aria-label", "title": "title"}
DETAIL_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("crawl_id", pa.int64()), ("url", pa.string()), ("status", pa.int32()),
    ("size_elements", pa.list_(pa.struct([(name, pa.string()) for name in ("text", *SIZE_VALUES)])))])
SIZE_ELEMENTS = ("button", "a", "label", "span", "option")


def _holds_sizes(n: Node) -> bool:
    return ("size" in (n.attrs.get("data-attribute-id"), n.attrs.get("data-attr"))
            or not n.classes.isdisjoint({"size", "product-size"}))


def detail_size_elements(page: Node) -> list[dict]:
    """Every element of a detail page that may name a size; a page without size blocks is searched whole."""
    blocks = [n for n in page.iter() if _holds_sizes(n)] or [page]
    return [{"size_elements": [{"text": _text_or_none(n, ""), **{name: _attr(n, attr) for name, attr in SIZE_VALUES.items()}}
                               for block in blocks for n in block.find_all(SIZE_ELEMENTS)]}]


# ---- world balance collection pages ------------------------------------------

CARDS_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("crawl_id", pa.int64()), ("category", pa.string()), ("page_no", pa.int32()),
    ("status", pa.int32()), ("url", pa.string()),
    ("cards", pa.list_(pa.struct([("position", pa.int32())] + [(name, pa.string()) for name in
                                                              ("pid", "href", "img_src", "title", "price_text")])))])


def _raw_card(position: int, card: Node) -> dict:
    nodes = list(card.iter())
    part = {name: _first(nodes, tag, f"grid-product__{name}") for name, tag in
            (("link", "a"), ("image", "img"), ("title", "div"), ("price", "div"))}
    return {"position": position, "pid": card.attrs["data-product-id"], "href": _attr(part["link"], "href"),
            "img_src": _attr(part["image"], "src"), "title": _text_or_none(part["title"], ""),
            "price_text": _text_or_none(part["price"])}


def collection_cards(page: Node) -> list[dict]:
    """The page's cards as one array, so its card count needs no second parse; nulls where a card lacks a part."""
    items = [n for n in page.find_all("div", "grid__item") if "data-product-id" in n.attrs]
    return [{"cards": [_raw_card(i, card) for i, card in enumerate(items, 1)]}]


PAGINATION_SCHEMA = pa.schema([("page_id", pa.int64()), ("crawl_id", pa.int64()), ("category", pa.string()),
                               ("url", pa.string()), ("link_texts", pa.list_(pa.string()))])


def pagination_links(page: Node) -> list[dict]:
    """Texts of the links inside the page's `div.pagination` blocks, each link once."""
    links = {id(a): a for div in page.find_all("div", "pagination") for a in div.find_all("a")}
    return [{"link_texts": [a.text() for a in links.values()]}]
