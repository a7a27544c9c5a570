"""Parse game blocks from the HTML of a results page.

SQL regular expressions cannot handle nested blocks, so this step runs in a Python UDF.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Selectors for the elements of a results page, as (tag, CSS class) pairs.
BLOCK = ("div", "game-block")
TITLE = ("a", "game-title")
SCORES = ("div", "game-scores")
BALL = ("span", "score")
# CSS classes that mark a special ball; the first match determines its type.
SPECIAL_TYPES = ("special1", "special2")

BLOCKS_TYPE = (
    "array<struct<title:string,balls:array<struct<value:string,type:string>>>>"
)

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(script|style)(?![^\s/>]).*?(?:</\1\s*>|\Z)
      | (</?[a-z]{_ATTRIBUTES}>?)
      | <[!?/][^>]*+>?
      | ((?:[^<]++|<(?![a-z!?/]))++)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_WHOLE_TAG = re.compile(rf"<{_ATTRIBUTES}>")
_TAG_NAME = re.compile(r"</?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class PageLayout(NamedTuple):
    """Element selectors for a results page. Override them for sites with different markup."""

    block: tuple[str, str] = BLOCK
    title: tuple[str, str] = TITLE
    scores: tuple[str, str] = SCORES
    ball: tuple[str, str] = BALL


def game_blocks(html_col: Column | str, layout: PageLayout = PageLayout()) -> Column:
    """Extract titled blocks in document order. ``balls`` is null for a block without a scores container."""
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_TYPE))

    @arrow_udf(BLOCKS_TYPE)
    def parse_pages(pages: pa.Array) -> pa.Array:
        tag_cache: dict = {}
        return pa.array(
            [parse_blocks(text.as_py() or "", layout, tag_cache) for text in pages],
            arrow_type,
        )

    return parse_pages(html_col)


def parse_blocks(
    page: str, layout: PageLayout = PageLayout(), tag_cache: dict | None = None
) -> list[dict]:
    """Return the title and balls of each titled block. A ball's type is null unless it is a special ball."""
    elements, text_nodes = _parse_elements(
        page, layout, {} if tag_cache is None else tag_cache
    )

    def find_descendants(parent: _Element, role: str) -> Iterator[_Element]:
        return (
            element
            for element in elements[parent.first_child : parent.last_child]
            if element.role == role
        )

    def get_text(element: _Element) -> str:
        return "".join(
            html.unescape(text).strip()
            for text in text_nodes[element.first_text : element.last_text]
        )

    blocks = []
    for block in (element for element in elements if element.role == "block"):
        title, scores = next(find_descendants(block, "title"), None), next(
            find_descendants(block, "scores"), None
        )
        if title:
            balls = scores and [
                {"value": get_text(ball), "type": ball.special}
                for ball in find_descendants(scores, "ball")
            ]
            blocks.append({"title": get_text(title), "balls": balls})
    return blocks


class _Element:
    """An element matched by the layout, with the index ranges of its descendants and text nodes.

    An end index of None means the range extends to the end of the page.
    """

    def __init__(
        self, role: str, special: str | None, first_child: int, first_text: int
    ):
        self.role, self.special = role, special
        self.first_child = first_child
        self.first_text = first_text
        self.last_child = self.last_text = None


def _parse_elements(
    page: str, layout: PageLayout, tag_cache: dict
) -> tuple[list[_Element], list[str]]:
    """Return the elements matching the layout and all text nodes, in document order.

    An end tag closes the innermost open element with the same name and every element opened after it.
    """
    elements = []
    text_nodes = []
    stack = []
    open_counts = defaultdict(int)
    for _, tag, text in _TOKEN.findall(page):
        if text:
            text_nodes.append(text)
        elif tag:
            parsed_tag = tag_cache.get(tag) or tag_cache.setdefault(
                tag, _parse_tag(tag, layout)
            )
            name, opens, closes, role, special = parsed_tag
            if opens:
                if role:
                    elements.append(
                        _Element(role, special, len(elements) + 1, len(text_nodes))
                    )
                stack.append((name, role and elements[-1]))
                open_counts[name] += 1
            while closes and open_counts[name]:
                closed_name, element = stack.pop()
                open_counts[closed_name] -= 1
                if element:
                    element.last_child, element.last_text = len(elements), len(
                        text_nodes
                    )
                closes = closed_name != name
    return elements, text_nodes


def _parse_tag(
    tag: str, layout: PageLayout
) -> tuple[str, bool, bool, str | None, str | None]:
    """Parse a tag into (name, opens an element, closes an element, layout role, special ball type)."""
    is_complete = _WHOLE_TAG.fullmatch(tag) is not None
    tag_body = tag.removesuffix(">")
    name_match = _TAG_NAME.match(tag_body)
    name = name_match[1].lower()
    is_end = tag_body[1] == "/"
    # A trailing slash makes a tag self-closing unless it is part of an unquoted value, as in <a href=/games/>.
    is_self_closing = tag_body[-1] == "/" and (
        tag_body[-2] in " \t\r\n\"'" or len(tag_body) == len(name) + 2
    )
    opens = is_complete and not is_end and name not in _VOID_TAGS
    closes = is_complete and (is_end or is_self_closing)
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(tag_body, name_match.end())
    }
    classes = html.unescape(attributes.get("class", "")).split()
    roles = (
        role
        for role, (tag_name, css_class) in zip(layout._fields, layout)
        if name == tag_name and css_class in classes
    )
    return (
        name,
        opens,
        closes,
        next(roles, None),
        next((kind for kind in SPECIAL_TYPES if kind in classes), None),
    )
