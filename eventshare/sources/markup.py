"""Extract ranking table rows from an HTML page.

This is the only step of the ranking jobs that runs in Python. It depends only on the standard
library, because it is pickled by value and sent to the executors.
"""

import re
from collections import defaultdict
from html import unescape

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Matches one markup token and the text that follows it.
_TOKEN = re.compile(
    rf"""
    <(?:
        (?P<opaque>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=opaque)\b[^>]*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?:>|(?P<attributes>{_ATTRIBUTES})>)
      | !--(?:-?>|.*?(?:--!?>|\Z))     # comment
      | /?[a-z].*                      # tag cut off by the end of the page
      | [/!?][^>]*>?                   # doctype and the like
    )
    (?P<text>[^<]*+(?:<(?![a-z/!?])[^<]*+)*)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML void elements, elements that are always implied, and table structure elements.
_VOID_TAGS = frozenset(
    "area base br embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
_CELL_TAGS = frozenset(("td", "th"))
_ROW_GROUP_TAGS = frozenset(("thead", "tbody", "tfoot"))
_TABLE_PART_TAGS = _CELL_TAGS | _ROW_GROUP_TAGS | {"tr", "caption", "colgroup", "col"}

# HTML block elements, which an inline element's end tag cannot close, and formatting elements.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote center dd details dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p pre section summary ul""".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)


def _parse_colspan(attributes: str) -> str | None:
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "colspan":
            return unescape("".join(value))
    return None


class _Scope:
    """Parser state for the page or an open table. End tags only affect their own scope."""

    def __init__(self, is_ranking: bool) -> None:
        self.is_ranking = is_ranking
        self.previous_sibling: str | None = None
        self.group: str | None = None
        self.row: dict | None = None
        self.cell: tuple[str, str, int] | None = None
        self._open: list[str | None] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._block_depths = [-1]

    def open(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", "li") if tag == "li" else ("p",):
                if self._depth(implied_end_tag) == self._block_depths[-1] >= 0:
                    self.close_from(self._depth(implied_end_tag))
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(tag)
        self.previous_sibling = None

    def close(self, tag: str) -> None:
        depth = self._depth(tag)
        if depth < 0:
            # Browsers create an empty element for an unmatched </p> or </br>.
            if tag in ("p", "br"):
                self.previous_sibling = tag
        elif tag not in _BLOCK_TAGS and depth < self._block_depths[-1]:
            # Blocks stay open and are reparented out of formatting elements; ignore other end tags.
            if tag in _FORMATTING_TAGS:
                self._open[self._depths[tag].pop()] = None
        elif tag != "li" or depth > max(self._depth("ul"), self._depth("ol")):
            self.close_from(depth)
            self.previous_sibling = tag

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if tag := self._open.pop():
                self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._block_depths.pop()

    def _depth(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else -1


class _PageParser:
    """HTML parser with browser-style recovery from missing or unmatched end tags."""

    def __init__(self) -> None:
        self.rows: list[dict] = []
        self.text: list[str] = []
        self.scopes = [_Scope(is_ranking=False)]

    def start(self, tag: str, attributes: str) -> None:
        scope = self.scopes[-1]
        in_table = len(self.scopes) > 1
        if tag in _TABLE_PART_TAGS:
            if in_table:
                self._start_table_part(scope, tag, attributes)
        elif tag == "table":
            if in_table and scope.cell is None and scope.group != "caption":
                self.end("table")
                scope = self.scopes[-1]
            self.scopes.append(
                _Scope(scope.is_ranking or scope.previous_sibling == "ul")
            )
        elif tag in _VOID_TAGS:
            scope.previous_sibling = tag
        elif tag not in _IMPLIED_TAGS:
            scope.open(tag)

    def end(self, tag: str) -> None:
        scope = self.scopes[-1]
        in_table = len(self.scopes) > 1
        if tag in _CELL_TAGS:
            if scope.cell and scope.cell[0] == tag:
                self._close_cell(scope)
        elif tag == scope.group or (tag == "tr" and scope.row):
            self._close_cell(scope)
            scope.row = None
            if tag == scope.group:
                scope.group = None
        elif in_table and tag == "table":
            self._close_cell(self.scopes.pop())
            self.scopes[-1].previous_sibling = tag
        else:
            scope.close(tag)

    def _start_table_part(self, table: _Scope, tag: str, attributes: str) -> None:
        self._close_cell(table)
        if tag != "tr" and tag not in _CELL_TAGS:
            table.row, table.group = None, tag
            return
        if table.group not in _ROW_GROUP_TAGS:
            table.group = "tbody"
        if tag == "tr" or table.row is None:
            table.row = {"cells": [], "spans": []}
            if table.is_ranking:
                self.rows.append(table.row)
        if tag in _CELL_TAGS:
            table.cell = (tag, attributes, len(self.text))

    def _close_cell(self, table: _Scope) -> None:
        if table.cell:
            tag, attributes, text_start = table.cell
            if tag == "td":
                table.row["cells"].append(
                    " ".join("".join(self.text[text_start:]).split())
                )
                table.row["spans"].append(
                    _parse_colspan(attributes) if attributes else None
                )
        table.cell = table.previous_sibling = None
        table.close_from(0)


def ranking_rows(html: str | None) -> list[dict]:
    """Return the rows inside tables that directly follow a ``ul``, in document order.

    Each row lists the text (``cells``) and the ``colspan`` (``spans``) of its own ``td`` elements.
    Text has tags removed, entities decoded and whitespace collapsed. Templates are skipped.
    """
    parser, template_depth = _PageParser(), 0
    for raw_text_tag, slash, tag, attributes, text in _TOKEN.findall(html or ""):
        tag = tag.lower()
        if tag == "template" and (template_depth or not slash):
            template_depth += -1 if slash else 1
            parser.scopes[-1].previous_sibling = tag
        elif template_depth:
            continue
        elif slash:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
        elif raw_text_tag:
            parser.scopes[-1].previous_sibling = raw_text_tag
        if text and not template_depth:
            parser.text.append(unescape(text))
    while len(parser.scopes) > 1:
        parser.end("table")
    return parser.rows
