"""Parse real-world HTML into a tree of the page's visible content.

Omitted optional tags are inferred, and content that a browser would not render is dropped.
Styles come from ``style`` attributes and embedded style sheets. Scripts are not executed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from touchline.llm.html_styles import StyleSheet

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
    "table xmp".split()
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
FOREIGN_TAGS = frozenset({"math", "svg"})
# Scope boundaries: a tag inside one of these cannot close an element outside it.
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to (tags it implicitly closes, boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, SCOPE_TAGS | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
}

# Values of the CSS properties visibility and white-space.
HIDDEN_VISIBILITY_VALUES = frozenset({"collapse", "hidden"})
PRESERVE_WHITESPACE_VALUES = frozenset({"break-spaces", "pre", "pre-wrap"})

# As in browsers, elements nested beyond this depth are flattened into siblings.
MAX_DEPTH = 128

MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python refuses to parse integers with thousands of digits, and numbers that large are not code points.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element and its visible ``children`` (elements and text nodes)."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"] = field(default_factory=list)
    display: str = ""
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False
    # The end tag appeared inside a nested block, so closing is deferred until that block closes.
    overdue: bool = False

    @property
    def folded(self) -> bool:
        """Whether this is a collapsed ``<details>`` element, which shows only its summary."""
        return self.tag == "details" and "open" not in self.attributes


class TreeBuilder:
    """Parses a page into its ``root`` and ``title`` in linear time."""

    def __init__(self, html: str) -> None:
        html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        self._styles = StyleSheet()
        self._read(html)
        # CSS rules also apply to elements that precede them, so pages with rules need a second pass.
        if self._found_styles:
            self._styles = self._found_styles
            self._read(html)

    def _read(self, html: str) -> None:
        self.root = Element("", {})
        self.title: str | None = None
        self._open = [self.root]
        self._depths = defaultdict(list)
        self._found_styles = StyleSheet()
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._add_text(_decode_entities(html[position : markup.start()]))
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end(tag)
            elif tag and self._start(tag, markup["attributes"]):
                if tag in PREFORMATTED_TAGS and html.startswith("\n", position):
                    position += 1
                if tag in RAW_TEXT_TAGS:
                    position = self._read_raw_text(tag, html, position)
        self._add_text(_decode_entities(html[position:]))

    def _read_raw_text(self, tag: str, html: str, start: int) -> int:
        end_tag_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, start)
        stop = end_tag_match.start() if end_tag_match else len(html)
        if tag == "title" and self.title is None and not self._nearest(FOREIGN_TAGS):
            self.title = " ".join(_decode_entities(html[start:stop]).split())
        elif tag == "style" and not self._nearest({"template"}):
            media = self._open[-1].attributes.get("media", "").strip().lower()
            self._found_styles.add(
                html[start:stop], conditional=media not in ("", "all", "screen")
            )
        elif tag in PREFORMATTED_TAGS:
            self._add_text(
                html[start:stop] if tag == "xmp" else _decode_entities(html[start:stop])
            )
        return stop

    def _start(self, tag: str, raw_attributes: str) -> bool:
        """Handle a start tag and return whether it left an element open."""
        # Head-only elements are never rendered, and any other element implicitly starts the body.
        if tag in ("html", "head", "body"):
            return False
        if tag in TABLE_PART_TAGS:
            if not self._nearest({"table"}):
                self._add_text(" ")
                return False
            self._prepare_table(tag)
        if tag in IMPLIED_END_TAGS:
            self._close_nearest(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close_nearest({"p"}, SCOPE_TAGS)

        element = _build_styled_element(
            tag, raw_attributes, self._open[-1], self._styles
        )
        if element.displayed:
            self._container().children.append(element)
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/")
            and (tag in FOREIGN_TAGS or self._nearest(FOREIGN_TAGS))
        ):
            return False
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        return True

    def _prepare_table(self, tag: str) -> None:
        """Close elements that ``tag`` ends in the innermost table, and open a row if a cell needs one."""
        parent_tags = {"table", "template"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS if tag == "tr" else ROW_GROUP_TAGS | {"tr"}
        self._close_from(self._nearest(parent_tags) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start("tr", "")

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self._start(tag, "")
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close_nearest({tag}, {"table", "template"})
        elif tag == "template":
            self._close_nearest({tag}, ())
        elif tag in FORMATTING_TAGS or tag == "span":
            self._end_inline(tag)
        elif (
            not self._close_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS
            )
            and tag == "p"
        ):
            self._start(tag, "")
            self._end(tag)

    def _end_inline(self, tag: str) -> None:
        """Close an inline element, deferring if misnested to avoid splitting or unhiding a block."""
        depth = self._nearest({tag})
        if depth > self._nearest(SCOPE_TAGS) and not self._close_nearest(
            {tag}, BLOCK_TAGS
        ):
            self._open[depth].overdue = True

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.displayed and parent.visible and not parent.folded:
            self._container().children.append(text)

    def _container(self) -> Element:
        return self._open[min(len(self._open) - 1, MAX_DEPTH)]

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_nearest(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(boundary_tags):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].overdue:
            self._depths[self._open.pop().tag].pop()


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _build_styled_element(
    tag: str, raw_attributes: str, parent: Element, styles: StyleSheet
) -> Element:
    """Build an element from ``raw_attributes`` and resolve its display, visibility and whitespace."""
    attribute_matches = reversed(ATTRIBUTE_PATTERN.findall(raw_attributes))
    attributes = {name.lower(): "".join(value) for name, *value in attribute_matches}
    style = styles.style_of(tag, attributes)
    hidden = (
        tag in NON_RENDERED_TAGS
        or style.get("display", "none" if "hidden" in attributes else "") == "none"
        or (tag == "dialog" and "open" not in attributes)
        or (parent.folded and tag != "summary")
    )
    visibility = style.get("visibility")
    white_space = style.get("white-space")
    preformatted_by_default = white_space is None and (
        parent.preformatted or tag in PREFORMATTED_TAGS
    )
    return Element(
        tag,
        attributes,
        display=style.get("display", ""),
        displayed=parent.displayed and not hidden,
        visible=visibility == "visible"
        or (parent.visible and visibility not in HIDDEN_VISIBILITY_VALUES),
        preformatted=preformatted_by_default
        or white_space in PRESERVE_WHITESPACE_VALUES,
    )
