"""Parse HTML into a tree of visible content, inferring the optional tags that authors may omit.

Runs in linear time in the page length for any markup. External style sheets and scripts are not evaluated.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

from markbook.llm.html_styles import HIDDEN_STYLES, StyleSheet

# Standard HTML element names, grouped by parsing and display behavior.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "rp",
    "template",
    "video",
    *RAW_TEXT_TAGS,
} - {"textarea", "xmp"}
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = {"caption", "tr", *CELL_TAGS, *ROW_GROUP_TAGS}
PARAGRAPH_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
    "xmp",
    *HEADING_TAGS,
    *LIST_TAGS,
}
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | TABLE_PART_TAGS
    | set(
        "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup "
        "legend li main nav search section summary".split()
    )
)

# Scope boundaries: an end tag inside one of these cannot close an element outside it.
SCOPE_TAGS = {"button", "caption", "object", "table", "template", *CELL_TAGS}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, LIST_TAGS | SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "tr": ({"caption", "colgroup", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl", *SCOPE_TAGS})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS - HEADING_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS, {"table"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS, ({"caption", "colgroup", "tr", *ROW_GROUP_TAGS}, {"table"})
    ),
}

# Deeper elements are flattened, preserving text and line breaks, so rendering can recurse safely.
MAX_DEPTH = 100

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    is_block: bool = False
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False


def parse(html: str) -> Element:
    """Parse `html` and return the root of its displayed elements. Children are elements or decoded, visible text."""
    tokens = list(_tokenize(html))
    builder = _TreeBuilder(_extract_style_sheet(tokens))
    for tag, is_end, attributes, text in tokens:
        # html, head and body are implicit in every page, and head content is already hidden by tag name.
        if tag in ("", "html", "head", "body"):
            pass
        elif is_end:
            builder.end(tag)
        else:
            builder.start(tag, _parse_attributes(attributes))
            if attributes.endswith("/") and builder.innermost(("svg", "math")):
                builder.end(tag)
        builder.add_text(text)
    return builder.stack[0]


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(name, is_end, raw attributes, following text)` for each tag. Comments have an empty name."""
    tag = ""
    is_end = False
    attributes = ""
    start = 0
    position = 0
    foreign_depth = 0
    while match := MARKUP.search(html, position):
        yield tag, is_end, attributes, html[start : match.start()]
        tag = (match["tag"] or "").lower()
        is_end = bool(match["end"])
        attributes = match["attributes"] or ""
        start = position = match.end()
        if tag in ("svg", "math") and not attributes.endswith("/"):
            foreign_depth = max(foreign_depth + (-1 if is_end else 1), 0)
        # Self-closing syntax only applies in foreign content (SVG and MathML).
        elif (
            tag in RAW_TEXT_TAGS
            and not is_end
            and not (foreign_depth and attributes.endswith("/"))
        ):
            position = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, start)
                .start()
            )
    yield tag, is_end, attributes, html[start:]


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(ATTRIBUTE.findall(raw_attributes))
    }


def _extract_style_sheet(tokens: Iterable[tuple[str, bool, str, str]]) -> StyleSheet:
    """Collect the CSS rules from `<style>` elements anywhere in the page, except inside templates."""
    sheet, template_depth = StyleSheet(), 0
    for tag, is_end, attributes, text in tokens:
        if tag == "template":
            template_depth = max(template_depth + (-1 if is_end else 1), 0)
        elif tag == "style" and not is_end and not template_depth:
            sheet.add(
                text,
                _parse_attributes(attributes).get("media", "").lower()
                not in ("", "all", "screen"),
            )
    return sheet


class _TreeBuilder:
    """Builds the element tree from a stack of open elements, with their stack depths indexed by tag."""

    def __init__(self, sheet: StyleSheet):
        self.sheet = sheet
        self.stack = [Element("")]
        self.depths = defaultdict(list)
        self.block_depths = [0]

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        if text and parent.displayed and parent.visible:
            parent.children.append(
                text
                if parent.tag == "xmp"
                else unescape(OVERLONG_REFERENCE.sub("\ufffd", text))
            )

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and self.innermost(["tr"]) < self.innermost(["table"]):
            self.start("tr", {})
        parent = self.stack[-1]
        element = child = _create_styled_element(
            tag, attributes, self.sheet.style_of(tag, attributes), parent
        )
        if len(self.stack) > MAX_DEPTH and tag not in VOID_TAGS:
            element.children, child = parent.children, Element(
                "", is_block=element.is_block
            )
        if element.displayed:
            parent.children.append(child)
        if tag not in VOID_TAGS:
            self.depths[tag].append(len(self.stack))
            self.block_depths += [len(self.stack)] * (tag in BLOCK_TAGS)
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag in ("table", "template"):
            self._close({tag}, ())
        elif tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag == "br" or tag == "p" and not self._close({"p"}, SCOPE_TAGS):
            self.start("br" if tag == "br" else "hr", {})
        elif (
            tag in BLOCK_TAGS
            or tag in SCOPE_TAGS
            or tag in HIDDEN_TAGS
            or self.innermost([tag]) > self.block_depths[-1]
        ):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                LIST_TAGS | SCOPE_TAGS if tag == "li" else SCOPE_TAGS,
            )

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if there is none."""
        return max(
            [tag_depths[-1] for tag in tags if (tag_depths := self.depths.get(tag))],
            default=0,
        )

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        depth = self.innermost(tags)
        if not depth or depth < len(self.stack) - 1 and depth < self.innermost(scopes):
            return False
        while len(self.stack) > depth:
            closed = self.stack.pop()
            if self.depths[closed.tag].pop() == self.block_depths[-1]:
                self.block_depths.pop()
            if len(self.stack) > MAX_DEPTH and closed.is_block and closed.displayed:
                closed.children.append(Element("", is_block=True))
        return True


def _create_styled_element(
    tag: str, attributes: dict[str, str], style: dict[str, str], parent: Element
) -> Element:
    """Create an element from its tag defaults, its CSS `style` and the properties inherited from `parent`."""
    display = style.get("display")
    visibility = style.get("visibility")
    white_space = style.get("white-space")
    hidden = (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    )
    return Element(
        tag,
        attributes,
        is_block=(
            not display.startswith(("inline", "contents"))
            if display
            else tag in BLOCK_TAGS or tag == "option"
        ),
        displayed=parent.displayed and not hidden and display != "none",
        visible=visibility == "visible"
        or parent.visible
        and visibility not in HIDDEN_STYLES["visibility"],
        preformatted=(
            "pre" in white_space
            if white_space
            else parent.preformatted or tag in ("pre", "textarea", "xmp")
        ),
    )
