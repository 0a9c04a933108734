"""Parse an HTML page into visible text blocks and the tags between them."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?<!/)>(?P<inside>.*?)(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)|<\Z",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML elements grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
# Form controls, and elements whose text is only fallback or placeholder content.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with totals over its blocks. ``box`` is its nearest block-level ancestor, including itself."""

    name: str
    parent: "Element | None"
    attributes: dict[str, str] = field(default_factory=dict)
    box: "Element | None" = None
    depth: int = 0
    in_link: bool = False
    is_hidden: bool = False
    blocks: int = 0
    headings: int = 0
    words: int = 0
    link_words: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Block:
    """A visible line or paragraph, with its innermost enclosing ``element`` and the count of preceding ``tags``."""

    text: str
    element: Element
    words: int
    link_words: int
    tags: int


class Page:
    """A parsed page's ``title``, ``elements`` and ``blocks``, in source order. Malformed markup never raises.

    Only content that is not rendered as text is skipped: comments, scripts, styles, controls and hidden
    elements. An end tag also closes any unclosed descendants, and an unmatched end tag closes nothing.
    """

    def __init__(self, source: str):
        self.title, self.blocks = "", []
        self._top = Element("body", None)
        self._top.box = self._top
        self.elements = [self._top]
        self._is_open, self._tags = Counter(), 0
        # State of the current block: its text runs, the runs inside links, the element enclosing all runs,
        # and the outermost element that has been at the top of the stack since the first run.
        self._runs, self._linked, self._around, self._outermost = (
            [],
            [],
            None,
            self._top,
        )
        offset = 0
        for match in _MARKUP.finditer(source):
            self._add_text(source[offset : match.start()])
            offset = match.end()
            if match["name"]:
                self._add_tag(match)
            elif not self.title and (match["raw"] or "").lower() == "title":
                self.title = " ".join(html.unescape(match["inside"]).split())
        self._add_text(source[offset:])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.headings += element.headings
            element.parent.words += element.words
            element.parent.link_words += element.link_words

    def _add_text(self, source: str) -> None:
        if not source or self._top.is_hidden:
            return
        self._runs.append(text := html.unescape(source))
        if self._top.in_link:
            self._linked.append(text)
        if text.strip():
            self._around = self._outermost = (
                self._outermost if self._around else self._top
            )

    def _add_tag(self, match: re.Match) -> None:
        name = match["name"].lower()
        if name in _BLOCK_TAGS and not self._top.is_hidden:
            self._end_block()
        self._tags += not (self._around or self._top.is_hidden)
        if match["closes"] and self._is_open[name]:
            return self._close(name)
        if self._is_open["p"] and name in _BLOCK_TAGS and name != "br":
            self._close("p")
        if name in _OPTIONAL_END_TAGS and self._top.box.name == name:
            self._close(name)
        if not (
            match["closes"]
            or name in _VOID_TAGS
            or match[0].endswith("/>")
            and name != "a"
        ):
            self._open(name, match["attributes"])

    def _open(self, name: str, source: str) -> None:
        parent, attributes = self._top, {}
        if source and name not in ("html", "body"):
            attributes = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(source)
            }
        self._top = element = Element(name, parent, attributes, depth=parent.depth + 1)
        element.box = element if name in _BLOCK_TAGS else parent.box
        element.in_link = parent.in_link or name == "a"
        element.is_hidden = (
            parent.is_hidden
            or name in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        self.elements.append(element)
        self._is_open[name] += 1

    def _close(self, name: str) -> None:
        for element in self._top.lineage():
            self._is_open[element.name] -= 1
            if element.box is element and not element.is_hidden:
                self._end_block()
            if element.name == name:
                break
        self._top = element.parent
        if self._top.depth < self._outermost.depth:
            self._outermost = self._top

    def _end_block(self) -> None:
        if element := self._around:
            text = " ".join("".join(self._runs).split())
            word_count = _word_count(text)
            link_word_count = min(
                word_count, _word_count(" ".join(" ".join(self._linked).split()))
            )
            self.blocks.append(
                Block(text, element, word_count, link_word_count, self._tags)
            )
            element.blocks += 1
            element.headings += element.box.name in HEADINGS
            element.words += word_count
            element.link_words += link_word_count
            self._tags = 0
        self._runs, self._linked, self._around = [], [], None


def _is_hidden(attributes: dict[str, str]) -> bool:
    is_invisible = _INVISIBLE_STYLE.search(attributes.get("style", ""))
    return (
        bool(is_invisible)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _word_count(text: str) -> int:
    """Count the words in trimmed text. For writing systems without spaces, twelve characters count as one word."""
    return max(text.count(" ") + bool(text), len(text) // 12)
