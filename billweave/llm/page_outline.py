"""Parse possibly malformed HTML into a tree of containers and their text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by their role in text extraction.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist dialog label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tbody tfoot thead tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table td th ul".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS

# Elements with optional end tags, keyed by the start tag that implicitly closes them. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass
class Container:
    """A layout element, or a text block with a class, id or role. ``names`` holds those attribute values."""

    parent: int
    tag: str
    names: str
    has_title: bool = False
    blocks: list[str] = field(default_factory=list)
    link_characters: int = 0


@dataclass
class Outline:
    """A page's containers in preorder (body at index 0) and its (container index, text) blocks in document order."""

    containers: list[Container]
    blocks: list[tuple[int, str]]


def outline(
    html: str | None, should_skip_inline: Callable[[str], bool] | None = None
) -> Outline:
    """Parse HTML into an outline, decoding character references and collapsing whitespace.

    Form controls and hidden content are dropped, as are links and other inline elements whose class, id
    and role satisfy ``should_skip_inline``.
    """
    html = html or ""
    builder = _OutlineBuilder(should_skip_inline)
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        if tag := (match[2] or "").lower():
            if match[1]:
                builder.close(tag)
            elif tag in _RAW_TEXT_TAGS and not _is_self_closing(match[3]):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            else:
                builder.open(tag, match[3])
    builder.text(html[position:])
    builder.end_block()
    return builder.outline


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether the tag ends in a slash, ignoring one that ends an unquoted value such as ``src=/js/``."""
    return raw_attrs.endswith("/") and all(
        match.end() < len(raw_attrs) for match in _ATTRIBUTE_PATTERN.finditer(raw_attrs)
    )


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references, truncating overlong decimal ones first.

    Python refuses to parse integers with thousands of digits, and eight significant digits already
    exceed the Unicode range.
    """
    if "&#" in raw_text:
        raw_text = _LONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    return unescape(raw_text)


class _OutlineBuilder:
    """Builds an outline using a stack of open blocks. Inline elements matter only if they are links or hide content."""

    def __init__(self, should_skip_inline: Callable[[str], bool] | None) -> None:
        self.outline = Outline([Container(-1, "body", "")], [])
        self._skips_inline = should_skip_inline
        self._open: list[tuple[str, int, bool]] = [("body", 0, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False

    def text(self, raw_text: str) -> None:
        _, container_index, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(_decode_entities(raw_text))
            if self._in_link:
                self.outline.containers[container_index].link_characters += len(
                    self._pieces[-1].strip()
                )

    def open(self, tag: str, raw_attrs: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag not in _BLOCK_TAGS and _is_self_closing(raw_attrs))
        ):
            if tag == "br":
                self.text(" ")
            elif tag == "hr":
                self.end_block()
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag == "a":
            self.close(tag)
            self._in_link = "href" in attributes
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
        elif names and self._skips_inline and self._skips_inline(names):
            is_hidden = True
        elif not is_hidden and not self._open_counts[tag]:
            return
        _, container_index, is_parent_hidden = self._open[-1]
        if not (is_parent_hidden or is_hidden) and (
            tag in _CONTAINER_TAGS or (names and tag in _TEXT_BLOCK_TAGS)
        ):
            self.outline.containers.append(Container(container_index, tag, names))
            container_index = len(self.outline.containers) - 1
        self.outline.containers[container_index].has_title |= tag == "h1"
        self._open.append((tag, container_index, is_parent_hidden or is_hidden))
        self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        _, container_index, is_hidden = self._open[-1]
        if self._pieces and not is_hidden:
            if block := " ".join("".join(self._pieces).split()):
                self.outline.containers[container_index].blocks.append(block)
                self.outline.blocks.append((container_index, block))
            self._pieces.clear()

    def _pop(self) -> str:
        tag = self._open[-1][0]
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._open_counts[tag] -= 1
        return tag
