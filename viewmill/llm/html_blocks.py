"""Parse an HTML page into a sequence of leaf text blocks, each with its enclosing markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their effect on text: hidden, void (no content) and inline.
_HIDDEN_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas textarea select".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Whitespace-normalized text. `path` holds the enclosing tags and their dot-prefixed class, id and role tokens."""

    text: str
    tag: str
    path: frozenset[str]
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: frozenset[str]
    unseen: bool


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's visible blocks in document order. A `<br>` ends a block, and malformed markup is tolerated."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, while Python's parser rejects unknown ones.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", frozenset(), False)]
        self._open = Counter()
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._stack[-1].unseen
        )
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            while (enclosing := self._stack[-1].block_tag) in (
                "p",
                "head",
            ) or enclosing in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(enclosing)
        parent, attributes = self._stack[-1], dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        path = parent.path
        # Attributes on root elements describe the page layout, not the section that contains a block.
        if is_block and tag not in ("html", "body"):
            attr_values = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            path = path | {
                tag,
                *(f".{token.lower()}" for token in _NAME_PART.findall(attr_values)),
            }
        block_tag = parent.block_tag if tag in _INLINE_TAGS else tag
        self._stack.append(
            _Element(
                tag, block_tag, path, parent.unseen or is_hidden or tag in _HIDDEN_TAGS
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # A misnested inline end tag doesn't close the blocks that were opened inside that element.
        if not self._open[tag] or (
            tag in _INLINE_TAGS and self._stack[-1].tag not in _INLINE_TAGS
        ):
            return
        while True:
            if self._stack[-1].tag not in _INLINE_TAGS and not self._stack[-1].unseen:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._linked += len(data) if self._open["a"] else 0

    def end_block(self) -> None:
        """Flush the buffered text as a block, discarding it if it is blank."""
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            self.blocks.append(
                Block(
                    text,
                    element.block_tag,
                    element.path,
                    min(1.0, self._linked / len(text)),
                )
            )
        self._parts, self._linked = [], 0
