"""Segment a web page into text blocks, each annotated with features from the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements delimit a block, void elements have no end tag, and ignored elements contain no body text.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Maps a start tag to the elements it implicitly closes when one is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Block:
    """A text block and its markup features. ``is_furniture`` flags boilerplate.

    ``depth`` is its element's depth; ``joined_at`` is the depth of its lowest common ancestor with the previous block.
    """

    text: str
    link_chars: int
    is_heading: bool
    is_furniture: bool
    in_article: bool
    in_main: bool
    depth: int
    joined_at: int


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    depth: int = 0
    is_unread: bool = False
    in_link: bool = False
    is_furniture: bool = False
    in_header: bool = False
    in_article: bool = False
    in_main: bool = False

    def child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        role = attributes.get("role")
        is_main = tag == "main" or role == "main"
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_boilerplate = (
            self.is_furniture or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        )
        if (
            attributes
            and tag not in ("html", "body")
            and _has_boilerplate_name(attributes)
        ):
            is_boilerplate = is_boilerplate or tag in BLOCK_TAGS
            # Drop inline boilerplate, except in <pre>, where syntax highlighters use the "comment" class.
            is_hidden = is_hidden or (tag not in BLOCK_TAGS and self.block_tag != "pre")
        return _Element(
            tag,
            tag if tag in BLOCK_TAGS or tag in IGNORED_TAGS else self.block_tag,
            self.depth + (tag in BLOCK_TAGS),
            self.is_unread or is_hidden or tag in IGNORED_TAGS,
            self.in_link or (tag == "a" and "href" in attributes),
            is_boilerplate and not is_main,
            self.in_header or tag == "header",
            self.in_article
            or tag == "article"
            or attributes.get("itemprop") == "articleBody",
            self.in_main or is_main,
        )


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser can raise on "<![" and on character references with thousands of digits, so use equivalent forms.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.blocks


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    return any(
        words & BOILERPLATE_WORDS and not words & _MODIFIER_WORDS for words in word_sets
    )


class _BlockParser(HTMLParser):
    """Lenient block parser: unmatched end tags are ignored, and an end tag also closes any unclosed descendants."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._joined_at = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in BLOCK_TAGS:
            while (
                innermost := self._open[-1].block_tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost)
            if not self._open[-1].is_unread:
                self.end_block()
        if tag not in VOID_TAGS:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].is_unread:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            self._joined_at = min(self._joined_at, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            is_heading = element.block_tag in HEADINGS
            # Header content is boilerplate, except for headings inside an article or main element.
            is_boilerplate = element.is_furniture or (
                element.in_header
                and not (is_heading and (element.in_article or element.in_main))
            )
            context = (
                element.in_article,
                element.in_main,
                element.depth,
                self._joined_at,
            )
            self.blocks.append(
                Block(text, self._link_chars, is_heading, is_boilerplate, *context)
            )
            self._joined_at = element.depth
        self._pieces, self._link_chars = [], 0
