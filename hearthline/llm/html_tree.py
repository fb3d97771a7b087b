"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from string import digits
from typing import NamedTuple

# Label suffixes that mark boilerplate. FURNITURE: the element is hidden or has a boilerplate tag.
# NAMED: a class, id or role consists of boilerplate words, such as ``cookie-bar``.
# HINTED: a class, id or role mixes boilerplate words with other words.
FURNITURE, NAMED, HINTED = "!", "~", "%"
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Void elements and the structural tags common to every page.
_BOUNDARY_TAGS = frozenset(
    "area base body col embed head hr html link meta param track".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object select "
    "svg template video".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright disclaimer foot "
    "footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share side sidebar signup social sponsor sponsored subscribe "
    "teaser toolbar topbar widget".split()
)
# Generic layout words that are ignored when matching boilerplate words.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content "
    "entry global inner item items left link links list main outer page panel post posts primary "
    "right secondary section site slot text thread top unit wrap wrapper".split()
)
# A header is boilerplate unless it is inside an article or its label contains one of these words.
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "section", "story"))
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea)(?![\w-]).*?(?:</(?P=raw)\s*>|\Z)
      | [!?][^>]*>?
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LETTERS_PATTERN = re.compile("[a-z]+")
_VOLATILE_NAME_PATTERN = re.compile("[0-9]{3,}|[^a-z0-9-]")


class TextBlock(NamedTuple):
    """The text between two block-level tags and its approximate number of link characters."""

    text: str
    link_chars: int


def tokenize_html(page: str) -> Iterator[str | TextBlock | None]:
    """Yield a label at each element start, a ``TextBlock`` for text, and None at each element end.

    Inline tags are stripped, ``<br>`` becomes a space, and scripts, styles and comments are
    skipped. Missing end tags are inferred, and unmatched ones only end the current text block.
    """
    tag_stack: list[str] = []
    open_counts = Counter()
    pending = _PendingBlock()
    offset = 0

    def pop_tag() -> str:
        open_counts[tag_stack[-1]] -= 1
        return tag_stack.pop()

    for match in _MARKUP_PATTERN.finditer(page):
        start, end = match.span()
        if start > offset:
            pending.add(page[offset:start])
        offset = end
        _, is_end, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            pending.add(" ")
        elif tag in _INLINE_TAGS:
            pending.inline_tag(tag, bool(is_end), attributes)
        else:
            if block := pending.flush():
                yield block
            if is_end and open_counts[tag]:
                yield None
                while pop_tag() != tag:
                    yield None
            elif (
                not is_end
                and tag not in _BOUNDARY_TAGS
                and not attributes.endswith("/")
            ):
                while tag_stack and (
                    tag_stack[-1] == "p"
                    or tag_stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    pop_tag()
                    yield None
                tag_stack.append(tag)
                open_counts[tag] += 1
                yield _build_label(
                    tag, attributes, in_article=open_counts["article"] > 0
                )
    pending.add(page[offset:])
    if block := pending.flush():
        yield block
    yield from [None] * len(tag_stack)


def get_tag(label: str) -> str:
    return label.partition(".")[0].rstrip(FURNITURE + NAMED + HINTED)


class _PendingBlock:
    """Buffer for text since the last block-level tag. Flushing closes links and suppressed elements."""

    def __init__(self) -> None:
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted = []

    def add(self, fragment: str) -> None:
        if fragment and not self._muted:
            self._pieces.append(html.unescape(fragment))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def inline_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if tag in self._muted:
            self._muted = self._muted[:-1] if is_end else [*self._muted, tag]
        elif not self._muted and not is_end and tag in ("span", "button", "label"):
            self._muted = [tag] * _build_label(tag, attributes, True).endswith(
                (FURNITURE, NAMED)
            )

    def flush(self) -> TextBlock | None:
        text = "".join(self._pieces).strip()
        link_chars = self._link_chars
        self._pieces, self._link_chars, self._in_link, self._muted = [], 0, False, []
        # Space is the only printable whitespace character, so most blocks can skip normalisation.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        return TextBlock(text, min(link_chars, len(text))) if text else None


def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag, class names, id and role, stripping page-specific numbers."""
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore heading ids, which are generated from the heading text.
    element_id = "" if tag in HEADINGS else attrs.get("id", "").rstrip(digits)
    names = f"{attrs.get('class', '')} {element_id} {attrs.get('role', '')}".split()
    label = tag + "".join(f".{_VOLATILE_NAME_PATTERN.sub('', name)}" for name in names)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    in_article = in_article or not _ARTICLE_WORDS.isdisjoint(
        _LETTERS_PATTERN.findall(label)
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return label + FURNITURE
    markers = {_boilerplate_marker(name, in_article) for name in names}
    return label + (NAMED if NAMED in markers else HINTED if HINTED in markers else "")


@lru_cache(4096)
def _boilerplate_marker(name: str, in_article: bool) -> str:
    words = set(_LETTERS_PATTERN.findall(name)) - _LAYOUT_WORDS
    boilerplate = words & _BOILERPLATE_WORDS | (
        set() if in_article else words & {"header"}
    )
    return "" if not boilerplate else NAMED if boilerplate == words else HINTED
