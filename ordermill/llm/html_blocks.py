"""Split an HTML page into text blocks, each annotated with its structural context."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape
from typing import NamedTuple

# The page region containing a block, inferred from the markup. FURNITURE means boilerplate.
UNMARKED, MAIN, ARTICLE, FURNITURE = 0, 1, 2, -1

BLOCK_SCHEMA = (
    "struct<text:string,link_chars:int,heading:boolean,section:int,"
    "region:int,article:int,in_main:boolean>"
)

_SECTION_TAGS = set(
    "article aside body div footer form header main nav section td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _SECTION_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption center dd details dialog dl dt fieldset figcaption figure hr html "
        "legend li menu ol p pre summary table th tr ul".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply search "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)[-_]*(body|content|text)")
# Names like "has-sidebar" describe an element's contents or state, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(^|[-_])(and|category|has|no|tag|with|without)[-_].*")

_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

# Headings that start a comments section, in English, German, French and Spanish.
_COMMENTS = (
    "(comments?|replies|reply|responses?|kommentare?|commentaires?|comentarios?)"
)
_COMMENTS_HEADING = re.compile(
    rf"\d+ {_COMMENTS}( (on|to|zu|sur|en) .*)?|{_COMMENTS} \(\d+\)|(reader|leave a) {_COMMENTS}"
)
_BARE_COMMENTS_HEADING = re.compile("comments|kommentare|commentaires|comentarios")

# Elements that may wrap a page's entire content despite a name like "layout sidebar-right".
_WRAPPER_TAGS = set("article div form section td".split())
# Length at which non-link text counts as an article body rather than just a title and byline.
_ARTICLE_CHARS = 400

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class _ElementContext:
    """Context inherited by an open element's children. ``article`` is 0 outside any article."""

    region: int = UNMARKED
    section: int = 0
    heading: bool = False
    unseen: bool = False
    article: int = 0
    in_main: bool = False


class _Element(NamedTuple):
    """An open element, its ``number`` in document order, and the page's counters when it opened."""

    tag: str
    place: _ElementContext
    number: int = 0
    prose_chars: int = 0
    titles: int = 0


def extract_blocks(html: str | None) -> list[tuple]:
    """Return the page's visible, non-empty blocks in order, as tuples matching ``BLOCK_SCHEMA``.

    Null or malformed input never raises. An element that is named like boilerplate but contains a
    title and most of the page's prose is treated as a content wrapper. If one is found, the page is
    parsed again without classifying that element as boilerplate.
    """
    page = _parse_page(html or "", wrappers=set())
    if wrappers := page.wrappers():
        page = _parse_page(html, wrappers)
    return page.blocks


def _parse_page(html: str, wrappers: set[int]) -> "_Page":
    page, position = _Page(wrappers), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            page.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
    page.add_text(html[position:])
    page.finish()
    return page


class _Page:
    def __init__(self, wrappers: set[int]) -> None:
        self.blocks = []
        self._open = [_Element("", _ElementContext())]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._place = None
        self._after_line_break = self._in_link = False
        self._elements = self._prose_chars = self._titles = 0
        self._content_chars = Counter()
        self._wrappers = wrappers
        self._titled_furniture = {}

    def wrappers(self) -> set[int]:
        """Return the element numbers of content wrappers misclassified as boilerplate."""
        if self._content_chars[ARTICLE]:
            return set()
        threshold = max(_ARTICLE_CHARS, self._prose_chars / 2)
        return {
            number
            for number, n_chars in self._titled_furniture.items()
            if n_chars > threshold
        }

    def add_text(self, raw: str) -> None:
        context = self._open[-1].place
        if context.unseen:
            return
        text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw) if "&#" in raw else raw)
        self._pieces.append(text)
        if stripped := text.strip():
            self._place, self._after_line_break = self._place or context, False
            self._link_chars += len(" ".join(stripped.split())) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_line_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_line_break = True
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if tag in ("p", "li") and self._open[-1].tag == tag:
                self.close(tag)
            self._elements += 1
            is_wrapper = self._elements in self._wrappers
            context = _child_context(
                self._open[-1].place, tag, attributes, len(self.blocks), is_wrapper
            )
            self._open.append(
                _Element(tag, context, self._elements, self._prose_chars, self._titles)
            )
            self._open_tags[tag] += 1
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._close_innermost()
        self._in_link = self._in_link and self._open_tags["a"] > 0

    def finish(self) -> None:
        self._end_block()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        has_title = self._titles > element.titles
        if (
            has_title
            and element.tag in _WRAPPER_TAGS
            and element.place.region == FURNITURE
        ):
            self._titled_furniture[element.number] = (
                self._prose_chars - element.prose_chars
            )

    def _end_block(self) -> None:
        if context := self._place:
            text = " ".join("".join(self._pieces).split())
            if context.heading and self._opens_comments(text, context):
                context = replace(context, region=FURNITURE)
                self._make_rest_of_section_furniture()
            elif self._open_tags["h1"]:
                self._titles += 1
            self._prose_chars += len(text) - self._link_chars
            self._content_chars[context.region] += len(text) - self._link_chars
            region_fields = context.region, context.article, context.in_main
            self.blocks.append(
                (
                    text,
                    self._link_chars,
                    context.heading,
                    context.section,
                    *region_fields,
                )
            )
        self._pieces, self._link_chars, self._place = [], 0, None

    def _opens_comments(self, heading: str, context: _ElementContext) -> bool:
        """Return whether the heading starts a comments section.

        Comments are expected after the article. A bare "Comments" could also be a subheading of the
        article, so it only counts at the start of a section.
        """
        if context.region == ARTICLE:
            return False
        content_chars = self._prose_chars - self._content_chars[FURNITURE]
        if context.region != FURNITURE and content_chars < _ARTICLE_CHARS:
            return False
        heading = heading.lower().rstrip(": ")
        starts_section = context.section == len(self.blocks) + 1
        is_bare = starts_section and _BARE_COMMENTS_HEADING.fullmatch(heading)
        return bool(is_bare or _COMMENTS_HEADING.fullmatch(heading))

    def _make_rest_of_section_furniture(self) -> None:
        for depth in reversed(range(len(self._open))):
            element = self._open[depth]
            self._open[depth] = element._replace(
                place=replace(element.place, region=FURNITURE)
            )
            if element.tag in _SECTION_TAGS or element.place.region == FURNITURE:
                break


def _child_context(
    parent: _ElementContext, tag: str, attributes: str, n_blocks: int, is_wrapper: bool
) -> _ElementContext:
    attributes = attributes and _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    attr_map = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attr_map
        or _HIDDEN_STYLE.search(attr_map.get("style", ""))
    ):
        return replace(parent, unseen=True)
    if tag not in _BLOCK_TAGS or tag in ("html", "body"):
        return parent
    # A heading's id is a slug of its text, so it says nothing about the region.
    name_attrs = (
        ("class",) if tag in _HEADING_TAGS else ("class", "id", "role", "itemprop")
    )
    names = (
        " ".join(attr_map.get(attribute, "") for attribute in name_attrs).split()
        if attr_map
        else []
    )
    section = n_blocks + 1 if tag in _SECTION_TAGS else parent.section
    region = _classify_region(parent.region, tag, names, is_wrapper)
    article_id = (parent.article or n_blocks + 1) if region == ARTICLE else 0
    in_main = parent.in_main or region == MAIN
    return _ElementContext(
        region, section, tag in _HEADING_TAGS, parent.unseen, article_id, in_main
    )


def _classify_region(
    parent_region: int, tag: str, names: list[str], is_wrapper: bool
) -> int:
    if tag == "main" or (parent_region == UNMARKED and "main" in names):
        return max(parent_region, MAIN)
    words = {word for name in names for word in _tokenize_name(name)}
    is_site_header = parent_region == UNMARKED and (
        tag == "header" or {"header", "site-header"} & set(names)
    )
    if not is_wrapper and (
        tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_NAMES or is_site_header
    ):
        return FURNITURE
    if parent_region != FURNITURE and (
        tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names))
    ):
        return ARTICLE
    return parent_region


def _tokenize_name(name: str) -> list[str]:
    """Return the name's words and concatenated bigrams, so that "side-bar" matches "sidebar"."""
    words = re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", name))
    return [*words, *map("".join, zip(words, words[1:]))]
