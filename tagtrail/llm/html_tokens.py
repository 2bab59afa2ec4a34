"""Tokenize possibly malformed HTML into a sequence of tags and text runs in linear time.

Scripts, styles and HTML comments are removed, along with boilerplate identified by an element's tag name, role,
class, id or leading heading: menus, headers, footers, sidebars, notices, ads, forms and user comments. Link-only
lists outside the content are also treated as menus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements grouped by layout and parsing rules. Unlisted elements are treated as block-level, like div.
INLINE_ELEMENTS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small
    source span strike strong sub sup time tt u var wbr""".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_ELEMENTS = HEADING_ELEMENTS | frozenset(
    "blockquote br caption dd dl dt figcaption figure hr li ol p pre table tbody td th thead tr ul".split()
)
LAYOUT_ELEMENTS = frozenset("article body html main section".split())
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
    "body": "head",
}

# Tag names, roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer discussion disqus feedback foot footer gdpr header login masthead menu menubar modal nav
    navbar navigation newsletter notice notification overlay pager pagination popup promo promotion reactions
    recommended related replies reply respond responses search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget""".split()
)
# Leading headings that identify a block as user comments, ads or links to other pages.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?:\d+\ |no\ |all\ |readers?'?\ |user\ )?(?:comments?|replies|kommentare|commentaires|comentarios)
    | \d+\ (?:responses?|reactions?|reply) | (?:leave|add|post|write)\ a\ (?:comment|reply)
    | join\ the\ (?:discussion|conversation) | (?:related|popular|recent|more)\ (?:articles|posts|stories)
    | you\ (?:may|might)\ also\ like | share\ this(?:\ \w+)? | advertisement | sponsored(?:\ \w+)?""",
    re.IGNORECASE | re.VERBOSE,
)
MAX_HEADING_CHARS = 60
MIN_MENU_LINKS = 3
# Class or id keywords that suggest content. An element with no class, id, role or itemprop inherits from its parent.
CONTENT_WORDS = frozenset(
    "article body content entry main post section story text".split()
)
# Class names with these prefixes describe a layout or topic rather than the element itself.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

WORD = "word"
LINK_WORD = "link word"
GAP = "gap"
CONTENT_BOX = "content box"
MIN_LANDMARK_WORD_SHARE = 0.25


class Token(NamedTuple):
    """A tag, a text run of ``words`` words, or a placeholder for removed boilerplate. A block tag's text is a space."""

    kind: str
    text: str
    words: int


class Page(NamedTuple):
    """A tokenized page. ``landmark`` is the token range inside the element marked as the main content, if any."""

    tokens: list[Token]
    landmark: range | None


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    block: _Element | None = None
    declared: frozenset[str] = frozenset()
    role: str = ""
    in_link: bool = False
    in_article: bool = False
    in_code: bool = False
    in_content: bool = False
    is_named: bool = False
    heads_content: bool = False
    words: int = 0
    links: int = 0
    caption: str = ""
    holds_text: bool = False
    holds_heading: bool = False
    owns_title: bool = False
    holds_title: bool = False
    holds_main: bool = False
    is_furniture: bool = False


def tokenize(html: str) -> Page:
    parser = _Parser()
    parts = MARKUP_PATTERN.split(html)
    parser.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.close(parser.elements[0])
    _mark_boilerplate(parser.elements)

    landmark = _find_landmark(parser.elements)
    sibling_counts = Counter(
        (element.parent, element.name)
        for element in parser.elements
        if element.holds_text
    )
    tokens, landmark_bounds = [], []
    for element, text, word_count in parser.events:
        if element.is_furniture:
            if element.name not in INLINE_ELEMENTS and not element.parent.is_furniture:
                tokens.append(Token(GAP, " ", 0))
        elif text is not None:
            tokens.append(
                Token(LINK_WORD if element.in_link else WORD, text, word_count)
            )
        else:
            if element is landmark:
                landmark_bounds.append(len(tokens))
            tokens.append(
                _build_tag_token(element, sibling_counts[element.parent, element.name])
            )
    return Page(
        tokens,
        range(landmark_bounds[0] + 1, landmark_bounds[1]) if landmark_bounds else None,
    )


class _Parser:
    """HTML parser that records start tag, end tag and text events, and inserts missing end tags."""

    def __init__(self):
        self.current = root = _Element("html")
        root.block = root
        self.elements = [root]
        self.events: list[tuple[_Element, str | None, int]] = []
        self.open: dict[str, list[_Element]] = defaultdict(list, html=[root])

    def text(self, raw: str) -> None:
        text = unescape(raw)
        word_count = len(text.split())
        self.events.append((self.current, text, word_count))
        if word_count and not self.current.in_link:
            self.current.words += word_count
            self.current.block.holds_text = True
        if (block := self.current.block).name in HEADING_ELEMENTS and len(
            block.caption
        ) <= MAX_HEADING_CHARS:
            block.caption += text

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_ELEMENTS:
            element = _Element(
                tag,
                self.current,
                in_content=self.current.in_content,
                holds_text=tag == "br",
            )
            self.elements.append(element)
            self.events.append((element, None, 0))
            return
        if tag == "a":
            self.end(tag)
        while tag not in INLINE_ELEMENTS and self.current.block.name in (
            "p",
            *IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self.close(self.current.block)
        parent = self.current
        self.current = element = _Element(
            tag, parent, role=tag if tag in ("article", "main") else ""
        )
        element.block = parent.block if tag in INLINE_ELEMENTS else element
        element.in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        element.in_content = parent.in_content
        element.in_code = parent.in_code or tag in ("code", "pre")
        if tag in BOILERPLATE_ELEMENTS:
            element.declared = frozenset([tag])
        if attributes and not parent.in_code and tag not in ("html", "body"):
            _read_attributes(element, attributes)
        element.in_article = parent.in_article or element.role == "article"
        element.holds_title, element.holds_main = tag == "h1", element.role == "main"
        element.holds_heading, element.links = tag in HEADING_ELEMENTS, int(
            tag == "a" and element.in_link
        )
        parent.owns_title |= tag == "h1" and parent.name not in ("html", "body")
        self.elements.append(element)
        self.events.append((element, None, 0))
        self.open[tag].append(element)
        if attributes.endswith(("'/", '"/', " /")) or attributes == "/":
            self.close(element)

    def end(self, tag: str) -> None:
        """Handle an end tag. Ignore it if unmatched (except p and br) or inline and opened in another block."""
        stack = self.open[tag]
        if (
            stack
            and tag != "html"
            and (tag not in INLINE_ELEMENTS or stack[-1].block is self.current.block)
        ):
            self.close(stack[-1])
        elif tag in ("p", "br"):
            self.start("br", "")

    def close(self, target: _Element) -> None:
        """Close all open elements up to and including ``target``."""
        while self.current is not target.parent:
            element, self.current = self.current, self.current.parent
            self.events.append((element, None, 0))
            self.open[element.name].pop()
            if parent := element.parent:
                if (
                    element.caption
                    and not (parent.words or parent.role)
                    and _is_boilerplate_heading(element)
                ):
                    parent.declared |= {"heading"}
                parent.words += element.words
                parent.links += element.links
                parent.holds_heading |= element.holds_heading
                parent.holds_title |= element.holds_title
                parent.holds_main |= element.holds_main


def _is_boilerplate_heading(heading: _Element) -> bool:
    """Return whether a heading introduces boilerplate, ignoring a trailing count or colon as in "Comments (3)"."""
    text = " ".join(heading.caption.split()).rstrip("0123456789():. ")
    return (
        heading.name != "h1"
        and heading.parent.name != "body"
        and bool(BOILERPLATE_HEADING_PATTERN.fullmatch(text))
    )


def _read_attributes(element: _Element, attributes: str) -> None:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    if names and element.name not in HEADING_ELEMENTS:
        parts = NAME_PART_PATTERN.findall(
            " ".join(
                name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)
            )
        )
        element.declared |= BOILERPLATE_WORDS.intersection(map(str.lower, parts))
        content_hints = CONTENT_WORDS.intersection(map(str.lower, parts))
        element.is_named, element.in_content, element.heads_content = (
            True,
            bool(content_hints),
            bool(content_hints - {"main"}),
        )
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        element.declared |= {"hidden"}
    if values.get("role") in ("article", "main"):
        element.role = values["role"]


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag elements that have boilerplate markers, except article headers and wrappers around the content.

    Also subtract the words in boilerplate from each element's ``words`` count.
    """
    total_words = elements[0].words
    for element in elements[1:]:
        if element.parent.is_furniture:
            element.is_furniture = True
        elif element.declared:
            belongs_to_content = (
                element.in_article
                or element.heads_content
                or element.parent.role == "main"
            )
            is_article_header = (
                belongs_to_content
                and element.holds_heading
                and element.declared == {"header"}
            )
            is_content = element.holds_title and (
                element.role == "article" or 2 * element.words > total_words
            )
            element.is_furniture = not (
                element.holds_main or is_article_header or is_content
            )
        elif (
            element.links >= MIN_MENU_LINKS
            and not element.words
            and element.name in ("div", "ol", "ul")
        ):
            element.is_furniture = not (
                element.in_article or element.in_content or _is_beside_title(element)
            )
    boilerplate_counts: dict[_Element, int] = defaultdict(int)
    for element in reversed(elements):
        if element.is_furniture or element in boilerplate_counts:
            removed_words = (
                element.words if element.is_furniture else boilerplate_counts[element]
            )
            element.words -= removed_words
            boilerplate_counts[element.parent] += removed_words


def _is_beside_title(element: _Element) -> bool:
    """Return whether an unnamed block is a sibling of an h1 in a generic container, as in an unmarked article."""
    return element.parent.owns_title and not (element.is_named or element.parent.role)


def _find_landmark(elements: list[_Element]) -> _Element | None:
    """Return the article (preferred) or main element that contains the title or enough of the page's words, if any."""
    min_words = MIN_LANDMARK_WORD_SHARE * elements[0].words
    candidates = [
        el
        for el in elements
        if el.role and el.words and (el.holds_title or el.words >= min_words)
    ]
    return max(
        candidates,
        key=lambda el: (el.role == "article", el.holds_title, el.words),
        default=None,
    )


def _build_tag_token(element: _Element, sibling_count: int) -> Token:
    """Build the token for a tag. A block's kind combines its tag name and shape.

    The shape is ``text`` if the block directly contains text, ``run`` if it is one of several such siblings (e.g.
    paragraphs), and ``box`` if it is only a container. ``sibling_count`` is the number of the parent's children that
    have this tag name and contain text.
    """
    if element.name in INLINE_ELEMENTS:
        return Token("link" if element.name == "a" else "inline", "", 0)
    tag = (
        element.name
        if element.name in PROSE_ELEMENTS or element.name in LAYOUT_ELEMENTS
        else "div"
    )
    if element.holds_text:
        return Token(f"{tag} run" if sibling_count > 1 else f"{tag} text", " ", 0)
    is_content = (
        element.in_content
        and element.parent.in_content
        or tag == "section"
        and _is_beside_title(element)
    )
    return Token(CONTENT_BOX if is_content else f"{tag} box", " ", 0)
