"""Parse a web page into an element tree and text blocks, dropping boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by layout and closing rules.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr noscript
    picture q rp rt ruby s samp script select small source span strike strong style sub sup svg template time tt u
    var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre".split()
)
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements that are never rendered as body text, and boilerplate elements that surround an article.
UNSEEN = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead
    menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" or "tag-social" describes an element's context or topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element containing the text nodes in the range ``[first, beyond)``. ``parent`` is None for the root."""

    tag: str
    parent: Element | None
    first: int
    beyond: int = 0
    is_furniture: bool = False
    is_content: bool = False
    is_unseen: bool = False
    in_link: bool = False
    is_byline: bool = False


@dataclass(slots=True)
class TextBlock:
    """The text between two block-level tags, with its innermost enclosing block-level element."""

    element: Element
    text: str
    link_chars: int


class PageTree(HTMLParser):
    """Build the element tree, tolerating unclosed and unmatched tags. Parents are listed before their children."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", None, 0)]
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        # Text nodes as (block id, element, text).
        self._pieces: list[tuple[int, Element, str]] = []
        self._block = 0
        # HTMLParser fails on unknown marked sections; browsers treat them as comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        element.beyond = len(self._pieces)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _close_implied(self, tag: str) -> None:
        if tag not in HEAD_TAGS and self._open_tags["head"]:
            self.handle_endtag("head")
        if tag == "a" and self._open[-1].tag == "a":
            self._close_innermost()
        if (
            tag in INLINE_TAGS
            or tag == "br"
            or self._open[-1].is_unseen
            and self._open[-1].tag not in PARAGRAPH_TAGS
        ):
            return
        if self._open_tags["p"]:
            self.handle_endtag("p")
        while tag in IMPLICITLY_CLOSED_BY and (
            self._open[-1].tag in IMPLICITLY_CLOSED_BY[tag]
            or self._open[-1].tag in INLINE_TAGS
        ):
            self._close_innermost()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        parent = self._open[-1]
        self._block += tag not in INLINE_TAGS and not parent.is_unseen
        if tag in VOID_TAGS:
            return
        element = Element(
            tag, parent, len(self._pieces), is_content=tag in CONTENT_NAMES
        )
        element.is_unseen, element.in_link = (
            parent.is_unseen or tag in UNSEEN,
            parent.in_link,
        )
        element.is_byline = parent.is_byline and tag not in HEADING_TAGS
        self._mark_furniture(element, BOILERPLATE_TAGS & {tag})
        if attrs and tag not in ("html", "body"):
            self._read_attributes(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _mark_furniture(self, element: Element, matched_names: frozenset[str]) -> None:
        """Flag boilerplate. A header inside an article is flagged as a byline instead, so its headings are kept."""
        if matched_names == {"header"} and self._open_tags["article"]:
            element.is_byline = True
        elif matched_names:
            element.is_furniture = True

    def _read_attributes(self, element: Element, attributes: dict[str, str]) -> None:
        element.in_link |= element.tag == "a" and "href" in attributes
        element.is_unseen |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Skip name matching: heading ids repeat the heading text, and classes in code are for syntax highlighting.
        if (
            element.tag in HEADING_TAGS
            or self._open_tags["pre"]
            or self._open_tags["code"]
        ):
            return
        if names := " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        ):
            words = {
                word.lower()
                for word in NAME_TOKEN_PATTERN.findall(
                    MODIFIER_CLASS_PATTERN.sub("", names)
                )
            }
            self._mark_furniture(element, BOILERPLATE_NAMES & words)
            element.is_content |= not words.isdisjoint(CONTENT_NAMES)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag not in INLINE_TAGS and not self._open[-1].is_unseen
        if self._open_tags[tag] and tag not in ("html", "body"):
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].is_unseen or self._open[-1].is_byline):
            self._pieces.append((self._block, self._open[-1], data))

    def _wrappers(self) -> set[Element]:
        """Return the page's wrapper elements, which are kept even if their names look like boilerplate.

        A wrapper contains either ``main``, or an ``h1`` and most of the page's text.
        """
        char_offsets = [0]
        for _, _, text in self._pieces:
            char_offsets.append(char_offsets[-1] + len(text.strip()))
        wrappers = set()
        ancestors_by_tag = {"main": set(), "h1": set()}
        for element in reversed(self.elements):
            for tag, ancestors in ancestors_by_tag.items():
                if element.tag == tag or element in ancestors:
                    ancestors.update((element, element.parent))
            has_most_text = (
                2 * (char_offsets[element.beyond] - char_offsets[element.first])
                > char_offsets[-1]
            )
            can_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
            if element in ancestors_by_tag["main"] or (
                element in ancestors_by_tag["h1"] and has_most_text and can_wrap
            ):
                wrappers.add(element)
        return wrappers

    def blocks(self) -> list[TextBlock]:
        """Return visible, non-boilerplate text blocks in page order, with entities decoded and whitespace collapsed."""
        wrappers, (root, *descendants) = self._wrappers(), self.elements
        containers: dict[Element, Element | None] = {root: root}
        for element in descendants:
            is_dropped = containers[element.parent] is None or (
                element.is_furniture and element not in wrappers
            )
            containers[element] = (
                None
                if is_dropped
                else (
                    containers[element.parent]
                    if element.tag in INLINE_TAGS
                    else element
                )
            )

        nodes_by_block: dict[int, list[tuple[Element, str]]] = {}
        for block_id, element, text in self._pieces:
            if containers[element]:
                nodes_by_block.setdefault(block_id, []).append((element, text))
        blocks = []
        for nodes in nodes_by_block.values():
            if text := " ".join("".join(node_text for _, node_text in nodes).split()):
                link_chars = sum(
                    len(" ".join(node_text.split()))
                    for element, node_text in nodes
                    if element.in_link
                )
                blocks.append(TextBlock(containers[nodes[0][0]], text, link_chars))
        return blocks
