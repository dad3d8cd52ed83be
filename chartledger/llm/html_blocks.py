"""Parse HTML into leaf blocks (runs of text between block-level tags) and extract their features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements. All others, such as links and emphasis, are inline and do not split a block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_PAGE_TAGS = ("page", "html", "body")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not page text, mapped to the regex for their end tag.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?|\Z", re.I)
    for tag in "audio canvas iframe noscript object script select style svg template textarea title video".split()
}
# Start tags, mapped to the open elements that they implicitly close.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_TAGS["tr"] = ("td", "th", "tr")
# Elements that hold text rather than sections of a page.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Tags, and keywords in classes, ids and roles, that commonly indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"advert|adsense|alert|banner|breadcrumb|byline|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright"
    r"|disclaimer|discussion|disqus|footer|gdpr|header|login|masthead|menu|modal|navbar|navigation|newsletter|notice"
    r"|pagination|popular|popup|promo|recommend|related|replies|reply|respon[ds](?!iv)|search|share|sidebar|signup"
    r"|social|sponsor|subscri|teaser|toolbar|topbar|trending|widget"
    r"|\b(?:ad|ads|aside|bottom|cta|dialog|foot|ftr|hdr|legal|meta|nav|rail|side|tags|top)\b"
)
_ARTICLE_PATTERN = re.compile(
    r"article|content\b|entry|\bmain|post|prose|story|\bbody|\btext\b"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NEAREST_ANCESTORS = 4


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with the tags and hint counts accumulated from its ancestors."""

    tag: str
    parent: Element | None = None
    tags: frozenset[str] = frozenset()
    surrounding_tags: int = 0
    surrounding_names: int = 0
    articles: int = 0
    article_names: int = 0
    article: Element | None = None
    """The innermost enclosing ``article`` element, which may be this element itself."""

    def child(self, tag: str, attributes: str) -> Element:
        hints = _parse_attribute_hints(attributes)
        child = Element(
            tag,
            self,
            self.tags if tag in self.tags else self.tags | {tag},
            self.surrounding_tags + (tag in _BOILERPLATE_TAGS),
            self.surrounding_names + (hints.surrounding and tag not in _PAGE_TAGS),
            self.articles + (tag == "article"),
            self.article_names + (hints.article or tag == "main"),
        )
        child.article = child if tag == "article" else self.article
        return child

    @property
    def marks(self) -> int:
        """The number of boilerplate signals on this element and its ancestors."""
        return self.surrounding_tags + self.surrounding_names + (self.articles > 1)

    def container(self) -> Element:
        """Return the nearest element, starting from this one, that represents a page section."""
        element = self
        for _ in range(_NEAREST_ANCESTORS):
            element = element.parent if element.tag in _TEXT_TAGS else element
        return element


class Block(NamedTuple):
    text: str
    element: Element
    linked: int
    """The number of characters inside links."""


class _AttributeHints(NamedTuple):
    hidden: bool
    surrounding: bool
    article: bool


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    blocks: list[Block] = []
    element, open_tags = Element("page"), Counter()
    text_parts, link_chars, in_link = [], 0, False
    hidden_tag, hidden_depth, hidden_scope = "", 0, element

    def flush_block() -> None:
        nonlocal link_chars
        if text_parts and (text := " ".join("".join(text_parts).split())):
            blocks.append(Block(text, element, link_chars))
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal element, hidden_depth
        hidden_depth *= element is not hidden_scope
        closed_tag, element = element.tag, element.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    position = 0
    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        start, stop = markup.span() if markup else (len(html), len(html))
        if start > position and not hidden_depth:
            text_parts.append(unescape(html[position:start]))
            link_chars += in_link and len(text_parts[-1].strip())
        position = stop
        if not markup or not markup[2]:
            continue
        is_end_tag, tag, attributes = markup[1], markup[2].lower(), markup[3]
        if tag in _SKIPPED_TAG_END_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
            continue
        if tag in _BLOCK_TAGS:
            flush_block()
            if is_end_tag:
                in_link = in_link and tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")
                while open_tags[tag] and close_element() != tag:
                    pass
            else:
                while element.tag == "p" or element.tag in _IMPLICITLY_CLOSED_TAGS.get(
                    tag, ()
                ):
                    close_element()
                if tag not in _VOID_TAGS:
                    element = element.child(tag, attributes)
                    open_tags[tag] += 1
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        if hidden_depth:
            hidden_depth += (tag == hidden_tag and tag not in _BLOCK_TAGS) * (
                -1 if is_end_tag else 1
            )
        elif (
            attributes
            and not is_end_tag
            and tag not in _VOID_TAGS
            and _parse_attribute_hints(attributes).hidden
        ):
            hidden_tag, hidden_depth, hidden_scope = (
                tag,
                int(tag not in _PAGE_TAGS),
                element,
            )
    flush_block()
    return blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, covering ancestor tags, text shape and position on the page.

    Position is relative to the *main container*, the one most likely to hold the article. Boilerplate signals count
    only if the main container lacks them, since whole pages are often wrapped in an element that has them. Text
    directly inside a ``nav`` element is always flagged as boilerplate, even if the page has nothing else.
    """
    if not blocks:
        return []
    main_container = _find_main_container(blocks)
    distances, element = {}, main_container
    while element:
        distances[element], element = len(distances), element.parent

    block_features, side = [], "before"
    for text, element, link_chars in blocks:
        distance = min(_steps_to_common_ancestor(element, distances), 3)
        side = "after" if distance == 0 else side
        flagged_by_tag = (
            element.surrounding_tags > main_container.surrounding_tags
            or element.tag == "nav"
        )
        flagged_by_name = element.surrounding_names > main_container.surrounding_names
        in_other_article = (
            bool(element.article and main_container.article)
            and element.article is not main_container.article
        )
        zone = (
            "marked"
            if flagged_by_tag or flagged_by_name or in_other_article
            else "away" if distance else "inside"
        )
        features = [
            f"zone:{zone}",
            *(f"in:{tag}/{zone}" for tag in element.tags - main_container.tags),
            f"tag:{element.tag}/{zone}/{distance == 0}",
            f"marks:{flagged_by_tag}/{flagged_by_name}/{in_other_article}",
            f"place:{side}{distance}/{zone}",
            f"links:{min(3 * link_chars // len(text), 2) + (link_chars > 0)}/{zone}",
        ]
        # Blocks inside the article can have any text shape, so only the other blocks get shape features.
        if zone != "inside":
            features += [
                f"article:{bool(element.article)}/{bool(main_container.article)}/{zone}",
                f"named:{bool(element.article_names)}/{bool(main_container.article_names)}/{zone}",
                f"length:{min(len(text).bit_length(), 9)}/{zone}",
                f"ending:{text[-1] in '.!?'}/{'©' in text}/{zone}",
            ]
        block_features.append(features)
    return block_features


def _find_main_container(blocks: list[Block]) -> Element:
    """Find the container with the most non-link text, expanded to its article or the section with its headline.

    Text is weighted up near a headline and in article-like elements, and heavily penalised per boilerplate signal.
    """
    headline_sections = set()
    for text, element, link_chars in blocks:
        if element.tag == "h1" and not link_chars:
            section = element.container()
            headline_sections.add(
                section.parent
                if section.parent and section.marks > section.parent.marks
                else section
            )

    def find_headline_section(element: Element) -> Element | None:
        for _ in range(_NEAREST_ANCESTORS):
            if element.tag in _PAGE_TAGS:
                break
            if element in headline_sections:
                return element
            element = element.parent
        return None

    lengths: Counter[Element] = Counter()
    for text, element, link_chars in blocks:
        lengths[element.container()] += (len(text) - link_chars) / 1000 ** min(
            element.marks, 3
        )
    scores: Counter[Element] = Counter()
    for container, length in lengths.items():
        score = (
            length * 4 ** bool(container.article) * 2 ** bool(container.article_names)
        )
        score *= 16 ** bool(find_headline_section(container))
        scores[container] += score
        scores[container.parent or container] += (
            0.6 * score * (container.tag != "article")
        )
    best_container = max(scores, key=scores.get)
    return (
        best_container.article
        or find_headline_section(best_container)
        or best_container
    )


def _steps_to_common_ancestor(element: Element, distances: dict[Element, int]) -> int:
    """Count the steps from the main container up to its common ancestor with ``element``, caching along the path."""
    path = []
    while element not in distances:
        path.append(element)
        element = element.parent
    distances.update(dict.fromkeys(path, distances[element]))
    return distances[element]


@lru_cache(maxsize=256)
def _parse_attribute_hints(attributes: str) -> _AttributeHints:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = re.sub(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])", " ", names).lower()
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return _AttributeHints(
        hidden,
        bool(_BOILERPLATE_PATTERN.search(words)),
        bool(_ARTICLE_PATTERN.search(words)),
    )
