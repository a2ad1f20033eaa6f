"""Segment a web page into a flat list of text blocks and compute shallow features for each.

The core features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using
Shallow Text Features" (2010): the word count and link density of a block and its two neighbours.
These alone misclassify long adverts and one-word paragraphs, so three markup features are added.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "is_prose",
    "placement",
)

_HEADINGS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
_PROSE = {*_HEADINGS, *"blockquote caption dd dt figcaption li p pre td th".split()}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINERS = {
    *_BOILERPLATE_TAGS,
    *"article body center div html main section td".split(),
}
_GROUPINGS = set(
    "address details dl fieldset figure hgroup hr legend ol summary table tr ul".split()
)
_BLOCKS = _PROSE | _CONTAINERS | _GROUPINGS
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {
    "p": _BLOCKS,
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Class, id and role tokens that commonly identify boilerplate and article content, respectively.
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ARTICLE_NAMES = set("article content entry main post story".split())
# Classes such as `has-sidebar` describe an element's state rather than its role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class _Element:
    """An open or closed HTML element, with the state inherited from its ancestors."""

    tag: str
    first_block: int = 0
    end_block: int | None = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    furniture: "_Element | None" = None
    article_level: int = 0
    is_link: bool = False
    is_unseen: bool = False

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def own_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_block_features(html: str) -> tuple[list[str], list[tuple]]:
    """Return the page's visible text blocks in document order, and the `FEATURES` of each."""
    parser = _BlockParser()
    # An unknown marked section would abort the parser. Browsers treat it as a comment.
    parser.feed(re.sub(r"<!\[(?!CDATA\[)", "<! [", html))
    parser.close()
    blocks = parser.blocks
    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    markup_features = (
        (_HEADINGS.get(block.element.tag, 0), block.element.tag in _PROSE, placement)
        for block, placement in zip(blocks, _score_placements(blocks))
    )
    feature_groups = zip(
        text_features[1:], text_features, text_features[2:], markup_features
    )
    return [block.text for block in blocks], [
        sum(groups, ()) for groups in feature_groups
    ]


def _score_placements(blocks: list[_Block]) -> list[int]:
    """Score how likely each block is to be in the article region, from -3 to 2; 0 is unknown."""
    boilerplate_mask = _flag_boilerplate(blocks)
    candidates = [
        i for i, is_boilerplate in enumerate(boilerplate_mask) if not is_boilerplate
    ]
    scores = _score_by_article_markup(blocks, candidates) or _score_by_text_density(
        blocks, candidates
    )
    return [
        -3 if is_boilerplate else score
        for is_boilerplate, score in zip(boilerplate_mask, scores)
    ]


def _flag_boilerplate(blocks: list[_Block]) -> list[bool]:
    """Flag blocks inside a boilerplate element (menu, form, advert), unless it wraps the page."""
    cum_words, cum_titles = [0.0], [0]
    for block in blocks:
        cum_words.append(cum_words[-1] + block.own_words)
        cum_titles.append(cum_titles[-1] + (block.element.tag == "h1"))

    def is_page_wrapper(element: _Element) -> bool:
        start = element.first_block
        end = element.end_block
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        has_main_text = cum_words[end] - cum_words[start] > cum_words[
            -1
        ] / 2 or element.tag in ("article", "main")
        return may_wrap and has_main_text and cum_titles[end] > cum_titles[start]

    boilerplate_elements = (block.element.furniture for block in blocks)
    return [
        element is not None and not is_page_wrapper(element)
        for element in boilerplate_elements
    ]


def _score_by_article_markup(
    blocks: list[_Block], candidates: list[int]
) -> list[int] | None:
    """Score blocks 2 inside the strongest article markup and -2 outside; None if there is none."""
    low_link_blocks = (blocks[i] for i in candidates if blocks[i].link_density < 0.5)
    if max_level := max(
        (block.element.article_level for block in low_link_blocks), default=0
    ):
        return [
            2 if block.element.article_level >= max_level else -2 for block in blocks
        ]
    return None


def _score_by_text_density(blocks: list[_Block], candidates: list[int]) -> list[int]:
    """Score blocks 1 inside the container with the most text and -1 outside.

    All blocks score 0 if that container spans the whole page. A container with the title is
    preferred, provided it has more than a tenth of the top container's weighted word count.
    """
    weights = Counter()
    for i in candidates:
        container = blocks[i].element.container
        weights[container] += blocks[i].own_words
        # Individually wrapped paragraphs still count towards their common parent.
        weights[container.container] += 0.6 * blocks[i].own_words
    titles = (blocks[i].element for i in candidates if blocks[i].element.tag == "h1")
    threshold = max(weights.values(), default=0) / 10
    title_containers = [
        title.container for title in titles if weights[title.container] > threshold
    ]
    title_containers = [c for c in title_containers if c.end_block - c.first_block > 1]
    densest = max(title_containers or weights, key=weights.get, default=None)
    if densest is None or densest.end_block - densest.first_block == len(blocks):
        return [0] * len(blocks)
    return [1 if densest.holds(i) else -1 for i in range(len(blocks))]


class _BlockParser(HTMLParser):
    """Splits text at block-level element boundaries, tolerating malformed nesting."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        root = _Element("")
        root.block = root.container = root
        self._open, self._open_tags = [root], Counter()
        self._parts: list[str] = []
        self._linked_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
                self.handle_endtag(self._open[-1].block.tag)
            if not self._open[-1].is_unseen:
                self._end_block()
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._linked_words += len(data.split())

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        if self._open[-1].block is self._open[-1] and not self._open[-1].is_unseen:
            self._end_block()
        element = self._open.pop()
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        text = "".join(self._parts)
        if text and not text.isspace():
            # bytes.split() only splits on ASCII whitespace, which preserves non-breaking spaces.
            words = text.encode().split()
            link_density = min(1.0, self._linked_words / len(words))
            text = b" ".join(words).decode()
            self.blocks.append(
                _Block(text, len(words), link_density, self._open[-1].block)
            )
        self._parts, self._linked_words = [], 0

    def _child(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        tokens = (
            _attribute_tokens(attrs) if attrs and tag not in ("html", "body") else set()
        )
        level = (
            2
            if tag == "article"
            else int(tag == "main" or bool(tokens & _ARTICLE_NAMES))
        )
        level = max(level, parent.article_level)
        boilerplate_markers = tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        if level == 2 or tokens & _ARTICLE_NAMES - {"main", "content"}:
            # An article's own header contains its title, so it is not boilerplate.
            boilerplate_markers -= {"header"}
        is_hidden = "hidden" in attrs or bool(
            _INVISIBLE_STYLE.search(attrs.get("style") or "")
        )
        child = _Element(
            tag,
            first_block=len(self.blocks),
            container=parent if parent.tag in _CONTAINERS else parent.container,
            article_level=level,
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
            is_unseen=parent.is_unseen or tag in _NON_TEXT_TAGS or is_hidden,
        )
        child.block = child if tag in _BLOCKS else parent.block
        child.furniture = child if boilerplate_markers else parent.furniture
        return child


def _attribute_tokens(attrs: dict[str, str | None]) -> set[str]:
    attr_text = " ".join(
        attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    return {
        token.lower() for token in _NAME_PART.findall(_STATE_CLASS.sub("", attr_text))
    }
