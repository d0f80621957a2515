"""Extract raw text from an HTML page. This is the only per-row work that runs in Python.

Spark has no built-in for parsing nested, real-world HTML, so this module only resolves element
boundaries. Casting, validation and joins are left to Spark. The module is pickled by value for
the executors and therefore imports nothing from this package.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from html import unescape
from itertools import accumulate, islice
from typing import NamedTuple
from zlib import crc32

# Increment when an extractor's output changes for the same page, to invalidate stored results.
READER_VERSION = 1

_REST_OF_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""(<(?:
        /[^>]*+>?
      | !--.*?(?:-->|\Z)
      | [sS](?i:cript)(?=[\s/>]){_REST_OF_TAG}.*?(?:</(?i:script)\s*>|\Z)
      | [sS](?i:tyle)(?=[\s/>]){_REST_OF_TAG}.*?(?:</(?i:style)\s*>|\Z)
      | [a-zA-Z]{_REST_OF_TAG}
      | [!?][^>]*+>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_REST_OF_TAG})")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{600,};?")

# HTML void elements, plus script and style, whose content is tokenized as part of the tag.
_CHILDLESS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)
_OPENS, _CLOSES, _STANDS_ALONE = range(3)

# Nested matches duplicate text, so a small page can expand to terabytes. To fit in a row, a list
# may exceed its page's length by at most this many characters, including per-item overhead.
LIST_LIMIT = 64_000_000
_ITEM_SIZE = 16
# Field rules only index the first few items of a list or search it for short values.
_LEADING_ITEMS = 16
_SHORT_ITEM = 64
# An element with at most this many inner tags is one text block, e.g. a title with emphasis.
_INLINE_TAGS = 8

# Start and end offsets into a page's text content.
_Span = tuple[int, int]

# Pages of a site repeat the same short tags, so parsed tags are cached. The cache is kept small
# because most entries are one-off images and links, and it persists across tasks on a worker.
_tag_cache: dict[str, tuple] = {}
_MOST_KNOWN_TAGS = 5_000


def _decode_entities(raw: str) -> str:
    """Decode HTML entities. Numeric references too long for ``unescape`` are treated as invalid."""
    return unescape(_OVERLONG_ENTITY.sub("\ufffd", raw))


def _parse_tag(markup: str) -> tuple[int, str, dict[str, str], frozenset[str]]:
    """Parse a tag into (type, name, attributes, classes). Comments and truncated tags have no name."""
    tag = (_STANDS_ALONE, "", {}, frozenset())
    match = _TAG.match(markup)
    if match and match[0].endswith(">"):
        slash = match[1]
        name = match[2].lower()
        rest = match[3]
        attrs = {
            key.lower(): _decode_entities("".join(value))
            for key, *value in _ATTRIBUTE.findall(rest)
        }
        # A trailing slash makes the tag self-closing unless it is part of an unquoted value.
        is_self_closing = rest.endswith("/>") and _ATTRIBUTE.sub(" ", rest).endswith(
            "/>"
        )
        tag_type = _STANDS_ALONE if is_self_closing or name in _CHILDLESS else _OPENS
        classes = frozenset(attrs.get("class", "").split())
        tag = (
            (_CLOSES, name, {}, frozenset())
            if slash
            else (tag_type, name, attrs, classes)
        )
    if len(_tag_cache) >= _MOST_KNOWN_TAGS:
        _tag_cache.clear()
    if len(markup) < 200:
        _tag_cache[markup] = tag
    return tag


def _parse_text_node(raw: str) -> str:
    """Decode a text node's entities, collapsing a whitespace-only node to one newline or space."""
    text = _decode_entities(raw) if "&" in raw else raw
    if not text or text.strip(" \t\n\r\f"):
        return text
    return "\n" if "\n" in text else " "


class _LazyTexts(NamedTuple):
    """A lazy list of strings. ``stretches`` are index ranges into ``spans`` and may overlap.

    ``before`` holds prefix sums: ``before[i]`` is the total size of ``spans[:i]``.
    """

    content: str
    spans: list[_Span]
    before: list[int]
    stretches: list[range]

    def size(self) -> int:
        return sum(
            self.before[indices.stop] - self.before[indices.start]
            for indices in self.stretches
        )

    def items(self) -> Iterator[str]:
        for indices in self.stretches:
            for start, end in self.spans[indices.start : indices.stop]:
                yield self.content[start:end]

    def abridged(self) -> list[str]:
        """Return only what the field rules need: the leading items and distinct short items."""
        short_items, next_index = {}, 0
        for indices in self.stretches:
            for start, end in self.spans[max(indices.start, next_index) : indices.stop]:
                if end - start <= _SHORT_ITEM:
                    short_items[self.content[start:end]] = None
            next_index = max(next_index, indices.stop)
        leading_items = list(islice(self.items(), _LEADING_ITEMS))
        return leading_items + [
            text for text in short_items if text not in leading_items
        ]


class _ParsedPage:
    """A page's parsed tags and text ``content``. Elements are identified by their start tag index.

    ``before[i]`` is the content offset of tag ``i``, and ``ends[i]`` is the index of the tag that
    ends element ``i``. This gives sizes and containment without materializing strings. Unclosed
    elements end with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self._pieces = _MARKUP.split(html)
        self._nodes = [raw and _parse_text_node(raw) for raw in self._pieces[::2]]
        self.content, self.before = "".join(self._nodes), list(
            accumulate(map(len, self._nodes))
        )
        self.tags = [
            _tag_cache.get(tag) or _parse_tag(tag) for tag in self._pieces[1::2]
        ]
        self.ends = ends = [len(self.tags)] * len(self.tags)
        self.classes = classes = defaultdict(list)
        open_elements, open_counts = [], defaultdict(int)
        for index, (tag_type, name, _, tokens) in enumerate(self.tags):
            for token in tokens:
                classes[token].append(index)
            if tag_type == _OPENS:
                open_elements.append((name, index))
                open_counts[name] += 1
                continue
            ends[index] = index
            while tag_type == _CLOSES and open_counts[name]:
                closed_name, closed_index = open_elements.pop()
                open_counts[closed_name] -= 1
                ends[closed_index] = index
                if closed_name == name:
                    break

    def attribute(self, element: int, name: str) -> str | None:
        return self.tags[element][2].get(name)

    def with_class(self, token: str, extra_token: str | None = None) -> list[int]:
        elements = self.classes.get(token, [])
        return (
            [i for i in elements if extra_token in self.tags[i][3]]
            if extra_token
            else elements
        )

    def with_id(self, element_id: str) -> int | None:
        return next(
            (i for i, tag in enumerate(self.tags) if tag[2].get("id") == element_id),
            None,
        )

    def named(self, name: str) -> list[int]:
        return [
            i for i, tag in enumerate(self.tags) if tag[1] == name and tag[0] != _CLOSES
        ]

    def mentioning(self, substring: str, elements: list[int]) -> list[int]:
        """Return the ``elements`` whose start tag or inner HTML contains ``substring``."""
        match_indices = [
            index for index, segment in enumerate(self._pieces) if substring in segment
        ]
        return [
            i
            for i in elements
            if _find_indices_between(match_indices, 2 * i, 2 * self.ends[i] + 1)
        ]

    def within(self, parent: int, elements: list[int]) -> range:
        """Return the index range of the sorted ``elements`` that are descendants of ``parent``."""
        return _find_indices_between(elements, parent, self.ends[parent])

    def spans(self, elements: list[int]) -> list[_Span]:
        return [
            (self.before[element], self.before[self.ends[element]])
            for element in elements
        ]

    def child_spans(self, parents: list[int]) -> Iterator[_Span]:
        """Yield the span of each direct child node, including text nodes and comments."""
        offsets = self.before
        for parent in parents:
            index, end = parent + 1, self.ends[parent]
            while index <= end:
                if offsets[index - 1] < offsets[index]:
                    yield offsets[index - 1], offsets[index]
                if index == end:
                    break
                if self.tags[index][0] != _CLOSES:
                    yield offsets[index], offsets[self.ends[index]]
                index = self.ends[index] + 1

    def stripped(self, spans: Iterable[_Span]) -> Iterator[_Span]:
        """Yield each span with leading and trailing whitespace excluded."""
        content = self.content
        for start, end in spans:
            if start < end and (content[start].isspace() or content[end - 1].isspace()):
                starts, ends = self._visible
                first = bisect_left(starts, start)
                last = bisect_right(ends, end) - 1
                start, end = (
                    (starts[first], ends[last]) if first <= last else (start, start)
                )
            yield start, end

    def text(self, element: int) -> str:
        return self.content[
            self.before[element] : self.before[self.ends[element]]
        ].strip()

    def texts(
        self, spans: Iterable[_Span], stretches: list[range] | None = None
    ) -> _LazyTexts:
        spans = list(spans)
        prefix_sums = [0, *accumulate(end - start + _ITEM_SIZE for start, end in spans)]
        stretches = [range(len(spans))] if stretches is None else stretches
        return _LazyTexts(self.content, spans, prefix_sums, stretches)

    @cached_property
    def _visible(self) -> tuple[list[int], list[int]]:
        """Start and end offsets of non-blank text nodes, excluding surrounding whitespace."""
        nodes = [
            (text, end) for text, end in zip(self._nodes, self.before) if text.strip()
        ]
        starts = [end - len(text.lstrip()) for text, end in nodes]
        return starts, [end - len(text) + len(text.rstrip()) for text, end in nodes]


def _find_indices_between(sorted_values: list[int], low: int, high: int) -> range:
    """Return the index range of ``sorted_values`` strictly between ``low`` and ``high``."""
    start = bisect_right(sorted_values, low)
    return range(start, bisect_left(sorted_values, high, start))


def detail_texts(html: str) -> dict:
    """Extract the text fragments used by the field rules from a listing's detail page.

    Lists too large for a row are truncated and named in ``oversized``. Other values are unaffected.
    """
    page = _ParsedPage(html)

    def get_first_text(token: str) -> str | None:
        return next(map(page.text, page.with_class(token)), None)

    paragraphs = page.named("p")
    available_facilities = page.mentioning("available", paragraphs)
    rows = page.with_class("property-description-row", "flexbox")
    list_fields = {
        "facts": page.texts(page.stripped(page.spans(page.with_class("colswidth20")))),
        "desc_items": page.texts(
            page.stripped(page.spans(paragraphs)),
            [page.within(row, paragraphs) for row in rows],
        ),
        "room_nodes": page.texts(
            page.stripped(page.child_spans(page.with_class("available")))
        ),
        "facilities": page.texts(
            page.spans(available_facilities),
            [
                page.within(parent, available_facilities)
                for parent in page.with_class("flexbox-wrap")
            ],
        ),
    }
    fragments = {
        "title": get_first_text("name"),
        "code": get_first_text("code"),
        "price_text": get_first_text("regular-price"),
    }
    for name, texts in list_fields.items():
        if texts.size() <= LIST_LIMIT + len(html):
            fragments[name] = list(texts.items())
        else:
            fragments[name] = texts.abridged()
            fragments.setdefault("oversized", []).append(name)
    return fragments


def index_texts(html: str) -> dict:
    """Extract the pagination label before "Next" and each card's link (None if missing).

    If the links are too large for a row, the page counts as unparseable and is a gap in its run.
    """
    page, label, hrefs = _ParsedPage(html), None, None
    if (pagination := page.with_id("pagination")) is not None:
        items = [
            item for item in page.with_class("page-item") if page.tags[item][1] == "li"
        ]
        item_indices = page.within(pagination, items)
        label = page.text(items[item_indices[-2]]) if len(item_indices) > 1 else None
    if (results := page.with_id("box")) is not None:
        cards = page.with_class("property-item", "box")
        links = page.named("a")
        link_ranges = (
            page.within(cards[i], links) for i in page.within(results, cards)
        )
        hrefs = [
            page.attribute(links[indices[0]], "href") if indices else None
            for indices in link_ranges
        ]
        if sum(map(len, filter(None, hrefs))) > LIST_LIMIT + len(html):
            hrefs = None
    return {"last_page_label": label, "hrefs": hrefs}


def class_tokens(html: str) -> dict:
    """Return the distinct CSS class tokens of a page."""
    return {"class_tokens": list(_ParsedPage(html).classes)}


def text_slots(html: str) -> dict:
    """Extract every candidate text list for the field rules, along with its selector.

    If the lists do not all fit in one row, the largest are replaced with None.
    """
    page, texts_by_selector = _ParsedPage(html), {}
    paragraphs = page.named("p")
    paragraph_texts = page.texts(page.spans(paragraphs))
    for token, elements in page.classes.items():
        paragraph_ranges = [page.within(parent, paragraphs) for parent in elements]
        texts_by_selector[f".{token}"] = page.texts(page.spans(elements))
        texts_by_selector[f".{token} p"] = paragraph_texts._replace(
            stretches=paragraph_ranges
        )
        texts_by_selector[f".{token} > node"] = page.texts(page.child_spans(elements))
    slots = []
    remaining_chars = LIST_LIMIT + len(html)
    for size, selector in sorted(
        (texts.size(), selector) for selector, texts in texts_by_selector.items()
    ):
        remaining_chars -= size
        items = (
            list(texts_by_selector[selector].items()) if remaining_chars >= 0 else None
        )
        slots.append({"selector": selector, "items": items})
    return {"slots": slots}


def extract_text_blocks(html: str) -> dict:
    """Extract text blocks in document order, with checksums of their two nearest ancestors.

    ``tags`` hashes the ancestors' tag names and ``classes`` hashes their class tokens.
    ``nth_of_tag`` is the block's 1-based position per ``tags``, and ``nth_of_class`` per both keys.
    """
    page = _ParsedPage(html)
    blocks = []
    offset = 0
    counts = defaultdict(int)
    ancestors = [(None, 0, 0)] * 2
    for index, end in enumerate(page.before):
        while ancestors[-1][0] is not None and page.ends[ancestors[-1][0]] < index:
            ancestors.pop()
        (_, *outer_hashes), (element, *inner_hashes) = ancestors[-2:]
        if text := page.content[offset:end].strip():
            if element is not None and page.ends[element] - element - 1 <= _INLINE_TAGS:
                text = page.text(element)
                end = page.before[page.ends[element]]
            tags, classes = (
                f"{outer:x}>{inner:x}"
                for outer, inner in zip(outer_hashes, inner_hashes)
            )
            counts[tags] += 1
            counts[tags, classes] += 1
            ranks = {"nth_of_tag": counts[tags], "nth_of_class": counts[tags, classes]}
            blocks.append({"tags": tags, "classes": classes, **ranks, "text": text})
        offset = max(offset, end)
        if index < len(page.tags) and page.tags[index][0] == _OPENS:
            _, name, _, tokens = page.tags[index]
            ancestors.append(
                (index, crc32(name.encode()), crc32(" ".join(sorted(tokens)).encode()))
            )
    return {"blocks": blocks}
