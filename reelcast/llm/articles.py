"""Article extraction: select a page's main-content slots using the wrapper induced for its host.

Literals are template text. The article consists of the headline, the container with most of the slot
text, and the prose that continues from it. Reader comments are repeated entries with author lines at
the end of the article, and a sidebar is an adjacent container with a fixed caption. Class names are
used only where the structure is ambiguous, such as deciding whether a single variable line among the
paragraphs is an advert.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

from reelcast.llm.html_tokens import (
    BOILERPLATE,
    HEADINGS,
    LINK,
    PARAGRAPHS,
    SUSPECTED_BOILERPLATE,
    TEXT,
    tag_from_label,
)
from reelcast.llm.wrappers import GROUP_LABEL, Pattern

# Text counts as template if it appears unchanged on at least this many distinct pages and half of its host's pages.
MIN_TEMPLATE_PAGES = 3
DOMINANT_FRACTION = 0.6
# A container that is empty on more than this fraction of its pages is assumed to hold user-generated content.
EMPTY_FRACTION = 0.05

_MAIN_CONTENT_TAGS = frozenset({"article", "main"})
_LIST_TAGS = frozenset({"ul", "ol"})
_BODY_TEXT_TAGS = PARAGRAPHS - {"td"} | _LIST_TAGS | {"dl", TEXT, LINK}
_CAPTION_TAGS = HEADINGS | {"caption", "dt", "summary", "td", "th"}


@dataclass(slots=True, eq=False)
class _Region:
    """A page subtree, with its pattern (`own`) and the matching wrapper node (`known`).

    `weight` is the length of its variable, non-link text, averaged over the host's pages, and `prose`
    is the same excluding headings. `tags` holds the tags enclosing that text, plus any
    `_MAIN_CONTENT_TAGS`. `caption` is the tag of its first text, if that is template text.
    """

    own: Pattern
    known: Pattern
    tag: str
    repeats: bool = False
    in_marked: bool = False
    in_furniture: bool = False
    parts: list[_Region] = field(default_factory=list)
    weight: int = 0
    prose: int = 0
    tags: frozenset[str] = frozenset()
    caption: str | None = None

    @property
    def is_suspect(self) -> bool:
        return self.own.label.endswith(SUSPECTED_BOILERPLATE)

    @property
    def is_marked(self) -> bool:
        return not _MAIN_CONTENT_TAGS.isdisjoint(self.tags)

    def find(self, tags: frozenset[str] | set[str]) -> list[_Region]:
        regions = [self]
        for region in regions:
            regions += [] if region.tag in tags else region.parts
        return [region for region in regions if region.tag in tags]


def find_article_blocks(page: Pattern, wrapper: Pattern) -> list[int]:
    """Return the indices of the text blocks in the page's article, in ascending order."""
    candidates = list(_iter_article_regions(_match_wrapper(page, wrapper)))
    remaining_prose = sum(region.prose for region in candidates)
    is_trailing = True
    article_blocks = set()
    caption_blocks = set()
    stack = [(region, region) for region in candidates]
    while stack:
        region, parent = stack.pop()
        is_body = (
            region.prose == remaining_prose > 0
            and region.known.n_chars >= DOMINANT_FRACTION * parent.known.n_chars
        )
        if (
            region is not parent
            and not is_body
            and (
                region.is_suspect
                or (is_trailing and _is_comment_thread(region, parent))
            )
        ):
            remaining_prose -= region.prose
            stack += [(headline, headline) for headline in region.find({"h1"})]
        elif region.own.blocks and region.caption:
            caption_blocks.update(
                region.own.blocks if parent.tag in _CAPTION_TAGS else []
            )
        elif region.own.blocks:
            article_blocks.update(region.own.blocks)
            is_trailing = is_trailing and not (region.weight and parent.tag == "p")
        elif region.weight or region.tag in PARAGRAPHS | _MAIN_CONTENT_TAGS | {
            "header",
            "thead",
            "tr",
        }:
            stack += [(child, region) for child in region.parts]
    # A template caption still belongs to the article if it appears between the article's slots.
    first_block = min(article_blocks, default=0)
    for block_idx in sorted(caption_blocks, reverse=True):
        if block_idx > first_block and block_idx + 1 in article_blocks:
            article_blocks.add(block_idx)
    return sorted(article_blocks)


def _match_wrapper(page: Pattern, wrapper: Pattern) -> _Region:
    """Match a page to its wrapper, compute slot weights, and prune boilerplate."""
    regions = [_Region(page, wrapper, page.label)]
    for region in filter(lambda region: region.own.parts, regions):
        pairs = deque(
            (*pair, False)
            for pair in region.known.match(region.own.parts, wrapper.n_pages)
        )
        while pairs:
            wrapper_node, page_node, in_group = pairs.popleft()
            if page_node.label == GROUP_LABEL:
                pairs.extendleft(
                    (*pair, True)
                    for pair in reversed(
                        wrapper_node.match(page_node.parts, wrapper.n_pages)
                    )
                )
            else:
                context_flags = (
                    region.in_marked or region.tag in _MAIN_CONTENT_TAGS,
                    region.in_furniture or page_node.label.endswith(BOILERPLATE),
                )
                region.parts.append(
                    _Region(
                        page_node,
                        wrapper_node,
                        tag_from_label(page_node.label),
                        in_group or wrapper_node.repeated,
                        *context_flags,
                    )
                )
        regions += region.parts
    page_weight = _compute_slot_weight(
        [region for region in regions if region.tag == TEXT], wrapper.n_pages
    )
    for region in reversed(regions):
        if not region.own.blocks:
            _aggregate_region_stats(region)
        # A form or an unclosed menu may wrap the whole page.
        has_article = (
            "p" in region.tags
            and ("h1" in region.tags or region.is_marked)
            and region.tag != "aside"
        )
        if region.own.label.endswith(BOILERPLATE) and not (
            has_article and 2 * region.weight > page_weight
        ):
            region.parts = _find_headlines(region) if region.tag == "header" else []
            _aggregate_region_stats(region)
    return regions[0]


def _compute_slot_weight(texts: list[_Region], n_host_pages: int) -> int:
    """Classify text regions in place as template or slots, and return their total weight.

    Text shared by most pages also counts as template, unless most pages are duplicates of this one.
    """
    min_pages = max(MIN_TEMPLATE_PAGES, n_host_pages / 2)
    slots = []
    majority_texts = []
    for text in texts:
        page_node, wrapper_node = text.own, text.known
        if (
            wrapper_node.literal == page_node.literal is not None
            and wrapper_node.article is None
            and wrapper_node.n_pages >= min_pages
        ):
            text.caption = TEXT
        else:
            text.weight = text.prose = -(-wrapper_node.n_chars // wrapper_node.n_pages)
            (
                majority_texts
                if wrapper_node.usual == page_node.literal
                and wrapper_node.lead >= min_pages
                else slots
            ).append(text)
    majority_weight, slot_weight = (
        sum(region.weight for region in group if not region.in_furniture)
        for group in (majority_texts, slots)
    )
    for text in majority_texts if majority_weight < slot_weight else []:
        text.weight, text.prose, text.caption = 0, 0, TEXT
    return sum(text.weight for text in texts)


def _aggregate_region_stats(region: _Region) -> None:
    children = region.parts
    region.weight = sum([child.weight for child in children])
    region.prose = (
        0 if region.tag in HEADINGS else sum([child.prose for child in children])
    )
    own_tag = [region.tag] if region.weight or region.tag in _MAIN_CONTENT_TAGS else []
    region.tags = frozenset(own_tag).union(*[child.tags for child in children])
    caption = next(
        (child.caption for child in children if child.caption or child.weight), None
    )
    region.caption = region.tag if caption == TEXT else caption


def _find_headlines(header: _Region) -> list[_Region]:
    """Return all headings of an article header or, for any other header, the `h1` titles that vary across pages."""
    if header.in_marked:
        return header.find(HEADINGS)
    return [
        title
        for title in header.find({"h1"})
        if any(child.known.literal is None for child in title.parts)
    ]


def _iter_article_regions(region: _Region) -> Iterator[_Region]:
    """Descend to the main text container and yield it with the related siblings at each level, in document order."""
    trailing_regions = []
    is_page_root = True
    in_article_container = False
    while region.tag != "article" and region.tag not in _BODY_TEXT_TAGS:
        children = region.parts
        content_indices = [
            i for i, child in enumerate(children) if child.weight or child.is_marked
        ]
        if not content_indices:
            break
        headline_idx, body_idx = _locate_headline_and_body(region, content_indices)
        if children[body_idx].tag in _BODY_TEXT_TAGS and not is_page_root:
            break
        in_article_container = in_article_container or (
            headline_idx not in (None, body_idx) and not is_page_root
        )
        start = body_idx if headline_idx is None else headline_idx
        # Sibling table cells are separate columns, and main-content tags explicitly exclude whatever is outside them.
        is_standalone = children[body_idx].is_marked or (
            region.tag == "tr" and not HEADINGS.isdisjoint(children[body_idx].tags)
        )
        if not is_standalone:
            preceding = _continuation_siblings(
                region, children[:start][::-1], children[body_idx], in_article_container
            )
            yield from (
                child
                for child in preceding[::-1]
                if headline_idx is None or _are_same_kind(child, children[headline_idx])
            )
            trailing_regions += _continuation_siblings(
                region,
                children[body_idx + 1 :],
                children[body_idx],
                in_article_container,
            )[::-1]
        for child in children[start:body_idx]:
            yield from child.find({"h1"}) if child.is_suspect else [child]
        region = children[body_idx]
        is_page_root = is_page_root and len(children) == 1
    yield from [region, *trailing_regions[::-1]]


def _locate_headline_and_body(
    region: _Region, content_indices: list[int]
) -> tuple[int | None, int]:
    """Return the indices of the child with the headline (None if absent) and the child with most of the article."""
    children = region.parts

    def score_headline(i: int) -> tuple:
        child = children[i]
        return child.is_marked, not child.is_suspect, child.prose > 0

    headline_idx = max(
        (i for i in content_indices if "h1" in children[i].tags),
        key=score_headline,
        default=None,
    )
    headline_has_body = headline_idx is not None and "p" in children[headline_idx].tags
    if headline_idx is not None and (
        children[headline_idx].is_marked or (headline_has_body and region.tag == "tr")
    ):
        return headline_idx, headline_idx
    body_text_weight = sum(
        child.prose for child in children if child.tag in _BODY_TEXT_TAGS
    )

    def score_body(i: int) -> tuple:
        child = children[i]
        is_likely_boilerplate = i != headline_idx and (
            child.is_suspect
            and not child.is_marked
            or _is_comment_thread(child, region)
        )
        prose = (
            body_text_weight
            if child.tag in _BODY_TEXT_TAGS and child.prose
            else child.prose
        )
        return (
            prose > 0 or child.is_marked,
            not is_likely_boilerplate,
            child.is_marked and not headline_has_body,
            prose,
        )

    if headline_idx is None:
        return headline_idx, max(content_indices, key=score_body)
    prose_start = next(
        (i for i in content_indices if i >= headline_idx and children[i].prose),
        headline_idx,
    )
    end = next(
        (
            i
            for i in range(prose_start + 1, len(children))
            if _is_comment_thread(children[i], region)
        ),
        len(children),
    )
    return headline_idx, max(
        (i for i in content_indices if headline_idx <= i < end), key=score_body
    )


def _continuation_siblings(
    region: _Region, siblings: list[_Region], body: _Region, in_article_container: bool
) -> list[_Region]:
    """Return the siblings that continue the article, given those on one side of `body`, nearest first."""
    is_body_dominant = (
        body.tag in _BODY_TEXT_TAGS or body.weight >= DOMINANT_FRACTION * region.weight
    )
    continuations, is_adjacent = [], True
    for sibling in siblings:
        if _is_comment_thread(sibling, region):
            break
        if sibling.is_suspect:
            is_continuation = False
        elif sibling.tag in PARAGRAPHS - {"td"} or _are_same_kind(sibling, body):
            is_continuation = True
        elif sibling.caption or (
            sibling.tag not in _LIST_TAGS
            and _entries(sibling)
            and _LIST_TAGS & sibling.tags
        ):
            # A fixed caption or a list in its own container may indicate either a section or a sidebar.
            is_continuation = (
                sibling.caption == "h2" or sibling.tag == "section"
            ) + in_article_container + (not is_body_dominant) >= 2
        else:
            is_continuation = is_adjacent or not PARAGRAPHS.isdisjoint(sibling.tags)
        continuations += [sibling] * is_continuation
        is_adjacent = (
            is_continuation
            and sibling.weight > 0
            or is_adjacent
            and not sibling.own.n_chars
        )
    return continuations


def _are_same_kind(region: _Region, other: _Region) -> bool:
    """Check whether two siblings are both body text, both sections, or containers with the same label or caption tag."""
    if region.tag in _BODY_TEXT_TAGS or other.tag in _BODY_TEXT_TAGS:
        return region.tag in _BODY_TEXT_TAGS - {LINK} and other.tag in _BODY_TEXT_TAGS
    is_same_kind = (
        region.tag == other.tag == "section"
        or region.own.label == other.own.label != region.tag
    )
    return is_same_kind or region.caption == other.caption is not None


def _is_comment_thread(region: _Region, parent: _Region) -> bool:
    """Check whether a region holds reader comments.

    Comments are entries that are missing on some pages, or that have author lines and are separated from the article.
    """
    if region.tag in PARAGRAPHS or region.own.blocks:
        return False
    may_be_empty = (
        0 < region.known.n_filled < (1 - EMPTY_FRACTION) * region.known.n_pages
    )
    if not region.prose:
        return may_be_empty and region.caption in HEADINGS
    entries = _entries(region)
    if not entries or not all(_has_author_line(entry) for entry in entries):
        return (
            may_be_empty
            and bool(entries)
            and all(HEADINGS.isdisjoint(entry.tags) for entry in entries)
        )
    if region in entries or region.tag in _LIST_TAGS:
        preceding = parent.parts[: parent.parts.index(region)][-1:]
        return may_be_empty or any(
            sibling.tag in HEADINGS and sibling.caption for sibling in preceding
        )
    return (
        may_be_empty
        or bool(region.caption)
        or all(HEADINGS.isdisjoint(entry.tags) for entry in entries)
    )


def _entries(region: _Region) -> list[_Region]:
    """Return the repeated containers, at any depth, that share a label and hold all of the region's prose."""
    containers = [region]
    while not any(
        container.repeats and container.tag in ("article", "div", "li")
        for container in containers
    ):
        if len(containers) != 1:
            return []
        containers = [child for child in containers[0].parts if child.prose]
    return (
        containers
        if len({container.own.label for container in containers}) == 1
        else []
    )


def _has_author_line(entry: _Region) -> bool:
    """Check whether an entry has an author line separate from its longer text. The name must vary across pages."""
    while len(lines := [child for child in entry.parts if child.own.n_chars]) == 1:
        (entry,) = lines

    def is_author_line(line: _Region) -> bool:
        has_byline_markup = line.own.label != "p" and line.tag not in _LIST_TAGS | {
            "h1",
            "h2",
            "h3",
        }
        varies = all(
            text.known.opening is None or text.known.n_pages == 1
            for text in line.find({TEXT})
        )
        return (
            has_byline_markup
            and varies
            and 2 * line.known.n_chars < entry.known.n_chars
        )

    has_text = any(
        line.prose and line.tag not in _LIST_TAGS and not is_author_line(line)
        for line in lines
    )
    return has_text and (
        is_author_line(lines[0])
        or is_author_line(lines[-1])
        and lines[0].tag not in HEADINGS
    )
