"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialized from one page and generalized with each additional page. A text mismatch
turns a literal into a slot. A tag mismatch makes the unmatched part optional, or repeated if it
repeats the preceding part. Wrappers merge with each other the same way they merge with pages, so
each task can infer a partial wrapper from its own pages.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

import xxhash

from reelcast.llm.html_tokens import (
    BOILERPLATE,
    HEADINGS,
    PAGE,
    Element,
    tag_from_label,
)

GROUP_LABEL = "#group"
# A part is rare if it occurs on less than this fraction of pages. Matching ignores a wrapper's rare parts and
# evaluates the page's own parts in place instead. Each element retains only its most frequent rare parts, in case
# they become common later, which bounds the size of the wrapper.
RARE_FRACTION = 0.25
MAX_RARE_PARTS = 12

_GET_PATTERN_STATS = attrgetter(
    *"article literal opening n_chars n_pages n_filled optional repeated usual lead".split()
)
_REPETITION = re.compile(r"(..+?)\1+", re.DOTALL)


@dataclass(slots=True, eq=False)
class Pattern:
    """An element, sibling group (`GROUP_LABEL`) or text node, with statistics over the `n_pages` it matched.

    `literal` is the text digest if all matches had the same text; otherwise it is None and the node is a slot.
    `opening` is like `literal`, but considers only the first match on each page.
    `article` is the digest of a page's longest block, provided it is identical on all matched pages.
    `n_filled` counts the pages on which the node contained text other than headings and boilerplate.
    `usual` is the digest of the majority text, if there is one, and `lead` is a lower bound on its margin in pages.
    `blocks` lists the indices of the text blocks that the node covers in a single-page pattern.

    All methods are iterative, since page nesting can exceed Python's recursion limit.
    """

    label: str
    parts: list[Pattern]
    article: int | None
    literal: int | None = None
    opening: int | None = None
    n_chars: int = 0
    n_pages: int = 1
    n_filled: int = 1
    optional: bool = False
    repeated: bool = False
    usual: int | None = None
    lead: int = 0
    blocks: list[int] = field(default_factory=list)

    @classmethod
    def of_page(cls, page: Element, blocks: list[str]) -> Pattern:
        """Build the most specific pattern for a page, collapsing repetitions."""
        elements = [page]
        patterns = {}
        article_digest = _digest(max(blocks, key=len, default=""))
        for element in elements:
            elements += element.children
        for element in reversed(elements):
            if element.block is None:
                pattern = _build_element_pattern(
                    element.label,
                    [patterns.pop(id(child)) for child in element.children],
                    article_digest,
                )
            else:
                digest = _digest(blocks[element.block])
                n_chars = len(blocks[element.block])
                pattern = cls(
                    element.label,
                    [],
                    article_digest,
                    digest,
                    digest,
                    n_chars,
                    usual=digest,
                    lead=1,
                    blocks=[element.block],
                )
            patterns[id(element)] = pattern
        return patterns[id(page)]

    @classmethod
    def from_json(cls, text: str) -> Pattern:
        """Deserialize a pattern written by `to_json`."""
        rows, child_offset = json.loads(text), 1
        patterns = [cls(label, [], *stats) for label, _, *stats in rows]
        for pattern, (_, n_parts, *_) in zip(patterns, rows):
            pattern.parts = patterns[
                child_offset : (child_offset := child_offset + n_parts)
            ]
        return patterns[0]

    def to_json(self) -> str:
        """Serialize each node's label, child count and statistics in breadth-first order."""
        patterns = [self]
        for pattern in patterns:
            patterns += pattern.parts
        return json.dumps(
            [
                (node.label, len(node.parts), *_GET_PATTERN_STATS(node))
                for node in patterns
            ],
            separators=(",", ":"),
        )

    def expression(self) -> str:
        """Render the pattern as a regex over tokens, such as `<ul>(<li>#text</>)+</>`; `=` marks a literal."""
        fragments, stack = [], [self]
        while stack:
            if isinstance(part := stack.pop(), str):
                fragments.append(part)
                continue
            if not part.label.startswith("#"):
                start, end = f"<{part.label}>", "</>"
            else:
                start = (
                    ""
                    if part.label in (GROUP_LABEL, PAGE)
                    else part.label + "=" * (part.literal is not None)
                )
                end = ""
            quantifier = ("", ")?", ")+", ")*")[part.optional + 2 * part.repeated]
            fragments.append("(" * bool(quantifier) + start)
            stack += [end + quantifier, *reversed(part.parts)]
        return "".join(fragments)

    def absorb(
        self, other: Pattern, same_page: bool = False, vote: bool = True
    ) -> Pattern:
        """Generalize this pattern in place to cover `other` and return self. `other` must not be reused afterwards.

        The majority vote for `usual` depends on merge order. If `vote` is False, `usual` is set only for literals.
        """
        pairs = [(self, other)]
        for target, source in pairs:
            target._add_figures(source, same_page, vote)
            if target.parts or source.parts:
                aligned = list(align(target.parts, source.parts))
                for left, right in aligned:
                    if left and right:
                        pairs.append((left, right))
                    else:
                        (left or right).optional = True
                target.parts = [left or right for left, right in aligned]
        for target, _ in pairs:
            if len(target.parts) > MAX_RARE_PARTS and target.label != GROUP_LABEL:
                rare_parts = [
                    part for part in target.parts if part.is_rare(self.n_pages)
                ]
                pruned = set(
                    sorted(rare_parts, key=attrgetter("n_pages"))[:-MAX_RARE_PARTS]
                )
                target.parts = [part for part in target.parts if part not in pruned]
        return self

    def is_rare(self, n_pages: int) -> bool:
        """Return whether this part occurs on less than `RARE_FRACTION` of `n_pages` pages."""
        return self.n_pages < RARE_FRACTION * n_pages

    def match(
        self, page_parts: list[Pattern], n_pages: int
    ) -> list[tuple[Pattern, Pattern]]:
        """Return `(wrapper part, page part)` pairs. A page part with a missing or rare match is paired with itself."""
        aligned = [
            (part, page_part)
            for part, page_part in align(self.parts, page_parts)
            if page_part
        ]
        return [
            (page_part if part is None or part.is_rare(n_pages) else part, page_part)
            for part, page_part in aligned
        ]

    def outline(self) -> tuple:
        """Return the label and child labels, which distinguish elements that have the same tag and no class."""
        if self.label == GROUP_LABEL:
            return tuple(part.label for part in self.parts)
        return self.label, frozenset(part.label for part in self.parts)

    def kind(self) -> tuple | str:
        """Return the key that two patterns must share to be aligned."""
        return self.outline() if self.label == GROUP_LABEL else self.label

    def _add_figures(self, other: Pattern, same_page: bool, vote: bool) -> None:
        self.optional, self.repeated = (
            self.optional or other.optional,
            self.repeated or other.repeated,
        )
        self.literal = self.literal if self.literal == other.literal else None
        self.article = self.article if self.article == other.article else None
        self.n_chars += other.n_chars
        if same_page:
            self.n_filled = max(self.n_filled, other.n_filled)
            self.blocks += other.blocks
        else:
            self.n_pages, self.n_filled = (
                self.n_pages + other.n_pages,
                self.n_filled + other.n_filled,
            )
            self.opening = self.opening if self.opening == other.opening else None
        if same_page or not vote:
            self.usual, self.lead = self.literal, self.n_pages * (
                self.literal is not None
            )
        elif self.usual == other.usual:
            self.lead += other.lead
        else:
            self.usual, self.lead = (
                self.usual if self.lead > other.lead else other.usual
            ), abs(self.lead - other.lead)


def align(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Align two sequences, using the parts found on most pages as anchors if they agree on both sides."""
    if list(map(Pattern.kind, left)) == list(map(Pattern.kind, right)):
        yield from zip(left, right)
        return
    left_anchors = _find_common_indices(left)
    right_anchors = _find_common_indices(right)
    i = 0
    j = 0
    if [left[index].kind() for index in left_anchors] == [
        right[index].kind() for index in right_anchors
    ]:
        for left_anchor, right_anchor in zip(left_anchors, right_anchors):
            yield from _align_greedily(left[i:left_anchor], right[j:right_anchor])
            yield left[left_anchor], right[right_anchor]
            i, j = left_anchor + 1, right_anchor + 1
    yield from _align_greedily(left[i:], right[j:])


def _find_common_indices(parts: list[Pattern]) -> list[int]:
    max_pages = max((part.n_pages for part in parts), default=0)
    return [index for index, part in enumerate(parts) if 2 * part.n_pages > max_pages]


def _align_greedily(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Align two sequences greedily. On a mismatch, look ahead in each for the other's token and skip to it."""
    left, right = _group_matching_runs(left, right), _group_matching_runs(right, left)
    lookups = [
        (_PatternIndex(left, key), _PatternIndex(right, key))
        for key in (Pattern.outline, Pattern.kind)
    ]
    i = j = 0
    while i < len(left) and j < len(right):
        for left_lookup, right_lookup in lookups:
            skip_left, skip_right = left_lookup.distance(
                right[j], i
            ), right_lookup.distance(left[i], j)
            if skip_left is not None or skip_right is not None:
                break
        # Prefer skipping left tokens while enough remain, so the wrapper does not grow with every page.
        left_surplus = (len(left) - i) - (len(right) - j)
        if skip_left is not None and (
            skip_right is None or skip_left <= max(skip_right, left_surplus)
        ):
            yield from ((part, None) for part in left[i : i + skip_left])
            i += skip_left
        elif skip_right is not None:
            yield None, right[j]
            j += 1
            continue
        else:
            yield from [(left[i], None), (None, right[j])]
            i, j = i + 1, j + 1
            continue
        yield left[i], right[j]
        i, j = i + 1, j + 1
    yield from ((part, None) for part in left[i:])
    yield from ((None, part) for part in right[j:])


class _PatternIndex:
    def __init__(self, parts: list[Pattern], key: Callable):
        self.key, self.places = key, defaultdict(list)
        for position, part in enumerate(parts):
            self.places[key(part)].append(position)

    def distance(self, target: Pattern, start: int) -> int | None:
        """Return the distance from `start` to the next part with the same key as `target`, or None if there is none."""
        positions = self.places.get(self.key(target), [])
        index = bisect_left(positions, start)
        return positions[index] - start if index < len(positions) else None


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"))


def _build_element_pattern(
    label: str, children: list[Pattern], article_digest: int
) -> Pattern:
    n_chars = sum([child.n_chars for child in children])
    parts = []
    previous_outline = None
    can_have_content = (
        not label.endswith(BOILERPLATE) and tag_from_label(label) not in HEADINGS
    )
    n_filled = int(can_have_content and any(child.n_filled for child in children))
    for part in children:
        if (outline := part.outline()) == previous_outline:
            parts[-1].absorb(part, same_page=True).repeated = True
        else:
            parts.append(part)
        previous_outline = outline
    parts = _collapse_repeated_groups(parts) if len(parts) > 3 else parts
    return Pattern(label, parts, article_digest, n_chars=n_chars, n_filled=n_filled)


def _collapse_repeated_groups(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of a sibling sequence of any length into one repeated group."""
    symbols, collapsed, cursor = {}, [], 0
    encoded = "".join(
        symbols.setdefault(part.outline(), chr(len(symbols))) for part in parts
    )
    for repetition in _REPETITION.finditer(encoded):
        start, size = repetition.start(), len(repetition[1])
        group, *repeats = (
            Pattern(
                GROUP_LABEL,
                parts[offset : offset + size],
                parts[offset].article,
                repeated=True,
            )
            for offset in range(start, repetition.end(), size)
        )
        for repeat in repeats:
            group.absorb(repeat, same_page=True)
        collapsed += [*parts[cursor:start], group]
        cursor = repetition.end()
    return collapsed + parts[cursor:]


def _group_matching_runs(
    parts: list[Pattern], other_parts: list[Pattern]
) -> list[Pattern]:
    """Group each run in `parts` that matches a single occurrence of a group in `other_parts`."""
    for group_labels in sorted(
        {other.kind() for other in other_parts if other.label == GROUP_LABEL}
    ):
        labels = tuple(part.label for part in parts)
        grouped = []
        start = 0
        while start < len(parts):
            run = parts[
                start : start
                + (
                    len(group_labels)
                    if labels[start : start + len(group_labels)] == group_labels
                    else 1
                )
            ]
            group = Pattern(
                GROUP_LABEL,
                run,
                run[0].article,
                optional=all(part.optional for part in run),
            )
            group.n_pages = group.n_filled = max(part.n_pages for part in run)
            grouped.append(group if len(run) > 1 else run[0])
            start += len(run)
        parts = grouped
    return parts
