"""Brute-force reference implementations of the text operators, used to verify the library independently."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations

import xxhash

from tests.llm.corpora import split_words


class KneserNey:
    """Dictionary-based language model with modified Kneser-Ney smoothing (Chen and Goodman)."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.followers = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
        self.discounts = {
            length: self._discounts(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.contexts = {
            context: (
                sum(counts),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)] for count in counts
                ),
            )
            for context, counts in self.followers.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            ["start"] * (self.order - 1)
            + [word.lower() for word in split_words(text)]
            + ["end"]
        )
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        total, backoff_mass = self.contexts.get(ngram[:-1], (1, 1))
        count = self.counts[len(ngram)][ngram]
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        ) / total

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self.ngrams(text))

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]


def find_repeated_word_positions(texts: list[str | None], width: int) -> list[set[int]]:
    """Return, for each text, the positions of words covered by a window that occurs more than once."""
    windows = [
        list(zip(*[split_words(text)[offset:] for offset in range(width)]))
        for text in texts
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(width)
        }
        for ngrams in windows
    ]


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    }


def components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def find_connected_components(
    ids: list[int | None], items: list, are_linked: Callable
) -> list[tuple]:
    """Return each row's id, the smallest id in its connected component, and its degree."""
    edges = [
        pair
        for pair in combinations(range(len(ids)), 2)
        if are_linked(items[pair[0]], items[pair[1]])
    ]
    roots = components(len(ids), edges)
    degrees = Counter(row for pair in edges for row in pair)
    members = defaultdict(set)
    for root, key in zip(roots, ids):
        members[root].add(key)
    return [
        (key, min(members[roots[row]] - {None}, default=None), degrees[row])
        for row, key in enumerate(ids)
    ]


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, tuple]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    sort_keys = [
        (turn is not None, turn or 0, role or "", text or "", key)
        for key, turn, role, text in rows
        if key is not None
    ]
    conversations = {}
    for *_, role, text, key in sorted(sort_keys):
        conversations[key] = (*conversations.get(key, ()), (role, text))
    return conversations


def build_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """Insert every conversation into a trie, then aggregate subtree statistics bottom-up."""
    members = {}
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    n_children = Counter()
    n_leaves = Counter()
    words_saved = Counter()
    rows = []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, n_words = members[node], len(split_words(node[-1][1])) if node else 0
        n_leaves[node] += not n_children[node]
        words_saved[node] += (len(conv_ids) - 1) * n_words
        terminal_ids = [str(key) for key in conv_ids if conversations[key] == node]
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()
        stats = (
            len(conv_ids),
            n_children[node],
            n_leaves[node],
            words_saved[node],
            digest,
            len(terminal_ids),
            n_words,
        )
        rows.append((conv_ids[0], len(node), parent, *stats))
        if node:
            n_children[node[:-1]] += 1
            n_leaves[node[:-1]] += n_leaves[node]
            words_saved[node[:-1]] += words_saved[node]
    return rows


def simhash(text: str | None) -> str:
    """Compute a 128-bit weighted SimHash over the distinct words, using Python integers."""
    bit_sums = [0] * 128
    for word, count in Counter(word.lower() for word in split_words(text)).items():
        hash64 = _splitmix64(_hash_word(word) & ~15 | min(len(word), 15))
        bits = f"{int.from_bytes(hash64.to_bytes(8, 'little') + _splitmix64(hash64).to_bytes(8, 'little')):0128b}"
        weight = min(len(word), 15) * round(16 * (1 + math.log(count)))
        bit_sums = [
            total + (weight if bit == "1" else -weight)
            for total, bit in zip(bit_sums, bits)
        ]
    return f"{int(''.join(str(int(total > 0)) for total in bit_sums), 2):032x}"


def _hash_word(word: bytes) -> int:
    if len(word) > 32:
        return xxhash.xxh3_64_intdigest(word)
    state = len(word)
    for start in range(0, len(word), 8):
        state = _splitmix64(
            state * 0x9E3779B97F4A7C15
            + int.from_bytes(word[start : start + 8], "little")
        )
    return state


def _splitmix64(value: int) -> int:
    """Apply one step of the SplitMix64 generator."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31
