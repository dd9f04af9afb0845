"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find the longest subsequence increasing in the second value by patience sorting. Input is sorted by the first."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    current = pile_tops[-1] if pile_tops else None
    while current is not None:
        subsequence.append(pairs[current])
        current = predecessors[current]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def align(template: Sequence[Hashable], text: Sequence[Hashable]) -> list[Pair]:
    """Return (template, text) index pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is kept.
    Each gap between anchors is aligned in the same way, since a common word may be unique within it. A gap's
    common prefix and suffix are matched first, provided they extend an existing match.
    """
    pairs = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        template_gap, text_gap = gaps.pop()
        while (
            template_gap
            and text_gap
            and template_gap.start > 0
            and template[template_gap[0]] == text[text_gap[0]]
        ):
            pairs.append((template_gap[0], text_gap[0]))
            template_gap, text_gap = template_gap[1:], text_gap[1:]
        while (
            template_gap
            and text_gap
            and template_gap.stop < len(template)
            and template[template_gap[-1]] == text[text_gap[-1]]
        ):
            pairs.append((template_gap[-1], text_gap[-1]))
            template_gap, text_gap = template_gap[:-1], text_gap[:-1]
        if not (template_gap and text_gap):
            continue
        text_index = _unique_word_positions(text, text_gap)
        matches = [
            (pos, text_index[word])
            for word, pos in _unique_word_positions(template, template_gap).items()
            if word in text_index
        ]
        if anchors := longest_increasing_subsequence(matches):
            pairs += anchors
            bounds = [
                (template_gap.start - 1, text_gap.start - 1),
                *anchors,
                (template_gap.stop, text_gap.stop),
            ]
            gaps += [
                (range(a + 1, next_a), range(b + 1, next_b))
                for (a, b), (next_a, next_b) in pairwise(bounds)
            ]
    return sorted(pairs)
