"""Determine the last BPE piece of a text from the last piece of a shorter prefix.

Each piece is formed by merging a left and a right half. In a forest where each piece's parent is its
right half, the ancestors of a text's last piece are all the pieces that ended the text during merging.
A piece therefore forms at the end of a text if its left half is one of those pieces for the prefix
before its right half, and was not merged leftwards first. Numbering the forest depth-first, with later
merges before earlier ones, gives the last pieces that satisfy this condition a contiguous range.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple


class Merge(NamedTuple):
    """A piece's preorder ``number`` and its valid predecessors.

    ``follows`` is the range of numbers allowed for the last piece ``back`` characters earlier. A single
    character needs no merge, so its range covers every number.
    """

    number: int
    back: int
    follows: range


def merge_forest(scores: Mapping[str, float]) -> dict[str, Merge]:
    """Return a ``Merge`` for every piece BPE can build with these scores. Tied merges apply leftmost first."""
    last_merges = {
        piece: last_merge
        for piece in scores
        if (last_merge := _last_merge(piece, scores))
    }
    characters = sorted({character for piece in scores for character in piece})
    children = defaultdict(list)
    for piece in sorted(
        last_merges, key=lambda piece: (last_merges[piece].score, piece)
    ):
        children[last_merges[piece].right].append(piece)

    preorder, subtree_ends = {}, {}

    def visit(piece: str) -> None:
        preorder[piece] = len(preorder) + 1
        for child in children[piece]:
            visit(child)
        subtree_ends[piece] = len(preorder) + 1

    for character in characters:
        visit(character)

    def build_merge(piece: str) -> Merge:
        if piece not in last_merges:
            return Merge(preorder[piece], 1, range(len(preorder) + 1))
        left, right, score = last_merges[piece]
        conflicts = (
            preorder[child]
            for child in children[left]
            if last_merges[child].score >= score
        )
        return Merge(
            preorder[piece],
            len(right),
            range(preorder[left], next(conflicts, subtree_ends[left])),
        )

    return {piece: build_merge(piece) for piece in preorder}


class _LastMerge(NamedTuple):
    left: str
    right: str
    score: float


def _last_merge(piece: str, scores: Mapping[str, float]) -> _LastMerge | None:
    """Return a piece's final merge pair and the lowest score of its merges, or None if BPE cannot build it."""
    parts, last = list(piece), None
    while candidates := [
        (scores[a + b], -i)
        for i, (a, b) in enumerate(pairwise(parts))
        if a + b in scores
    ]:
        score, neg_index = max(candidates)
        last = _LastMerge(
            parts[-neg_index],
            parts[1 - neg_index],
            min(score, last.score) if last else score,
        )
        parts[-neg_index : 2 - neg_index] = [last.left + last.right]
    return last if len(parts) == 1 else None
