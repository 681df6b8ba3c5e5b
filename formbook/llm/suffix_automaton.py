"""Find the maximal repetitions in a sequence using a suffix automaton and a link-cut tree of suffix links.

The suffixes of the current input correspond to the states on the path from the newest state to the root.
That path splits into segments whose states share a last end position, and appending a word updates them
all to the new position. This is the access operation of a link-cut tree (Sleator and Tarjan, 1983), so
each word visits O(log n) segments amortized.

If a segment's longest suffix is at least as long as the distance between its previous and new end
positions, the two occurrences touch or overlap and form a square. Since no occurrence lies between them,
that distance is the smallest period, and the suffix extends back to the start of the repetition.
"""

from collections.abc import Hashable, Iterable, Iterator

_NONE, _ROOT = 0, 1


class _EndPaths:
    """Link-cut tree of suffix links, decomposed into paths whose states share a last end position.

    Each path is a splay tree keyed by depth. Its root stores the path's ``end`` and, in ``above``, the
    path-parent pointer.
    """

    def __init__(self):
        self.above, self.left, self.right, self.end = ([_NONE, _NONE] for _ in range(4))

    def add(self, parent: int, left: int = _NONE) -> int:
        """Add a state under ``parent`` and return its index."""
        self.above.append(parent)
        self.left.append(left)
        self.right.append(_NONE)
        self.end.append(0)
        return len(self.end) - 1

    def add_over(self, state: int) -> int:
        """Insert a state between ``state`` and its suffix link, on the same path."""
        self._splay(state)
        left_child = self.left[state]
        self.left[state] = self.above[left_child] = self.add(state, left_child)
        return self.left[state]

    def access(self, new_state: int, end: int) -> Iterator[tuple[int, int]]:
        """Set ``end`` on all suffixes of ``new_state``; yield each segment's deepest state and old end."""
        parents = self.above
        right = self.right
        ends = self.end
        child, state = new_state, parents[new_state]
        while state:
            self._splay(state)
            yield state, ends[state]
            ends[right[state]] = ends[state]
            right[state] = child
            child, state = state, parents[state]
        ends[child] = end

    def _splay(self, state: int) -> None:
        parents = self.above
        left = self.left
        right = self.right
        while left[parent := parents[state]] == state or right[parent] == state:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == state)
                self._rotate(parent if is_zig_zig else state)
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        parents = self.above
        left = self.left
        right = self.right
        parent = parents[state]
        grandparent = parents[state] = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        else:
            self.end[state] = self.end[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        parents[inner_child] = opposite_side[state] = parent
        parents[parent] = state


class SuffixAutomaton:
    """Online suffix automaton that tracks the last occurrence of each suffix."""

    def __init__(self):
        self._moves: list[dict] = [{}, {}]
        self._link = [_NONE, _NONE]
        self._longest = [0, 0]
        self._paths = _EndPaths()
        self._whole = _ROOT

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return the length and previous end of each segment's longest suffix."""
        transitions = self._moves
        link = self._link
        max_lengths = self._longest
        state = self._whole
        end = max_lengths[self._whole] + 1
        new_state = self._whole = self._paths.add(_NONE)
        self._describe({}, _NONE, end)
        while state and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        link[new_state] = self._paths.above[new_state] = (
            self._continued(state, word) if state else _ROOT
        )
        return [
            (max_lengths[deepest], prev_end)
            for deepest, prev_end in self._paths.access(new_state, end)
        ]

    def _continued(self, state: int, word: Hashable) -> int:
        """Return the state whose longest string is that of ``state`` plus ``word``, cloning if needed."""
        transitions = self._moves
        link = self._link
        length = self._longest[state] + 1
        target = transitions[state][word]
        if self._longest[target] == length:
            return target
        self._describe(dict(transitions[target]), link[target], length)
        clone = link[target] = self._paths.add_over(target)
        while transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    def _describe(self, transitions: dict, link: int, max_length: int) -> None:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)


def maximal_repetitions(words: Iterable[Hashable]) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every maximal run of at least two periods.

    Results are sorted by start, then period.
    """
    automaton, ends = SuffixAutomaton(), {}
    for end, word in enumerate(words, 1):
        for length, prev_end in automaton.append(word):
            if end - prev_end <= length:
                ends[prev_end - length, end - prev_end] = end
    return [
        (start, end - start, period) for (start, period), end in sorted(ends.items())
    ]
