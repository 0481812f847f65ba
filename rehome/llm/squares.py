"""Find squares (tandem repeats) in a sequence while building its suffix automaton online.

The suffixes of the current prefix lie on one path of the automaton's suffix links. A link-cut tree splits that path
into segments whose suffixes share the same previous end position. If the distance to that position is at most the
length of the segment's longest suffix, the two occurrences are adjacent or overlap, and so form a square.
"""

from collections.abc import Hashable, Iterable, Iterator

NONE = -1


class LinkCutTree:
    """A link-cut tree over automaton states.

    Each preferred path is a splay tree whose root stores the path's colour, which is its most recent end position.
    """

    def __init__(self):
        self._above = [NONE]
        self._left = [NONE]
        self._right = [NONE]
        self._colour = [NONE]

    def add(self, parent: int = NONE) -> None:
        """Add a new state as a single-node path."""
        self._above.append(parent)
        self._left.append(NONE)
        self._right.append(NONE)
        self._colour.append(NONE)

    def add_above(self, state: int) -> None:
        """Insert a new state between ``state`` and its parent, on the same path as ``state``."""
        self._splay(state)
        new_state = len(self._above)
        left_child = self._left[state]
        self.add(state)
        self._left[state], self._left[new_state] = new_state, left_child
        if left_child != NONE:
            self._above[left_child] = new_state

    def recolour(self, leaf: int, parent: int, end: int) -> list[tuple[int, int]]:
        """Link a new leaf and expose its path to the root. Return each segment's deepest state and previous colour."""
        parents = self._above
        right = self._right
        colours = self._colour
        segments = []
        parents[leaf], child, state = parent, leaf, parent
        while state != NONE:
            self._splay(state)
            segments.append((state, colours[state]))
            if right[state] != NONE:
                colours[right[state]] = colours[state]
            right[state] = child
            child, state = state, parents[state]
        colours[child] = end
        return segments

    def _splay(self, state: int) -> None:
        parents = self._above
        left = self._left
        right = self._right
        while (parent := parents[state]) != NONE and state in (
            left[parent],
            right[parent],
        ):
            grandparent = parents[parent]
            if grandparent != NONE and parent in (
                left[grandparent],
                right[grandparent],
            ):
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        parents = self._above
        left = self._left
        right = self._right
        parent = parents[state]
        grandparent = parents[parent]
        if grandparent != NONE and parent in (left[grandparent], right[grandparent]):
            (left if left[grandparent] == parent else right)[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        if inner_child != NONE:
            parents[inner_child] = parent
        opposite_side[state], parents[parent], parents[state] = (
            parent,
            state,
            grandparent,
        )
        self._colour[state] = self._colour[parent]


def find_primitive_squares(words: Iterable[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` for each primitive square, extended left as far as its period holds."""
    transitions = [{}]
    suffix_link = [NONE]
    max_length = [0]
    tree = LinkCutTree()
    last = 0
    for end, word in enumerate(words):
        state, last, parent = last, len(transitions), 0
        transitions.append({})
        suffix_link.append(NONE)
        max_length.append(end + 1)
        tree.add()
        while state != NONE and word not in transitions[state]:
            transitions[state][word], state = last, suffix_link[state]
        if state != NONE:
            parent = next_state = transitions[state][word]
            if max_length[next_state] > max_length[state] + 1:
                parent = len(transitions)
                transitions.append(transitions[next_state].copy())
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = parent
                tree.add_above(next_state)
                while state != NONE and transitions[state][word] == next_state:
                    transitions[state][word], state = parent, suffix_link[state]
        suffix_link[last] = parent

        for state, prev_end in tree.recolour(last, parent, end):
            if end - prev_end <= max_length[state]:
                yield prev_end - max_length[state] + 1, max_length[
                    state
                ] + end - prev_end, end - prev_end
