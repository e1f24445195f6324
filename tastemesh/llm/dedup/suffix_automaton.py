"""Find runs (maximal repetitions) using a suffix automaton with a link-cut tree of suffix links.

Each state is colored with the end position of its most recent occurrence. Appending a word recolors
the whole path from the new state to the root. Before recoloring, that path consists of single-color
segments, which are exactly the preferred paths of the link-cut tree, so an access visits an
amortized O(log n) of them.

A segment's deepest state gives the length of the common suffix of the prefixes ending at its color
and at the new position. If the two positions are at most that far apart, the sequence now ends in a
square whose period is their distance, and the common suffix extends back to the start of its run.
"""

from collections.abc import Hashable, Iterable
from typing import NamedTuple

# The state of the empty string. It needs no color, so the tree also uses it as the null node.
ROOT = 0


class Run(NamedTuple):
    """A periodic span, with its smallest period, that cannot be extended in either direction."""

    start: int
    length: int
    period: int


def find_runs(
    words: Iterable[Hashable], min_length: int = 2, min_exponent: int = 2
) -> list[Run]:
    """Return runs of at least ``min_length`` words and ``min_exponent`` periods.

    Results are sorted by start, then period.
    """
    automaton, run_lengths = SuffixAutomaton(), {}
    for end, word in enumerate(words):
        for state, previous_end in automaton.tree.access(automaton.append(word), end):
            period = end - previous_end
            length = automaton.depth[state] + period
            if length >= min_exponent * period and length >= min_length:
                run_lengths[end + 1 - length, period] = length
    return [
        Run(start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]


class SuffixAutomaton:
    """An online suffix automaton, stored as parallel lists indexed by state.

    ``depth`` is the length of a state's longest string, ``link`` its suffix link and ``moves`` its
    transitions.
    """

    def __init__(self) -> None:
        self.depth = [0]
        self.link = [-1]
        self.moves = [{}]
        self.last = ROOT
        self.tree = LinkCutTree()

    def append(self, word: Hashable) -> int:
        """Append a word and return the state that represents the entire sequence."""
        depth = self.depth
        link = self.link
        transitions = self.moves
        state = self.last
        new_state = self._add_state(depth[self.last] + 1, ROOT, {})
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state >= 0:
            target = link[new_state] = transitions[state][word]
            if depth[target] > depth[state] + 1:
                clone = self._add_state(
                    depth[state] + 1, link[target], transitions[target].copy()
                )
                link[target] = link[new_state] = clone
                self.tree.insert_above(target, clone)
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        self.tree.parent[new_state] = link[new_state]
        self.last = new_state
        return new_state

    def _add_state(
        self, depth: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.depth.append(depth)
        self.link.append(link)
        self.moves.append(transitions)
        return self.tree.add_node()


class LinkCutTree:
    """A link-cut tree in which each preferred path has a single color.

    Each path is a splay tree ordered by depth. Its root stores the path's ``color``, and the root's
    ``parent`` is the path-parent pointer.
    """

    def __init__(self) -> None:
        self.left = [ROOT]
        self.right = [ROOT]
        self.parent = [ROOT]
        self.color = [0]

    def add_node(self) -> int:
        for values in (self.left, self.right, self.parent, self.color):
            values.append(ROOT)
        return len(self.color) - 1

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on the preferred path of ``node``."""
        self._splay(node)
        left_subtree = self.left[new_node] = self.left[node]
        self.left[node] = self.parent[left_subtree] = new_node
        self.parent[new_node] = node

    def access(self, leaf: int, new_color: int) -> list[tuple[int, int]]:
        """Recolor a new leaf's ancestors; return the deepest node and old color of each segment."""
        right = self.right
        parent = self.parent
        color = self.color
        segments, child = [], leaf
        while node := parent[child]:
            self._splay(node)
            segments.append((node, color[node]))
            color[right[node]] = color[node]
            right[node], child = child, node
        self._splay(leaf)
        color[leaf] = new_color
        return segments

    def _splay(self, node: int) -> None:
        left = self.left
        right = self.right
        parent = self.parent
        while left[parent_node := parent[node]] == node or right[parent_node] == node:
            grandparent = parent[parent_node]
            if left[grandparent] == parent_node or right[grandparent] == parent_node:
                self._rotate(
                    parent_node
                    if (left[grandparent] == parent_node) == (left[parent_node] == node)
                    else node
                )
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        left = self.left
        right = self.right
        parent = self.parent
        parent_node = parent[node]
        grandparent = parent[parent_node]
        if left[grandparent] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent_node] == node else (right, left)
        )
        inner_child = same_side[parent_node] = opposite_side[node]
        opposite_side[node] = parent[inner_child] = parent_node
        parent[parent_node], parent[node] = node, grandparent
        self.color[node] = self.color[parent_node]
