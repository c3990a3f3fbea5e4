"""Word-piece lengths by a linear longest-match automaton.

Greedy word-piece tokenizers take the longest vocabulary entry at each point of
a word. The automaton is the vocabulary's trie with a failure link at each node:
where no edge fits the next byte, the link leads to the node for what remains
after popping the longest matches, and says how many pieces were popped. A word
costs one pass over its bytes, and no piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.words import Words, find_words, hash_spans, slices, sums_by_text

_NO = -1


@dataclass(frozen=True)
class PieceAutomaton:
    """Trie edges as sorted numbers (node and byte), failure links, pieces popped by them, and pieces left at a word's end."""

    edges: np.ndarray = field(repr=False)
    targets: np.ndarray = field(repr=False)
    failure: np.ndarray = field(repr=False)
    popped: np.ndarray = field(repr=False)
    rest: np.ndarray = field(repr=False)
    start: int

    def count(self, words: Words) -> np.ndarray:
        """Pieces of each word. A word that no pieces cover counts as one unknown piece."""
        _, one, same = np.unique(hash_spans(words.data, words.start, words.end), return_index=True, return_inverse=True)
        size = (words.end - words.start)[one]
        order = np.argsort(-size, kind="stable")
        start, size = words.start[one][order], size[order]
        node, pieces = np.full(len(one), self.start), np.zeros(len(one), np.int64)
        for at in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -at))
            code = words.data[start[:live] + at].astype(np.int64)
            ahead = self._follow(node[:live], code)
            stuck = np.flatnonzero((ahead == _NO) & (node[:live] != _NO))
            while len(stuck):
                pieces[stuck] += self.popped[node[stuck]]
                node[stuck] = self.failure[node[stuck]]
                stuck = stuck[node[stuck] != _NO]
                ahead[stuck] = self._follow(node[stuck], code[stuck])
                stuck = stuck[ahead[stuck] == _NO]
            node[:live] = ahead
        left = np.where(node == _NO, _NO, self.rest[node])
        total = np.empty(len(one), np.int64)
        total[order] = np.where(left == _NO, 1, pieces + left)
        return total[same]

    def _follow(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        edge = (node << 8) | code
        at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
        return np.where((self.edges[at] == edge) & (node != _NO), self.targets[at], _NO)


def piece_automaton(vocabulary: Iterable[bytes], marker: bytes = b" ") -> PieceAutomaton:
    """The automaton of a vocabulary in which `marker` opens the pieces that start a word."""
    children: list[dict[int, int]] = [{}]
    ends = set()
    for piece in vocabulary:
        node = 0
        for code in piece:
            if code not in children[node]:
                children[node][code] = len(children)
                children.append({})
            node = children[node][code]
        ends.add(node)
    failure, popped, rest = [_NO] * len(children), [0] * len(children), [_NO] * len(children)
    rest[0] = 0
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for code, node in children[parent].items():
            queue.append(node)
            if node in ends:
                failure[node], popped[node] = 0, 1
            else:
                back, count = failure[parent], popped[parent]
                while back != _NO and code not in children[back]:
                    back, count = failure[back], count + popped[back]
                if back != _NO:
                    failure[node], popped[node] = children[back][code], count
            if failure[node] != _NO and rest[failure[node]] != _NO:
                rest[node] = popped[node] + rest[failure[node]]
    start = 0
    for code in marker:
        start = children[start].get(code, _NO) if start != _NO else _NO
    edges = np.array([(node << 8) | code for node, x in enumerate(children) for code in x] or [-1], np.int64)
    targets = np.array([to for x in children for to in x.values()] or [_NO], np.int64)
    order = np.argsort(edges)
    return PieceAutomaton(edges[order], targets[order], np.array(failure), np.array(popped), np.array(rest), start)


def piece_counts(automaton: PieceAutomaton, text: Column | str) -> Column:
    """A struct of a text's `n_words`, `n_pieces` and `longest_word` (in pieces); null and empty texts have none."""

    @F.arrow_udf("struct<n_words:long,n_pieces:long,longest_word:long>")
    def count(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        for begin, end in slices(texts):
            words = find_words(texts[begin:end])
            pieces = automaton.count(words)
            longest = np.zeros(len(words.first) - 1, np.int64)
            np.maximum.at(longest, words.text, pieces)
            for column, part in zip(columns, (np.diff(words.first), sums_by_text(pieces, words.first), longest), strict=True):
                column.append(part)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in columns], ["n_words", "n_pieces", "longest_word"])

    return count(text)
