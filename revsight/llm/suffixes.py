"""Deep-shallow suffix sorting of byte strings.

Strings are sorted by three-way quicksort on their first bytes; the groups that
still tie, which share a long prefix, are ordered in blind tries. A blind trie
branches on single bytes and compares a new string with one old string only,
however long their common prefix is.
"""

from __future__ import annotations

from collections.abc import Iterator

WORD = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def tied_groups(strings: list[bytes], depth: int) -> Iterator[list[int]]:
    """Indexes of ``strings`` in the order of their first ``depth`` bytes, in
    groups that are equal there: multikey quicksort, eight bytes at a time."""
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        rows, at = waiting.pop()
        if len(rows) < 2 or at >= depth:
            if rows:
                yield rows
            continue
        keys = {i: strings[i][at:min(at + WORD, depth)] for i in rows}
        pivot = keys[rows[len(rows) // 2]]
        waiting.append(([i for i in rows if keys[i] > pivot], at))
        waiting.append(([i for i in rows if keys[i] == pivot], at + WORD))
        waiting.append(([i for i in rows if keys[i] < pivot], at))


class BlindTrie:
    """Inner nodes are ``[depth, {next byte: child}]``, leaves lists of the
    indexes of equal strings; -1 stands for a string's end."""

    def __init__(self, strings: list[bytes], rows: list[int]):
        self.strings = strings
        self.root: list = [rows[0]]
        for row in rows[1:]:
            self._insert(row)

    @staticmethod
    def _is_leaf(node: list) -> bool:
        return len(node) != 2 or not isinstance(node[1], dict)

    def _byte(self, row: int, at: int) -> int:
        return self.strings[row][at] if at < len(self.strings[row]) else -1

    def _insert(self, row: int) -> None:
        node = self.root
        while not self._is_leaf(node):  # blindly: a missing byte takes any way
            node = node[1].get(self._byte(row, node[0])) or next(iter(node[1].values()))
        old = node[0]
        text, other = self.strings[row], self.strings[old]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(row)
            return
        parent, node = None, self.root
        while not self._is_leaf(node) and node[0] < shared:
            parent, node = node, node[1][self._byte(row, node[0])]
        if not self._is_leaf(node) and node[0] == shared:
            node[1][self._byte(row, shared)] = [row]
            return
        branch = [shared, {self._byte(old, shared): node, self._byte(row, shared): [row]}]
        if parent is None:
            self.root = branch
        else:
            parent[1][self._byte(row, parent[0])] = branch

    def shared_prefixes(self) -> Iterator[tuple[int, list[int]]]:
        """The suffix array's intervals: each common prefix length with all
        strings that share it, longer ones before the shorter ones around them."""
        stack: list[tuple[list, bool]] = [(self.root, False)]
        done: list[list[int]] = []
        while stack:
            node, ready = stack.pop()
            if self._is_leaf(node):
                if len(node) > 1:
                    yield len(self.strings[node[0]]), node
                done.append(node)
            elif not ready:
                stack.append((node, True))
                stack += [(child, False) for _, child in sorted(node[1].items(), reverse=True)]
            else:
                rows = [row for part in done[-len(node[1]):] for row in part]
                del done[-len(node[1]):]
                yield node[0], rows
                done.append(rows)
