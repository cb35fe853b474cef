"""Sorting strings with long common beginnings: a shallow multikey quicksort, then blind tries."""

from __future__ import annotations

import numpy as np

#: Bytes that the quicksort looks at, eight at a time; strings that agree in all of them go to a trie.
SHALLOW = 32


def common(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with alike."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def multikey_quicksort(keys: np.ndarray) -> list[np.ndarray]:
    """The rows of ``keys`` in ascending order, as groups of rows that are equal in all columns.

    Each step splits a group by one column into rows below, at and above the
    middle row's value; only the rows at it go on to the next column.
    """
    sorted_groups, open_ = [], [(np.arange(len(keys)), 0)]
    while open_:
        rows, column = open_.pop()
        if len(rows) <= 1 or column == keys.shape[1]:
            if len(rows):
                sorted_groups.append(rows)
            continue
        values = keys[rows, column]
        pivot = values[len(rows) // 2]
        below, above = values < pivot, values > pivot
        open_ += [(rows[above], column), (rows[~(below | above)], column + 1), (rows[below], column)]
    return sorted_groups


class BlindTrie:
    """Strings in a tree whose nodes know only where the strings below them first differ, and by which byte.

    A node is a list of its depth and a dict from the next byte (-1 at a
    string's end) to a node or to the list of the numbers of equal strings.
    """

    def __init__(self, strings: list[bytes], first: int):
        self.strings = strings
        self.root = [0, {self.byte(first, 0): (first,)}]

    def byte(self, n: int, depth: int) -> int:
        s = self.strings[n]
        return s[depth] if depth < len(s) else -1

    def insert(self, n: int) -> None:
        """Goes down without comparing, compares with one string there, and branches off where the two differ."""
        at = self.root
        while isinstance(at, list):
            at = at[1].get(self.byte(n, at[0])) or next(iter(at[1].values()))
        other = at[0]
        depth = common(self.strings[n], self.strings[other])
        equal = depth == len(self.strings[n]) == len(self.strings[other])
        above = self.root
        while True:
            key = self.byte(other, above[0])
            below = above[1].get(key)
            if above[0] == depth and not equal:  # the new string branches off at this node
                above[1][self.byte(n, depth)] = (n,)
                return
            if isinstance(below, tuple):
                if equal:
                    above[1][key] = (*below, n)
                else:
                    above[1][key] = [depth, {self.byte(other, depth): below, self.byte(n, depth): (n,)}]
                return
            if below[0] > depth and not equal:
                above[1][key] = [depth, {self.byte(other, depth): below, self.byte(n, depth): (n,)}]
                return
            above = below

    def ordered(self) -> tuple[list[int], list[int]]:
        """The numbers of the strings in ascending order, and how many bytes each shares with the one before."""
        order, shared, open_ = [], [], [(self.root, 0)]
        while open_:
            at, depth = open_.pop()
            if isinstance(at, tuple):
                order += at
                shared += [depth] + [len(self.strings[at[0]])] * (len(at) - 1)
            else:  # the first branch shares with what came before the node, the others with each other
                first, *others = sorted(at[1])
                open_ += [(at[1][key], at[0]) for key in reversed(others)]
                open_.append((at[1][first], depth))
        return order, shared


def suffix_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings by their bytes, and how many bytes each shares with the one before it.

    A string comes before those that continue it; equal strings stand together.
    """
    if not strings:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # A string's end counts as less than any byte where it matters: in the tries.
    heads = b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings)
    groups = multikey_quicksort(np.frombuffer(heads, ">u8").reshape(len(strings), -1).astype(np.uint64))
    order, shared = [], []
    for group in groups:
        trie = BlindTrie(strings, int(group[0]))
        for n in group[1:].tolist():
            trie.insert(n)
        numbers, lengths = trie.ordered()
        if order:
            lengths[0] = common(strings[order[-1]], strings[numbers[0]])
        order += numbers
        shared += lengths
    return np.array(order), np.array(shared)
