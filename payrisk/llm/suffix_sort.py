"""Deep-shallow sorting of strings that share long prefixes."""

from __future__ import annotations

import numpy as np

#: Characters of eight bytes that quicksort looks at before tries take over, and groups small enough for a trie at once.
SHALLOW, SMALL = 2, 32


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        mid = (low + n) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            n = mid
    return low


def trie_order(strings: list[bytes], rows: list[int]) -> list[int]:
    """``rows`` in the order of their strings, by a blind trie.

    The trie keeps only where strings branch. A new string goes down by its
    bytes at those places to some leaf; one comparison with that leaf's string
    tells where it really branches off.
    """
    if len(rows) == 2:
        return rows if strings[rows[0]] <= strings[rows[1]] else rows[::-1]
    # A node is (depth, children by byte, -1 for an ended string) or a leaf, the list of rows with one string.
    root: tuple | list = [rows[0]]
    for row in rows[1:]:
        s = strings[row]
        node = root
        while type(node) is tuple:
            depth, children = node
            node = children.get(s[depth] if depth < len(s) else -1) or next(iter(children.values()))
        other = strings[node[0]]
        n = _common(s, other)
        if n == len(s) == len(other):
            node.append(row)
            continue
        parent, node = None, root
        while type(node) is tuple and node[0] < n:
            parent, node = node, node[1][s[node[0]]]
        at = s[n] if n < len(s) else -1
        if type(node) is tuple and node[0] == n:
            node[1][at] = [row]
            continue
        branch = (n, {at: [row], other[n] if n < len(other) else -1: node})
        if parent is None:
            root = branch
        else:
            parent[1][s[parent[0]]] = branch
    ordered: list[int] = []
    todo = [root]
    while todo:
        node = todo.pop()
        if type(node) is tuple:
            todo += [node[1][c] for c in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return ordered


def deep_shallow_order(strings: list[bytes]) -> np.ndarray:
    """Places of ``strings`` in sorted order.

    Multikey quicksort splits them by their first ``SHALLOW`` characters of
    eight bytes; groups that still agree, and small ones, go to blind tries.
    """
    head = 8 * SHALLOW
    keys = np.frombuffer(b"".join(s[:head].ljust(head, b"\0") for s in strings), ">u8").reshape(-1, SHALLOW).astype(np.uint64)
    ordered: list[int] = []
    todo = [(np.arange(len(strings)), 0)]
    while todo:
        rows, level = todo.pop()
        if len(rows) <= SMALL or level == SHALLOW:
            if len(rows):
                ordered += trie_order(strings, rows.tolist())
            continue
        key = keys[rows, level]
        pivot = np.partition(key, len(key) // 2)[len(key) // 2]
        todo += [(rows[key > pivot], level), (rows[key == pivot], level + 1), (rows[key < pivot], level)]
    return np.array(ordered, np.int64)


def common_prefixes(strings: list[bytes], order: np.ndarray, width: int) -> np.ndarray:
    """Length of the prefix that each string in ``order`` shares with the one before it; -1 for the first."""
    table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)[order]
    lengths = np.array([len(s) for s in strings])[order]
    differ = table[1:] != table[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return np.concatenate([[-1], np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))])
