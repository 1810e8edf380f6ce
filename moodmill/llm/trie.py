"""A double-array trie over bytes (Aoe, 1989), with vectorised search from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_ABSENT = -1


class DoubleArrayTrie:
    """A trie in which byte c leads from node s to node ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self, values: Mapping[bytes, int]):
        """Build the trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray(b"\1") + bytes(2 * _ALPHABET_SIZE)
        bases, parents, node_values = {}, {}, {}
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                node_values[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                bases[node] = _allocate_base(occupied, list(children))
            for byte, child_keys in children.items():
                parents[bases[node] + byte] = node
                queue.append((bases[node] + byte, depth + 1, child_keys))
        self._base = _dense(bases, len(occupied), 0)
        self._check = _dense(parents, len(occupied), _ABSENT)
        self._value = _dense(node_values, len(occupied), _ABSENT)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (starts, values) for all keys found in `data`, one batch per key length.

        A key that starts at position i may be at most ``max_lengths[i]`` bytes long.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(starts):
            children = self._base[nodes] + data[starts + depth]
            has_child = self._check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            depth = depth + 1
            values = self._value[nodes]
            is_key = values != _ABSENT
            yield starts[is_key], values[is_key]
            can_extend = max_lengths[starts] > depth
            starts = starts[can_extend]
            nodes = nodes[can_extend]


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Reserve slots for the sorted `labels` at the lowest base where all are free and return it."""
    base = occupied.find(0, labels[0]) - labels[0]
    while any(occupied[base + label] for label in labels):
        base = occupied.find(0, base + labels[0] + 1) - labels[0]
    for label in labels:
        occupied[base + label] = 1
    # Keep enough free slots at the end for one more node with any set of children.
    occupied.extend(bytes(max(base + 3 * _ALPHABET_SIZE - len(occupied), 0)))
    return base


def _dense(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
