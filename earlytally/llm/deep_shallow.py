"""Deep-shallow sorting of one bucket of suffixes.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(Algorithmica 2004). Multikey quicksort separates the suffixes that differ early. Those still tied
at the shallow depth tend to share long prefixes, so each such group is sorted with a blind trie,
which inspects only the branching bytes and compares each string in full just once.
"""

from collections.abc import Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 16
_KEY_BYTES = 8


class _TrieNode(NamedTuple):
    """An internal node with children keyed by the byte at `depth`. Leaves list equal suffixes."""

    depth: int
    children: dict


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort `suffixes` in lexicographic byte order."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_sort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys, strict=True):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, depth + _KEY_BYTES), (less, depth)]
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    if left[:size] == right[:size]:
        return size
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    trie = {b"": group[:1]}
    for index in group[1:]:
        _trie_insert(trie, suffixes, index)
    order, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order


def _trie_insert(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    suffix = suffixes[index]
    # The blind search ends at a leaf that shares the longest common prefix with the new suffix.
    leaf = trie[b""]
    while isinstance(leaf, _TrieNode):
        depth, children = leaf
        leaf = children.get(suffix[depth : depth + 1]) or next(iter(children.values()))
    closest = suffixes[leaf[0]]
    if closest == suffix:
        leaf.append(index)
        return

    lcp = common_prefix_length(suffix, closest)
    siblings, byte = trie, b""
    while isinstance(node := siblings[byte], _TrieNode) and node.depth < lcp:
        siblings = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > lcp:
        node = siblings[byte] = _TrieNode(lcp, {closest[lcp : lcp + 1]: node})
    node.children[suffix[lcp : lcp + 1]] = [index]
