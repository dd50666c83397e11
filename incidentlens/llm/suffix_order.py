"""Deep-shallow sorting of the strings that start at given places of a text.

A multikey quicksort on eight bytes at a time orders the strings to a shallow depth. What still
agrees there usually agrees much further, so blind tries order those groups: a trie keeps only the places
where strings differ, and a new string is compared in full with a single leaf.
"""

from __future__ import annotations

import numpy as np

#: Bytes to which the quicksort looks, and the size from which groups are left to it.
SHALLOW_BYTES, SMALL_GROUP = 32, 24


def blind_trie_order(strings: list[bytes]) -> list[list[int]]:
    """Numbers of equally long strings in their order, those of equal strings together.

    An inner node is (place, {byte: child}), where place is the first at which its strings differ;
    a leaf is the list of the equal strings' numbers.
    """
    root: tuple | list = [0]
    for number, string in enumerate(strings[1:], 1):
        node = root
        while type(node) is tuple:
            place, children = node
            node = children.get(string[place]) or next(iter(children.values()))
        known = strings[node[0]]
        if known == string:
            node.append(number)
            continue
        unequal = int.from_bytes(known) ^ int.from_bytes(string)
        differs = len(string) - (unequal.bit_length() + 7) // 8
        above, node = None, root
        while type(node) is tuple and node[0] < differs:
            above, node = node[1], node[1][string[node[0]]]
        if type(node) is tuple and node[0] == differs:
            node[1][string[differs]] = [number]
            continue
        fork = (differs, {known[differs]: node, string[differs]: [number]})
        if above is None:
            root = fork
        else:
            above[next(byte for byte, child in above.items() if child is node)] = fork
    groups, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if type(node) is tuple:
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            groups.append(node)
    return groups


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings of ``length`` bytes at ``starts``, and whether each equals the one before it.

    ``data`` are bytes that hold every string in full.
    """
    text = data.tobytes()
    words = np.ndarray((max(0, len(data) - 7),), ">u8", text, 0, (1,))
    order, repeats = [], []
    waiting = [(np.arange(len(starts)), 0)] if len(starts) else []
    while waiting:
        group, depth = waiting.pop()
        if len(group) <= SMALL_GROUP or depth + 8 > min(length, SHALLOW_BYTES):
            for equal in blind_trie_order([text[at : at + length] for at in starts[group].tolist()]):
                order += group[equal].tolist()
                repeats += [False] + [True] * (len(equal) - 1)
            continue
        keys = words[starts[group] + depth]
        pivot = keys[len(keys) // 2]
        waiting += [(part, at) for part, at in ((group[keys > pivot], depth), (group[keys == pivot], depth + 8), (group[keys < pivot], depth)) if len(part)]
    return np.array(order, np.int64), np.array(repeats, bool)
