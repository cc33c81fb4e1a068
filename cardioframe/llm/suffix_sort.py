"""Deep-shallow sorting of byte strings with many long common prefixes."""

from __future__ import annotations

#: Bytes that one comparison of the shallow sorter looks at, and how deep it goes.
STRIDE = 8
SHALLOW = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def deep_shallow_order(strings: list[bytes], depth: int = 0) -> list[int]:
    """Indices of the strings in ascending order; all agree in their first ``depth`` bytes.

    A multikey quicksort works down to a shallow depth. What still agrees there shares a
    long prefix, and a blind trie orders it without comparing that prefix again and again.
    """
    out: list[int] = []
    todo: list[tuple[list[int], int | None]] = [(list(range(len(strings))), depth)]
    while todo:
        some, at = todo.pop()
        if len(some) < 2 or at is None:
            out += some
        elif at >= depth + SHALLOW:
            out += blind_trie_order(strings, some)
        else:
            keys = {i: strings[i][at : at + STRIDE] for i in some}
            pivot = keys[some[len(some) // 2]]
            todo.append(([i for i in some if keys[i] > pivot], at))
            # Where the key is short the strings end, and are equal.
            todo.append(([i for i in some if keys[i] == pivot], at + STRIDE if len(pivot) == STRIDE else None))
            todo.append(([i for i in some if keys[i] < pivot], at))
    return out


def blind_trie_order(strings: list[bytes], some: list[int]) -> list[int]:
    """Orders strings with a trie whose nodes hold only where their members first differ.

    A search skips what lies between those places and ends at some member; one comparison
    with it finds the length of the common prefix and so the place of the new string.
    """
    root: list = [None, [some[0]]]  # a leaf: no branching place, and equal strings
    for i in some[1:]:
        new = strings[i]
        node = root
        while node[0] is not None:
            branches = node[1]
            node = branches.get(new[node[0]] if node[0] < len(new) else -1) or next(iter(branches.values()))
        old = strings[node[1][0]]
        length = common_prefix(new, old)
        if length == len(new) == len(old):
            node[1].append(i)
            continue
        mine = new[length] if length < len(new) else -1
        node = root
        while node[0] is not None and node[0] < length:
            node = node[1][new[node[0]]]
        if node[0] == length:
            node[1][mine] = [None, [i]]
        else:
            theirs = old[length] if length < len(old) else -1
            node[:] = [length, {theirs: node[:], mine: [None, [i]]}]
    out: list[int] = []
    todo = [root]
    while todo:
        place, inside = todo.pop()
        if place is None:
            out += inside
        else:
            todo += [inside[key] for key in sorted(inside, reverse=True)]
    return out
