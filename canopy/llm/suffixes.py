"""Suffix sorting in linear time by Lyndon prefixes.

The Lyndon prefix of a suffix reaches up to the next smaller suffix. Suffixes
are first grouped by first byte. The groups are then visited from the largest
down: each member extends the prefix of the closest position before it that is
in a smaller group, and positions extended alike split off as a new group. At
the end, groups are the sorted Lyndon prefixes, and one pass from the smallest
suffix on puts the members of each group in order.
"""

from __future__ import annotations


def sorted_suffixes(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """Start positions of all suffixes, sorted, and the position of each text.

    Texts lie one after another with a separator after each, which sorts
    before every byte; separators come first in the result.
    """
    symbols, starts = [], []
    for text in texts:
        starts.append(len(symbols))
        symbols += [b + 1 for b in text]
        symbols.append(0)
    before, group, heads = lyndon_groups(symbols)
    return emit(before, group, heads, len(texts)), starts


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Previous-smaller pointer and group of each position; a group is named by its first rank."""
    size = len(symbols)
    members = sorted(range(size), key=symbols.__getitem__)
    rank, group, ends, before = [0] * size, [0] * size, [0] * (size + 1), [-1] * size
    first, last = 0, -1
    for r, i in enumerate(members):
        if symbols[i] != last:
            first, last = r, symbols[i]
        rank[i], group[i], ends[first] = r, first, r + 1
    separators, right = ends[0], size
    while right > separators:
        left = group[members[right - 1]]
        extended: dict[int, int] = {}
        for i in sorted(members[left:right]):
            p = i - 1
            while p >= 0 and group[p] >= left:
                p = before[p]
            before[i] = p
            if p >= 0 and group[p] >= separators:
                extended[p] = extended.get(p, 0) + 1
        right = left
        for times in sorted(set(extended.values()), reverse=True):
            old_ends = {}
            moved = [p for p, n in extended.items() if n == times]
            for p in moved:
                g = group[p]
                old_ends.setdefault(g, ends[g])
                ends[g] = end = ends[g] - 1
                other, r = members[end], rank[p]
                members[r], rank[other], members[end], rank[p] = other, r, p, end
            for p in moved:
                group[p] = ends[group[p]]
            for g, end in old_ends.items():
                ends[ends[g]] = end
    return before, group, list(range(size))


def emit(before: list[int], group: list[int], heads: list[int], n_texts: int) -> list[int]:
    """All suffixes in order: each placed suffix places those whose Lyndon prefix ends where it starts."""
    size = len(group)
    result = [0] * size
    result[:n_texts] = [i for i in range(size) if group[i] == 0]
    for r in range(size):
        s = result[r]
        i, stop = s - 1, before[s]
        while i != stop and i >= 0 and group[i] >= n_texts:
            g = group[i]
            result[heads[g]] = i
            heads[g] += 1
            i = before[i]
    return result
