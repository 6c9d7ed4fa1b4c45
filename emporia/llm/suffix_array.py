"""Suffix array construction in linear time by grouping, without recursive renaming."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    ``text`` must end with a symbol that is smaller than all others.

    First the suffixes are grouped by their longest Lyndon prefix, and the groups
    put in order.  All suffixes start out grouped by one symbol.  Groups are then
    taken in descending order: each member points to the nearest suffix before it
    that stands in a lower group, whose prefix grows by the member's.  Suffixes of one
    group that grew alike move on together into a group just above their old one.

    Behind its Lyndon prefix every suffix goes on with a smaller suffix.  So one
    ascending pass over the result fills all groups: a suffix that has found its
    place hands the next free place of their groups to those that go on with it.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)  # suffixes by group
    place = [0] * n  # where a suffix stands in ``order``
    group = [0] * n  # where its group begins
    size = [0] * n  # of the group that begins here
    smaller = [-1] * n  # nearest suffix before it in a lower group; position -1 reads as the last, lowest suffix
    after = list(range(1, n + 1))  # where its Lyndon prefix ends
    begin = 0
    for at, i in enumerate(order):
        if text[i] != text[order[begin]]:
            begin = at
        place[i], group[i] = at, begin
        size[begin] += 1

    top = n
    while top > 1:
        begin = group[order[top - 1]]
        grown: dict[int, int] = {}
        for i in sorted(order[begin:top]):
            j = i - 1
            while group[j] >= begin:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
                after[j] = after[i]
        for times in sorted(set(grown.values()), reverse=True):
            moving = [j for j, t in grown.items() if t == times]
            for j in moving:  # to the end of its group, which becomes shorter
                old = group[j]
                size[old] -= 1
                end = old + size[old]
                other, gap = order[end], place[j]
                order[gap], place[other] = other, gap
                order[end], place[j] = j, end
            for j, new in zip(moving, [group[j] + size[group[j]] for j in moving]):
                group[j] = new
                size[new] += 1
        top = begin

    free = list(range(n))
    result = [n - 1] + [0] * (n - 1)
    for at in range(n):
        i = result[at]
        j = i - 1
        while j >= 0 and after[j] == i:
            result[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return result
