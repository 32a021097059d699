"""Linear-time suffix sorting by Lyndon prefixes.

Every suffix begins with a longest Lyndon word, which ends where the next
smaller suffix starts. Suffixes are first grouped by that word, then ordered
within the groups. Neither step renames the text or calls itself on a
shorter one.
"""

from __future__ import annotations

import numpy as np


class _Groups:
    """Groups of suffixes, linked from the largest downwards."""

    def __init__(self, text: np.ndarray):
        order = np.argsort(text, kind="stable")
        value = text[order]
        cut = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        ends = np.append(cut[1:], len(text))
        rank = np.empty(len(text), np.int64)
        rank[order] = np.repeat(np.arange(len(cut)), ends - cut)
        self.of = rank.tolist()
        positions = order.tolist()
        self.members = [positions[a:b] for a, b in zip(cut.tolist(), ends.tolist())]
        self.head = len(self.members)
        self.members.append([])
        self.below = list(range(-1, self.head))
        self.above = [*range(1, self.head + 1), -1]

    def lift(self, suffixes: list[int]) -> None:
        """Move suffixes into new groups, each just above the one they leave."""
        of, members, above, below = self.of, self.members, self.above, self.below
        fresh: dict[int, int] = {}
        for p in suffixes:
            old = of[p]
            new = fresh.get(old)
            if new is None:
                new = fresh[old] = len(members)
                upper = above[old]
                members.append([p])
                above.append(upper)
                below.append(old)
                below[upper] = above[old] = new
            else:
                members[new].append(p)
            of[p] = new


def _by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int], list[list[int]]]:
    """The previous smaller suffix of each suffix, by group; the group of each
    suffix; and the groups' members, smallest group first. text[0] is a
    sentinel below all other values."""
    groups = _Groups(text)
    of, members, below = groups.of, groups.members, groups.below
    smaller = [-1] * len(text)
    done = []
    g = below[groups.head]
    while g > 0:
        own = [s for s in members[g] if of[s] == g]  # the others were lifted
        members[g] = own
        if own:
            done.append(g)
            heads, times, last = [], [], 0
            for s in own:
                # Suffixes in between belong to this group or a larger one.
                p = s - 1
                while (q := smaller[p]) >= 0:
                    p = q
                smaller[s] = p
                if p == last:
                    if p:
                        times[-1] += 1
                elif p:
                    heads.append(p)
                    times.append(1)
                last = p
            # The prefix of each head grows by this group's word, as often as
            # that word follows; more often is larger.
            if len(heads) == sum(times):
                groups.lift(heads)
            else:
                for most in sorted(set(times), reverse=True):
                    groups.lift([p for p, k in zip(heads, times) if k == most])
        g = below[g]
    done.reverse()
    for k, g in enumerate(done, 1):
        for s in members[g]:
            of[s] = k
    of[0] = 0
    return smaller, of, [members[g] for g in done]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of non-negative integers
    in lexicographic order; a suffix that is a prefix of another comes first."""
    text = np.concatenate(([-1], np.asarray(text, np.int64)))
    smaller, group, members = _by_lyndon_prefix(text)
    free = [0, 1]
    for own in members:
        free.append(free[-1] + len(own))
    out = [0] * len(text)
    # Within a group, suffixes are ordered by what follows their prefix: the
    # next smaller suffix, already in its place when it is reached here.
    j = len(text) - 1
    while j > 0:
        g = group[j]
        out[free[g]] = j
        free[g] += 1
        j = smaller[j]
    for i in range(1, len(text)):
        s = out[i]
        stop, j = smaller[s], s - 1
        while j != stop:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            j = smaller[j]
    return np.asarray(out[1:], np.int64) - 1
