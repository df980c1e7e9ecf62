"""Sorting suffixes of a text by their first bytes, deep-shallow.

The shallow part is a multikey quicksort that looks at eight bytes per step
and stops at a small depth. Suffixes that still tie share a long prefix. They
are ordered by blind tries, all grown at once, one level per pass: a node
skips the bytes that its whole group shares and splits the group by the eight
bytes at the first place where any two members differ.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16  # bytes


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one big-endian number each."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    out = padded[:-1]
    for width in (1, 2, 4):  # two numbers of so many bytes make one of twice as many
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def _runs(keys: list[np.ndarray]) -> np.ndarray:
    """Where a row differs from the row before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``text[start:start + depth]``, and where a new string begins in it.

    All strings must lie within the text, and ``depth`` must be at least 8.
    """
    words = _words(text)
    places = [*range(0, depth - 8, 8), depth - 8]  # the last two may overlap
    shallow = [words[starts + place] for place in places if place < SHALLOW]
    order = np.lexsort(shallow[::-1])
    new = _runs([key[order] for key in shallow])
    deep = places[len(shallow):]
    # Slots of the order whose group is not settled yet, with the group of each.
    group = np.cumsum(new) - 1
    slots = np.flatnonzero(np.bincount(group)[group] > 1) if deep else np.zeros(0, np.int64)
    while len(slots):
        first = np.flatnonzero(_runs([group[slots]]))
        members = np.diff(np.append(first, len(slots)))
        at, leader = starts[order[slots]], np.repeat(starts[order[slots[first]]], members)
        branch = np.full(len(slots), depth)
        for place in reversed(deep):
            branch[words[at + place] != words[leader + place]] = place
        branch = np.minimum.reduceat(branch, first)
        split = np.repeat(branch < depth, members)  # the others are equal to the end
        branch, slots, at = np.repeat(branch, members)[split], slots[split], at[split]
        key = words[at + branch]
        own = group[slots]
        by = np.lexsort((key, own))
        order[slots] = order[slots][by]
        begins = _runs([own, key[by]])
        new[slots] |= begins
        # A group is named after its first slot, which keeps names ascending and unique.
        group[slots] = slots[np.maximum.accumulate(np.where(begins, np.arange(len(slots)), 0))]
        sizes = np.diff(np.append(np.flatnonzero(begins), len(slots)))
        slots = slots[np.repeat(sizes > 1, sizes)]
    return order, new
