"""Suffix arrays by induced sorting, with numpy doing each bucket at once."""

from __future__ import annotations

import numpy as np


def _ranks(names: np.ndarray) -> np.ndarray:
    """Rank of each suffix of ``names``, numbers from 0 without gaps.

    Each round sorts by twice as many names as the one before, and only what is still tied.
    A tied suffix has the rank of the first in its group.
    """
    n, step = len(names), 1
    count = np.bincount(names)
    rank = (np.cumsum(count) - count)[names]
    tied = np.flatnonzero(count[names] > 1)
    while len(tied):
        after = tied + step
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[tied] * (n + 1) + following
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        group, at = rank[tied], np.arange(len(tied))
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], at, 0))
        rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - first
        tied = tied[~(new & np.r_[new[1:], True])]
        step *= 2
    return rank


def _deal(at: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their characters, order kept."""
    if len(at):
        chars = text[at]
        order = np.argsort(chars, kind="stable")
        at, chars = at[order], chars[order]
        cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        begins = [0, *cuts.tolist()]
        for begin, end, char in zip(begins, [*begins[1:], len(at)], chars[begins].tolist()):
            buckets[char].append(at[begin:end])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the ordered leftmost-smaller ones, larger types first, then smaller types."""
    width = int(text.max()) + 1
    start: list[list[np.ndarray]] = [[] for _ in range(width)]
    _deal(seeds, text, start)
    larger: list[list[np.ndarray]] = [[] for _ in range(width)]
    lower: list[list[np.ndarray]] = [[] for _ in range(width)]
    empty = np.zeros(0, np.int64)
    for buckets, wanted, chars in ((larger, False, range(width)), (lower, True, range(width - 1, -1, -1))):
        for char in chars:
            now = np.concatenate([empty, *buckets[char]])
            done = []
            while len(now):  # a run of one character induces within its own bucket
                done.append(now)
                before = now[now > 0] - 1
                before = before[smaller[before] == wanted]
                same = text[before] == char
                _deal(before[~same], text, buckets)
                now = before[same]
            buckets[char] = [np.concatenate([empty, *done])]
            other = np.concatenate([empty, *start[char]]) if not wanted else larger[char][0][::-1]
            before = other[other > 0] - 1
            _deal(before[smaller[before] == wanted], text, buckets)
    lower[0] = [np.array([len(text) - 1])]
    return np.concatenate([x for char in range(width) for x in (larger[char][0], lower[char][0][::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order.

    ``text`` holds small non-negative integers and ends with its only 0.  Suffixes are
    classed as smaller or larger than the next one.  The leftmost smaller of each run
    cut the text into pieces; sorting the pieces, and then the text made of their
    names, orders those suffixes, and they induce the order of the rest.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.min_scalar_type(int(text.max())))  # numpy sorts short integers by radix
    ends = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.r_[np.repeat(text[ends] < text[ends + 1], np.diff(np.r_[-1, ends])), True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    rough = _induce(text, smaller, leftmost)
    is_left = np.zeros(len(text), bool)
    is_left[leftmost] = True
    order = rough[is_left[rough]]
    number = np.zeros(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    length = np.diff(np.r_[leftmost, len(text)]) + 1
    a, b = order[:-1], order[1:]
    equal = length[number[a]] == length[number[b]]
    compare = np.flatnonzero(equal)
    offset = 0
    while len(compare):
        compare = compare[offset < length[number[a[compare]]]]
        within = np.minimum(a[compare] + offset, len(text) - 1), np.minimum(b[compare] + offset, len(text) - 1)
        same = text[within[0]] == text[within[1]]
        equal[compare[~same]] = False
        compare = compare[same]
        offset += 1
    names = np.zeros(len(leftmost), np.int64)
    names[number[order]] = np.r_[0, np.cumsum(~equal)]
    sorted_left = np.empty(len(leftmost), np.int64)
    sorted_left[_ranks(names)] = leftmost
    return _induce(text, smaller, sorted_left)


def _packed(text: np.ndarray) -> tuple[np.ndarray, int, int]:
    """At each position the next characters as one integer; also how many, and the bits of each."""
    bits = max(1, int(text.max()).bit_length())
    many = 64 // bits
    out = np.zeros(len(text), np.uint64)
    chars = text.astype(np.uint64)
    for k in range(many):
        out <<= np.uint64(bits)
        out[:max(0, len(text) - k)] |= chars[k:]
    return out, many, bits


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, that each suffix shares with the one before it in order; by text position.

    In text order the value drops by at most one from a position to the next.  It has to
    be measured only where the characters before the two suffixes differ.
    """
    n = len(text)
    before = np.full(n, n - 1)
    before[suffixes[1:]] = suffixes[:-1]
    new = np.ones(n, bool)
    new[1:] = (text[:-1] != text[before[1:] - 1]) | (before[1:] == 0)
    at = np.flatnonzero(new)
    size = np.zeros(len(at), np.int64)
    packed, many, bits = _packed(text)
    going = np.flatnonzero(at != before[at])
    # beyond ``most`` a length is still needed for the positions that follow it
    gap = np.diff(np.r_[at, n]) + most
    offset = 0
    while len(going):
        # the only 0 ends the text, so two suffixes differ before either runs out
        differ = packed[at[going] + offset] ^ packed[before[at[going]] + offset]
        last = differ != 0
        differ = differ[last]
        size[going] = offset + many
        size[going[last]] = offset + sum((differ >> np.uint64(bits * (many - k)) == 0).astype(np.int64)
                                         for k in range(1, many))
        offset += many
        going = going[~last]
        going = going[offset < gap[going]]
    owner = np.cumsum(new) - 1
    return np.clip(size[owner] - (np.arange(n) - at[owner]), 0, most)
