"""Which windows of some byte strings occur more than once, by a Burrows-Wheeler transform.

All suffixes are sorted by their first bytes. Starting from classes of suffixes that
share a short prefix, a breadth-first search extends every class backward by the byte
before it (the transform), which yields the places where neighbouring suffixes have a
common prefix of 21, 22, 23, ... bytes. The search stops at the window length: suffixes
still in one class then share the whole window.
"""

from __future__ import annotations

import numpy as np

# Symbols are bytes plus one; 0 ends a string. Seven of them fit into one integer, and so
# do three ranks of up to 21 bits. Where there are more ranks, two fit, and places are
# numbered in 32 bits, which bounds the symbols sorted together.
SYMBOL_BITS = 9
PACKED_SYMBOLS = 7
RANK_BITS = 21
WIDE_RANK_BITS = 31
MAX_SYMBOLS = (1 << WIDE_RANK_BITS) - 2
SEED_LENGTH = 3 * PACKED_SYMBOLS


def _packed_symbols(symbols: np.ndarray) -> np.ndarray:
    """The next seven symbols from each place on, with nothing after a string's end."""
    keys = symbols.astype(np.int64)
    going = symbols != 0
    for step in range(1, PACKED_SYMBOLS):
        following = np.zeros_like(symbols)
        following[:-step] = symbols[step:]
        following[~going] = 0
        going = following != 0
        keys <<= SYMBOL_BITS
        keys |= following
    return keys


def _joined(bits: int, first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Ranks of ``bits`` bits each side by side in one integer."""
    keys = first.astype(np.int64)
    for ranks in others:
        keys <<= bits
        keys |= ranks
    return keys


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the places by key, and each one's rank among the distinct keys, from 1."""
    order = np.argsort(keys).astype(np.int32)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    del ordered
    # Places, and so ranks, fit 32 bits; the search holds many of these arrays at a time.
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return order, ranks


def _ranks_of_three(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_ranks`` by three ranks in turn."""
    if max(first.max(), second.max(), third.max()) < 1 << RANK_BITS:
        return _ranks(_joined(RANK_BITS, first, second, third))
    _, pairs = _ranks(_joined(WIDE_RANK_BITS, first, second))
    return _ranks(_joined(WIDE_RANK_BITS, pairs, third))


def sort_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by at least ``depth`` symbols, and their ranks by ``SEED_LENGTH``."""
    ends = np.flatnonzero(symbols == 0)
    left = np.repeat(ends.astype(np.int32), np.diff(ends, prepend=-1)) - np.arange(len(symbols), dtype=np.int32)
    order, ranks = _ranks(_packed_symbols(symbols))
    length, seeds = PACKED_SYMBOLS, None
    while seeds is None or length < depth:
        del order
        parts = [ranks]
        for part in (1, 2):
            following = np.zeros_like(ranks)
            following[: -part * length or None] = ranks[part * length :]
            following[left < part * length] = 0
            parts.append(following)
        order, ranks = _ranks_of_three(*parts)
        del parts, following
        seeds = ranks if seeds is None else seeds
        length *= 3
    return order, seeds


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def common_prefix_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each place, a number that equals another's if ``length`` symbols from there on do."""
    n = len(symbols)
    order, seeds = sort_suffixes(symbols, length)
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    # Rank of the suffix one symbol longer, and of the one that is a symbol shorter.
    longer = place[order - 1]
    shorter = place[(order + 1) % n]
    extends = (order > 0) & (symbols[order - 1] != 0)

    edges = np.flatnonzero(np.diff(seeds[order], prepend=0)).astype(np.int32)
    del seeds
    first, last = np.zeros(n, np.int32), np.zeros(n, np.int32)
    first[: len(edges)], last[: len(edges)] = edges, np.append(edges[1:], n)
    label = np.repeat(np.arange(len(edges), dtype=np.int32), last[: len(edges)] - edges)
    known = len(edges)

    def inside_classes(places):
        places = places[(places > 0) & (places < n)]
        return places[label[places] == label[places - 1]]

    changed = np.arange(n, dtype=np.int32)
    for _ in range(SEED_LENGTH, length):
        reached = longer[changed[extends[changed]]]
        cuts = np.concatenate((inside_classes(reached), inside_classes(reached + 1)))
        cuts = _distinct(cuts[label[shorter[cuts]] != label[shorter[cuts - 1]]])
        if not len(cuts):
            break
        # Each class that is cut leaves its label to its largest part, so that a suffix
        # is visited again only when its class has at least halved.
        cut_classes = _distinct(label[cuts])
        starts = np.sort(np.concatenate((first[cut_classes], cuts)))
        owner = label[starts]
        new_class = np.flatnonzero(np.diff(owner, prepend=-1))
        stops = np.append(starts[1:], 0)
        stops[np.append(new_class[1:], len(starts)) - 1] = last[owner[new_class]]
        sizes = stops - starts
        parts = np.diff(np.append(new_class, len(starts)))
        largest = np.repeat(np.maximum.reduceat(sizes, new_class), parts) == sizes
        rank_in_class = np.cumsum(largest)
        before = np.repeat(rank_in_class[new_class] - largest[new_class], parts)
        stays = largest & (rank_in_class - before == 1)
        first[owner[stays]], last[owner[stays]] = starts[stays], stops[stays]
        starts, sizes, stops = starts[~stays], sizes[~stays], stops[~stays]
        names = np.arange(known, known + len(starts))
        known += len(starts)
        first[names], last[names] = starts, stops
        changed = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        label[changed] = np.repeat(names, sizes)
    return label[place]


def repeated_windows(
    strings: list[bytes], windows: np.ndarray, copies: np.ndarray, length: int
) -> list[np.ndarray]:
    """Runs ``[start, stop)`` of window starts whose windows occur more than once.

    Of each string, the first ``windows`` starts count, each ``copies`` times; every one
    of these windows lies inside its string. Strings of more than ``MAX_SYMBOLS`` bytes,
    one more counted for each, are refused.
    """
    if sum(map(len, strings)) + len(strings) > MAX_SYMBOLS:
        raise ValueError(f"strings searched together hold more than {MAX_SYMBOLS} symbols")
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 1
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols[begins + sizes] = 0
    classes = common_prefix_classes(symbols, length)
    owner = np.repeat(np.arange(len(strings), dtype=np.int32), windows)
    offset = np.arange(len(owner), dtype=np.int32) - np.repeat((np.cumsum(windows) - windows).astype(np.int32), windows)
    found = classes[begins[owner] + offset]
    repeated = np.bincount(found, weights=copies[owner])[found] > 1
    # Runs over all strings, cut where a string starts.
    same = np.concatenate(([False], repeated[1:] & repeated[:-1] & (owner[1:] == owner[:-1])))
    opens = np.flatnonzero(repeated & ~same)
    closes = np.flatnonzero(repeated & ~np.append(same[1:], False))
    runs = np.stack((offset[opens], offset[closes] + 1), axis=1)
    return np.split(runs, np.searchsorted(owner[opens], np.arange(1, len(strings))))
