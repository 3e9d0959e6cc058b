"""Find stretches of text that repeat themselves, and cut them down to one repeat.

A run is a stretch of words with a smallest period that no neighbouring word extends.
Two places a period apart in it start equal words up to the run's end, and the words to
their left differ if the first place is the run's start: such a pair is maximal.  So
runs are read off the maximal pairs whose distance is short against their length.

The pairs come from the tree of intervals of equal prefixes over the sorted suffixes,
walked from the leaves up.  Each interval keeps its places in text order, with the word
left of each place as its class; joining two intervals pairs places of different classes.
As both places lie closer together than half of what they share, nothing of the same
interval stands between them, so each place is compared with its neighbours only.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame

from medlake.llm.added_columns import with_text_columns
from medlake.llm.repeated_runs import merged
from medlake.llm.rolling import Rolling, mix


def _has_repeats(words: np.ndarray, size: int) -> bool:
    """Whether any ``size`` consecutive words may occur twice."""
    grams = np.sort(Rolling(mix(words.astype(np.uint64) + np.uint64(1))).windows(size))
    return bool((grams[1:] == grams[:-1]).any())


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, by prefix doubling, and what each shares with the one before it."""
    n, size = len(words), 1
    rank = np.unique(words, return_inverse=True)[1] + 1
    levels = [np.append(rank, 0).astype(np.int32)]
    while rank.max() < n:
        ahead = np.zeros(n, np.int64)
        ahead[:max(0, n - size)] = rank[size:]
        rank = np.unique(rank * (n + 1) + ahead, return_inverse=True)[1] + 1
        levels.append(np.append(rank, 0).astype(np.int32))
        size *= 2
    order = np.argsort(rank)
    one, two, shared = order[:-1], order[1:], np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        at = np.minimum(one + shared[1:], n), np.minimum(two + shared[1:], n)
        shared[1:] += ((levels[level][at[0]] == levels[level][at[1]]) & (np.maximum(*at) < n)) << level
    return order, shared


def _possible(order: np.ndarray, shared: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out suffixes whose nearest equal neighbour in the text is too far for their longest repeat."""
    longest = np.maximum(shared, np.append(shared[1:], 0))
    group = np.cumsum(shared < least)
    by_place = np.lexsort((order, group))
    gap = np.where(np.diff(group[by_place]) == 0, np.diff(order[by_place]), len(order))
    nearest = np.empty_like(order)
    nearest[by_place] = np.minimum(np.append(len(order), gap), np.append(gap, len(order)))
    kept = np.flatnonzero((longest >= least) & (longest >= times * nearest))
    if not len(kept):
        return kept, kept
    between = np.minimum.reduceat(shared[:kept[-1] + 1], np.append(0, kept[:-1] + 1))
    return order[kept], between


def _maximal_pairs(order: np.ndarray, shared: np.ndarray, words: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """(place, distance, shared words) of maximal pairs at most ``shared / times`` apart."""
    left = [-1, *words.tolist()]
    pairs = []

    def join(one: list[int], two: list[int], depth: int) -> list[int]:
        few, many = sorted((one, two), key=len)
        reach = depth // times
        for place in few:
            at = bisect_left(many, place)
            if at and place - many[at - 1] <= reach and left[place] != left[many[at - 1]]:
                pairs.append((many[at - 1], place - many[at - 1], depth))
            if at < len(many) and many[at] - place <= reach and left[place] != left[many[at]]:
                pairs.append((place, many[at] - place, depth))
        for place in few:
            insort(many, place)
        return many

    open_intervals: list[tuple[int, list[int]]] = []
    held: list[int] = []
    for place, depth in zip([*order.tolist(), -1], [*shared.tolist(), 0]):
        while open_intervals and open_intervals[-1][0] >= max(depth, least):
            inner, places = open_intervals.pop()
            held = join(places, held, inner)
        if depth >= least:
            open_intervals.append((depth, held))
        held = [place]
    return pairs


def find_runs(words: np.ndarray, shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in a sequence of word numbers, by start and period.

    A run is at least ``shortest`` words and ``repeats`` (2 or more) periods long.
    """
    times = repeats - 1
    least = -(-shortest * times // repeats)
    if len(words) < shortest or not _has_repeats(words, least):
        return []
    order, shared = _possible(*_sorted_suffixes(words), least, times)
    periods: dict[tuple[int, int], int] = {}
    for start, period, depth in _maximal_pairs(order, shared, words, least, times):
        if depth + period >= shortest:
            stretch = start, depth + period
            periods[stretch] = min(period, periods.get(stretch, period))
    return sorted(((*stretch, period) for stretch, period in periods.items()), key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, text_col: str = "text", shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Add the runs of each text and the text with one period left of each.

    Words end at ASCII white space.  New columns, replacing any of the same names:
    ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and
    period) and ``collapsed_text`` (the words left, joined by one space; a word goes if
    it lies in a run after the run's first period).  Null and empty texts have no words
    and no runs.  Each row is judged alone, so repeated rows have equal results.
    """
    def make(text: str) -> tuple:
        words = text.encode().split()
        number = {word: n for n, word in enumerate(dict.fromkeys(words))}
        runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), shortest, repeats)
        total = len(words)
        if runs:
            start, length, period = np.array(runs).T
            starts, ends = merged(start + period, start + length)
            words = [w for a, b in zip(np.append(0, ends), np.append(starts, total)) for w in words[a:b]]
        return total, [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()

    return with_text_columns(docs, text_col, "n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                             "collapsed_text string", make)
