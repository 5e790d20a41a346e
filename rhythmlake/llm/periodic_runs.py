"""Finds stretches in which a text repeats itself periodically, and cuts the repetitions.

A run is a longest stretch of words with a period: words that far apart are equal.
Runs come from a suffix automaton of the words. Its states form a tree in which
the way from the root to a text position passes all that ends there. Each word
accesses its way as in a link-cut tree: the way is recoloured with the word's
position, in whole segments of one earlier colour. A segment's colour is the last
position where its phrases ended before; if that is no further away than they are
long, they stand there twice in a row, and successive squares of one distance make
a run. As the tree is complete before the first access, its segments lie in stacks
on its heavy chains, and a word costs a few steps whatever the text.

Only stretches where phrases of half the least length recur go through the
automaton; every run lies within one. Words are compared by 64-bit hashes, exactly as
written. Null and empty texts have no runs; a very long text is handled alone, in
memory of some hundred times its repetitive stretches. Repeated rows give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rhythmlake.llm.spans import WHITE, Texts, annotate, find_words, hash_spans, mix, shingle_hashes

#: Shorter runs don't count.
LEAST_WORDS = 12

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
FIELDS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and greatest phrase lengths by state, and each word's state."""
    link, length, steps, states = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        steps.append({})
        states.append(new)
        at, last = last, new
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at < 0:
            continue
        next_ = steps[at][word]
        if length[next_] != length[at] + 1:
            copy = len(link)
            link.append(link[next_])
            length.append(length[at] + 1)
            steps.append(steps[next_].copy())
            link[next_] = copy
            while at >= 0 and steps[at].get(word) == next_:
                steps[at][word] = copy
                at = link[at]
            next_ = copy
        link[new] = next_
    return link, length, states


def _heavy_chains(link: list[int], length: list[int]) -> list[int]:
    """The topmost state of each state's chain; a state's chain goes on with its largest subtree."""
    order = np.argsort(np.array(length), kind="stable").tolist()[1:]
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of at least two periods: start, length and smallest period."""
    link, length, states = _automaton(words)
    top = _heavy_chains(link, length)
    # For each chain its segments as (greatest length, colour), the topmost last.
    chains: dict[int, list[tuple[int, int]]] = {}
    latest: dict[int, list[int]] = {}
    found = []
    for end, state in enumerate(states):
        while state:
            depth, head = length[state], top[state]
            state = link[head]
            segments = chains.get(head)
            if segments is None:
                chains[head] = [(depth, end)]
                continue
            reached = 0
            while reached < depth and segments:
                reached, colour = segments[-1]
                if reached <= depth:
                    segments.pop()
                else:
                    reached = depth
                period = end - colour
                if period <= reached:
                    run = latest.get(period)
                    if run is None or run[1] < end - 1:
                        # The first square of a run ends two periods after its start.
                        run = latest[period] = [end - 2 * period + 1, end, period]
                        found.append(run)
                    run[1] = end
            segments.append((depth, end))
    return [(start, last + 1 - start, period) for start, last, period in found]


def _repetitive(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of words, each within a text, that contain every run of ``2 * size`` words or more.

    A run's words all lie in phrases of ``size`` words that the run holds twice.
    """
    phrases, limits = shingle_hashes(hashes, bounds, size)
    counts = np.diff(limits)
    group = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(phrases)) - limits[group] + bounds[group]
    before = -1
    while len(at) and len(at) != before:
        before = len(at)
        keys = mix(phrases ^ (group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        phrases, group, at = phrases[again], group[again], at[again]
        if len(at):
            # What repeats only in another stretch is no run and drops out in the next turn.
            group = np.cumsum(np.concatenate([[0], (np.diff(at) > size) | (np.diff(group) != 0)]))
    if len(at):
        first = np.flatnonzero(np.concatenate([[True], np.diff(group) > 0]))
        yield from zip(at[first].tolist(), (at[np.append(first[1:], len(at)) - 1] + size).tolist())


def _describe(texts: Texts, least: int) -> dict[str, object]:
    words = find_words(texts, WHITE)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for low, high in _repetitive(hashes, words.bounds, least // 2):
        text = int(np.searchsorted(words.bounds, low, "right")) - 1
        place = low - int(words.bounds[text])
        own = [(place + start, length, period) for start, length, period in find_runs(hashes[low:high].tolist()) if length >= least]
        runs.setdefault(text, []).extend(own)
    collapsed = []
    data = texts.data.tobytes()
    for text, (a, b) in enumerate(zip(texts.offsets.tolist(), texts.offsets[1:].tolist())):
        own = data[a:b].split()
        if runs.get(text):
            kept = np.ones(len(own) + 1, bool)
            for start, length, period in runs[text]:
                kept[start + period : start + length] = False
            own = [own[i] for i in np.flatnonzero(kept[:-1])]
        collapsed.append(b" ".join(own))
    every = [sorted(runs.get(text, []), key=lambda r: (r[0], r[2])) for text in range(len(collapsed))]
    flat = np.array([r for own in every for r in own], np.int64).reshape(-1, 3)
    structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], RUN.names)
    bounds = np.concatenate([[0], np.cumsum([len(own) for own in every])]).astype(np.int32)
    return {"n_words": np.diff(words.bounds), "runs": pa.ListArray.from_arrays(pa.array(bounds), structs), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}


def periodic_runs(docs: DataFrame, keep: tuple[str, ...] | list[str] = ("doc_id",), least: int = LEAST_WORDS) -> DataFrame:
    """Each document's ``keep`` columns as ``row``, its ``runs`` by start and period, and its text ``collapsed``.

    Of each run, the first period stays in the collapsed text; words are joined by
    single spaces. Runs start at a word number from 0 and hold ``least`` words or more.
    """
    return annotate(docs, lambda texts: _describe(texts, least), FIELDS, keep)
