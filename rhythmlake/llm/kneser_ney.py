"""Kneser-Ney models of word pairs for two classes of text, with shared backoff counts.

Words are numbered from 0. A pair's own share falls back on how many different
words stand before the second word in the class, and that on the same figure over
both classes together: what is rare in both has about the same probability in both
and says little about the class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Taken off each word's and each pair's count and handed to the next level.
WORD_DISCOUNT, PAIR_DISCOUNT = 2.0, 5.0
#: Texts that speak for the next level after every first word, so that a class with few texts isn't sure of its pairs.
PRIOR_TEXTS = 100.0
#: By how many standard deviations a count must differ from a chance split between the classes to tell them apart.
LEAST_DEVIATIONS = 4.0


class PairCounts(NamedTuple):
    """What the models are made of; rows are classes 0 and 1, columns words or pairs.

    ``before``: after how many different words each word occurs; ``shared``: the same
    in either class; ``after``: how many texts' pairs begin with each word;
    ``pairs``: ascending numbers (first word * number of words + second word), with
    ``texts`` as how many texts hold each. Pairs that are left out count as 0.
    """

    before: np.ndarray
    shared: np.ndarray
    after: np.ndarray
    pairs: np.ndarray
    texts: np.ndarray


class ClassModels(NamedTuple):
    """Word probabilities, the share that each first word leaves to them, and the pairs' own shares."""

    words: np.ndarray
    rest: np.ndarray
    pairs: np.ndarray
    own: np.ndarray


def _differ(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Whether each column's split between the classes is farther from ``shares`` than chance explains."""
    both = counts.sum(0)
    return np.abs(counts[1] - both * shares[1]) > LEAST_DEVIATIONS * np.sqrt(both * shares[0] * shares[1])


def without_chance(counts: PairCounts) -> PairCounts:
    """Counts in which only what one class clearly prefers tells the classes apart.

    A fixed discount leaves many pairs just above it in one class and just below
    it in the other, the more the larger the sample: ordinary pairs, and those of
    phrases that recur in a dozen texts. Such pairs are left out, and such words
    are divided between the classes like all words.
    """
    words = counts.before.sum(1) / max(counts.before.sum(), 1)
    before = np.where(_differ(counts.before, words), counts.before, np.outer(words, counts.before.sum(0)))
    telling = _differ(counts.texts, counts.after.sum(1) / max(counts.after.sum(), 1))
    return counts._replace(before=before, pairs=counts.pairs[telling], texts=counts.texts[:, telling])


def fit(counts: PairCounts) -> ClassModels:
    """Both classes' models by the same rule. Each sums to 1 over the second words, whatever the first."""
    n = len(counts.shared)
    shared = (counts.shared + 0.5) / (counts.shared + 0.5).sum()
    taken = np.maximum(counts.before - WORD_DISCOUNT, 0) / np.maximum(counts.before.sum(1, keepdims=True), 1)
    words = taken + (1 - taken.sum(1, keepdims=True)) * shared
    first = counts.pairs // n
    own = np.maximum(counts.texts - PAIR_DISCOUNT, 0) / (counts.after[:, first] + PRIOR_TEXTS)
    rest = 1 - np.stack([np.bincount(first, share, minlength=n) for share in own])
    return ClassModels(words, rest, counts.pairs, own)


def probabilities(models: ClassModels, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The probability of each second word after its first, in class 0 and in class 1."""
    out = models.rest[:, first] * models.words[:, second]
    if len(models.pairs):
        pair = first * models.words.shape[1] + second
        at = np.minimum(np.searchsorted(models.pairs, pair), len(models.pairs) - 1)
        out += np.where(models.pairs[at] == pair, models.own[:, at], 0)
    return out


def log_ratios(models: ClassModels, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The log of how much likelier each word is in class 1 than in class 0."""
    ordinary, special = probabilities(models, first, second)
    return np.log(special / ordinary)
