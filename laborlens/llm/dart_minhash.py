"""Weighted MinHash signatures by throwing darts.

Each element owns a region as high as its weight. Hashed darts fall on it at a rate
of one per unit of area along the rank axis, each aimed at one coordinate of the
signature; a coordinate keeps its earliest dart. Two sets agree on a coordinate with
a probability equal to their weighted Jaccard similarity. Only darts up to a rank
that fills the signature are looked at, so a set of n elements costs about n plus
the length of the signature times its logarithm.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def signatures(elements: np.ndarray, owners: np.ndarray, n_sets: int, length: int,
               weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures (n_sets x length) of sets given as element hashes with the number of
    the owning set. Without ``weights`` every element weighs 1. Sets without weight
    keep infinite values."""
    height = np.ones(len(elements))
    if weights is not None:  # a region is cut into layers of height 1, the top one may be lower
        layers = np.ceil(weights).astype(np.int64)
        owners, top = np.repeat(owners, layers), np.repeat(weights, layers)
        layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
        elements = mix(np.repeat(elements, layers) + layer.astype(np.uint64) * _M1)
        height = np.minimum(top - layer, 1.0)
    total = np.bincount(owners, weights=height, minlength=n_sets)
    found = np.full(n_sets * length, np.inf)
    reach = length * (np.log(length) + 2) / np.maximum(total, 1e-12)
    open_sets = total > 0
    while open_sets.any():
        on = open_sets[owners]
        e, o, h = elements[on], owners[on], height[on]
        rank, throw = np.zeros(len(e)), np.zeros(1, np.uint64)
        while len(e):
            throw = throw + np.uint64(1)
            dart = mix(e + throw * _GOLDEN)
            rank = rank - np.log(_unit(dart))
            near = rank <= reach[o]
            e, o, h, rank, dart = e[near], o[near], h[near], rank[near], dart[near]
            aim = mix(dart)
            hit = _unit(mix(aim)) <= h
            np.minimum.at(found, (o * length + (aim % np.uint64(length)).astype(np.int64))[hit], rank[hit])
        open_sets &= np.isinf(found.reshape(n_sets, length)).any(axis=1)
        reach = np.where(open_sets, reach * 2, reach)
    return found.reshape(n_sets, length)
