"""An inverted index of segment subsets and their 1-deletion neighbourhoods, for sets that fit in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.segments import SegmentScheme

# Up to this many sets, verifying all of them is cheaper than probing the index.
_SMALL_SET_COUNT = 16


class SegmentIndex:
    """A Jaccard similarity search index over a group of similar ``sets``.

    For verification, each set is stored as its symmetric difference from the shingles found in most sets. These
    deltas are small, and the symmetric difference of two sets equals that of their deltas.
    """

    def __init__(self, scheme: SegmentScheme, sets: Sequence[np.ndarray]) -> None:
        self._scheme, self._sets = scheme, sets
        self._postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        self._usual = shingles[2 * counts > len(sets)]
        deltas = list(map(self._difference, sets))
        self._sizes, self._lengths = (
            np.array(list(map(len, arrays))) for arrays in (sets, deltas)
        )
        self._differences, self._starts = (
            np.concatenate(deltas),
            np.cumsum(self._lengths) - self._lengths,
        )

    def partners(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the sets whose Jaccard similarity with ``shingles`` meets the threshold."""
        is_candidate = np.full(len(self._sets), len(self._sets) <= _SMALL_SET_COUNT)
        if len(self._sets) > _SMALL_SET_COUNT:
            for band in self._scheme.bands(len(shingles)):
                is_candidate[self._probe(shingles, band)] = True
        candidates = np.flatnonzero(is_candidate)
        query_delta = self._difference(shingles)

        lengths = self._lengths[candidates]
        is_shared = np.isin(
            self._differences[_concat_ranges(self._starts[candidates], lengths)],
            query_delta,
        )
        overlaps = np.bincount(
            np.repeat(np.arange(len(candidates)), lengths)[is_shared],
            minlength=len(candidates),
        )
        max_differences = self._scheme.most_differences(
            len(shingles), self._sizes[candidates]
        )
        return candidates[len(query_delta) + lengths - 2 * overlaps <= max_differences]

    def _probe(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the candidate set indices in ``band``, using the probes with the fewest postings.

        Each segment offers two probes: one for its exact subset and one for its 1-deletion neighbourhood.
        """
        signatures, set_ids = self._postings_in(band)
        subsets = self._scheme.subset_signatures(shingles, band)
        segments, neighbours = self._scheme.deletion_signatures(shingles, band)
        query_signatures = np.concatenate((subsets, neighbours))
        probe_ids = np.concatenate((np.arange(len(subsets)), len(subsets) + segments))

        starts = np.searchsorted(signatures, query_signatures)
        counts = np.searchsorted(signatures, query_signatures, "right") - starts
        cheapest_probes = np.argsort(np.bincount(probe_ids, counts))[
            : self._scheme.chances_needed(len(shingles), band)
        ]
        is_selected = np.isin(probe_ids, cheapest_probes)
        return set_ids[_concat_ranges(starts[is_selected], counts[is_selected])]

    def _postings_in(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted signatures of all sets in ``band`` and the set index of each, cached per band."""
        if band not in self._postings:
            per_set = [self._signatures(shingles, band) for shingles in self._sets]
            signatures = np.concatenate(per_set)
            set_ids = np.repeat(np.arange(len(per_set)), list(map(len, per_set)))
            order = np.argsort(signatures)
            self._postings[band] = signatures[order], set_ids[order]
        return self._postings[band]

    def _signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        if band not in self._scheme.bands(len(shingles)):
            return np.empty(0, np.int64)
        _, neighbours = self._scheme.deletion_signatures(shingles, band)
        return np.concatenate(
            (self._scheme.subset_signatures(shingles, band), neighbours)
        )

    def _difference(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._usual, assume_unique=True)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
