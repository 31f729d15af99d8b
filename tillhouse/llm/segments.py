"""Pigeonhole signatures of shingle sets for exact set similarity joins.

Two sets that meet a Jaccard threshold differ in at most ``h`` shingles, where ``h`` depends on their sizes.
The shingle universe is partitioned into segments, each with two probes: one matches if the sets' subsets in that
segment are equal, the other if they are at most one deletion apart. Each differing shingle fails at most one probe,
so at least one of any ``h + 1`` probes must match. See Deng, Li, Wen and Feng, "An efficient partition based method
for exact set similarity joins", VLDB 2015.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillhouse.llm.words import combine, window_hashes, word_hashes

# Extra segments beyond the required h + 1 let a set skip those that are empty or full of common phrases.
_SPARE_SEGMENTS, _NEEDED_PER_FURTHER_SPARE = 2, 7


@dataclass(frozen=True)
class SegmentScheme:
    """Partitioning scheme for ``shingle_words``-word shingles at the Jaccard threshold ``numerator / denominator``.

    A size band is identified by its maximum set size. Two sets are compared in the band of the smaller one.
    """

    shingle_words: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> SegmentScheme:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must lie in (0, 1]."
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio(),
        )

    def halfway(self) -> SegmentScheme:
        """Return the scheme for half the Jaccard distance.

        By the triangle inequality, two sets within that distance of a third set meet the original threshold.
        """
        return SegmentScheme(
            self.shingle_words, self.numerator + self.denominator, 2 * self.denominator
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. Non-empty text shorter than a shingle yields one shingle."""
        hashes = word_hashes(text.lower().split())
        sorted_hashes = np.sort(
            window_hashes(hashes, min(self.shingle_words, len(hashes)))
        )
        return np.concatenate(
            (
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )

    def most_differences(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum symmetric difference size at which sets of these sizes meet the threshold."""
        return (
            (self.denominator - self.numerator)
            * (size + other_size)
            // (self.denominator + self.numerator)
        )

    def bands(self, size: int) -> list[int]:
        """Return the bands that can contain a set of this size or a smaller matching set."""
        bands, band = [], 0
        while band < size:
            band += band // 2 + 1
            if band * self.denominator >= size * self.numerator:
                bands.append(band)
        return bands

    def chances_needed(self, size: int, band: int) -> int:
        """Return the number of probes a set of this size needs to guarantee finding every match in ``band``."""
        max_match_size = (
            size * self.denominator // self.numerator if size <= band else band
        )
        return self.most_differences(size, max_match_size) + 1

    def subset_signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one signature per segment of ``band``, hashing the segment id and the ``shingles`` in it."""
        return self._partition(shingles, band)[1].view(np.int64)

    def deletion_signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment ids and signatures for each segment's subset and all its 1-deletion variants.

        The signatures are rehashed to keep them distinct from subset signatures.
        """
        segment_ids, subset_hashes = self._partition(shingles, band)
        signatures = combine(
            np.concatenate((subset_hashes, subset_hashes[segment_ids] - shingles)), 1
        )
        return np.concatenate(
            (np.arange(len(subset_hashes)), segment_ids)
        ), signatures.view(np.int64)

    def _partition(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment id and each segment's hash. Hashes are sums, so deletion is a subtraction."""
        n_probes = self.chances_needed(band, band)
        n_segments = n_probes + _SPARE_SEGMENTS + n_probes // _NEEDED_PER_FURTHER_SPARE
        segment_ids = ((shingles >> 32) * n_segments >> 32).view(np.int64)
        subset_hashes = combine(np.arange(n_segments, dtype=np.uint64), band)
        np.add.at(subset_hashes, segment_ids, shingles)
        return segment_ids, subset_hashes
