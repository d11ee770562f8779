"""Locality-sensitive hashing (LSH) and exact computation of edit distance between sequences of word hashes.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current word, and a random bit derived from the step and that word decides whether to advance. Two walks misaligned by
an edit soon realign, so a small edit distance maps to a small Hamming distance between the embeddings. Each embedding
is then hashed by sampling a few of its positions.
"""

from dataclasses import dataclass

import numpy as np

# A walk advances on half of its steps on average, so this many steps per word rarely run past the end.
_STEPS_PER_WORD = 1.5
_SAMPLED_POSITIONS = 3
_TRIALS = 500
_MAX_REPETITIONS = 4096
_EDIT_COST = 1 << 32


@dataclass(frozen=True)
class WalkHashes:
    """A family of independent CGK hash functions over windows of ``length`` words.

    Both arrays have one row per step and one column per hash function. Unsampled positions have a weight of zero.
    """

    length: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, length: int, num_hashes: int, rng: np.random.Generator
    ) -> "WalkHashes":
        """Generate ``num_hashes`` hash functions with random coin flips and sampled positions."""
        shape = (int(_STEPS_PER_WORD * length), num_hashes)
        coins, weights = (
            rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1 for _ in range(2)
        )
        return cls(
            length,
            coins,
            weights * (rng.random(shape).argsort(axis=0) < _SAMPLED_POSITIONS),
        )

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, recall: float, rng: np.random.Generator
    ) -> "WalkHashes":
        """Return just enough hash functions to reach ``recall`` on simulated windows with ``num_edits`` edits."""
        sources = rng.integers(
            1 << 64, size=(_TRIALS, length + num_edits), dtype=np.uint64
        )
        edited = np.array(
            [_with_random_edits(source, length, num_edits, rng) for source in sources]
        )
        symbols = np.append(sources[:, :length], edited)
        starts = length * np.arange(2 * _TRIALS)
        num_hashes = 64
        while num_hashes <= _MAX_REPETITIONS:
            hashes = cls.draw(length, num_hashes, rng)
            source_sigs, edited_sigs = np.split(hashes.signatures(symbols, starts), 2)
            meets_recall = (
                np.logical_or.accumulate(source_sigs == edited_sigs, axis=1).mean(
                    axis=0
                )
                >= recall
            )
            if meets_recall[-1]:
                num_required = meets_recall.argmax() + 1
                return cls(
                    length,
                    hashes.coins[:, :num_required].copy(),
                    hashes.weights[:, :num_required].copy(),
                )
            num_hashes *= 4
        raise ValueError(
            f"a recall of {recall} is out of reach with {num_edits} edits in {length} words"
        )

    def signatures(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute a signature per window (row) and hash function (column), truncating windows at their ``ends``."""
        last_positions = (
            starts + self.length
            if ends is None
            else np.minimum(starts + self.length, ends)
        ) - 1
        positions = np.tile(starts, (self.coins.shape[1], 1))
        signatures = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            current = symbols.take(positions)
            sampled = np.flatnonzero(weights)
            signatures[sampled] += current[sampled] * weights[sampled, None]
            current *= coins[:, None]
            positions += current.view(np.int64) < 0
            np.minimum(positions, last_positions, out=positions)
        return signatures.T


def find_closest_substrings(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, return the edit distance, start and end of the region's substring closest to the pattern.

    Ties go to the earliest substring. Each dynamic programming cell packs the distance into its high bits and the
    start offset into its low bits.
    """
    ends = np.arange(regions.shape[1] + 1)
    insertion_costs = ends * _EDIT_COST
    costs = np.tile(ends, (len(regions), 1))
    for symbols in patterns.T:
        substitution_costs = costs[:, :-1] + (regions != symbols[:, None]) * _EDIT_COST
        costs += _EDIT_COST
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
    return *np.divmod(costs.min(axis=1), _EDIT_COST), costs.argmin(axis=1)


def _with_random_edits(
    source: np.ndarray, length: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``num_edits`` random deletions, substitutions or insertions and return the first ``length`` symbols."""
    edited = list(source)
    for i in sorted(rng.choice(length, num_edits, replace=False), reverse=True):
        new_symbol = rng.integers(1 << 64, dtype=np.uint64)
        edited[i : i + 1] = ([], [new_symbol], [new_symbol, edited[i]])[rng.integers(3)]
    return np.array(edited[:length])
