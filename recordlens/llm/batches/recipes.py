"""Plan sequence packing from a histogram of chunk lengths.

A *packing strategy* is a combination of lengths that share a sequence. All strategies of up to
three lengths that exactly fill a window are enumerated, and non-negative least squares finds the
repeat counts that best reproduce the histogram (Krell et al., Efficient Sequence Packing without
Cross-contamination, 2021). The counts are rounded, and the remaining chunks are packed with
best-fit decreasing. The cost depends on the window size, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

PackingStrategy = tuple[int, ...]

# The solver stops once no strategy could cover more than a fraction of a chunk or of the histogram.
_ABSOLUTE_TOLERANCE = 0.5
_RELATIVE_TOLERANCE = 1e-4
_STEPS_PER_LENGTH = 10


def plan_packing_strategies(histogram: np.ndarray) -> Counter[PackingStrategy]:
    """Return the number of sequences per strategy such that every chunk is packed exactly once.

    Args:
        histogram: Chunk counts indexed by length, from 0 (always empty) to the window size.
    """
    partial_histogram = np.append(histogram[:-1], 0)
    strategies = enumerate_exact_strategies(partial_histogram > 0)
    repeats = nonnegative_least_squares(
        strategies, partial_histogram.astype(np.float64)
    )
    # Rounding down can pack tighter, as it leaves more short chunks for best-fit to fill gaps with.
    plans = [
        _complete_packing_plan(strategies, round_fn(repeats), histogram)
        for round_fn in (np.rint, np.floor)
    ]
    return min(plans, key=Counter.total)


def select_sequences_to_repack(
    plan: Counter[PackingStrategy], window: int, max_padding: float
) -> Counter[PackingStrategy]:
    """Select the fewest sequences that must be concatenated and re-split to meet the padding limit.

    The remaining padding is at most the fraction ``max_padding``, or else less than one window.
    """
    total_tokens = sum(sum(strategy) * repeats for strategy, repeats in plan.items())
    max_sequences = max(
        -(-total_tokens // window), int(total_tokens / (1 - max_padding) / window)
    )
    selected = Counter()
    excess_padding = (plan.total() - max_sequences) * window
    for strategy in sorted(plan, key=lambda lengths: (sum(lengths), lengths)):
        if excess_padding <= 0:
            break
        padding = window - sum(strategy)
        selected[strategy] = min(plan[strategy], -(-excess_padding // padding))
        excess_padding -= selected[strategy] * padding
    return selected


def _complete_packing_plan(
    strategies: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[PackingStrategy]:
    """Apply each strategy up to its repeat count, then pack the remaining chunks with best-fit."""
    plan = Counter()
    remaining = histogram.astype(np.int64)
    used_indices = np.flatnonzero(repeats > 0)
    for index in used_indices[np.argsort(-repeats[used_indices], kind="stable")]:
        strategy = tuple(int(length) for length in strategies[index] if length)
        required = Counter(strategy)
        count = min(
            int(repeats[index]),
            *[remaining[length] // n for length, n in required.items()],
        )
        np.subtract.at(remaining, list(strategy), count)
        plan[strategy] += int(count)
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_strategies(is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of present lengths that sum to the window. 0 means unused."""
    window = len(is_present) - 1
    is_allowed = np.append(True, is_present[1:])
    a, b = (
        axis.ravel()
        for axis in np.meshgrid(*[np.flatnonzero(is_allowed)] * 2, indexing="ij")
    )
    c = window - a - b
    candidates = np.column_stack([a, b, c])[(a >= b) & (b >= c) & (c >= 0)]
    return candidates[is_allowed[candidates[:, 2]]]


def nonnegative_least_squares(
    strategies: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the repeat counts that best fit the histogram, using the Lawson-Hanson algorithm.

    An active-set method uses at most one strategy per length, which keeps the rounding error small.
    """
    repeats = np.zeros(len(strategies))
    active_set = _ActiveSet(strategies, histogram)
    tolerance = max(_ABSOLUTE_TOLERANCE, _RELATIVE_TOLERANCE * histogram.mean())
    a, b, c = strategies.T.copy()
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(strategies) else 0):
        residual = histogram - active_set.pieces(repeats[active_set.members])
        gains = residual[a] + residual[b] + residual[c]
        if gains.max() <= tolerance or not active_set.add(int(gains.argmax())):
            break
        # Step towards the unconstrained solution, each time dropping the first strategy to reach zero.
        while (unconstrained := active_set.solve()).min() < 0:
            current = repeats[active_set.members]
            step_sizes = np.divide(
                current,
                current - unconstrained,
                out=np.full_like(current, np.inf),
                where=unconstrained < 0,
            )
            repeats[active_set.members] = (
                current + step_sizes.min() * (unconstrained - current)
            ).clip(0)
            repeats[active_set.remove(int(step_sizes.argmin()))] = 0
        repeats[active_set.members] = unconstrained
    return repeats


class _ActiveSet:
    """The active strategies and the inverse of their Gram matrix, maintained by rank-one updates."""

    def __init__(self, strategies: np.ndarray, histogram: np.ndarray) -> None:
        self._recipes = strategies
        self._histogram = histogram
        self._inverse = np.zeros((len(histogram), len(histogram)))
        self.members = np.empty(0, np.int64)

    def pieces(self, repeats: np.ndarray) -> np.ndarray:
        """Return the histogram of chunks that the active strategies use at these repeat counts."""
        lengths = self._recipes[self.members].ravel()
        return np.bincount(
            lengths, np.repeat(repeats, 3) * (lengths > 0), len(self._histogram)
        )

    def solve(self) -> np.ndarray:
        """Return the unconstrained least-squares repeat counts of the active strategies."""
        size = len(self.members)
        return self._inverse[:size, :size] @ self._products(self._histogram)

    def add(self, strategy_index: int) -> bool:
        """Add a strategy, or return False if it is a linear combination of the active ones."""
        size = len(self.members)
        lengths = self._recipes[strategy_index]
        column = np.bincount(lengths, lengths > 0, len(self._histogram))
        dot_products = self._products(column)
        update = np.append(self._inverse[:size, :size] @ dot_products, -1)
        schur_complement = column @ column - dot_products @ update[:-1]
        if schur_complement < 1e-9 or size + 1 == len(self._histogram):
            return False
        self._inverse[size], self._inverse[:, size] = 0, 0
        self._inverse[: size + 1, : size + 1] += np.outer(
            update, update / schur_complement
        )
        self.members = np.append(self.members, strategy_index)
        return True

    def remove(self, position: int) -> int:
        """Remove the member at ``position`` and return its strategy index. The last one replaces it."""
        size = len(self.members)
        strategy_index = self.members[position]
        inverse = self._inverse[:size, :size]
        inverse -= np.outer(
            inverse[position], inverse[position] / inverse[position, position]
        )
        inverse[position] = inverse[-1]
        inverse[:, position] = inverse[:, -1]
        self.members[position] = self.members[-1]
        self.members = self.members[:-1]
        return strategy_index

    def _products(self, column: np.ndarray) -> np.ndarray:
        return column[self._recipes[self.members]].sum(axis=1)


def best_fit_decreasing(histogram: np.ndarray) -> Counter[PackingStrategy]:
    """Pack chunks longest first into the tightest bin that fits, handling equal lengths in bulk."""
    window = len(histogram) - 1
    bin_groups: list[tuple[int, PackingStrategy, int]] = [
        (window, (), int(histogram.sum()))
    ]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity, strategy, count = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            chunks_per_bin = min(capacity // length, remaining)
            bins_used = min(count, remaining // chunks_per_bin)
            insort(
                bin_groups,
                (
                    capacity - chunks_per_bin * length,
                    strategy + (length,) * chunks_per_bin,
                    bins_used,
                ),
            )
            if bins_used < count:
                insort(bin_groups, (capacity, strategy, count - bins_used))
            remaining -= chunks_per_bin * bins_used
    plan: Counter[PackingStrategy] = Counter()
    for _, strategy, count in bin_groups:
        plan[strategy] += count if strategy else 0
    return +plan
