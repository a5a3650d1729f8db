"""Compute repeat counts for packing patterns of chunk lengths (Krell et al., 2021, "Efficient sequence packing").

Planning uses only the length histogram, so its cost depends on the sequence capacity rather than the corpus size.
"""

from collections import Counter, defaultdict

import numpy as np

# A pattern lists the (length, chunk count) pairs that make up one sequence.
Pattern = tuple[tuple[int, int], ...]

PRICING_PASSES, GRADIENT_STEPS = 30, 150
# Residuals up to this fraction of one chunk are not worth fitting.
TOLERANCE = 0.01


def plan_sequences(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts that pack exactly `histogram[n]` chunks of each length n up to the capacity."""
    patterns, repeats = fit_repeat_counts(enumerate_full_patterns(histogram), histogram)
    plans = (
        _complete_plan(patterns, round_fn(repeats + TOLERANCE), histogram)
        for round_fn in (np.rint, np.floor)
    )
    return min(plans, key=lambda plan: sum(num_sequences for _, num_sequences in plan))


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly; 0 marks an unused slot."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    blocks = [np.empty((0, 3), np.int64)]
    for shortest in np.flatnonzero(is_available[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        block = np.column_stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        blocks.append(block[is_available[block].all(axis=1)])
    return np.concatenate(blocks)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares, returning the active patterns and their repeat counts.

    For each length, a pass adds the pattern that reduces the error fastest to the active set, then runs accelerated
    projected gradient descent on that set. This keeps the solution sparse, so little is lost to rounding.
    """

    def count_chunks(active_patterns: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return np.bincount(
            active_patterns.ravel(),
            np.repeat(repeats, 3) * (active_patterns.ravel() > 0),
            len(histogram),
        )

    repeats = np.zeros(len(patterns))
    for _ in range(PRICING_PASSES):
        is_active = repeats > 0
        gain = (histogram - count_chunks(patterns[is_active], repeats[is_active]))[
            patterns
        ].sum(axis=1)
        candidates = np.flatnonzero(gain > TOLERANCE)
        if not len(candidates):
            break
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        is_active[
            candidates[np.unique(patterns[candidates], return_index=True)[1] // 3]
        ] = True

        active_patterns = patterns[is_active]
        step_size = 1 / count_chunks(active_patterns, np.ones(len(active_patterns)))[
            active_patterns
        ].sum(axis=1)
        current = lookahead = repeats[is_active]
        for iteration in range(GRADIENT_STEPS):
            updated = np.maximum(
                lookahead
                + step_size
                * (histogram - count_chunks(active_patterns, lookahead))[
                    active_patterns.T
                ].sum(axis=0),
                0,
            )
            current, lookahead = updated, updated + (updated - current) * iteration / (
                iteration + 3
            )
        repeats[is_active] = current
    return patterns[repeats > 0], repeats[repeats > 0]


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[tuple[Pattern, int]]:
    """Apply the integer repeat counts, capped by the available chunks, and pack the rest by best-fit decreasing."""
    remaining, plan = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable"):
        pattern = tuple(Counter(filter(None, patterns[index].tolist())).items())
        if feasible_repeats := min(
            int(repeats[index]),
            *(remaining[length] // count for length, count in pattern),
        ):
            plan.append((pattern, feasible_repeats))
            for length, count in pattern:
                remaining[length] -= feasible_repeats * count
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: list[int]) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing bin packing, filling sequences that share a pattern in a single step."""
    capacity = len(histogram) - 1
    bins_by_space = defaultdict(list, {capacity: [((), sum(histogram))]})
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if bins_by_space[free_space]
            )
            pattern, num_sequences = bins_by_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            bins_by_space[free_space - per_sequence * length].append(
                ((*pattern, (length, per_sequence)), num_filled)
            )
            if num_filled < num_sequences:
                bins_by_space[free_space].append((pattern, num_sequences - num_filled))
    return [
        group for free_space in range(capacity) for group in bins_by_space[free_space]
    ]
