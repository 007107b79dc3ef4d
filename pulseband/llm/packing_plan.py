"""Plan which piece lengths to combine in a window, and how often, using only a histogram of lengths.

Uses non-negative least squares histogram packing (Krell et al., 2021). Its cost depends on the window size
rather than the corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

PackingStrategy = tuple[int, ...]

_TOLERANCE = 1e-9


def enumerate_full_strategies(
    capacity: int, max_depth: int, max_length: int | None = None
) -> Iterator[PackingStrategy]:
    """Yield every combination of at most `max_depth` lengths, in descending order, that sums to `capacity`."""
    if not capacity:
        yield ()
    elif max_depth:
        for first in range(
            min(capacity, max_length or capacity), (capacity - 1) // max_depth, -1
        ):
            yield from (
                (first, *rest)
                for rest in enumerate_full_strategies(
                    capacity - first, max_depth - 1, first
                )
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the `x >= 0` that minimizes `||matrix @ x - target||`, using the Lawson-Hanson active set method.

    The solution has at most as many non-zero entries as `matrix` has rows, so rounding it introduces little error.
    """
    x = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.intp)
    residual = target
    tolerance = _TOLERANCE * np.linalg.norm(target)
    while (neg_gradient := residual @ matrix).max() > tolerance:
        passive_set = np.union1d(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained solution until an entry reaches zero, then drop it from the passive set.
            step_sizes = np.divide(
                x[passive_set],
                x[passive_set] - unconstrained,
                out=np.full(len(passive_set), np.inf),
                where=unconstrained < 0,
            )
            x[passive_set] = np.maximum(
                x[passive_set] + step_sizes.min() * (unconstrained - x[passive_set]), 0
            )
            x[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        x[passive_set] = unconstrained
        prev_residual = residual
        residual = target - columns @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return x


def _pack_greedily(plan: Counter[PackingStrategy], remaining: np.ndarray) -> None:
    """Add the `remaining` pieces to `plan` in place, longest first, each to the fullest window with room (best-fit decreasing)."""
    capacity = len(remaining) - 1
    for length in range(capacity, 0, -1):
        while remaining[length]:
            best_fit = max(
                (strategy for strategy in plan if sum(strategy) + length <= capacity),
                key=sum,
                default=(),
            )
            per_window = int(
                min(remaining[length], (capacity - sum(best_fit)) // length)
            )
            repeats = int(remaining[length] // per_window)
            if best_fit:
                repeats = min(repeats, plan[best_fit])
                plan -= {best_fit: repeats}
            plan[
                tuple(sorted(best_fit + (length,) * per_window, reverse=True))
            ] += repeats
            remaining[length] -= repeats * per_window


def plan_windows(histogram: np.ndarray, max_depth: int = 3) -> Counter[PackingStrategy]:
    """Return the number of windows per packing strategy, such that exactly `histogram[n]` pieces of length `n` are placed.

    The last index of `histogram` is the window capacity, and `histogram[0]` must be 0.
    """
    capacity = len(histogram) - 1
    strategies = list(enumerate_full_strategies(capacity, max_depth))
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=capacity + 1) for strategy in strategies]
    ).T
    # Weight residuals by length: a missing or leftover long piece costs more padding than a short one.
    weights = np.arange(capacity + 1) / capacity
    solution = non_negative_least_squares(
        packing_matrix * weights[:, None], histogram * weights
    )

    plan, remaining = Counter(), histogram.copy()
    for strategy_idx in np.argsort(-solution, kind="stable"):
        windows_to_fill = round(solution[strategy_idx])
        # If pieces of some length run out, their slots stay empty in the remaining windows.
        while (
            windows_to_fill
            and (
                piece_counts := np.minimum(packing_matrix[:, strategy_idx], remaining)
            ).any()
        ):
            repeats = int(
                min(
                    windows_to_fill,
                    (
                        remaining[piece_counts > 0] // piece_counts[piece_counts > 0]
                    ).min(),
                )
            )
            plan[
                tuple(np.repeat(np.arange(capacity + 1), piece_counts)[::-1].tolist())
            ] += repeats
            remaining -= repeats * piece_counts
            windows_to_fill -= repeats
    _pack_greedily(plan, remaining)
    return plan
