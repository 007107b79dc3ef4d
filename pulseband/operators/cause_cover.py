"""Attribute an anomaly's excess to segments with a greedy cover of its aggregated cells."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd

DIMENSIONS = ["os", "country", "city", "post_id"]

# All grouping sets, as indices into DIMENSIONS, coarsest first. A city is only identified together with its country.
_GROUPING_SETS = sorted(
    (
        os + geo + post
        for os in ((), (0,))
        for geo in ((), (1,), (1, 2))
        for post in ((), (3,))
    ),
    key=len,
)

# For each grouping set, the indices of the grouping sets that drill down by one more dimension.
_CHILD_GROUPING_SETS = {
    grouping_set: [
        _GROUPING_SETS.index(tuple(sorted({*grouping_set, *extra_dims})))
        for extra_dims in ((0,), (1,), (1, 2), (3,))
        if extra_dims[-1] not in grouping_set
    ]
    for grouping_set in _GROUPING_SETS
}
_ROOT_SEGMENT = 0

# A child segment is unaffected if it has less than this fraction of its expected excess. A change is uneven if
# unaffected children make up more than this fraction of the parent segment's baseline.
_NEGLIGIBLE_FRACTION = 0.25

# Significance threshold for a single test. Selecting among all segments uses a higher one, since with multiple
# comparisons some appear significant by chance.
_NOISE_SIGMAS = 1.5

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SegmentCriteria:
    """Thresholds for selecting the segments that explain an anomaly.

    A segment's expected excess is the total excess times its baseline share of the metric. It is significant if
    its excess is at least `min_lift` times the expected one and exceeds it by more than `min_sigmas` standard
    deviations. The selected segments are sufficient once they cover the `explained` fraction of the total excess.
    """

    explained: float = 0.75
    min_lift: float = 1.25
    min_sigmas: float = 3.0


def _round_for_exact_sums(measures: np.ndarray) -> np.ndarray:
    """Round each row just enough that adding and subtracting its values is exact in any order."""
    unit = np.spacing(
        2 * np.abs(measures).sum(axis=1, keepdims=True) + _ROUNDING_TOLERANCE**2
    )
    return np.rint(measures / unit) * unit


class _SegmentIndex:
    """Index of the segments of all grouping sets, coarsest first, with `measures` summed over their remaining cells.

    `rest` is the mask of remaining cells. The cost of removing cells depends only on how many are removed, and
    the updated sums are exactly what they would be had those cells never been included.
    """

    def __init__(self, codes: np.ndarray, measures: np.ndarray):
        self.rest = np.ones(codes.shape[1], bool)
        self._parts = {}
        # Row `i` holds each cell's segment ID within grouping set `i`.
        self.of_cell = np.full(
            (len(_GROUPING_SETS), len(self.rest)), _ROOT_SEGMENT, np.intp
        )
        members = [np.arange(len(self.rest))]
        for index, grouping_set in enumerate(_GROUPING_SETS[1:], start=1):
            keys = np.ravel_multi_index(
                codes[list(grouping_set)], codes[list(grouping_set)].max(axis=1) + 1
            )
            members.append(order := np.argsort(keys))
            is_first = np.diff(keys[order], prepend=-1) > 0
            self.of_cell[index, order] = self.of_cell[index - 1].max() + np.cumsum(
                is_first
            )
        sizes = np.bincount(self.of_cell.ravel())
        self.count = len(sizes)
        self._members = np.concatenate(members)
        self._starts = np.r_[0, np.cumsum(sizes)]
        rounded = _round_for_exact_sums(measures)
        self._figures = np.vstack([rounded, _round_for_exact_sums(measures - rounded)])
        self._sums = self._added_up(self.of_cell.ravel(), self._figures)

    @staticmethod
    def _added_up(groups: np.ndarray, measures: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(groups, np.tile(measure, len(_GROUPING_SETS)))
                for measure in measures
            ]
        )

    def sums(self, segments: np.ndarray) -> np.ndarray:
        """Return the sums with one row per measure and one column per segment."""
        return (
            self._sums[:, segments]
            .reshape(2, len(self._sums) // 2, len(segments))
            .sum(axis=0)
        )

    def locate(self, segment: int) -> tuple[tuple, np.ndarray]:
        """Return a segment's grouping set and the indices of its remaining cells."""
        cells = self._members[self._starts[segment] : self._starts[segment + 1]]
        return _GROUPING_SETS[self._starts[segment] // len(self.rest)], np.sort(
            cells[self.rest[cells]]
        )

    def parts(self, segment: int) -> list[np.ndarray]:
        """Return a segment's child segments along each dimension it is not grouped by."""
        if segment not in self._parts:
            grouping_set, cells = self.locate(segment)
            self._parts[segment] = [
                np.unique(self.of_cell[child_set, cells])
                for child_set in _CHILD_GROUPING_SETS[grouping_set]
            ]
        return self._parts[segment]

    def take_out(self, cells: np.ndarray) -> np.ndarray:
        """Remove cells from the remaining set and return the segments that contained any of them."""
        affected_segments, groups = np.unique(
            self.of_cell[:, cells].ravel(), return_inverse=True
        )
        self._sums[:, affected_segments] -= self._added_up(
            groups, self._figures[:, cells]
        )
        self.rest[cells] = False
        return affected_segments


class Anomaly:
    """An anomaly's cells, with the DIMENSIONS, `excess`, `usual` and `variance`. A null post groups all ordinary posts."""

    def __init__(self, cells: pd.DataFrame, criteria: SegmentCriteria):
        self._names = cells[DIMENSIONS].to_numpy(object)
        self._criteria = criteria
        self.whole_excess = round(cells["excess"].sum(), 9)
        self._excess = cells["excess"].to_numpy() * np.sign(self.whole_excess)
        self._usual_share = cells["usual"].to_numpy() / (cells["usual"].sum() or 1)
        # Variance scales with an overall increase in the metric.
        self._variance = cells["variance"].to_numpy() * (
            1 + max(self.whole_excess, 0) / (cells["usual"].sum() or 1)
        )
        # Actions come in bursts, so even a segment that is usually empty varies by about one burst.
        is_ordinary = cells["post_id"].isna().to_numpy()
        self._burst = max(
            cells["variance"].to_numpy()
            @ is_ordinary
            / (cells["usual"].to_numpy() @ is_ordinary or 1),
            1,
        )
        os, country, city, post = (
            pd.factorize(column, sort=True)[0] for column in self._names.T
        )
        self._codes = np.array(
            [
                os,
                country,
                pd.factorize(country * len(cells) + city, sort=True)[0],
                post + 1,
            ]
        )

    def explain(self) -> Iterator[tuple]:
        """Yield rows of (finding, *DIMENSIONS, excess, baseline share), attributing each cell to its first segment."""
        segments = _SegmentIndex(
            self._codes, np.array([self._excess, self._usual_share, self._variance])
        )
        covered, last_excess = 0.0, np.inf
        target = self._criteria.explained * abs(self.whole_excess) - _ROUNDING_TOLERANCE
        for grouping_set, cells in self._choices(segments) if self.whole_excess else ():
            excess = self._excess[cells].sum()
            # Continue past the target while segments have a similar excess, as a cutoff among them would be arbitrary.
            if covered >= target and excess < self._criteria.explained * last_excess:
                break
            dim_values = [
                value if dim in grouping_set else None
                for dim, value in enumerate(self._names[cells[0]])
            ]
            yield "segment", *dim_values, *self._figures(cells)
            covered, last_excess = covered + excess, (
                excess if covered < target else last_excess
            )
        if covered < target or not self.whole_excess:
            yield self._finding(segments), *[None] * len(DIMENSIONS), *self._figures(
                segments.rest
            )

    def _finding(self, segments: _SegmentIndex) -> str:
        if self._excess[segments.rest].sum() <= _NOISE_SIGMAS * self._noise(
            self._variance[segments.rest].sum()
        ):
            return "noise"
        return "general" if self._is_even(segments, _ROOT_SEGMENT) else "unexplained"

    def _figures(self, cells: np.ndarray) -> tuple[float, float]:
        return (
            self._excess[cells].sum() * np.sign(self.whole_excess),
            self._usual_share[cells].sum(),
        )

    def _noise(self, variance: np.ndarray) -> np.ndarray:
        return np.sqrt(variance + self._burst**2)

    def _choices(self, segments: _SegmentIndex) -> Iterator[tuple[tuple, np.ndarray]]:
        """Greedily yield the highest-scoring segment among those that are significant and changed evenly.

        Its cells are then removed from the remaining set. Only the segments that lose cells are rescored.
        """
        is_eligible = np.arange(segments.count) != _ROOT_SEGMENT
        is_eligible[
            segments.of_cell[[3 in grouping_set for grouping_set in _GROUPING_SETS]][
                :, self._codes[3] == 0
            ]
        ] = False
        heap = []
        priorities = np.empty(segments.count)
        changed = np.arange(segments.count)
        while True:
            candidates, scores = self._standing_out(
                segments, changed[is_eligible[changed]]
            )
            priorities[changed], priorities[candidates] = np.nan, -scores
            for entry in zip((-scores).tolist(), candidates.tolist()):
                heappush(heap, entry)
            while heap:
                priority, segment = heappop(heap)
                if priority == priorities[segment] and self._is_even(segments, segment):
                    break
            else:
                return
            grouping_set, cells = segments.locate(segment)
            yield grouping_set, cells
            changed = segments.take_out(cells)

    def _standing_out(
        self, segments: _SegmentIndex, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that are significant over their remaining cells, and their signal-to-noise scores."""
        excess, baseline_share, variance = segments.sums(candidates)
        expected_excess = baseline_share * abs(self.whole_excess)
        is_significant = (
            excess - expected_excess > self._criteria.min_sigmas * self._noise(variance)
        )
        is_significant &= excess >= self._criteria.min_lift * expected_excess
        return candidates[is_significant], np.round(
            excess[is_significant] ** 2 / (2 * variance + excess)[is_significant], 9
        )

    def _is_even(self, segments: _SegmentIndex, segment: int) -> bool:
        """Check that a segment's change affects most of its children along each dimension it is not grouped by."""
        for children in segments.parts(segment):
            excess, baseline_share, variance = segments.sums(children)
            expected_excess = (
                excess.sum() * baseline_share / (baseline_share.sum() or 1)
            )
            is_unaffected = (excess < _NEGLIGIBLE_FRACTION * expected_excess) & (
                expected_excess - excess > _NOISE_SIGMAS * self._noise(variance)
            )
            if (
                baseline_share[is_unaffected].sum()
                > _NEGLIGIBLE_FRACTION * baseline_share.sum()
            ):
                return False
        return True
