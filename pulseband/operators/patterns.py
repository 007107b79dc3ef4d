"""Long-term patterns in a series: robust baselines, daily seasonality and level shifts."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, sort_array

from pulseband.functions.bands import quartile, quartile_sql
from pulseband.functions.clock import arrived_within, epoch_days, bucket_to_slot
from pulseband.functions.exact import to_hundredths
from pulseband.operators.quality import MAX_PLAUSIBLE_DELAY
from pulseband.operators.series import fill_unknown
from pulseband.operators.timeline import scan_in_order
from pulseband.runtime import spread


def fit_clipped_slot_baseline(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each slot's quartiles across all days, iteratively removing outliers until none remain.

    An outlier lies more than 1.5 interquartile ranges outside the quartiles. A slot has one value per day,
    so its values are clipped as a sorted array, and the array length bounds the number of iterations.
    """
    q1, q3 = (quartile_sql("state.kept", number) for number in (1, 3))
    inliers_sql = f"""transform(
        array(named_struct('q1', {q1}, 'q3', {q3})),
        q -> filter(state.kept, x -> x BETWEEN q.q1 - 1.5D * (q.q3 - q.q1) AND q.q3 + 1.5D * (q.q3 - q.q1)))[0]"""
    clip_sql = f"""aggregate(
        values,
        named_struct('kept', values, 'before', 0, 'passes', 0),
        (state, ignored) -> if(
            size(state.kept) = state.before,
            state,
            named_struct('kept', {inliers_sql}, 'before', size(state.kept), 'passes', state.passes + 1)))"""
    readings = series.filter("value IS NOT NULL").withColumn(
        "slot", bucket_to_slot("bucket")
    )
    slots = (
        spread(readings, "slot", *keys, "metric")
        .groupBy("slot", *keys, "metric")
        .agg(sort_array(collect_list(to_hundredths("value"))).alias("values"))
        .withColumn("clipped", expr(clip_sql))
    )
    return slots.select(
        *keys,
        "metric",
        "slot",
        expr("clipped.passes - 1 AS rounds"),
        expr("CAST(size(clipped.kept) AS BIGINT) AS kept"),
        expr("CAST(size(values) - size(clipped.kept) AS BIGINT) AS dropped"),
        *[
            (quartile("clipped.kept", number) / 100).alias(f"q{number}")
            for number in (1, 2, 3)
        ],
    )


def decompose_by_day_and_slot(
    series: DataFrame, keys: Sequence[str] = (), iterations: int = 5
) -> DataFrame:
    """Decompose each reading into slot_effect + day_effect + residual using Tukey's median polish.

    The data is partitioned by series once, so the alternating medians need no further shuffle.
    """
    initial_cols = {
        "slot": bucket_to_slot("bucket"),
        "day": epoch_days("bucket"),
        "slot_effect": lit(0.0),
        "day_effect": lit(0.0),
        "residual": to_hundredths("value"),
    }
    df = spread(
        series.filter("value IS NOT NULL").withColumns(initial_cols), *keys, "metric"
    )
    medians = {
        axis: F.median("residual").over(Window.partitionBy(*keys, "metric", axis))
        for axis in ("slot", "day")
    }
    for _ in range(iterations):
        for axis, median in medians.items():
            updated_cols = {
                f"{axis}_effect": expr(f"{axis}_effect + middle"),
                "residual": expr("residual - middle"),
            }
            df = df.withColumn("middle", median).withColumns(updated_cols)
    component_exprs = [
        f"if(abs({name}) < 1e-7, 0, {name} / 100) AS {name}"
        for name in ("slot_effect", "day_effect", "residual")
    ]
    return df.selectExpr(*keys, "metric", "bucket", "value", *component_exprs)


def find_level_segments(
    actions: DataFrame, min_days: int = 3, max_error_percent: int = 70
) -> DataFrame:
    """Split the daily row counts per source and country into constant-level segments using binary segmentation.

    The best split is accepted if it leaves at least `min_days` on each side and reduces the squared error to below
    `max_error_percent` of the unsplit error. Errors are exact fractions, so ties always resolve to the earliest split.
    """

    def segment_series(rows):
        days, counts = zip(*rows)
        prefix_sums = [0, *accumulate(counts)]
        prefix_squares = [0, *accumulate(count * count for count in counts)]

        def squared_error(start, end):
            return (
                prefix_squares[end]
                - prefix_squares[start]
                - Fraction((prefix_sums[end] - prefix_sums[start]) ** 2, end - start)
            )

        pending = [(0, len(days))]
        while pending:
            start, end = pending.pop()
            splits = range(start + min_days, end - min_days + 1)
            min_error, best_split = min(
                (
                    (squared_error(start, split) + squared_error(split, end), split)
                    for split in splits
                ),
                default=(0, None),
            )
            if splits and 100 * min_error < max_error_percent * squared_error(
                start, end
            ):
                pending += [(start, best_split), (best_split, end)]
            else:
                yield days[start], days[end - 1], end - start, (
                    prefix_sums[end] - prefix_sums[start]
                ) / (end - start)

    daily_counts = (
        fill_unknown(actions.filter(arrived_within(MAX_PLAUSIBLE_DELAY)), ["country"])
        .groupBy("source", "country", epoch_days("time").alias("day"))
        .count()
    )
    output_schema = "first_day int, last_day int, days int, mean_rows double"
    return scan_in_order(
        daily_counts,
        ["source", "country"],
        ["day", "count"],
        segment_series,
        output_schema,
    ).selectExpr(
        "source",
        "country",
        "date_from_unix_date(first_day) AS first_date",
        "date_from_unix_date(last_day) AS last_date",
        "days",
        "mean_rows",
    )
