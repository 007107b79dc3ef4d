"""Cluster cities by their hourly activity profile with k-means.

MLlib's k-means depends on how rows are partitioned and may leave a cluster empty. This implementation uses
farthest-point initialization and fixed-point sums, so the clusters are deterministic and non-empty.
Each iteration is one Spark aggregation that returns a row per cluster.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from pulseband.runtime import materialize

_HOURS = range(24)

Profile = list[float]


def _build_hourly_profiles(actions: DataFrame, min_rows: int) -> DataFrame:
    hourly = (
        actions.dropna(subset=["time", "country", "city"])
        .groupBy("country", "city", expr("hour(time) AS hour"))
        .agg(expr("count(*) AS n"))
    )
    cities = hourly.groupBy("country", "city").agg(
        expr("sum(n) AS total_rows"),
        expr("max_by(hour, struct(n, -hour)) AS peak_hour"),
        expr("map_from_entries(collect_list(struct(hour, n))) AS by_hour"),
    )
    profile = "transform(sequence(0, 23), hour -> ifnull(by_hour[hour], 0) / total_rows) AS profile"
    return cities.filter(f"total_rows >= {min_rows}").selectExpr(
        "* EXCEPT (by_hour)", profile
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Profile]) -> DataFrame:
    """Add the nearest centroid's index as `cluster` and the squared `distance` to it; ties go to the lowest index."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share}D' for share in centroid)})"
        for centroid in centroids
    )
    distance = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
    return profiles.withColumn(
        "distances", expr(f"transform(array({centroids_sql}), centre -> {distance})")
    ).selectExpr(
        *profiles.columns,
        "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS cluster",
        "array_min(distances) AS distance",
    )


def _summarize_clusters(assigned: DataFrame) -> list[Row]:
    """Collect the mean, farthest profile and membership hash of each non-empty cluster."""
    means = ", ".join(
        f"double(avg(CAST(profile[{hour}] AS DECIMAL(18, 16))))" for hour in _HOURS
    )
    summaries = assigned.groupBy("cluster").agg(
        expr(f"array({means}) AS mean"),
        expr("max(struct(distance, profile)) AS farthest"),
        expr("min(profile) != max(profile) AS mixed"),
        expr("bit_xor(xxhash64(country, city)) AS members"),
    )
    return sorted(summaries.collect(), key=lambda summary: summary.cluster)


def _next_centres(summaries: list[Row], num_clusters: int) -> list[Profile]:
    """Return the cluster means, plus the profile farthest from its centroid if more clusters are needed."""
    centroids = [summary.mean for summary in summaries]
    outliers = [summary.farthest for summary in summaries if summary.mixed]
    return (
        [*centroids, max(outliers).profile]
        if outliers and len(centroids) < num_clusters
        else centroids
    )


def cluster_cities(
    actions: DataFrame, num_clusters: int = 4, min_rows: int = 100
) -> DataFrame:
    """Cluster the cities with at least `min_rows` rows by their distribution of rows over the hours of the day.

    Iterates until no city changes cluster. Raises RuntimeError if rounding causes the assignments to cycle.
    """
    profiles = materialize(_build_hourly_profiles(actions, min_rows))
    centroids = [[1 / len(_HOURS) for _ in _HOURS]]
    history = []
    while True:
        assigned = _assign_clusters(profiles, centroids)
        summaries = _summarize_clusters(assigned)
        assignment = [(summary.cluster, summary.members) for summary in summaries]
        if not summaries or assignment in history[-1:]:
            return assigned.drop("profile")
        if assignment in history:
            period = len(history) - history.index(assignment)
            raise RuntimeError(
                f"The clusters do not settle: they repeat every {period} passes."
            )
        centroids = _next_centres(summaries, num_clusters)
        history = [*history, assignment]
