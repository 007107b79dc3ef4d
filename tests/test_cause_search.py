"""Root cause search tests on steady traffic, with one known incident injected per hour of the last day."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from pulseband import skew
from pulseband.operators import seasonal
from pulseband.operators.cause_cover import Anomaly, SegmentCriteria
from pulseband.operators.cause_search import search_causes
from pulseband.operators.series import metric_series
from tests.rows import act, actions, catalog, collect_sorted, t

SEGMENTS = [
    {"os": os, "country": country, "city": city}
    for os, country, city in product(["ios", "web"], "ABC", ["x", "y"])
]
LOST_SLICE, VIRAL_POST, TWO_CITIES, GENERAL_SURGE, LOCAL_POST, CALM, POST_AND_CITY = (
    range(7)
)


def generate_traffic(day, hour):
    for segment_index, segment in enumerate(SEGMENTS):
        views = dict.fromkeys(range(12), 2)
        views[0] += day % 3
        if day == 4:
            if hour == LOST_SLICE and (segment["os"], segment["country"]) == (
                "web",
                "B",
            ):
                views = {}
            if hour == VIRAL_POST:
                views[99] = 20
            if (
                hour == GENERAL_SURGE
                or hour == TWO_CITIES
                and segment["country"] + segment["city"] in ("Ax", "Cy")
            ):
                views = {post: 3 * count for post, count in views.items()}
            if hour == LOCAL_POST and (segment["os"], segment["country"]) == (
                "ios",
                "A",
            ):
                views[5] += 60
            if hour == POST_AND_CITY:
                multiplier = 6 if segment["country"] + segment["city"] == "Bx" else 1
                views = {post: multiplier * count for post, count in views.items()} | {
                    99: 20
                }
        for post, count in views.items():
            yield from [
                act(t(day, hour), user=100 * segment_index + post, post=post, **segment)
            ] * count
        yield from (
            act(t(day, hour), user=None, action="like", post=post, **segment)
            for post in range(12)
        )


@pytest.fixture(scope="module")
def inputs(spark):
    feed = [
        row
        for day, hour in product(range(5), range(7))
        for row in generate_traffic(day, hour)
    ]
    return actions(spark, feed), catalog(spark, "views", "ctr", "feed_users")


@pytest.fixture(scope="module")
def found(inputs):
    return search_causes(*inputs).collect()


@pytest.mark.parametrize(
    ("metric", "hour", "causes"),
    [
        ("views", LOST_SLICE, {("web", "B", "*", None)}),
        ("feed_users", LOST_SLICE, {("web", "B", "*", None)}),
        ("ctr", LOST_SLICE, {("web", "B", "*", None)}),
        ("views", VIRAL_POST, {("*", "*", "*", 99)}),
        ("ctr", VIRAL_POST, {("*", "*", "*", 99)}),
        ("views", TWO_CITIES, {("*", "A", "x", None), ("*", "C", "y", None)}),
        ("views", GENERAL_SURGE, {("*", "*", "*", None)}),
        ("views", LOCAL_POST, {("ios", "A", "*", 5)}),
        ("views", POST_AND_CITY, {("*", "*", "*", 99), ("*", "B", "x", None)}),
    ],
)
def test_finds_injected_root_cause(found, metric, hour, causes):
    rows = [row for row in found if (row.metric, row.bucket) == (metric, t(4, hour))]
    assert {(row.os, row.country, row.city, row.post_id) for row in rows} == causes
    assert sorted(row.position for row in rows) == list(range(1, len(causes) + 1))
    assert sum(row.share for row in rows) == pytest.approx(1, abs=0.1)


def test_explains_exactly_the_detected_anomalies(inputs, found):
    actions_df, catalog_df = inputs
    anomalies = collect_sorted(
        seasonal.backtest(metric_series(actions_df), catalog_df).where("is_anomaly"),
        "metric",
        "bucket",
    )
    assert ("views", t(4, CALM)) not in anomalies
    assert (
        sorted((row.metric, row.bucket) for row in found if row.position == 1)
        == anomalies
    )


def test_distinguishes_general_changes_from_segment_changes(found):
    findings = {
        (row.bucket.hour, row.finding)
        for row in found
        if row.metric == "views" and row.bucket >= t(4)
    }
    assert {hour for hour, finding in findings if finding != "segment"} == {
        GENERAL_SURGE
    }
    assert (GENERAL_SURGE, "general") in findings
    assert {row.finding for row in found if row.whole_excess == 0} == {"noise"}


def test_uneven_change_without_significant_segment_is_unexplained():
    city_columns = {
        "city": list(map(str, range(40))),
        "excess": [40.0, -20.0] * 20,
        "usual": 100.0,
        "variance": 100.0,
    }
    cells = pd.DataFrame({"os": "ios", "country": "A", "post_id": None, **city_columns})
    assert [row[0] for row in Anomaly(cells, SegmentCriteria()).explain()] == [
        "unexplained"
    ]


def test_explaining_many_posts_scales_linearly_with_cell_count():
    def count_aggregated_values(num_posts):
        rows = [
            ("ios", "A", city, str(post), 50.0, 0.0, 0.0)
            for post in range(num_posts)
            for city in "xy"
        ]
        rows += [("ios", "A", city, None, 0.0, 1e6, 1e6) for city in "xy"]
        cells = pd.DataFrame(
            rows,
            columns=["os", "country", "city", "post_id", "excess", "usual", "variance"],
        )
        with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
            reported_posts = [
                row[4] for row in Anomaly(cells, SegmentCriteria()).explain()
            ]
        assert reported_posts == sorted(map(str, range(num_posts)))
        return sum(len(call.args[0]) for call in bincount_spy.call_args_list)

    assert count_aggregated_values(200) < 5 * count_aggregated_values(50)


def test_non_broadcast_search_avoids_salted_joins_at_post_and_city_grain(
    inputs, found, monkeypatch
):
    monkeypatch.setattr(skew.lookup, "__defaults__", ("inner", -1))
    with patch.object(skew, "salted_join", wraps=skew.salted_join) as join_spy:
        without_broadcast = search_causes(*inputs).collect()
    assert {row[:8] for row in without_broadcast} == {row[:8] for row in found}
    assert join_spy.called and not any(
        {"city", "post_id"} <= set(call.args[0].columns)
        for call in join_spy.call_args_list
    )


def test_reports_all_12_surging_cities_of_48_regardless_of_country_distribution(spark):
    cities = list(product("ABCD", "abcdefghijkl"))
    surging_by_hour = {0: cities[::4], 1: cities[:6] + cities[12:16] + cities[24:26]}
    feed = [
        act(t(day, hour), country=country, city=city)
        for day, hour, (country, city) in product(range(3), surging_by_hour, cities)
        for _ in range(
            30 if day == 2 and (country, city) in surging_by_hour[hour] else 10
        )
    ]
    causes_df = search_causes(actions(spark, feed), catalog(spark)).where(
        "whole_excess != 0"
    )
    expected = [
        (t(2, hour), "*", *city, None, 20)
        for hour, surging in surging_by_hour.items()
        for city in surging
    ]
    assert (
        collect_sorted(
            causes_df, "bucket", "os", "country", "city", "post_id", "excess"
        )
        == expected
    )


def test_reports_single_city_post_surge_masked_by_overall_post_variance(spark):
    def view_count(day, city, post):
        if post > 0:
            return 40
        return (
            [40, 40, 40, 40, 640][day]
            if city == "x"
            else [100, 700, 100, 700, 400][day]
        )

    feed = [
        act(t(day), post=post, country="A", city=city)
        for day, city, post in product(range(5), "xy", range(4))
        for _ in range(
            800 - view_count(day, city, 0)
            if (city, post) == ("y", 1)
            else view_count(day, city, post)
        )
    ]
    causes = collect_sorted(
        search_causes(actions(spark, feed), catalog(spark)),
        "bucket",
        "city",
        "post_id",
        "excess",
    )
    assert [row for row in causes if row[0] == t(4)] == [(t(4), "x", 0, 600)]


def test_user_excess_matches_metric_excess_when_users_span_segments(spark):
    feed = [
        act(t(day), user, city=city)
        for day in range(3)
        for user in range(20)
        for city in "xy"[: 1 + day % 2]
    ]
    feed += [
        act(t(2), user, country="B", os=os)
        for user in range(100, 130)
        for os in ("ios", "web", None)
    ]
    causes_df = search_causes(actions(spark, feed), catalog(spark, "feed_users")).where(
        "whole_excess != 0"
    )
    expected = [(t(2), "*", "B", pytest.approx(30), 30)]
    assert (
        collect_sorted(causes_df, "bucket", "os", "country", "excess", "whole_excess")
        == expected
    )


def test_reports_new_or_missing_posts_but_ignores_normal_post_churn(spark):
    def views_by_post(day, hour):
        steady = {1: 480, 2: 240, 3: 120}
        replaced_daily = {100 * day + 10 + rank: 240 // rank for rank in (1, 2, 3, 4)}
        return [
            steady | {9: 480 * (day == 9)},
            steady | {9: 480 * (day not in (4, 9))},
            {
                post: count * (2 if day == 9 else 1)
                for post, count in (steady | replaced_daily).items()
            },
            steady | replaced_daily | {9: 480 * (day == 9)},
        ][hour]

    feed = [
        act(t(day, hour), post=post, city="xy"[view % 2])
        for day, hour in product(range(10), range(4))
        for post, count in views_by_post(day, hour).items()
        for view in range(count)
    ]
    causes = collect_sorted(
        search_causes(actions(spark, feed), catalog(spark)),
        "bucket",
        "finding",
        "city",
        "post_id",
    )
    assert [row[1:] for row in causes if row[0] >= t(9)] == [
        ("segment", "*", 9),
        ("segment", "*", 9),
        ("general", "*", None),
        ("segment", "*", 9),
    ]
