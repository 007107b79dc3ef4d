import random

from pulseband.functions.clock import BUCKET
from pulseband.operators import alerts
from pulseband.plans import sql
from pulseband.plans.alerts import alert_messages
from tests.duck import assert_equals_sql
from tests.rows import catalog, make_df, collect_sorted, t


def make_anomalies_df(spark, deviations):
    """Create a DataFrame of anomalies from a {bucket offset: deviation_pct} dict."""
    rows = [
        ("views", t() + offset * BUCKET, 1, True, deviation)
        for offset, deviation in deviations.items()
    ]
    schema = "metric string, bucket timestamp_ntz, value double, is_anomaly boolean, deviation_pct long"
    return make_df(spark, schema, rows)


def test_values_are_formatted_in_plain_notation_and_escaped(spark):
    cases = [
        ("ctr", 20.0, 5),
        ("ctr", 20.5, None),
        ("ctr", 20.55, -5),
        ("ctr", 1e7, 0),
        ("views", 12e9, 100),
    ]
    verdicts_df = make_df(
        spark, "metric string, value double, deviation_pct long", cases
    ).selectExpr(
        "*",
        "'seasonal' AS detector",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS bucket",
        "0D AS lower_bound",
        "0D AS upper_bound",
        "true AS is_anomaly",
    )
    alerts_df = alerts.compose_alerts(
        verdicts_df, catalog(spark, "ctr", "views", title="Like-rate, pct. ♥")
    )
    assert [
        row[1:]
        for row in collect_sorted(alerts_df, "value", "value_text", "deviation_text")
    ] == [
        (r"20\.0", "5"),
        (r"20\.5", "n/a"),
        (r"20\.55", r"\-5"),
        (r"10000000\.0", "0"),
        ("12000000000", "100"),
    ]
    message = alerts_df.filter("value = 20").first().message
    assert message.split("*")[1::2] == [
        r"Like\-rate, pct\. ♥",
        r"2024\-03\-10 02:30:00",
        r"20\.0",
        "5",
    ]
    assert message.index(r"https://charts\.invalid/a\-b") < message.index(
        r"https://boards\.invalid/c"
    )


def test_anomalies_from_both_detectors_are_stored_idempotently(
    spark, messy_dir, tmp_path
):
    alert_messages(spark, messy_dir, str(tmp_path))
    stored_df = alert_messages(spark, messy_dir, str(tmp_path)).filter(
        "message IS NOT NULL"
    )
    expected_sql = "SELECT detector, metric, bucket FROM (${all_verdicts}) WHERE is_anomaly AND detector <> 'sigma'"
    assert_equals_sql(
        stored_df.select("detector", "metric", "bucket").toArrow(),
        sql.expand_references(expected_sql),
        messy_dir,
    )


def test_episodes_span_midnight_and_peak_at_earliest_max_deviation(spark):
    episodes_df = alerts.merge_into_episodes(
        make_anomalies_df(
            spark, {94: None, 95: 30, 96: 30, 97: 10, 99: None, 100: None}
        )
    )
    assert collect_sorted(episodes_df.drop("metric")) == [
        (t(0, 23, 30), t(1, 0, 15), 4, 30, t(0, 23, 45)),
        (t(1, 0, 45), t(1, 1), 2, None, t(1, 0, 45)),
    ]


def test_suppressed_anomalies_do_not_extend_cooldown(spark):
    sent_df = alerts.apply_cooldown(
        make_anomalies_df(spark, {0: None, 3: 1, 7: 1, 8: 2, 15: 1, 40: 3})
    )
    assert collect_sorted(sent_df.drop("metric", "value")) == [
        (t(), None, 2),
        (t(hour=2), 2, 1),
        (t(hour=10), 3, 0),
    ]


def test_alert_fires_and_resolves_after_two_consecutive_verdicts(spark):
    rows = [
        ("views", bucket, flag == "x", None)
        for bucket, flag in enumerate("..x.xxx.x..xx")
    ]
    verdicts_df = make_df(
        spark, "metric string, bucket int, is_anomaly boolean, firing boolean", rows
    )
    state_df = alerts.with_firing_state(verdicts_df)
    assert collect_sorted(state_df.dropna(), "bucket", "transition") == [
        (5, "firing"),
        (10, "resolved"),
        (12, "firing"),
    ]


def test_alert_storms_match_brute_force_connected_components(spark):
    rng = random.Random(4)
    random_alerts = {
        (
            rng.choice("AB"),
            t() + rng.randrange(150) * BUCKET,
            rng.choice(["ctr", "likes", "views"]),
            rng.choice("xyZé"),
        )
        for _ in range(450)
    }
    long_chain = {("C", t() + offset * BUCKET, "views", "x") for offset in range(300)}

    def is_adjacent(left, right):
        adjacent_in_same_city = (
            left[3] == right[3] and abs(left[1] - right[1]) <= BUCKET
        )
        return left[0] == right[0] and (
            adjacent_in_same_city or left[1:3] == right[1:3]
        )

    expected, unvisited = [], random_alerts | long_chain
    while unvisited:
        storm = [unvisited.pop()]
        for alert in storm:
            neighbors = {other for other in unvisited if is_adjacent(alert, other)}
            storm += neighbors
            unvisited -= neighbors
        _, buckets, metrics, cities = zip(*storm)
        expected.append(
            (*min(storm), max(buckets), len(storm), len(set(cities)), len(set(metrics)))
        )
    alerts_df = make_df(
        spark,
        "country string, bucket timestamp_ntz, metric string, city string",
        random_alerts | long_chain,
    )
    assert collect_sorted(alerts.group_alert_storms(alerts_df)) == sorted(expected)
