from unittest.mock import patch

import pytest

from pulseband.jobs.alert_feed import AlertFeed, ChangeFeedConsumer
from tests.rows import make_df, collect_sorted, t

ALERTS_SCHEMA = "metric string, bucket timestamp_ntz, value double, lower_bound double, upper_bound double"


def test_delivers_changes_exactly_once_per_consumer_despite_crashes_and_replays(
    spark, tmp_path
):
    feed = AlertFeed(spark, str(tmp_path))
    bot_consumer = ChangeFeedConsumer(feed, "chat-bot")
    audit_consumer = ChangeFeedConsumer(feed, "audit")
    unchanged_alert = ("views", t(1), 9, 1, 2)
    no_data_alert = ("feed", t(1), None, None, None)
    first_snapshot_df = make_df(
        spark, ALERTS_SCHEMA, [unchanged_alert, no_data_alert, ("views", t(0), 9, 1, 2)]
    )
    second_snapshot_df = make_df(
        spark, ALERTS_SCHEMA, [unchanged_alert, ("views", t(0), 9, 1, 3)]
    )

    assert feed.record(1, first_snapshot_df) == 3
    with patch.object(
        feed.current, "prepare", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        feed.record(2, second_snapshot_df)
    assert (feed.record(2, second_snapshot_df), feed.record(1, first_snapshot_df)) == (
        0,
        0,
    )
    assert collect_sorted(feed.current.read()) == collect_sorted(second_snapshot_df)

    with patch.object(
        bot_consumer.polls, "commit", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        bot_consumer.poll()
    assert [bot_consumer.poll().count() for _ in range(2)] == [5, 0]
    assert feed.record(3, make_df(spark, ALERTS_SCHEMA, [no_data_alert])) == 3
    assert (bot_consumer.unread().count(), audit_consumer.unread().count()) == (3, 8)
    bot_consumer.poll()
    assert collect_sorted(bot_consumer.taken()) == [
        (1, 1, 1, "raised", "views", t(0), 9, 1, 2),
        (2, 1, 1, "raised", *no_data_alert),
        (3, 1, 1, "raised", *unchanged_alert),
        (4, 2, 1, "revised", "views", t(0), 9, 1, 3),
        (5, 2, 1, "withdrawn", *no_data_alert),
        (6, 3, 2, "withdrawn", "views", t(0), 9, 1, 3),
        (7, 3, 2, "raised", *no_data_alert),
        (8, 3, 2, "withdrawn", *unchanged_alert),
    ]


def test_empty_feed_returns_no_changes_and_rejects_invalid_consumer_name(
    spark, tmp_path
):
    feed = AlertFeed(spark, str(tmp_path))
    assert ChangeFeedConsumer(feed, "bot").poll().isEmpty()
    assert feed.record(1, make_df(spark, ALERTS_SCHEMA, [])) == 0
    assert ChangeFeedConsumer(feed, "bot").poll().isEmpty()
    with pytest.raises(ValueError, match="no name for a reader"):
        ChangeFeedConsumer(feed, "../changes")
