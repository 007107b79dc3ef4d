"""Check that results are unchanged when neither side of a join is small enough to broadcast, as on a large corpus."""

from collections import Counter

import pytest

from pulseband.llm import queries
from pulseband.runtime import broadcast_if_small, configured
from pulseband.skew import lookup


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.secret_ownership,
        queries.source_mix,
        queries.top_inner_products,
        queries.range_coded_tokens,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.source_divergence,
        queries.jaccard_components,
    ],
)
def test_salted_joins_match_broadcast_joins(spark, small_dir, monkeypatch, query):
    broadcast_result = Counter(query(spark, small_dir).collect())
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setattr(lookup, "__defaults__", ("inner", -1))
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        },
    ):
        assert Counter(query(spark, small_dir).collect()) == broadcast_result
