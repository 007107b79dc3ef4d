import numpy as np
import pyarrow as pa
import pytest

from pulseband.llm.origins import (
    WINDOW_DTYPE,
    WINDOW_BUNDLE_SCHEMA,
    answered,
    pack_window_bundle,
    unpack_collisions,
)
from pulseband.runtime import get_shared_folder
from pulseband.sources.folders import Folder


def make_random_windows(rng, doc_ids):
    """Generate skewed windows: a third share one hot key, a third share a few hundred keys, and a tenth are duplicated."""
    windows = np.zeros(60 * len(doc_ids), WINDOW_DTYPE)
    key_ranges = rng.choice([1, 300, 2**40], len(windows))
    windows["key"] = (
        rng.integers(key_ranges).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ).view(np.int64)
    windows["doc_id"], windows["position"] = np.repeat(doc_ids, 60), rng.integers(
        50, 2**45, len(windows)
    )
    windows["back"], windows["excerpts"] = rng.integers(1, 47, (2, len(windows)))
    return rng.permutation(np.concatenate([windows, windows[::10]]))


def make_bundles_df(spark, bundles):
    rows = [
        [column[0].as_py() for column in pack_window_bundle(windows).values()]
        for windows in bundles
    ]
    return spark.createDataFrame(rows, WINDOW_BUNDLE_SCHEMA)


@pytest.mark.parametrize("parts", [1, 9])
def test_pairs_windows_with_first_occurrence_of_key_regardless_of_bundling(
    spark, parts
):
    rng = np.random.default_rng(parts)
    bundles = [
        make_random_windows(rng, ids)
        for ids in [*np.array_split(rng.permutation(90) - 5, parts), []]
    ]
    first_by_key, expected = {}, []
    for window in sorted(set(np.concatenate(bundles).tolist())):
        origin, position = first_by_key.setdefault(window[0], window[1:3])
        if (origin, position) != window[1:3]:
            expected.append((*window, origin, position - window[2]))
    with answered(make_bundles_df(spark, bundles)) as collisions_df:
        batch = pa.concat_batches(collisions_df.toArrow().to_batches())
    actual = [unpack_collisions(batch.slice(i, 1)) for i in range(batch.num_rows)]
    assert sorted(np.concatenate(actual).tolist()) == expected


def test_hot_key_appears_once_in_bundle_heads():
    windows = make_random_windows(np.random.default_rng(0), range(100))
    heads = np.frombuffer(pack_window_bundle(windows)["heads"][0].as_py(), WINDOW_DTYPE)
    assert np.count_nonzero(windows["key"] == 0) > 2_000
    assert heads["key"].tolist() == sorted(set(windows["key"]))


def test_temporary_window_files_are_deleted_on_exit(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    with answered(make_bundles_df(spark, [])) as collisions_df:
        assert collisions_df.isEmpty() and len(shared_folder.names("windows-*")) == 1
    assert not shared_folder.names("windows-*")
