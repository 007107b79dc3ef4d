"""Find the first occurrence in the corpus of each compact window's min-hash.

Windows are processed in *bundles*, each covering a few megabytes of text. Only the earliest window per key in a bundle,
the *head*, is compared across bundles; the other windows, its *followers*, reuse the result. Even the most frequent key
therefore costs one entry per bundle and needs no salting. Windows are shuffled as packed records, many per row.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, monotonically_increasing_id

from pulseband.llm.batches import (
    Ragged,
    ddl_to_arrow_schema,
    to_binary_array,
    to_ragged_bytes,
    map_slices,
)
from pulseband.runtime import get_shuffle_partitions, spread, stored_meanwhile

# The shingle at `position` is the min-hash `key` of `excerpts` consecutive excerpts, the first starting `back` words earlier.
WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("position", "<i8"),
        ("back", "<i2"),
        ("excerpts", "<i2"),
    ]
)

# A window whose key first occurs in document `origin`, at an offset of `shift` words from the window's own position.
COLLISION_DTYPE = np.dtype([*WINDOW_DTYPE.descr, ("origin", "<i8"), ("shift", "<i8")])

WINDOW_BUNDLE_SCHEMA = "heads binary, followers binary"
_RECORDS_SCHEMA = "bundle long, lot long, records binary"


def _pack_records(records: np.ndarray, counts: np.ndarray | list[int]) -> pa.Array:
    return to_binary_array(
        Ragged.of_sizes(records.view(np.uint8), np.multiply(counts, records.itemsize))
    )


def _unpacked(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    return to_ragged_bytes(rows).values.view(dtype) if len(rows) else np.zeros(0, dtype)


def _find_earliest_windows(
    windows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each key's earliest window (in key order), all later windows, and the earliest for each of those."""
    order = np.argsort(windows["key"])
    keys = windows["key"][order]
    is_first = np.diff(keys, prepend=~keys[:1]) != 0
    tie_positions = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    tied_idx = order[tie_positions]
    order[tie_positions] = tied_idx[
        np.lexsort(
            (
                windows["position"][tied_idx],
                windows["doc_id"][tied_idx],
                keys[tie_positions],
            )
        )
    ]
    first_idx = order[is_first]
    return first_idx, order[~is_first], first_idx[np.cumsum(is_first)[~is_first] - 1]


def _build_collisions(
    windows: np.ndarray, later_idx: np.ndarray, earliest_idx: np.ndarray
) -> np.ndarray:
    collisions = np.empty(len(later_idx), COLLISION_DTYPE)
    collisions[list(WINDOW_DTYPE.names)] = windows.take(later_idx)
    collisions["origin"] = windows["doc_id"][earliest_idx]
    collisions["shift"] = windows["position"][earliest_idx] - collisions["position"]
    return collisions


def pack_window_bundle(windows: np.ndarray) -> dict:
    """Pack `WINDOW_DTYPE` records into a single `WINDOW_BUNDLE_SCHEMA` row."""
    head_idx, later_idx, earliest_idx = _find_earliest_windows(windows)
    followers = _build_collisions(windows, later_idx, earliest_idx)
    return {
        "heads": _pack_records(windows.take(head_idx), [len(head_idx)]),
        "followers": _pack_records(followers, [len(later_idx)]),
    }


@contextmanager
def answered(bundles: DataFrame) -> Iterator[DataFrame]:
    """Yield each bundle's `followers` with the collisions of its heads (`answers`), valid only inside the `with` block.

    Keys are hashed into at least as many buckets (`lot`) as there are bundles, so a bucket stays no larger than a
    bundle at any scale.
    """
    arrow_schema = ddl_to_arrow_schema(_RECORDS_SCHEMA)

    def partition_heads(batch: pa.RecordBatch) -> dict:
        heads = _unpacked(batch["heads"], WINDOW_DTYPE)
        # A min-hash is the minimum of many hashes, so only its middle bits are uniformly distributed.
        bucket_ids = (heads["key"] >> 8 & 0x7FFFFFFF) * num_buckets >> 31
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bucket_ids, counts = np.unique(bucket_ids[order], return_counts=True)
        bundle_ids = pa.repeat(batch["bundle"][0], len(bucket_ids))
        return {
            "bundle": bundle_ids,
            "lot": bucket_ids,
            "records": _pack_records(heads.take(order), counts),
        }

    def find_head_collisions(bucket: pa.Table) -> pa.Table:
        rows = bucket["records"].combine_chunks()
        heads = _unpacked(rows, WINDOW_DTYPE)
        row_offsets = to_ragged_bytes(rows).offsets // WINDOW_DTYPE.itemsize
        _, later_idx, earliest_idx = _find_earliest_windows(heads)
        row_order = np.argsort(later_idx)
        counts = np.diff(np.searchsorted(later_idx[row_order], row_offsets))
        packed_collisions = _pack_records(
            _build_collisions(heads, later_idx[row_order], earliest_idx[row_order]),
            counts,
        )
        return pa.table(
            [bucket["bundle"], bucket["lot"], packed_collisions], schema=arrow_schema
        ).filter(counts > 0)

    with stored_meanwhile(
        bundles.withColumn("bundle", monotonically_increasing_id()), "windows"
    ) as stored_bundles:
        num_buckets = max(
            stored_bundles.count(), get_shuffle_partitions(bundles.sparkSession)
        )
        partitioned = spread(
            map_slices(
                stored_bundles.drop("followers"),
                partition_heads,
                _RECORDS_SCHEMA,
                limit=1,
            ),
            "lot",
        )
        head_collisions = spread(
            partitioned.groupBy("lot").applyInArrow(
                find_head_collisions, _RECORDS_SCHEMA
            ),
            "bundle",
        )
        head_collisions = head_collisions.groupBy("bundle").agg(
            collect_list("records").alias("answers")
        )
        yield spread(stored_bundles.drop("heads"), "bundle").join(
            head_collisions.hint("merge"), "bundle", "left"
        )


def unpack_collisions(bundle: pa.RecordBatch) -> np.ndarray:
    """Return the distinct `COLLISION_DTYPE` records of one bundle from `answered`, sorted by document and first excerpt."""
    followers = _unpacked(bundle["followers"], COLLISION_DTYPE).copy()
    head_collisions = _unpacked(bundle["answers"].flatten(), COLLISION_DTYPE)
    head_idx = (
        pc.index_in(followers["key"], pa.array(head_collisions["key"]))
        .fill_null(-1)
        .to_numpy()
    )
    matched_heads = head_collisions.take(head_idx[head_idx >= 0])
    followers["origin"][head_idx >= 0] = matched_heads["origin"]
    followers["shift"][head_idx >= 0] += matched_heads["shift"]
    collisions = np.concatenate([followers, head_collisions])
    collisions = collisions.compress(
        (collisions["origin"] != collisions["doc_id"]) | (collisions["shift"] != 0)
    )
    dedup_keys = np.stack(
        [
            collisions["key"],
            collisions["position"] - collisions["back"],
            collisions["doc_id"],
        ]
    )
    order = np.lexsort(dedup_keys)
    return collisions.take(order[np.diff(dedup_keys[:, order], prepend=-1).any(axis=0)])
