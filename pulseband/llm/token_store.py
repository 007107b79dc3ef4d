"""Read and write a tokenized corpus as range-coded blocks sorted by `doc_id`.

A store is a directory with two tables. `blocks` has one file per shard (a `doc_id` range) and one row per block,
holding the `range_coder` payload and the list of its documents, which never span blocks. `shards` has the global
token offset of each shard and is written last. Parquet serves only as a container: it lets Spark commit the blocks
atomically on any file system, and lets readers skip blocks outside a requested document range.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulseband.llm.batches import (
    Ragged,
    ddl_to_arrow_schema,
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    iter_slices,
)
from pulseband.llm.range_coder import decode_block, encode_block
from pulseband.llm.tokens import TOKEN_ID_DTYPE, TEXT_SLICE_BYTES, Vocabulary
from pulseband.runtime import broadcast_if_small, ship_package

IDS_PER_BLOCK = 1 << 21

_BLOCKS_SCHEMA = (
    "shard int, start long, n_ids long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_tokens array<long>, block binary"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _rebatch_into_blocks(
    encoded: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents, emitting a batch as soon as it reaches `block_ids` token ids."""
    pending = []
    for batch in encoded:
        buffer = pa.concat_batches([*pending, batch])
        while (
            n_docs := np.searchsorted(
                to_ragged_bytes(buffer["ids"]).offsets,
                block_ids * TOKEN_ID_DTYPE.itemsize,
            )
        ) <= len(buffer):
            yield buffer.slice(0, n_docs)
            buffer = buffer.slice(n_docs)
        pending = [buffer] if len(buffer) else []
    yield from pending


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_ids: int = IDS_PER_BLOCK
) -> None:
    """Tokenize `docs` into a new store at `path`. An existing store is never overwritten.

    Rows are not deduplicated. Rows with the same `doc_id` are sorted by text, and nulls sort first. A null or
    empty text is stored as just the end id, a text longer than a block produces an oversized block, and empty
    input produces an empty store. Other columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    arrow_schema = ddl_to_arrow_schema(_BLOCKS_SCHEMA)
    ship_package(spark)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": vocabulary.encode(chunk["text"])}
            )
            for batch in batches
            for chunk in iter_slices(batch, TEXT_SLICE_BYTES)
        )
        start = 0
        for documents in _rebatch_into_blocks(encoded, block_ids):
            doc_ids = documents["doc_id"].to_pylist()
            token_bytes = to_ragged_bytes(documents["ids"])
            ids = token_bytes.values.view(TOKEN_ID_DTYPE)
            row = {
                "shard": TaskContext.get().partitionId(),
                "start": start,
                "n_ids": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "doc_tokens": token_bytes.sizes // TOKEN_ID_DTYPE.itemsize,
                "block": encode_block(ids, vocabulary.size),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)
            start += len(ids)

    texts = docs.select(col("doc_id").cast("long"), "text")
    blocks = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(compress, _BLOCKS_SCHEMA)
    )
    # Each block is megabytes in size, so the Parquet writer must check its buffered size after every row.
    parquet_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    blocks.write.options(**parquet_options).parquet(
        f"{path}/blocks", compression="none"
    )

    shard_sizes = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (the global token offset), `n_tokens` and `ids`.

    If `doc_ids` gives an inclusive (first, last) range, only the blocks overlapping it are decoded. A corrupt
    block raises `CorruptBlockError`.
    """
    arrow_schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)
    ship_package(spark)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block_doc_ids, sizes, block in zip(*batch.columns):
                offsets = sizes_to_offsets(sizes.values.to_numpy())
                ids = to_binary_array(Ragged(decode_block(block.as_py()), offsets))
                yield pa.record_batch(
                    [
                        block_doc_ids.values,
                        start.as_py() + offsets[:-1],
                        sizes.values,
                        ids,
                    ],
                    arrow_schema,
                )

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    doc_filter = lit(True)
    if doc_ids:
        first, last = map(int, doc_ids)
        blocks = blocks.filter(
            f"last_doc_id >= {first} AND (first_doc_id IS NULL OR first_doc_id <= {last})"
        )
        doc_filter = col("doc_id").between(first, last)
    with_offsets = blocks.join(
        broadcast_if_small(spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")),
        "shard",
    )
    with_offsets = with_offsets.selectExpr(
        "shard_start + start AS start", "doc_ids", "doc_tokens", "block"
    )
    return with_offsets.mapInArrow(decompress, _DOCUMENTS_SCHEMA).filter(doc_filter)
