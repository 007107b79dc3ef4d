"""Compute document lengths from flat token files, which contain only token ids and have no index."""

from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    col,
    expr,
    posexplode,
    regexp_extract,
    size,
)

from pulseband.llm.batches import map_slices
from pulseband.runtime import materialize, spread
from pulseband.skew import prefix_scan

IDS_PER_BLOCK = 1 << 22

_BLOCKS_PER_SPLIT = 256

# Maps the supported Hadoop file system schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {
    "": "",
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def to_arrow_uri(uri: str) -> str:
    """Convert a file URI listed by Spark to a PyArrow URI. PyArrow is needed because Spark cannot read byte ranges."""
    parts = urlsplit(uri)
    if parts.scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Token files cannot be read in blocks from '{parts.scheme}:' locations."
        )
    if _ARROW_SCHEMES[parts.scheme] == parts.scheme:
        return uri
    host = (
        parts.netloc.replace(".blob.", ".dfs.")
        if parts.scheme.startswith("wasb")
        else parts.netloc
    )
    return parts._replace(scheme=_ARROW_SCHEMES[parts.scheme], netloc=host).geturl()


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `file` (a URI) and `n_bytes` of matching files in `directory`, without opening them."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS file", "length AS n_bytes")


def count_tokens(
    files: DataFrame,
    end_id: int,
    id_dtype: str = "<u2",
    ids_per_block: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document: its `file`, its `ordinal` and `start` in that file, `n_tokens` and `terminated`.

    A document includes its closing `end_id`, so two consecutive end ids produce a one-token document.
    Ids after a file's last `end_id` form a document that is not `terminated`; a trailing partial id is ignored.
    Files are deduplicated by URI. Empty files, rows with nulls and empty input produce no rows, and other columns
    are ignored regardless of their names. Schemes that `to_arrow_uri` does not support are rejected before any read.

    Files of any size are scanned in independent blocks of `ids_per_block` ids of NumPy dtype `id_dtype`. A prefix
    scan then gives each block the number of preceding documents and the last boundary, even if many blocks earlier.
    """
    bytes_per_id = np.dtype(id_dtype).itemsize

    def find_document_ends(batch: pa.RecordBatch) -> dict:
        ends = []
        for block in batch.to_pylist():
            filesystem, path = FileSystem.from_uri(to_arrow_uri(block["file"]))
            with filesystem.open_input_file(path) as stream:
                ids = np.frombuffer(
                    stream.read_at(
                        block["size"] * bytes_per_id, block["offset"] * bytes_per_id
                    ),
                    id_dtype,
                )
            ends.append(block["offset"] + 1 + np.flatnonzero(ids == end_id))
        return {
            "file": batch["file"],
            "n_ids": batch["n_ids"],
            "offset": batch["offset"],
            "ends": ends,
        }

    file_sizes = (
        files.groupBy("file")
        .agg(expr(f"max(n_bytes) DIV {bytes_per_id} AS n_ids"))
        .dropna()
        .filter("n_ids > 0")
    )
    file_sizes = materialize(file_sizes)
    for (scheme,) in (
        file_sizes.select(regexp_extract("file", "^[^:/]*:", 0)).distinct().collect()
    ):
        to_arrow_uri(scheme)
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0, n_ids - 1, {ids_per_block})) AS offset"
    )
    blocks = spread(
        blocks.selectExpr("*", f"least({ids_per_block}, n_ids - offset) AS size"),
        "file",
        "offset",
    )
    schema = "file string, n_ids long, offset long, ends array<long>"
    block_ends = materialize(map_slices(blocks, find_document_ends, schema, limit=1))

    split_id = expr(f"offset DIV {ids_per_block * _BLOCKS_PER_SPLIT}")
    boundaries = prefix_scan(
        block_ends,
        ["file"],
        split_id,
        ["offset"],
        {"ended_before": size("ends")},
        {"open_from": array_max("ends")},
    )
    has_unterminated_doc = (
        f"offset + {ids_per_block} >= n_ids AND coalesce(array_max(ends), 0) < n_ids"
    )
    boundaries = boundaries.withColumns(
        {
            "n_ends": size("ends"),
            "ends": expr(
                f"if({has_unterminated_doc}, array_append(ends, n_ids), ends)"
            ),
        }
    )
    spans = posexplode(
        arrays_zip(array_prepend("ends", col("open_from")).alias("starts"), "ends")
    )
    documents = boundaries.select(
        "file", "ended_before", "n_ends", spans.alias("number", "span")
    )
    return documents.filter("span.ends IS NOT NULL").selectExpr(
        "file",
        "ended_before + number AS ordinal",
        "span.starts AS start",
        "span.ends - span.starts AS n_tokens",
        "number < n_ends AS terminated",
    )
