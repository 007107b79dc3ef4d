"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are put in a seeded random order and repeated in that order for up to the maximum number
of epochs. The resulting stream is split into blocks. Block slots in the mix (seats) are apportioned among the
sources, and consecutive slots form a shard, so every shard and every prefix of the shards approximates the target
proportions. Each source fills its quotas from the start of its stream. As a result, the seed determines which blocks
are sampled, no document repeats until all have been used, and at most one document per source is truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulseband.llm.documents import (
    document_key,
    unique_column_name,
    rewrite_text,
    join_verdicts,
    deduplicate_documents,
)
from pulseband.llm.words import WORD_PATTERN, WORD_WITH_LEADING_SPACE_PATTERN
from pulseband.runtime import materialize, get_shuffle_partitions, spread
from pulseband.skew import lookup, prefix_scan

# Bids (candidate blocks) are generated in batches of this size so that a large source is spread across tasks.
BIDS_PER_BATCH = 256


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join and grouping key."""
    return struct("source").alias("source_key")


def _with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: dict[str, Column]
) -> DataFrame:
    """Add the exclusive prefix `sums` in `order_by` order. Range partitioning lets each task sort only one range."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    return prefix_scan(partitioned, [], col("range"), order_by, sums).drop("range")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each distinct (`document`, `source`) with its word count (`size`) and number of occurrences (`rows`)."""
    word_counts = docs.select(
        document_key().alias("document"),
        "source",
        regexp_count("text", lit(WORD_PATTERN)).alias("size"),
    )
    size = coalesce(F.max("size"), lit(0)).cast("long")
    return materialize(
        word_counts.groupBy("document", "source").agg(
            size.alias("size"), count("*").alias("rows")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point, nulls last."""
    sources = _with_prefix_sums(
        sizes.select("source").distinct(), [asc_nulls_last("source")], {"place": lit(1)}
    )
    return sources.select(
        "source", lit(list(pattern))[col("place") % len(pattern)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's target word count: its weight times a common scale factor, capped at `max_epochs` epochs.

    Uses water-filling. With sources ordered by when they reach their cap, assuming that any prefix is capped gives a
    lower bound on the scale factor. The largest bound makes the targets sum to `share` of the corpus, or as close to
    it as the caps allow.
    """
    sources = sizes.groupBy(_source_key()).agg(expr("sum(size * rows) AS source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sources.join(source_weights, "source_key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    sources = materialize(sources.withColumn("room", capacity))
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    capped_sums = {"full_room": col("room"), "full_weight": col("weight")}
    cumulative = _with_prefix_sums(
        sources, [try_divide("room", "weight"), "source_key"], capped_sums
    )
    candidate_scales = try_divide(
        share * total_words - col("full_room"), total_weight - col("full_weight")
    )
    scale = cumulative.agg(F.max(candidate_scales)).first()[0] or 0.0
    return sources.select(
        "source_key",
        "source_size",
        least("room", col("weight") * scale).alias("target"),
    )


def apportion_blocks(
    targets: DataFrame, block_size: int, n_blocks: int, shards: int, max_epochs: int
) -> DataFrame:
    """Return the `shard` of each `block` allocated to a source. Blocks are numbered from 0 within each source.

    Block `j` has the quotient (bid) `target / (2j + 1)`. The highest quotients are selected, with ties broken by source
    order. A source can exceed its target by at most half a block times the number of sources, so no candidates are
    generated beyond that.
    """
    available_blocks = ceil(max_epochs * col("source_size") / block_size)
    max_allocation = ceil(col("target") / block_size + targets.count() / 2)
    eligible_sources = targets.filter("target > 0").select(
        "source_key", "target", least(available_blocks, max_allocation).alias("bids")
    )
    batches = eligible_sources.withColumn(
        "lot", expr(f"explode(sequence(0, bids - 1, {BIDS_PER_BATCH}))")
    )
    block_expr = (
        f"explode(sequence(lot, least(lot + {BIDS_PER_BATCH}, bids) - 1)) AS block"
    )
    candidates = spread(batches, "source_key", "lot").selectExpr(
        "source_key", "target", block_expr
    )
    inverse_quotient = (2 * col("block") + 1) / col("target")
    # Selected inverse quotients are uniform up to about 2 / block_size. Log scaling packs the sparse tail into few buckets.
    bucket = floor(
        log1p(inverse_quotient * block_size)
        * 4
        * get_shuffle_partitions(targets.sparkSession)
    )
    ranked = prefix_scan(
        candidates, [], bucket, [inverse_quotient, "source_key"], {"seat": lit(1)}
    )
    allocated = ranked.filter(col("seat") < n_blocks)
    return allocated.selectExpr(
        "source_key", "block", f"seat * {shards} DIV {n_blocks} AS shard"
    )


class CorpusMix:
    """A weighted mix of a corpus, built from its `compute_document_sizes` output and `weights` (`source`, `weight`).

    The mix contains `share` of the corpus's words, in shards of at most `blocks_per_shard` equal-sized blocks; only the
    last block of a source's final epoch can be shorter. There are `shards` shards, or more if blocks would otherwise
    exceed `max_block_size` words. Source targets are therefore rounded to small blocks regardless of corpus size.

    A null text has size 0 and is never sampled. A null source is treated like any other, and sources without a positive
    weight contribute nothing. Duplicate rows each count and are read consecutively. The result is deterministic for a
    given set of rows and `seed`, and is empty for empty input. Long texts are counted in full and may span many blocks.
    Other columns are ignored regardless of their names, and `apply` passes them through.
    """

    def __init__(
        self,
        sizes: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        shards: int = 64,
        blocks_per_shard: int = 1024,
        max_block_size: int = 256,
        seed: int = 0,
    ):
        targets = materialize(compute_source_targets(sizes, weights, share, max_epochs))
        target_words = round(targets.agg(F.sum("target")).first()[0] or 0)
        self.block_size = min(
            max(1, -(-target_words // (shards * blocks_per_shard))), max_block_size
        )
        n_blocks = round(target_words / self.block_size)
        self.shards = max(shards, -(-n_blocks // blocks_per_shard))
        self._seats = materialize(
            apportion_blocks(
                targets, self.block_size, n_blocks, self.shards, max_epochs
            )
        )

        allocations = self._seats.groupBy("source_key").agg(
            (count("*") * self.block_size).alias("won")
        )
        capped_allocation = (
            f"least(coalesce(won, 0), {max_epochs} * source_size) AS given"
        )
        sources = targets.join(allocations, "source_key", "left").selectExpr(
            *targets.columns, capped_allocation
        )

        # Bucket by the high bits of the hash so that even the largest source is spread across all tasks.
        sort_hash = xxhash64("document", lit(seed))
        bucket = shiftright(
            sort_hash, 63 - get_shuffle_partitions(sizes.sparkSession).bit_length()
        )
        offset_sums = {"offset": col("size") * col("rows")}
        keyed = sizes.select("*", _source_key())
        ordered = prefix_scan(
            keyed, ["source_key"], bucket, [sort_hash, "document"], offset_sums
        )
        self._ordered = lookup(ordered, sources, ["source_key"], ["document"])

    @staticmethod
    def _taken(offset: Column, size: Column) -> Column:
        """Return the number of words sampled from a range of a source: full epochs plus its part of the last epoch."""
        epoch_size = "greatest(source_size, 1)"
        full_epochs = expr(f"given DIV {epoch_size}")
        remainder = expr(f"given % {epoch_size}")
        return full_epochs * size + least(greatest(remainder - offset, lit(0)), size)

    def _rows(self) -> DataFrame:
        df = self._ordered.withColumn("row", explode(sequence(lit(0), col("rows") - 1)))
        df = df.withColumn("offset", expr("offset + row * size"))
        return df.withColumn("taken", self._taken(col("offset"), col("size")))

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self._seats.groupBy("shard", "source_key.source").agg(
            count("*").alias("blocks")
        )

    def by_document(self) -> DataFrame:
        """Return each input row's `size`, its source's size and `target`, and the words `taken` across all epochs."""
        return self._rows().select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def spans(self) -> DataFrame:
        """Return each shard's contents as document spans of `length` words from word offset `start`, per `epoch`."""
        df = (
            self._rows()
            .filter("taken > 0")
            .withColumn("epoch", expr("explode(sequence(0, (taken - 1) DIV size))"))
        )
        df = df.withColumn("first", expr("epoch * source_size + offset"))
        block_size = self.block_size
        block_expr = f"explode(sequence(first DIV {block_size}, (first + size - 1) DIV {block_size}))"
        document_blocks = df.withColumn("block", expr(block_expr)).join(
            self._seats, ["source_key", "block"]
        )
        start = f"greatest(min(block) * {block_size} - first, 0)"
        end = f"least((max(block) + 1) * {block_size} - first, size)"
        grouped = document_blocks.groupBy(
            "shard", "source", "document", "epoch", "first", "size"
        )
        spans = grouped.agg(
            expr(f"{start} AS start"), expr(f"{end} - {start} AS length")
        )
        return spans.select(
            "shard", "source", "document.doc_id", "epoch", "start", "length"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per time it is sampled, truncating partial copies after the last sampled word.

        `docs` must be the corpus that `sizes` was computed from.
        """
        sampled_words = self._taken(col("offset"), col("size") * col("rows"))
        sampling_stats = struct("source", "size", "rows", sampled_words.alias("taken"))
        verdicts = self._ordered.filter(sampled_words > 0).select(
            "document", sampling_stats.alias("verdict")
        )
        joined, verdict_col = join_verdicts(docs, verdicts)
        verdict = col(verdict_col)
        remaining_col = unique_column_name(joined, "words_left")
        sampled = joined.filter(
            verdict.isNotNull() & verdict["source"].eqNullSafe(col("source"))
        )
        sampled = deduplicate_documents(sampled, verdict["rows"] > 1, ["source"])
        copies = sampled.withColumn(
            remaining_col, explode(sequence(verdict["taken"], lit(1), -verdict["size"]))
        )

        def truncate_text(text: Column) -> Column:
            words = regexp_extract_all(text, lit(WORD_WITH_LEADING_SPACE_PATTERN), 0)
            return array_join(F.slice(words, 1, col(remaining_col).cast("int")), "")

        return rewrite_text(
            copies, col(remaining_col) < verdict["size"], truncate_text
        ).drop(verdict_col, remaining_col)
