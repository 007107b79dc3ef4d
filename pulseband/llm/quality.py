"""Document quality filtering with two heuristic rules and an isolation forest trained on text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    when,
    xxhash64,
)

from pulseband.llm.batches import Ragged, map_slices
from pulseband.llm.documents import document_key, join_verdicts
from pulseband.llm.isolation_forest import IsolationForest
from pulseband.llm.words import (
    SHINGLE_WORDS,
    mix_hash64,
    hash_shingles,
    split_words,
    count_values_by_row,
)
from pulseband.runtime import materialize, ship_package

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SCORE_STEPS = 1_000

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\pL\pM]",
    "n_capitals": r"\p{Lu}",
}
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
]

# The features are the square roots of these ratios, so length alone never makes a document an outlier.
_FEATURE_EXPRESSIONS = [
    "n_words / word_chars",
    "n_symbols / (n_symbols + n_words)",
    "n_symbols / word_chars",
    "n_non_letters / word_chars",
    "n_capitals / word_chars",
    "n_dup_lines / n_lines",
    "n_repeat_words / n_words",
    "n_echo_words / n_words",
]


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text covered by a five-word shingle that occurs more than once in that text."""
    rows = words.row_numbers()
    shingles = hash_shingles(mix_hash64(words.values.astype(np.uint64), rows))
    starts = np.flatnonzero(rows[: len(shingles)] == rows[SHINGLE_WORDS - 1 :])
    distinct_shingles, counts = count_values_by_row(
        Ragged(shingles[starts], np.searchsorted(starts, words.offsets))
    )
    is_repeated = pc.is_in(
        shingles[starts], pa.array(distinct_shingles.values[counts > 1])
    ).to_numpy(zero_copy_only=False)
    is_covered = np.zeros(len(rows), bool)
    is_covered[starts[is_repeated, None] + np.arange(SHINGLE_WORDS)] = True
    return Ragged(is_covered, words.offsets).sums()


def _count(batch: pa.RecordBatch) -> dict:
    word_strings, offsets = split_words(batch["text"])
    encoded = word_strings.dictionary_encode()
    words = Ragged(encoded.indices.to_numpy(), offsets)
    counts_per_word = {
        name: pc.count_substring_regex(encoded.dictionary, pattern)
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    counts_per_word["word_chars"] = pc.utf8_length(encoded.dictionary)
    equals_previous = np.append(words.values == np.roll(words.values, 1), False)
    equals_previous[offsets] = False
    texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "document": batch["document"],
        "n_words": words.sizes,
        **{
            name: Ragged(counts.to_numpy()[words.values], offsets).sums()
            for name, counts in counts_per_word.items()
        },
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": Ragged(equals_previous, offsets).sums(),
    }


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, `doc_id`, `base_failed` flag and the following counts over its full text.

    - `n_words` and `word_chars`: words and the code points in them. Of those code points, `n_symbols` are one of
      `#*$%&|<>`, `n_non_letters` are not letters and `n_capitals` are uppercase
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words in five-word shingles that occur more than once, including the first occurrence
    - `n_echo_words`: words equal to the previous word

    `base_failed` is true below 10 words or above 20% repeated words. Null and empty texts have zero counts and fail.
    """
    schema = "document struct<doc_id: long, text_hash: long>, " + ", ".join(
        f"{name} long" for name in _COUNT_COLUMNS
    )
    counts = map_slices(
        docs.select(document_key().alias("document"), "text"), _count, schema
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts.selectExpr(
        "document",
        "document.doc_id",
        *_COUNT_COLUMNS,
        f"{failure_condition} AS base_failed",
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the rejection threshold that misclassifies the fewest labelled rows, or infinity if rejecting never helps.

    Uses a score histogram of all labelled rows. Only thresholds that keep the majority of good rows are
    considered. Ties are broken by taking the middle threshold, which leaves a margin on both sides.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    binned_scores = (
        scored.select("doc_id", floor(col("anomaly_score") * SCORE_STEPS).alias("step"))
        .dropna()
        .distinct()
    )
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for quality, score_bin, count in (
        binned_scores.join(valid_labels, "doc_id")
        .groupBy("quality", "step")
        .count()
        .collect()
    ):
        histogram[quality, score_bin] = count
    bad_rejected, good_rejected = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
    gain = np.where(
        2 * good_rejected < good_rejected[0], bad_rejected - good_rejected, 0
    )
    best_bins = np.flatnonzero(gain == gain.max())
    return (
        float(best_bins[len(best_bins) // 2] / SCORE_STEPS)
        if gain.max() > 0
        else float("inf")
    )


def _sample_by_hash(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows uniformly by hash. Filter first, as a limit alone takes `max_rows` from every task."""
    sample_key = xxhash64("document", lit(seed)) / 2.0**64 + 0.5
    return (
        df.filter(sample_key * df.count() <= max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the output of `compute_rule_statistics` with an `anomaly_score` and a `kept` flag for every row.

    Rows that fail the base rules get a null score and are rejected. The rest are scored by an isolation forest trained
    on at most `trees * rows_per_tree` of those marked good in `labels` (`doc_id`, `quality` 0 or 1), and are kept if
    they score below the result of `calibrate_threshold`. Null labels are ignored, and the forest rejects nothing
    unless both classes have labelled rows. Identical texts get the same result, with or without a `doc_id`. Duplicate
    rows are preserved, and empty input returns no rows. Long texts are not truncated, and extra columns are ignored
    regardless of name.
    """
    ship_package(docs.sparkSession)
    statistics = materialize(compute_rule_statistics(docs))
    features = array(
        *[
            expr(f"if(base_failed, 0D, sqrt({expression}))")
            for expression in _FEATURE_EXPRESSIONS
        ]
    )
    good_docs = statistics.filter("NOT base_failed").join(
        labels.filter("quality = 1"), "doc_id", "left_semi"
    )
    sampled_docs = _sample_by_hash(good_docs, trees * rows_per_tree, seed)
    training_features = (
        pc.list_flatten(sampled_docs.select(features).toArrow().column(0))
        .to_numpy()
        .reshape(-1, len(_FEATURE_EXPRESSIONS))
    )
    forest = IsolationForest.grow(training_features, trees, rows_per_tree, seed)

    @arrow_udf("double")
    def score(feature_vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(
                feature_vectors.flatten()
                .to_numpy()
                .reshape(-1, len(_FEATURE_EXPRESSIONS))
            )
        )

    scored = materialize(
        statistics.withColumn(
            "anomaly_score", when(~col("base_failed"), score(features))
        )
    )
    return scored.withColumn(
        "kept",
        coalesce(
            col("anomaly_score") < calibrate_threshold(scored, labels), lit(False)
        ),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = (
        evaluate_quality(docs, labels)
        .filter("NOT kept")
        .selectExpr("document", "kept AS verdict")
        .distinct()
    )
    annotated_docs, verdict_col = join_verdicts(docs, rejected)
    return annotated_docs.filter(isnull(verdict_col)).drop(verdict_col)
