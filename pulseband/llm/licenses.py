"""License detection using the Dice coefficient over word bigrams. Runs no Python on executors.

A license is matched against a *run* of consecutive segments (lines or sentences). Bigrams are counted as a multiset, so
a run's size follows from its offsets and only its *hits*, the bigrams that also occur in a template, need to be
examined. Multisets of sizes `a <= b` cannot score above `2a / (a + b)`. A text is therefore compared only with templates
it overlaps enough, and run length is bounded by template size, which makes the work linear in the length of the text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    ifnull,
    inline,
    lead,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pulseband.llm.documents import document_key
from pulseband.llm.license_templates import common_templates
from pulseband.runtime import materialize, spread, with_columns_once

# Texts are split into segments at line and sentence boundaries.
_SENTENCE_BOUNDARY_PATTERN = r"\n|[.!?]\s"

# Bounds are integer ratios; this tolerance keeps rounding error from excluding a value that lies exactly on one.
_EPSILON = 1e-9

# Long texts are distributed across tasks in sections of this many times the maximum run length.
_RUNS_PER_SECTION = 16


def _normalize_words(text: Column) -> Column:
    """Tokenize into lowercase words, dropping punctuation and comment markers and normalizing "licence" to "license"."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _hash_bigrams(words: Column) -> Column:
    n_bigrams = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: xxhash64(a, b),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_overlap_ratio: float
) -> DataFrame:
    """Index each `template` with its `bigrams`, required bigrams (`names`), max run size (`largest`) and min hits (`fewest`)."""
    license_ids, texts = (list(column) for column in zip(*templates))
    required_phrases = [
        "\n".join(
            phrase.replace("\n", " ")
            for phrase in re.findall(r"\[\[(.*?)]]", text, re.S)
        )
        for text in texts
    ]
    rows = arrays_zip(
        *map(lit, (list(range(len(texts))), license_ids, texts, required_phrases))
    )
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(rows))
        .toDF("template", "license", "text", "names")
    )
    required_bigrams = array_distinct(
        flatten(
            transform(
                split("names", "\n"),
                lambda phrase: _hash_bigrams(_normalize_words(phrase)),
            )
        )
    )
    prepared = templates_df.withColumns(
        {
            "bigrams": _hash_bigrams(_normalize_words(col("text"))),
            "names": required_bigrams,
        }
    ).drop("text")
    bounds = {
        "largest": size("bigrams") / min_overlap_ratio,
        "fewest": ceil(size("bigrams") * min_overlap_ratio).cast("int"),
    }
    return materialize(prepared.withColumns(bounds).filter("largest > 0"))


def _with_candidate_templates(
    texts: DataFrame, templates: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Keep texts that could contain `min_overlap_ratio` of a template and all its required phrases.

    The candidate templates for each text are listed in `possible`.
    """
    vocabulary = [
        bigram
        for (bigram,) in templates.select(explode("bigrams")).distinct().collect()
    ]
    distinct_bigrams = array_distinct("bigrams")
    min_overlap = size(distinct_bigrams) - size("bigrams") * (1 - min_overlap_ratio)
    template_struct = struct(
        "template",
        "names",
        distinct_bigrams.alias("bigrams"),
        min_overlap.alias("needed"),
    )
    all_templates = templates.select(collect_list(template_struct)).scalar()
    df = with_columns_once(texts, {"words": _normalize_words(col("text"))})
    known_bigrams = array_distinct(
        F.filter(_hash_bigrams(col("words")), lambda bigram: bigram.isin(vocabulary))
    )
    df = with_columns_once(
        with_columns_once(df, {"known": known_bigrams}).filter("size(known) > 0"),
        {"wordings": all_templates},
    )

    def is_candidate(template: Column) -> Column:
        has_min_overlap = (size("known") >= template.needed) & (
            size(array_intersect(template.bigrams, "known")) >= template.needed
        )
        return has_min_overlap & (size(array_except(template.names, "known")) == 0)

    df = with_columns_once(
        df, {"possible": F.filter("wordings", is_candidate)["template"]}
    )
    return df.filter("size(possible) > 0").select("document", "text", "possible")


def _find_bigram_hits(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each `position` where a text has a candidate template's bigram, with the offsets of the enclosing segments.

    A hit counts towards a run's overlap only if the run starts after `spent`; an earlier start would already have used
    up the template's occurrences of that bigram. It adds a new required bigram only if the run starts after `named`.
    """
    segments = texts.select(
        "document",
        "possible",
        posexplode(split("text", _SENTENCE_BOUNDARY_PATTERN)).alias("number", "piece"),
    )
    segments = (
        with_columns_once(segments, {"words": _normalize_words(col("piece"))})
        .filter("size(words) > 0")
        .drop("piece")
    )
    document_window = Window.partitionBy("document").orderBy("number")
    segment_cols = {
        "end": F.sum(size("words")).over(document_window),
        "following": lead("words").over(document_window),
    }
    words_with_lookahead = concat("words", F.slice(ifnull("following", array()), 1, 1))
    bigrams = (
        segments.distinct()
        .withColumns(segment_cols)
        .select(
            "document",
            "possible",
            expr("end - size(words) AS start"),
            "end",
            size("following").alias("next_size"),
            posexplode(_hash_bigrams(words_with_lookahead)).alias("place", "bigram"),
        )
    )
    template_bigrams = templates.select(
        "template", "names", "largest", explode("bigrams").alias("bigram")
    )
    bigram_counts = template_bigrams.groupBy(
        "template",
        "largest",
        "bigram",
        expr("array_contains(names, bigram) AS in_name"),
    ).count()
    (max_count,) = bigram_counts.agg(F.max("count")).fillna(1).first()
    offset_cols = {
        "position": expr("start + place"),
        "end": expr("if(start + place + 1 = end, end + next_size, end)"),
    }
    hits = bigrams.join(broadcast(bigram_counts), "bigram").withColumns(offset_cols)
    hits = hits.filter(
        "array_contains(possible, template) AND end - start - 1 <= largest"
    )

    lookback_window = (
        Window.partitionBy("document", "template", "bigram")
        .orderBy("position")
        .rowsBetween(-max_count, -1)
    )
    hits = spread(hits, "document", "template").withColumn(
        "before", collect_list("position").over(lookback_window)
    )
    overlap_cutoff = "ifnull(try_element_at(before, -int(count)), -1) AS spent"
    required_cutoff = (
        "if(in_name, ifnull(try_element_at(before, -1), -1), position) AS named"
    )
    return hits.selectExpr(
        "document",
        "template",
        "largest",
        "start",
        "end",
        "position",
        overlap_cutoff,
        required_cutoff,
    )


def _find_best_matches(
    hits: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the best run per template and start segment that has all required phrases and reaches `threshold`.

    Trimming a leading or trailing segment without hits never lowers a run's score, so only runs that start and end on
    a segment with a hit are considered.
    """
    sorted_hits = sort_array(collect_list(struct("position", "end", "spent", "named")))
    segments = hits.groupBy("document", "template", "largest", "start").agg(
        sorted_hits.alias("own")
    )
    current_section, earliest_section = (
        expr(f"floor((start / largest - {lookback}) / {_RUNS_PER_SECTION})")
        for lookback in (0, 1)
    )
    section_keys = "document", "template", "section"
    segments = spread(
        segments.withColumn(
            "section", explode(sequence(earliest_section, current_section))
        ),
        *section_keys,
    )
    lookahead_window = (
        Window.partitionBy(*section_keys)
        .orderBy(expr("start / largest"))
        .rangeBetween(0, 1)
    )
    run_starts = segments.filter("section >= 0").withColumn(
        "hits", flatten(collect_list("own").over(lookahead_window))
    )
    template_sizes = templates.selectExpr(
        "template",
        "license",
        "size(bigrams) AS size",
        "size(names) AS n_names",
        "fewest",
    )
    run_starts = run_starts.join(broadcast(template_sizes), "template").filter(
        col("section") == current_section
    )
    min_end_expr = "if(n_names = 0, 0, get(filter(hits, hit -> hit.named < start), n_names - 1).end)"
    run_starts = with_columns_once(run_starts, {"named_by": expr(min_end_expr)}).filter(
        "named_by IS NOT NULL"
    )

    def score_run(last_hit: Column, index: Column) -> Column:
        overlap = col("fewest") + index
        dice = 2 * overlap / (last_hit.end - col("start") - 1 + col("size"))
        run = struct(
            (-dice * overlap).alias("minus_weight"),
            last_hit.end.alias("end"),
            dice.alias("dice"),
        )
        return when((dice >= threshold) & (last_hit.end >= col("named_by")), run)

    counted_hits = F.filter("hits", lambda hit: hit.spent < col("start"))
    runs = when(
        size("hits") >= col("fewest"),
        transform(F.slice(counted_hits, "fewest", "size"), score_run),
    )
    best_runs = with_columns_once(run_starts, {"run": array_min(runs)}).filter(
        "run IS NOT NULL"
    )
    match_expr = (
        "struct(run.minus_weight, license, start, template, run.end, run.dice) AS match"
    )
    return best_runs.selectExpr("document", "template", "start", match_expr)


def _suppress_overlapping_matches(
    matches: DataFrame, max_run_length: int, *partition_cols: str
) -> DataFrame:
    """Drop matches that overlap a higher-ranked match with the same `partition_cols` values."""
    nearby = collect_list("match").over(
        Window.partitionBy(*partition_cols)
        .orderBy("start")
        .rangeBetween(-max_run_length, max_run_length)
    )
    is_suppressed = "exists(nearby, other -> other < match AND other.start < match.end AND match.start < other.end)"
    return (
        matches.withColumn("nearby", nearby)
        .filter(f"NOT {is_suppressed}")
        .drop("nearby")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.75,
) -> DataFrame:
    """Return each row's `doc_id`, its `licenses` in alphabetical order, and the top `license` with its `dice` score.

    `templates` are (license id, template text) pairs and default to `common_templates`. A run matches a template if
    their Dice coefficient reaches `threshold` and the run contains every phrase marked with [[double brackets]], such
    as the license name and version. Matches are ranked by shared bigram count times Dice coefficient, so a full license
    outranks a three-word notice. Among overlapping matches the highest-ranked is kept, with ties broken by license id.

    Null, empty or unmatched texts get empty `licenses` and a null `license` and `dice`. Long texts are scanned in full,
    however many licenses they contain. Results depend only on the text, regardless of other columns. Each input row
    yields one output row, including duplicates, and empty input produces empty output.
    """
    min_overlap_ratio = threshold / (2 - threshold) - _EPSILON
    templates = _prepare_templates(
        docs.sparkSession, templates or common_templates(), min_overlap_ratio
    )
    max_run_length = 2 + int(templates.agg(F.max("largest")).first()[0] or 0)
    texts = with_columns_once(
        docs.select("doc_id", "text"), {"document": document_key()}
    )
    matches = _find_best_matches(
        _find_bigram_hits(
            _with_candidate_templates(texts, templates, min_overlap_ratio), templates
        ),
        templates,
        threshold,
    )
    matches_by_document = _suppress_overlapping_matches(
        _suppress_overlapping_matches(matches, max_run_length, "document", "template"),
        max_run_length,
        "document",
    ).groupBy("document")
    detected = matches_by_document.agg(
        sort_array(collect_set("match.license")).alias("licenses"),
        F.min("match").alias("best"),
    )
    result = texts.select("doc_id", "document").join(detected, "document", "left")
    return result.selectExpr(
        "doc_id", "coalesce(licenses, array()) AS licenses", "best.license", "best.dice"
    )
