"""Detect exact and near-duplicate passages across documents.

An *excerpt* is any sequence of `min_words` consecutive words. It is a duplicate if a document with a smaller id has an
excerpt with nearly the same case-insensitive five-word shingles. A passage is a text span covered by such excerpts.

1. For each of several hash functions, compact windows group a document's excerpts by MinHash value.
2. Each window is paired only with its *origin*, the first occurrence of its MinHash value. This keeps the output
   linear: a passage that appears in a million documents produces a million rows.
3. An interval join selects the excerpts with enough MinHash collisions (votes) and counts the votes per document
   pair. Pairs with enough votes are verified, which resolves most duplicates.
4. An origin may contain only part of a passage and mask the document that contains all of it. Selected excerpts that
   remain unmatched therefore go through an exact search over all selected and origin excerpts; see `near_excerpts`.

Documents are processed in fixed-size pages, so row size does not grow with text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pulseband.llm.batches import (
    Ragged,
    to_binary_array,
    expand_counts,
    map_slices,
    sizes_to_offsets,
)
from pulseband.llm.compact_windows import compact_windows, count_interval_coverage
from pulseband.llm.documents import unique_column_name, rewrite_text
from pulseband.llm.excerpts import (
    LINK_SCHEMA,
    POSITION_BITS,
    WORD_DTYPE,
    ExcerptMatcher,
    group_consecutive,
    ngram_starts,
    unpack_word_hashes,
)
from pulseband.llm.near_excerpts import BUNDLE, CandidateFilter, sketches_may_match
from pulseband.llm.origins import (
    WINDOW_DTYPE,
    WINDOW_BUNDLE_SCHEMA,
    answered,
    pack_window_bundle,
    unpack_collisions,
)
from pulseband.llm.words import (
    SHINGLE_WORDS,
    WORD_WITH_LEADING_SPACE_PATTERN,
    hash_lowercase_words,
    mix_hash64,
    hash_shingles,
)
from pulseband.runtime import (
    broadcast_if_small,
    materialize,
    store,
    union_all,
    with_columns_once,
)
from pulseband.skew import lookup

# Number of consecutive excerpt start positions per page.
PAGE_SIZE = 512

_PAGE_KEY_COLUMNS = ["doc_id", "page"]
_BUNDLE_BYTES = 4 << 20

# Salting: an origin page gets one replica per this many candidate pairs, so hot passages are spread across tasks.
_CANDIDATES_PER_REPLICA = 128

# A page's excerpts from `first` to `last`. `kind` is 'open' (enough votes from earlier documents), 'partner' (a
# possible match for an open excerpt) or 'lead' (a candidate pair, to compare with `origin` at an offset of `shift` words).
_RANGE_SCHEMA = (
    "kind string, doc_id long, first long, last long, origin long, shift long"
)


def text_id() -> Column:
    """Return a text hash that distinguishes different texts with the same `doc_id`."""
    return shiftrightunsigned(xxhash64("text"), POSITION_BITS + 2)


def _page_index(position_col: str) -> Column:
    return expr(f"{position_col} DIV {PAGE_SIZE} AS page")


def _group_by_page(df: DataFrame, *fields: str) -> DataFrame:
    intervals = collect_set(struct("first", "last", *fields)).alias("intervals")
    return df.groupBy("doc_id", _page_index("first")).agg(intervals)


def _split_ranges_by_page(
    df: DataFrame, first_col: str, last_col: str, page_col: str
) -> DataFrame:
    """Split each range from `first_col` to `last_col` at page boundaries, with the page index in `page_col`."""
    exploded = df.withColumn(
        page_col,
        expr(
            f"explode(sequence({first_col} DIV {PAGE_SIZE}, {last_col} DIV {PAGE_SIZE}))"
        ),
    )
    bounds = {
        first_col: greatest(first_col, col(page_col) * PAGE_SIZE),
        last_col: least(last_col, col(page_col) * PAGE_SIZE + PAGE_SIZE - 1),
    }
    return exploded.withColumns(bounds)


def _unpack_intervals(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's flattened `intervals` with their row indices, starts and ends, given the page `offsets`."""
    intervals = batch["intervals"].flatten()
    rows = pc.list_parent_indices(batch["intervals"]).to_numpy()
    first, last = (
        offsets[rows] + intervals.field(name).to_numpy() % PAGE_SIZE
        for name in ("first", "last")
    )
    return (
        intervals,
        rows,
        first.clip(max=offsets[rows + 1]),
        (last + 1).clip(max=offsets[rows + 1]),
    )


def _max_overlap_depth(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum number of intervals that overlap at one position, per group. Positions are page-relative."""
    events = np.sort(
        np.concatenate([group_ids << 12 | starts << 1 | 1, group_ids << 12 | ends << 1])
    )
    max_depth = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    np.maximum.at(max_depth, events >> 12, np.cumsum(2 * (events & 1) - 1))
    return max_depth


def _join_probes_to_candidates(
    probes: DataFrame, candidates: DataFrame, wave: int
) -> DataFrame:
    """Join `probes` to one wave's `candidates` on the shingle key.

    In early waves a shingle has few candidates but may have very many probes. Those probes are soon matched, so the
    skew reverses in later waves. Most candidate shingles are never probed, so their rows are filtered out first.
    """
    if wave >= 2:
        return lookup(candidates, probes, ["key"], ["origin"])
    probed_candidates = lookup(
        candidates, probes.select("key").distinct(), ["key"], ["origin"]
    )
    return lookup(probes, probed_candidates, ["key"], ["doc_id"])


def _trim_matched_probes(probes: DataFrame, matches: DataFrame) -> DataFrame:
    """Trim excerpts covered by `matches` from both ends of each probe's range, and drop empty ranges."""
    page_window = Window.partitionBy(_PAGE_KEY_COLUMNS).orderBy("first")
    is_run_start = col("first") > 1 + F.max("last").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = matches.select("doc_id", _page_index("first"), "first", "last").withColumn(
        "opens", is_run_start
    )
    runs = runs.withColumn("run", count_if("opens").over(page_window)).groupBy(
        *_PAGE_KEY_COLUMNS, "run"
    )
    runs = runs.agg(expr("array(min(first) - 1, max(last) + 1) AS around"))
    matched_runs = runs.groupBy(_PAGE_KEY_COLUMNS).agg(
        collect_list("around").alias("linked")
    )
    bounds = {
        bound_col: expr(
            f"ifnull(get(filter(linked, run -> run[0] < {bound_col} AND {bound_col} < run[1]), 0)[{index}], {bound_col})"
        )
        for bound_col, index in (("first", 1), ("last", 0))
    }
    trimmed = (
        probes.select("*", _page_index("first"))
        .join(matched_runs, _PAGE_KEY_COLUMNS, "left")
        .withColumns(bounds)
    )
    return trimmed.filter("first <= last").select(probes.columns)


def _merge(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches into duplicate and origin passages, dropping origins that are themselves duplicates."""
    duplicate_spans = matches.selectExpr(
        "doc_id",
        "true AS is_repeat",
        "start",
        "end",
        "origin AS other_doc_id",
        "similarity",
    )
    all_spans = duplicate_spans.union(
        matches.selectExpr(
            "origin", "false", "origin_start", "origin_end", "doc_id", "similarity"
        )
    )
    aggregations = [
        F.max("end").alias("end"),
        *[F.min(name).alias(name) for name in ("other_doc_id", "similarity")],
    ]
    span_window = Window.partitionBy("doc_id", "is_repeat").orderBy("start")
    is_passage_start = col("start") > F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        all_spans.groupBy("doc_id", "is_repeat", "start")
        .agg(*aggregations)
        .repartition("doc_id")
    )
    passages = spans.withColumn("opens", is_passage_start).withColumn(
        "passage", count_if("opens").over(span_window)
    )
    merged = passages.groupBy("doc_id", "is_repeat", "passage").agg(
        F.min("start").alias("start"), *aggregations
    )
    max_duplicate_end = F.max(expr("if(is_repeat, end, 0)")).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    merged = merged.withColumn("repeated_to", max_duplicate_end).filter(
        "is_repeat OR end > repeated_to"
    )
    word_offset_exprs = (
        f"{name} % {1 << POSITION_BITS} AS {name}" for name in ("start", "end")
    )
    text_id_expr = f"shiftright(start, {POSITION_BITS}) AS text_id"
    return merged.selectExpr(
        "doc_id",
        *word_offset_exprs,
        "is_repeat",
        "other_doc_id",
        "similarity",
        text_id_expr,
    )


@dataclass(frozen=True)
class PassageSearch:
    """Find excerpts of `min_words` words with a Jaccard similarity of at least `threshold`.

    An excerpt is selected if at least `votes` of its `hashes` MinHash values occur earlier. A near duplicate is found
    if it shares that many with its original, regardless of where they first occur or where it was edited. With the
    defaults, 15 in 10,000 excerpts exactly at the threshold share fewer. Exact duplicates are always found, except for
    the first period of a text that cycles within one excerpt. Occurrences of a shingle that recurs within an excerpt
    count only at their own positions.
    """

    min_words: int = 50
    threshold: float = 0.8
    hashes: int = 6
    votes: int = 2

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per passage, with `doc_id` and the word offsets `start` (inclusive) and `end` (exclusive).

        Passages are trimmed to the shared words, so they can be slightly shorter than an excerpt. `is_repeat` is true
        for a duplicate of an earlier document and false for an original that a later document duplicates.
        `other_doc_id` is the smallest matching id found, and `similarity` is the minimum over the passage's excerpts.

        Null, empty and short texts, rows with a null `doc_id` and empty input produce no passages. Long texts are not
        truncated, and extra columns are ignored regardless of name. Duplicate rows count once. Different texts with
        the same `doc_id` get separate passages, identified by `text_id`, and are never matched against each other.
        """
        texts = (
            docs.select(col("doc_id").cast("long"), "text")
            .dropna()
            .withColumn("text_id", text_id())
        )
        with answered(
            map_slices(texts, self._windows, WINDOW_BUNDLE_SCHEMA)
        ) as windows:
            ranges = store(
                map_slices(windows, self._join_intervals, _RANGE_SCHEMA, limit=1),
                "elected",
            )
        candidate_pairs = ranges.filter("kind = 'lead'")
        ranges = _split_ranges_by_page(
            ranges.filter("kind != 'lead'"), "first", "last", "page"
        )

        pages = self._pages_of(texts, ranges)
        matches = self._compare(candidate_pairs, pages)
        matched_ranges = matches.selectExpr(
            "if(copied, 'copied', 'linked') AS kind", "doc_id", "first", "last"
        )
        annotated_pages = pages.join(
            _group_by_page(union_all([ranges, matched_ranges]), "kind"),
            _PAGE_KEY_COLUMNS,
        )
        bundles = map_slices(
            annotated_pages, self._bundle, BUNDLE, _BUNDLE_BYTES
        ).filter("size(stretches) > 0")
        additional_matches = self._waves(
            *CandidateFilter(self._excerpts).asks_and_holders(bundles), pages
        )
        return _merge(union_all([matches, *additional_matches]).filter("NOT copied"))

    @property
    def _excerpts(self) -> ExcerptMatcher:
        return ExcerptMatcher(self.min_words, self.threshold)

    def _pages_of(self, texts: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return the word hashes of only the pages referenced by `ranges`. Other documents are not tokenized."""
        page_keys = broadcast_if_small(ranges.select(_PAGE_KEY_COLUMNS).distinct())
        referenced_texts = texts.join(page_keys, "doc_id", "left_semi")
        pages = map_slices(
            referenced_texts, self._pages, "doc_id long, page long, words binary"
        )
        return store(
            pages.join(page_keys, _PAGE_KEY_COLUMNS, "left_semi").distinct(), "pages"
        )

    def _compare(self, candidate_pairs: DataFrame, pages: DataFrame) -> DataFrame:
        """Verify the materialized `candidate_pairs` and return matches. Origin pages are sliced to the matchable words."""
        margin = self._excerpts.width - 1
        bytes_per_word = WORD_DTYPE.itemsize
        origin_bounds = (
            f"first + shift - {margin} AS origin_first",
            f"last + shift + {margin} AS origin_last",
        )
        candidate_pairs = candidate_pairs.selectExpr(
            "doc_id", "first", "last", "origin", "shift", *origin_bounds
        ).select("*", _page_index("first"))
        doc_pages = pages.join(
            broadcast_if_small(candidate_pairs.select(_PAGE_KEY_COLUMNS).distinct()),
            _PAGE_KEY_COLUMNS,
            "left_semi",
        )
        candidate_pairs = _split_ranges_by_page(
            candidate_pairs, "origin_first", "origin_last", "origin_page"
        )
        origin_keys = ["origin", "origin_page"]
        replica_counts = materialize(
            candidate_pairs.groupBy(origin_keys).agg(
                ceil(F.count("*") / _CANDIDATES_PER_REPLICA).alias("copies")
            )
        )
        candidate_pairs = lookup(
            candidate_pairs, replica_counts, origin_keys, ["doc_id"]
        )
        candidate_pairs = candidate_pairs.selectExpr(
            "* EXCEPT (copies)", "pmod(xxhash64(doc_id, page), copies) AS copy"
        )

        def slice_words(prefix: str) -> dict[str, Column]:
            length = (
                f"({prefix}last - {prefix}first + {self.min_words}) * {bytes_per_word}"
            )
            return {
                f"{prefix}words": expr(
                    f"substring({prefix}words, {prefix}first % {PAGE_SIZE} * {bytes_per_word} + 1, {length})"
                )
            }

        origin_pages = pages.toDF(*origin_keys, "origin_words").join(
            broadcast_if_small(replica_counts), origin_keys
        )
        origin_pages = origin_pages.selectExpr(
            "* EXCEPT (copies)", "explode(sequence(0, copies - 1)) AS copy"
        )
        pairs = (
            candidate_pairs.join(origin_pages.hint("merge"), [*origin_keys, "copy"])
            .drop("copy")
            .withColumns(slice_words("origin_"))
        )
        pairs = pairs.join(doc_pages, _PAGE_KEY_COLUMNS).withColumns(slice_words(""))
        return store(
            map_slices(pairs, self._excerpts.verify, LINK_SCHEMA), "passage-links"
        )

    def _compare_widest_first(
        self, candidate_pairs: DataFrame, pages: DataFrame
    ) -> DataFrame:
        """Match the same excerpts as `_compare`, optimized for when most pairs match and any one match is enough.

        The widest pair of each run is verified first. The rest are trimmed to the unmatched range before verification.
        """
        width_window = Window.partitionBy("doc_id", "run").orderBy(
            expr("first - last"), "origin", "shift"
        )
        candidate_pairs = materialize(
            candidate_pairs.withColumn(
                "is_widest", row_number().over(width_window) == 1
            )
        )
        matches = self._compare(candidate_pairs.filter("is_widest"), pages)
        remaining_pairs = materialize(
            _trim_matched_probes(
                candidate_pairs.filter("NOT is_widest"), matches.filter("NOT copied")
            )
        )
        return (
            matches
            if remaining_pairs.isEmpty()
            else matches.union(self._compare(remaining_pairs, pages))
        )

    def _waves(
        self, probes: DataFrame, candidates: DataFrame, pages: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield matches for successive waves of candidates, until every probe is matched or has no candidates left."""
        candidates = candidates.withColumnsRenamed(
            {"doc_id": "origin", "position": "held_at", "sketch": "around"}
        )
        for wave in count():
            joined = _join_probes_to_candidates(
                probes.drop("wave"), candidates.filter(col("wave") == wave), wave
            )
            joined = joined.filter(
                expr("origin < doc_id") & sketches_may_match("sketch", "around")
            )
            candidate_pairs = joined.groupBy(
                "doc_id", "run", "origin", expr("held_at - position AS shift")
            )
            candidate_pairs = materialize(
                candidate_pairs.agg(
                    F.min("first").alias("first"), F.max("last").alias("last")
                )
            )
            probes = probes.filter(col("wave") > wave)
            if not candidate_pairs.isEmpty():
                yield (
                    matches := (
                        self._compare(candidate_pairs, pages)
                        if wave
                        else self._compare_widest_first(candidate_pairs, pages)
                    )
                )
                probes = materialize(
                    _trim_matched_probes(probes, matches.filter("NOT copied"))
                )
            if probes.isEmpty():
                return

    def _paginate(
        self, batch: pa.RecordBatch
    ) -> tuple[Ragged, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the word hashes and their positions, plus each page's row index, start offset and word count."""
        words = hash_lowercase_words(batch["text"])
        base_positions = (batch["text_id"].to_numpy() << POSITION_BITS) - words.offsets[
            :-1
        ]
        positions = np.arange(len(words.values)) + np.repeat(
            base_positions, words.sizes
        )
        rows, pages = expand_counts(
            np.maximum((words.sizes - self.min_words) // PAGE_SIZE + 1, 0)
        )
        sizes = np.minimum(
            words.sizes[rows] - pages * PAGE_SIZE, PAGE_SIZE + self.min_words - 1
        )
        return words, positions, rows, words.offsets[rows] + pages * PAGE_SIZE, sizes

    def _pages(self, batch: pa.RecordBatch) -> dict:
        words, positions, rows, starts, sizes = self._paginate(batch)
        page_idx, word_idx = expand_counts(sizes)
        page_words = Ragged.of_sizes(
            words.values[starts[page_idx] + word_idx].astype(WORD_DTYPE), sizes
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "page": positions[starts] // PAGE_SIZE,
            "words": to_binary_array(page_words),
        }

    def _windows(self, batch: pa.RecordBatch) -> dict:
        words, positions, _, starts, sizes = self._paginate(batch)
        shingles = hash_shingles(words.values)
        spans = np.stack([starts, starts + sizes - SHINGLE_WORDS + 1], 1)
        windows = []
        for seed in range(self.hashes):
            hashes = mix_hash64(shingles, seed)
            min_idx, first, last = compact_windows(
                hashes, positions[: len(hashes)], spans, self._excerpts.width
            )
            windows.append(
                [
                    hashes[min_idx].view(np.int64),
                    min_idx,
                    min_idx - first,
                    last - first + 1,
                ]
            )
        key, min_idx, lookback, excerpt_counts = np.concatenate(windows, axis=1)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.sizes)[min_idx]
        return pack_window_bundle(
            np.asarray(
                np.rec.fromarrays(
                    [key, doc_ids, positions[min_idx], lookback, excerpt_counts],
                    WINDOW_DTYPE,
                )
            )
        )

    def _join_intervals(self, bundle: pa.RecordBatch) -> dict:
        """Build the ranges for a bundle's pages by counting the colliding windows that cover each excerpt."""
        windows = unpack_collisions(bundle)
        lookback, origin, shift = (
            windows[name].astype(np.int64) for name in ("back", "origin", "shift")
        )
        first = windows["position"] - lookback
        last = first + windows["excerpts"] - 1
        is_page_start = np.diff(
            np.stack([windows["doc_id"], first // PAGE_SIZE]), prepend=-1
        ).any(axis=0)
        rows = np.cumsum(is_page_start) - 1
        doc_ids = windows["doc_id"][is_page_start]
        offsets = np.arange(len(doc_ids) + 1) * (PAGE_SIZE + 1)
        base_positions = first[is_page_start] // PAGE_SIZE * PAGE_SIZE - offsets[:-1]
        starts = first - base_positions[rows]
        ends = last - base_positions[rows] + 1
        is_cross_doc = origin != doc_ids[rows]
        votes, cross_doc_votes = (
            count_interval_coverage(starts[mask], ends[mask], offsets[-1])
            for mask in (..., is_cross_doc)
        )

        def mask_to_ranges(kind: str, mask: np.ndarray) -> pa.Table:
            runs = group_consecutive(np.flatnonzero(mask))
            run_first = runs.values[runs.offsets[:-1]]
            run_last = runs.values[runs.offsets[1:] - 1]
            row = run_first // (PAGE_SIZE + 1)
            return build_table(
                kind,
                doc_ids[row],
                run_first + base_positions[row],
                run_last + base_positions[row],
            )

        def build_table(kind: str, *columns: np.ndarray) -> pa.Table:
            names = "kind", "doc_id", "first", "last", "origin", "shift"
            return pa.table(
                dict(zip(names, [pa.repeat(kind, len(columns[0])), *columns]))
            )

        def group_by_pair(min_votes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Group the cross-document windows of excerpts with at least `min_votes` by page, origin and shift."""
            prefix_counts = sizes_to_offsets(cross_doc_votes >= min_votes)
            selected = np.flatnonzero(
                is_cross_doc & (prefix_counts[ends] > prefix_counts[starts])
            )
            selected = selected[
                np.lexsort((shift[selected], origin[selected], rows[selected]))
            ]
            is_group_start = np.diff(
                np.stack([rows, origin, shift])[:, selected], prepend=-1
            ).any(axis=0)
            return (
                selected,
                np.flatnonzero(is_group_start),
                np.cumsum(is_group_start) - 1,
            )

        selected, group_starts, _ = group_by_pair(self.votes)
        origin_positions = (first + lookback + shift)[selected]
        origin_first = (
            np.minimum.reduceat(origin_positions, group_starts)
            - self._excerpts.width
            + 1
        )
        origin_last = np.maximum.reduceat(origin_positions, group_starts)
        origin_ranges = build_table(
            "partner", origin[selected[group_starts]], origin_first.clip(0), origin_last
        )

        # A single shared line can produce a few votes. Leave such excerpts to the exact search, which rejects them cheaply.
        selected, group_starts, group_ids = group_by_pair(
            max(self.votes, self.hashes // 2 + 1)
        )
        span = np.minimum.reduceat(first[selected], group_starts), np.maximum.reduceat(
            last[selected], group_starts
        )
        candidate_pairs = build_table(
            "lead",
            doc_ids[rows[selected[group_starts]]],
            *span,
            origin[selected[group_starts]],
            shift[selected[group_starts]],
        )
        candidate_pairs = candidate_pairs.filter(
            _max_overlap_depth(
                group_ids, first[selected] % PAGE_SIZE, last[selected] % PAGE_SIZE + 1
            )
            >= self.votes
        )

        is_open = cross_doc_votes >= self.votes
        tables = [
            candidate_pairs,
            origin_ranges,
            mask_to_ranges("open", is_open),
            mask_to_ranges("partner", (votes >= self.votes) & ~is_open),
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        return {name: combined[name].combine_chunks() for name in combined.column_names}

    def _bundle(self, batch: pa.RecordBatch) -> dict:
        """Bundle the page spans needed by the exact search. Exact duplicates are skipped in favor of their original."""
        words = unpack_word_hashes(batch["words"])
        intervals, _, starts, ends = _unpack_intervals(batch, words.offsets)

        def coverage_mask(kind: str) -> np.ndarray:
            has_kind = pc.equal(intervals.field("kind"), kind).to_numpy(
                zero_copy_only=False
            )
            return (
                count_interval_coverage(
                    starts[has_kind], ends[has_kind], len(words.values)
                )
                > 0
            )

        is_selected = coverage_mask("open")
        excerpt_starts = ngram_starts(words, self.min_words)
        runs = group_consecutive(
            excerpt_starts[
                ((is_selected | coverage_mask("partner")) & ~coverage_mask("copied"))[
                    excerpt_starts
                ]
            ]
        )
        span_starts = runs.values[runs.offsets[:-1]]
        sizes = runs.sizes + self.min_words - 1
        (span_idx, word_idx), rows = (
            expand_counts(sizes),
            np.searchsorted(words.offsets, span_starts, side="right") - 1,
        )
        is_unmatched = (is_selected & ~coverage_mask("linked"))[
            span_starts[span_idx] + word_idx
        ] & (word_idx < runs.sizes[span_idx])
        fields = {
            "doc_id": batch["doc_id"].take(rows),
            "start": batch["page"].to_numpy()[rows] * PAGE_SIZE
            + span_starts
            - words.offsets[rows],
            "words": to_binary_array(
                Ragged.of_sizes(words.values[span_starts[span_idx] + word_idx], sizes)
            ),
            "open": to_binary_array(Ragged.of_sizes(is_unmatched, sizes)),
        }
        spans = pa.StructArray.from_arrays(fields.values(), list(fields))
        return {"stretches": pa.ListArray.from_arrays([0, len(spans)], spans)}


def remove_repeated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove duplicate `passages` from the texts in `docs`, keeping all rows and the original passages.

    Each word is removed with its leading whitespace. Rows without passages, including those with a null id or text,
    are unchanged, as are all other columns. Duplicate rows are edited identically, and empty input stays empty.
    """
    key_col, spans_col, words_col = (
        unique_column_name(docs, name) for name in ("cut_text", "cuts", "words")
    )
    spans = sort_array(
        collect_list(struct(col("start").cast("int"), col("end").cast("int")))
    ).alias(spans_col)
    duplicate_spans = (
        passages.filter("is_repeat")
        .groupBy(array("doc_id", "text_id").alias(key_col))
        .agg(spans)
    )
    has_duplicates = col(spans_col).isNotNull()
    annotated_docs = with_columns_once(
        docs.join(
            duplicate_spans,
            array(col("doc_id").cast("long"), text_id()) == col(key_col),
            "left",
        ),
        {
            words_col: when(
                has_duplicates,
                regexp_extract_all("text", lit(WORD_WITH_LEADING_SPACE_PATTERN), 0),
            )
        },
    )

    def remove_spans(_: Column) -> Column:
        starts = array_prepend(col(spans_col)["col2"], 0)
        ends = array_append(col(spans_col)["col1"], size(words_col))
        retained_slices = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                words_col, start + 1, greatest(end - start, lit(0))
            ),
        )
        return array_join(flatten(retained_slices), "")

    return rewrite_text(annotated_docs, has_duplicates, remove_spans).drop(
        key_col, spans_col, words_col
    )
