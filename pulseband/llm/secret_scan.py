"""Detect credentials and use their ownership to separate leaks from copied examples. Runs no Python on executors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from pulseband.llm.documents import (
    document_key,
    unique_column_name,
    rewrite_text,
    join_verdicts,
)
from pulseband.runtime import materialize, with_columns_once
from pulseband.skew import lookup


class SecretRule(NamedTuple):
    """A regex rule that extracts capture `group` of each leftmost match, if it has at least `min_length` characters.

    A `base` rule reports its matches regardless of ownership.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = True


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = [
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=6,
        base=False,
    ),
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        base=False,
    ),
]

MASK = "[SECRET]"

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}"
)
_MIN_DISTINCT_CHARACTERS = 8


def _looks_random(value: Column) -> Column:
    has_enough_distinct = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_enough_distinct
    )


def _extract_rule_matches(number: int, rule: SecretRule) -> Column:
    """Return a hashed summary of each match of `rule` in `text`, and the lengths of the gaps around the matches."""

    def summarize_match(match: Column) -> Column:
        # Reapply the pattern to extract the capture group. The appended "@" satisfies the URL rule's lookahead.
        value = (
            regexp_extract(concat(match, lit("@")), rule.pattern, rule.group)
            if rule.group
            else match
        )
        return struct(
            length(match).alias("match_length"),
            length(value).alias("length"),
            unhex(sha2(value, 256)).alias("secret_hash"),
            _looks_random(value).alias("looks_random"),
        )

    gaps = when(
        size(rule.kind) > 0,
        transform(split("text", rule.pattern), lambda gap: length(gap)),
    )
    return struct(
        lit(number).alias("rule"),
        transform(rule.kind, summarize_match).alias("matches"),
        gaps.alias("gaps"),
    )


def _scan(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Apply all rules in a single pass over the texts. The output contains no plaintext secrets."""
    ownership_cols = xxhash64(repository).alias("repository"), xxhash64(owner).alias(
        "owner"
    )
    match_cols = {
        rule.kind: regexp_extract_all("text", lit(rule.pattern), 0) for rule in RULES
    }
    matched = with_columns_once(
        docs.select(document_key().alias("document"), *ownership_cols, "text"),
        match_cols,
    )
    by_rule = F.filter(
        array(*map(_extract_rule_matches, range(len(RULES)), RULES)),
        lambda x: x["gaps"].isNotNull(),
    )
    return materialize(
        matched.select("document", "repository", "owner", by_rule.alias("by_rule"))
    )


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per document and candidate secret, with its offsets.

    A secret ends where its match ends, so its end offset is the running sum of the gap and match lengths.
    """
    by_rule = scanned.select("document", inline("by_rule"))
    pairs = posexplode(arrays_zip("matches", "gaps")).alias("ordinal", "pair")
    matches = by_rule.select("*", pairs).select(
        "document", "rule", "ordinal", "pair.matches.*", "pair.gaps"
    )
    running_window = Window.partitionBy("document", "rule").orderBy("ordinal")
    with_end = matches.distinct().withColumn(
        "end", F.sum(col("gaps") + col("match_length")).over(running_window)
    )
    candidates = with_end.filter(
        col("length") >= lit([rule.min_length for rule in RULES])[col("rule")]
    )
    span_exprs = "end - match_length AS match_start", "end - length AS start", "end"
    return candidates.selectExpr(
        "document", "rule", *span_exprs, "secret_hash", "looks_random"
    )


def _classify_candidates(
    scanned: DataFrame, example_repositories: int, example_owners: int
) -> DataFrame:
    hashes = explode(flatten("by_rule.matches")["secret_hash"]).alias("secret_hash")
    ownership = (
        scanned.select("repository", "owner", hashes)
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
    )
    counts = F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    ownership = ownership.groupBy("secret_hash").agg(*counts)
    is_example = (col("n_repositories") >= example_repositories) & (
        col("n_owners") >= example_owners
    )
    classified = lookup(
        _locate_candidates(scanned), ownership, ["secret_hash"], ["document"]
    ).withColumns(
        {
            "doc_id": col("document.doc_id"),
            "kind": lit([rule.kind for rule in RULES])[col("rule")],
            "base": lit([rule.base for rule in RULES])[col("rule")],
            "verdict": when(is_example, "example")
            .when(col("looks_random"), "live")
            .otherwise("weak"),
        }
    )
    return classified.filter("base OR verdict = 'live'").drop("looks_random")


class SecretScan:
    """Detect and classify secrets in the full text of every document in `docs`.

    Candidates are grouped by hash across the corpus to count the distinct repositories (column `repository`,
    scoped to an owner) and distinct owners (column `owner`) in which each occurs. The verdict is

    - `example` if the counts reach both `example_repositories` and `example_owners`, indicating a shared value,
    - otherwise `live` if it looks randomly generated and is not a placeholder,
    - otherwise `weak`.

    Base rules report all their matches. The broader rules report only `live` candidates.

    Null or empty texts have no findings. A null owner or repository counts as a distinct value. Duplicate rows
    do not affect the counts, and empty input gives empty results. Long texts are not truncated. Other columns
    are ignored regardless of their names, and `redacted` passes them through.
    """

    def __init__(
        self,
        docs: DataFrame,
        repository: str = "doc_id",
        owner: str = "source",
        example_repositories: int = 10,
        example_owners: int = 5,
    ):
        self._docs = docs
        self._scanned = _scan(docs, repository, owner)
        self._findings = _classify_candidates(
            self._scanned, example_repositories, example_owners
        )

    def findings(self) -> DataFrame:
        """Return one row per finding. `start` and `end` are zero-based code point offsets, with `end` exclusive."""
        columns = (
            "doc_id",
            "kind",
            "start",
            "end",
            "secret_hash",
            "n_repositories",
            "n_owners",
            "verdict",
        )
        return self._findings.select(*columns)

    def by_document(self) -> DataFrame:
        """Return `doc_id` and `findings` for every input row, with findings sorted by start and then rule order.

        `start` is the offset of the secret. `match_start` is that of the full match, which may include a variable name.
        """
        fields = (
            "start",
            "rule",
            "end",
            "kind",
            "base",
            "verdict",
            "n_repositories",
            "n_owners",
            "match_start",
        )
        finding = struct(*fields)
        doc_findings = self._findings.groupBy("document").agg(
            sort_array(collect_list(finding)).alias("findings")
        )
        joined = self._scanned.select("document").join(doc_findings, "document", "left")
        return joined.select(
            "document.doc_id", coalesce("findings", array()).alias("findings")
        )

    def redacted(self) -> DataFrame:
        """Return all input rows with each run of overlapping secrets replaced by one `MASK`. Examples are kept."""
        preceding_rows = (
            Window.partitionBy("document")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = self._findings.filter("verdict != 'example'").withColumn(
            "masked_to", F.max("end").over(preceding_rows)
        )
        unmasked_span = "if(start > ifnull(masked_to, -1), struct(ifnull(masked_to, 0) AS start, start AS end), NULL)"
        plan = struct(
            sort_array(collect_list(expr(unmasked_span))).alias("clear"),
            F.max("end").alias("tail"),
        )
        joined, verdict_col = join_verdicts(
            self._docs,
            spans.groupBy("document").agg(plan.alias("verdict")),
            narrow=False,
        )

        # Slice a character array for direct indexing; taking a substring scans from the start of the string.
        needs_redaction = col(verdict_col).isNotNull()
        chars_col = unique_column_name(joined, "characters")
        joined = with_columns_once(
            joined, {chars_col: when(needs_redaction, split("text", ""))}
        )

        def mask_secrets(text: Column) -> Column:
            def extract_span(span: Column) -> Column:
                start = span["start"].cast("int")
                end = span["end"].cast("int")
                return array_join(F.slice(chars_col, start + 1, end - start), "")

            tail = substr(text, col(verdict_col)["tail"] + 1)
            return concat_ws(
                MASK, transform(col(verdict_col)["clear"], extract_span), tail
            )

        return rewrite_text(joined, needs_redaction, mask_secrets).drop(
            verdict_col, chars_col
        )
