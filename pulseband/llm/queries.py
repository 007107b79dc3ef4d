"""Named corpus queries. Each runs one operator with its default settings on full tables from a data directory."""

from fractions import Fraction
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pulseband.llm.clustering import cluster_vectors
from pulseband.llm.divergence import compute_term_rates
from pulseband.llm.jaccard_join import JaccardJoin
from pulseband.llm.licenses import scan_licenses
from pulseband.llm.mixing import (
    CorpusMix,
    assign_cyclic_weights,
    compute_document_sizes,
)
from pulseband.llm.near_duplicates import find_duplicate_classes
from pulseband.llm.packing import pack, unpack_sequences
from pulseband.llm.passages import PassageSearch
from pulseband.llm.quality import evaluate_quality
from pulseband.llm.secret_scan import SecretScan
from pulseband.llm.token_counts import count_tokens, list_token_files
from pulseband.llm.token_store import read_token_store, write_token_store
from pulseband.llm.tokens import Vocabulary, vocabulary_path
from pulseband.llm.vector_search import VectorIndex
from pulseband.llm.whole_numbers import scale_and_floor
from pulseband.runtime import new_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1

# Document separator in flat token files. Unlike `END_ID`, it never occurs inside a text.
END_OF_TEXT_ID = 49407

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STEP = 50

# DuckDB reference implementation of `top_inner_products`, used in tests. Assumes embeddings of equal dimension.
TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked, vectors AS other
    WHERE asked.vec_id % {QUERY_ID_STEP} = 0 AND other.vec_id != asked.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Reference implementation of `source_divergence` that explicitly computes every term rate for every group.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS number, ifnull(lang, '') AS lang, ifnull(source, '') AS source,
           translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT number, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT number) >= 10),
counts AS (
    SELECT lang, source, term, lang_count, ifnull(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
),
rates AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 2) // sum(lang_count + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
    UNION ALL SELECT DISTINCT lang, source, '', 0, 0, 1, 1 FROM texts
),
parts AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM rates AS a JOIN rates AS b USING (lang, term)
    WHERE a.source != b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM rates WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used for token storage and sequence packing."""
    return Vocabulary(spark, vocabulary_path(VOCABULARY_FILE), END_ID)


def build_default_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix of the same size as the corpus, with source weights cycling through 5, 2 and 1."""
    sizes = compute_document_sizes(docs)
    return CorpusMix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def range_coded_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, token count and checksum."""
    path = f"{out_dir or new_scratch_folder(spark, 'corpus')}/token_store"
    write_token_store(
        read(spark, data_dir, "documents"), path, load_default_vocabulary(spark)
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and near-duplicate passages of 50 or more words across documents."""
    return PassageSearch().find(read(spark, data_dir, "documents"))


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of base-rule findings, all spans, and counts by verdict.

    A base rule's span covers the full match, so the span of an assignment starts at the variable name.
    """

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def to_span(finding: Column) -> Column:
        start = when(finding.base, finding.match_start).otherwise(finding.start)
        return struct(
            start.alias("start"),
            *(finding[field].alias(field) for field in ("rule", "end", "kind")),
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        SecretScan(read(spark, data_dir, "documents"))
        .by_document()
        .select(
            "doc_id",
            *[
                size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
                for kind in ("assign", "access", "hex")
            ],
            sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
            format_spans(col("findings")).alias("spans"),
            *[
                size(filter_findings("verdict", verdict))
                .cast("long")
                .alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ],
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its class of exact and near duplicates."""
    return find_duplicate_classes(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    return build_default_mix(read(spark, data_dir, "documents")).by_document()


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def token_file_counts(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return the location and token count of each document in a directory of flat `.bin` files of 16-bit token ids."""
    return count_tokens(list_token_files(spark, token_dir), END_OF_TEXT_ID)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th embedding, with vectors quantized to 1/256."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", scale_and_floor("embedding", 256).alias("vector")
    )
    return VectorIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), k=5
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    evaluated = evaluate_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return the position of each document chunk."""
    return unpack_sequences(
        pack(read(spark, data_dir, "documents"), load_default_vocabulary(spark))
    ).drop("ids")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-language distances between sources ('pair') and each source's ten most distinctive terms ('term')."""
    rates = compute_term_rates(read(spark, data_dir, "documents"))
    pairs = rates.source_distances().withColumn("part", lit("pair"))
    terms = rates.typical_terms(10).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component, at word-trigram Jaccard similarity >= 0.9."""
    return JaccardJoin(width=3, threshold=Fraction(9, 10)).components(
        read(spark, data_dir, "documents")
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings quantized to 1/1024 (k=8, ten iterations) and return assignments with centroid digests."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", scale_and_floor("embedding", 1024).alias("vector")
    )
    clustering = cluster_vectors(vectors, k=8, rounds=10, seed=3)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    digest = get(lit(digests).cast("array<string>"), "cluster")
    return clustering.assignments().withColumn("centroid_sha256", digest)
