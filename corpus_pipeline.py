"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the
last preserve the input columns. See the underlying operators for how nulls, duplicate rows and empty tables
are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseband.llm.near_duplicates import drop_near_duplicates
from pulseband.llm.packing import pack, unpack_sequences
from pulseband.llm.quality import drop_low_quality
from pulseband.llm.queries import read, build_default_mix, load_default_vocabulary
from pulseband.llm.secret_scan import SecretScan
from pulseband.runtime import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the isolation forest, including null and empty texts."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for widely copied example values. No rows are dropped."""
    return SecretScan(docs).redacted()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return build_default_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents. Return one row per sequence segment, with its position and token ids."""
    return unpack_sequences(pack(docs, load_default_vocabulary(spark)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to shared storage and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
