"""Builders for small test corpora. All text is synthetic."""

import random
import re
import struct
import zlib

from pyspark.sql.functions import lit

from tests.rows import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "document",
    "verdict",
    "size",
    "words",
    "ids",
    "kept",
    "start",
    "key",
    "hex",
    "rows",
    "cuts",
    "characters",
]


def generate_words(seed, count):
    """Generate random words that share no 5-gram with the output of any other seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlé", k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return text.encode().lower().decode()


def make_documents_df(spark, rows, partitions=3):
    """Build a corpus from (id, text[, source]) tuples, with extra columns to expose column name collisions."""
    with_source = [(*row, "web")[:3] for row in rows]
    records = [
        (doc_id, text, source, None if text is None else len(text))
        for doc_id, text, source in with_source
    ]
    docs = make_df(
        spark, "doc_id long, text string, source string, n_chars long", records
    )
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(partitions)


def make_edge_case_rows():
    """Return rows with nulls in each column, empty, blank and long texts, odd characters, and duplicate rows or IDs."""
    return [
        (-(2**62), None, "web"),
        (901, "", None),
        (902, " \t\r\n\x0b\x0c", "web"),
        (None, generate_text("no id", 60), "web"),
        (
            903,
            'İ "quoted" ΟΔΟΣ. J̌ é ́ a\xa0b\x1c 😀, <|endoftext|> it\'s 1,5 \x00 x.',
            "é",
        ),
        (904, generate_text("long", 30_000), "books"),
        *[(905, generate_text("repeated", 70), "web")] * 3,
        (906, generate_text("one", 55), "web"),
        (906, generate_text("other", 65), None),
        (2**62, "x" * 20_000, "web"),
    ]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
