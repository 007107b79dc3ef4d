"""Split batches of texts into words and shingles (word n-grams), stored as flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pulseband.llm.batches import Ragged, expand_counts, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_LEADING_SPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]*"
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Each `seed` selects a different hash function."""
    mixed = values + (np.atleast_1d(seed).astype(np.uint64) + 1) * GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    splits = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(splits.values).to_numpy() > 0
    return (
        splits.values.filter(is_word),
        sizes_to_offsets(is_word)[splits.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Return the hashes of the lowercased words of each text."""
    words, offsets = split_words(texts)
    dict_encoded = words.dictionary_encode()
    return Ragged(
        hash_strings(pc.utf8_lower(dict_encoded.dictionary))[
            dict_encoded.indices.to_numpy()
        ],
        offsets,
    )


def hash_shingles(word_hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash each sliding window of `width` word hashes."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for position in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[position : position + n_shingles]
    return mix_hash64(hashes)


def hash_shingles_by_row(word_hashes: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Return the shingle hashes of each row, in order. Rows shorter than `width` have none."""
    counts = np.maximum(word_hashes.sizes - width + 1, 0)
    rows, positions = expand_counts(counts)
    return Ragged.of_sizes(
        hash_shingles(word_hashes.values, width)[word_hashes.offsets[rows] + positions],
        counts,
    )


def count_values_by_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct values of each row in ascending order, and their counts within that row."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for row_index in range(len(rows.offsets) - 1):
        sorted_rows.row(row_index).sort()
    is_run_start = np.ones(len(rows.values) + 1, bool)
    is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_run_start[rows.offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Ragged(
        sorted_rows.values[run_starts[:-1]], np.searchsorted(run_starts, rows.offsets)
    ), np.diff(run_starts)
