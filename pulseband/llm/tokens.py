"""Tokenize texts using a vocabulary file from the `tokenizers` library.

Token ids are stored in Spark binary columns, as four little-endian bytes per id.
"""

import os
from array import array
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pulseband.llm.batches import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
)
from pulseband.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_SLICE_BYTES = 8 << 20

_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 1_000
_PROBE_TEXT = " Two  words,\tthen\nÉ é ́x it's U.S. a.) 1.5 42, ΟΔΟΣ ΟΔΟΣ. <|endoftext|> 日本語 end!\r\n\nOk? so: "

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?"))


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _split_trailing_punctuation(
    words: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split a trailing punctuation mark that follows a letter into a separate word, to reduce cache misses."""
    word_bytes = to_ragged_bytes(words)
    ends = word_bytes.offsets[1:]
    should_split = (
        (word_bytes.sizes > 1)
        & _IS_TRAILING_PUNCTUATION[word_bytes.values[ends - 1]]
        & _IS_LETTER[word_bytes.values[ends - 2]]
    )
    new_indices = sizes_to_offsets(1 + should_split)
    boundaries = np.empty(new_indices[-1] + 1, np.int64)
    boundaries[new_indices[1:] - 1] = ends - 1
    boundaries[new_indices] = word_bytes.offsets
    return to_binary_array(Ragged(word_bytes.values, boundaries)), new_indices[offsets]


class Encoder:
    """A tokenizer that caches the token ids of each distinct word.

    Per-word encoding is valid only for vocabularies that drop whitespace and never merge letters with punctuation.
    Other vocabularies are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._known = pa.record_batch(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        self.word_by_word = self._by_words(
            pa.array([_PROBE_TEXT])
        ).to_pylist() == self._whole([_PROBE_TEXT])

    def encode(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """Return the token ids of each text, followed by `end_id`."""
        if self.word_by_word:
            ids = self._by_words(texts)
        else:
            ids = pa.array(
                [self._whole([text or ""])[0] for text in texts.to_pylist()],
                pa.binary(),
            )
        return pc.binary_join_element_wise(
            ids, end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"), b""
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _by_words(self, texts: pa.Array) -> pa.BinaryArray:
        words, offsets = _split_trailing_punctuation(*split_words(texts))
        dict_encoded = words.dictionary_encode()
        token_bytes = to_ragged_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_binary_array(Ragged(token_bytes.values, token_bytes.offsets[offsets]))

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each word, caching new words. A full cache evicts all but the requested words."""
        input_indices = (
            pc.index_in(self._known["word"], distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        uncached_strings = uncached.cast(pa.string()).to_numpy(zero_copy_only=False)
        chunks = np.array_split(
            uncached_strings, 1 + len(uncached_strings) // _WORDS_PER_CALL
        )
        ids = pa.array(
            [ids for words in chunks for ids in self._whole(words.tolist())],
            pa.binary(),
        )
        cache = pa.concat_batches(
            [self._known, pa.record_batch([uncached, ids], self._known.schema)]
        )
        self._known = (
            cache if cache.nbytes <= _MEMORY_BYTES else cache.take(cache_indices)
        )
        return cache["ids"].take(cache_indices)


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


class Vocabulary:
    """A vocabulary file, read once and broadcast; each worker process builds one `Encoder` from it.

    With `specials_as_text`, special token strings inside a text are tokenized as ordinary text,
    so that their ids can safely be used as separators.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the untruncated token ids of each text, followed by the end id. A null text yields only the end id."""
        return _get_cached_encoder(
            self._definition.value, self._specials_as_text
        ).encode(texts, self.end_id)
