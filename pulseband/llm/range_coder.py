"""Compress blocks of token ids with a range coder and an adaptive mixture of order-0, order-1 and order-2 models.

Range coding is sequential, so each block is split into lanes of 512 consecutive ids. Each lane has its own coder
state, and all lanes advance in lockstep so NumPy can vectorize across them. They share one model, reset per block.

Block layout: a header, each lane's count of 32-bit words as uint16, then the words in lane order.
All numbers are little-endian.
"""

import struct
import zlib

import numpy as np

from pulseband.llm.batches import sizes_to_offsets

MAX_VOCABULARY = 1 << 19

_MAGIC = b"PBR1"
# Header fields: magic bytes, CRC-32 of the rest of the block, id count, vocabulary size, CRC-32 of the ids.
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM_START_OFFSET = 8
_IDS_PER_LANE = 512

# Probabilities are fixed-point: a mixture weight multiplied by a fraction of the order-0 slots.
_WEIGHT_BITS, _SLOT_BITS = 10, 20
_PRECISION = _WEIGHT_BITS + _SLOT_BITS
_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_WORD_MODULUS = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block has an invalid header or fails checksum validation."""


class _MixtureModel:
    """P(id) = w0 * frequency(id) + w1 * [id is the order-1 prediction] + w2 * [id is the order-2 prediction].

    A prediction is the majority-vote successor of the previous one or two ids, stored with a confidence
    counter. The weights are the hit rates observed so far in the same mixing context, which consists of the two
    confidence levels and whether the predictions agree. Predictions are updated at every step; frequencies and
    weights are refitted each time the number of ids seen doubles.
    """

    def __init__(self, vocabulary_size: int, lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._tables = np.zeros(vocabulary_size, np.int32), np.zeros(
            1 << _ORDER_2_BITS, np.int32
        )
        self._contexts = np.zeros(lanes, np.intp), np.zeros(lanes, np.intp)
        self._recent_ids, self._recent_outcomes = [], []
        self._steps = 0
        self._refit()
        self._predict()

    def _refit(self) -> None:
        smoothed_counts = 16 * self._counts + 1
        self._slots = (
            1
            + smoothed_counts
            * ((1 << _SLOT_BITS) - len(smoothed_counts))
            // smoothed_counts.sum()
        ).astype(np.int32)
        self._first_slot = sizes_to_offsets(self._slots).astype(np.int32)
        self._id_of_slot = None
        misses, hits_1, hits_2, joint_hits = self._outcomes.T
        denominator = 2 * (misses + hits_1 + hits_2 + joint_hits + 1)
        self._weights = [
            (((2 * hits + joint_hits) << _WEIGHT_BITS) // denominator).astype(np.int32)
            for hits in (hits_1, hits_2)
        ]

    def _predict(self) -> None:
        entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> _CONFIDENCE_BITS for entry in entries]
        self._trusts = [entry & _MAX_CONFIDENCE for entry in entries]
        confidence_levels = self._trusts[0] << _CONFIDENCE_BITS | self._trusts[1]
        self._situation = (
            confidence_levels << 1 | (self._guesses[0] == self._guesses[1])
        ).astype(np.intp)
        weight_1, weight_2 = (
            weights.take(self._situation) for weights in self._weights
        )
        self._weight_0 = (1 << _WEIGHT_BITS) - weight_1 - weight_2
        self._masses = weight_1 << _SLOT_BITS, weight_2 << _SLOT_BITS

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return, for each lane, the id whose cumulative probability interval contains the target value."""
        if self._id_of_slot is None:
            self._id_of_slot = np.repeat(
                np.arange(len(self._slots), dtype=np.int32), self._slots
            )
        (prediction_1, prediction_2), (mass_1, mass_2) = self._guesses, self._masses
        start_1 = self._weight_0 * self._first_slot.take(prediction_1) + mass_2 * (
            prediction_2 < prediction_1
        )
        start_2 = self._weight_0 * self._first_slot.take(prediction_2) + mass_1 * (
            prediction_1 <= prediction_2
        )
        prediction_mass = np.minimum(np.maximum(targets - start_1, 0), mass_1)
        prediction_mass += np.minimum(np.maximum(targets - start_2, 0), mass_2)
        return self._id_of_slot.take(
            ((targets - prediction_mass) / self._weight_0).astype(np.intp)
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval under the current model, then update the model with the ids."""
        index = ids.astype(np.intp)
        start = self._weight_0 * self._first_slot.take(index)
        size = self._weight_0 * self._slots.take(index)
        hits = [prediction == ids for prediction in self._guesses]
        for order, (prediction, hit) in enumerate(zip(self._guesses, hits)):
            start += self._masses[order] * (prediction < ids)
            size += self._masses[order] * hit
            confidence = np.minimum(
                self._trusts[order] + hit * np.int32(4) - 1, _MAX_CONFIDENCE
            )
            new_prediction = prediction + (ids - prediction) * (confidence < 0)
            # If several lanes share a context, the last write wins.
            self._tables[order][self._contexts[order]] = (
                new_prediction << _CONFIDENCE_BITS | np.maximum(confidence, 0)
            )
        self._contexts = index, (self._contexts[0] * 40503 + index) & (
            (1 << _ORDER_2_BITS) - 1
        )
        self._recent_ids.append(index)
        self._recent_outcomes.append(
            self._situation << 2 | (hits[0] + hits[1] * np.uint8(2))
        )
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            for counts, recent in (
                (self._counts, self._recent_ids),
                (self._outcomes.ravel(), self._recent_outcomes),
            ):
                counts += np.bincount(np.concatenate(recent), minlength=len(counts))
                recent.clear()
            self._refit()
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of steps and lanes in a block. The last lane is zero-padded."""
    return min(n_ids, _IDS_PER_LANE), -(-n_ids // _IDS_PER_LANE)


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress token ids into a block. All ids must be less than `vocabulary_size`."""
    if not int(ids.max(initial=0)) < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must be below the size of the vocabulary, and that at most {MAX_VOCABULARY}."
        )
    steps, lanes = _block_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, steps * lanes - len(ids)))
        .reshape(lanes, steps)
        .T.astype(np.int32, order="C")
    )
    model = _MixtureModel(vocabulary_size, lanes)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(lanes, bool)
    words = np.empty((steps + 2, lanes), np.uint32)
    emitted = np.ones(words.shape, bool)
    carries = np.zeros(words.shape, bool)
    for step, step_ids in enumerate(ids_by_step):
        start, size = model.advance(step_ids)
        scale = width >> _PRECISION
        start *= scale
        low += start
        width = scale * size
        words[step], emitted[step], carries[step] = (
            low >> 32,
            width < _WORD_MODULUS,
            carry | (low < start),
        )
        carry = carries[step] > emitted[step]
        shift = emitted[step] * np.uint64(32)
        low <<= shift
        width <<= shift
    words[-2], words[-1], carries[-2] = low >> 32, low & (_WORD_MODULUS - 1), carry

    lane_major_indices = np.flatnonzero(emitted.T)
    lane, step = np.divmod(lane_major_indices.astype(np.uint32), np.uint32(len(words)))
    word_indices = step * lanes + lane
    stream = words.take(word_indices)
    carry_indices = np.flatnonzero(carries.take(word_indices))
    while len(carry_indices):
        carry_indices -= 1
        stream[carry_indices] += 1
        carry_indices = carry_indices[stream[carry_indices] == 0]

    header_fields = len(ids), vocabulary_size, zlib.crc32(ids.astype("<u4", copy=False))
    body = (
        emitted.sum(axis=0, dtype="<u2").tobytes()
        + stream.astype("<u4", copy=False).tobytes()
    )
    checksum = zlib.crc32(
        _HEADER.pack(_MAGIC, 0, *header_fields)[_CHECKSUM_START_OFFSET:] + body
    )
    return _HEADER.pack(_MAGIC, checksum, *header_fields) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, verifying the block checksum before decoding and the id checksum after."""
    if len(block) < _HEADER.size or not block.startswith(_MAGIC):
        raise CorruptBlockError("This is not a block of token ids.")
    _, checksum, n_ids, vocabulary_size, ids_checksum = _HEADER.unpack_from(block)
    if zlib.crc32(block[_CHECKSUM_START_OFFSET:]) != checksum:
        raise CorruptBlockError("The bytes of a block do not match their checksum.")
    steps, lanes = _block_shape(n_ids)
    cursor = sizes_to_offsets(np.frombuffer(block, "<u2", lanes, _HEADER.size))[:-1] + 1
    stream = np.frombuffer(block, "<u4", offset=_HEADER.size + 2 * lanes).astype(
        np.uint64
    )
    model = _MixtureModel(vocabulary_size, lanes)
    code = stream[cursor - 1] << 32 | stream[cursor]
    width = np.full(lanes, 2**64 - 1, np.uint64)
    ids_by_step = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        scale = width >> _PRECISION
        ids_by_step[step] = model.find((code // scale).astype(np.int32))
        start, size = model.advance(ids_by_step[step])
        code -= scale * start
        width = scale * size
        needs_renormalization = (width < _WORD_MODULUS).astype(np.uint64)
        cursor += needs_renormalization.view(np.int64)
        shift = needs_renormalization << 5
        code = code << shift | stream.take(cursor) * needs_renormalization
        width <<= shift
    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids
