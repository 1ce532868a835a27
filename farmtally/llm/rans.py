"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block is little-endian and contains a header, one checkpoint per segment, and a stream of 32-bit words shared by
all lanes. The id at index i belongs to lane i mod lanes. A checkpoint stores every lane's state, the segment's
offset in the word stream and a CRC-32 of its ids, so segments can be decoded in parallel or individually.
"""

import math
import struct
import zlib

import numpy as np

from farmtally.llm.arrays import lengths_to_offsets

PRECISION_BITS = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

_MAGIC = b"rANS"
# Magic bytes, frequency table checksum, id count, lane count, segment count.
_HEADER = "<4sIQII"
_HEADER_SIZE = struct.calcsize(_HEADER)
_WORD = np.dtype("<u4")
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def build_frequency_table(counts: np.ndarray) -> bytes:
    """Return zlib-compressed frequencies normalized to ``2 ** PRECISION_BITS``. Each observed id gets at least 1."""
    is_observed = counts > 0
    remaining_slots = (1 << PRECISION_BITS) - is_observed.sum()
    if remaining_slots < 0:
        raise ValueError(f"At most {1 << PRECISION_BITS} different ids can be coded")
    cumulative_slots = np.rint(
        lengths_to_offsets(counts) / max(counts.sum(), 1) * remaining_slots
    )
    return zlib.compress((np.diff(cumulative_slots) + is_observed).astype(_WORD))


class Coder:
    """Encodes and decodes independent blocks of ids with one frequency table."""

    def __init__(self, table: bytes):
        frequencies = np.frombuffer(zlib.decompress(table), _WORD)
        self.table = table
        self._sizes = frequencies.astype(np.uint64)
        self._starts = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=_WORD), frequencies
        )
        self._checksum = zlib.crc32(table)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a non-empty array of ids as one block. Every id must have a non-zero frequency."""
        lanes = min(MAX_LANES, math.ceil(len(ids) / STEPS_PER_SEGMENT))
        segments = math.ceil(len(ids) / (lanes * STEPS_PER_SEGMENT))
        steps = math.ceil(len(ids) / (lanes * segments))
        padded_ids = np.pad(
            ids.astype(_WORD), (0, segments * steps * lanes - len(ids)), "edge"
        ).reshape(-1, lanes)
        frequencies = self._sizes.take(padded_ids)
        starts = self._starts.take(padded_ids)
        if not frequencies.all():
            raise ValueError(
                "An id has no frequency; the input changed after its ids were counted"
            )

        checkpoints = np.zeros(segments, _checkpoint_dtype(lanes))
        words = np.empty(padded_ids.shape, _WORD)
        is_written = np.empty(padded_ids.shape, bool)
        state = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        for row in reversed(range(len(padded_ids))):
            frequency = frequencies[row]
            words[row] = state
            is_written[row] = needs_renorm = (
                state >> (63 - PRECISION_BITS)
            ) >= frequency
            quotient, remainder = np.divmod(
                np.where(needs_renorm, state >> 32, state), frequency
            )
            state = (quotient << PRECISION_BITS) + remainder + starts[row]
            if row % steps == 0:
                checkpoints["states"][row // steps] = state

        checkpoints["cursor"] = lengths_to_offsets(
            np.count_nonzero(is_written.reshape(segments, -1), axis=1)
        )[:-1]
        header = struct.pack(_HEADER, _MAGIC, self._checksum, len(ids), lanes, segments)
        checkpoints["checksum"] = _compute_checksums(
            header, padded_ids.reshape(segments, -1)
        )
        return header + checkpoints.tobytes() + words[is_written].tobytes()

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding and verifying only the segments that contain them."""
        try:
            magic, table_checksum, count, lanes, segments = struct.unpack_from(
                _HEADER, block
            )
            checkpoints = np.frombuffer(
                block, _checkpoint_dtype(lanes), segments, _HEADER_SIZE
            )
            words = np.frombuffer(
                block, _WORD, offset=_HEADER_SIZE + checkpoints.nbytes
            )
        except (struct.error, ValueError) as error:
            raise CorruptBlockError("The block is cut short") from error
        if (magic, table_checksum) != (
            _MAGIC,
            self._checksum,
        ) or not 0 < count <= lanes * segments * STEPS_PER_SEGMENT:
            raise CorruptBlockError(
                "The header is damaged or names another frequency table"
            )

        steps = math.ceil(count / (lanes * segments))
        end = count if end is None else min(end, count)
        first_segment, offset = divmod(start, steps * lanes)
        selected_checkpoints = checkpoints[
            first_segment : math.ceil(end / (steps * lanes))
        ]
        ids = self._decode_segments(
            selected_checkpoints, np.append(words, _WORD.type(0)), steps
        )
        if (
            _compute_checksums(block[:_HEADER_SIZE], ids)
            != selected_checkpoints["checksum"].tolist()
        ):
            raise CorruptBlockError("The decoded ids don't match their checksum")
        return ids.ravel()[offset : offset + end - start]

    def _decode_segments(
        self, checkpoints: np.ndarray, words: np.ndarray, steps: int
    ) -> np.ndarray:
        state = checkpoints["states"].copy()
        last_offset = checkpoints["cursor"].astype(np.int64)[:, None] - 1
        ids = np.empty((len(state), steps, state.shape[1]), _WORD)
        for step in range(steps):
            slot = state & ((1 << PRECISION_BITS) - 1)
            ids[:, step] = symbols = self._id_of_slot.take(slot.view(np.int64))
            state = (
                self._sizes.take(symbols) * (state >> PRECISION_BITS)
                + slot
                - self._starts.take(symbols)
            )
            needs_renorm = state < _STATE_LOWER_BOUND
            word_offsets = last_offset + needs_renorm.cumsum(axis=1)
            state = np.where(
                needs_renorm, state << 32 | words.take(word_offsets, mode="clip"), state
            )
            last_offset = word_offsets[:, -1:]
        return ids.reshape(len(state), steps * state.shape[1])


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("cursor", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _compute_checksums(header: bytes, segments: np.ndarray) -> list[int]:
    """Return a CRC-32 per segment, covering the block header and the segment's ids."""
    return [zlib.crc32(ids, zlib.crc32(header)) for ids in segments]
