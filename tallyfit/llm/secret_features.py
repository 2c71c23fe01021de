"""Tokenization and feature extraction for the secret tagger.

A token is a run of ASCII letters, digits and ``_+/-``, a run of non-ASCII characters, or a single
punctuation mark. All operations are vectorized over the UTF-8 bytes of a chunk of texts.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import get_string_buffers

BYTE_CLASSES = (
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
    string.digits,
    "_+/-",
    "".join(map(chr, range(128, 256))),
    " \t\v\f",
    "\n\r",
)
HEX, LOWER, UPPER, DIGIT, JOINER, WIDE, SPACE, NEWLINE = (1 << bit for bit in range(8))
BYTE_CLASS_FLAGS = np.array(
    [
        sum(1 << bit for bit, chars in enumerate(BYTE_CLASSES) if chr(b) in chars)
        for b in range(256)
    ],
    np.uint8,
)
# All bytes in a run have the same class. Punctuation (class 0) never forms runs.
RUN_CLASS = np.digitize(BYTE_CLASS_FLAGS, [HEX, WIDE, SPACE]).astype(np.uint8)
WHITESPACE_CLASS = 3
CASE = np.where(BYTE_CLASS_FLAGS == HEX, LOWER, BYTE_CLASS_FLAGS).astype(np.uint8)
LENGTH_CLASS = np.digitize(np.arange(33), [2, 5, 8, 12, 16, 24, 32]).astype(np.uint32)

N_TEMPLATES = 13
BUCKET_BITS = 14
N_FEATURES = N_TEMPLATES << BUCKET_BITS


class Tokens:
    """Token boundaries for a chunk of texts.

    ``starts`` and ``stops`` are byte offsets. The tokens of text i start at index ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.data, self.bounds = get_string_buffers(texts)
        run_classes = RUN_CLASS.take(self.data)
        is_boundary = np.ones(len(run_classes) + 1, bool)
        is_boundary[1:-1] = (run_classes[1:] != run_classes[:-1]) | (
            run_classes[1:] == 0
        )
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(
            is_boundary[:-1] & (run_classes != WHITESPACE_CLASS)
        )
        self.stops = (
            np.flatnonzero(is_boundary[1:] & (run_classes != WHITESPACE_CLASS)) + 1
        )
        self.offsets = self.starts.searchsorted(self.bounds)
        has_tokens = np.diff(self.offsets) > 0
        self._first, self._last = (
            self.offsets[:-1][has_tokens],
            self.offsets[1:][has_tokens] - 1,
        )

    def code_points(
        self, token_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index and its start and end code point offsets in that text."""
        text_indices = self.offsets.searchsorted(token_indices, "right") - 1
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts, starts, ends = (
            byte_offsets - continuations.searchsorted(byte_offsets)
            for byte_offsets in (
                self.bounds[text_indices],
                self.starts[token_indices],
                self.stops[token_indices],
            )
        )
        return text_indices, starts - text_starts, ends - text_starts

    def features(self) -> Iterator[np.ndarray]:
        """Yield per-token feature indices for each template, hashed into that template's range."""
        for template_index, values in enumerate(self._templates()):
            hashed = values * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            yield hashed + np.uint32(template_index << BUCKET_BITS)

    def _templates(self) -> Iterator[np.ndarray]:
        length = self.stops - self.starts
        length_class = LENGTH_CLASS.take(length, mode="clip")
        class_flags, gap_flags = self._kinds_and_gaps()
        shape = class_flags << 3 | length_class
        case = CASE.take(self.data)
        transitions = self._count(case != np.roll(case, 1))
        transition_rate = (8 * transitions // length).astype(np.uint32)
        digit_ratio_bin = (4 * self._count(case == DIGIT) + length - 1) // length
        is_long = length >= 8
        yield shape
        yield (transition_rate << 8 | class_flags & (UPPER | DIGIT)) << 1 | is_long
        yield (np.minimum(transitions, 12) << 3 | digit_ratio_bin).astype(
            np.uint32
        ) << 1 | is_long
        yield self._bytes_at(self.starts, np.minimum(length, 3))

        # Setting bit 0x20 lowercases letters. Using the suffix also matches "db_password".
        suffix_length = np.minimum(length, 4)
        suffix = self._bytes_at(self.stops - suffix_length, suffix_length) | np.uint32(
            0x20202020
        )
        yield suffix
        yield self._after(suffix)
        for _ in range(4):
            suffix = self._before(suffix)
            yield suffix

        coarse_shape = 1 + (class_flags & DIGIT > 0) + 2 * is_long + 2 * (length > 19)
        coarse_shape = np.where(class_flags == 0, 0, coarse_shape).astype(np.uint32)
        yield self._before(coarse_shape << 2 | gap_flags) << 3 | coarse_shape
        yield (
            self._after(coarse_shape << 2 | gap_flags) << 3 | coarse_shape
        ) << 2 | gap_flags
        yield np.repeat(self._file_kinds(), np.diff(self.offsets)) << 3 | coarse_shape

    def _kinds_and_gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return byte class bitmasks for each token and for its trailing whitespace."""
        byte_flags = np.append(BYTE_CLASS_FLAGS.take(self.data), np.uint8(0))
        boundaries = np.insert(self.starts, self._last + 1, self.stops[self._last])
        flags = np.bitwise_or.reduceat(byte_flags, boundaries)
        flags = np.delete(flags, self._last + 1 + np.arange(len(self._last))).astype(
            np.uint32
        )
        flags[self._last] |= NEWLINE
        return flags % SPACE, flags // SPACE

    def _count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each token where ``mask`` is true, excluding the first byte."""
        cumulative_counts = np.cumsum(mask, dtype=np.int32)
        return cumulative_counts[self.stops - 1] - cumulative_counts[self.starts]

    def _bytes_at(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Read up to four bytes at each offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(4, np.uint8)])
        uint32_view = np.ndarray(len(self.data), "<u4", padded, strides=1)
        return uint32_view[starts] & np.array(
            [256**n - 1 for n in range(5)], np.uint32
        ).take(counts)

    def _file_kinds(self) -> np.ndarray:
        """Return a bitmask per text: 1 if it resembles a config file, 2 if it has a private key."""
        separators = np.flatnonzero((self.data == ord("=")) | (self.data == ord(":")))
        is_config = 20 * np.diff(separators.searchsorted(self.bounds)) > np.diff(
            self.offsets
        )
        has_key = pc.match_substring_regex(self._texts, "PRIVATE KEY-----")
        return (is_config + 2 * has_key.to_numpy(zero_copy_only=False)).astype(
            np.uint32
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._first] = 0xFF
        return shifted

    def _after(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self._last] = 0xFF
        return shifted
