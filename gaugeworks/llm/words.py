"""Task-local word tokenization and hashing, on a few megabytes of text at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables that define the tokenization by mapping every delimiter to a space.
NON_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, stored in one contiguous buffer.

    `data` holds each word followed by one space, word `i` begins at `offsets[i]`, and text `t`
    spans the words from `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.offsets) - 1

    def spaced(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words of each range joined by single spaces. Ranges must be non-empty."""
        return [
            self.data[a:b]
            for a, b in zip(
                self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist()
            )
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. Fast, but equal hashes don't imply equal words."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        starts = self.offsets[:-1]
        lengths = self.lengths()
        hashes = (
            uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] ^= splitmix64_mix(
            uint64_view[starts[long_words] + lengths[long_words] - 8]
        )
        return splitmix64_mix(hashes)


def split_words(texts: list[bytes], translation: bytes = NON_SPACE) -> TokenizedTexts:
    """Tokenize whole texts into words, using one of the translation tables above."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(translation), np.uint8)
    is_word_byte = data != 32
    is_word_end = np.zeros_like(is_word_byte)
    is_word_end[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
    data = data[is_word_byte | is_word_end]
    return TokenizedTexts(
        data.tobytes(), np.append(0, np.flatnonzero(data == 32) + 1), bounds
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks whose `text` column holds about `size` bytes."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        bounds = [*np.flatnonzero(run_start_mask(cumulative_bytes // size)), len(batch)]
        for start, stop in pairwise(bounds):
            yield batch.slice(start, stop - start)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of every `width` consecutive values, as a difference of polynomial prefix sums."""
    num_windows = max(len(hashes) - width + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _ODD_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return splitmix64_mix(
        (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
