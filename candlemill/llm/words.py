"""Tokenisation of a batch of texts into flat character and word arrays, with 64-bit hashing."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SEPARATOR, LETTER, DIGIT, IDEOGRAPH = range(4)

# Code point ranges of kana and CJK ideographs, written without spaces, and the end of the planes with combining marks.
_UNSPACED_BLOCKS = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))
_END_OF_MARKS = 0x20000

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Token spans (letter runs, digit runs and single ideographs) over the concatenated code points of all texts."""

    written: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a case-insensitive hash of each word, or of its first ``max_length`` characters."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        return hash_spans(self.folded, self.starts, ends)


def split_words(texts: pa.Array) -> Words:
    codes, offsets = code_points(texts)
    kinds = character_kinds().take(codes)
    boundaries = (
        np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)) + 1
    )
    start_idx = np.flatnonzero(kinds[boundaries] != SEPARATOR)
    starts = boundaries[start_idx]
    ends = boundaries[start_idx + 1]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return Words(codes, lower_case().take(codes), starts, ends, text_idx)


def decode(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and the boundary offsets."""
    padded = [f" {text} " for text in decode(texts)]
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), np.cumsum(
        [0, *map(len, padded)]
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point. Combining marks count as letters, so they don't split a word."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    kinds = np.full(len(characters), SEPARATOR, np.uint8)
    kinds[is_letter] = LETTER
    kinds[
        [
            code
            for code in range(_END_OF_MARKS)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = LETTER
    kinds[np.strings.isdecimal(characters)] = DIGIT
    for start, end in _UNSPACED_BLOCKS:
        kinds[start:end][is_letter[start:end]] = IDEOGRAPH
    return kinds


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table from every code point to its lower-case form."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    upper_codes = np.flatnonzero(np.strings.istitle(codes.view("U1")))
    codes[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``symbols[start:end]`` by summing the hashes of its eight-byte chunks."""
    data = np.append(symbols.view(np.uint8), np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = starts * symbols.itemsize
    ends = ends * symbols.itemsize
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = np.append(0, np.cumsum(n_chunks))
    byte_offsets = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining = np.repeat(ends, n_chunks) - byte_offsets
    chunks = uint64_view[byte_offsets] & _LOW_BYTES.take(remaining, mode="clip")
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix64(chunks + remaining.view(np.uint64) * _STEP))
    )
    return np.diff(prefix_sums[chunk_offsets])


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of every sliding window of ``window_size`` hashes, indexed by start position."""
    count = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:count].copy()
    for shift in range(1, window_size):
        windows *= _STEP
        windows += hashes[shift : shift + count]
    return mix64(windows)


class WindowHasher:
    """Polynomial rolling hash that matches :func:`hash_windows` for a window of any size, in constant time each."""

    def __init__(self, hashes: np.ndarray):
        bases = np.array([[_STEP], [pow(int(_STEP), -1, 1 << 64)]], np.uint64)
        self._powers, inverse_powers = bases.repeat(len(hashes), axis=1).cumprod(axis=1)
        self._totals = np.append(np.uint64(0), np.cumsum(hashes * inverse_powers))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._totals[ends] - self._totals[starts]) * self._powers[ends - 1]
        )
