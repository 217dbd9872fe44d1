"""Encode texts as token ids using a ``tokenizers`` vocabulary file, caching the ids of each distinct word."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlemill.llm.words import decode, hash_spans, raw_bytes

TOKEN_ID = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLOT_BITS = 21
_REMEMBERED_IDS = 1 << 23
_WORDS_PER_CALL = 128


def _byte_mask(members) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_ALPHANUMERIC = _byte_mask(byte for byte in range(0x80) if chr(byte).isalnum())
_SPACES, _STOPS = b" \t\n\r", b".,;:!?"
_SPACE = _byte_mask(_SPACES)
_SPACE_OR_STOP = _byte_mask(_SPACES + _STOPS)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Defaults to the byte-level one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def _get_worker_tokenizer(vocabulary: str, plain_specials: bool) -> Tokenizer:
    """Return a single-threaded tokenizer, cached per Python worker because each new one leaks a few megabytes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


class Encoder:
    """Encodes whole texts as token ids, without adding special tokens.

    If ``plain_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str, plain_specials: bool) -> None:
        self._tokenizer = _get_worker_tokenizer(vocabulary, plain_specials)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the ``len(texts) + 1`` offsets that delimit them."""
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decode(texts), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), np.cumsum(
            [0, *map(len, encoded)]
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class WordEncoder(Encoder):
    """Produces the same ids as :class:`Encoder`, several times faster, for byte-level tokenizers that split on words.

    Such a tokenizer never merges across the last whitespace before a word, or a word with trailing punctuation
    in ``_STOPS``. Texts are split there, and only words missing from a fixed-size, hash-keyed cache are tokenized.
    """

    def __init__(self, vocabulary: str, plain_specials: bool) -> None:
        super().__init__(vocabulary, plain_specials)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._opens_word = ~_byte_mask(
            [
                *range(0x21),
                *_WIDE_SPACE_LEADS,
                *(token[0] for token in added_tokens.values()),
            ]
        )
        self._slots = np.zeros(
            1 << _SLOT_BITS,
            [("hash", np.uint64), ("start", np.uint32), ("count", np.uint32)],
        )
        self._ids = np.empty(_REMEMBERED_IDS, TOKEN_ID)
        self._used = 0

    @staticmethod
    def suits(vocabulary: str) -> bool:
        config = json.loads(vocabulary)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(
                token["rstrip"]
                or set(token["content"].encode()) & set(_SPACES + _STOPS)
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = raw_bytes(pa.array(decode(texts), pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        delimiter_idx = np.flatnonzero(_SPACE_OR_STOP.take(data[:-1]))
        before_word = self._opens_word[data[delimiter_idx + 1]]
        after_word = _ALPHANUMERIC[data[delimiter_idx - 1]]
        is_boundary[delimiter_idx] = np.where(
            _SPACE[data[delimiter_idx]], before_word, after_word
        )
        # A text's trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        entries = self._look_up(data, word_offsets)
        token_offsets = np.append(0, np.cumsum(entries["count"], dtype=np.int64))
        ids = self._ids.take(
            np.repeat(entries["start"] - token_offsets[:-1], entries["count"])
            + np.arange(token_offsets[-1])
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return each word's location in ``_ids``. Clear the cache first if one id per byte would overflow it."""
        if self._used + len(data) > len(self._ids):
            self._slots.fill(0)
            self._ids, self._used = (
                np.empty(max(_REMEMBERED_IDS, len(data)), TOKEN_ID),
                0,
            )
        hashes = hash_spans(data, word_offsets[:-1], word_offsets[1:])
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots)
        miss_idx = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[miss_idx], return_index=True, return_inverse=True
        )

        ids, token_offsets = self._tokenize(
            to_binary_array(data, word_offsets).take(miss_idx[first_idx])
        )
        new_entries = np.rec.fromarrays(
            [new_hashes, self._used + token_offsets[:-1], np.diff(token_offsets)],
            dtype=self._slots.dtype,
        )
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[slots[miss_idx[first_idx]]] = new_entries
        entries[miss_idx] = new_entries[inverse_idx]
        return entries

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``Encoder.encode``, but concatenate words with leading whitespace into shared inputs."""
        data, word_offsets = raw_bytes(words)
        starts = word_offsets[:-1]
        can_concat = (
            _SPACE[data[starts]]
            & self._opens_word[data[np.minimum(starts + 1, word_offsets[1:] - 1)]]
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = super().encode(
            to_binary_array(data, np.append(starts[~can_concat], len(data)))
        )
        return ids, np.searchsorted(
            np.append(0, np.cumsum(self._token_bytes[ids])), word_offsets
        )


def create_encoder(vocabulary: str, plain_specials: bool) -> Encoder:
    """Create the fastest encoder that supports the vocabulary. The word cache uses about 64 MB."""
    return (WordEncoder if WordEncoder.suits(vocabulary) else Encoder)(
        vocabulary, plain_specials
    )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str, plain_specials: bool) -> Encoder:
    """Return one shared encoder per Python worker, so that its word cache is reused across tasks."""
    return create_encoder(vocabulary, plain_specials)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
