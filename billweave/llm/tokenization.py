"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes its input with a fixed regex and never merges across a split.
Texts are split only where that regex always splits, so concatenating the pieces' token ids gives exactly
the ids of the full text. With any other kind of tokenizer, texts are encoded without splitting.
"""

import json
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from billweave.llm.arrays import Ragged, sizes_to_offsets, encode_utf8

_REMEMBERED_PIECES = 600_000
_MAX_CACHED_IDS = 1 << 23
_PIECES_PER_CALL = 128


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_BREAK = _byte_mask(b" \n")
_IS_PUNCTUATION = _byte_mask(b'!"#$%&()*,.:;?')
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BEGIN_SPACE = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


class Encoder:
    """Text encoder built from a tokenizer's JSON definition. Special token strings are treated as plain text."""

    def __init__(self, definition: str, byte_level_bpe: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if byte_level_bpe:
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_binary())
        self._known = Ragged(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, treating null as empty."""
        if self._token_bytes is None:
            return self._encode_each(texts.fill_null("").to_pylist())
        text = encode_utf8(texts)
        split_offsets = _find_safe_splits(text)
        pieces = _split_bytes(text.values, split_offsets).dictionary_encode()
        cache_indices = self._numbers_of(pieces.dictionary)
        encoded = self._known.take(cache_indices[pieces.indices.to_numpy()])
        return Ragged(
            encoded.values,
            encoded.offsets[np.searchsorted(split_offsets, text.offsets)],
        )

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if (
            len(self._known) > _REMEMBERED_PIECES
            or len(self._known.values) > _MAX_CACHED_IDS
        ):
            self._forget()
        cache = self._known
        cache_indices = np.full(len(pieces), -1)
        # Arrow rehashes the value set on every call, so pass the smaller side as the value set.
        positions = pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        cache_indices[positions[cache_hits]] = cache_hits
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache) + np.arange(len(new_pieces))
        ids = self._encode_joined(encode_utf8(new_pieces))
        end_offsets = cache.offsets[-1] + ids.offsets[1:]
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._known = Ragged(
            np.append(cache.values, ids.values), np.append(cache.offsets, end_offsets)
        )
        return cache_indices

    def _encode_joined(self, pieces: Ragged) -> Ragged:
        """Encode each piece, concatenating adjacent pieces at safe split points to reduce per-input overhead."""
        is_boundary = np.ones(len(pieces.values) + 1, bool)
        is_boundary[
            _find_safe_splits(Ragged(pieces.values, pieces.offsets[[0, -1]]))[1:-1]
        ] = False
        is_boundary[pieces.offsets[::_PIECES_PER_CALL]] = True
        inputs = _split_bytes(
            pieces.values, pieces.offsets[is_boundary[pieces.offsets]]
        )
        ids = self._encode_each(inputs.cast(pa.large_string()).to_pylist()).values
        return Ragged(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), pieces.offsets),
        )

    def _encode_each(self, texts: list[str]) -> Ragged:
        ids, offsets = array("I"), [0]
        for text in texts:
            # encode_batch_fast skips character offset tracking, and a batch of one uses only the task's core.
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.uint32), np.array(offsets))

    def _forget(self) -> None:
        """Shrink the cache to half capacity. Keep the oldest entries, since frequent pieces tend to appear early."""
        ids = self._known.values
        offsets = self._known.offsets
        keep_count = min(
            _REMEMBERED_PIECES // 2,
            int(np.searchsorted(offsets, _MAX_CACHED_IDS // 2, "right")) - 1,
        )
        self._pieces, self._known = self._pieces[:keep_count], Ragged(
            ids[: offsets[keep_count]], offsets[: keep_count + 1]
        )


def make_encoder_factory(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Return a factory that lazily creates an encoder and reuses it for consecutive tasks in a Python worker."""
    byte_level_bpe = is_byte_level_bpe(definition)
    # Each worker has its own copy of a broadcast value, and drops it at the first task that does not use it.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], byte_level_bpe
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def is_byte_level_bpe(definition: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens reproduce the input bytes exactly."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte ranges between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _find_byte_positions(mask: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the positions of bytes matching ``mask``. ``bytes.translate`` is faster than ``mask[data]``."""
    return np.flatnonzero(np.frombuffer(data.tobytes().translate(mask.tobytes()), bool))


def _find_safe_splits(text: Ragged) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer is guaranteed to split.

    These are between texts, before a space or newline not preceded by whitespace, and between a letter
    and punctuation.
    """
    data = text.values
    break_positions = _find_byte_positions(_IS_BREAK, data[2:]) + 2
    prev_bytes = data[break_positions - 1]
    punctuation_positions = _find_byte_positions(_IS_PUNCTUATION, data[1:]) + 1
    is_split = np.zeros(len(data) + 1, bool)
    is_split[break_positions] = _IS_VISIBLE[prev_bytes] | (
        (prev_bytes >= 0x80) & ~_MAY_BEGIN_SPACE[data[break_positions - 2]]
    )
    is_split[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
    is_split[text.offsets] = True
    return np.flatnonzero(is_split)
