"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer is known never to merge across whitespace, texts are split into
words and only uncached words are passed to the library. This produces the same ids as encoding the whole text and is
several times faster. All other tokenizers receive the texts unsplit.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from cloakroom.llm.words import iter_chunk_slices

ID_BYTES = 4

_CHUNK_BYTES = 3 << 20
_JOINED_BYTES = 4 << 10
_CALL_BYTES = 32 << 10
_CACHE_BYTES = 48 << 20
# Byte-level and word-level BPE both split text on this pattern; byte-level BPE keeps a leading space on each part.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Possible UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# A space followed by bytes that are most likely letters and never whitespace.
_PLAIN_WORD = r"^ [A-Za-z\xC3-\xE0\xE4-\xEF][A-Za-z\x80-\xBF\xC3-\xE0\xE4-\xEF]*$"
_BYTE_LEVEL_SPACE = "Ġ"


def vocabulary_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts inside Spark tasks. The vocabulary is read once and broadcast, so executors need no local copy."""

    def __init__(
        self, spark: SparkSession, vocabulary_path: str | os.PathLike, end_id: int
    ) -> None:
        tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
        self._cuts = _find_safe_boundaries(json.loads(tokenizer_json))
        self._end_id = end_id
        # Python workers retain broadcast values between tasks, so the tokenizer cached in this list is reused too.
        self._shared = spark.sparkContext.broadcast((tokenizer_json, []))

    def __call__(
        self, texts: pa.BinaryArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's row slice, flattened ids (with the end id after each text) and id count per text."""
        tokenizer_json, tokenizer_cache = self._shared.value
        if not tokenizer_cache:
            tokenizer_cache.append(
                _CachingTokenizer(tokenizer_json, cuts_words=self._cuts is not None)
            )
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            offsets, data = _unpack_binary_array(texts[chunk])
            is_boundary = (
                self._cuts.within(data) if self._cuts else np.zeros(len(data) + 1, bool)
            )
            # A text's last byte is followed by the next text, which must not trigger a split.
            is_boundary[offsets[1:] - 1] = False
            is_boundary[offsets] = True
            split_offsets = np.flatnonzero(is_boundary).astype(np.int32)
            id_offsets, ids = _unpack_binary_array(
                tokenizer_cache[0].recall(packed(split_offsets, data))
            )
            text_ends = id_offsets[np.searchsorted(split_offsets, offsets)] // ID_BYTES
            yield chunk, np.insert(
                ids.view("<u4"), text_ends[1:], self._end_id
            ), np.diff(text_ends) + 1
            pa.default_memory_pool().release_unused()


class _CachingTokenizer:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, tokenizer_json: str, cuts_words: bool) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())
        self._cuts_words = cuts_words
        tokens = pa.array(
            [
                self._tokenizer.id_to_token(token_id) or ""
                for token_id in range(self._tokenizer.get_vocab_size())
            ]
        )
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        has_marker = (
            pc.ends_with(tokens, self._word_end)
            if self._word_end
            else pc.starts_with(tokens, _BYTE_LEVEL_SPACE)
        )
        self._marks_word = has_marker.to_numpy(zero_copy_only=False)

    def recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each word, encoding and caching any cache misses."""
        # Frequent words tend to appear early, so evict the newer half of the cache.
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        matches = pc.index_in(self._words, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            distinct.take(misses), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        is_plain &= self._cuts_words
        plain_words = distinct.take(misses[is_plain])
        other_words = distinct.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        ids = [
            self._together(plain_words[chunk])
            for chunk in iter_chunk_slices(plain_words, _JOINED_BYTES)
        ]
        ids += [
            self._one_by_one(other_words[chunk])
            for chunk in iter_chunk_slices(other_words, _CALL_BYTES)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, plain_words, other_words]
        ), pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _together(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode plain words as one text, which is twice as fast, and split the ids at word boundary markers."""
        [encoding] = self._encode([_unpack_binary_array(words)[1].tobytes()])
        ids = np.array(encoding.ids, "<u4")
        marker_indices = np.flatnonzero(self._marks_word[ids])
        # Every word has at least one marker, so equal counts mean that each has exactly one.
        if len(marker_indices) != len(words):
            return self._one_by_one(words)
        return packed(
            (
                np.append(0, marker_indices + 1)
                if self._word_end
                else np.append(marker_indices, len(ids))
            )
            * ID_BYTES,
            ids,
        )

    def _one_by_one(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        encodings = self._encode(texts.to_numpy(zero_copy_only=False))
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _encode(self, texts: Iterable[bytes]) -> list[Encoding]:
        decoded = [text.decode(errors="replace") for text in texts]
        return self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)


def packed(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _byte_membership_mask(text: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(value in members for value in range(256))), bool
    )


class _WordBoundaries(NamedTuple):
    """Guaranteed token boundaries: at whitespace before a ``starts`` byte, and at a ``stops`` byte after a letter."""

    starts: bytes
    stops: bytes

    def within(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        before_word = (
            _byte_membership_mask(text, string.whitespace.encode())[:-1]
            & _byte_membership_mask(text, self.starts)[1:]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = before_word
        # Only a plain space becomes part of the word that follows it.
        is_boundary[1:-1] |= before_word & (data[:-1] != ord(" "))
        is_boundary[1:-1] |= (
            _byte_membership_mask(text, string.ascii_letters.encode())[:-1]
            & _byte_membership_mask(text, self.stops)[1:]
        )
        return is_boundary


def _find_safe_boundaries(config: dict[str, Any]) -> _WordBoundaries | None:
    """Return the rules for safely splitting text for this tokenizer, or None if splitting is not known to be safe.

    A split must never fall inside or immediately before an added token.
    """
    added_tokens = config["added_tokens"]
    added_tokens_safe = all(
        set(string.whitespace).isdisjoint(token["content"])
        and not set(string.punctuation).isdisjoint(token["content"])
        and not any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in added_tokens
    )
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = not normalizers
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": pattern,
            },
            {"type": "ByteLevel"},
        ]:
            splits_words = pattern == {"Regex": _WORD_PATTERN} and all(
                step in safe_normalizers for step in normalizers
            )
        case _:
            splits_words = False
    if not (splits_words and added_tokens_safe):
        return None
    contents = [token["content"].encode() for token in added_tokens]
    starts = (
        set(range(256))
        - set(_WHITESPACE_LEAD_BYTES)
        - {content[0] for content in contents}
    )
    return _WordBoundaries(
        bytes(starts), bytes(set(string.punctuation.encode()).difference(*contents))
    )


def _get_pipeline_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return component.get(steps_key, [component]) if component else []
