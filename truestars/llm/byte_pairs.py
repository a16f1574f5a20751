"""Encode and decode texts with an existing byte-level BPE tokenizer file.

Token ids match the `tokenizers` library without added special tokens, truncation or padding. The
library only handles normalization and pre-tokenization here. The backtracking encoder applies the
merges, cached per distinct word within a task, and decoding uses an offset table.

Each row is processed whole and independently, so there is no shuffle and duplicate rows give the
same result. Null is treated as an empty string and yields no ids. Special token strings in the
input are encoded as those tokens.
"""

import json
import os
import re
import sys
from collections.abc import Iterator
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from truestars.functions.text import WHITE_SPACE
from truestars.llm.backtracking import BacktrackingEncoder, MergeTable
from truestars.llm.batches import (
    as_lists,
    as_struct,
    offsets,
    slice_texts,
    sanitize_text,
)

DEFAULT_MODEL = "word_bpe_49k.json"

# Tokenizer files store printable bytes as is and map the rest to U+0100, U+0101 and so on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Code point offset that makes a word's last byte a distinct symbol if the model marks word ends.
_WORD_END_SHIFT = 0x200

# Size at which a task clears its word cache, and the estimated overhead per cache entry.
_MEMORY_BYTES, _ENTRY_BYTES = 120_000_000, 150

# Latin, Greek and Cyrillic letters that stay alphabetic when lowercased. None affects how adjacent
# characters are normalized.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
_WORD_TERMINATORS = b'.,;:!?")/=0123456789'

# A tokenizer is supported only if it pre-tokenizes this text identically whole and per segment.
_PROBE_TEXT = "It's  a McCoy, naïve Да!\n\n(1234) we'll \tgo... <b>ok.\r\nso "


class BytePairModel:
    """The merges, special tokens, pre-tokenizer and decoding table of a tokenizer file."""

    def __init__(self, description: str):
        config = json.loads(description)
        tokenizer = Tokenizer.from_str(description)
        model = config["model"]
        _require_supported(config)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.word_end = model.get("end_of_word_suffix") or ""

        vocab = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            [token for token in vocab if len(token) == 1],
            [(self._symbols(left), self._symbols(right)) for left, right in pairs],
        )
        self.ids = [vocab[token] for token in self.merges.tokens]

        # Without a decoder, `tokenizers` joins the raw token strings with spaces.
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = pa.array(
            [token and to_bytes(token) for token in tokens], pa.binary()
        )

        splits = {space: self._split(f"{space}a") for space in whitespace}
        prefixes = {
            space: words[0][:-1] for space, words in splits.items() if len(words) == 1
        }
        letters = {letter: "".join(self._split(letter)) for letter in _LETTERS}
        self._letters = {
            ord(c): symbols or None for c, symbols in (letters | prefixes).items()
        }
        self.is_plain = re.compile(f"(?:{'|'.join(prefixes)})?[{_LETTERS}]+").fullmatch
        segments = _runs(pa.array([_PROBE_TEXT]))[0].to_pylist()
        by_segment = [
            [self.plain_word(s)] if self.is_plain(s) else self.words(s)
            for s in segments
        ]
        if sum(by_segment, []) != self.words(_PROBE_TEXT):
            raise ValueError("the tokenizer file's word pattern is not supported")

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairModel":
        """Load a tokenizer file on the driver. Defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        return cls(file.read_text(encoding="utf-8"))

    def words(self, text: str) -> list[str]:
        """Normalize text that has no special tokens and split it into byte-level words."""
        words = self._split(text)
        return list(map(_mark_word_end, words)) if self.word_end else words

    def plain_word(self, segment: str) -> str:
        """Convert a segment matching `is_plain` to one byte-level word by character lookup."""
        word = segment.translate(self._letters)
        return _mark_word_end(word) if self.word_end else word

    def texts(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids by gathering token bytes from a single buffer by offset."""
        ids = pc.list_flatten(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        token_bytes = self._spellings.take(pc.if_else(in_range, ids, None))
        list_offsets = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        valid_offsets = offsets(token_bytes.is_valid().to_numpy(zero_copy_only=False))
        tokens = as_lists(token_bytes.drop_null(), np.diff(valid_offsets[list_offsets]))
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _split(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _symbols(self, token: str) -> str:
        has_suffix = (
            self.word_end and token.endswith(self.word_end) and token != self.word_end
        )
        return (
            _mark_word_end(token.removesuffix(self.word_end)) if has_suffix else token
        )


class TextEncoder:
    """Encodes arrays of texts within one task, caching the packed token ids of each word."""

    def __init__(self, model: BytePairModel):
        longest_first = map(re.escape, sorted(model.special_ids, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split
        self._model = model
        self._words = _WordIdCache(model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, text_starts = _runs(texts)
        indexed = segments.dictionary_encode()
        distinct = indexed.dictionary.to_numpy(zero_copy_only=False)
        is_plain = np.array(
            [bool(self._model.is_plain(segment)) for segment in distinct], bool
        )
        plain_words = list(map(self._model.plain_word, distinct[is_plain]))
        packed = np.empty(len(distinct), object)
        packed[is_plain] = np.fromiter(
            map(self._words.__getitem__, plain_words), object
        )
        packed[~is_plain] = np.fromiter(map(self._run_ids, distinct[~is_plain]), object)

        counts = np.fromiter(map(len, packed), np.int64) // 4
        ids = as_lists(np.frombuffer(b"".join(packed), np.int32), counts).take(
            indexed.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_starts), ids.values)

    def _run_ids(self, segment: str) -> bytes:
        return b"".join(map(self._part_ids, self._around_special(segment)))

    def _part_ids(self, part: str) -> bytes:
        if part in self._model.special_ids:
            return _pack_token_id(self._model.special_ids[part])
        return b"".join(map(self._words.__getitem__, self._model.words(part)))


class _WordIdCache(dict):
    """Size-limited cache of packed token ids by word. Words are encoded on a cache miss."""

    def __init__(self, model: BytePairModel):
        self._encode = BacktrackingEncoder(model.merges).encode
        self._ids = list(map(_pack_token_id, model.ids))
        self._bytes = 0

    def __missing__(self, word: str) -> bytes:
        if self._bytes > _MEMORY_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _ENTRY_BYTES + 4 * len(word)
        packed = self[word] = b"".join(
            [self._ids[token] for token in self._encode(word)]
        )
        return packed


def encode(text: Column | str, model: BytePairModel) -> Column:
    """Encode a text column as arrays of token ids, without truncation."""

    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, model)

    return arrow_udf(encode_udf, "array<int>")(sanitize_text(text))


def decode(ids: Column | str, model: BytePairModel) -> Column:
    """Decode arrays of token ids to text, keeping special tokens.

    A null array decodes as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD.
    """

    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return model.texts(id_lists)

    return arrow_udf(decode_udf, "string")(ids)


def round_trip(text: Column | str, model: BytePairModel) -> Column:
    """Encode and decode in one Python worker, returning a struct of `ids` and decoded `text`."""

    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            as_struct(ids=ids, text=model.texts(ids))
            for ids in _encode_batches(batches, model)
        )

    return arrow_udf(round_trip_udf, "ids array<int>, text string")(sanitize_text(text))


def _encode_batches(
    batches: Iterator[pa.Array], model: BytePairModel
) -> Iterator[pa.Array]:
    encoder = TextEncoder(model)
    for texts in batches:
        yield pa.concat_arrays([encoder.encode(chunk) for chunk in slice_texts(texts)])


def _runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the segments and each text's segment offset.

    Splits occur where ASCII whitespace follows a non-whitespace character, or where punctuation
    or a digit from `_WORD_TERMINATORS` follows a letter.
    """
    text_offsets = offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(
        as_lists(texts.cast(pa.binary()), np.array([len(texts)])), b""
    )
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    candidates = np.flatnonzero(data[2:] < ord("A")) + 2
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    prev_two_bytes = data[candidates - 2].astype(np.int32) << 8 | prev_byte

    def preceded_by(characters: str) -> np.ndarray:
        suffixes = [int.from_bytes(character.encode()[-2:]) for character in characters]
        return np.isin(np.where(prev_byte < 0x80, prev_byte, prev_two_bytes), suffixes)

    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates] = np.isin(byte, list(whitespace.encode())) & ~preceded_by(
        WHITE_SPACE
    )
    is_start[candidates] |= np.isin(byte, list(_WORD_TERMINATORS)) & preceded_by(
        _LETTERS
    )
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return segments, np.searchsorted(starts, text_offsets)


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(4, sys.byteorder)


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _require_supported(config: dict) -> None:
    """Raise `ValueError` for tokenizer features that would silently produce incorrect ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE":
        raise ValueError("the tokenizer file does not hold a BPE model")
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    features = {
        "no byte-level words": last_step.get("type") != "ByteLevel",
        "an added leading space": last_step.get("add_prefix_space"),
        "bytes without a token": any(
            b + s not in model["vocab"] for b in _CHAR_TO_BYTE for s in suffixes
        ),
        "dropout": model.get("dropout"),
        "a subword prefix": model.get("continuing_subword_prefix"),
        "whole-word lookup": model.get("ignore_merges"),
        "a decoder other than byte-level": (config["decoder"] or {}).get(
            "type", "ByteLevel"
        )
        != "ByteLevel",
        "special tokens that depend on their context": any(
            len(_runs(pa.array([f"word{token['content']}"]))[0]) > 1
            or any(map(token.get, token_options))
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [name for name, present in features.items() if present]:
        raise ValueError(
            f"the tokenizer file is not supported, as it has {', '.join(unsupported)}"
        )
