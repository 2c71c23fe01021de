"""Tokenize texts into token IDs, caching results so each distinct word is tokenized once.

IDs are packed into one binary value per text, as little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from tallyfit.llm.arrays import (
    as_list,
    to_binary_array,
    get_string_buffers,
    sizes_to_offsets,
)
from tallyfit.llm.frames import chunked_udf

ID = np.dtype("<u4")
MAX_CACHE_BYTES = 96 * 2**20
CACHE_ENTRY_BYTES = 130
WORDS_PER_CALL = 4096
NOWHERE, BEFORE, BETWEEN = range(3)

# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
# Normalizer and pre-tokenizer steps that process a word independently of its context.
WORDWISE_STEPS = ("NFC", "Lowercase", "ByteLevel", "Replace", "Split")
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizer.json`` with truncation and padding disabled.

    The definition is serialized with each task, so executors do not need the file.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    return json.dumps(
        definition | {"truncation": None, "padding": None}, ensure_ascii=False
    )


class WordEncoder:
    """Encodes texts word by word, using a size-bounded cache of token IDs.

    Texts are split only where the supported pre-tokenizers also split: before the last whitespace
    character preceding a word, and between a letter and a punctuation mark. With any other
    configuration, the whole text is treated as one word.
    """

    def __init__(
        self, config: dict, encode: Callable[[list[str]], Iterable[Sequence[int]]]
    ):
        self._encode = encode
        self._cuts = _build_safe_split_table(config).ravel()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        split_types[
            text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
        ] = NOWHERE
        is_boundary[1:-1] = split_types == BETWEEN
        is_boundary[: len(split_types)] |= split_types == BEFORE
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed, packed_offsets = get_string_buffers(
            self._look_up(as_list(words.dictionary)).take(words.indices)
        )
        ids = packed.view(ID)
        offsets = packed_offsets[word_offsets.searchsorted(text_offsets)] // ID.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: list[bytes]) -> pa.Array:
        if self._known_bytes > MAX_CACHE_BYTES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._known_bytes > 0.8 * MAX_CACHE_BYTES:
                self._known_bytes -= CACHE_ENTRY_BYTES + sum(
                    map(len, self._known.popitem())
                )
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                indices, self._encode([words[i].decode() for i in indices])
            ):
                packed[i] = self._known[words[i]] = struct.pack(f"<{len(ids)}I", *ids)
                self._known_bytes += CACHE_ENTRY_BYTES + len(words[i]) + len(packed[i])
        return pa.array(packed, pa.large_binary())


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> WordEncoder:
    """Return an encoder backed by the ``tokenizers`` library, cached per process.

    A word of Latin letters is a single pre-token and is normalized character by character, so a
    fast path passes it directly to the tokenizer's model, which takes a third of the time.
    """
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    use_fast_path = _supports_word_level_encoding(config) and not any(
        LATIN_WORD.fullmatch(token["content"]) for token in config["added_tokens"]
    )
    char_map = _build_latin_char_map(tokenizer) if use_fast_path else {}
    model = tokenizer.model

    def encode(word: str) -> list[int]:
        if use_fast_path and LATIN_WORD.fullmatch(word):
            return [token.id for token in model.tokenize(word.translate(char_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordEncoder(config, partial(map, encode))


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert flat token IDs and offsets to one ``array<int>`` per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view(np.int32))


def pack_ids(ids: Column) -> Column:
    """Pack an ``array<int>`` column of token IDs into binary. Null arrays are treated as empty."""

    def pack(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(
            id_lists.flatten().to_numpy().astype(ID), sizes_to_offsets(sizes)
        )

    return chunked_udf(pack, "binary")(ids)


def unpack_ids(packed: Column) -> Column:
    """Unpack a binary column of token IDs into ``array<int>``. Nulls become empty arrays."""

    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(values)
        return to_id_lists(data.view(ID), offsets // ID.itemsize)

    return chunked_udf(unpack, "array<int>")(packed)


def _build_latin_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter and the leading space to its normalized, pre-tokenized form."""

    def preprocess(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        [(pre_token, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return pre_token

    letter_map = {
        c: preprocess(c) for c in map(chr, range(256)) if LATIN_WORD.fullmatch(c)
    }
    return str.maketrans(
        letter_map | {" ": preprocess(" a").removesuffix(letter_map["a"])}
    )


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table, keyed by adjacent bytes, of split points that preserve token IDs."""
    table = np.full((256, 256), NOWHERE, np.uint8)
    if _supports_word_level_encoding(config):
        non_space_bytes = [
            byte for byte in range(ord("!"), 256) if byte not in WIDE_SPACE_LEADS
        ]
        table[np.ix_([*b" \n"], non_space_bytes)] = BEFORE
        table[
            np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])
        ] = BETWEEN
        for token in config["added_tokens"]:
            token_bytes = [*token["content"].encode()]
            table[:, token_bytes[0]] = table[token_bytes[:-1], token_bytes[1:]] = (
                NOWHERE
            )
    return table


def _supports_word_level_encoding(config: dict) -> bool:
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    added_tokens_are_plain = all(
        token["content"].split() == [token["content"]]
        and not any(token[flag] for flag in ("lstrip", "rstrip", "normalized"))
        for token in config["added_tokens"]
    )
    step_types = {step["type"] for step in steps}
    # Whitespace must be either dropped or preserved verbatim.
    splits_words = "Split" in step_types or (
        "Replace" not in step_types and any(s.get("use_regex") for s in steps)
    )
    return (
        added_tokens_are_plain and splits_words and all(map(_is_word_level_step, steps))
    )


def _is_word_level_step(step: dict) -> bool:
    if step["type"] == "Replace":
        return step["pattern"] == {"Regex": r"\s+"} and step["content"] == " "
    if step["type"] == "Split":
        keeps_matches = step["behavior"] == "Removed" and step["invert"]
        return keeps_matches and step["pattern"] == {"Regex": WORD_PATTERN}
    return step["type"] in WORDWISE_STEPS and not step.get("add_prefix_space")


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return step.get("normalizers") or step.get("pretokenizers") or []
    return [step] if step else []
