"""Byte-pair encoding (BPE) using speculative longest matches with verification, and decoding.

Merging a word pair by pair is slow, while greedy longest-match tokenization is fast but sometimes
wrong. A token sequence equals the exact BPE result if and only if each token re-encodes to itself
and each adjacent pair re-encodes to the same pair. The encoder therefore proposes longest matches,
verifies all adjacent pairs at once, and falls back to exact merging only for words that fail.

The vocabulary is read from a ``tokenizer.json``. The tokenizers library is used for normalization
and pre-tokenization only, not for merging or decoding.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyfit.llm.arrays import (
    as_list,
    to_binary_array,
    sizes_to_offsets,
    sizes_to_row_indices,
)
from tallyfit.llm.frames import (
    chunked_udf,
    column,
    clean_text_column,
    with_struct_fields,
)
from tallyfit.llm.tokenizing import WordEncoder, to_id_lists, read_tokenizer_definition

NO_MERGE_RANK = np.iinfo(np.int64).max
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text", output: str = "ids"
) -> DataFrame:
    """Add ``output``, an ``array<int>`` of token ids for each full text, without a shuffle.

    Special tokens in the text are recognised, but none are added. Null or empty text yields no ids.
    All rows are kept, including duplicates, and an existing ``output`` column is replaced.
    """
    definition = _validate_definition(read_tokenizer_definition(tokenizer_path))
    encode_udf = chunked_udf(
        lambda texts: to_id_lists(*_build_encoder(definition)(texts)), "array<int>"
    )
    return docs.withColumn(output, encode_udf(clean_text_column(text_column)))


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add ``output``, the decoded text of each list of ids, including special tokens.

    A byte-level vocabulary restores the original text, with U+FFFD for invalid UTF-8. Without a
    decoder, tokens are joined by spaces. Null and unknown ids are skipped, a null list is treated
    as empty, and an existing ``output`` column is replaced.
    """
    decoder = _TextDecoder(
        json.loads(_validate_definition(read_tokenizer_definition(tokenizer_path)))
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return decoder(
            id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
        )

    return encoded.withColumn(
        output, chunked_udf(decode_batch, "string")(column(ids_column))
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add each text's packed ``ids`` and ``decoded`` text, to check for lossy tokenization.

    Follows the same rules as ``encode`` and ``decode``, but runs both in one Python process per task.
    """
    definition = _validate_definition(read_tokenizer_definition(tokenizer_path))
    decoder = _TextDecoder(json.loads(definition))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, offsets = _build_encoder(definition)(texts)
        results = to_binary_array(ids, offsets), decoder(ids, offsets)
        return pa.StructArray.from_arrays(results, ["ids", "decoded"])

    result_struct = chunked_udf(encode_and_decode, "ids binary, decoded string")(
        clean_text_column(text_column)
    )
    return with_struct_fields(docs, result_struct, ["ids", "decoded"])


class MergeTable:
    """BPE merge rules. A token's rank is the rank of its merge, or -1 for a base character."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._size = size = max(vocabulary.values()) + 1
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        self._left, self._right, self._rank = np.full((3, size), -1)
        self._left[merged], self._right[merged], self._rank[merged] = (
            left,
            right,
            np.arange(len(merged)),
        )
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < np.arange(
            len(merged)
        )
        if len(np.unique(merged)) < len(merged) or not is_ordered.all():
            raise ValueError(
                "Every token must come from one merge, listed after its parts' merges"
            )
        self._pairs = pd.Index(left * size + right)
        self._merges = {
            (a, b): (rank, token) for rank, (a, b, token) in enumerate(triples)
        }
        self._build_trie(triples, self.compatible(left, right, self._rank[merged]))

    def tokenize(self, words: list[list[int]]) -> list[list[int]]:
        """Return the token ids of each word, given its character ids."""
        tokens, word_indices = self.propose(words)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        failed_words = word_indices[
            pair_starts[~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])]
        ]
        bounds = word_indices.searchsorted(np.arange(len(words) + 1)).tolist()
        tokens = tokens.tolist()
        result = [tokens[start:stop] for start, stop in pairwise(bounds)]
        for word_idx in set(failed_words.tolist()):
            result[word_idx] = self.merge(words[word_idx])
        return result

    def propose(self, words: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens in order, and the word index of each token."""
        sizes = np.array([len(word) for word in words], np.int64)
        symbols = np.array([symbol for word in words for symbol in word], np.int64)
        offsets = sizes_to_offsets(sizes)
        word_indices = sizes_to_row_indices(sizes)
        word_end = offsets[1:][word_indices]

        longest = symbols.copy()
        length = np.ones(len(symbols), np.int64)
        start = np.arange(len(symbols))
        node = symbols
        depth = 1
        while len(start):
            in_bounds = start + depth < word_end[start]
            start, node = start[in_bounds], node[in_bounds]
            edge = self._edges.get_indexer(node * self._size + symbols[start + depth])
            start = start[edge >= 0]
            edge = edge[edge >= 0]
            depth = depth + 1
            node = self._size + edge
            token = self._edge_tokens[edge]
            longest[start[token >= 0]], length[start[token >= 0]] = (
                token[token >= 0],
                depth,
            )

        selected = np.zeros(len(symbols), bool)
        cursor = offsets[:-1][sizes > 0]
        while len(cursor):
            selected[cursor] = True
            next_cursor = cursor + length[cursor]
            cursor = next_cursor[next_cursor < word_end[cursor]]
        return longest[selected], word_indices[selected]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit=NO_MERGE_RANK
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the two
        subtokens at the boundary must not have a merge that would apply before either is extended.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.broadcast_to(rank_limit, len(left))
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            is_compatible[pair_idx] = (boundary_rank < 0) | (
                boundary_rank >= rank_limit
            )
            active = is_compatible[pair_idx] & (
                (self._rank[left] >= 0) | (self._rank[right] >= 0)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            undo_left = self._rank[left] > self._rank[right]
            # Equal-rank merges apply left to right, so the boundary merge wins a tie on the right.
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply exact BPE merges, lowest rank then leftmost first, in O(n log n) for any word."""
        tokens = [None, *symbols, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (m, pos)
            for pos, m in enumerate(map(self._merges.get, pairwise(tokens)))
            if m
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if self._merges.get((tokens[pos], tokens[right_pos])) != merge:
                continue
            tokens[pos], tokens[right_pos] = merge[1], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if merge := self._merges.get(
                    (tokens[left_pos], tokens[next_pos[left_pos]])
                ):
                    heapq.heappush(heap, (merge, left_pos))
        return [token for token in tokens if token is not None]

    def _build_trie(
        self, triples: list[tuple[int, int, int]], valid_mask: np.ndarray
    ) -> None:
        """Build a trie of tokens that re-encode to themselves. Edge e leads to node ``size + e``."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()
        }
        edges, terminals = {}, {}
        for (left, right, token), is_valid in zip(triples, valid_mask):
            if is_valid and left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = self._size + edges.setdefault(
                        node * self._size + symbol, len(edges)
                    )
                terminals[node - self._size] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._edge_tokens = np.array(
            [terminals.get(edge, -1) for edge in range(len(edges))], np.int64
        )


class _TextEncoder:
    """Splits texts into special tokens and words, then encodes the words with the merge table."""

    def __init__(self, config: dict):
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._table = MergeTable(model["vocab"], merges)
        self._suffix = model.get("end_of_word_suffix") or ""
        max_length = 1 + len(self._suffix)
        self._characters = {
            c: token for c, token in model["vocab"].items() if len(c) <= max_length
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        minimal_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __call__(self, texts: list[str]) -> list[list[int]]:
        words_by_text = [self._words(text) for text in texts]
        tokens = iter(
            self._table.tokenize([word for words in words_by_text for word in words])
        )
        return [
            [token for _ in words for token in next(tokens)] for words in words_by_text
        ]

    def _words(self, text: str) -> list[list[int]]:
        words = []
        for part in filter(None, self._around_special.split(text)):
            if part in self._special:
                words.append([self._special[part]])
                continue
            part = self._normalizer.normalize_str(part) if self._normalizer else part
            for word, _ in (
                self._splitter.pre_tokenize_str(part) if self._splitter else [(part, 0)]
            ):
                symbols = map(
                    self._characters.get, [*word[:-1], word[-1:] + self._suffix]
                )
                words.append([symbol for symbol in symbols if symbol is not None])
        return words


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> WordEncoder:
    config = json.loads(definition)
    return WordEncoder(config, _TextEncoder(config))


def _validate_definition(definition: str) -> str:
    config = json.loads(definition)
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        f for f in UNSUPPORTED_TOKEN_FLAGS if any(t[f] for t in config["added_tokens"])
    ]
    unsupported += [model["type"]] if model["type"] != "BPE" else []
    unsupported += (
        [decoder["type"]] if decoder and decoder["type"] != "ByteLevel" else []
    )
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
    return definition


class _TextDecoder:
    """Decodes a flat array of token ids into texts, using per-text offsets."""

    def __init__(self, config: dict):
        tokens = {token: text for text, token in config["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
        remapped = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        char_to_byte = {chr(byte): byte for byte in range(256) if byte not in remapped}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped)}

        def to_bytes(text: str) -> bytes:
            is_byte_level = config["decoder"] and char_to_byte.keys() >= set(text)
            return (
                bytes(map(char_to_byte.get, text)) if is_byte_level else text.encode()
            )

        token_bytes = [
            to_bytes(tokens[i]) if i in tokens else None for i in range(max(tokens) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens_by_text = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        joined = pc.binary_join(tokens_by_text, pa.scalar(self._separator))
        return pa.array(
            [text.decode(errors="replace") for text in as_list(joined)], pa.string()
        )
