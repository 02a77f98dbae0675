"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Text is pre-tokenized into pieces with a regex. Within each piece, the lowest-ranked adjacent token pair is merged,
leftmost first on ties, until no pair is in the vocabulary. A segment tree over the piece's byte positions keeps that
pair at its root. A merge updates three leaves, its own and those of its live neighbours, and each update propagates
to the root once, so a piece of n bytes costs O(n log n). Updates are vectorized across a chunk's distinct pieces.
"""

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoregap.llm.batches import (
    to_list_array,
    chunk_by_size,
    dictionary_encode_lists,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from scoregap.llm.unicode_patterns import compile_with_classes

# The pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tree nodes store `rank << 32 | position`, so the minimum is the leftmost pair with the lowest rank.
_NO_PAIR = np.iinfo(np.int64).max
_TOMBSTONE = -1

# Approximate total number of leaves per batch of trees, which bounds memory usage.
_LEAF_BATCH_SIZE = 2**16

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _split_at_word_starts(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that precedes a word, where the regex always starts a new piece.

    Most of the resulting spans are duplicates, so the regex only has to run on a fraction of the text.
    """
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    byte_values = np.frombuffer(content, np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & _STARTS_WORD[byte_values[1:]]
    is_boundary[text_offsets] = True
    span_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    spans = pa.StringArray.from_buffers(
        len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(content)
    )
    return to_list_array(spans, np.diff(np.searchsorted(span_offsets, text_offsets)))


def _concat_by_group(
    lists: pa.ListArray, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Concatenate consecutive lists into one list per group, for groups `0 .. n_groups - 1`."""
    group_offsets = lists.offsets.to_numpy()[
        lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    ]
    return to_list_array(lists.values, np.diff(group_offsets))


@dataclass(frozen=True)
class Vocabulary:
    """Mappings between token bytes and ranks (also the token ids), and a merge table keyed by `left << 32 | right`."""

    ranks: dict[bytes, int]
    spellings: pa.Array
    pairs: pd.Index
    merged: np.ndarray
    splitter: re.Pattern

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must include every single-byte token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        pairs = pd.Index(list(merges), dtype=np.int64)
        merged = np.array([*merges.values(), _TOMBSTONE])
        return cls(
            ranks, token_bytes, pairs, merged, compile_with_classes(SPLIT_PATTERN)
        )

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. `folder` defaults to `$TOKENIZER_DIR`."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls.of(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self.merged[self.pairs.get_indexer(left << 32 | right)]
        return np.where(ranks == _TOMBSTONE, _NO_PAIR, ranks << 32 | positions)

    def _merge(
        self, byte_ids: np.ndarray, lengths: np.ndarray, height: int
    ) -> pa.ListArray:
        """Apply BPE merges to pieces of at most `2 ** height` bytes and return their token ids.

        Each piece has a row of slots, with every token stored at its first byte and tombstones as padding, and a
        tree of the same size. Slot `i` therefore maps to leaf `i + width`, and a tombstone means "no neighbour".
        """
        width = 2**height
        row_offsets = np.arange(len(lengths)) * 2 * width
        slots = concat_ranges(row_offsets, lengths)
        tokens = np.full(len(row_offsets) * 2 * width, _TOMBSTONE)
        nodes = np.full(len(row_offsets) * 2 * width, _NO_PAIR)
        tokens[slots] = byte_ids
        nodes[slots + width] = self._leaves(byte_ids, tokens[slots + 1], slots)
        prev_slot = np.arange(-1, len(tokens) - 1)
        next_slot = np.arange(1, len(tokens) + 1)
        prev_slot[row_offsets] = row_offsets
        trees = nodes.reshape(len(row_offsets), -1)
        for size in 2 ** np.arange(height)[::-1]:
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])

        while len(row_offsets := row_offsets[nodes[row_offsets + 1] != _NO_PAIR]):
            best_pairs = nodes[row_offsets + 1]
            left = best_pairs & 0xFFFFFFFF
            right = next_slot[left]
            successor = next_slot[right]
            tokens[left], tokens[right] = best_pairs >> 32, _TOMBSTONE
            next_slot[left], prev_slot[successor] = successor, left
            changed = np.concatenate([prev_slot[left], left, right])
            nodes[changed + width] = self._leaves(
                tokens[changed], tokens[next_slot[changed]], changed
            )
            tree_offsets = changed & -2 * width
            node = changed + width
            for _ in range(height):
                minimum = np.minimum(nodes[node], nodes[node ^ 1])
                node = (node + tree_offsets) >> 1
                nodes[node] = minimum
        is_live = tokens != _TOMBSTONE
        return to_list_array(
            tokens[is_live].astype(np.int32), is_live.reshape(trees.shape).sum(axis=1)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces that are already a single token skip merging."""
        piece_bytes = pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
        direct_ids = np.array(
            [self.ranks.get(piece, _TOMBSTONE) for piece in piece_bytes], np.int32
        )
        lengths = np.fromiter(map(len, piece_bytes), np.int64, len(piece_bytes))
        heights = np.where(
            direct_ids == _TOMBSTONE, np.ceil(np.log2(np.maximum(lengths, 2))), 0
        ).astype(int)
        byte_to_id = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        encoded_batches = [
            to_list_array(
                direct_ids[heights == 0], np.ones_like(direct_ids[heights == 0])
            )
        ]
        for height in np.unique(heights[heights > 0]):
            indices = np.flatnonzero(heights == height)
            for batch in np.array_split(
                indices,
                min(len(indices), (len(indices) << height) // _LEAF_BATCH_SIZE + 1),
            ):
                byte_ids = byte_to_id[
                    np.frombuffer(b"".join(piece_bytes[batch]), np.uint8)
                ]
                encoded_batches.append(self._merge(byte_ids, lengths[batch], height))
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.argsort(heights, kind="stable"))
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode an in-memory array of texts into lists of token ids."""
        text_indices, span_codes, spans = dictionary_encode_lists(
            _split_at_word_starts(texts)
        )
        span_pieces = pa.array(
            map(self.splitter.findall, spans.to_numpy(False)), pa.list_(pa.string())
        )
        span_indices, piece_codes, pieces = dictionary_encode_lists(span_pieces)
        encoded_spans = _concat_by_group(
            self._encode_pieces(pieces).take(piece_codes), span_indices, len(spans)
        )
        return _concat_by_group(
            encoded_spans.take(span_codes), text_indices, len(texts)
        )

    def decode_ids(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode in-memory lists of token ids into bytes."""
        ids = id_lists.flatten().fill_null(_TOMBSTONE).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text has none; special tokens are treated as plain text."""

        def encode_as_struct(texts: pa.Array) -> pa.StructArray:
            return pa.StructArray.from_arrays([self.encode_texts(texts)], ["ids"])

        # Without the struct wrapper, the ids would be recomputed for every Python UDF that consumes them.
        return map_texts(encode_as_struct, text, "struct<ids array<int>>")["ids"]

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into bytes. Returns null if the list is null or contains a null or unknown id."""

        @F.arrow_udf("binary")
        def decode_in_chunks(id_lists: pa.Array) -> pa.Array:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy() * 8
            return pa.concat_arrays(
                [self.decode_ids(id_lists[chunk]) for chunk in chunk_by_size(sizes)]
            )

        return decode_in_chunks(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of `token_ids`, as produced by `encode`, and whether decoding them is `lossless`."""

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_texts(texts)
            lossless = pc.equal(self.decode_ids(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, lossless], ["token_ids", "lossless"]
            )

        return map_texts(
            encode_and_verify, text, "struct<token_ids array<int>, lossless boolean>"
        )
