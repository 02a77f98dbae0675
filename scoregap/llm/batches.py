"""Array helpers for processing Arrow batches of text on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 * 2**20


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that tasks can decode the text."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def chunk_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into contiguous slices of about `CHUNK_BYTES`, given each row's size in bytes."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into chunks at row boundaries."""
    return chunk_by_size(pc.binary_length(texts).to_numpy())


def map_texts(
    func: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply `func` to a text column in chunks, producing one value per row. Other columns stay in the JVM."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return apply_in_chunks(sanitize_text(column))


def dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Flatten and dictionary-encode string lists, skipping empty strings. Return (row indices, codes, dictionary)."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        pc.list_parent_indices(lists).to_numpy()[non_empty],
        codes[non_empty],
        encoded.dictionary,
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def position_in_run(key: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    positions = np.arange(len(key))
    return positions - np.maximum.accumulate(
        np.where(mark_run_starts(key), positions, 0)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)
