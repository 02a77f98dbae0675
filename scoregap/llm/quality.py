"""Score text quality with an additive model over language-independent features."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from scoregap.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from scoregap.llm.batches import (
    to_list_array,
    to_code_points,
    dictionary_encode_lists,
    map_texts,
    mark_run_starts,
)
from scoregap.llm.labelled import sample_labelled_documents

_CHAR_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "sentence_mark",
    "symbol",
)
_CHAR_CLASS_BY_CATEGORY = {
    "Lu": "upper_case",
    "L": "lower_case",
    "M": "lower_case",
    "N": "digit",
}
_SENTENCE_MARKS = ".,;:'\"()-。、，"

FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "stutter_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in _SENTENCE_MARKS:
        return "sentence_mark"
    category = unicodedata.category(character)
    return _CHAR_CLASS_BY_CATEGORY.get(category) or _CHAR_CLASS_BY_CATEGORY.get(
        category[0], "symbol"
    )


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points = to_code_points("".join(texts.to_pylist()))
    lengths = pc.utf8_length(texts).to_numpy()
    distinct_points = np.flatnonzero(np.bincount(code_points))
    class_ids = np.zeros(sys.maxunicode + 1, np.uint8)
    class_ids[distinct_points] = [
        _CHAR_CLASSES.index(_classify_character(chr(point)))
        for point in distinct_points
    ]
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), lengths)
        + class_ids[code_points]
    )
    counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    return {
        f"{char_class}_share": count / np.maximum(lengths, 1)
        for char_class, count in zip(_CHAR_CLASSES, counts.T, strict=True)
    }


def _row_means(rows: np.ndarray, values: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.bincount(rows, values, len(totals)) / np.maximum(totals, 1)


def _repetition_shares(
    rows: np.ndarray, codes: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the fractions of items that repeat any earlier item and that repeat the most frequent one."""
    pairs = np.sort(rows << 32 | codes)
    starts = np.flatnonzero(mark_run_starts(pairs))
    run_rows = pairs[starts] >> 32
    repeats = np.diff(starts, append=len(pairs)) - 1
    max_repeats = np.zeros(len(totals), np.int64)
    np.maximum.at(max_repeats, run_rows, repeats)
    return _row_means(run_rows, repeats, totals), max_repeats / np.maximum(totals, 1)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed over the full text. Empty texts produce all zeros."""
    rows, codes, vocabulary = dictionary_encode_lists(pc.utf8_split_whitespace(texts))
    line_rows, line_codes, distinct_lines = dictionary_encode_lists(
        pc.split_pattern(texts, "\n")
    )
    word_counts = np.bincount(rows, minlength=len(texts))
    line_counts = np.bincount(line_rows, minlength=len(texts))
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    repeated_share, top_word_share = _repetition_shares(rows, codes, word_counts)
    features = _character_shares(texts) | {
        "log_words": np.log1p(word_counts),
        "mean_word_length": _row_means(rows, word_lengths, word_counts),
        "short_word_share": _row_means(rows, word_lengths <= 3, word_counts),
        "letterless_word_share": _row_means(
            rows, ~_matches(vocabulary, r"\pL")[codes], word_counts
        ),
        "repeated_word_share": repeated_share,
        "commonest_word_share": top_word_share,
        "stutter_share": _row_means(rows, ~mark_run_starts(rows, codes), word_counts),
        "log_words_per_line": np.log1p(word_counts / np.maximum(line_counts, 1)),
        "repeated_line_share": _repetition_shares(line_rows, line_codes, line_counts)[
            0
        ],
        "finished_line_share": _row_means(
            line_rows, _matches(distinct_lines, r"[.!?。]\W*$")[line_codes], line_counts
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class QualityModel:
    """An additive model whose terms index `FEATURES` by position, and whether it was trained on both labels."""

    additive: AdditiveModel
    knows_both_labels: bool

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Deterministic; null is scored as empty text."""
        return map_texts(
            lambda texts: pa.array(
                self.additive.probability(extract_text_features(texts))
            ),
            text,
            "double",
        )


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    settings: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Fit the model on at most `max_examples` labelled documents.

    Features are extracted on the executors, so texts are never collected to the driver. `documents` has `doc_id` and
    `text`; `labels` has `doc_id` and `label` (1 for high quality). Other columns and null labels are ignored. With no
    training examples, as with empty tables, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, {(0, 1): max_examples})
    examples = sample.select(
        "doc_id",
        "label",
        map_texts(_extract_feature_lists, "text", "array<double>").alias("features"),
    )
    table = examples.distinct().toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = table["label"].to_numpy()
    return QualityModel(
        fit_additive_model(features, targets, settings), len(set(targets)) == 2
    )
