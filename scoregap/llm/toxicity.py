"""Toxicity scoring using a subsequence string-kernel support vector machine (SVM) with Nystroem landmarks.

A sentence or document gets the maximum score of its words, so a toxic word is not diluted by a long text. Labels
apply to whole texts and don't identify the toxic words. Training therefore alternates between selecting the words
that explain the toxic labels and fitting the SVM on them and on hard negatives (clean words it would otherwise
misclassify). Each toxic word is also augmented: copies with an inserted character are positive examples, and a
copy with its prefix removed is a negative example.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoregap.llm.batches import (
    to_list_array,
    dictionary_encode_lists,
    sigmoid,
    map_texts,
    position_in_run,
    concat_ranges,
    mark_run_starts,
)
from scoregap.llm.labelled import sample_labelled_documents
from scoregap.llm.string_kernel import SubsequenceKernel, fit_nystroem_svm

_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN\pM]+"

# Log-odds per unit of margin: SVM margins of -1 and 1 map to scores of about 0.01 and 0.99.
_SIGMOID_SCALE = 5.0

# Placeholder for the inserted character in obfuscated copies of toxic words. Never occurs in a normalized word.
_FILLER = "_"


def _join_spaced_letters(
    rows: np.ndarray, codes: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Join each run of three or more single letters into a word, and return the row indices and joined words."""
    positions = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[codes])
    starts = np.flatnonzero(
        mark_run_starts(positions - np.arange(len(positions)), rows[positions])
    )
    lengths = np.diff(starts, append=len(positions))
    starts = starts[lengths >= 3]
    lengths = lengths[lengths >= 3]
    letters = words.take(codes[positions[concat_ranges(starts, lengths)]])
    return rows[positions[starts]], pc.binary_join(to_list_array(letters, lengths), "")


def extract_normalized_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts into normalized lower-case words, in the format returned by `dictionary_encode_lists`.

    Punctuation inside a token may obfuscate one word or separate two, so both the joined and split forms are
    emitted. Spaced-out letters are also emitted as one word.
    """
    rows, codes, tokens = dictionary_encode_lists(
        pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    )
    parts = pc.split_pattern(
        pc.utf8_trim(
            pc.replace_substring_regex(tokens, _NON_ALPHANUMERIC_PATTERN, " "), " "
        ),
        " ",
    )
    joined = pc.binary_join(parts, "")
    offsets = parts.offsets.to_numpy()
    part_counts = np.diff(offsets)[codes]
    is_split = part_counts > 1
    subtokens = parts.values.take(
        concat_ranges(offsets[codes[is_split]], part_counts[is_split])
    )
    spaced_rows, spaced_words = _join_spaced_letters(rows, codes, joined)
    words = pa.concat_arrays([joined, subtokens, spaced_words]).dictionary_encode()
    word_codes = words.indices.to_numpy()
    rows = np.concatenate(
        [rows, np.repeat(rows[is_split], part_counts[is_split]), spaced_rows]
    )
    codes = np.concatenate([word_codes[codes], word_codes[len(joined) :]])
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return rows[is_nonempty], codes[is_nonempty], words.dictionary


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A word's margin is `bias` plus its kernel values with `landmarks`, weighted by `coefficients`."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        weights = self.kernel.combine(
            pa.array(self.landmarks, pa.string()), self.coefficients
        )
        rows, codes, words = extract_normalized_words(texts)
        margins = (self.kernel.project(words, weights) + self.bias)[codes]
        row_max = np.full(len(texts), -np.inf)
        np.maximum.at(row_max, rows, margins)
        is_max = margins == row_max[rows]
        top_codes = np.full(len(texts), -1)
        top_codes[rows[is_max]] = codes[is_max]
        fields = [
            pa.array(sigmoid(_SIGMOID_SCALE * row_max)),
            words.take(pa.array(top_codes, mask=top_codes < 0)),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "worst_word"])

    def judge(self, text: Column | str) -> Column:
        """Return a struct with the text's toxicity `score`, from 0 to 1, and its highest-scoring word, `worst_word`.

        Text that is null or has no words gets a score of 0 and a null word. Identical texts get identical results.
        """
        return map_texts(self._judge, text, "struct<score: double, worst_word: string>")


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """SVM training parameters. The first five limit the training data and don't apply to scoring."""

    max_toxic_texts: int = 2_000
    max_clean_texts: int = 10_000
    max_words: int = 500_000
    max_word_length: int = 64
    compared_words: int = 80_000
    landmarks: int = 640
    passes: int = 3
    clean_words_per_pass: int = 1_200
    cost: float = 20.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 0


@dataclass(frozen=True)
class _WordStats:
    """The sample's vocabulary, its clean and toxic document frequencies, and the (text, word) pairs of toxic texts."""

    words: pa.Array
    clean: np.ndarray
    toxic: np.ndarray
    texts: np.ndarray
    members: np.ndarray


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    rows, codes, words = extract_normalized_words(texts)
    pairs = np.sort(rows << 32 | codes)
    pairs = pairs[mark_run_starts(pairs)]
    return to_list_array(
        words.take(pairs & 0xFFFFFFFF), np.bincount(pairs >> 32, minlength=len(texts))
    )


def _collect_word_stats(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> _WordStats:
    """Count words in Spark and collect the top `max_words`, ranked by toxic and then clean document frequency."""
    word_col = F.explode_outer(
        map_texts(_distinct_words, "text", "array<string>")
    ).alias("word")
    pairs = sample.select(F.xxhash64("text").alias("text_key"), "label", word_col)
    counts = (
        pairs.filter(F.length("word") <= config.max_word_length)
        .groupBy("word")
        .agg(
            F.expr("count_if(label = 0) AS clean"),
            F.expr("collect_set(if(label = 1, text_key, NULL)) AS texts"),
        )
    )
    order = F.desc(F.size("texts")), F.desc("clean"), F.xxhash64("word")
    table = counts.orderBy(*order).limit(config.max_words).toArrow()
    words, clean_counts, texts = (column.combine_chunks() for column in table.columns)
    toxic_counts = texts.value_lengths().to_numpy()
    word_ids = pc.list_parent_indices(texts).to_numpy()
    return _WordStats(
        words,
        clean_counts.to_numpy(),
        toxic_counts,
        texts.flatten().to_numpy(),
        word_ids,
    )


def _top_k(candidates: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores, kind="stable")[:k]]


def _score_word_toxicity(
    stats: _WordStats, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Score how overrepresented each word, and on average its subsequences, are in toxic versus clean texts.

    A word scores 0 unless it occurs in more than four times as many toxic texts as clean ones.
    """
    kernel, words = config.kernel, stats.words
    class_ratio = np.float32(max(stats.toxic.sum() / stats.clean.sum(), 1))

    def squared_log_ratio(
        toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        return (
            np.maximum(
                np.log((toxic_counts + 0.25) / (class_ratio * clean_counts + 0.25)), 0
            )
            ** 2
        )

    def count_subsequences(counts: np.ndarray) -> np.ndarray:
        top_ids = _top_k(
            np.flatnonzero(counts), counts[counts > 0], config.compared_words
        )
        return kernel.combine(words.take(top_ids), counts[top_ids])

    candidates = np.flatnonzero(stats.toxic > 4 * stats.clean)
    weights = squared_log_ratio(
        count_subsequences(stats.toxic), count_subsequences(stats.clean)
    )
    weighted, total = (
        kernel.project(words.take(candidates), values)
        for values in (weights, np.ones_like(weights))
    )
    scores = np.zeros(len(words))
    scores[candidates] = (
        squared_log_ratio(stats.toxic, stats.clean)[candidates] + 4 * weighted / total
    )
    return scores


def _select_toxic_words(
    stats: _WordStats, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the words that explain the toxic labels, and the number of texts each was selected from.

    Each toxic text contributes its top-scoring word, plus up to three more that have comparable scores and occur in
    more toxic texts than any word would by chance. A text whose words all score unusually low may be mislabelled,
    and contributes none.
    """
    max_chance_count = np.log(len(stats.words)) / np.log1p(
        stats.clean.sum() / stats.toxic.sum()
    )
    is_candidate = (scores > 0)[stats.members]
    text_keys = stats.texts[is_candidate]
    word_ids = stats.members[is_candidate]
    order = np.lexsort((word_ids, -scores[word_ids], text_keys))
    ranks = position_in_run(text_keys[order])
    word_ids = word_ids[order]
    is_near_top = (
        scores[word_ids] >= 0.25 * scores[word_ids[np.arange(len(word_ids)) - ranks]]
    )
    is_confident = scores[word_ids] >= 0.3 * np.quantile(
        scores[word_ids[ranks == 0]], 0.25
    )
    is_selected = is_confident & (
        (ranks == 0)
        | (ranks < 4) & is_near_top & (stats.toxic[word_ids] > max_chance_count)
    )
    return np.unique(word_ids[is_selected], return_counts=True)


def _fit(stats: _WordStats, config: ToxicityTrainingConfig) -> ToxicityModel:
    kernel, words = config.kernel, stats.words
    model = ToxicityModel(kernel, [], np.zeros(0), -1.0)
    if not (
        stats.clean.any() and (scores := _score_word_toxicity(stats, config)).any()
    ):
        return model
    rng = np.random.default_rng(config.seed)
    positives, text_counts = _select_toxic_words(stats, scores)
    clean_ids = np.flatnonzero(scores == 0)
    negatives = _top_k(
        clean_ids, stats.clean[clean_ids], config.clean_words_per_pass // 2
    )
    margins = kernel.project(
        words, kernel.combine(words.take(positives), np.ones(len(positives))) ** 0.25
    )
    candidates = _top_k(np.arange(len(words)), margins, config.compared_words)
    clean_ids = np.intersect1d(clean_ids, candidates)
    for _ in range(config.passes):
        negatives = np.union1d(
            negatives,
            _top_k(clean_ids, margins[clean_ids], config.clean_words_per_pass),
        )
        toxic_words = words.take(positives).to_pylist()
        offsets = rng.integers(
            1, [max(len(word), 2) for word in toxic_words], (2, len(toxic_words))
        ).ravel()
        obfuscated = [
            word[:i] + _FILLER + word[i:]
            for word, i in zip(toxic_words * 2, offsets, strict=True)
        ]
        suffixes = [word[2:] for word in toxic_words if len(word) > 2]
        examples = pa.array(
            toxic_words + obfuscated + suffixes + words.take(negatives).to_pylist()
        )
        labels = np.where(np.arange(len(examples)) < 3 * len(toxic_words), 1.0, -1.0)
        counts = [
            text_counts,
            text_counts / 16,
            text_counts / 16,
            np.ones(len(suffixes)),
            stats.clean[negatives] ** 2,
        ]
        sample_weights = np.minimum(np.sqrt(np.concatenate(counts)), 20)
        top_toxic = _top_k(positives, text_counts, config.landmarks // 2)
        similarity = kernel.gram(words.take(negatives), words.take(top_toxic)).max(
            axis=1
        )
        landmarks = words.take(
            np.append(
                top_toxic,
                _top_k(negatives, similarity, config.landmarks - len(top_toxic)),
            )
        )
        coefficients, bias = fit_nystroem_svm(
            kernel, examples, labels, config.cost * sample_weights, landmarks
        )
        model = ToxicityModel(kernel, landmarks.to_pylist(), coefficients, bias)
        margins = np.full(len(words), -1.0)
        margins[candidates] = (
            kernel.project(
                words.take(candidates), kernel.combine(landmarks, coefficients)
            )
            + bias
        )
        positives, text_counts = _select_toxic_words(stats, scores * sigmoid(margins))
    return model


def train_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the SVM on labelled sentences, or on longer texts labelled by their most toxic sentence.

    `texts` has `doc_id` and `text`; `labels` has `doc_id` and `label` (1 for toxic). Other columns and null labels
    are ignored. If either class has no words, as with empty input, the model classifies everything as non-toxic.
    """
    sample = sample_labelled_documents(
        texts, labels, {(1,): config.max_toxic_texts, (0,): config.max_clean_texts}
    )
    return _fit(_collect_word_stats(sample, config), config)
