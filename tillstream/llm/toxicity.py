"""Multiple-instance toxicity classifier (Maron and Lozano-Perez, 1998; Viola et al., 2005).

A document is a bag of sentences and is toxic if any sentence is toxic. A logistic model scores each
sentence, a noisy-OR combines the scores, and the model is trained on document-level labels. The
sentence scores then locate toxic content without requiring sentence-level labels.

Features are hashed words and their character n-grams, with non-negative weights. A sentence with
no weighted features scores exactly 0, so length alone never makes a document toxic. A shared
``leak`` term accounts for toxic labels that no sentence explains.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.blocks import BLOCK_BYTES, batch_by_size, map_texts
from tillstream.llm.text import lengths_to_offsets, coalesce_to_empty, split_words
from tillstream.sources.scratch import materialize

THRESHOLD = 0.7

_FEATURE_BITS = 22
_WORDS_AT_ONCE = 1 << 14
_LETTERS_AT_ONCE = 1 << 17
_GRAM_LENGTHS = range(5, 9)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Intercept of the sentence model, in log odds.
_BIAS = -2.0
_MIN_LEAK = 1e-4
_MIN_WEIGHT = 1e-6

# Final weights below this are too small to flag a sentence but would add up over long clean texts.
_WEAK_WEIGHT_THRESHOLD = 0.01

# Features with fewer occurrences than this in toxic documents would only cause overfitting.
_MIN_OCCURRENCES = 3

# Byte classes for sentence splitting: 1 = terminator, 2 = whitespace, 3 = newline.
_BYTE_CLASSES = bytes(
    (b in b".!?") + 2 * (b in b" \t\r") + 3 * (b in b"\n") for b in range(256)
)

# Non-ASCII punctuation: sentence terminators in Chinese, Japanese, Arabic and Devanagari script,
# followed by quotes, dashes, commas and spaces, which only separate words.
_SENTENCE_TERMINATORS = "。！？؟۔।"
_OTHER_PUNCTUATION = "‘’‚“”„«»‹›–—…¡¿，、：；（）「」،\u00a0\u202f\u3000"
_PUNCTUATION_REPLACEMENTS = {
    mark.encode(): replacement.rjust(len(mark.encode()))
    for marks, replacement in (
        (_SENTENCE_TERMINATORS, b"\n"),
        (_OTHER_PUNCTUATION, b" "),
    )
    for mark in marks
}
_MULTIBYTE_PUNCTUATION_PATTERN = re.compile(b"|".join(_PUNCTUATION_REPLACEMENTS))

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "sentences": pa.list_(_SENTENCE_TYPE)})


class ToxicityModel(NamedTuple):
    """A sparse model of up to 2**22 hashed features, their weights and the leak term."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 8_000,
    bytes_per_label: int = 16 << 20,
    miss_cost: float = 3.0,
    sparsity: float = 0.6,
    steps: int = 20,
) -> ToxicityModel:
    """Fit a model to ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``, with labels 0 and 1.

    Training uses a deterministic stratified sample of whole documents, capped by
    ``docs_per_label`` and ``bytes_per_label`` and reweighted to the original class distribution.
    Toxic documents are upweighted by ``miss_cost`` so that rare toxic features can still reach
    the threshold. ``sparsity`` is the L1 penalty. Raising ``steps`` far above the default overfits
    by concentrating the weight on the few features that best explain the sample.

    Null ids and null labels are ignored, and conflicting labels resolve to 1. If either class has
    no examples, the model scores every text 0.
    """
    labels_df = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("y"))
    )
    labels_df = materialize(
        labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = _sample_per_label(docs, labels_df, docs_per_label, bytes_per_label)
    is_toxic = sample["y"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), leak=0.0)
    label_counts = dict(labels_df.groupBy("y").count().collect())
    sample_weights = np.where(
        is_toxic, label_counts[1] / is_toxic.sum(), label_counts[0] / (~is_toxic).sum()
    )
    bags = _SentenceBags(text.as_py() for text in sample["text"])
    return _fit(
        bags,
        is_toxic,
        sample_weights / sample_weights.mean(),
        miss_cost,
        sparsity,
        steps,
    )


def score(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.25
) -> DataFrame:
    """Score each row's full ``text`` and add or replace the ``toxicity (score, sentences)`` column.

    ``score`` is in [0, 1]. ``sentences`` lists ``(start, end, score)`` for each sentence scoring at
    least ``sentence_threshold``, using end-exclusive code point offsets. Null or empty text has no
    sentences and is scored from the leak alone. Rows are scored independently, so duplicates get
    the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: list[bytes]) -> list[dict]:
        return _score_texts(
            texts, ToxicityModel(*broadcast_model.value), sentence_threshold
        )

    return docs.withColumn("toxicity", map_texts("text", score_batch, _RESULT_TYPE))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the original rows whose ``text`` scores below ``threshold``."""
    scored_df = score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("toxicity.score") < threshold).select("row.*")


def _sample_per_label(
    docs: DataFrame, labels_df: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample documents in id hash order, up to ``max_docs`` and ``max_bytes`` per label."""
    hashed_df = labels_df.withColumn("lot", F.xxhash64("doc_id"))
    clean_df, toxic_df = (
        hashed_df.filter(F.col("y") == y).orderBy("lot").limit(max_docs) for y in (0, 1)
    )
    texts_df = docs.select(
        "doc_id", coalesce_to_empty("text").cast("binary").alias("text")
    )
    sampled_df = materialize(
        texts_df.filter(F.length("text") <= max_bytes)
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("lot", "y")
        .agg(F.max("text").alias("text"))
    )
    hashes, y, sizes = (
        sampled_df.select("lot", "y", F.length("text")).toArrow().sort_by("lot").columns
    )
    sample_filter = F.lit(False)
    for label in (0, 1):
        label_mask = y.to_numpy() == label
        selected_hashes = hashes.to_numpy()[label_mask][
            sizes.to_numpy()[label_mask].cumsum() <= max_bytes
        ]
        if len(selected_hashes):
            sample_filter |= (F.col("y") == label) & (
                F.col("lot") <= int(selected_hashes[-1])
            )
    return sampled_df.filter(sample_filter).orderBy("lot").toArrow()


class _SentenceBags:
    """Texts represented as bags of tokenized sentences, with hashed features for each word."""

    def __init__(self, texts: Iterable[bytes]):
        token_batches, *columns = zip(
            *map(_tokenize_sentences, batch_by_size(texts, BLOCK_BYTES))
        )
        sentence_counts, self.lengths, self.starts, self.ends = map(
            np.concatenate, columns
        )
        self.size = len(sentence_counts)
        self.text_of = np.repeat(np.arange(self.size), sentence_counts)
        self.first_words = lengths_to_offsets(self.lengths)[:-1]

        tokens = pa.chunked_array(token_batches).unify_dictionaries().combine_chunks()
        self.codes = tokens.indices.to_numpy()
        self.vocabulary = tokens.dictionary
        self.word_of = self.features = np.empty(0, np.int32)

    def occurrences(self, sentence_mask: np.ndarray) -> np.ndarray:
        """Count each hashed feature's occurrences in the sentences selected by the mask."""
        word_counts = self._by_word(sentence_mask)
        feature_counts = np.zeros(1 << _FEATURE_BITS, np.float32)
        for word_ids, features in _hash_word_features(self.vocabulary):
            np.add.at(feature_counts, features, word_counts[word_ids])
        return feature_counts

    def use_features(self, selected_features: np.ndarray) -> None:
        """Store word-feature pairs for only the selected hashed features, reindexed from 0."""
        index_by_hash = np.full(1 << _FEATURE_BITS, -1, np.int32)
        index_by_hash[selected_features] = np.arange(len(selected_features))
        pairs = [np.empty((2, 0), np.int32)]
        for word_ids, features in _hash_word_features(self.vocabulary):
            indices = index_by_hash[features]
            pairs.append([word_ids[indices >= 0], indices[indices >= 0]])
        self.word_of, self.features = map(np.concatenate, zip(*pairs))

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each sentence."""
        feature_weights = weights.astype(np.float32)[self.features]
        word_weights = _sum_by_group(
            self.word_of, feature_weights, len(self.vocabulary)
        )
        return np.add.reduceat(word_weights[self.codes], self.first_words).astype(
            np.float64
        )

    def spread(self, sentence_values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum per-sentence values over the occurrences of each active feature."""
        return _sum_by_group(
            self.features, self._by_word(sentence_values)[self.word_of], num_features
        )

    def keep_features(self, feature_mask: np.ndarray) -> None:
        """Prune features excluded by the mask to speed up later iterations."""
        pair_mask = feature_mask[self.features]
        self.word_of, self.features = self.word_of[pair_mask], self.features[pair_mask]

    def hazards(
        self, evidence: np.ndarray, leak: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``-log(1 - score)`` per sentence and per text; noisy-OR is a sum in this space."""
        sentence_hazards = np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)
        return sentence_hazards, leak + np.bincount(
            self.text_of, sentence_hazards, self.size
        )

    def _by_word(self, sentence_values: np.ndarray) -> np.ndarray:
        token_values = np.repeat(sentence_values.astype(np.float32), self.lengths)
        return _sum_by_group(self.codes, token_values, len(self.vocabulary))


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    # Avoid ``bincount``, which would make 64-bit copies of both arrays.
    sums = np.zeros(num_groups, values.dtype)
    np.add.at(sums, groups, values)
    return sums


def _tokenize_sentences(texts: list[bytes]) -> tuple:
    """Return tokens, sentence counts per text, and each sentence's word count, start and end."""
    words = split_words([_normalize_punctuation(text) for text in texts])
    boundaries = _find_sentence_boundaries(words.joined)
    word_counts = np.diff(np.searchsorted(words.starts, boundaries))
    nonempty = np.flatnonzero(word_counts)
    sentence_counts = np.diff(np.searchsorted(boundaries[nonempty], words.text_starts))
    text_offsets = np.repeat(words.text_starts[:-1], sentence_counts)
    tokens = pa.DictionaryArray.from_arrays(words.codes, words.vocabulary)
    return (
        tokens,
        sentence_counts,
        word_counts[nonempty],
        boundaries[nonempty] - text_offsets,
        boundaries[nonempty + 1] - 1 - text_offsets,
    )


def _normalize_punctuation(text: bytes) -> bytes:
    """Replace non-ASCII punctuation with whitespace of the same byte length to preserve offsets."""
    return (
        text
        if text.isascii()
        else _MULTIBYTE_PUNCTUATION_PATTERN.sub(
            lambda match: _PUNCTUATION_REPLACEMENTS[match[0]], text
        )
    )


def _find_sentence_boundaries(joined: bytes) -> np.ndarray:
    """Return sentence start offsets, splitting after a newline or a terminator plus whitespace."""
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    terminators = np.flatnonzero(byte_classes == 1)
    boundaries = (
        [0],
        np.flatnonzero(byte_classes == 3) + 1,
        terminators[byte_classes[terminators + 1] == 2] + 2,
    )
    return np.sort(np.concatenate(boundaries))


def _hash_word_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of word ids and feature hashes for whole words and their n-grams."""
    for batch_start in range(0, len(vocabulary), _WORDS_AT_ONCE):
        words = vocabulary.slice(batch_start, _WORDS_AT_ONCE).to_pylist()
        padded = [
            b"<%b>" % word.decode(errors="replace").lower().encode() for word in words
        ]
        word_ids = np.arange(batch_start, batch_start + len(padded), dtype=np.int32)
        yield word_ids, _top_bits(
            np.fromiter(map(xxhash.xxh64_intdigest, padded), np.uint64)
        )
        word_bytes = np.frombuffer(b"".join(padded), np.uint8)
        byte_word_ids = np.repeat(word_ids, [len(word) for word in padded])
        for start in range(0, len(word_bytes), _LETTERS_AT_ONCE):
            chunk = slice(start, start + _LETTERS_AT_ONCE + max(_GRAM_LENGTHS))
            yield from _hash_ngrams(word_bytes[chunk], byte_word_ids[chunk])


def _hash_ngrams(
    word_bytes: np.ndarray, byte_word_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and hashes of within-word n-grams that start before the next chunk."""
    rolling_hashes = word_bytes * _MULTIPLIER
    for length in range(2, max(_GRAM_LENGTHS) + 1):
        rolling_hashes = (rolling_hashes[:-1] + word_bytes[length - 1 :]) * _MULTIPLIER
        if length in _GRAM_LENGTHS:
            is_within_word = (
                byte_word_ids[: len(rolling_hashes)] == byte_word_ids[length - 1 :]
            )
            starts = np.flatnonzero(is_within_word[:_LETTERS_AT_ONCE])
            yield byte_word_ids[starts], _top_bits(rolling_hashes[starts])


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return np.int32(hashes >> (64 - _FEATURE_BITS))


def _fit(
    bags: _SentenceBags,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    miss_cost: float,
    sparsity: float,
    steps: int,
) -> ToxicityModel:
    """Maximise the L1-penalised likelihood of the labels using multiplicative updates.

    Underpredicted toxic documents contribute the positive part of the gradient, while clean
    documents and the penalty contribute the negative part. Each step scales a weight by a damped
    ratio of the two, so it never becomes negative. The leak is a base rate, so it is fitted
    without ``miss_cost``.
    """
    features = np.flatnonzero(
        bags.occurrences(is_toxic[bags.text_of]) >= _MIN_OCCURRENCES
    )
    bags.use_features(features)
    weights, leak = np.full(len(features), 1e-3), 0.01
    clean_grad = sample_weights * ~is_toxic
    for _ in range(steps):
        evidence = bags.evidence(weights)
        slope = 1 / (1 + np.exp(-_BIAS - evidence))
        toxic_grad = (
            sample_weights
            * is_toxic
            / np.expm1(bags.hazards(evidence, leak)[1].clip(max=50))
        )
        positive_grad, negative_grad = (
            bags.spread(doc_grad[bags.text_of] * slope, len(features))
            for doc_grad in (toxic_grad, clean_grad)
        )
        weights *= (
            np.clip(miss_cost * positive_grad / (negative_grad + sparsity), 1 / 8, 8)
            ** 0.3
        )
        weights[(positive_grad == 0) | (weights < _MIN_WEIGHT)] = 0
        leak = max(_MIN_LEAK, leak * (toxic_grad.sum() / clean_grad.sum()) ** 0.3)
        bags.keep_features(weights > 0)
    feature_mask = weights > _WEAK_WEIGHT_THRESHOLD
    return ToxicityModel(features[feature_mask], weights[feature_mask], float(leak))


def _score_texts(
    texts: list[bytes], model: ToxicityModel, sentence_threshold: float
) -> list[dict]:
    bags = _SentenceBags(texts)
    bags.use_features(model.features)
    hazards = bags.hazards(bags.evidence(model.weights), model.leak)
    sentence_scores, text_scores = (-np.expm1(-hazard) for hazard in hazards)
    results = [{"score": value, "sentences": []} for value in text_scores.tolist()]
    flagged_sentences = np.flatnonzero(sentence_scores >= sentence_threshold)
    text_indices, group_starts = np.unique(
        bags.text_of[flagged_sentences], return_index=True
    )
    for text_idx, sentences in zip(
        text_indices, np.split(flagged_sentences, group_starts[1:])
    ):
        # Every byte except a UTF-8 continuation byte starts a code point.
        char_offsets = lengths_to_offsets(
            np.frombuffer(texts[text_idx], np.uint8) & 0xC0 != 0x80
        )
        spans = (
            char_offsets[bags.starts[sentences]],
            char_offsets[bags.ends[sentences]],
            sentence_scores[sentences],
        )
        results[text_idx]["sentences"] = list(
            zip(*(column.tolist() for column in spans))
        )
    return results
