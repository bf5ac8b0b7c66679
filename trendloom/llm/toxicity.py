"""Toxicity classification by compression distance, comparing a toxic and a non-toxic zstandard dictionary.

Each word is compressed as two terms, the 8-byte hashes of its stem and of the full word. This prevents accidental
substring matches while still matching unseen forms of a known word. Toxic documents consist mostly of ordinary words,
so dictionaries trained on the raw documents barely differ. Each dictionary is therefore built from the discriminative
terms of its class, followed by the most common terms overall.

A window's saving is its compressed length under the non-toxic (`ordinary`) dictionary minus that under the toxic one.
A text's evidence is the maximum subarray sum of (saving - threshold) over its windows, so one toxic passage counts
regardless of document length. The threshold and the logistic curve from evidence to probability are calibrated on
the out-of-fold savings of all labelled rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import (
    list_array,
    lengths_to_offsets,
    sliced_udf,
    split_into_slices,
    to_strings,
)
from trendloom.llm.words import CaseFoldedTexts, mix_uint64
from trendloom.operators.joins import lookup_join
from trendloom.workspace import checkpoint_with_totals, materialize

WINDOW_WORDS = 64
DISCRIMINATIVE_TERMS = 8_192
COMMON_TERMS = 128
NUM_FOLDS = 4
# A term is discriminative for a class if it is this many times as frequent there, by a significant margin.
DISCRIMINATIVE_RATIO = 20
SIGNIFICANCE_LEVEL = 0.005
# Candidate thresholds for calibration, in bytes saved per window.
WINDOW_THRESHOLDS = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 13.0, 21.0)
REJECT_SCORE = 0.3

_COMPRESSION_LEVEL = 5
_WORD_BYTES = 16
# zstandard finds no match at either end of a dictionary, and leaves a window uncompressed unless it saves enough bytes.
_DICTIONARY_MARGIN = b"\x01" * 8
_WINDOW_FILLER = bytes(48)
_BUCKET_BYTES = 4 << 20
# Hashing needs about 50 bytes of working memory per character.
_BATCH_BYTES = 1 << 18
_MAX_EVIDENCE = 255.0
# Without labelled rows the regression keeps these prior weights, which classify nothing as toxic.
_PRIOR_WEIGHTS, _PRIOR_STRENGTH = (-3.0, 0.0), 0.1


@dataclass(frozen=True)
class DictionaryPair:
    """The raw content of the non-toxic and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes
    window_words: int = WINDOW_WORDS

    def savings(self, texts: pa.Array) -> pa.ListArray:
        """Return the bytes that the toxic dictionary saves over the non-toxic one for each window of each text."""
        word_hashes, offsets = CaseFoldedTexts(to_strings(texts)).word_hashes()
        data = word_hashes.astype("<u8").tobytes()
        window_bytes = self.window_words * _WORD_BYTES
        windows = [
            data[start : min(start + window_bytes, text_end)] + _WINDOW_FILLER
            for text_start, text_end in pairwise((offsets * _WORD_BYTES).tolist())
            for start in range(text_start, text_end, window_bytes)
        ]
        non_toxic_lengths, toxic_lengths = (
            self._lengths(content, windows) for content in (self.ordinary, self.toxic)
        )
        return list_array(
            non_toxic_lengths - toxic_lengths,
            lengths_to_offsets(-(-np.diff(offsets) // self.window_words)),
        )

    def _lengths(self, dict_content: bytes, windows: list[bytes]) -> np.ndarray:
        size_hints = {
            "source_size": self.window_words * _WORD_BYTES,
            "dict_size": max(len(self.ordinary), len(self.toxic)),
        }
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                dict_content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                _COMPRESSION_LEVEL, **size_hints
            ),
        )
        return np.fromiter(map(len, map(compressor.compress, windows)), np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A dictionary pair, the savings threshold above which a window counts as evidence, and logistic coefficients."""

    dictionaries: DictionaryPair
    window_threshold: float
    intercept: float
    slope: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. A null or empty text is scored with zero evidence."""
        savings = sliced_udf(self.dictionaries.savings, "array<int>", _BATCH_BYTES)(
            text
        )
        evidence = _compute_evidence(savings, F.lit(self.window_threshold))
        return 1 / (1 + F.exp(-self.intercept - self.slope * evidence))


def train_toxicity_model(
    examples: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_terms: int = DISCRIMINATIVE_TERMS,
) -> ToxicityModel:
    """Train and calibrate a model on all (doc_id, text, toxic) rows, where `toxic` is 0 or 1.

    doc_id is only used to assign folds, and may be null or duplicated. Identical texts with different ids count once
    per label. Unlabelled rows are skipped, null texts are treated as empty, and other columns are ignored. Only the
    `max_terms` most frequent discriminative terms, a few common terms and a small histogram are collected to the
    driver. With empty input the model classifies nothing as toxic, and with a single class it predicts that class.
    """
    labelled = _deduplicate_examples(examples).withColumn(
        "fold", F.pmod("draw", F.lit(NUM_FOLDS))
    )
    *out_of_fold_dictionaries, final_dictionaries = _train_dictionaries(
        labelled, window_words, max_terms
    )
    return ToxicityModel(
        final_dictionaries, *_calibrate(labelled, out_of_fold_dictionaries)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_score: float = REJECT_SCORE
) -> DataFrame:
    """Keep rows whose text scores below `reject_score`, preserving all columns and duplicates. Does not shuffle."""
    return docs.filter(model.score("text") < reject_score)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate labelled rows into (text, bytes, toxic) plus a pseudo-random `draw`. Only hashes are aggregated."""
    toxic = F.col("toxic").cast("boolean")
    hashes = [
        F.xxhash64("doc_id", "text").alias("draw"),
        F.xxhash64(toxic, "text").alias("content"),
    ]
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + _WORD_BYTES).alias("bytes")
    labelled = materialize(
        examples.filter(toxic.isNotNull()).select("text", size, toxic, *hashes)
    )
    content_groups = labelled.groupBy("content").agg(
        F.min("draw").alias("kept"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        labelled, content_groups.filter("copies > 1"), "content", "draw"
    )
    return joined.filter("kept IS NULL OR draw = kept").select(
        "text", "bytes", "toxic", "draw"
    )


def _train_dictionaries(
    labelled: DataFrame, window_words: int, max_terms: int
) -> list[DictionaryPair]:
    """Return one dictionary pair per held-out fold, followed by a pair trained on all folds."""
    num_buckets = NUM_FOLDS * ceil(
        (labelled.agg(F.sum("bytes")).first()[0] or 1) / (NUM_FOLDS * _BUCKET_BYTES)
    )
    bucketed = labelled.withColumn(
        "bucket", F.pmod("draw", F.lit(num_buckets))
    ).groupBy("bucket")
    bucket_counts = bucketed.applyInArrow(
        _count_term_contexts, "term bigint, uses bigint, toxic boolean, fold bigint"
    )

    def sum_training_counts(class_filter: Column) -> Column:
        folds = range(NUM_FOLDS + 1)
        return F.array(
            *(
                F.sum(
                    F.when(
                        class_filter & (F.col("fold") != held_out), F.col("uses")
                    ).otherwise(0)
                )
                for held_out in folds
            )
        )

    term_counts = bucket_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"),
        sum_training_counts(F.col("toxic")).alias("in_toxic"),
        sum_training_counts(~F.col("toxic")).alias("in_ordinary"),
    )
    term_counts, (total_count, total_toxic_count) = checkpoint_with_totals(
        term_counts.filter("uses > 1"),
        F.sum("uses"),
        F.sum(F.col("in_toxic")[NUM_FOLDS]),
    )
    toxic_prior = ((total_toxic_count or 0) + 1) / ((total_count or 0) + 2)

    def classify_term(toxic_count: Column, non_toxic_count: Column) -> Column:
        is_toxic = _is_discriminative(toxic_count, non_toxic_count, toxic_prior)
        return F.when(is_toxic, True).when(
            _is_discriminative(non_toxic_count, toxic_count, 1 - toxic_prior), False
        )

    classified = term_counts.select(
        "term",
        "uses",
        F.zip_with("in_toxic", "in_ordinary", classify_term).alias("verdicts"),
    )
    is_discriminative = F.exists("verdicts", lambda value: value.isNotNull())
    discriminative = (
        classified.filter(is_discriminative)
        .orderBy(F.desc("uses"), "term")
        .limit(max_terms)
        .collect()
    )
    common = (
        classified.filter(~is_discriminative)
        .orderBy(F.desc("uses"), "term")
        .limit(COMMON_TERMS)
        .collect()
    )

    def build_dictionary(held_out: int, toxic: bool) -> bytes:
        # Matches near the end of a dictionary are the cheapest to encode, so the most frequent terms go last.
        terms = [
            row.term
            for row in (
                *common,
                *(row for row in discriminative if row.verdicts[held_out] is toxic),
            )
        ]
        return (
            _DICTIONARY_MARGIN
            + np.array(terms[::-1], "<i8").tobytes()
            + _DICTIONARY_MARGIN
        )

    return [
        DictionaryPair(
            build_dictionary(held_out, False),
            build_dictionary(held_out, True),
            window_words,
        )
        for held_out in range(NUM_FOLDS + 1)
    ]


def _count_term_contexts(bucket: pa.Table) -> pa.Table:
    """Count the distinct contexts of each term in one bucket, per class.

    A bucket is a few megabytes of random documents from one fold. Near-duplicates and repeated passages count once
    per bucket, so they cannot make common words look discriminative.
    """
    count_tables = []
    for toxic in pc.unique(bucket["toxic"]).to_pylist():
        chunks = bucket["text"].filter(pc.equal(bucket["toxic"], toxic)).chunks
        hashes = np.vstack(
            [
                _hash_word_contexts(texts[part])
                for texts in chunks
                for part in split_into_slices(texts, _BATCH_BYTES)
            ]
        )
        terms, counts = np.unique(
            hashes[np.unique(hashes[:, 2], return_index=True)[1], :2],
            return_counts=True,
        )
        labels = {
            "toxic": np.full(len(terms), toxic),
            "fold": np.full(len(terms), bucket["fold"][0].as_py()),
        }
        count_tables.append(
            pa.table({"term": terms.view(np.int64), "uses": counts} | labels)
        )
    return pa.concat_tables(count_tables)


def _hash_word_contexts(texts: pa.Array) -> np.ndarray:
    """Return one row per word: its two terms and a hash of the word with its neighbours in the same text."""
    terms, offsets = CaseFoldedTexts(to_strings(texts)).word_hashes()
    word_hashes = terms[:, 1]
    is_first_word = np.isin(np.arange(len(word_hashes)), offsets)
    prev_hashes = np.where(is_first_word, 0, np.roll(word_hashes, 1))
    next_hashes = np.roll(np.where(is_first_word, 0, word_hashes), -1)
    return np.column_stack(
        [terms, mix_uint64(mix_uint64(prev_hashes) + word_hashes) + next_hashes]
    )


def _is_discriminative(
    class_count: Column, other_count: Column, class_prior: float
) -> Column:
    min_significant_count = log(SIGNIFICANCE_LEVEL) / log(class_prior)
    return class_count >= min_significant_count + other_count * (
        DISCRIMINATIVE_RATIO * class_prior / (1 - class_prior)
    )


def _calibrate(
    labelled: DataFrame, without_fold: Sequence[DictionaryPair]
) -> tuple[float, float, float]:
    """Return the window threshold with the lowest logistic loss, along with its fitted intercept and slope."""
    histogram = (
        labelled.mapInArrow(
            partial(_compute_out_of_fold_savings, without_fold=without_fold),
            "toxic boolean, savings array<int>",
        )
        .withColumn("threshold", F.explode(F.lit(list(WINDOW_THRESHOLDS))))
        .groupBy("threshold", _compute_evidence(F.col("savings"), F.col("threshold")))
        .agg(F.count("*"), F.count_if("toxic"))
    )
    bins = np.array(sorted(histogram.collect()), float).reshape(-1, 4)
    fits = {
        threshold: _fit_logistic_regression(*bins[bins[:, 0] == threshold, 1:].T)
        for threshold in WINDOW_THRESHOLDS
    }
    threshold = min(fits, key=fits.get)
    _, intercept, slope = fits[threshold]
    return threshold, intercept, slope


def _compute_out_of_fold_savings(
    batches: Iterable[pa.RecordBatch], without_fold: Sequence[DictionaryPair]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, dictionaries in enumerate(without_fold):
            fold_rows = batch.filter(pc.equal(batch["fold"], fold))
            for part in split_into_slices(fold_rows["text"], _BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "toxic": fold_rows["toxic"][part],
                        "savings": dictionaries.savings(fold_rows["text"][part]),
                    }
                )


def _compute_evidence(savings: Column, threshold: Column) -> Column:
    """Return the maximum subarray sum of (saving - threshold), in words.

    The result is rounded and capped to keep the calibration histogram small.
    """

    def update_max_sum(acc: Column, saving: Column) -> Column:
        current_sum = F.greatest(acc["run"] + saving - threshold, F.lit(0.0))
        return F.struct(
            current_sum.alias("run"), F.greatest(acc["best"], current_sum).alias("best")
        )

    max_sum = F.aggregate(
        savings,
        F.struct(F.lit(0.0).alias("run"), F.lit(0.0).alias("best")),
        update_max_sum,
    )["best"]
    return F.round(F.least(max_sum, F.lit(_MAX_EVIDENCE))) / _WORD_BYTES


def _fit_logistic_regression(
    evidence: np.ndarray, counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression to a histogram with damped Newton steps, and return (loss, intercept, slope)."""
    features = np.stack([np.ones_like(evidence), evidence], axis=1)
    prior = np.array(_PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + _PRIOR_STRENGTH / 2 * np.sum((weights - prior) ** 2)
        )

    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * probs - toxic_counts) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-6 and loss(weights - step) >= loss(weights):
            step /= 2
        weights = weights - step
    return loss(weights), *weights.tolist()
