"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled texts. The weights are trained on a bounded sample using
follow-the-regularised-leader with elastic-net penalties (FTRL-Proximal; McMahan et al., 2013), which leaves most of
them at zero. A fifth of the sample is held out to calibrate the probabilities by temperature scaling.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    block_slices,
    build_character_table,
    flatten_code_points,
    to_list_array,
    offsets_to_row_indices,
    run_offsets,
)
from farehouse.llm.frames import (
    column,
    map_blocks,
    require_positive,
    materialize_and_free_shuffle,
    sanitize_text,
)
from farehouse.sources.scratch import create_local_df, release

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# The other 14 bits of a packed 32-bit key hold the row index; a block never has more than 2**14 texts.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CALIBRATION_INTERVAL = 5
# Training cycles through the sample until it has made at least this many updates.
MIN_UPDATES = 6000
TEMPERATURES = np.geomspace(0.05, 20, 121)


class SparseVectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class NgramVectorizer:
    """Counts hashed character n-grams after lowercasing and collapsing each run of non-letters to one space."""

    def __init__(self) -> None:
        self._is_letter = build_character_table(np.strings.isalpha)

    def counts(self, texts: pa.Array) -> SparseVectors:
        """Return n-gram counts for one block of texts. Texts without letters produce empty vectors."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        code_points, offsets = flatten_code_points(padded)
        is_letter = self._is_letter[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
        symbols = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
        )[keep_mask]
        keys = []
        hashes = np.zeros(len(symbols) + 1, np.uint32)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + symbols[shift:]
            ) * HASH_MULTIPLIER
            keys.append(
                (row_bits[shift:] | (hashes >> (32 - FEATURE_BITS)))[
                    row_bits[shift:] == row_bits[: len(hashes)]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        row_offsets = np.searchsorted(
            keys >> FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
        )
        return SparseVectors(
            (keys & (NUM_FEATURES - 1)).astype(np.int32), np.diff(runs), row_offsets
        )

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors with sublinear term frequency (1 + log count)."""
        features, counts, offsets = self.counts(texts)
        values = (1 + np.log(counts)) * idf[features]
        row_indices = offsets_to_row_indices(offsets)
        return SparseVectors(
            features,
            (
                values / np.sqrt(np.bincount(row_indices, values**2))[row_indices]
            ).astype(np.float32),
            offsets,
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


class FtrlOptimizer:
    """FTRL-Proximal for softmax regression. Weights are computed in closed form from accumulated gradients."""

    def __init__(
        self, features: int, classes: int, rate: float, l1: float, l2: float
    ) -> None:
        self._pulls, self._squares = np.zeros((2, features, classes))
        self._rate, self._l1, self._l2 = rate, l1, l2

    def _solve(self, linear_terms: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (np.clip(linear_terms, -self._l1, self._l1) - linear_terms) / (
            (1 + grad_norms) / self._rate + self._l2
        )

    def weights(self) -> np.ndarray:
        """Return one row of weights per feature. Each is zero until its accumulated gradient exceeds the L1 penalty."""
        return self._solve(self._pulls, np.sqrt(self._squares))

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the accumulators with one training example."""
        linear_terms = self._pulls.take(features, axis=0)
        squared_grads = self._squares.take(features, axis=0)
        weights = self._solve(linear_terms, grad_norms := np.sqrt(squared_grads))
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = values[:, None] * errors
        self._squares[features] = squared_grads = squared_grads + gradient**2
        self._pulls[features] = (
            linear_terms
            + gradient
            - (np.sqrt(squared_grads) - grad_norms) / self._rate * weights
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy, or 1 with no examples or fewer than two classes.

    As in Platt scaling, the n labels are smoothed to (n + 1) / (n + 2) so perfect predictions do not drive it to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + 2) / (num_classes - 1))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (num_examples + 2)
    return float(
        max(
            TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer = NgramVectorizer()
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for block in block_slices(batch["text"]):
                np.add.at(
                    doc_freqs, vectorizer.counts(batch["text"][block]).features, 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    feature_counts = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    feature_counts = (
        feature_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts[
        "holders"
    ].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    labelled_df: DataFrame, lang_counts: dict[str, int], limit: int, idf: np.ndarray
) -> list[tuple]:
    """Sample up to ``limit`` distinct texts as (features, values, label), balanced by language where data allows."""

    def init_task() -> Callable[[pa.Array], pa.Array]:
        vectorizer = NgramVectorizer()

        def vectorize(texts: pa.Array) -> pa.Array:
            features, values, offsets = vectorizer.tf_idf(texts, idf)
            fields = [to_list_array(features, offsets), to_list_array(values, offsets)]
            return pa.StructArray.from_arrays(fields, ["features", "values"])

        return vectorize

    # The "lot" column approximates a text's rank in a random ordering of its language's texts.
    lang_lookup = [
        (lang, label, lang_counts[lang])
        for label, lang in enumerate(sorted(lang_counts))
    ]
    lang_lookup = create_local_df(
        labelled_df.sparkSession,
        lang_lookup,
        {"lang": "string", "label": "int", "size": "long"},
    )
    sample_key = "(xxhash64(text) / pow(2, 64) + 0.5) * size AS lot"
    candidates_df = labelled_df.join(F.broadcast(lang_lookup), "lang").selectExpr(
        sample_key, "label", "text"
    )
    candidates_df = materialize_and_free_shuffle(
        candidates_df.filter(F.col("lot") <= limit / len(lang_counts)).distinct()
    )
    sample_keys_df = (
        candidates_df.select("lot", "label").orderBy("lot", "label").limit(limit)
    )
    vector = map_blocks(
        F.col("text"), init_task, "features array<int>, values array<float>"
    )
    sample = candidates_df.join(
        F.broadcast(sample_keys_df), ["lot", "label"], "left_semi"
    ).withColumn("vector", vector)
    sample = sample.selectExpr(
        "vector.*", "label", "xxhash64(lot, label) AS turn"
    ).toArrow()
    release(candidates_df)
    examples = [
        (features.values.to_numpy(), values.values.to_numpy(), label)
        for features, values, label in zip(
            sample["features"],
            sample["values"],
            sample["label"].to_pylist(),
            strict=True,
        )
    ]
    return [
        examples[index]
        for index in np.argsort(sample["turn"].to_numpy())
        if len(examples[index][0])
    ]


def _make_predictor(
    languages: list[str],
    idf: np.ndarray,
    weighted: np.ndarray,
    weights: np.ndarray,
    temperature: float,
) -> Callable[[pa.Array], pa.Array]:
    vectorizer = NgramVectorizer()
    feature_to_row = np.full(NUM_FEATURES, -1, np.int32)
    feature_to_row[weighted] = np.arange(len(weighted))
    class_names = np.array([*languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> pa.Array:
        features, values, offsets = vectorizer.tf_idf(texts, idf)
        active = np.flatnonzero(feature_to_row[features] >= 0)
        row_indices, features, values = (
            offsets_to_row_indices(offsets)[active],
            feature_to_row[features[active]],
            values[active],
        )
        logits = np.stack(
            [
                np.bincount(row_indices, values * coefs[features], len(texts))
                for coefs in weights.T
            ],
            1,
        )
        langs = class_names[np.where(np.diff(offsets) > 0, logits.argmax(axis=1), -1)]
        scores = np.exp(_log_softmax(logits / temperature).max(axis=1)) * (
            langs != UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    return predict


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted classifier over ``languages``, with ``idf`` for all features and ``weights`` for active ``features``."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_labelled_rows: int = 8000,
        rate: float = 10.0,
        l1: float = 0.02,
        l2: float = 0.01,
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageIdentifier":
        """Fit the IDF on all rows with a non-null label, and the weights on up to ``max_labelled_rows`` of them.

        The sample is selected by text hash, balanced across languages, and deduplicated.
        Without any labelled text, the model always predicts ``und``.
        """
        require_positive(max_labelled_rows=max_labelled_rows, rate=rate)
        lang = column(label_col).cast("string").alias("lang")
        labelled_df = docs.select(sanitize_text(text_col).alias("text"), lang).filter(
            "lang IS NOT NULL"
        )
        lang_counts = dict(
            labelled_df.groupBy("lang").count().limit(max_labelled_rows + 1).collect()
        )
        if len(lang_counts) > max_labelled_rows:
            raise ValueError(
                f"{label_col} has more values than the {max_labelled_rows} rows to learn them from"
            )
        idf = _compute_idf(labelled_df, sum(lang_counts.values()))
        examples = (
            _sample_by_language(labelled_df, lang_counts, max_labelled_rows, idf)
            if lang_counts
            else []
        )
        languages = sorted(lang_counts) if examples else [UNDETERMINED]
        train_set = []
        holdout_set = []
        label_counts = Counter()
        is_observed = np.zeros(NUM_FEATURES, bool)
        for features, values, label in examples:
            label_counts[label] += 1
            is_observed[features] = True
            (
                train_set if label_counts[label] % CALIBRATION_INTERVAL else holdout_set
            ).append((features, values, label))
        feature_to_row = np.cumsum(is_observed) - 1
        optimizer = FtrlOptimizer(is_observed.sum(), len(languages), rate, l1, l2)
        for features, values, label in islice(
            cycle(train_set), max(len(train_set), MIN_UPDATES)
        ):
            optimizer.learn(feature_to_row[features], values, label)
        weights = optimizer.weights()
        logits = [
            values @ weights[feature_to_row[features]]
            for features, values, _ in holdout_set
        ]
        logits = np.reshape(logits, (-1, len(languages)))
        temperature = fit_temperature(
            logits, np.array([label for *_, label in holdout_set])
        )
        is_active = weights.any(axis=1)
        return cls(
            languages,
            idf,
            np.flatnonzero(is_observed)[is_active],
            weights[is_active],
            temperature,
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` for the whole text and its probability as ``score``.

        Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with a score of 0.
        """
        predictor_factory = partial(
            _make_predictor,
            self.languages,
            self.idf,
            self.features,
            self.weights,
            self.temperature,
        )
        return map_blocks(
            sanitize_text(text), predictor_factory, "lang string, score double"
        )
