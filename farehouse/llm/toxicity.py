"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Texts labelled toxic often mention an identity group, so a naive classifier learns that the term itself is toxic.
To reduce this bias, each labelled text containing an identity term is paired with counterfactuals that substitute
other terms from the same category, and any difference between their logits is penalised.

The model is a logistic regression on log-scaled word counts, word prefix counts and text length. Word and prefix
weights are non-negative, so benign text around an insult does not cancel it out.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    build_character_table,
    flat_bytes,
    flatten_code_points,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    find_true_runs,
)
from farehouse.llm.frames import (
    column,
    map_blocks,
    require_positive,
    materialize_and_free_shuffle,
    sanitize_text,
)
from farehouse.llm.hashing import SubstringHasher
from farehouse.sources.scratch import scratch_scope

# Identity terms by category. Terms within a category are interchangeable in counterfactuals.
IDENTITY_TERMS = {
    "religion": (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    "believers": (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    "orientation": (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    "origin": (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    "peoples": (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    "person": ("boy", "girl", "man", "woman"),
    "people": ("boys", "girls", "men", "women"),
    "condition": ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
}
SWAPS_PER_TEXT = 3
# Prefix lengths used as approximate stems, so different forms of a word share features.
STEM_LENGTHS = (4, 5, 6)
# Minimum likelihood-ratio statistic for a feature to be selected (significance level 0.001).
CHI_SQUARED_THRESHOLD = 10.83
# Solver settings: features added per round, descent iterations per round, and relative improvement to stop at.
MAX_NEW_FEATURES = 200
MAX_ITERATIONS = 120
CONVERGENCE_TOLERANCE = 0.005


class CountMatrix(NamedTuple):
    """A sparse document-term matrix in COO format, with the word count of each text."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words: np.ndarray


class WordVectorizer:
    """Tokenizes text into lowercase alphanumeric words and hashes each word and its prefixes."""

    def __init__(self) -> None:
        self._hasher = SubstringHasher()
        self._is_word = build_character_table(np.strings.isalnum)

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and hash of every feature occurrence, and the word count of each text."""
        lowered = pc.utf8_lower(texts)
        (code_points, offsets), (data, _) = flatten_code_points(lowered), flat_bytes(
            lowered
        )
        self._hasher.load(data)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts, ends = find_true_runs(self._is_word[code_points], offsets)
        word_offsets = np.searchsorted(starts, offsets)
        rows = [offsets_to_row_indices(word_offsets)]
        hashes = [~self._hasher.between(byte_offsets[starts], byte_offsets[ends])]
        for length in STEM_LENGTHS:
            has_stem = np.flatnonzero(ends - starts >= length)
            rows.append(rows[0][has_stem])
            hashes.append(
                self._hasher.between(
                    byte_offsets[starts[has_stem]],
                    byte_offsets[starts[has_stem] + length],
                )
            )
        return (
            np.concatenate(rows),
            np.concatenate(hashes).view(np.int64),
            np.diff(word_offsets),
        )

    def distinct(self, texts: pa.Array) -> pa.Array:
        """Return the distinct feature hashes of each text."""
        rows, hashes, _ = self.occurrences(texts)
        encoded = pa.array(hashes).dictionary_encode()
        packed_keys = np.sort((rows << 32) | encoded.indices.to_numpy())
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        return to_list_array(encoded.dictionary.take(packed_keys & 0xFFFFFFFF), offsets)

    def count(self, texts: pa.Array, features: np.ndarray) -> CountMatrix:
        """Count occurrences of the given features in each text."""
        rows, hashes, word_counts = self.occurrences(texts)
        columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        packed_keys, counts = np.unique(
            (rows[columns >= 0] << 32) | columns[columns >= 0], return_counts=True
        )
        return CountMatrix(
            packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, word_counts
        )


def make_identity_swapper(
    identity_terms: Mapping[str, Sequence[str]],
) -> Callable[[str], list[str]]:
    """Build a function that returns copies of a text with all identity terms swapped, or ``[]`` if it has none."""
    substitutes = {
        term.lower(): [other for other in group if other != term]
        for group in identity_terms.values()
        for term in group
    }
    pattern = re.compile(
        rf"\b(?:{'|'.join(re.escape(term) for term in substitutes if substitutes[term]) or '(?!)'})\b"
    )

    def generate_counterfactuals(text: str) -> list[str]:
        if not pattern.search(text := text.lower()):
            return []
        seed = xxhash.xxh32_intdigest(text.encode())
        return [
            pattern.sub(
                lambda match, i=i: substitutes[match[0]][
                    i % len(substitutes[match[0]])
                ],
                text,
            )
            for i in range(seed, seed + SWAPS_PER_TEXT)
        ]

    return generate_counterfactuals


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Design(NamedTuple):
    """A sparse design matrix. Weight vectors hold the feature weights, then the length weight, then the bias."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    features: int

    @classmethod
    def of(cls, matrix: CountMatrix, features: int) -> "Design":
        """Build a design matrix by log-scaling the feature counts and text lengths."""
        log_lengths = np.log10((1 + matrix.words) / 100)
        return cls(
            matrix.rows,
            matrix.columns,
            np.log2(1 + matrix.counts),
            log_lengths,
            features,
        )

    def only(self, feature_mask: np.ndarray) -> "Design":
        """Return the design matrix restricted to the features selected by ``feature_mask``."""
        indices = np.flatnonzero(feature_mask[self.columns])
        columns = (np.cumsum(feature_mask) - 1)[self.columns[indices]]
        return Design(
            self.rows[indices],
            columns,
            self.values[indices],
            self.lengths,
            np.count_nonzero(feature_mask),
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logit of each text."""
        weighted_sums = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.lengths)
        )
        return weighted_sums + weights[-2] * self.lengths + weights[-1]

    def gradient(self, logit_grad: np.ndarray, power: int = 1) -> np.ndarray:
        """Backpropagate a gradient from the logits to the weights. Use ``power=2`` for the Hessian diagonal."""
        feature_grad = np.bincount(
            self.columns, self.values**power * logit_grad[self.rows], self.features
        )
        return np.append(
            feature_grad, [logit_grad @ self.lengths**power, logit_grad.sum()]
        )


class Objective(NamedTuple):
    """Log loss with logit pairing and elastic net penalties.

    Text i is a labelled example if ``original[i] == i``; otherwise it is a counterfactual of text ``original[i]``.
    """

    toxic: np.ndarray
    original: np.ndarray
    pairing: float
    l1: float
    l2: float

    def _smooth_part(
        self, design: Design, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient, excluding the L1 term."""
        logits = design.logits(weights)
        is_labelled = self.original == np.arange(len(self.original))
        logit_diff = logits - logits[self.original]
        penalty = (
            self.pairing * logit_diff @ logit_diff + self.l2 * weights @ weights
        ) / 2
        loss = is_labelled @ (np.logaddexp(0, logits) - self.toxic * logits) + penalty
        pairing_grad = self.pairing * (
            logit_diff - np.bincount(self.original, logit_diff, len(logit_diff))
        )
        return (
            loss,
            design.gradient(
                is_labelled * (_sigmoid(logits) - self.toxic) + pairing_grad
            )
            + self.l2 * weights,
        )

    def _descend(
        self, design: Design, weights: np.ndarray, curvature: np.ndarray
    ) -> np.ndarray:
        """Run accelerated proximal gradient descent with backtracking line search."""
        is_feature = np.arange(len(weights)) < design.features
        lookahead = weights
        step_size = 4.0
        for i in range(MAX_ITERATIONS):
            loss, gradient = self._smooth_part(design, lookahead)
            while True:
                candidate = (
                    lookahead
                    - step_size * (gradient + self.l1 * is_feature) / curvature
                )
                candidate[is_feature & (candidate < 0)] = 0
                delta = candidate - lookahead
                upper_bound = (
                    loss + gradient @ delta + curvature @ delta**2 / (2 * step_size)
                )
                if self._smooth_part(design, candidate)[0] <= upper_bound + 1e-9:
                    break
                step_size /= 2
            weights, lookahead, step_size = (
                candidate,
                candidate + i / (i + 3) * (candidate - weights),
                step_size * 1.05,
            )
        return weights

    def minimise(self, design: Design) -> np.ndarray:
        """Return the weights that minimise the objective, using an active-set method.

        The solution is sparse, so each round optimises only the non-zero weights and the most promising candidates.
        """
        curvature = design.gradient(np.ones(len(self.original)), 2) + 1
        weights = np.zeros(len(curvature))
        best_loss = np.inf
        while True:
            loss, gradient = self._smooth_part(design, weights)
            if (loss := loss + self.l1 * weights[:-2].sum()) >= best_loss * (
                1 - CONVERGENCE_TOLERANCE
            ):
                return weights
            best_loss = loss
            is_active = np.append(weights[:-2] > 0, [True, True])
            is_active[
                np.argsort(((gradient + self.l1) / np.sqrt(curvature))[:-2])[
                    :MAX_NEW_FEATURES
                ]
            ] = True
            weights[is_active] = self._descend(
                design.only(is_active[:-2]), weights[is_active], curvature[is_active]
            )


def _select_significant_features(labelled_df: DataFrame) -> np.ndarray:
    """Return the features that occur significantly more often in toxic texts, according to a G-test."""
    num_texts, num_toxic = labelled_df.selectExpr("count(*)", "count_if(toxic)").first()
    features = map_blocks(
        F.col("text"), lambda: WordVectorizer().distinct, "array<long>"
    )
    doc_freqs = labelled_df.select(
        "toxic", F.explode(features).alias("feature")
    ).groupBy("feature")
    doc_freqs = doc_freqs.agg(
        F.expr("double(count(*)) AS n"), F.expr("double(count_if(toxic)) AS t")
    )

    def sum_x_log_x(*counts: str | int) -> str:
        return (
            "("
            + " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)
            + ")"
        )

    cell_terms = sum_x_log_x(
        "t", "n - t", f"{num_toxic} - t", f"{num_texts - num_toxic} - n + t", num_texts
    )
    marginal_terms = sum_x_log_x(
        "n", f"{num_texts} - n", num_toxic, num_texts - num_toxic
    )
    significant_df = doc_freqs.filter(
        f"t * {num_texts} > n * {num_toxic} AND 2 * ({cell_terms} - {marginal_terms}) >= {CHI_SQUARED_THRESHOLD}"
    )
    return np.sort(significant_df.select("feature").toArrow()["feature"].to_numpy())


def _count_with_swaps(
    labelled_df: DataFrame,
    features: np.ndarray,
    identity_terms: Mapping[str, Sequence[str]],
) -> pa.Table:
    """Count features in the ``versions`` of each labelled text: the original first, then its counterfactuals."""

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        vectorizer = WordVectorizer()
        generate_counterfactuals = make_identity_swapper(identity_terms)

        def count_features(texts: pa.Array) -> pa.Array:
            versions = pa.array(
                [[text, *generate_counterfactuals(text)] for text in texts.to_pylist()]
            )
            matrix = vectorizer.count(versions.values, features)
            offsets = np.searchsorted(matrix.rows, np.arange(len(matrix.words) + 1))
            fields = [
                to_list_array(values.astype(np.int32), offsets)
                for values in (matrix.columns, matrix.counts)
            ]
            version_counts = pa.StructArray.from_arrays(
                [*fields, matrix.words], ["columns", "counts", "words"]
            )
            return to_list_array(version_counts, versions.offsets)

        return count_features

    version_schema = "struct<columns: array<int>, counts: array<int>, words: long>"
    versions = map_blocks(
        F.col("text"), make_counter, f"array<{version_schema}>"
    ).alias("versions")
    return (
        labelled_df.select("toxic", F.xxhash64("text").alias("lot"), versions)
        .toArrow()
        .sort_by("lot")
    )


def _make_scorer(
    features: np.ndarray, weights: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    vectorizer = WordVectorizer()
    return lambda texts: pa.array(
        _sigmoid(
            Design.of(vectorizer.count(texts, features), len(features)).logits(weights)
        )
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model.

    ``features`` holds the selected feature hashes. ``weights`` holds their weights, then the length weight and bias.
    """

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled_rows: int = 30_000,
        pairing: float = 1.0,
        l1: float = 0.3,
        l2: float = 0.1,
        identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityClassifier":
        """Train on the full text of up to ``max_labelled_rows`` labelled rows, sampled by a hash of their id.

        ``pairing`` weights the squared logit difference between a text and each counterfactual. Any non-zero label
        means toxic. Rows with a null id or label are ignored, and examples are deduplicated by text and label.
        With no labelled examples, the model scores every text as 0.
        """
        require_positive(max_labelled_rows=max_labelled_rows, l2=l2)
        labels = labels.select(
            column(id_col).alias("id"), column(label_col).cast("boolean").alias("toxic")
        )
        sample_df = (
            labels.dropna()
            .orderBy(F.xxhash64("id"), "toxic")
            .limit(max_labelled_rows)
            .distinct()
        )
        texts_df = docs.select(
            column(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        with scratch_scope(docs.sparkSession):
            labelled_df = materialize_and_free_shuffle(
                texts_df.join(F.broadcast(sample_df), "id")
                .select("text", "toxic")
                .distinct()
            )
            if labelled_df.isEmpty():
                return cls(np.zeros(0, np.int64), np.array([0, -np.inf]))
            features = _select_significant_features(labelled_df)
            examples = _count_with_swaps(labelled_df, features, identity_terms)
        versions = pc.list_flatten(examples["versions"]).combine_chunks()
        offsets = lengths_to_offsets(
            pc.list_value_length(examples["versions"]).to_numpy()
        )
        columns, counts, word_counts = versions.flatten()
        fields = (
            pc.list_parent_indices(columns),
            columns.flatten(),
            counts.flatten(),
            word_counts,
        )
        matrix = CountMatrix(*(field.to_numpy() for field in fields))
        is_toxic = examples["toxic"].to_numpy()[offsets_to_row_indices(offsets)]
        weights = Objective(
            is_toxic, offsets[offsets_to_row_indices(offsets)], pairing, l1, l2
        ).minimise(Design.of(matrix, len(features)))
        nonzero_indices = np.flatnonzero(weights[:-2])
        return cls(
            features[nonzero_indices], np.append(weights[nonzero_indices], weights[-2:])
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its full content. Null is treated as empty."""
        return map_blocks(
            sanitize_text(text),
            partial(_make_scorer, self.features, self.weights),
            "double",
        )
