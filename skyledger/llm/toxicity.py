"""Toxicity scores from a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model over words, word prefixes, punctuation and the predicted probabilities of preceding
categories. Training uses out-of-fold probabilities, so later models weight earlier predictions according to their
reliability on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col

from skyledger.llm.arrays import (
    HashIndex,
    flatten_lists,
    to_list_column,
    offsets_to_row_indices,
    unique_per_row,
    splitmix64,
)
from skyledger.llm.corpus import sample_labelled_docs
from skyledger.llm.lasso import fit_lasso_logistic, sigmoid
from skyledger.llm.tasks import Columns, map_texts, to_struct_column, make_text_udf
from skyledger.llm.words import LOW_BYTE_MASKS, Words
from skyledger.session import materialize

# Word prefixes of these byte lengths are also terms, so a stem matches regardless of its suffix.
STEM_BYTES = (4, 5, 6, 7)
# A term that occurs once in a text of this many words has a feature value of 0.5.
TYPICAL_WORDS = 256
# Feature selection threshold: a model uses only terms with at least this z-score on its own training rows.
MIN_Z_SCORE = 3.5


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """A fitted classifier chain.

    ``links`` has one ``(intercept, weights)`` pair per category. The weights for ``terms`` come first, followed by
    those for the preceding categories' probabilities.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[tuple[float, np.ndarray], ...]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return a struct of per-category probabilities for each text."""
        rows, columns, values = _compute_term_features(HashIndex(self.terms), texts)
        chain_probs = np.zeros((len(texts), 0))
        for intercept, weights in self.links:
            margins = (
                np.bincount(rows, values * weights[columns], len(texts))
                + chain_probs @ weights[len(self.terms) :]
            )
            chain_probs = np.column_stack([chain_probs, sigmoid(intercept + margins)])
        return to_struct_column(dict(zip(self.categories, chain_probs.T)))


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = 12_000,
    max_terms: int = 1000,
    num_folds: int = 3,
    penalty: float = 0.3,
) -> ClassifierChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in the given order.

    Training uses at most ``max_training_rows`` rows (see ``sample_labelled_docs``). Spark counts all terms in the
    sample and selects the ``max_terms`` most predictive, split evenly across categories. Only the sample's feature
    values for those terms are collected to the driver.
    """
    sample_df = materialize(
        sample_labelled_docs(docs, labels, categories, max_training_rows)
    )
    terms = _select_top_terms(sample_df, len(categories), max_terms)
    schema = "doc_id long, labels array<int>, columns array<int>, values array<float>"
    table = (
        map_texts(sample_df, partial(_to_sparse_rows, terms), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    columns, offsets = flatten_lists(table["columns"].combine_chunks())
    features = np.zeros((len(table), len(terms)), np.float32)
    features[offsets_to_row_indices(offsets), columns.to_numpy()] = (
        table["values"].combine_chunks().flatten()
    )
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
    )
    fold_ids = splitmix64(table["doc_id"].to_numpy().view(np.uint64)) % num_folds

    links = fit_links(features, targets, fold_ids, penalty)
    unused = np.flatnonzero(
        ~np.any([weights[: len(terms)] for _, weights in links], axis=0)
    )
    links = tuple(
        (intercept, np.delete(weights, unused)) for intercept, weights in links
    )
    return ClassifierChain(tuple(categories), np.delete(terms, unused), links)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``toxicity`` struct of per-category probabilities, computed solely from each row's full text.

    Rows are not deduplicated. Null or empty text scores the same as text with no vocabulary terms. An existing
    ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", _predict_probabilities(docs, chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows with a probability above ``threshold`` in any of ``categories``. Other rows are returned unchanged."""
    scores = _predict_probabilities(docs, chain)
    return docs.filter(
        array_max(array(*[scores[category] for category in categories])) <= threshold
    )


def fit_links(
    features: np.ndarray, targets: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> list[tuple[float, np.ndarray]]:
    """Fit one model per ``targets`` column, using ``features`` and out-of-fold probabilities of preceding columns."""
    links, oof_probs, has_term = (
        [],
        np.zeros((len(targets), 0), np.float32),
        features > 0,
    )

    def fit(train_mask: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Fit one model with non-negative term weights, so surrounding benign text cannot cancel out a toxic term."""
        positive_mask = train_mask & (labels == 1)
        counts = has_term[positive_mask].sum(axis=0), has_term[train_mask].sum(axis=0)
        selected = np.flatnonzero(
            _z_score(*counts, positive_mask.sum() / max(train_mask.sum(), 1))
            >= MIN_Z_SCORE
        )
        design_matrix = np.column_stack(
            [features[np.ix_(train_mask, selected)], oof_probs[train_mask]]
        )
        lower_bounds = np.r_[
            np.zeros(len(selected)), np.full(oof_probs.shape[1], -np.inf)
        ]
        intercept, coefficients = fit_lasso_logistic(
            design_matrix, labels[train_mask], penalty, lower_bounds
        )
        weights = np.r_[np.zeros(features.shape[1]), coefficients[len(selected) :]]
        weights[selected] = coefficients[: len(selected)]
        return intercept, weights

    def predict_out_of_fold(labels: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(labels), np.float32)
        for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
            intercept, weights = fit(~held_out, labels)
            margins[held_out] = (
                intercept
                + np.column_stack([features[held_out], oof_probs[held_out]]) @ weights
            )
        return sigmoid(margins)

    for index, labels in enumerate(targets.T):
        if index:
            oof_probs = np.column_stack(
                [oof_probs, predict_out_of_fold(targets[:, index - 1])]
            )
        links.append(fit(np.ones(len(labels), bool), labels))
    return links


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    fields = ", ".join(f"`{category}`: double" for category in chain.categories)
    return make_text_udf(docs.sparkSession, chain.probabilities, f"struct<{fields}>")(
        "text"
    )


def _z_score(
    num_positive: np.ndarray | Column, doc_freq: np.ndarray | Column, base_rate: float
) -> np.ndarray | Column:
    """Return the z-score of the positive rate among documents containing a term, relative to ``base_rate``."""
    return (num_positive - doc_freq * base_rate) / (
        doc_freq * base_rate * (1 - base_rate) + 0.25
    ) ** 0.5


def _select_top_terms(
    sample_df: DataFrame, num_categories: int, max_terms: int
) -> np.ndarray:
    base_rates = sample_df.agg(
        *[avg(col("labels")[index]) for index in range(num_categories)]
    ).first()
    count_cols = ["holders", *(f"marked_{index}" for index in range(num_categories))]
    counts_df = map_texts(
        sample_df,
        _count_terms,
        ", ".join(f"{name} long" for name in ["term", *count_cols]),
    )
    counts_df = (
        counts_df.groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter("holders > 1")
    )
    counts_df, terms = materialize(counts_df), []
    for positive_col, base_rate in zip(count_cols[1:], base_rates):
        z_score = _z_score(col(positive_col), col("holders"), base_rate or 0.0)
        terms += [
            row.term
            for row in counts_df.orderBy(z_score.desc(), "term").take(
                max_terms // num_categories
            )
        ]
    return np.unique(np.array(terms, np.int64).view(np.uint64))


def _extract_terms(words: Words) -> Iterator[np.ndarray]:
    """Yield hashed terms for every word: the full word, each prefix length and a style feature.

    The style feature encodes trailing punctuation and whether the word repeats the previous one, to detect shouting
    and spam.
    """
    yield words.hashes
    for length in STEM_BYTES:
        yield splitmix64(words.heads & LOW_BYTE_MASKS[length] | np.uint64(length << 56))
    yield splitmix64(words.tails() << 2 | words.stutters().astype(np.uint64) << 1 | 1)


def _count_terms(batch: pa.RecordBatch) -> Columns:
    """Compute each term's document frequency in the batch, overall and among each category's positive examples."""
    words = Words.normalized(batch["text"])
    terms = np.column_stack(list(_extract_terms(words)))
    doc_terms, offsets = unique_per_row(terms.ravel(), words.offsets * terms.shape[1])
    vocab, inverse, doc_freq = np.unique(
        doc_terms, return_inverse=True, return_counts=True
    )
    columns = {"term": vocab.view(np.int64), "holders": doc_freq}
    for index, labels in enumerate(
        batch["labels"].flatten().to_numpy().reshape(len(batch), -1).T
    ):
        columns[f"marked_{index}"] = np.bincount(
            inverse[np.repeat(labels == 1, np.diff(offsets))], None, len(vocab)
        )
    return columns


def _compute_term_features(
    vocabulary: HashIndex, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as ``(rows, columns, values)``.

    Values saturate with term frequency, more slowly for longer texts.
    """
    words = Words.normalized(texts)
    flat_indices = []
    width = vocabulary.size + 1
    for terms in _extract_terms(words):
        positions, columns = vocabulary.matches(terms)
        flat_indices.append(
            (np.searchsorted(words.offsets, positions, "right") - 1) * width + columns
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, width)
    return (
        rows,
        columns,
        counts / (counts + np.sqrt(words.counts[rows] / TYPICAL_WORDS)),
    )


def _to_sparse_rows(terms: np.ndarray, batch: pa.RecordBatch) -> Columns:
    rows, columns, values = _compute_term_features(HashIndex(terms), batch["text"])
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    return {
        "doc_id": batch["doc_id"],
        "labels": batch["labels"],
        "columns": to_list_column(columns.astype(np.int32), offsets),
        "values": to_list_column(values.astype(np.float32), offsets),
    }
