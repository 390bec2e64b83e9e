"""URL filtering with a short list of rules, falling back to a classifier trained on labelled examples.

The classifier is a logistic regression on hashed character n-grams of the host and the path. The model has a fixed
size, so it is broadcast and scoring needs no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.functions.arrays import named_struct
from farelake.llm.batches import with_computed
from farelake.llm.minhash import MULTIPLIER
from farelake.llm.rows import ascii_lower, clean_text_column, with_struct_fields

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = range(3, 6)
FEATURE_BITS = 18
MAX_EXAMPLES, MAX_EXAMPLE_CHARS = 20_000, 500
TRAINING_STEPS = 150
# Each character expands to three features of 24 bytes each.
SCORING_BATCH_BYTES = 256 * 1024


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per URL."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _parse_host_and_path() -> Column:
    host, path = (
        F.regexp_extract(clean_text_column("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return named_struct(host=ascii_lower(host), path=path)


def _extract_features(urls: pa.StructArray) -> _SparseFeatures:
    """Extract n-gram features, hashing and scaling host and path separately so that a long path doesn't dominate."""
    coo_blocks = []
    for seed, field in enumerate(("host", "path"), 1):
        texts = [f"^{text}$" for text in urls.field(field).to_pylist()]
        lengths = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        url_indices = np.repeat(np.arange(len(texts)), lengths)
        hashes = np.full(len(code_points), seed << 32, np.uint64)
        for ngram_length in range(1, NGRAM_LENGTHS.stop):
            last_chars = code_points[ngram_length - 1 :]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * MULTIPLIER
            if ngram_length in NGRAM_LENGTHS:
                within_url = (
                    url_indices[: len(last_chars)] == url_indices[ngram_length - 1 :]
                )
                rows = url_indices[: len(last_chars)][within_url]
                columns = (hashes[within_url] >> (64 - FEATURE_BITS)).astype(np.int64)
                coo_blocks.append(
                    (rows, columns, (len(NGRAM_LENGTHS) * lengths[rows]) ** -0.5)
                )
    return _SparseFeatures(*map(np.concatenate, zip(*coo_blocks)))


def _predict_probabilities(
    features: _SparseFeatures, num_rows: int, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic regression probability for each row. The last weight is the intercept."""
    margins = (
        np.bincount(
            features.rows, weights[features.columns] * features.values, num_rows
        )
        + weights[-1]
    )
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True, eq=False)
class UrlModel:
    """A trained URL classifier: its weights (one per feature hash, then the intercept) and training set size."""

    weights: np.ndarray
    examples: int

    def score(self, urls: pa.StructArray) -> np.ndarray:
        """Return the probability that each ``host`` and ``path`` pair should be blocked."""
        return _predict_probabilities(_extract_features(urls), len(urls), self.weights)


def _fit_weights(
    features: _SparseFeatures, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss with an L2 penalty, using AdaGrad on the features present in the training data."""
    active_features, columns = np.unique(features.columns, return_inverse=True)
    features = features._replace(columns=columns)
    weights = np.zeros(len(active_features) + 1)
    squared_gradient_sum = np.full(len(active_features) + 1, 1e-8)
    for _ in range(TRAINING_STEPS):
        errors = (
            _predict_probabilities(features, len(labels), weights) - labels
        ) / max(len(labels), 1)
        loss_gradient = np.bincount(
            columns, errors[features.rows] * features.values, len(active_features)
        )
        gradient = np.append(loss_gradient + penalty * weights[:-1], errors.sum())
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    all_weights = np.zeros(2**FEATURE_BITS + 1)
    all_weights[[*active_features, -1]] = weights
    return all_weights


def fit_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    penalty: float = 1e-5,
) -> UrlModel:
    """Train a classifier on a bounded sample of a DataFrame with ``url`` and boolean ``blocked`` columns.

    Collects up to ``max_examples`` distinct examples no longer than ``max_chars``, sampled by hash so that the model
    doesn't depend on row order. Rows with a null URL or label are skipped. With no examples, every URL scores 0.5.
    The trained model can score URLs of any length.
    """
    examples = (
        labelled_df.filter(
            F.col("blocked").isNotNull() & (F.length("url") <= max_chars)
        )
        .select(
            _parse_host_and_path().alias("url"),
            F.col("blocked").cast("boolean").cast("double"),
        )
        .distinct()
        .orderBy(F.xxhash64("url", "blocked"))
        .limit(max_examples)
        .toArrow()
    )
    features = _extract_features(examples["url"].combine_chunks())
    return UrlModel(
        _fit_weights(features, examples["blocked"].to_numpy(), penalty), len(examples)
    )


def _match_rules(rules: Iterable[UrlRule], default_verdict: Column) -> Column:
    rule_exprs = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise InputError(
                f"a rule's verdict must be {ALLOW} or {BLOCK}, not {rule.verdict}"
            )
        host = rule.host.lower()
        is_match = (
            (F.col("host") == host) | F.col("host").endswith(f".{host}")
        ) & F.col("path").startswith(rule.path)
        rule_exprs.append(
            F.when(
                is_match,
                named_struct(rule=F.lit(host + rule.path), verdict=F.lit(rule.verdict)),
            )
        )
    return F.coalesce(
        *rule_exprs,
        named_struct(rule=F.lit(None).cast("string"), verdict=default_verdict),
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    *,
    block_above: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``block_score``, the matching ``rule`` if any, and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. The longest
    matching rule takes precedence, with ties resolved in favour of blocking. If none matches, the model score is used.

    A null URL, or one without ``://``, is scored with an empty host and path. Rows are classified independently, so
    duplicate rows get the same result. Empty input produces empty output.
    """
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)
    scored_df = with_computed(
        with_struct_fields(pages_df, _parse_host_and_path()),
        F.struct("host", "path"),
        "block_score double",
        lambda urls: [pa.array(broadcast_model.value.score(urls))],
        SCORING_BATCH_BYTES,
    )
    return with_struct_fields(
        scored_df,
        _match_rules(
            rules, F.when(F.col("block_score") > block_above, BLOCK).otherwise(ALLOW)
        ),
    )
