"""Rule-based URL filtering, with a logistic regression fallback for unmatched URLs.

The model uses hashed character n-grams of the host and path. Classification requires no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from failsift.llm.ngrams import (
    NUM_FEATURES,
    NGRAM_CHUNK_BYTES,
    VECTOR_TYPE,
    Vectors,
    count_ngrams,
)
from failsift.llm.ragged import code_points
from failsift.llm.sampling import sample_per_label
from failsift.llm.tasks import map_text

ALLOW, BLOCK = "allow", "block"

NGRAM_ORDERS = (3, 4, 5, 7, 9)
SAMPLE_PER_VERDICT = 2500
L2_PENALTY = 1e-4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GRADIENT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hashed n-gram features."""

    coefficients: np.ndarray
    intercept: float

    def block_probability(self, vectors: Vectors) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        return 0.5 + 0.5 * np.tanh(
            (vectors.dot(self.coefficients) + self.intercept) / 2
        )


def extract_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str = "url") -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _part(url, 2)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Label each page with its longest matching rule.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. Ties go to the
    first rule listed. If no rule matches, ``rule`` and ``verdict`` are null. The result can be
    used as training data for ``fit_url_model`` to generalize the rules to similar URLs.
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    matches = (
        when(r.fits(host, path), lit([str(r), r.verdict])) for r in longest_first
    )
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed_df = pages.select(
        "page_id", "url", extract_host().alias("host"), extract_path().alias("path")
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    train_df: DataFrame,
    sample_per_verdict: int = SAMPLE_PER_VERDICT,
    penalty: float = L2_PENALTY,
) -> UrlModel:
    """Train on ``url`` and ``verdict``, sampling up to ``sample_per_verdict`` URLs per class.

    Rows with a null or unrecognized verdict are ignored, and examples are deduplicated. With no
    training data, the model predicts 0.5 for every URL.
    """
    verdict = col("verdict")
    examples_df = train_df.filter(verdict.isin(ALLOW, BLOCK)).select(
        verdict.alias("label"),
        _add_boundary_markers(extract_host(), extract_path()).alias("example"),
    )
    vector = map_text(
        "example", lambda urls: _vectorize_urls(urls).to_arrow(), VECTOR_TYPE
    )
    sampled_df = sample_per_label(examples_df.distinct(), sample_per_verdict)
    sample = sampled_df.select("label", "lot", vector.alias("vector")).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    is_blocked = sample["label"].to_numpy() == BLOCK
    return logistic_regression(
        Vectors.from_arrow(sample["vector"]), is_blocked, penalty
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.
    A matching rule takes precedence. Otherwise, a URL is blocked if its probability exceeds 0.5.
    A null URL, or one without ``://``, is classified with an empty host and path. Null page ids
    are preserved, and duplicate rows get the same verdict.
    """
    probability = map_text(
        _add_boundary_markers(col("host"), col("path")),
        lambda urls: pa.array(model.block_probability(_vectorize_urls(urls))),
        "double",
        NGRAM_CHUNK_BYTES,
    )
    scored_df = (
        apply_rules(pages, rules)
        .drop("url")
        .withColumn("block_probability", probability)
    )
    prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", prediction))


def logistic_regression(
    vectors: Vectors, is_blocked: np.ndarray, penalty: float
) -> UrlModel:
    """Minimize the L2-regularized mean log loss using Nesterov's accelerated gradient descent.

    With unit vectors and an intercept, the curvature of the loss is at most 1/2. This bound
    determines the step size and momentum.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    curvature = 0.5 + penalty
    momentum = 1 - 2 / (1 + np.sqrt(curvature / penalty))
    weights = lookahead = np.zeros(NUM_FEATURES + 1)
    while True:
        model = UrlModel(lookahead[:-1], lookahead[-1])
        errors = (model.block_probability(vectors) - is_blocked) / max(
            1, len(is_blocked)
        )
        gradient = (
            np.append(vectors.combine(errors), errors.sum()) + penalty * lookahead
        )
        if np.sqrt(np.sum(gradient**2)) < _GRADIENT_TOLERANCE:
            return model
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + momentum * (weights - prev_weights)


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _add_boundary_markers(host: Column, path: Column) -> Column:
    """Concatenate host and path with boundary markers that cannot occur in either."""
    return concat(lit("#"), host, lit("?"), path, lit("#"))


def _vectorize_urls(marked_urls: pa.Array) -> Vectors:
    return count_ngrams(code_points(marked_urls), NGRAM_ORDERS).normalised()
