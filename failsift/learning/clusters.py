"""Bag-of-words clustering of signatures, for an overview of the long tail."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, size, when

from failsift.analytics.wording import signature_totals
from failsift.functions.text import word_set
from failsift.sources.workspace import materialize

DIMENSIONS = 4096

_CLUSTERS_PER_THEME = 3
# K-means converges when no centroid moves farther than this. Feature vectors have unit length.
_TOLERANCE = 0.01
_NO_LIMIT = 2**31 - 1


def error_clusters(
    executions: DataFrame,
    num_themes: int = 20,
    seed: int = 0,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Assign each signature a ``cluster_id`` below ``num_themes``, or null if it has no words.

    Each signature is one unit-length vector, regardless of frequency. All its words are hashed
    into ``dimensions`` features, so no vocabulary is stored. K-means is sensitive to
    initialisation, so it runs with several clusters per theme and the closest are then merged.
    """
    words = word_set("signature")
    signatures = materialize(signature_totals(executions).withColumn("words", words))
    has_words = size("words") > 0
    if signatures.filter(has_words).isEmpty():
        return signatures.select(
            "signature", "events", lit(None).cast("int").alias("cluster_id")
        )

    num_clusters = num_themes * _CLUSTERS_PER_THEME
    stages = [
        HashingTF(inputCol="words", outputCol="present", numFeatures=dimensions),
        Normalizer(inputCol="present", outputCol="features"),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=num_clusters, seed=seed, maxIter=_NO_LIMIT, tol=_TOLERANCE, solver="row"
        ),
    ]
    model = Pipeline(stages=stages).fit(signatures.filter(has_words))
    k_means = model.stages[-1]
    theme_ids = _merge_clusters(
        k_means.clusterCenters(), k_means.summary.clusterSizes, num_themes
    )
    cluster_id = when(has_words, get(lit(theme_ids), "prediction")).alias("cluster_id")
    return model.transform(signatures).select("signature", "events", cluster_id)


def _merge_clusters(
    centroids: list[np.ndarray], sizes: list[int], num_themes: int
) -> list[int]:
    """Return each cluster's theme id, using agglomerative clustering with Ward linkage."""
    means = np.array(centroids)
    weights = np.maximum(sizes[: len(means)], 1).astype(float)
    theme_ids = np.arange(len(means))
    while len(means) > num_themes:
        products = means @ means.T
        sq_distances = (
            np.add.outer(products.diagonal(), products.diagonal()) - 2 * products
        )
        costs = (
            sq_distances * np.outer(weights, weights) / np.add.outer(weights, weights)
        )
        np.fill_diagonal(costs, np.inf)
        target, source = pair = sorted(np.unravel_index(costs.argmin(), costs.shape))
        means[target] = np.average(means[pair], axis=0, weights=weights[pair])
        weights[target] += weights[source]
        means = np.delete(means, source, axis=0)
        weights = np.delete(weights, source)
        theme_ids = np.where(
            theme_ids == source, target, theme_ids - (theme_ids > source)
        )
    return theme_ids.tolist()
