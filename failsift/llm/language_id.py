"""Language identification with a nearest-centroid classifier.

Each text is converted to a normalised TF-IDF vector of hashed character n-grams. The training
vectors of each language are clustered into several centroids, and a text is assigned the language
of the centroid with the highest cosine similarity. The prediction is rejected if that similarity
is far below the expected value for a text of its size, as happens for unseen languages.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from failsift.llm.ngrams import (
    NUM_FEATURES,
    NGRAM_CHUNK_BYTES,
    VECTOR_TYPE,
    Vectors,
    count_ngrams,
)
from failsift.llm.ragged import Ragged, code_points, lengths_to_offsets
from failsift.llm.sampling import sample_per_label
from failsift.llm.storage import stage_table
from failsift.llm.tasks import map_text, struct_array

UNDETERMINED = "und"

NGRAM_ORDERS = (2, 3)
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
MIN_RELATIVE_SIMILARITY = 0.4

# Number of text-size bins used to estimate each language's expected similarity.
_SIZE_CLASSES = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``centroids`` has one column per entry of ``languages``.

    ``usual`` maps each language to ascending distinct n-gram counts and the expected similarity
    at each count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: dict[str, tuple[list[float], list[float]]]

    def predict(
        self, texts: pa.Array, min_relative_similarity: float
    ) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        vectors = tf_idf(letter_ngrams(texts), self.idf)
        weights = vectors.features.with_values(vectors.weights).rows()
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        rejected = vectors.features.lengths == 0
        for row, features in enumerate(vectors.features.rows()):
            if self.languages and len(features):
                cosines = weights[row] @ self.centroids.take(features, axis=0)
                labels[row], scores[row] = self.languages[cosines.argmax()], min(
                    cosines.max(), 1
                )
                sizes, similarities = self.usual[labels[row]]
                # For short texts, cosine similarity grows with the square root of the n-gram count.
                expected = np.interp(
                    np.sqrt(len(features)), np.sqrt(sizes), similarities
                )
                rejected[row] = scores[row] < min_relative_similarity * expected
        return struct_array(lang_pred=pa.array(labels), score=scores, rejected=rejected)


def fit_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using up to ``sample_per_language`` full texts per language.

    Rows with a null ``lang`` or no letters are ignored, and duplicates count once. The model
    takes 256 KB per centroid, regardless of corpus size.
    """
    examples = labelled_df.select("lang", "text").toDF("label", "example")
    counts = map_text("example", _count_vectors, VECTOR_TYPE, NGRAM_CHUNK_BYTES)
    sampled = sample_per_label(examples, sample_per_language)
    train_df = stage_table(sampled.select("label", "lot", counts.alias("counts")))
    train_df = train_df.filter(size("counts.features") > 0)

    by_feature = train_df.select(explode("counts.features").alias("feature")).groupBy(
        "feature"
    )
    features, doc_counts = (
        column.to_numpy() for column in by_feature.count().toArrow().columns
    )
    doc_frequency = np.bincount(features, doc_counts, NUM_FEATURES)
    idf = (np.log((1 + train_df.count()) / (1 + doc_frequency)) + 1).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = tf_idf(Vectors.from_arrow(group.sort_by("lot")["counts"]), idf)
        centroids, similarities = spherical_k_means(vectors, centroids_per_language)
        sizes, expected = _median_similarity_by_size(
            vectors.features.lengths, similarities
        )
        params = {
            "centroids": [centroids.tobytes()],
            "sizes": [sizes],
            "usual": [expected],
        }
        return pa.table({"label": group["label"][:1]} | params)

    schema = "label string, centroids binary, sizes array<double>, usual array<double>"
    languages = sorted(
        train_df.groupBy("label").applyInArrow(fit_centroids, schema).collect()
    )
    matrices = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, NUM_FEATURES)
        for row in languages
    ]
    return LanguageModel(
        idf,
        np.vstack([np.empty((0, NUM_FEATURES), np.float32), *matrices]).T.copy(),
        [row.label for row, matrix in zip(languages, matrices) for _ in matrix],
        {row.label: (row.sizes, row.usual) for row in languages},
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row.

    Rejected texts still report their nearest language, and ties are broken alphabetically. Null
    texts and texts with no letters are labelled ``und``, scored 0 and rejected. An empty model
    labels all other texts ``und`` too, but does not reject them. Null ids pass through, and
    duplicate rows get the same prediction.
    """
    prediction = _predict(model, min_relative_similarity).alias("prediction")
    return docs.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_unknown_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, without a shuffle."""
    return docs.filter(~_predict(model, min_relative_similarity)["rejected"])


def letter_ngrams(texts: pa.Array) -> Vectors:
    """Count n-grams after lower-casing and collapsing each run of non-letters to one space.

    Combining marks count as part of a word. A text with no letters has no n-grams.
    """
    space = pa.scalar(" ", texts.type)
    chars = code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    )
    alphabet = np.flatnonzero(np.bincount(chars.values))
    category_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    category_lookup[alphabet] = [
        ord(unicodedata.category(chr(code))[0]) for code in alphabet
    ]
    categories = category_lookup[chars.values]

    is_letter = categories == ord("L")
    has_letter = np.logical_or.reduceat(is_letter, chars.offsets[:-1])
    in_word = is_letter | (categories == ord("M")) & np.repeat(
        has_letter, chars.lengths
    )
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[chars.offsets[:-1]] = True
    cleaned = (chars.values * in_word)[keep_mask]
    return count_ngrams(
        Ragged(cleaned, lengths_to_offsets(chars.sum_rows(keep_mask))), NGRAM_ORDERS
    )


def tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    weights = (1 + np.log(counts.weights)) * idf[counts.features.values]
    return Vectors(counts.features, weights).normalised()


def spherical_k_means(vectors: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` unit centroids and each row's cosine similarity to the nearest one.

    Iterates until the total similarity stops increasing.
    """
    clusters = np.arange(len(vectors.features.lengths)) % k
    prev_objective = -np.inf
    while True:
        sums = np.stack(
            [vectors.combine(clusters == cluster) for cluster in np.unique(clusters)]
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = np.stack([vectors.dot(centroid) for centroid in centroids])
        clusters, similarities = cosines.argmax(axis=0), cosines.max(axis=0)
        if similarities.sum() <= prev_objective:
            return centroids, similarities
        prev_objective = similarities.sum()


def _median_similarity_by_size(
    sizes: np.ndarray, similarities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median size and similarity of each size bin, starting from (0, 0).

    The curve is forced to be non-decreasing, which removes spikes caused by many near-duplicates.
    """
    bins = np.array_split(
        np.argsort(sizes, kind="stable"), min(_SIZE_CLASSES, len(sizes))
    )
    medians = [np.median(similarities[indices]) for indices in bins]
    monotonic = np.minimum.accumulate(medians[::-1])[::-1]
    return (
        np.array([0, *(np.median(sizes[indices]) for indices in bins)]),
        np.r_[0, monotonic],
    )


def _count_vectors(texts: pa.Array) -> pa.Array:
    return letter_ngrams(texts).to_arrow()


def _predict(model: LanguageModel, min_relative_similarity: float) -> Column:
    broadcast_model = SparkSession.active().sparkContext.broadcast(vars(model))
    return map_text(
        "text",
        lambda texts: LanguageModel(**broadcast_model.value).predict(
            texts, min_relative_similarity
        ),
        "struct<lang_pred: string, score: double, rejected: boolean>",
        NGRAM_CHUNK_BYTES,
    )
