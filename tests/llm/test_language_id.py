import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, when

from failsift.llm import queries
from failsift.llm.language_id import (
    drop_unknown_languages,
    fit_language_model,
    identify_languages,
)
from failsift.llm.sampling import MAX_LABELS, sample_per_label
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

LANGUAGES = ["aa", "bb"] * 60
TRAINING = [
    (i, generate_text(i, 5 + 3 * i, lang), lang) for i, lang in enumerate(LANGUAGES)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, [*TRAINING, (500, generate_text(0, 99, "cc"), None)])
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert min(model.languages.count(lang) for lang in ("aa", "bb")) > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    cases = [(n, lang) for n in (3, 20, 200, 5000) for lang in ("aa", "bb", "cc")]
    rows = [
        (i, generate_text("new", n, lang), lang) for i, (n, lang) in enumerate(cases)
    ]
    docs = make_documents_df(spark, rows)
    predictions = sorted(identify_languages(docs, model).collect())
    assert [None if row.rejected else row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        None,
    ] * 4
    assert {row.lang_pred for row in predictions} == {"aa", "bb"}
    assert bag(drop_unknown_languages(docs, model)) == bag(docs.filter("lang != 'cc'"))


def test_only_texts_without_letters_are_undetermined(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (200, "\u0301 42 ²", "zz")])
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert bag(row[:2] for row in predictions) == bag(
        (row.doc_id, "aa" if any(map(str.isalpha, row.text or "")) else "und")
        for row in docs.collect()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {row[2:] for row in predictions if row.lang_pred == "und"} == {(0, True)}


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, "123")])
    predictions = identify_languages(docs, fit_language_model(docs))
    assert bag(predictions) == [(1, "und", 0, False), (2, "und", 0, True)]


def test_held_out_labels_do_not_leak_into_training(spark):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 4 == 2

    rows = [(i, text, "leak" if is_held_out(i) else lang) for i, text, lang in TRAINING]
    assert set(
        queries.fit_corpus_language_model(make_documents_df(spark, rows)).languages
    ) == {"aa", "bb"}


def test_held_out_accuracy_on_stored_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample_dir).collect()
    assert bag(r[:2] for r in predictions) == bag(
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels
    )
    assert (
        np.mean([r.lang_pred == labels[r.doc_id] for r in predictions if r.held_out])
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.01


def test_rejects_unseen_language_in_same_script(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    model = fit_language_model(docs.filter("lang != 'de'"))
    predictions = identify_languages(docs.filter("lang = 'de'"), model).collect()
    assert np.mean([row.rejected for row in predictions]) >= 0.8


def test_sample_is_bounded_deterministic_and_includes_rare_labels(spark):
    label = when(col("id") < 3, "rare").when(col("id") > 9, "common")
    df = spark.range(5000).select(label.alias("label"), col("id").alias("example"))
    sample = sample_per_label(df, 50)
    assert bag(sample.groupBy("label").count()) == [("common", 50), ("rare", 3)]
    assert bag(sample) == bag(sample_per_label(df.repartition(7), 50))
    with pytest.raises(ValueError, match=str(MAX_LABELS)):
        sample_per_label(df.withColumn("label", col("example")), 50)


@pytest.mark.parametrize(("texts", "expected"), [(30, 30), (400, 50)])
def test_duplicates_do_not_count_toward_sample_size(spark, texts, expected):
    example = least("id", lit(texts - 1)).alias("example")
    df = spark.range(20_000).select("id", lit("aa").alias("label"), example)
    sample = sample_per_label(df, 50)
    assert sample.count() == expected
    assert bag(sample) == bag(sample_per_label(df.filter(col("id") < texts), 50))
