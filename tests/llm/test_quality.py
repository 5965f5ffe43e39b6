from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from failsift.llm import queries
from failsift.llm.quality import (
    BAD,
    RULES,
    LabelModel,
    Rule,
    drop_low_quality,
    score_quality,
)
from failsift.llm.text_signals import count_signals
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    read_stored_rows,
    words,
)

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_base_row(doc_id, text):
    n_words, *_, n_repeat_words = signals = base_signals(text)
    return doc_id, *signals, n_words < 50 or 100 * n_repeat_words > 50 * n_words


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab é#\n\r", max_size=40), min_size=1, max_size=4))
def test_signals_match_reference_implementation(texts):
    actual = [
        tuple(row[name] for name in BASE_SIGNALS)
        for row in count_signals(pa.array(texts)).tolist()
    ]
    assert actual == list(map(base_signals, texts))


def test_base_rules_handle_edge_cases_and_threshold_boundaries(spark):
    def make_numbered_text(count):
        return " ".join(f"word{number}." for number in range(count))

    boundary_texts = [
        make_numbered_text(49),
        make_numbered_text(50),
        f"{make_numbered_text(75)} {make_numbered_text(25)}",
    ]
    boundary_texts.append(f"{make_numbered_text(74)} {make_numbered_text(25)}")
    rows = [*(row[:2] for row in EDGE_CASE_ROWS), *enumerate(boundary_texts, 200)]
    scored_df = score_quality(make_documents_df(spark, rows))
    assert bag(scored_df.select("doc_id", *BASE_SIGNALS, "base_failed")) == bag(
        expected_base_row(*r) for r in rows
    )
    assert [expected_base_row(*row)[-1] for row in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert all(
        r.kept == (r.quality >= 0.5 and not r.base_failed) for r in scored_df.collect()
    )


def test_em_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.85, 0.99])
    accuracy_on_bad = np.array([0.9, 0.6, 0.7, 0.8, 0.4])
    is_good = rng.random((50_000, 1)) < 0.7
    predicts_good = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, 1 - accuracy_on_bad
    )
    votes = np.where(predicts_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.shares[0] == pytest.approx(0.7, abs=0.02)
    assert np.stack(model.accuracies()) == pytest.approx(
        np.stack([accuracy_on_good, accuracy_on_bad]), abs=0.02
    )


def test_drops_only_low_quality_documents_despite_noisy_rule(spark):
    clean_rows = [(i, generate_text(i, 120)) for i in range(150)]
    low_quality_rows = [
        (1000 + i, "$$$ ".join(words(generate_text(-i, 120).upper())))
        for i in range(30)
    ]
    rules = [*RULES, Rule("coin", "word_chars % 2", good=0, bad=1)]
    docs_df = make_documents_df(spark, clean_rows + low_quality_rows)
    retained_rows = score_quality(docs_df, rules).filter("kept").collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(150))
    assert sum(row.votes[-1] == BAD for row in retained_rows) > 50
    assert bag(drop_low_quality(docs_df, rules)) == bag(docs_df.filter("doc_id < 150"))


@pytest.mark.parametrize("count", [1, 200])
def test_clean_corpus_retains_all_documents(spark, count):
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 60 + i)) for i in range(count)]
    )
    assert drop_low_quality(docs_df).count() == count


def test_verdicts_for_stored_documents_match_labels(spark, sample_dir):
    scored_rows = queries.quality_verdicts(spark, sample_dir).collect()
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert bag(row[:7] for row in scored_rows) == bag(
        expected_base_row(*row) for row in rows
    )
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row for row in scored_rows if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.99
