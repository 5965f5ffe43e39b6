import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from failsift.llm import queries
from failsift.llm.context_tree import gram_probabilities
from failsift.llm.lm_scoring import END, START, score_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    read_stored_rows,
    words,
)


class ReferenceContextTree:
    """Naive context-tree weighting, computed as a ratio of weighted block probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = Counter()
        self.children = defaultdict(set)
        for event, count in Counter(
            e for text in texts for e in self.events(text)
        ).items():
            bit_prefix, context, bit = event
            for start in range(depth + 1):
                self.counts[bit_prefix, context[start:], bit] += count
            for start in range(depth):
                self.children[bit_prefix, context[start + 1 :]].add(context[start:])

    def events(self, text):
        data = (START * self.depth + " ".join([*words(text, lower=True), END])).encode()
        for end in range(self.depth, len(data)):
            bits = f"{data[end]:08b}"
            yield from (
                (bits[:i], data[end - self.depth : end], bits[i]) for i in range(8)
            )

    def score(self, text):
        log_probs = (
            self.weighted(e[0], b"", e) - self.weighted(e[0], b"")
            for e in self.events(text)
        )
        return sum(log_probs) / math.log(10)

    @cache
    def weighted(self, bit_prefix, context, extra_event=None):
        """Return the weighted log probability of a node's bits and any ``extra_event`` below it."""
        if extra_event and not extra_event[1].endswith(context):
            return self.weighted(bit_prefix, context)
        a, b = (
            self.counts[bit_prefix, context, x]
            + bool(extra_event and extra_event[2] == x)
            for x in "01"
        )
        kt_log_prob = (
            math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)
        )
        kt_log_prob -= math.log(math.pi)
        if len(context) == self.depth:
            return kt_log_prob
        extra_children = {extra_event[1][-len(context) - 1 :]} if extra_event else set()
        children = self.children[bit_prefix, context] | extra_children
        split_log_prob = sum(
            self.weighted(bit_prefix, child, extra_event) for child in children
        )
        return np.logaddexp(kt_log_prob, split_log_prob) - math.log(2)


def assert_base_columns(scored, rows, is_training):
    tokenized_docs = [
        (doc_id, [*words(text, lower=True), None]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()

    def expected_row(doc_id, tokens):
        probabilities = (
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        score = sum(map(math.log10, probabilities))
        return doc_id, not is_training(doc_id), len(tokens), n_in_vocab, total, score

    expected = bag(expected_row(*row) for row in tokenized_docs)
    actual = bag(scored)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize(("depth", "broadcast_tokens"), [(4, 10**6), (2, 40), (7, 0)])
def test_scores_match_reference_for_any_broadcast_size(spark, depth, broadcast_tokens):
    rows = [(i, generate_text(i, 12, "aa" if i % 4 else "bb")) for i in range(12)]
    rows += [(12, None), (13, "Ünseen 😀  WORDS\x00")]
    scored = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 9, depth, broadcast_tokens
    )
    scored = sorted(scored.collect())
    tree = ReferenceContextTree([text for _, text in rows[:9]], depth)
    assert [r.score for r in scored] == pytest.approx(
        [tree.score(t) for _, t in rows], rel=1e-8
    )
    assert_base_columns(scored, rows, lambda doc_id: doc_id < 9)


def test_edge_case_rows(spark):
    scored = score_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), col("doc_id") % 2 == 0
    ).collect()
    assert_base_columns(
        scored, EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_documents(
        make_documents_df(spark, [(1, "some text"), (2, None)]), lit(False)
    )
    assert [row.bits_per_byte for row in scored.collect()] == pytest.approx([8, 8])


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(0)
    contexts = [b"abc", b"xbc", b"xyc", b"new"]
    ngrams = [
        (
            int.from_bytes(context + bytes([byte])),
            1,
            rng.choice([0, 0, 3, 10**7]) * (index < 3),
        )
        for index, context in enumerate(contexts)
        for byte in range(256)
    ]
    ngram_counts = spark.createDataFrame(
        ngrams, "token bigint, occurrences bigint, count bigint"
    )
    by_context = gram_probabilities(ngram_counts, 3).groupBy(shiftright("token", 8))
    sums = by_context.agg(F.sum(10 ** col("weight"))).collect()
    assert [total for _, total in sums] == pytest.approx([1] * 4)


def test_unseen_prose_has_fewer_bits_per_byte_than_scrambled_or_foreign_text(spark):
    text = generate_text("new", 300)
    held_out_texts = [
        text,
        "".join(random.Random(0).sample(text, len(text))),
        generate_text("new", 300, "bb"),
    ]
    rows = enumerate([*held_out_texts, *(generate_text(i, 300) for i in range(40))])
    scored = score_documents(make_documents_df(spark, rows), col("doc_id") > 2).filter(
        "held_out"
    )
    in_domain, scrambled, foreign = (
        row.bits_per_byte for row in sorted(scored.collect())
    )
    assert in_domain < 2.5 and min(scrambled, foreign) > 2 * in_domain


def test_stored_documents(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    scored = queries.language_model_scores(spark, sample_dir).collect()
    assert_base_columns(
        scored, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1
    )
    assert np.median([row.bits_per_byte for row in scored if row.held_out]) < 3
