"""Quality filtering by weak supervision.

Each rule votes good or bad, or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy from the agreement between rules across all documents, without labels (Dawid and Skene,
1979). A document is scored by its posterior probability of being good, so a single unreliable rule
cannot reject it.

Different types of low-quality text trigger different rules. A model with a single bad class can
fit the most prominent type and classify the others as good, so the bad class is a mixture.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from failsift.llm.storage import stage_table
from failsift.llm.text_signals import SIGNALS, text_signals

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

# The model is fitted on one count per vote pattern, and there are at most 3**12 patterns.
MAX_RULES = 12

# Smoothing prior: each rule gets one pseudo-vote per class, which is good with this probability.
_GOOD_VOTE_PRIOR = 0.9
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Rule:
    """A labelling function that thresholds ``measure``, a SQL expression over the text signals.

    It votes good at or beyond ``good`` and bad at or beyond ``bad``. It abstains between the two
    thresholds and when the measure is null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return a column with the rule's vote: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        severity = (expr(self.measure) - self.good) / (self.bad - self.good)
        return when(severity >= 1, BAD).when(severity <= 0, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("letters", "try_divide(n_lettered_words, n_words)", good=0.95, bad=0.8),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.0, bad=3.5
    ),
    Rule("capitals", "try_divide(n_capital_words, n_words)", good=0.1, bad=0.4),
    Rule("decoration", "try_divide(n_decorated_words, n_words)", good=0.02, bad=0.2),
    Rule("sentences", "try_divide(n_sentence_ends, n_words)", good=0.03, bad=0.005),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.15, bad=0.4),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.05, bad=0.3),
    Rule("stutter", "try_divide(n_stutters, n_words)", good=0.05, bad=0.2),
    Rule(
        "variety", "try_divide(ln(n_distinct_words), ln(n_words))", good=0.85, bad=0.7
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A latent class model in which class 0 is good and the rest are types of low-quality text.

    ``shares`` holds the class priors. ``says_good`` holds the probability of a good vote for each
    class and rule, given that the rule does not abstain.
    """

    shares: np.ndarray
    says_good: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model on the patterns in ``votes``, weighted by ``counts``.

        The first bad class is seeded from the documents with at least two bad votes. Any of those
        that the fitted model still classifies as good seed another class, for as long as that
        improves the Bayesian information criterion (BIC).
        """
        is_likely_bad = (votes == BAD).sum(axis=1, keepdims=True) > 1
        model = cls._converge(votes, counts, np.ones((len(votes), 1)))
        best_score = -np.inf
        while True:
            posterior = _normalize(model.chances(votes))
            if not (seeds := is_likely_bad & (posterior[:, :1] > 0.5)).any():
                return model
            candidate = cls._converge(
                votes, counts, np.hstack([posterior * ~seeds, seeds])
            )
            penalty = (
                np.log(counts.sum())
                * (candidate.says_good.size + candidate.shares.size)
                / 2
            )
            score = counts @ np.log(candidate.chances(votes).sum(axis=1)) - penalty
            if score <= best_score:
                return model
            model, best_score = candidate, score

    @classmethod
    def _converge(
        cls, votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
    ) -> "LabelModel":
        """Run EM to convergence, starting from each row's ``posterior`` over the classes."""
        is_good = votes == GOOD
        has_voted = votes != ABSTAIN
        while True:
            soft_counts = counts * posterior.T
            p_good_vote = (soft_counts @ is_good + _GOOD_VOTE_PRIOR) / (
                soft_counts @ has_voted + 1
            )
            model = cls(_normalize(soft_counts.sum(axis=1) + 1), p_good_vote)
            previous = posterior
            posterior = _normalize(model.chances(votes))
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                return model

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each vote pattern and class, ignoring abstentions."""
        log_p_good = np.log(self.says_good.T)
        log_p_bad = np.log1p(-self.says_good.T)
        return self.shares * np.exp(
            (votes == GOOD) @ log_p_good + (votes == BAD) @ log_p_bad
        )

    def accuracies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each rule's accuracy on good documents and on bad ones, excluding abstentions."""
        return self.says_good[0], _normalize(self.shares[1:]) @ (1 - self.says_good[1:])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""

        def vote_likelihood(vote: Column, p_good_vote: Column) -> Column:
            return (
                when(vote == GOOD, p_good_vote)
                .when(vote == BAD, 1 - p_good_vote)
                .otherwise(1.0)
            )

        joint_good, *joint_bad = (
            aggregate(
                zip_with(votes, lit(p_good_vote), vote_likelihood),
                lit(prior),
                _multiply,
            )
            for prior, p_good_vote in zip(self.shares.tolist(), self.says_good.tolist())
        )
        return joint_good / sum(joint_bad, joint_good)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A text fails outright if it has fewer than ``MIN_WORDS`` words (including null and empty texts)
    or over half its words are in repeated phrases. Any other text is kept if its posterior,
    ``quality``, is at least ``min_probability``. Null ids pass through, and duplicate rows get the
    same result.
    """
    votes_df = stage_table(_with_rule_votes(docs, rules))
    quality = fit_label_model(votes_df, rules).probability(col("votes"))
    return votes_df.select(
        "doc_id",
        *SIGNALS,
        "votes",
        quality.alias("quality"),
        "base_failed",
        _passes_quality_filter(quality, min_probability).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their columns.

    Rows are staged with their votes while the model is fitted, so signals are computed only once
    and no text is shuffled.
    """
    with_votes = _with_rule_votes(docs, rules, struct("*").alias("row"))
    eligible_row = when(~col("base_failed"), col("row")).alias("row")
    votes_df = stage_table(
        with_votes.select("text_hash", "votes", "base_failed", eligible_row)
    )
    quality = fit_label_model(votes_df, rules).probability(col("votes"))
    return votes_df.filter(_passes_quality_filter(quality, min_probability)).select(
        "row.*"
    )


def fit_label_model(votes_df: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    """Fit on all ``votes``, counting each ``text_hash`` once because duplicates add no evidence."""
    patterns = votes_df.groupBy("votes").agg(count_distinct("text_hash")).collect()
    table = np.array(sorted([*votes, count] for votes, count in patterns), np.int64)
    table = table.reshape(-1, len(rules) + 1)
    return LabelModel.fit(table[:, :-1], table[:, -1])


def _with_rule_votes(
    docs: DataFrame, rules: Sequence[Rule], *extra_cols: Column
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote, not {len(rules)}")
    # Unpack with a generator so predicate pushdown cannot duplicate the signal computation.
    signals = inline(array(text_signals()))
    signals_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), signals, *extra_cols
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    votes = array(*(rule.vote() for rule in rules))
    return signals_df.withColumns({"votes": votes, "base_failed": base_failed})


def _passes_quality_filter(quality: Column, min_probability: float) -> Column:
    return ~col("base_failed") & (quality >= min_probability)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _multiply(product: Column, factor: Column) -> Column:
    return product * factor
