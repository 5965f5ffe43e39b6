import numpy as np
import pyarrow as pa
import pytest

from failsift.llm import queries
from failsift.llm.line_dedup import LineSimilarityConfig, remove_duplicate_lines
from failsift.llm.linking import TileSize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    reference_similarity_components,
    read_stored_rows,
    words,
)

DEFAULT = LineSimilarityConfig()


def generate_line(seed, n_words):
    return " ".join(words(generate_text(seed, n_words)))


def expected_rows(rows):
    """Compare all pairs of lines and keep the first line of each connected component."""
    rows = [(row[0], row[1] or "") for row in rows]
    docs = sorted(set(rows), key=lambda doc: (doc[0] is not None, doc[0] or 0))
    first_occurrence = {}
    for doc in docs:
        for line_number, text in enumerate(doc[1].split("\n")):
            if words(text):
                first_occurrence.setdefault(text, (doc, line_number))
    shingle_sets = [
        set(map(hash, shingles(text, DEFAULT.shingle_chars)))
        for text in first_occurrence
    ]
    positions = list(first_occurrence.values())
    retained_positions = {
        positions[root]
        for root in reference_similarity_components(shingle_sets, DEFAULT.threshold)
    }

    def deduplicate_lines(doc):
        lines = doc[1].split("\n")
        retained_lines = [
            text
            for i, text in enumerate(lines)
            if (doc, i) in retained_positions or not words(text)
        ]
        return (
            doc[0],
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return bag(map(deduplicate_lines, rows))


def test_keeps_first_occurrence_of_similar_lines(spark):
    notice = "Subscribe to our newsletter and never miss another update from us"
    rows = [
        (2, f"{notice}!\n\nsecond\nab\nab"),
        (1, f"first\n{notice}\n"),
        (3, f"{notice}."),
    ]
    assert bag(remove_duplicate_lines(make_documents_df(spark, rows))) == [
        (1, f"first\n{notice}\n", 3, 0),
        (2, "\nsecond\nab", 5, 2),
        (3, "", 1, 1),
    ]


def test_edge_case_rows(spark):
    assert bag(
        remove_duplicate_lines(make_documents_df(spark, EDGE_CASE_ROWS))
    ) == expected_rows(EDGE_CASE_ROWS)


def test_large_line_clusters_match_all_pairs_reference(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    footer = generate_line("footer", 60)
    banner = generate_line("banner", 12)
    edit_counts = [0, 1, 1, 2, 12]
    rows = [
        (
            i,
            f"{banner}\n{generate_line(i, 20)}\n{replace_random_words(footer, edit_counts[i % 5], i)}",
        )
        for i in range(600)
    ]
    deduplicated = remove_duplicate_lines(
        make_documents_df(spark, rows), tile=TileSize(64, 1 << 16)
    )
    assert bag(deduplicated) == expected_rows(rows)


def test_lsh_recall_matches_theoretical_recall():
    config = LineSimilarityConfig(bands=3)
    pairs = [
        (generate_line(i, 50), replace_random_words(generate_line(i, 50), 3, i))
        for i in range(1000)
    ]
    left, right = (config.buckets(pa.array(side)).to_pylist() for side in zip(*pairs))
    shingle_sets = [
        [shingles(text, config.shingle_chars) for text in pair] for pair in pairs
    ]
    expected_recall = np.mean(
        [config.recall(len(a & b) / len(a | b)) for a, b in shingle_sets]
    )
    actual_recall = np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)])
    assert actual_recall == pytest.approx(expected_recall, abs=0.05)
    assert DEFAULT.recall(DEFAULT.threshold) > 0.998


def test_stored_documents_match_all_pairs_reference(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert bag(queries.deduplicated_lines(spark, small_dir)) == expected_rows(rows)
