import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from failsift.llm.exact_dedup import (
    drop_exact_duplicates,
    heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
    text_digest,
)
from tests.llm.support import EDGE_CASE_ROWS, bag, make_documents_df

ROWS = [
    *(row[:2] for row in EDGE_CASE_ROWS),
    *((1000 + i, "hot") for i in range(300)),
    *((2000 + i, f"warm {i % 40}") for i in range(200)),
    *[(1299, "hot"), (None, "hot"), (None, "nameless"), (None, "nameless")],
]


def expected_groups():
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_duplicate_marks_are_independent_of_broadcast_size(spark, counters):
    groups = expected_groups()
    marked = mark_exact_duplicates(make_documents_df(spark, ROWS), counters).collect()
    assert bag((*row[:3], row.digest.hex()) for row in marked) == bag(
        (doc_id, *groups[text or ""], hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in ROWS
    )
    assert bag((row.doc_id, row.group_size) for row in marked if row.kept) == bag(
        groups.values()
    )


@pytest.mark.parametrize("counters", [2, 4096])
def test_keeps_one_unmodified_row_per_text(spark, counters):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.exceptAll(docs).isEmpty()
    expected = [(keep_id, text) for text, (keep_id, _) in expected_groups().items()]
    assert bag((row.doc_id, row.text or "") for row in deduplicated.collect()) == bag(
        expected
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_key_with_duplicate_ids_does_not_skew_partitions(spark, doc_id):
    marked = mark_exact_duplicates(make_documents_df(spark, [(doc_id, "hot")] * 900))
    assert bag(marked.groupBy("kept", "group_size").count()) == [
        (False, 900, 899),
        (True, 900, 1),
    ]
    assert all(
        n_rows < 450
        for _, n_rows in marked.groupBy(spark_partition_id()).count().collect()
    )


def test_only_frequent_digests_are_broadcast(spark):
    digests = make_documents_df(spark, ROWS).select(
        "doc_id", text_digest().alias("digest")
    )
    assert bag(heavy_hitters(digests, 8).drop("digest")) == [(1299, 302)]


def test_misra_gries_undercount_is_within_error_bound():
    rng = random.Random(0)
    stream = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(5000)]
    table = pa.table({"digest": stream, "weight": [1] * len(stream)})
    summary = dict(zip(*misra_gries(table.to_batches(100), 9).to_pydict().values()))
    assert 0 < len(summary) <= 9
    assert all(
        0 <= n - summary.get(digest, 0) <= 500 for digest, n in Counter(stream).items()
    )
