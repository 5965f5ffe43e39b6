"""End-to-end tests of the built-in queries and the corpus pipeline."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from failsift.llm import queries, statements
from failsift.llm.__main__ import main
from failsift.llm.storage import stage_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    replace_random_words,
    generate_text,
    words,
)
from tests.support.frames import physical_plan


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_query_matches_duckdb_reference(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert bag(query(spark, sample_dir)) == bag(
        connection.execute(statement).fetchall()
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, small_dir, tmp_path, query):
    for name in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", queries.QUERIES)
def test_plans_have_no_cross_joins_or_row_wise_python_udfs(
    spark, small_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, small_dir)))
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin", "\n".join(plans)
    )


def test_cli_writes_query_results(spark, small_dir, tmp_path):
    main(["token_counts", small_dir, f"{tmp_path}/counts"])
    input_metadata = pq.read_metadata(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == input_metadata.num_rows


def test_each_stage_drops_expected_documents(spark):
    rows = [(i, generate_text(i, 200), "aa") for i in range(60)]
    rows += [
        (100, generate_text(0, 200, "cc"), None),
        (101, "1234 " * 80, "aa"),
        (102, None, "aa"),
    ]
    rows += [
        (200 + i, " | ".join(words(generate_text(-i, 200))), "aa") for i in range(1, 9)
    ]
    rows += [(200, generate_text("short", 20), "aa"), (300, rows[5][1], "aa")]
    rows.append((400, replace_random_words(rows[6][1], 2, 0), "aa"))
    docs_df, dropped_by_stage = make_documents_df(spark, rows), {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        filtered_df = stage_table(apply_filter(spark, docs_df, ""))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_by_stage[name] = sorted(
            row.doc_id for row in docs_df.exceptAll(filtered_df).collect()
        )
        docs_df = filtered_df
    assert dropped_by_stage == {
        "language_id": [100, 101, 102],
        "quality_rules": list(range(200, 209)),
        "exact_dedup": [5],
        "near_dedup": [400],
    }
    assert bag(pack(spark, docs_df, "").select("doc_id").distinct()) == bag(
        docs_df.select("doc_id")
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((1000 + i, generate_text(i, 100), "aa") for i in range(40)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    expected = [-(2**63), 2**63 - 1, None, 15, 100, 101, 101, *range(1000, 1040)]
    assert bag(packed_df) == bag((doc_id,) for doc_id in expected)
