import gzip
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, length, lit, size, transform

from failsift import Layout
from failsift.functions import csv_text
from failsift.operators.exports import SETTING_COLUMNS, scan_exports, validate_exports
from failsift.sources.csv_files import read_csv_exports, read_csv_splits
from failsift.sources.tables import SCHEMAS
from failsift.sources.workspace import materialize
from tests.support import plain
from tests.support.frames import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_rows,
)
from tests.support.odd_tables import generate_edge_case_csv

ANY_TEXT = st.lists(st.sampled_from(['"', '"', ",", "\n", "\r\n", " ", "a"])).map(
    "".join
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(ANY_TEXT, min_size=60))
def test_record_and_field_splitting_matches_reference_parser(spark, texts):
    text = col("text")
    records = csv_text.split_records(text)
    field_counts = transform(
        records, lambda record: size(csv_text.split_fields(record))
    )
    result_df = make_df(spark, [(text,) for text in texts], "text string").select(
        text, csv_text.ends_inside_quotes(text), records, field_counts
    )
    for text, has_unclosed_quote, records, field_counts in result_df.collect():
        expected = plain.parse_csv(text)
        assert has_unclosed_quote == (expected is None)
        if not has_unclosed_quote:
            assert list(zip(records, field_counts)) == [
                (line, len(fields)) for line, fields in expected
            ]


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    record = '"' + 'a""\n' * 200_000 + '"' + ',"b"' * 50_000
    fields = csv_text.split_fields(csv_text.first_record(col("text")))
    sizes_df = make_df(spark, [(record,)], "text string").select(
        size(fields), length(csv_text.unquote(fields[0]))
    )
    assert collect_sorted_rows(sizes_df) == [(50_001, 600_000)]


@pytest.mark.parametrize(
    "whole_bytes", [0, 900, 10**6], ids=["split", "mixed", "whole"]
)
def test_results_are_independent_of_file_splits(
    spark, tmp_path, configure, whole_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "211",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(3)
    header = "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\n"
    # Synthetic input: a quoted field that spans many blocks and contains record-like lines.
    multiline_csv = (
        header + 'api,FAILED,"' + 'ui,FAILED,""x""\n\n' * 60 + '"\ndb,FAILED,end'
    )
    contents = [
        "",
        "\n \n",
        header,
        multiline_csv,
        *(generate_edge_case_csv(rng) for _ in range(16)),
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    exports = {
        f"{i}.csv": plain.read_export({"content": text})
        for i, text in enumerate(contents)
    }

    splits_df = read_csv_splits(spark, str(tmp_path), whole_bytes, chunk_lines=3)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    splits_df = splits_df.withColumns(
        dict.fromkeys(SETTING_COLUMNS, lit(None).cast("string"))
    )
    outcomes_df = validate_exports(splits_df).select("file_name", "outcome")
    assert_same_rows(
        outcomes_df, [(name, export.outcome) for name, export in exports.items()]
    )
    expected_records = [
        (name, *record) for name, export in exports.items() for record in export.kept
    ]
    assert_same_rows(scan_exports(splits_df), expected_records)


@pytest.mark.parametrize("whole_bytes", [0, 10**6], ids=["split", "whole"])
def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path, whole_bytes):
    # The invalid UTF-8 bytes are intentional.
    (tmp_path / "a.csv").write_bytes(b'h\n"x\n\xe4\n\xf0"\nlast\n')
    splits_df = read_csv_splits(spark, str(tmp_path), whole_bytes, chunk_lines=1)
    records_df = splits_df.select(
        explode(csv_text.split_records(col("content")))
    ).distinct()
    assert collect_sorted_rows(records_df) == [
        ('"x\n\ufffd\n\ufffd"',),
        ("h",),
        ("last",),
    ]


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    names = ["one/a b+%41.csv", "one/same.csv", "two/same.csv"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x")

    def read_file_names(path):
        return [
            name
            for (name,) in collect_sorted_rows(
                read_csv_splits(spark, path), "file_name"
            )
        ]

    assert read_file_names(f"file://{tmp_path}/") == names
    assert read_file_names(f"{tmp_path}/*/same.csv") == names[1:]
    assert read_file_names(f"{tmp_path}/two/same.csv") == ["same.csv"]


def test_settings_override_the_layout_per_file(spark, tmp_path):
    (tmp_path / "usual.csv.gz").write_bytes(
        gzip.compress(b"suite,status,why\napi,FAILED,Crash\n")
    )
    (tmp_path / "special.csv").write_text("why,status,group\nLeak,FAILED,ui\n")
    settings_rows = [
        {"file_name": "special.csv", "suite_column": "group"},
        {"file_name": "absent.csv"},
    ]
    settings_df = make_df(spark, settings_rows, SCHEMAS["export_files"])
    exports_df = read_csv_exports(
        spark, str(tmp_path), Layout("suite", "status", "why"), settings_df
    )
    assert collect_sorted_rows(validate_exports(exports_df), "outcome") == [
        ("not_found",),
        ("ok",),
        ("ok",),
    ]
    assert collect_sorted_rows(scan_exports(exports_df), "test_suite", "messages") == [
        ("api", ["Crash"]),
        ("ui", ["Leak"]),
    ]


@pytest.mark.parametrize("mounted", [False, True], ids=["local", "mounted"])
def test_hidden_empty_and_missing_files_are_detected_on_executors(
    spark, tmp_path, configure, mounted
):
    contents = {
        "a b%41/c/full.csv": "x",
        "a b%41/c/empty.csv": "",
        "d/_e.csv": "x",
        "d/.f/g": "",
    }
    for name, content in (
        contents | {"d/_SUCCESS": "", "d/h.csv._COPYING_": ""}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    configure({"fs.viewfs.mounttable.uploads.link./drop": tmp_path.parent.as_uri()})
    input_dir = f"viewfs://uploads/drop/{tmp_path.name}" if mounted else str(tmp_path)
    settings_rows = [
        {"file_name": name} for name in ("a b%41/c/empty.csv", "d/_e.csv", "absent.csv")
    ]
    settings_df = make_df(spark, settings_rows, SCHEMAS["export_files"])
    exports_df = read_csv_exports(spark, input_dir, settings=materialize(settings_df))
    assert collect_sorted_rows(exports_df, "file_name", "content", "unread") == [
        ("a b%41/c/empty.csv", "", None),
        ("a b%41/c/full.csv", "x", None),
        ("absent.csv", None, None),
        ("d/.f", None, "hidden"),
        ("d/_e.csv", None, "hidden"),
    ]
    assert physical_plan(exports_df).count("LocalTableScan") == 0
