import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from failsift import Mask, signature
from failsift.functions.text import is_filled, stem, strip_space, word_set
from tests.support import plain
from tests.support.frames import make_df

# Synthetic (message, expected signature) pairs, grouped by masking rule.
EXAMPLES = {
    "case": [
        (None, ""),
        ("Disk FULL", "disk full"),
        ("ÜBER СБОЙ ΟΔΟΣ", "über сбой οδος"),
    ],
    "project label": [
        ('Project="my app" gone', "project <project> gone"),
        ("project: 'x' gone", "project <project> gone"),
        ("open project foo-bar.v2. Retry", "open project <project> retry"),
        ("project\x1fſtore gone", "project <project> gone"),
        ("Projection failed", "project <project> failed"),
        ("project is down", "project is down"),
        ("project_id missing", "project_id missing"),
    ],
    "e2e token": [("drop e2e_ab12cd and e2e_abc", "drop <project> and e2e_abc")],
    "project name": [("project _tmp1 gone", "project <project> gone")],
    "uuid": [
        ("id 123E4567-E89B-42D3-A456-426614174000", "id <uuid>"),
        ("018f4c2a-7b3d-7e21-9a4b-0c1d2e3f4a5b", "<hex>-7b3d-7e21-9a4b-<hex>"),
    ],
    "ip": [
        ("host 192.0.2.7:8080", "host <ip>:<num>"),
        ("999.999.999.999 and 1.2.3.4.5", "<ip> and <ip>.<num>"),
    ],
    "number": [
        ("got -3.14 not 12345678", "got -<num>.<num> not <num>"),
        ("code \u0664\u0662 残り1件", "code <num> 残り1件"),
        ("after 500ms at 0xdeadbeef", "after 500ms at 0xdeadbeef"),
    ],
    "hex": [("sha deadbeef01 or abc1234", "sha <hex> or abc1234")],
    "quoted": [
        ("no \"save button\" in 'top'", "no <str> in 'top'"),
        ('saw "two\nlines"', 'saw "two lines"'),
        ("expected '7'", "expected <str>"),
        ("doesn't exist, can't click", "doesn<str>t click"),
    ],
    "backslashes": [(r"a\\b\\\c\\\\d", r"a\b\\c\\d")],
    "white space": [
        (" \tx \n y  ", "x y"),
        ("x\xa0\u2003y\x1fz", "x y z"),
        ("\u2003", ""),
    ],
}
PARTS = [
    "project",
    "e2e_",
    "ab",
    "X",
    "é",
    "1",
    "22",
    "deadbeef",
    ".",
    "-",
    ":",
    "=",
    "_",
]
PARTS += [
    "'",
    '"',
    " ",
    "\n",
    "\x1c",
    "\\",
    "1.2.3",
    "123e4567-e89b-42d3-a456-426614174000",
]


def evaluate(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


@pytest.mark.parametrize("rule", EXAMPLES)
def test_masking_rule(spark, rule):
    messages, expected = zip(*EXAMPLES[rule])
    assert evaluate(spark, signature, messages) == list(expected)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=60)
)
def test_signatures_match_python_reference(spark, messages):
    assert evaluate(spark, signature, messages) == [
        plain.signature(text) for text in messages
    ]


def test_long_messages_are_fully_masked(spark):
    message = "step 1 'open quote\n" * 20_000 + "at 192.0.2.1"
    assert evaluate(spark, signature, [message]) == [plain.signature(message)]


def test_project_mask_avoids_catastrophic_backtracking(spark):
    evaluate(spark, signature, ["project x"])
    start = time.monotonic()
    assert evaluate(spark, signature, ["project" + " " * 60_000 + "!"]) == ["project !"]
    # Backtracking over the spaces would take minutes.
    assert time.monotonic() - start < 10


def test_extra_masks_apply_after_built_in_masks(spark):
    def mask_with_duration_rule(message):
        return signature(message, [Mask("duration", r"\b\d+ms\b", "<ms>")])

    assert evaluate(spark, mask_with_duration_rule, ["Try 2 took 50MS"]) == [
        "try <num> took <ms>"
    ]


def test_unicode_whitespace_is_treated_as_blank(spark):
    texts = [None, "", " \t\r\n", "\xa0\u2003\x1c\x85", "\u200b", " None "]
    assert evaluate(spark, is_filled, texts) == [None, False, False, False, True, True]
    assert evaluate(spark, strip_space, ["\xa0a \n b\x1f", "c", "\t"]) == [
        "a \n b",
        "c",
        "",
    ]


def test_word_set_excludes_tokens_with_digits(spark):
    texts = ["b <num> a_b 500ms x٤ größe", "𝐀𝐁1𝐂 𝐃", "!!"]
    assert evaluate(spark, word_set, texts) == [["a", "b", "größe", "num"], ["𝐃"], []]


def test_stem_masks_tokens_with_digits(spark):
    assert evaluate(spark, stem, ["<num> 500ms a_0x7f é1"]) == ["<num> # a_# é#"]
