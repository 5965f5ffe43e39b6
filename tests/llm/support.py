"""Small test corpora and naive reference implementations of the operators.

All texts in this module are synthetic.
"""

import itertools
import random
import re
import string
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOC_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "wa", "hu"],
    "bb": ["sch", "ung", "ber", "eit", "pf", "tz", "ög", "ück", "dr", "eng"],
    "cc": ["да", "но", "ст", "ра", "ли", "ко", "ве", "мы", "жи", "шь"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row digest rank keep_id group_size kept first copy name node root doc place line number buckets
    votes quality base_failed n_words text_hash label example lot prediction score rejected words
    grams _row held_out trains ids n_tokens sketch sketched n_shingles host path rule verdict
    pieces offset length start group""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, lang="aa"):
    """Generate multiline text made of sentences of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [40, 4, 1])[0] for word in random_words
    ).strip()


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words in ``text`` with random tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r\n\n",
    "one",
    "Two words",
    "TWO  WORDS",
    "a a a a a a",
    "same line\nsame line\n \n \nsame line\r\nlast\n",
    "no\u00a0break\u2003space \x1c\x85 nul\x00 here",
    "İstanbul ΟΔΟΣ ß e\u0301 \u0301 日本語のテキスト 😀😀 𝔘",
    "#*$%&|<> 12345 !!! ???",
    "<|endoftext|> <s> </s> <0x41> it's E S",
    "   leading and trailing" + " " * 40,
    "z" * 30_000,
    generate_text("long", 30_000),
]

EDGE_CASE_ROWS = [
    *((doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), generate_text("low", 80), None),
    (2**63 - 1, generate_text("high", 80), "aa"),
    (None, generate_text("unnamed", 80), "aa"),
    (None, None, None),
    *[(100, generate_text("repeated", 80), "aa")] * 3,
    (101, generate_text("twice 1", 80), "aa"),
    (101, generate_text("twice 2", 80), "aa"),
]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame of ``(doc_id, text[, lang])`` rows, plus the ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOC_SCHEMA.names, row)) for row in rows], DOC_SCHEMA
    )
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).withColumns(extra_columns).repartition(partitions)
    )


def read_stored_rows(data_dir, table, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def bag(rows):
    """Convert rows or a DataFrame to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def shingles(items, width):
    starts = range(max(1, len(items) - width + 1)) if items else ()
    return {tuple(items[start : start + width]) for start in starts}


def reference_components(n_nodes, edges):
    """Label each node in ``range(n_nodes)`` with the smallest id in its connected component."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return [min(members) for members in components]


def reference_similarity_components(sets, threshold):
    """Run ``reference_components`` on all pairs with Jaccard similarity >= ``threshold``."""
    min_jaccard = Fraction(str(threshold))
    pairs = itertools.combinations(enumerate(sets), 2)
    overlaps = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs)
    return reference_components(
        len(sets),
        [(i, j) for i, j, n, m in overlaps if n and n >= min_jaccard * (m - n)],
    )
