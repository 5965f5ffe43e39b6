"""Whitespace handling and tokenization for messages and signatures."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
)

# Unicode whitespace plus the separators U+001C to U+001F. Requires the (?U) flag.
SPACE = r"[\s\x1c-\x1f]"
NOT_SPACE = r"[^\s\x1c-\x1f]"

# A maximal ASCII alphanumeric sequence containing a digit, such as 500ms or 0x7ffe.
DIGIT_RUN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Captures letter-only sequences. Sequences containing a digit are consumed but not captured.
_WORD = r"((?>\p{L}+))(?!\p{Nd})|[\p{L}\p{Nd}]+"


def is_filled(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; null input yields null."""
    return text.rlike(f"(?U){NOT_SPACE}")


def strip_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return regexp_extract(text, f"(?Us){NOT_SPACE}(?:.*{NOT_SPACE})?", 0)


def tokens(signature: Column | str) -> Column:
    """Split a signature on spaces, preserving token order and punctuation."""
    return split(signature, " ")


def word_set(signature: Column | str) -> Column:
    """Extract the sorted, distinct words. ``<num>`` yields ``num``; ``500ms`` is ignored."""
    matches = regexp_extract_all(signature, lit(_WORD), 1)
    return sort_array(array_distinct(array_remove(matches, "")))


def stem(signature: Column | str) -> Column:
    """Replace each unmasked alphanumeric sequence that contains a digit with ``#``."""
    return regexp_replace(signature, DIGIT_RUN, "#")
