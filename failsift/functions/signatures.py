"""Normalize error messages into signatures by masking volatile tokens.

Messages that differ only in IDs, addresses, numbers or quoted values describe the same error and
share a signature. Signatures are grouping keys, not a form of redaction: reports show raw text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    transform,
    trim,
    when,
)

from failsift.functions.text import SPACE, is_filled


@dataclass(frozen=True)
class Mask:
    """A Java regex replacement rule for lowercased text, with Unicode-aware character classes.

    ``may_match`` is an optional prefilter that must be true for any text the pattern matches. A
    substring search costs a tenth of a regex match, and most messages need only a few masks.
    """

    name: str
    pattern: str
    replacement: str
    may_match: Callable[[Column], Column] | None = None

    def apply(self, text: Column) -> Column:
        """Replace every match of the pattern in ``text``."""
        masked = regexp_replace(text, f"(?U){self.pattern}", self.replacement)
        return (
            when(self.may_match(text), masked).otherwise(text)
            if self.may_match
            else masked
        )


def _contains(substring: str, times: int = 1) -> Callable[[Column], Column]:
    if times == 1:
        return lambda text: text.contains(substring)
    return lambda text: substring_index(text, substring, times) != text


# Masking rules in application order, from most specific to most general.
MASKS = (
    Mask(
        "project_label",
        rf"""(?i)\bproject{SPACE}*+[:=]?{SPACE}*+("[^"]+"|'[^']+'|[a-z0-9][\w.-]{{2,}})""",
        "project <project>",
        _contains("project"),
    ),
    Mask("e2e_token", r"(?i)\be2e_[a-z0-9_]{4,}\b", "<project>", _contains("e2e_")),
    Mask(
        "project_name",
        rf"(?i)\bproject{SPACE}+[a-z0-9_]{{4,}}\b",
        "project <project>",
        _contains("project"),
    ),
    Mask(
        "uuid",
        r"\b[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\b",
        "<uuid>",
        _contains("-", times=4),
    ),
    Mask("ip", r"\b\d{1,3}(\.\d{1,3}){3}\b", "<ip>", _contains(".", times=3)),
    Mask("number", r"\b\d+\b", "<num>"),
    Mask("hex", r"\b[0-9a-f]{8,}\b", "<hex>"),
    Mask(
        "quoted",
        r"""("[^"\n]{4,}"|'[^'\n]{4,}')""",
        "<str>",
        lambda text: text.contains('"') | text.contains("'"),
    ),
)
IP_ADDRESS = next(mask.pattern for mask in MASKS if mask.name == "ip")


def fold_case(text: Column) -> Column:
    """Convert the text to lowercase (Unicode-aware)."""
    return lower(text)


def unescape_backslashes(text: Column) -> Column:
    """Replace each pair of backslashes with one, in a single pass."""
    return replace(text, lit("\\\\"), lit("\\"))


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # Single spaces are already normalized, and skipping them saves one replacement per word.
    return trim(regexp_replace(text, f"(?U){SPACE}(?:{SPACE}+|(?<! ))", " "))


def masking_steps(
    extra_masks: Sequence[Mask] = (),
) -> list[tuple[str, Callable[[Column], Column]]]:
    """Return the named normalization steps. ``extra_masks`` run after the built-in masks."""
    return [
        ("lower_case", fold_case),
        *((mask.name, mask.apply) for mask in (*MASKS, *extra_masks)),
        ("backslashes", unescape_backslashes),
        ("white_space", collapse_whitespace),
    ]


def signatures(messages: Column, extra_masks: Sequence[Mask] = ()) -> Column:
    """Compute the signature of each message in an array; null or blank messages map to null.

    The steps are not idempotent, so never apply them to an existing signature. Each step runs in
    a separate ``transform``, so it can reference its input twice without re-evaluating it.
    """
    normalized = transform(messages, lambda message: when(is_filled(message), message))
    for _, step in masking_steps(extra_masks):
        normalized = transform(normalized, step)
    return normalized


def signature(message: Column, extra_masks: Sequence[Mask] = ()) -> Column:
    """Cast a message to string and return its signature, or an empty string if null or blank."""
    return coalesce(signatures(array(message.cast("string")), extra_masks)[0], lit(""))
