"""Extract failure messages and error events from test executions.

An *executions* DataFrame has ``row_id``, ``test_suite``, ``execution_result`` and messages,
stored either in the columns ``failure_message_1..M`` or in a ``messages`` array column. Other
columns are passed through. These transformations are row-wise and support batch and streaming.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_prepend,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
)

from failsift.functions.signatures import Mask, signatures
from failsift.functions.status import FAILED, UNSTABLE, has_status, is_failing
from failsift.functions.text import is_filled
from failsift.operators.partitions import repartition_small_input

MESSAGE_PREFIX = "failure_message_"


def message_columns(executions: DataFrame) -> list[str]:
    """Return the consecutive ``failure_message_1..M`` column names in the DataFrame."""
    candidates = (f"{MESSAGE_PREFIX}{position}" for position in itertools.count(1))
    return list(
        itertools.takewhile(lambda name: name in executions.columns, candidates)
    )


def messages_array(executions: DataFrame) -> Column:
    """Return each row's messages as an array, for either input schema."""
    if "messages" in executions.columns:
        # With a nullable array, the optimizer would repeat the masking in an inferred filter.
        return coalesce("messages", array())
    return array(*message_columns(executions))


def count_messages(executions: DataFrame) -> Column:
    """Count the non-blank messages in each row."""
    return size(F.filter(messages_array(executions), is_filled))


def is_reportable() -> Column:
    """Return whether an execution is reportable, i.e. it is failing and belongs to a suite."""
    return is_failing() & col("test_suite").isNotNull()


def with_signatures(
    executions: DataFrame, extra_masks: Sequence[Mask] = ()
) -> DataFrame:
    """Add a ``signatures`` array with one entry per message, null for blank messages.

    Masking dominates the cost of most jobs. An existing column is reused unless ``extra_masks``
    is given, so a log stored with its signatures is masked only once across jobs.
    """
    if "signatures" in executions.columns and not extra_masks:
        return executions
    signatures_col = signatures(messages_array(executions), extra_masks)
    return repartition_small_input(executions).withColumn("signatures", signatures_col)


def distinct_signatures() -> Column:
    """Return ``signatures`` without nulls or duplicates, leaving one entry per event."""
    return array_except("signatures", array(lit(None).cast("string")))


def failure_messages(executions: DataFrame) -> DataFrame:
    """Return one row per non-blank message of each failing execution, with or without a suite.

    Adds the 1-based ``message_pos`` and the unmodified ``message_raw``.
    """
    exploded_messages = posexplode(messages_array(executions))
    return (
        executions.filter(is_failing())
        .select("*", exploded_messages.alias("message_pos", "message_raw"))
        .filter(is_filled(col("message_raw")))
        .withColumn("message_pos", col("message_pos") + 1)
    )


def error_events(
    executions: DataFrame,
    extra_masks: Sequence[Mask] = (),
    *,
    with_executions: bool = False,
) -> DataFrame:
    """Return one row (an *event*) per reportable execution and distinct message signature.

    Adds ``signature``, the ``message_pos`` and ``message_raw`` of the first matching message,
    and the 0/1 flags ``is_failed`` and ``is_unstable``. Duplicate events can only come from the
    same input row, so they are deduplicated within the row without a shuffle.

    ``with_executions`` adds a row with a null signature and ``message_pos`` 0 for each reportable
    execution, so that a single pass can count both executions and events.
    """
    position = col("message_pos")
    padded_signatures = array_prepend("signatures", lit(None).cast("string"))
    is_event = array_position("signatures", col("signature")) == position
    should_keep = (is_event | (position == 0)) if with_executions else is_event
    return (
        with_signatures(executions.filter(is_reportable()), extra_masks)
        # A non-outer explode triggers an inferred non-empty filter, which would repeat the masking.
        .select(
            "*", posexplode_outer(padded_signatures).alias("message_pos", "signature")
        )
        .filter(should_keep)
        .withColumns(
            {
                "message_raw": get(messages_array(executions), position - 1),
                "is_failed": has_status(FAILED).cast("int"),
                "is_unstable": has_status(UNSTABLE).cast("int"),
            }
        )
    )
