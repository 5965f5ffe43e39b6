"""Map the columns of an input table to the schema that the other operators expect."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from failsift.operators.events import MESSAGE_PREFIX

log = logging.getLogger(__name__)


class InputError(ValueError):
    """The input is missing, unreadable or lacks the columns that a report needs."""


@dataclass(frozen=True)
class Layout:
    """Input column mapping. Names are matched exactly, including case and spaces.

    ``messages`` is a list or a comma-separated string. Each error's example message comes from
    the earliest listed column, with ties broken by the lowest ``order`` value. Without an
    ``order`` column, rows are ordered by their position in the DataFrame's partitions.
    """

    suite: str = "TEST_SUITE"
    status: str = "EXECUTION RESULT"
    messages: str | Sequence[str] = "FAILURE MESSAGE 1,FAILURE MESSAGE 2"
    order: str | None = None

    @property
    def message_names(self) -> list[str]:
        """The configured message column names, trimmed and without empty entries."""
        names = (
            self.messages.split(",")
            if isinstance(self.messages, str)
            else self.messages
        )
        return [name.strip() for name in names if name.strip()]


def bind_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select ``row_id``, ``test_suite``, ``execution_result`` and ``failure_message_1..M``.

    Raises ``InputError`` if the suite, status or configured order column is missing, or if all
    message columns are. If only some message columns are missing, logs a warning and uses the rest.
    """
    required = [
        name for name in (layout.suite, layout.status, layout.order) if name is not None
    ]
    input_cols = df.columns
    if missing_required := [name for name in required if name not in input_cols]:
        raise InputError(
            f"the input lacks the required columns {missing_required}; it has {input_cols}"
        )
    message_cols = [name for name in layout.message_names if name in input_cols]
    if not message_cols:
        raise InputError(
            f"the input has none of the message columns {layout.message_names}"
        )
    if missing_messages := [
        name for name in layout.message_names if name not in input_cols
    ]:
        log.warning(
            "going on without the missing message columns: %s",
            ", ".join(missing_messages),
        )

    # Positional names avoid problems with dots, backticks and names that differ only in case.
    renamed = df.toDF(*(f"c{index}" for index in range(len(input_cols))))
    cols_by_name = {
        name: col(f"c{input_cols.index(name)}") for name in (*required, *message_cols)
    }
    row_id = (
        monotonically_increasing_id()
        if layout.order is None
        else cols_by_name[layout.order]
    )
    return renamed.select(
        row_id.alias("row_id"),
        cols_by_name[layout.suite].cast("string").alias("test_suite"),
        cols_by_name[layout.status].cast("string").alias("execution_result"),
        *(
            cols_by_name[name].cast("string").alias(f"{MESSAGE_PREFIX}{position}")
            for position, name in enumerate(message_cols, start=1)
        ),
    )
