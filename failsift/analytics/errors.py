"""Cross-suite error analysis: top errors, co-occurrence, and the addresses and source files involved."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from failsift.functions.signatures import IP_ADDRESS, signature
from failsift.operators.counts import (
    COUNT_COLUMNS,
    TEST_KEYS,
    count_events,
    most_frequent,
    count_by_status,
    sum_columns,
)
from failsift.operators.events import (
    error_events,
    failure_messages,
    is_reportable,
    messages_array,
    with_signatures,
)
from failsift.operators.joins import lookup_join
from failsift.operators.partitions import repartition_small_input
from failsift.sources.workspace import materialize

# Matches the location in a JavaScript or JVM stack frame, such as (pages/cart.js:41).
_STACK_FRAME_PATTERN = r"\(([^\s():]+\.[A-Za-z]+):([0-9]{1,9})(?::[0-9]+)?\)"


def cross_suite_top_errors(executions: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most frequent errors with their suite, test and build counts and time lost.

    Exact distinct counts and raw message lookups are expensive, so they run only for the top ``n``.
    """
    columns = (
        *TEST_KEYS,
        "signature",
        "build_id",
        "duration_ms",
        "is_failed",
        "is_unstable",
    )
    events = materialize(
        error_events(executions).select(*columns, "message_pos", "row_id")
    )
    first_occurrence = F.min(struct("message_pos", "row_id")).alias("first")
    lost_ms = F.sum(greatest("duration_ms", lit(0))).alias("lost_ms")
    sort_keys = (desc("events"), "signature")
    top_errors = materialize(
        count_events(
            events, ["signature"], *count_by_status(), lost_ms, first_occurrence
        )
        .orderBy(*sort_keys)
        .limit(n)
        .withColumn("error_rank", row_number().over(Window.orderBy(*sort_keys)))
    )
    # top_errors has at most n rows, so it is always safe to broadcast.
    distinct_counts = (
        events.join(broadcast(top_errors.select("signature")), "signature", "left_semi")
        .groupBy("signature")
        .agg(
            count_distinct("test_suite").alias("suites"),
            count_distinct(*TEST_KEYS).alias("tests"),
            count_distinct("build_id").alias("builds"),
        )
    )
    raw_messages = executions.filter(is_reportable()).select(
        "row_id", messages_array(executions).alias("raw")
    )
    example_rows = raw_messages.join(
        broadcast(top_errors), col("row_id") == col("first.row_id")
    )
    example_message = get("raw", col("first.message_pos") - 1).alias("example_message")
    return (
        example_rows.dropDuplicates(["signature"])
        .join(distinct_counts, "signature")
        .select(
            "error_rank",
            "signature",
            *COUNT_COLUMNS,
            "suites",
            "tests",
            "builds",
            "lost_ms",
            example_message,
        )
    )


def error_cooccurrence(executions: DataFrame, min_executions: int = 3) -> DataFrame:
    """Compute association rules from first to second error for executions with two distinct errors.

    ``confidence`` is the probability of the second error given the first, and ``lift`` is the
    confidence divided by the overall probability of the second error.
    """
    pair_keys = ("first_signature", "second_signature")
    has_both_messages = (
        col("failure_message_1").isNotNull() & col("failure_message_2").isNotNull()
    )
    first = get("signatures", 0)
    second = get("signatures", 1)
    # Use a generator because a filter would be pushed down and re-run masking on every row.
    pair_if_distinct = inline(when(first != second, array(struct(first, second))))
    pairs = materialize(
        with_signatures(executions.filter(is_reportable() & has_both_messages))
        .select("test_suite", pair_if_distinct.alias(*pair_keys))
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("executions"), count_distinct("test_suite").alias("suites")
        )
    )
    rules = pairs.filter(col("executions") >= min_executions)
    for key, total_column in zip(pair_keys, ("with_first", "with_second")):
        rules = lookup_join(
            rules,
            pairs.groupBy(key).agg(F.sum("executions").alias(total_column)),
            [key],
        )
    confidence = col("executions") / col("with_first")
    second_support = col("with_second") / pairs.agg(*sum_columns("executions")).scalar()
    return rules.select(
        *pairs.columns,
        confidence.alias("confidence"),
        (confidence / second_support).alias("lift"),
    )


def failing_addresses(executions: DataFrame) -> DataFrame:
    """Count mentions of each IP address in raw failure messages, since signatures mask them."""
    pattern = f"(?U){IP_ADDRESS}"
    addresses = explode(regexp_extract_all("message_raw", lit(pattern), 0))
    mentions = (
        repartition_small_input(
            failure_messages(executions).filter(col("message_raw").rlike(pattern))
        )
        .withColumn("signature", signature(col("message_raw")))
        .withColumn("address", addresses)
    )
    dimensions = ("signature", "row_id", "test_suite")
    return (
        mentions.groupingSets(
            [["address", dimension] for dimension in dimensions], "address", *dimensions
        )
        .agg(count("*").alias("mentions"))
        .groupBy("address")
        .agg(
            F.sum(when(col("signature").isNotNull(), col("mentions"))).alias(
                "mentions"
            ),
            count("row_id").alias("executions"),
            count("test_suite").alias("suites"),
            most_frequent("signature", "mentions").alias("top_signature"),
        )
    )


def stack_frame_hotspots(executions: DataFrame) -> DataFrame:
    """Count the failure messages whose stack traces reference each source file.

    ``innermost`` counts messages where the file is in the first frame, where the error was raised.
    ``top_line`` is the most frequent line number, using each message's first frame for that file.
    """
    files, lines = (
        regexp_extract_all("message_raw", lit(_STACK_FRAME_PATTERN), group)
        for group in (1, 2)
    )
    frames = (
        failure_messages(executions)
        .withColumns({"files": files, "lines": lines})
        .select("*", posexplode_outer("files").alias("depth", "source_file"))
        .filter(array_position("files", col("source_file")) == col("depth") + 1)
        .withColumn("line", get("lines", "depth").cast("int"))
    )
    dimensions = ("line", "test_suite")
    is_line_group = col("line").isNotNull()
    return (
        frames.groupingSets(
            [["source_file", dimension] for dimension in dimensions],
            "source_file",
            *dimensions,
        )
        .agg(
            count("*").alias("messages"), count_if(col("depth") == 0).alias("innermost")
        )
        .groupBy("source_file")
        .agg(
            F.sum(when(is_line_group, col("messages"))).alias("messages"),
            F.sum(when(is_line_group, col("innermost"))).alias("innermost"),
            count("test_suite").alias("suites"),
            most_frequent("line", "messages").alias("top_line"),
        )
    )
