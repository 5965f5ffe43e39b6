"""Data quality audits of the execution log and message masking, used to assess report reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    getbit,
    inline,
    lit,
    posexplode_outer,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    upper,
    when,
    zeroifnull,
)

from failsift.functions.signatures import masking_steps
from failsift.functions.status import FAILING, is_failing
from failsift.functions.text import strip_space
from failsift.functions.times import is_on_time, seconds_between
from failsift.operators.events import (
    count_messages,
    distinct_signatures,
    failure_messages,
    is_reportable,
    message_columns,
    with_signatures,
)
from failsift.operators.partitions import repartition_small_input
from failsift.sources.workspace import materialize

# A redelivered execution differs from the original only in these columns.
DELIVERY_COLUMNS = ("row_id", "received_at")


def sha256_fingerprint(*columns: str) -> Column:
    """Return a SHA-256 digest of the columns that distinguishes null from an empty string."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), json_options), 256))


def status_value_audit(executions: DataFrame) -> DataFrame:
    """Count executions by status. A ``near_miss`` is a malformed failure status that reports ignore."""
    is_normalized_failure = upper(strip_space(col("execution_result"))).isin(*FAILING)
    treatment = (
        when(is_failing(), "counted")
        .when(is_normalized_failure, "near_miss")
        .otherwise("ignored")
    )
    return (
        executions.groupBy("execution_result")
        .agg(
            count("*").alias("executions"),
            count_if(count_messages(executions) > 0).alias("with_message"),
            count_if(col("test_suite").isNull()).alias("without_suite"),
        )
        .withColumn("treatment", treatment)
    )


def duplicate_execution_audit(executions: DataFrame) -> DataFrame:
    """Find executions logged more than once and count the extra events from the duplicates.

    Duplicates are identified by fingerprint, and only the first row of each group is masked.
    """
    fingerprint = sha256_fingerprint(*executions.drop(*DELIVERY_COLUMNS).columns)
    duplicates = materialize(
        executions.groupBy(fingerprint.alias("identity"), "build_id", "test_suite")
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("copies") > 1)
        .drop("identity")
    )
    originals = executions.filter(is_reportable()).join(
        duplicates, "row_id", "left_semi"
    )
    events_per_row = size(distinct_signatures()).alias("each")
    event_counts = with_signatures(originals).select("row_id", events_per_row)
    return duplicates.join(event_counts, "row_id", "left").select(
        col("row_id").alias("first_row_id"),
        "build_id",
        "test_suite",
        "copies",
        "first_received",
        "last_received",
        ((col("copies") - 1) * zeroifnull("each")).alias("surplus_events"),
    )


def arrival_delay_audit(executions: DataFrame) -> DataFrame:
    """Report each agent's ingestion delay and how many results the hourly counts would exclude.

    ``ahead`` counts results whose finish time is after their arrival time, which indicates clock skew.
    """
    finished_at = col("finished_at")
    received_at = col("received_at")
    delay_seconds = seconds_between(finished_at, received_at).cast("double")
    return executions.groupBy("agent").agg(
        count("*").alias("executions"),
        count_if(finished_at.isNull()).alias("undated"),
        count_if(finished_at.isNotNull() & ~is_on_time()).alias("late"),
        count_if(finished_at > received_at).alias("ahead"),
        F.min(delay_seconds).alias("min_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )


def message_signatures(executions: DataFrame) -> DataFrame:
    """Return ``signature_1..M`` for every row, regardless of status. Blank messages yield empty strings."""
    return with_signatures(executions).select(
        "row_id",
        *(
            coalesce(get("signatures", index), lit("")).alias(f"signature_{index + 1}")
            for index in range(len(message_columns(executions)))
        ),
    )


def mask_trace(executions: DataFrame) -> DataFrame:
    """Return each failure message's text after every masking step that changed it.

    Use this to debug why two messages did or did not get the same signature.
    """
    step_name = get(lit(_step_names()), "step_no").alias("step_name")
    return _mask_step_changes(executions).select(
        "row_id", "message_pos", "step_no", step_name, "text"
    )


def mask_step_effects(executions: DataFrame) -> DataFrame:
    """Count the messages changed by each masking step and the distinct texts remaining after it.

    Most steps leave most messages unchanged, so each text is shuffled once rather than once per
    step, with a bitmask of the steps that output it.
    """
    step_names = _step_names()
    steps = range(len(step_names))
    step_bitmask = sum(
        when(get("texts", step) == col("text"), 1 << step).otherwise(0)
        for step in steps
    )
    changed_columns = [f"changed_{step}" for step in steps]
    text_stats = (
        _mask_step_changes(executions)
        .select("text", "step_no", step_bitmask.alias("stands_after"))
        .groupBy("text")
        .agg(
            bit_or("stands_after").alias("stands_after"),
            *(
                count_if(col("step_no") == step).alias(changed_columns[step])
                for step in steps
            ),
        )
    )
    step_stats = (
        struct(
            lit(step).alias("step_no"),
            lit(step_names[step]).alias("step_name"),
            F.sum(changed_columns[step] if step else lit(0)).alias("changed_messages"),
            F.sum(getbit("stands_after", lit(step))).alias("distinct_texts"),
        )
        for step in steps
    )
    return (
        text_stats.agg(array(*step_stats).alias("effects"))
        .select(inline("effects"))
        .fillna(0)
    )


def _step_names() -> list[str]:
    return ["raw", *(name for name, _ in masking_steps())]


def _mask_step_changes(executions: DataFrame) -> DataFrame:
    """Return one row per raw message (step 0) and one per step that changes its ``text``."""
    messages = failure_messages(
        repartition_small_input(executions.filter(is_failing()))
    )
    step_columns = ["message_raw"]
    for name, step_fn in masking_steps():
        messages = messages.withColumn(f"after_{name}", step_fn(col(step_columns[-1])))
        step_columns.append(f"after_{name}")
    return (
        messages.select("row_id", "message_pos", array(*step_columns).alias("texts"))
        .select("*", posexplode_outer("texts").alias("step_no", "text"))
        .filter(~col("text").eqNullSafe(get("texts", col("step_no") - 1)))
    )
