"""Reports on the run log. Exact duplicate rows are treated as repeated log entries for a single attempt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import seconds_between
from supplylake.operators.running import compute_distribution, median_expr
from supplylake.operators.versions import get_max_row_per_key
from supplylake.plans.daily import DAILY_TASKS
from supplylake.sources.lake import open_tables
from supplylake.sources.run_log import ERROR_TAIL_LENGTH

RUN_KEY = ["job_name", "run_id"]
TASK_RUN_KEY = [*RUN_KEY, "task_id"]

# When attempts tie on end time, a success sorts as the latest.
ATTEMPT_ORDER = ["end_time", "status", "error_message"]


def find_unresolved_failures(log: DataFrame) -> DataFrame:
    """Return the latest attempt per run and task, if that attempt failed."""
    latest_attempts = get_max_row_per_key(
        log.distinct(), TASK_RUN_KEY, ATTEMPT_ORDER, attempts="count(*)"
    )
    return latest_attempts.filter("status = 'failed'").selectExpr(
        *TASK_RUN_KEY,
        "attempts",
        "end_time AS failed_at",
        f"right(error_message, {ERROR_TAIL_LENGTH}) AS error_tail",
    )


def unresolved_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tasks that need a restart because their latest attempt failed, with the tail of the error message.

    One row per job, run and task. Failures resolved by a successful retry are excluded. ``error_tail`` is the last
    2,000 characters of the message, which usually contain the root cause.
    """
    return find_unresolved_failures(open_tables(spark, data_dir).run_log())


def summarise_runs(
    log: DataFrame, expected_tasks: Sequence[str] = DAILY_TASKS
) -> DataFrame:
    """Aggregate the latest attempt of each task into one row per run.

    A killed run logs no failure, so it is detected by having logged some but not all of the ``expected_tasks``.
    """
    latest_attempts = get_max_row_per_key(
        log.distinct(),
        TASK_RUN_KEY,
        [*ATTEMPT_ORDER, "records_processed"],
        attempts="count(*)",
        failures="count_if(status = 'failed')",
        started_at="min(start_time)",
    )
    slowest_task = "max_by(task_id, struct(end_time - started_at, task_id)) FILTER (WHERE started_at <= end_time)"
    outcome = f"""CASE
        WHEN bool_or(status = 'failed') THEN 'failed'
        WHEN count_if(is_expected) BETWEEN 1 AND {len(expected_tasks) - 1} THEN 'incomplete'
        WHEN sum(failures) > 0 THEN 'recovered'
        ELSE 'success' END"""
    latest_attempts = latest_attempts.withColumn(
        "is_expected", latest_attempts.task_id.isin(*expected_tasks)
    )
    return latest_attempts.groupBy(*RUN_KEY).agg(
        *aliased_exprs(
            outcome=outcome,
            tasks="count(*)",
            retries="sum(attempts - 1)",
            records_processed="sum(if(status = 'success', records_processed, 0))",
            started_at="min(started_at)",
            ended_at="max(end_time)",
            slowest_task=slowest_task,
        )
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's outcome, retry count, records processed and slowest task.

    A run is ``failed`` if any task's latest attempt failed, ``incomplete`` if it otherwise logged only some of the
    daily job's eight tasks, and ``recovered`` if only earlier attempts failed. ``slowest_task`` is based on the time
    from a task's first start to its last end, so it includes retry delays.
    """
    return summarise_runs(open_tables(spark, data_dir).run_log())


def summarise_task_reliability(log: DataFrame) -> DataFrame:
    """Summarise attempts per job and task. The median is exact and computed without collecting the durations."""
    task_key = ["job_name", "task_id"]
    attempts = log.distinct()
    attempt_stats = attempts.groupBy(*task_key).agg(
        *aliased_exprs(
            runs="count(DISTINCT run_id)",
            attempts="count(*)",
            failure_rate="avg(int(status = 'failed'))",
            records_processed="sum(if(status = 'success', records_processed, 0))",
        )
    )
    durations = attempts.filter(
        "status = 'success' AND end_time >= start_time"
    ).selectExpr(*task_key, f"{seconds_between('start_time', 'end_time')} AS seconds")
    duration_stats = (
        compute_distribution(durations, task_key, "seconds")
        .groupBy(*task_key)
        .agg(
            *aliased_exprs(
                median_seconds=f"double({median_expr('seconds')})",
                max_seconds="double(max(seconds))",
            )
        )
    )
    return attempt_stats.join(duration_stats, task_key, "left")


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure rate, records processed and duration per job and task.

    ``failure_rate`` is the fraction of all ``attempts`` that failed. Record counts and durations cover only successful
    attempts. Durations exclude attempts that have no start time or end before they start.
    """
    return summarise_task_reliability(open_tables(spark, data_dir).run_log())
