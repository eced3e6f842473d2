"""Daily pipeline: ingest five sources, rebuild silver, publish gold and run data quality checks."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import FEEDS
from supplylake.frames import map_concurrently, create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.checks import Check
from supplylake.operators.versions import get_max_row_per_key
from supplylake.plans.gold import publish_gold
from supplylake.plans.ingest import ingest_feed, ingest_market
from supplylake.plans.quality import BUSINESS_CHECKS, run_checks
from supplylake.plans.silver import rebuild_silver, update_silver
from supplylake.sources.lake import Lake
from supplylake.sources.run_log import Run, error_tail

logger = logging.getLogger(__name__)

INGEST_TASKS = (*(f"ingest_{source.name}" for source in FEEDS), "ingest_market")
STAGES = (INGEST_TASKS, ("bronze_to_silver",), ("silver_to_gold",), ("quality_checks",))
DAILY_TASKS = tuple(task_id for stage in STAGES for task_id in stage)


@dataclass(frozen=True)
class TaskOutcome:
    """Result of a task. ``records_processed`` is set only on success, and ``error_message`` only on failure."""

    task_id: str
    status: str
    records_processed: int = 0
    error_message: str | None = None


def run_daily(
    lake: Lake,
    input_dir: str,
    run: Run,
    checks: Sequence[Check] = BUSINESS_CHECKS,
    incremental: bool = False,
) -> list[TaskOutcome]:
    """Run the eight tasks and return their outcomes: ``success``, ``failed``, or ``skipped`` after an upstream failure.

    Ingest tasks run concurrently and fail independently. Gold is published before the quality checks and is not
    rolled back if they fail. Rerunning with the same run ID resumes the run: tasks already logged as successful are
    not repeated. An ``incremental`` run produces the same tables but parses only new bronze date partitions.
    """
    refresh_silver = update_silver if incremental else rebuild_silver

    def run_quality_checks() -> int:
        run_checks(lake, run, checks)
        return 0

    task_callables: dict[str, Callable[[], int]] = {
        **{
            f"ingest_{feed.name}": partial(ingest_feed, lake, feed, input_dir, run)
            for feed in FEEDS
        },
        "ingest_market": lambda: ingest_market(lake, input_dir, run).records,
        "bronze_to_silver": lambda: sum(
            summary.silver_rows for summary in refresh_silver(lake, run)
        ),
        "silver_to_gold": lambda: sum(
            control.row_count for control in publish_gold(lake, run)
        ),
        "quality_checks": run_quality_checks,
    }
    successes_by_task = (
        lake.log.attempts(run).filter("status = 'success'").groupBy("task_id")
    )
    completed_task_records = dict(
        successes_by_task.agg(
            *aliased_exprs(records="max_by(records_processed, end_time)")
        ).collect()
    )

    def run_task(task_id: str) -> TaskOutcome:
        if task_id in completed_task_records:
            logger.info(
                "%s: %s succeeded before and is not repeated", run.run_id, task_id
            )
            return TaskOutcome(task_id, "success", completed_task_records[task_id])
        logger.info("%s: starting %s", run.run_id, task_id)
        lake.spark.sparkContext.setJobDescription(f"{run.run_id}: {task_id}")
        try:
            return TaskOutcome(task_id, "success", task_callables[task_id]())
        except Exception as error:
            logger.error("%s: %s failed: %s", run.run_id, task_id, error_tail(error))
            return TaskOutcome(task_id, "failed", error_message=error_tail(error))

    outcomes: list[TaskOutcome] = []
    for stage in STAGES:
        if all(outcome.status == "success" for outcome in outcomes):
            outcomes += map_concurrently(lake.spark, run_task, stage)
        else:
            outcomes += [TaskOutcome(task_id, "skipped") for task_id in stage]
    return outcomes


def outcomes_to_df(spark: SparkSession, outcomes: Sequence[TaskOutcome]) -> DataFrame:
    """Convert the outcomes of ``run_daily`` to a DataFrame with one row per task."""
    schema = (
        "task_id STRING, status STRING, records_processed BIGINT, error_message STRING"
    )
    return create_local_dataframe(spark, map(astuple, outcomes), schema)


def get_run_progress(lake: Lake, run: Run) -> DataFrame:
    """Return each task's attempt counts across all restarts of a run and its latest result, from the run log."""
    tasks_df = create_local_dataframe(lake.spark, zip(DAILY_TASKS), "task_id STRING")
    latest_attempts_df = get_max_row_per_key(
        lake.log.attempts(run),
        ["task_id"],
        ["end_time", "status", "records_processed"],
        attempts="count(*)",
        failed_attempts="count_if(status = 'failed')",
    )
    return tasks_df.join(latest_attempts_df, "task_id", "left").selectExpr(
        "task_id",
        "int(coalesce(attempts, 0)) AS attempts",
        "int(coalesce(failed_attempts, 0)) AS failed_attempts",
        "coalesce(status, 'skipped') AS status",
        "coalesce(records_processed, 0) AS records_processed",
    )
