"""Job runs and the append-only logs of their task attempts and check results."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from supplylake.files import FileSystem
from supplylake.frames import create_local_dataframe

RUN_LOG_SCHEMA = (
    "job_name STRING, run_id STRING, task_id STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "status STRING, records_processed BIGINT, records_failed BIGINT, error_message STRING"
)
CHECK_RESULT_SCHEMA = "table_name STRING, check_name STRING, column_name STRING, failures BIGINT, outcome STRING"
CHECK_LOG_SCHEMA = f"job_name STRING, run_id STRING, task_id STRING, checked_at TIMESTAMP_NTZ, {CHECK_RESULT_SCHEMA}"

ERROR_TAIL_LENGTH = 2000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for all timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One execution of a job. ``dates`` are the logical dates to ingest; None means all delivered dates."""

    run_id: str = field(default_factory=lambda: f"manual-{uuid.uuid4().hex}")
    dates: tuple[date, ...] | None = None
    job_name: str = "supplylake"
    started_at: datetime = field(default_factory=utc_now)


@dataclass
class TaskAttempt:
    """Record counters that a task updates while it runs."""

    records_processed: int = 0
    records_failed: int = 0


def error_tail(error: BaseException) -> str:
    """Return the tail of an error message, with JVM stack frames removed so the root cause survives truncation."""
    lines = f"{type(error).__name__}: {error}".splitlines()
    return "\n".join(
        line for line in lines if not line.lstrip("\t").startswith(("at ", "... "))
    )[-ERROR_TAIL_LENGTH:]


class AppendOnlyLog:
    """A small append-only table. Each append writes to its own directory, so concurrent writers never conflict."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        if not FileSystem(self.spark, self.path).exists(self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, rows: Iterable[Sequence]) -> None:
        output_dir = f"{self.path}/{utc_now():%Y-%m-%d}/{uuid.uuid4()}"
        create_local_dataframe(self.spark, rows, self.schema).coalesce(1).write.parquet(
            output_dir
        )


class RunLog(AppendOnlyLog):
    """A log with one row per task attempt, written when the attempt ends."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RUN_LOG_SCHEMA)

    def attempts(self, run: Run) -> DataFrame:
        """Return all task attempts for a run, across restarts."""
        log_df = self.read()
        return log_df.filter(
            (log_df.job_name == run.job_name) & (log_df.run_id == run.run_id)
        )

    @contextmanager
    def attempt(self, run: Run, task_id: str) -> Iterator[TaskAttempt]:
        """Log the enclosed block as a success, or log it as a failure and re-raise its exception."""
        common_fields = (run.job_name, run.run_id, task_id, utc_now())
        attempt = TaskAttempt()
        try:
            yield attempt
        except Exception as error:
            self.append(
                [
                    (
                        *common_fields,
                        utc_now(),
                        "failed",
                        0,
                        attempt.records_failed,
                        error_tail(error),
                    )
                ]
            )
            raise
        self.append(
            [
                (
                    *common_fields,
                    utc_now(),
                    "success",
                    attempt.records_processed,
                    attempt.records_failed,
                    None,
                )
            ]
        )
