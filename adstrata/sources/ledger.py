"""A persistent log of per-batch metrics, used to compute lifetime totals for each job."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from adstrata.sources import files

_BATCH_RECORD_SCHEMA = (
    "job string, run_id string, batch_id bigint, rows_read bigint, rows_written bigint, "
    "events_written bigint, seconds double"
)


@dataclass(frozen=True)
class BatchRecord:
    """Metrics for a single batch.

    Attributes:
        run_id: The ID of a stream's checkpoint, which scopes its batch IDs, or of a batch job run.
        events_written: For silver, the number of events aggregated into the written rows.
    """

    job: str
    run_id: str
    batch_id: int
    rows_read: int
    rows_written: int
    seconds: float
    events_written: int | None = None


@dataclass(frozen=True)
class BatchLedger:
    """A JSON table with one small file per batch, which any number of jobs can append to."""

    spark: SparkSession
    path: str

    def record(self, batch: BatchRecord) -> None:
        """Write a batch's record, unless an earlier attempt already wrote it."""
        record_path = files.child(
            self.path, f"{batch.job}-{batch.run_id}-{batch.batch_id}.json"
        )
        if not files.exists(self.spark, record_path):
            files.create_text(self.spark, record_path, json.dumps(asdict(batch)))

    def record_run(
        self, job: str, rows_read: int, rows_written: int, seconds: float
    ) -> None:
        """Record a batch job run as a single batch."""
        self.record(
            BatchRecord(job, uuid.uuid4().hex, 0, rows_read, rows_written, seconds)
        )

    def batches(self) -> DataFrame:
        """Read all batch records."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.json(self.path, _BATCH_RECORD_SCHEMA)

    def totals(self) -> DataFrame:
        """Return batch, row and runtime totals per job, with batch duration percentiles and max."""
        percentiles = (
            percentile_approx("seconds", percent / 100).alias(f"seconds_p{percent}")
            for percent in (50, 90, 99)
        )
        sums = (
            F.sum(name).alias(name) for name in ("rows_read", "rows_written", "seconds")
        )
        batch_count = count("*").alias("batches")
        max_duration = F.max("seconds").alias("seconds_max")
        return (
            self.batches()
            .groupBy("job")
            .agg(batch_count, *sums, *percentiles, max_duration)
        )
