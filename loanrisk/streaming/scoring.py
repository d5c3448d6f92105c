"""Validate, score and audit scoring requests as they arrive in a folder.

Two streaming queries read the same request files: one appends audit records
as JSON lines to a file sink, one appends rejected requests with their
violations to the quarantine.  File sinks commit each micro-batch through
their own log, so a stop and a restart from the checkpoint write every
record exactly once; request ids and times come from the input, so replays
give identical records.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk.operators.requests import checked_requests
from loanrisk.operators.scoring import audit_records
from loanrisk.operators.training import ModelBundle
from loanrisk.sources.files import JSON_TIMESTAMP_FORMAT
from loanrisk.sources.tables import SCHEMAS


def scoring_streams(spark: SparkSession, source: str, bundle: ModelBundle, audit: str, quarantine: str,
                    checkpoint: str, once: bool = True, max_files: int | None = None) -> list[StreamingQuery]:
    """Start the audit and quarantine streams over the request files in `source`."""
    reader = spark.readStream.schema(SCHEMAS["score_requests"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    requests = reader.parquet(source)
    records = audit_records(requests, bundle)
    rejected = checked_requests(requests).where(~F.col("valid")).select(
        "request_id", "received_at", "source", "body", "violations")

    def start(df, fmt: str, path: str, name: str, **options) -> StreamingQuery:
        w = df.writeStream.format(fmt).outputMode("append").option("path", path) \
            .option("checkpointLocation", f"{checkpoint}/{name}")
        for k, v in options.items():
            w = w.option(k, v)
        w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
        return w.start()

    return [start(records, "json", audit, "audit", ignoreNullFields=False, timestampFormat=JSON_TIMESTAMP_FORMAT),
            start(rejected, "parquet", quarantine, "quarantine")]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
