"""The per-route latency, error and volume summary kept current as the access log grows.

The log arrives as files in a folder.  The summary is a streaming aggregate
in complete mode whose state is one row per monitored route, so no watermark
is needed; every micro-batch replaces the stored summary, and a restart
resumes from the checkpointed state without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanrisk.operators.logs import route_summary
from loanrisk.sources.tables import SCHEMAS


def route_summary_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Start the stream; with `once` it processes what is there and stops."""
    calls = spark.readStream.schema(SCHEMAS["api_calls"]).parquet(source)
    summary = route_summary(calls)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()
