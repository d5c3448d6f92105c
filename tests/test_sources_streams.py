import os

from pyspark.sql import functions as F

from helpers import assert_rows_equal
from loanrisk.operators.logs import route_summary
from loanrisk.sources.tables import read_table
from loanrisk.streaming.routes import route_summary_stream


def test_route_stream_equals_batch_and_resumes(spark, sf01, tmp_path):
    calls = read_table(spark, sf01, "api_calls")
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    h = F.pmod(F.xxhash64(*calls.columns), F.lit(2))
    calls.where(h == 0).write.parquet(f"{source}/part=0")
    route_summary_stream(spark, source, out, ckpt).awaitTermination()
    assert_rows_equal(spark.read.parquet(out).collect(), route_summary(calls.where(h == 0)).collect())
    calls.where(h == 1).write.parquet(f"{source}/part=1")
    route_summary_stream(spark, source, out, ckpt).awaitTermination()
    assert_rows_equal(spark.read.parquet(out).collect(), route_summary(calls).collect())
