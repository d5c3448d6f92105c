"""Small helpers shared by the text operators: stored intermediate tables, row marks, columns that survive odd schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.session import shared_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MARKS = 1 << 22
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, so that lost executors cost no recomputation.

    The shuffle files behind it are of no more use then and are freed at once.  `options` go to the Parquet writer.
    """
    path, conf = shared_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller itself has stored in this run and that nothing reads any more."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_text: Column, parts: int) -> Column:
    """A repeatable part number of a row, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(id_text.cast("string").cast("binary")), F.lit(parts))


def among(values: Column, wanted: DataFrame) -> Column:
    """True for every value that is in the one column of `wanted`, and for few others unless that has many million rows.

    The values are marked in bitmaps of _MARKS bits together, which a subquery
    brings to the scan: most rows are left out before a join has to move them.
    """
    place = lambda v: F.pmod(F.xxhash64(v), F.lit(_MARKS))
    at = wanted.select(place(F.col(wanted.columns[0])).alias("at"))
    marked = at.groupBy(F.shiftright("at", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(32767)).alias("bits"))
    maps = marked.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits")))).scalar()
    at = place(values)
    byte = F.substring(F.try_element_at(maps, F.shiftright(at, 15)), F.shiftright(at.bitwiseAND(32767), 3).cast("int") + 1, F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), at.bitwiseAND(7).cast("int")) == 1, F.lit(False))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is not in rejected; rows without an id stay."""
    gone = rejected.select(F.col("doc_id").alias("_rejected_id")).where("_rejected_id is not null").distinct()
    return docs.join(gone, docs["doc_id"] == gone["_rejected_id"], "left_anti")
