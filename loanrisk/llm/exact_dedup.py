"""Exact deduplication of a new batch of documents against an immutable snapshot and within itself.

The snapshot keeps one static filter per digest bucket.  New texts are grouped
by digest among themselves first; each group then asks its bucket's filter, and
only those that may be known join the snapshot's exact buckets, where the texts
themselves are compared.  What is shuffled is a digest per document, combined
in the map tasks, so a text that fills a third of the table costs a row a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm import fuse_filter
from loanrisk.llm.tables import among, ascii_lower, stored, without

#: Distinct digests that one filter holds on average.
BUCKET_KEYS = 20_000


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, n_bytes) of every row; A-Z are lower-cased before hashing and null counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes the letters A-Z alone
            texts = [(t or b"").lower() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["doc_id", "text_sha256", "n_bytes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, "doc_id long, text_sha256 string, n_bytes long")


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))


def build_filters(snapshot_groups: DataFrame, buckets: int) -> DataFrame:
    """(bucket, filter): the static filters of a snapshot's digests, to be stored with the snapshot."""

    def build(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [bucket[0]], "filter": [fuse_filter.build(rows["key"].to_numpy(np.uint64))]})

    return _bucketed(snapshot_groups, buckets).select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")


def screen(new_groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The groups of a new batch whose digest may be in the snapshot."""

    def ask(new: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if known.empty or new.empty:
            return new.iloc[:0][["text_sha256"]]
        return new.loc[fuse_filter.may_contain(known["filter"].iloc[0], new["key"].to_numpy(np.uint64)), ["text_sha256"]]

    new = _bucketed(new_groups, buckets).select("bucket", "key", "text_sha256")
    return new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(ask, "text_sha256 string")


def deduplicate(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per document of both tables: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts the
    row with the largest doc_id stays.  Null and empty texts form one group;
    rows repeated with one id all carry the same verdict and count in
    group_size; a group without any id keeps its rows.  Other columns are ignored.
    """
    own = ["doc_id", "text"]
    docs = snapshot.select(*own, F.lit(False).alias("is_new")).unionByName(batch.select(*own, F.lit(True).alias("is_new")))
    digests = stored(text_digests(snapshot).withColumn("is_new", F.lit(False))
                     .unionByName(text_digests(batch).withColumn("is_new", F.lit(True))), "text-digests")
    known, new = _groups(digests.where("not is_new")), _groups(digests.where("is_new"))
    buckets = digests.where("not is_new").count() // BUCKET_KEYS + 1
    positive = screen(new, build_filters(known, buckets), buckets)

    old = known.select("text_sha256", "n_bytes", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    pairs = stored(new.join(positive, "text_sha256", "left_semi").join(old, ["text_sha256", "n_bytes"]), "known-digests")
    same = _same_bytes(docs, pairs)
    merged = same.select("text_sha256", F.greatest("keep_id", "old_id").alias("all_id"), (F.col("group_size") + F.col("old_size")).alias("all_size"))
    verdicts = (known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
                .join(merged, "text_sha256", "left")
                .select("text_sha256", "is_new", F.coalesce("all_id", "keep_id").alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size")))
    return digests.join(verdicts, ["text_sha256", "is_new"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose two texts are the same bytes once A-Z are lower-cased."""
    ends = pairs.select("text_sha256", F.explode(F.array("keep_id", "old_id")).alias("end_id")).where("end_id is not null")
    # few texts have an end among the pairs: the others are left out before the join moves them
    asked = docs.where(among(F.col("doc_id"), ends.select(F.col("end_id").cast("long"))))
    texts = asked.join(ends, asked["doc_id"] == ends["end_id"]).select("text_sha256", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    # A repeated id can bring a second text of another digest; that one says nothing of this pair.
    own = texts.where(F.sha2("text", 256) == F.col("text_sha256"))
    differing = own.groupBy("text_sha256").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high")
    return pairs.join(differing, "text_sha256", "left_anti")


def split_at_middle(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table as an earlier and a later delivery: ids up to the middle of the id range, and the rest."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    late = F.coalesce(F.col("doc_id") > F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))
    return docs.where(~late), docs.where(late)


def remove_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest doc_id; all columns stay."""
    verdicts = stored(deduplicate(*split_at_middle(docs)), "copy-verdicts")
    left = without(docs, verdicts.where("not kept"))
    repeated = verdicts.where("kept and doc_id is not null").groupBy("doc_id", "text_sha256").count().where("count > 1").select("doc_id").distinct()
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(left, repeated).unionByName(once)
