"""Remove byte ranges from whole texts and report what is left."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts_by_id(docs: DataFrame) -> DataFrame:
    """(doc, body) of every row with an id; joins on doc with this very frame can share one shuffle of the texts."""
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("body"))


def cut_ranges(docs: DataFrame, ranges: DataFrame, least_bytes: int = 1) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row of docs.

    ranges: doc, begin, end as byte offsets; they may overlap.  Runs of removed
    bytes shorter than least_bytes stay.  `kept` is what is left as bytes, since
    a range may begin or end inside a character.
    """
    spans = ranges.groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out: list[list] = [[], [], [], [], []]
            spans = rows["spans"]
            flat, offsets = spans.flatten(), np.r_[0, np.cumsum(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(int)
            begin, end = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for i, text in enumerate(rows["body"].cast(pa.binary()).to_pylist()):
                text, own = text or b"", slice(offsets[i], offsets[i + 1])
                order = np.argsort(begin[own], kind="stable")
                b, e = begin[own][order], np.maximum.accumulate(end[own][order]) if own.stop > own.start else end[own]
                fresh = np.flatnonzero(np.r_[True, b[1:] > e[:-1]]) if len(b) else np.zeros(0, int)
                runs = [(x, y) for x, y in zip(b[fresh].tolist(), e[np.r_[fresh[1:] - 1, len(b) - 1]].tolist() if len(b) else []) if y - x >= least_bytes]
                kept = b"".join(text[x:y] for x, y in zip([0, *(y for _, y in runs)], [*(x for x, _ in runs), len(text)]))
                for values, value in zip(out, (len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept)):
                    values.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([rows["doc"], *map(pa.array, out, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    unnamed = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("doc"), F.col("text").cast("string").alias("body"))
    return texts_by_id(docs).join(spans, "doc", "left").select("doc", "body", "spans").unionByName(unnamed, allowMissingColumns=True).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
