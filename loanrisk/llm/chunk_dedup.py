"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of each text and ends a chunk where its upper
bits are zero, so an insertion moves the borders near it only.  Of chunks with
one digest the first stays, by doc_id and place; all later copies are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.bytehash import mix, pieces
from loanrisk.llm.cutting import cut_ranges

#: No chunk but a text's last is shorter; borders come every 32 bytes after that, on average.
LEAST_CHUNK, BORDER_BITS = 32, 5
_GEAR = (mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _borders(data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, begin, end) of every chunk."""
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # after these, a value depends on the last 32 bytes
        gear[step:] += gear[:-step] << np.uint32(step)
    ends = np.flatnonzero(gear >> np.uint32(32 - BORDER_BITS) == 0) + 1
    cuts = np.searchsorted(ends, starts)
    out = []
    for text, (first, last) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        begin = first
        # the hash of a text's first bytes reaches into the text before it
        for end in ends[cuts[text]:cuts[text + 1]].tolist():
            if end - begin >= LEAST_CHUNK and end < last:
                out.append((text, begin, end))
                begin = end
        if begin < last:
            out.append((text, begin, last))
    return out


def chunks(docs: DataFrame) -> DataFrame:
    """(doc, begin, end, digest) of every chunk of every text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows["doc_id"].to_numpy(zero_copy_only=False)
            for first, batch in pieces(rows["text"]):
                found, raw = _borders(batch.data, batch.starts), batch.data.tobytes()
                text, begin, end = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.record_batch([pa.array(ids[first + text], pa.int64()), pa.array(begin - batch.starts[text], pa.int64()), pa.array(end - batch.starts[text], pa.int64()),
                                       pa.array([xxhash.xxh3_128_digest(raw[b:e]) for _, b, e in found], pa.binary())], ["doc", "begin", "end", "digest"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        split, "doc long, begin long, end long, digest binary")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (bytes).

    Every repeated chunk goes, within a text too.
    Null and empty texts have no chunks; a row without an id stays whole.
    Identical rows with one id are cut alike; other columns are ignored.
    """
    place = F.struct("doc", "begin")
    repeated = chunks(docs).withColumn("first", F.min(place).over(Window.partitionBy("digest"))).where(F.col("first") < place)
    return cut_ranges(docs, repeated.select("doc", "begin", "end"))
