"""Exact repeated passages: every byte inside a 50-byte string that also starts in an earlier document.

Strings are sorted into buckets that are refined step by step, as in suffix
sorting by bucket pointers.  A string's first bucket is the least identifier
among its 18-byte grams; neighbouring strings mostly share it, and only such runs
are shuffled.  Runs in buckets that several documents reach are refined by the
identifiers of the grams at later offsets, for the whole run at once.  Only where
different runs of a bucket also share what precedes or follows the common gram
are their single strings refined, by the identifiers at offsets 0, 16 and 32.

The refined runs are stored.  After that, the texts meet runs and ranges in two
joins on the document, for which Spark shuffles them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.bytehash import Batch, mix, pieces
from loanrisk.llm.cutting import cut_ranges, texts_by_id
from loanrisk.llm.tables import stored

LENGTH = 50
_GRAM = 18
_STEP = (LENGTH - _GRAM) // 2
#: Bits left out of identifiers that only have to tell apart what meets in one bucket.
_SPARE = np.uint64(16)


def _grams(batch: Batch) -> np.ndarray:
    """Bucket identifier of the gram at every byte, as far as one fits."""
    at = np.arange(max(len(batch.data) - _GRAM + 1, 0))
    return batch.slice_hash(at, at + _GRAM)


def _runs(batch: Batch, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last start, and first bucket of every run of neighbouring strings with one bucket."""
    n = max(len(batch.data) - LENGTH + 1, 0)
    least = gram.copy()
    for step in (1, 2, 4, 8, 16):  # the least of 32 neighbours
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
    least = np.minimum(least[:-1], gram[32:])[:n] if n else least[:0]
    text = np.repeat(np.arange(len(batch)), np.diff(batch.starts))[:n]
    whole = np.arange(n) + LENGTH <= batch.starts[text + 1]
    border = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])] if n else np.zeros(0, bool)
    first = np.flatnonzero(border)
    last = np.r_[first[1:], n][:len(first)] - 1
    real = whole[first]
    return text[first[real]], first[real], last[real], (least[first[real]] >> _SPARE).view(np.int64)


def _first_buckets(docs: DataFrame) -> DataFrame:
    """(doc, bucket): every first bucket that a document reaches, once."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows["doc"].to_numpy()
            for first, batch in pieces(rows["body"]):
                text, _, _, bucket = _runs(batch, _grams(batch))
                order = np.lexsort((bucket, text))
                text, bucket = text[order], bucket[order]
                fresh = np.r_[True, (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])] if len(text) else np.zeros(0, bool)
                yield pa.record_batch([pa.array(ids[first + text[fresh]], pa.int64()), pa.array(bucket[fresh])], ["doc", "bucket"])

    return texts_by_id(docs).mapInArrow(buckets, "doc long, bucket long")


def _halves(batch: Batch, gram: np.ndarray, begin: np.ndarray, last: np.ndarray, bucket: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What precedes and what follows the bucket's gram in each run, how many strings hold the former, and whether the gram stands there more than once.

    A string that holds the gram also holds the _STEP bytes before it or those after it.
    """
    n = last - begin + (LENGTH - _GRAM + 1)
    at = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
    same = (gram[at] >> _SPARE).view(np.int64) == np.repeat(bucket, n)
    count = np.bincount(np.repeat(np.arange(len(n)), n)[same], minlength=len(n))
    place = at[same][np.cumsum(count) - count]
    has_left, has_right = begin <= place - _STEP, last >= place - _STEP
    left, right = run.copy(), run.copy()  # a half that no string of the run holds meets identical runs only
    left[has_left] = batch.slice_hash(place[has_left] - _STEP, place[has_left] + _GRAM)
    right[has_right] = batch.slice_hash(place[has_right], place[has_right] + _GRAM + _STEP)
    return left, right, np.clip(place - _STEP - begin + 1, 0, last - begin + 1), count > 1


def _shared_runs(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The runs in shared buckets: doc, begin, strings, bucket, run (hash of all its bytes), left, right, lefts, many (see _halves)."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, wanted = rows["doc"].to_numpy(), rows["buckets"]
            known, owner = wanted.flatten().to_numpy(), np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy())
            keys = np.sort(mix(known.view(np.uint64) + mix(owner)))
            for first, batch in pieces(rows["body"]):
                gram = _grams(batch)
                text, begin, last, bucket = _runs(batch, gram)
                key = mix(bucket.view(np.uint64) + mix(first + text))
                hit = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key
                text, begin, last, bucket = text[hit], begin[hit], last[hit], bucket[hit]
                run = batch.slice_hash(begin, last + LENGTH)
                left, right, lefts, many = _halves(batch, gram, begin, last, bucket, run)
                yield pa.record_batch([pa.array(ids[first + text], pa.int64()), pa.array(begin - batch.starts[text], pa.int64()), pa.array(last - begin + 1, pa.int32()), pa.array(bucket),
                                       pa.array((run >> _SPARE).view(np.int64)), *(pa.array((half >> np.uint64(32)).astype(np.uint32).view(np.int32)) for half in (left, right)), pa.array(lefts, pa.int32()), pa.array(many)],
                                      ["doc", "begin", "strings", "bucket", "run", "left", "right", "lefts", "many"])

    own = shared.groupBy("doc").agg(F.collect_list("bucket").alias("buckets"))
    return texts_by_id(docs).join(own, "doc").select("doc", "body", "buckets").mapInArrow(
        load, "doc long, begin long, strings int, bucket long, run long, left int, right int, lefts int, many boolean")


def _ranges_and_strings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(doc, begin, end, string, known): known runs (doc, begin, strings, known) as ranges, joined where they touch, and every single string of the others."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, counts = rows["doc"].to_numpy(), rows["runs"].value_lengths().to_numpy()
            flat, owner = rows["runs"].flatten(), np.repeat(np.arange(len(ids)), counts)
            begin, strings, known = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            order = np.lexsort((begin, owner))
            owner, begin, end, known = owner[order], begin[order], (begin + strings)[order], known[order]
            for first, batch in pieces(rows["body"]):
                # a repeated id can bring runs of another text, which may be longer
                mine = (owner >= first) & (owner < first + len(batch))
                mine[mine] = end[mine] + (LENGTH - 1) <= np.diff(batch.starts)[owner[mine] - first]
                text, b, e = owner[mine & known], begin[mine & known], end[mine & known]
                fresh = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (b[1:] > e[:-1])]) if len(b) else np.zeros(0, int)
                text, b, e = text[fresh], b[fresh], e[np.r_[fresh[1:], len(e)][:len(fresh)] - 1] + (LENGTH - 1)
                yield _found(ids[text], b, e, mix(mix(ids[text]) + b.astype(np.uint64)), True)

                text, n = owner[mine & ~known] - first, (end - begin)[mine & ~known]
                start = np.repeat(batch.starts[text] + begin[mine & ~known] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                gram = [batch.slice_hash(start + i, start + i + _GRAM) for i in (0, _STEP, 2 * _STEP)]
                text = np.repeat(text, n)
                start -= batch.starts[text]
                yield _found(ids[first + text], start, start + LENGTH, mix(gram[0] + mix(gram[1] + mix(gram[2]))), False)

    own = runs.groupBy("doc").agg(F.collect_list(F.struct("begin", "strings", "known")).alias("runs"))
    return texts_by_id(docs).join(own, "doc").select("doc", "body", "runs").mapInArrow(refine, "doc long, begin long, end long, string long, known boolean")


def _found(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, string: np.ndarray, known: bool) -> pa.RecordBatch:
    return pa.record_batch([pa.array(doc, pa.int64()), pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(string.view(np.int64)), pa.array(np.full(len(doc), known))],
                           ["doc", "begin", "end", "string", "known"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc, begin, end): byte ranges of strings of LENGTH bytes that also start in a document with a smaller id; they overlap."""
    bucket = Window.partitionBy("bucket")
    reached = _first_buckets(docs).select("doc", "bucket", F.min("doc").over(bucket).alias("low"), F.max("doc").over(bucket).alias("high"))
    runs = _shared_runs(docs, reached.where("low <> high").select("doc", "bucket"))

    def differ(*keys: str) -> Column:
        group = Window.partitionBy("bucket", *keys)
        return F.min("run").over(group) != F.max("run").over(group)

    # The first document with a run may share single strings of it with a different run that has the same half.
    any_string = F.max("many").over(bucket) & differ()
    marked = runs.select("doc", "begin", "strings", "lefts", (F.min("doc").over(Window.partitionBy("bucket", "run")) < F.col("doc")).alias("known"),
                         (any_string | differ("left")).alias("by_left"), (any_string | differ("right")).alias("by_right"))
    # The last string with a left half may hold the right one too.
    skipped = F.when(F.col("known") | F.col("by_left"), 0).otherwise(F.greatest(F.col("lefts") - 1, F.lit(0)))
    until = F.when(F.col("known") | F.col("by_right"), F.col("strings")).otherwise(F.col("lefts"))
    refined = stored(marked.where("known or by_left or by_right").select("doc", (F.col("begin") + skipped).alias("begin"), (until - skipped).alias("strings"), "known")
                     .where("strings > 0"), "refined-runs")
    found = _ranges_and_strings(docs, refined).withColumn("first", F.min("doc").over(Window.partitionBy("string")))
    return found.where("known or first < doc").select("doc", "begin", "end")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (bytes).

    Texts are compared as UTF-8 bytes and judged as they came, not as they are
    after cutting.  Null and empty texts stay empty; a row without an id stays
    whole.  Identical rows with one id are cut alike; other columns are ignored.
    """
    return cut_ranges(docs, repeated_ranges(docs))
