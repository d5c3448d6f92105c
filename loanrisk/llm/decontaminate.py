"""Benchmark decontamination: find the passages of test items inside training documents.

The benchmark's word windows are broadcast as a hash set.  Each document's words
are hashed once; a few of them, spread over a window, make a cheap key whose bit
in a fixed bitmap is tested at every position.  Positions that pass look up the
hash set, and a hit counts only when the words themselves agree.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.tables import ascii_lower, without

WINDOW_WORDS = 10
#: What separates words, once A-Z are lower-cased: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows up to which the benchmark is broadcast; a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
#: 64-bit words of the bitmap.
_BITMAP = 1 << 15


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS), "")


def _key(hashes: Column, first: Column, length: int) -> Column:
    """A mix of up to five words of the window that starts at `first` (0-based). Each hash stands in it once, as it is worked out at every word."""
    offsets = sorted({round(i * (length - 1) / 4) for i in range(5)})
    return reduce(Column.bitwiseXOR, [F.shiftrightunsigned(F.get(hashes, first + offset), 7 * i) for i, offset in enumerate(offsets)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(length, key, window, item_id): every window of WINDOW_WORDS words of an item, or all its words where it has fewer."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where("size(words) > 0 and item_id is not null")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("window")).distinct()
    hashes = F.transform("window", lambda w: F.xxhash64(w))
    key = F.coalesce(*[F.when(F.size("window") == n, _key(hashes, F.lit(0), n)) for n in range(1, WINDOW_WORDS + 1)])
    return windows.select(F.size("window").alias("length"), key.alias("key"), "window", "item_id")


def _bitmap(keys: list[int]) -> Column:
    words = [0] * _BITMAP
    for key in keys:
        words[(key >> 6) % _BITMAP] |= 1 << (key & 63)
    signed = [w - (1 << 64) if w >> 63 else w for w in words]
    return F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>")  # folded to a constant once


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    n_hit counts the document's words inside any occurrence of a benchmark
    window, n_items the items with such windows; items_sha256 digests their ids,
    sorted as text and joined by commas (of the empty text without any).  Null
    and empty texts have no words.  Items without an id are passed over; an
    empty benchmark leaves every document clean.  Rows repeated with one id are
    judged one by one; other columns are ignored.
    """
    windows = benchmark_windows(benchmark)
    size, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    small = size <= BROADCAST_WINDOWS
    keys = [r.key for r in windows.select("key").distinct().collect()] if small else []
    bits = _bitmap(keys)

    def passes(key: Column) -> Column:
        if not small:
            return F.lit(True)
        word = F.get(bits, F.pmod(F.shiftright(key, 6), F.lit(_BITMAP)).cast("int"))
        return F.getbit(word, key.bitwiseAND(63).cast("int")) == 1

    words = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # One row per word, and one at -1 for the document itself. Rows keep the test at each word inside generated code; few pass it.
    at = F.col("at")
    places = hashed.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    fits = {n: (at >= 0) & (at + n <= F.size("words")) & passes(_key(F.col("hashes"), at, n)) for n in sorted(lengths)}
    found = places.where(reduce(or_, fits.values(), at < 0))
    sized = found.select("*", F.explode(F.array(F.when(at < 0, 0), *(F.when(fit, n) for n, fit in fits.items()))).alias("length")).where("length is not null")
    candidates = sized.select("doc_id", "row", F.size("words").alias("n_words"), "at", "length", F.slice("words", F.greatest(at + 1, F.lit(1)), F.col("length")).alias("window"))

    known = windows.select("length", "window", "item_id")
    hits = candidates.join(F.broadcast(known) if small else known, ["length", "window"], "left")
    per_doc = hits.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("at", "length"))).alias("spans"), F.collect_set("item_id").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    return per_doc.select("doc_id", F.col("n_words").cast("long"), F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return without(docs, find_passages(docs, benchmark).where("contaminated"))
