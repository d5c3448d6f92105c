"""Near-duplicate lines: an exact set-similarity join over the words of every line.

The words of a line are put in order of rarity.  Two lines with a Jaccard
similarity of 0.8 share a word of their prefixes, the rarest fifth of each.
Lengths, the places of that word and a parity bitmap of each set rule out most
pairs; the rest are verified on whole word sets, and a line goes when an earlier
one is similar to it.
Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.tables import among, stored

#: Lines are similar when PERCENT of all their words are common to both.
PERCENT = 80
#: Word counts are kept in this many cells, a table of fixed size; words of one cell are taken to be equally rare.
COUNT_CELLS = 1 << 19
#: Room for the distinct words of a stored file: as numbers in a dictionary they take a third of the space of their hashes.
_DICTIONARY = {"parquet.dictionary.page.size": str(1 << 25)}
#: A pair carries the words of a line while it is verified; pairs take turns, so that few of them fill the disks at once.
TURNS = 4


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, line_no, line, words, parity): lines with words, as sorted hashes of the distinct words in lower case, with a hash and a bitmap of that set."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    # white space of any kind parts words; a plain split at spaces is faster than one by a pattern
    spaced = F.translate("line", "\t\r\f\v", " " * 4)
    words = F.transform(F.array_remove(F.split(F.lower(spaced), " "), ""), lambda w: F.xxhash64(w))
    # The filter looks at the line, since one on the words would make Spark work them out twice.
    sets = lines.where(F.trim(spaced) != "").select("doc", "line_no", F.sort_array(F.array_distinct(words)).alias("words"))
    return sets.select("doc", "line_no", F.xxhash64("words").alias("line"), "words", _parity(F.col("words")).alias("parity"))


def _parity(words: Column) -> Column:
    """64 bits, each flipped by some of the words: two sets differ in at least as many words as bits."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


def _rarity(lines: DataFrame) -> Column:
    """Ordered words: hashes of a `words` column as numbers that sort by how often the word occurs, rarest first."""
    cell = F.pmod(F.col("word"), F.lit(COUNT_CELLS)).cast("int")
    counts = lines.select(F.explode("words").alias("word")).groupBy(cell.alias("cell")).agg(F.round(F.log2(F.count("*")) * 4).cast("int").alias("level"))
    every = lines.sparkSession.range(COUNT_CELLS).select(F.col("id").cast("int").alias("cell")).join(counts, "cell", "left")
    # one row of COUNT_CELLS small numbers, whatever the size of the corpus
    row = F.array_sort(F.collect_list(F.struct("cell", F.coalesce("level", F.lit(0)).alias("level"))))
    levels = F.split(F.lit(every.agg(F.array_join(F.transform(row, lambda c: c["level"].cast("string")), ",")).first()[0]), ",").cast("array<int>")
    return F.sort_array(F.transform("words", lambda w: F.shiftleft(F.get(levels, F.pmod(w, F.lit(COUNT_CELLS)).cast("int")).cast("long"), 54).bitwiseOR(
        F.shiftrightunsigned(w, 10))))


def _needed(n: Column, m: Column) -> Column:
    """Words that sets of n and m words share at least to be similar."""
    return F.ceil(PERCENT * (n + m) / (100 + PERCENT))


def similar_lines(docs: DataFrame) -> DataFrame:
    """(doc, line_no): lines to which an earlier one, by doc_id and place, is similar."""
    lines = stored(_lines(docs), "line-words", **_DICTIONARY)
    ordered = lines.select("line", "parity", F.size("words").alias("n"), _rarity(lines).alias("words"))
    length = F.col("n") - F.ceil(PERCENT * F.col("n") / 100).cast("int") + 1
    prefixes = ordered.select("line", "n", "parity", F.posexplode(F.slice("words", F.lit(1), length)).alias("place", "word"))
    # A word of level 0 is in one line only.  Lines with one set of words are one line from here on; the shuffle by word also serves both sides of the join.
    prefixes = prefixes.where(F.shiftrightunsigned("word", 54) > 0).repartition("word").distinct()
    a, b = (prefixes.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("line", "n", "place", "parity"))) for side in "ab")
    left = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    needed = _needed(F.col("n_a"), F.col("n_b"))
    fits = (left >= needed) & (F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= F.col("n_a") + F.col("n_b") - 2 * needed)
    pairs = stored(a.join(b, "word").where((F.col("line_a") < F.col("line_b")) & fits).select("line_a", "line_b").distinct(), "line-pairs")

    marked = lines.select("doc", "line_no", "line")
    firsts = stored(marked.groupBy("line").agg(F.min(F.struct("doc", "line_no")).alias("at")), "first-lines")
    ends = pairs.select(F.col("line_a").alias("line")).unionByName(pairs.select(F.col("line_b").alias("line"))).distinct().join(firsts, "line")
    ends = stored(ends, "paired-lines")
    # most lines have no partner, and their words need not be moved
    sets = stored(lines.where(among(F.col("line"), ends.select("line"))).join(ends.select("line", "at", F.col("at.doc").alias("doc"), F.col("at.line_no").alias("line_no")), ["line", "doc", "line_no"]).select("line", "at", "words").dropDuplicates(["line"]), "line-sets", **_DICTIONARY)
    a, b = (sets.select(*(F.col(c).alias(f"{c}_{side}") for c in ("line", "at", "words"))) for side in "ab")
    common = F.size(F.array_intersect("words_a", "words_b"))
    found = []
    for turn in range(TURNS):
        some = F.pmod("line_a", F.lit(TURNS)) == turn
        similar = pairs.where(some).join(a.where(some), "line_a").join(b, "line_b").where(100 * common >= PERCENT * (F.size("words_a") + F.size("words_b") - common))
        found.append(stored(similar.select(F.when(F.col("at_a") < F.col("at_b"), F.col("line_b")).otherwise(F.col("line_a")).alias("line")).distinct(), "later-lines"))
    later = reduce(DataFrame.unionByName, found).distinct().withColumn("similar", F.lit(True))
    return marked.join(firsts, "line").join(later, "line", "left").where("similar or at < struct(doc, line_no)").select("doc", "line_no")


def remove_similar_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, removed (line numbers from 0).

    Blank lines, null and empty texts have no words and lose nothing; a row
    without an id stays whole.  A line that repeats in its own text goes too.
    Identical rows with one id are treated alike; other columns are ignored.
    """
    removed = similar_lines(docs).groupBy("doc").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.size(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")).cast("long").alias("n_lines"))
    lost = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.join(removed, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "n_lines", F.size(lost).cast("long").alias("n_removed"), lost.alias("removed"))
