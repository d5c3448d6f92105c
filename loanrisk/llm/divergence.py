"""How differently do the sources of one language use its words?

Every source's word shares are compared with those of each other source of the
language and with the language as a whole.  Most words occur in few sources, so
a pair's distance starts from the sum that would hold if no word occurred in
both, which each source's histogram of shares gives.  The words that do occur in
both correct it.  They are found in a frequent-pattern tree: a word is the path
of its (source, share) entries, large sources first, words with the same path
are one path with a multiplicity, and each node corrects its pairs with its
ancestors once for all words below it.  The tree is never held as a whole: the
paths are sorted, so a task walks it depth first and keeps one path.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.tables import stored

#: A language keeps the words that occur in at least this many of its documents.
LEAST_DOCS = 30
#: Most characteristic words reported for a source.
TOP_WORDS = 50
#: Occurrences added to every word of every source before shares are taken, and the whole that they are shares of.
SMOOTHING = 5
WHOLE = 1_000_000_000
#: Distinct words, or pair corrections, that a task holds before it passes them on.
_HELD = 500_000
_TEXT_PIECE = 1 << 20

# words are letters A-Z, lower-cased, and everything beyond ASCII
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, of about a million bytes at a time."""
    text, begin = text.translate(_LETTERS), 0
    while begin < len(text):
        end = text.find(b" ", begin + _TEXT_PIECE)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, word, n, docs): occurrences and documents; the empty word stands for the source itself. Nulls count as ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def release() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in held.items():
                words = list(n)
                yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()),
                                       pa.array(words, pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                                       pa.array([in_docs[w] for w in words], pa.int64())], ["lang", "source", "word", "n", "docs"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                n, in_docs = held.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                own = set()
                for words in _words(text.as_py()):
                    n.update(words)
                    own.update(words)
                in_docs.update(own)
            if sum(len(n) for n, _ in held.values()) > _HELD:
                yield from release()
        yield from release()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, "lang string, source string, word string, n long, docs long").groupBy("lang", "source", "word").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, words: Column) -> Column:
    """Smoothed share of a word as an exact integer; null in a language without words."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * wide(n + SMOOTHING), F.nullif(wide(total + SMOOTHING * words), F.lit(0).cast("decimal(20,0)"))) + 1


def shared_words(paths: DataFrame) -> DataFrame:
    """(lang, a, b, value): what the words that occur in both sources a and b add to the distance of the two.

    paths: lang, path (array of (s, p, z): source number, share of the word, share of an absent word, by rising s), words (how
    many have this path).
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path, below = None, np.zeros((0, 3), np.int64), []  # the open path, and the words seen below each of its nodes
        pairs, values, n_held = [], [], 0

        def close(depth: int) -> None:
            """Leave the nodes deeper than depth: all their words are known."""
            nonlocal n_held
            for d in range(len(below) - 1, depth - 1, -1):
                words = below.pop()
                if d:
                    below[-1] += words
                    (s, p, z), (others, ps, zs) = path[d], path[:d].T
                    pairs.append(others << 32 | s)
                    values.append(words * (np.abs(ps - p) - np.abs(ps - z) - np.abs(zs - p) + np.abs(zs - z)))
                    n_held += d

        def release() -> Iterator[pa.RecordBatch]:
            nonlocal n_held
            if pairs:
                keys, place = np.unique(np.concatenate(pairs), return_inverse=True)
                total = np.zeros(len(keys), np.int64)
                np.add.at(total, place, np.concatenate(values))
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(total)], ["lang", "a", "b", "value"])
            pairs.clear(), values.clear()
            n_held = 0

        for batch in batches:
            column = batch["path"]
            nodes = np.stack([column.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
            cuts = np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]
            for i, (own_lang, words) in enumerate(zip(batch["lang"].to_pylist(), batch["words"].to_pylist())):
                new = nodes[cuts[i]:cuts[i + 1]]
                if own_lang != lang:
                    close(0)
                    yield from release()
                    lang = own_lang
                common = min(len(new), len(below))
                differ = np.flatnonzero((new[:common] != path[:common]).any(1))
                close(int(differ[0]) if len(differ) else common)
                below.extend([0] * (len(new) - len(below)))
                below[-1] += words
                path = new
                if n_held > _HELD:
                    yield from release()
        close(0)
        yield from release()

    sorted_paths = paths.select("lang", "path", "words").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return sorted_paths.mapInArrow(walk, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_words: int = TOP_WORDS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    part 'pair': item is each other source of the language, value the sum of
    the differences of all word shares, in billionths.  part 'term': item is a
    word that the source uses more than the language does, value by how much;
    top_words of them.  Ranks start at 1 with the largest value, ties by item.
    Null texts, languages and sources count as ''.  Repeated rows count each
    time.  A language in which no word is frequent enough has pairs of value 0
    and no terms.
    """
    counts = stored(word_counts(docs), "word-counts")
    words = stored(counts.where("word <> ''").groupBy("lang", "word").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("docs") >= least_docs), "frequent-words")
    uses = words.select("lang", "word", "total", F.explode("uses").alias("use")).select("lang", "word", "total", "use.*")
    langs = words.groupBy("lang").agg(F.count("*").alias("n_words"), F.sum("total").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("source_total"), F.count("*").alias("own_words"))
    sources = counts.where("word = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    absent = _share(F.lit(0), F.col("source_total"), F.col("n_words"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("source_total"), "source"))
    sources = stored(sources.select("*", absent.alias("z"), number.cast("long").alias("s")), "source-totals")

    shares = uses.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("source_total"), F.col("n_words")))
    more = F.col("p") - _share(F.col("total"), F.col("lang_total"), F.col("n_words"))
    terms = _ranked(shares.select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), more.alias("value")).where("value > 0")).where(F.col("rank") <= top_words)

    paths = shares.groupBy("lang", "word").agg(F.sort_array(F.collect_list(F.struct("s", "p", "z"))).alias("path")).groupBy("lang", "path").agg(F.count("*").alias("words"))
    both = shared_words(paths)
    # how far the shares of source a lie from b's share of an absent word, for every other source b
    a, b = sources.alias("a"), sources.alias("b")
    pairs = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.s") != F.col("b.s"))).select(
        "a.lang", F.col("a.s").alias("a"), F.col("b.s").alias("b"), F.col("b.z").alias("x"), F.lit(0).cast("long").alias("m"), "a.n_words", (F.abs(F.col("a.z") - F.col("b.z")) * F.col("a.n_words")).alias("apart"))
    histogram = shares.groupBy("lang", "s", "p").agg(F.count("*").alias("m")).unionByName(
        sources.select("lang", "s", F.col("z").alias("p"), (F.col("n_words") - F.col("own_words")).alias("m"))).select("lang", F.col("s").alias("a"), F.col("p").alias("x"), "m")
    own = Window.partitionBy("lang", "a")
    upto, mass = own.orderBy("x"), F.col("m") * F.col("x")
    far = F.col("x") * (2 * F.sum("m").over(upto) - F.col("n_words")) + F.sum(mass).over(own) - 2 * F.sum(mass).over(upto)
    single = pairs.unionByName(histogram, allowMissingColumns=True).withColumn("far", far).where("b is not null")
    turned = lambda rows, value: rows.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), value.alias("value"))
    distance = single.select("lang", "a", "b", (F.col("far") - F.col("apart")).alias("value")).unionByName(turned(single, F.col("far"))).unionByName(both).unionByName(
        turned(both, F.col("value"))).groupBy("lang", "a", "b").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    name = lambda column, alias: sources.select("lang", F.col("s").alias(column), F.col("source").alias(alias))
    named = distance.join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"])
    return _ranked(named.select("lang", "source", F.lit("pair").alias("part"), "item", "value")).unionByName(terms)


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int"))
