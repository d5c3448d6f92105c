"""Near copies: documents that share at least 80 % of their five-word shingles, and the groups that such links form.

A set similarity join with adaptive multi-match prefixes.  Shingles are ordered
by their hash.  When a prefix is m - 1 shingles longer than one match needs, a
partner must share m shingles of it.  All documents start with a prefix of about
two fifths of their set; those that find enough shared shingles there are the
costly ones, and their prefix grows to the whole set, of which a partner then
shares 80 %, so that one of the rarest shared shingles is among them.
What is left are narrow groups, whose whole sets are compared in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.bytehash import mix, pieces, shingles, word_bytes
from loanrisk.llm.components import components
from loanrisk.llm.tables import stored, without

SHINGLE_WORDS = 5
#: Links need 100 * shared >= PERCENT * (all shingles of both).
PERCENT = 80
#: First prefixes allow for this part of the set in matches, beyond the first.
MATCH_PART = 5
#: Shingles and documents that meet in one block.
BLOCK_SHINGLES, BLOCK_DOCS = 400_000, 2000
_WORD = word_bytes(bytes([0x20, 9, 10, 11, 12, 13]))


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's number, their distinct shingle hashes in order text by text, and each text's number of them."""
    for first, batch in pieces(texts, lower=True):
        begin, end, text = batch.words(_WORD)
        value, owner = shingles(batch.word_hash(begin, end), text, len(batch), SHINGLE_WORDS)
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        fresh = np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])] if len(value) else np.zeros(0, bool)
        yield first, value[fresh], np.bincount(owner[fresh], minlength=len(batch))


def _names(value: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(mix(value))]
    end = np.cumsum(count)
    return mix(total[end] - total[end - count] + count.astype(np.uint64)).view(np.int64)


def _classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class) of every row; class is the same for equal sets."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [(count, _names(value, count)) for _, value, count in _sets(rows["text"])]
            sizes, names = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
            yield pa.record_batch([rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["doc_id", "n_shingles", "class"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(name, "doc_id long, n_shingles long, class long")


def _first_prefixes(docs: DataFrame) -> DataFrame:
    """(doc, shingle): the first prefix of every set; equal sets appear once a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for rows in batches:
            ids = rows["doc_id"].to_numpy(zero_copy_only=False)
            for first, value, count in _sets(rows["text"]):
                fresh = np.array([n > 0 and not (c in met or met.add(c)) for c, n in zip(_names(value, count).tolist(), count)], bool)
                length = np.where(fresh, count - (-(-PERCENT * count // 100)) + 1 + count // MATCH_PART, 0)
                place = np.arange(len(value)) - np.repeat(np.cumsum(count) - count, count)
                kept = place < np.repeat(np.minimum(length, count), count)
                yield pa.record_batch([pa.array(np.repeat(ids[first:first + len(count)], count)[kept], pa.int64()), pa.array(_short(value[kept]))], ["doc", "shingle"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(cut, "doc long, shingle long")


def _short(value: np.ndarray) -> np.ndarray:
    """48 bits of each hash: they shuffle in less space, and a chance match only adds a candidate."""
    return (value & np.uint64(0xFFFFFFFFFFFF)).view(np.int64)


def _shared(rows: DataFrame, sizes: DataFrame, matches: Column) -> DataFrame:
    """(doc, shingle) of the documents with `matches` shared shingles at least: the rarest, of which a partner has one.

    rows: doc, shingle; sizes: doc, n.
    """
    shingle, doc = Window.partitionBy("shingle"), Window.partitionBy("doc")
    several = rows.select("doc", "shingle", F.min("doc").over(shingle).alias("low"), F.max("doc").over(shingle).alias("high"),
                          F.count("*").over(shingle).alias("holders")).where("low <> high")
    counted = several.select("doc", "shingle", F.count("*").over(doc).alias("n_shared"), F.row_number().over(doc.orderBy("holders", "shingle")).alias("place"))
    return counted.join(sizes, "doc").where(F.col("place") <= F.col("n_shared") - matches + 1).select("doc", "shingle")


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all similar documents of a block; no more than one for each document."""
    block = block.drop_duplicates("doc").reset_index(drop=True)
    sets = [np.frombuffer(s, np.int64) for s in block["shingles"]]
    size, k = np.array([len(s) for s in sets]), len(sets)
    _, name = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(k), size)
    holders = owner[np.argsort(name, kind="stable")]
    often = np.bincount(name)
    first = np.cumsum(often) - often
    cuts = np.cumsum(np.r_[0, size])
    group = np.arange(k)
    weight = np.bincount(owner, often[name], k)
    centre = int(weight.argmax())
    for i in np.argsort(-weight, kind="stable"):
        # Every link between two groups has an end outside the centre's group, so its other members needn't be compared.
        if i != centre and group[i] == group[centre]:
            continue
        mine = name[cuts[i]:cuts[i + 1]]
        mine = mine[often[mine] > 1]
        if not len(mine):
            continue
        n = often[mine]
        places = np.repeat(first[mine] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        common = np.bincount(holders[places], minlength=k)
        linked = 100 * common >= PERCENT * (size[i] + size - common)
        linked[i] = True
        merged = np.unique(group[linked])
        if len(merged) > 1:
            group[np.isin(group, merged)] = merged[0]
    ids = block["doc"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[group]})[group != np.arange(k)]


def _load_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, shingles): the whole sets of the wanted documents, as packed 64-bit numbers."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for _, value, count in _sets(rows["text"]):
                cuts = np.r_[0, np.cumsum(count)]
                out += [value[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([rows["doc"], pa.array(out, pa.binary())], ["doc", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")).join(wanted.select("doc"), "doc", "left_semi")
    return texts.mapInArrow(load, "doc long, shingles binary")


def _unpack(sets: DataFrame) -> DataFrame:
    """(doc, shingle) of whole sets."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            packed = rows["shingles"].to_pylist()
            owner = np.repeat(rows["doc"].to_numpy(), [len(p) // 8 for p in packed])
            yield pa.record_batch([pa.array(owner), pa.array(_short(np.frombuffer(b"".join(packed), np.uint64)))], ["doc", "shingle"])

    return sets.mapInArrow(unpack, "doc long, shingle long")


def _compare(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Links within each place; placed: doc, place."""
    return stored(sets.join(placed, "doc").select("doc", "place", "shingles").groupBy("place").applyInPandas(_link_block, "a long, b long"), "near-links")


def _links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b): links that connect all similar documents of each group; members: doc, group, n_shingles."""
    sizes = members.groupBy("group").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"))
    placed = stored(members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")), "blocks")
    # The first block of a large group meets each of the others; most documents find their group there.
    to = F.when((F.col("block") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = _compare(sets, placed.select("doc", F.explode(F.transform(to, lambda b: F.concat_ws("-", F.col("group"), b))).alias("place")))
    large = placed.where("blocks > 2")
    if large.isEmpty():
        return links

    # What stands outside the largest set of linked documents of its group is compared with the whole group, in blocks.
    found = large.join(components(links), F.col("doc") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc"))
    largest = found.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    apart = stored(found.join(largest, "group").where("component <> main").select("doc", "group", "blocks"), "apart")
    parts = apart.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("parts"))
    part, every_part, every_block = F.pmod(F.xxhash64("doc", F.lit(1)), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    queries = apart.join(parts, "group").select("doc", "group", part.alias("part"), F.explode(every_block).alias("block"))
    others = large.join(parts, "group").select("doc", "group", F.explode(every_part).alias("part"), "block")
    return links.unionByName(_compare(sets, queries.unionByName(others).select("doc", F.concat_ws("-", "group", "part", "block").alias("place"))))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer than five words is one shingle; a null or empty text has none and is
    linked with nothing.  Rows repeated with one id count as one document and
    keep their number; a row without an id is its own group, shown as null.
    Other columns are ignored.
    """
    classes = stored(_classes(docs), "shingle-classes")
    known = classes.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(known.groupBy("class").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n")), "shingle-sets")

    # A partner has 80 % of the shingles at least, and its own prefix allows for matches by that size.
    n = F.col("n")
    sizes = known.groupBy(F.col("doc_id").alias("doc")).agg(F.min("n_shingles").alias("n"))
    costly = _shared(_first_prefixes(docs), sizes, F.floor(F.ceil(n * PERCENT / 100) / MATCH_PART) + 1).select("doc").distinct()
    costly = stored(known.join(costly, known["doc_id"] == costly["doc"], "left_semi").select("class").distinct().join(firsts, "class").select("doc", "n"), "candidates")

    sets = stored(_load_sets(docs, costly), "whole-sets")
    near = _shared(_unpack(sets), costly, F.ceil(n * PERCENT / 100))
    groups = components(near.select(F.col("doc").alias("a"), F.min("doc").over(Window.partitionBy("shingle")).alias("b")))
    members = groups.join(costly, F.col("node") == F.col("doc")).select("doc", F.col("component").alias("group"), F.col("n").alias("n_shingles"))
    linked = components(_links(sets, members))

    found = firsts.join(linked, F.col("doc") == F.col("node"), "left").select("class", F.coalesce("component", "doc").alias("component"))
    return classes.withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class"))).join(found, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id; all columns stay."""
    return without(docs, group_near_copies(docs).where("doc_id <> component_id"))
