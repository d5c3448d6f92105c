"""Text quality from compressed sizes: does a text fit the good or the bad examples better?

Two zstandard dictionaries are built from labelled texts.  A text is compressed
in blocks with each of them; the difference of the two sizes per compressed byte
is what tells the classes apart, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm import labelled

#: Labelled texts of each class that are read to fit the model.
TEXTS_PER_CLASS = 3000
#: Bytes of each dictionary, and of the blocks that are compressed one by one.
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 1024
_LEVEL = 3


def _dictionary(texts: list[str]) -> bytes:
    """Example text, a piece from each document in turn until the dictionary is full."""
    piece = max(200, DICTIONARY_BYTES // max(1, len(texts)))
    out = bytearray()
    for text in texts:
        raw = text.encode()
        at = max(0, len(raw) - piece) // 2
        out += raw[at:at + piece]
        if len(out) >= DICTIONARY_BYTES:
            break
    return bytes(out[:DICTIONARY_BYTES]) or b"\0" * 8


def _sizes(texts: list[bytes], dictionary: bytes | None) -> np.ndarray:
    """Compressed bytes of whole texts, in blocks."""
    kept = None
    if dictionary is not None:
        kept = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        kept.precompute_compress(level=_LEVEL)
    compress = zstandard.ZstdCompressor(level=_LEVEL, dict_data=kept, write_content_size=False, write_checksum=False, write_dict_id=False).compress
    return np.array([sum(len(compress(t[i:i + BLOCK_BYTES])) for i in range(0, len(t), BLOCK_BYTES)) for t in texts], np.float64)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Normalised size difference, and how well the text compresses at all (a text of repeats fits either dictionary)."""
    with_good, with_bad = _sizes(texts, good), _sizes(texts, bad)
    length = np.array([len(t) for t in texts], np.float64)
    both = with_good + with_bad + 1
    ratio = both / (2 * length + 1)
    return np.stack([(with_bad - with_good) / both, np.log(np.clip(ratio, 0.005, 2)), np.clip(ratio, 0, 1) ** 2, 1 / np.sqrt(length + 16)], 1)


def fit(texts: list[str], good: np.ndarray) -> dict:
    """The model: dictionaries from one half of the texts, the curve from the other. Without both classes every text scores alike."""
    half = np.arange(len(texts)) % 2 == 0
    dictionaries = [_dictionary([t for t, g, h in zip(texts, good, half) if h and g == k]) for k in (1, 0)]
    rest = [t.encode() for t, h in zip(texts, half) if not h]
    x, y = _features(rest, *dictionaries) if rest else np.zeros((0, 4)), good[~half]
    mean, scale = labelled.standardise(x) if len(x) else (np.zeros(4), np.ones(4))
    weights, intercept = labelled.fit_logistic((x - mean) / scale, y, share=0.5)
    return {"good": dictionaries[0], "bad": dictionaries[1], "mean": mean, "scale": scale, "weights": weights, "intercept": intercept}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score) of every row's whole text: the probability that its quality is good. Null counts as empty."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            x = (_features(texts, model["good"], model["bad"]) - model["mean"]) / model["scale"] if texts else np.zeros((0, 4))
            yield pa.record_batch([batch["doc_id"], pa.array(labelled.logistic(x @ model["weights"] + model["intercept"]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, "doc_id long, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> dict:
    """Fit on a bounded sample of the labelled documents given; labels: doc_id, quality (1 good, 0 bad)."""
    return fit(*labelled.sample(docs, labels, "quality", per_class))
