"""Toxic spans by a linear-chain conditional random field over words.

Each word of a text gets a tag, toxic or not.  A word speaks through its hash
and those of its beginnings, so inflected forms of a known insult count too;
the chain joins neighbouring words.  Forward-backward marginals give the
probability of each word, from which a document's score and its offending byte
offsets follow.  Chains are runs of up to CHAIN_WORDS words of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm import labelled
from loanrisk.llm.bytehash import Batch, pieces, shingles, word_bytes

#: Labelled texts of each class that are read to fit the model.
TEXTS_PER_CLASS = 2500
CHAIN_WORDS = 64
#: Chains with toxic words that the field is fitted on, about; twice as many others join them.
FIT_CHAINS = 2000
#: A word is an example of toxic language when it, or one of its beginnings, is found this many times as
#: often in toxic texts as in the others, and a likelihood-ratio test says that this is no accident: 12 is
#: exceeded by chance once in 2,000 forms.  Few toxic texts among many others need few finds.
SEED_RATIO, SEED_EVIDENCE = 25.0, 12.0
#: Word beginnings of these many bytes are features, besides the whole word.
_STEMS = (4, 5, 6, 8)
_SLOTS = 1 << 20
_LETTERS = word_bytes(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))


def _words(batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of each word, and its feature hashes (features x words)."""
    begin, end, text = batch.words(_LETTERS)
    # a beginning is marked by the byte before the word being cut off: hashes of whole words and of beginnings differ
    keys = [batch.slice_hash(begin, end)] + [np.where(end - begin >= n, batch.slice_hash(begin, np.minimum(begin + n, end)) + np.uint64(n), np.uint64(0)) for n in _STEMS]
    return begin, end, text, np.stack(keys)


def _chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of every word in the padded table of chains, and the number of chains."""
    if not len(text):
        return text, text, 0
    first = np.r_[0, np.flatnonzero(np.diff(text)) + 1]
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.r_[first, len(text)]))
    column = place % CHAIN_WORDS
    row = np.cumsum(column == 0) - 1
    return row, column, int(row[-1]) + 1


def _marginals(evidence: np.ndarray, filled: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for every word of chains x CHAIN_WORDS, and the expected tag changes (2 x 2).

    evidence: log-odds of each word by itself; stay: the 2 x 2 transition scores.
    """
    chains, length = evidence.shape
    move = np.exp(stay)
    emit = np.ones((length, 2, chains))
    emit[:, 1] = np.exp(np.clip(np.where(filled, evidence, 0), -30, 30)).T
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    forward[0] = emit[0] / emit[0].sum(0)
    for t in range(1, length):
        step = (move.T @ forward[t - 1]) * emit[t]
        forward[t] = step / step.sum(0)
    backward[-1] = 1
    for t in range(length - 2, -1, -1):
        step = move @ (backward[t + 1] * emit[t + 1])
        backward[t] = np.where(filled[:, t + 1], step / step.sum(0), 1)
    both = forward * backward
    both /= both.sum(1, keepdims=True)
    pair = forward[:-1, :, None] * move[None, :, :, None] * (emit[1:] * backward[1:])[:, None]
    pair /= pair.sum((1, 2), keepdims=True)
    return both[:, 1].T, (pair * filled.T[1:, None, None]).sum((0, 3))


def _distinct(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Leave out near copies of earlier texts, whose words would count as if many authors used them."""
    seen, keep = set(), []
    for first, batch in pieces(pa.array(texts, pa.string()), lower=True):
        begin, end, text = batch.words(_LETTERS)
        runs, owner = shingles(batch.slice_hash(begin, end), text, len(batch), 5)
        order = np.lexsort((runs, owner))
        cuts = np.searchsorted(owner[order], np.arange(len(batch) + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            least = set(np.unique(runs[order[a:b]])[:4].tolist())
            if not least & seen:
                keep.append(first + i)
            seen |= least
    return [texts[i] for i in keep], toxic[keep]


def _evidence(bad: np.ndarray, good: np.ndarray, toxic: float, others: float) -> np.ndarray:
    """Likelihood-ratio statistic of forms found in `bad` of the toxic texts and `good` of the others, against one rate for both."""
    rate = np.maximum(bad + good, 1) / (toxic + others)
    return 2 * sum(found * np.log(np.maximum(found, 1) / (rate * texts)) for found, texts in ((bad, toxic), (good, others)))


def fit(texts: list[str], toxic: np.ndarray, steps: int = 60) -> dict:
    """Fit the field and the document curve. Words are labelled by how their forms divide the toxic texts from the others."""
    texts, toxic = _distinct(texts, toxic)
    column = pa.array(texts, pa.string())
    counts, chains = np.zeros((2, _SLOTS)), 0
    for first, batch in pieces(column, lower=True):
        _, _, text, keys = _words(batch)
        seen = np.unique((keys & np.uint64(_SLOTS - 1)).astype(np.int64) * len(batch) + text)  # each form once a text
        for k in (0, 1):
            counts[k] += np.bincount(seen[toxic[first + seen % len(batch)] == k] // len(batch), minlength=_SLOTS)
        chains += _chains(text)[2]
    good, bad = counts
    n_toxic, n_others = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    odds = (bad / n_toxic) / ((good + 0.5) / n_others)
    seeds = (odds >= SEED_RATIO) & (_evidence(bad, good, n_toxic, n_others) >= SEED_EVIDENCE)
    seeds[0] = False
    del counts, good, bad, odds

    chosen, taken, met = [], 0, 0
    for first, batch in pieces(column, lower=True):
        _, _, text, keys = _words(batch)
        slots = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        tag = seeds[slots].any(0) & (toxic[first + text] == 1)
        row, place, n = _chains(text)
        use = (np.arange(met, met + n) % (chains // (2 * FIT_CHAINS) + 1)) == 0
        met += n
        marked = np.unique(row[tag])
        use[marked[:max(0, 2 * FIT_CHAINS - taken)]] = True
        taken += len(marked)
        if use.any():
            number, inside = np.cumsum(use) - 1, use[row]
            chosen.append((number[row[inside]], place[inside], tag[inside], slots[:, inside].astype(np.int32), int(use.sum())))
    offsets = np.cumsum([0] + [c[4] for c in chosen])
    r = np.concatenate([c[0] + o for c, o in zip(chosen, offsets)]) if chosen else np.zeros(0, np.int64)
    c, tag = (np.concatenate([x[i] for x in chosen]) if chosen else np.zeros(0, np.int64) for i in (1, 2))
    slots = np.concatenate([x[3] for x in chosen], 1) if chosen else np.zeros((1 + len(_STEMS), 0), np.int32)
    del chosen
    y, stay, bias = tag.astype(float), np.zeros((2, 2)), -3.0
    names = np.flatnonzero(sum(np.bincount(own, minlength=_SLOTS) for own in slots))
    number = np.zeros(_SLOTS, np.int32)
    number[names] = np.arange(len(names))
    s = number[slots]
    filled, truth = np.zeros((offsets[-1], CHAIN_WORDS), bool), np.zeros((offsets[-1], CHAIN_WORDS), int)
    filled[r, c], truth[r, c] = True, y
    linked = filled[:, 1:]
    changes = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & linked).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, speed, stay_speed, bias_speed = np.zeros(len(names)), np.full(len(names), 1e-8), np.full((2, 2), 1e-8), 1e-8
    blocks = [slice(i, i + 2048) for i in range(0, len(filled), 2048)]  # so that the chains' working arrays stay small
    for _ in range(steps if tag.any() else 0):  # Adagrad on the penalised conditional likelihood
        evidence = np.zeros(filled.shape)
        evidence[r, c] = sum(weights[own] for own in s) + bias
        marginal, expected = np.zeros(filled.shape), 0
        for own in blocks:
            marginal[own], part = _marginals(evidence[own], filled[own], stay)
            expected = expected + part
        gap = y - marginal[r, c]
        gradient = sum(np.bincount(own, gap, len(names)) for own in s) - 0.02 * weights
        speed += gradient**2
        weights += 0.5 * gradient / np.sqrt(speed)
        change = changes - expected - 0.1 * stay
        stay_speed += change**2
        stay += 0.2 * change / np.sqrt(stay_speed)
        bias_speed += gap.sum() ** 2
        bias += 0.3 * gap.sum() / np.sqrt(bias_speed)
    spread = np.zeros(_SLOTS, np.float32)
    spread[names] = weights
    model = {"weights": spread, "bias": bias, "stay": stay}
    curve = np.concatenate([_summary(p, t, len(b)) for b, p, t in _tagged(pa.array(texts, pa.string()), model)]) if texts else np.zeros((0, 3))
    model["curve"] = labelled.fit_logistic(curve, toxic, share=0.5)
    return model


def _tagged(texts: pa.Array, model: dict) -> Iterator[tuple[Batch, np.ndarray, np.ndarray]]:
    for _, batch in pieces(texts, lower=True):
        begin, end, text, keys = _words(batch)
        row, column, chains = _chains(text)
        evidence, filled = np.zeros((chains, CHAIN_WORDS)), np.zeros((chains, CHAIN_WORDS), bool)
        evidence[row, column] = model["weights"][(keys & np.uint64(_SLOTS - 1)).astype(np.int64)].sum(0) + model["bias"]
        filled[row, column] = True
        marginal = _marginals(evidence, filled, model["stay"])[0][row, column] if chains else np.zeros(0)
        batch.spans = (begin, end)
        yield batch, marginal, text


def _summary(marginal: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text: the most toxic word, the expected number of toxic words and their share. Doubtful words don't add up over a long text."""
    marginal = np.where(marginal >= 0.5, marginal, 0)
    most = np.zeros(texts)
    np.maximum.at(most, text, marginal)
    total, words = np.bincount(text, marginal, texts), np.bincount(text, minlength=texts)
    return np.stack([most, np.log1p(total), np.sqrt(total / np.maximum(words, 1))], 1)


def score(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score, spans) of every row's whole text; spans: byte ranges [begin, end) of words tagged toxic. Null counts as empty."""
    weights, intercept = model["curve"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores, spans = [], []
            for batch, marginal, text in _tagged(rows["text"], model):
                scores.append(labelled.logistic(_summary(marginal, text, len(batch)) @ weights + intercept))
                hit = np.flatnonzero(marginal >= 0.5)
                begin, end = (x[hit] - batch.starts[text[hit]] for x in batch.spans)
                cuts = np.searchsorted(text[hit], np.arange(len(batch) + 1))
                spans += [[{"begin": int(b), "end": int(e)} for b, e in zip(begin[i:j], end[i:j])] for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([rows["doc_id"], pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                                   pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, score double, spans array<struct<begin: long, end: long>>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> dict:
    """Fit on a bounded sample of the labelled documents given; labels: doc_id, toxic (1 toxic, 0 not)."""
    return fit(*labelled.sample(docs, labels, "toxic", per_class))


def remove_toxic(docs: DataFrame, model: dict, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    weights, intercept = model["curve"]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows.column(rows.schema.get_field_index("text")).cast(pa.string())
            scores = [labelled.logistic(_summary(p, text, len(batch)) @ weights + intercept) for batch, p, text in _tagged(texts, model)]
            yield rows.filter(pa.array(np.concatenate(scores) < threshold)) if scores else rows

    return docs.mapInArrow(clean, docs.schema)
