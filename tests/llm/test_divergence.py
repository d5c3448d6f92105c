"""The comparison of sources against a plain recomputation on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from loanrisk.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, word string, s long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _rows():
    rng = random.Random(4)
    stems = ["ka", "lo", "Mi", "ré", "tu", "ßen", "wo", "İs", "x"]
    rows = []
    for i in range(400):
        source = rng.choice(["a", "a", "a", "b", "c", "é", None, "d"])
        words = ["".join(rng.choice(stems[: 5 + len(source or "")]) for _ in range(rng.randint(1, 2))) for _ in range(rng.randint(0, 30))]
        rows.append((i, rng.choice([" ", "1", "\n", "-"]).join(words), rng.choice(["en", "en", "de", None]), source, "q", 1))
    return rows + rows[:9] + [(900, None, "xx", "a", None, None), (901, "", "xx", "b", None, None), (None, "ka " * 9, "yy", "only", None, None)]


def _plain(rows, least_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        words = [w.encode().lower().decode() for w in TERM.findall(text or "")]
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        sources = sorted(s for other, s in groups if other == lang)
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(q[w] - p[s][w], w.encode()) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_sources_are_compared_word_by_word(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = _plain(rows, 30, 50)
    assert {r[4] for r in want if r[0] == "xx"} == {0} and len(want) > 100
    got = divergence.audit_sources(docs).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    monkeypatch.setattr(divergence, "_TEXT_PIECE", 10)
    assert {tuple(r) for r in divergence.audit_sources(docs, 3, 7).collect()} == _plain(rows, 3, 7)


def test_no_documents_give_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
