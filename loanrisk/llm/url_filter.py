"""URL filters: all glob rules of a block list are matched at once by a bit-parallel automaton.

Every literal byte of every rule owns one bit of a row of 64-bit words
(Shift-And).  Reading a byte shifts all states by one, keeps those whose literal
is that byte, and keeps a state that stands before a wildcard where it is.  The
URLs of an Arrow batch advance together, a byte per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (rule, verdict): a host with all its subdomains, and what its paths begin with.
SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: (glob, verdict) for URLs that no site rule fits, as ".host/path"; the longest fitting glob decides.
GENERAL_GLOBS = [
    ("*.spam-**", "block"),
    ("*.cheap-pills.**", "block"),
    ("*casino*/**", "block"),
]


@dataclass
class Automaton:
    """Masks of packed glob rules. `*` stands for any run of bytes without a slash, `**` for any run at all."""

    keep: np.ndarray  # 256 x words: states whose literal is the byte
    wait: np.ndarray  # 256 x words: states that a wildcard lets stay on the byte
    start: np.ndarray
    final: list[tuple[int, int]]  # word and bit of each rule's last state

    @classmethod
    def pack(cls, globs: list[str]) -> Automaton:
        bits = sum(len(g.replace("*", "").encode()) + 1 for g in globs)
        words = max(1, -(-bits // 64))
        keep, wait = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        start, final, at = np.zeros(words, np.uint64), [], 0
        no_slash = np.arange(256) != ord("/")
        for glob in globs:
            start[at // 64] |= np.uint64(1 << at % 64)
            for i, part in enumerate(glob.replace("**", "\0").replace("*", "\1")):
                one = np.uint64(1 << at % 64)
                if part == "\0":
                    wait[:, at // 64] |= one
                elif part == "\1":
                    wait[no_slash, at // 64] |= one
                else:
                    for byte in part.encode():
                        at += 1
                        keep[byte, at // 64] |= np.uint64(1 << at % 64)
            final.append((at // 64, at % 64))
            at += 1
        return cls(keep, wait, start, final)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Texts x rules: which rules fit each whole text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        begin = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        state = np.tile(self.start, (len(texts), 1))
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
        for i, n in enumerate(active):  # the n longest texts have a byte i
            rows = order[:n]
            byte, old = data[begin[rows] + i], state[rows]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[rows] = (moved & self.keep[byte]) | (old & self.wait[byte])
        return np.stack([(state[:, w] >> np.uint64(b)) & np.uint64(1) for w, b in self.final], 1).astype(bool) if self.final else np.zeros((len(texts), 0), bool)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    path = rest[:min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))]
    return host.encode().lower().decode(), path


def judge_urls(pages: DataFrame, site_rules: list[tuple[str, str]] = SITE_RULES,
               general_globs: list[tuple[str, str]] = GENERAL_GLOBS, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    The longest site rule that fits decides; without one, `rule` is null and the
    longest general glob decides, or else `default`.  A null URL or one without
    `://` has an empty host and path and fits no site rule.  Repeated rows are
    judged alike; other columns are ignored.
    """
    # The wildcard before the host can't cross a slash, so a host named inside a path doesn't count.
    globs = [(f"*.{rule}**", rule, verdict) for rule, verdict in site_rules] + [(glob, None, verdict) for glob, verdict in general_globs]
    automaton = Automaton.pack([g for g, _, _ in globs])
    ranked = sorted(range(len(globs)), key=lambda i: (globs[i][1] is not None, len(globs[i][0])), reverse=True)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(u) for u in batch["url"].to_pylist()]
            fits = automaton.match([f".{h}{p}".encode() for h, p in parts])[:, ranked]
            best = np.where(fits.any(1), fits.argmax(1), -1) if fits.shape[1] else np.full(len(parts), -1)
            found = [globs[ranked[i]][1:] if i >= 0 else (None, default) for i in best]
            yield pa.record_batch([batch["page_id"], pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                                   pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                                  ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")
