"""Find stretches of a text that repeat with a period, and collapse them.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are identical),
at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods long, that cannot be extended to
either side. The texts of a batch lie end to end in one array and are searched together:

- Short periods are found by comparing the array with itself at each lag.
- Longer ones are covered by scales, each for periods between one length and 1.25 times
  it. A run repeats its word sequences of that length once per period, and no more often.
  So the minima of windows over their hashes repeat at exactly the period, and each pair
  of consecutive equal minima seeds a run, which is then extended to both sides.

A NULL, empty or short text has no runs and collapses to its words. Repeated rows are
treated one by one. An empty table gives an empty result. Other columns pass through, but
ones named ``runs`` or ``collapsed`` are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.text_columns import WordIds, map_texts, text_of

MIN_WORDS, MIN_REPEATS = 24, 3
#: Periods up to this many words are found by direct comparison.
SHORT_PERIOD = 32
SCALE_STEP = 1.25
#: A window of minima is this share of the word sequences' length, so that a run of three
#: periods holds two windows with equal content at every scale.
WINDOW_SHARE = 0.55
WORDS_AT_ONCE = 500_000
BASE = 0x9E3779B97F4A7C15
RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


class SequenceHashes:
    """Hashes of any stretch of a word array, from sums over its beginning."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, BASE, dtype=np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self._back = np.full(len(words) + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64)
        self._back[0] = 1
        self._back = np.multiply.accumulate(self._back)
        self._sums = np.append(np.uint64(0), np.cumsum(_mixed(words) * powers[:-1], dtype=np.uint64))
        self.size = len(words)

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._back[starts]

    def common(self, a: np.ndarray, b: np.ndarray, most: int, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` on (or before it) equal those from ``b`` on, for ``a < b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for step in (1 << k for k in reversed(range(int(most).bit_length()))):
            shift = -found - step if backwards else found
            fits = (a + shift >= 0) & (b + shift + step <= self.size)
            left, right = np.where(fits, a + shift, 0), np.where(fits, b + shift, 0)
            found += step * (fits & (self.of(left, step) == self.of(right, step)) if step <= self.size else fits & False)
        return found


def _over_windows(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """The least (or greatest) value of each window of ``width``."""
    reached = 1
    while reached * 2 <= width:
        values = smaller(values[:-reached], values[reached:])
        reached *= 2
    rest = width - reached
    return smaller(values[:-rest], values[rest:]) if rest else values


def _short_runs(words: np.ndarray, period: int) -> np.ndarray:
    same = np.flatnonzero(words[:-period] == words[period:])
    if not len(same):
        return np.zeros((0, 3), dtype=np.int64)
    first = np.flatnonzero(np.append(True, np.diff(same) != 1))
    lengths = np.diff(np.append(first, len(same))) + period
    return np.stack([same[first], lengths, np.full(len(first), period)], axis=1)


def _seeded_runs(hashes: SequenceHashes, size: int, longest: int, length: int) -> np.ndarray:
    """Stretches among the first ``size`` words that minima of sequences of ``length`` seed."""
    window = max(1, int(length * WINDOW_SHARE))
    values = _mixed(hashes.of(np.arange(size - length + 1), length))
    if len(values) < 2 * window:
        return np.zeros((0, 3), dtype=np.int64)
    least = _over_windows(values, window, np.minimum)
    edge = np.zeros(window - 1, dtype=np.uint64)
    chosen = np.flatnonzero(_over_windows(np.concatenate([edge, least, edge]), window, np.maximum) == values)
    order = chosen[np.argsort(values[chosen], kind="stable")]
    a, b = order[:-1], order[1:]
    seeds = (values[a] == values[b]) & (b - a <= length) & (b - a > length / SCALE_STEP - 2)
    a, b = a[seeds], b[seeds]
    left, right = hashes.common(a, b, longest, backwards=True), hashes.common(a, b, longest)
    return np.unique(np.stack([a - left, left + right + b - a, b - a], axis=1), axis=0)


def _all_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in texts laid out from the longest down."""
    ends = np.cumsum(sizes + 1)
    found = [_short_runs(words, q) for q in range(1, min(SHORT_PERIOD, len(words) - 1) + 1)]
    length, hashes = SHORT_PERIOD, None
    while MIN_REPEATS * (length + 1) <= sizes[0]:
        longer = ends[np.count_nonzero(sizes >= MIN_REPEATS * (length + 1)) - 1]
        length = int(length * SCALE_STEP)
        hashes = hashes or SequenceHashes(words)
        found.append(_seeded_runs(hashes, longer, sizes[0], length))
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), dtype=np.int64)
    return runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]


def _smallest_periods(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Without stretches that lie in a run of a shorter period, which then divides theirs."""
    kept: list[tuple[int, int, int]] = []
    for start, length, period in sorted(runs, key=lambda r: r[2]):
        inside = (s <= start and start + length <= s + n and period % q == 0 for s, n, q in kept)
        if not any(inside):
            kept.append((start, length, period))
    return sorted(kept, key=lambda r: (r[0], r[2]))


def find_runs(texts: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as word numbers, as ``(start, length, period)``."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= MIN_WORDS]
    while len(order):
        several = max(1, int(np.searchsorted(np.cumsum(sizes[order]), WORDS_AT_ONCE)))
        now, order = order[:several], order[several:]
        # A number of its own ends each text, so no run reaches across.
        words = np.concatenate([part for i in now for part in (texts[i], [-1 - i])])
        starts = np.cumsum(sizes[now] + 1) - sizes[now] - 1
        runs = _all_runs(words, sizes[now])
        owner = starts.searchsorted(runs[:, 0], side="right") - 1
        for text, start, (at, length, period) in zip(now[owner], starts[owner], runs.tolist()):
            found[text].append((at - int(start), length, period))
    return [_smallest_periods(runs) if runs else runs for runs in found]


def _new_finder():
    def step(texts: list[str]) -> dict[str, object]:
        ids = WordIds()
        split = [text.encode("utf-8").split() for text in texts]
        runs = find_runs([ids.of(words) for words in split])
        collapsed = []
        for words, own in zip(split, runs, strict=True):
            if own:
                dropped = np.zeros(len(words), dtype=bool)
                for start, length, period in own:
                    dropped[start + period : start + length] = True
                words = [w for w, gone in zip(words, dropped.tolist()) if not gone]
            collapsed.append(b" ".join(words).decode("utf-8"))
        names = RUN.fieldNames()
        return {"runs": [[dict(zip(names, run)) for run in own] for own in runs], "collapsed": collapsed}

    return step


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``runs`` and with the text ``collapsed``.

    Of each run ``collapsed`` keeps the first period. Its words are joined by one space.
    """
    texts = docs.withColumn("text", text_of("text"))
    fields = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return map_texts(texts, _new_finder, fields)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the most often repeated one, and digests.

    Of runs repeated equally often, the one that starts first counts, then the one with the
    shorter period. Exponents are compared exactly, as fractions.
    """
    found = periodic_runs(docs.select("doc_id", "text"))

    def more(a, b):
        return a["length"] * b["period"] > b["length"] * a["period"]

    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(more(run, top), run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
