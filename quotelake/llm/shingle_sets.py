"""Word shingles of texts as sorted 64-bit hashes, and the share of them that others hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

from quotelake.llm.text_columns import SHINGLE_WORDS, WORDS_REMEMBERED

#: A task sorts about so many shingles at once, which bounds its memory.
BLOCK_SHINGLES = 1_000_000
KEY_BYTES = 16
FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD]


class Shingler(dict):
    """Remembers word hashes and makes the shingle set of a text."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, text: str) -> np.ndarray:
        """Distinct five-word runs of the text, A-Z in lower case; of fewer words, all as one."""
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        words = text.encode("utf-8").lower().split()
        size = min(SHINGLE_WORDS, len(words))
        if not size:
            return np.zeros(0, dtype=np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            runs += hashes[k : len(words) - size + 1 + k] * np.uint64(FACTORS[k])
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(FACTORS[0])
        return np.unique(runs ^ (runs >> np.uint64(29)))


SHEET = pa.schema(
    [("part", pa.int64()), ("block", pa.int64()), *[(c, pa.binary()) for c in ("keys", "owners", "counts", "shingles")]]
)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 by byte place, so that a shuffle compresses small ones to little."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _sheets(block: int, keys: list[bytes], sets: list[np.ndarray], parts: int) -> Iterator[dict]:
    """Rows that carry a block of texts to the tasks that count shingles, one for each task.

    A shingle held by several texts of the block is known to be shared. It travels once,
    without an owner, so that even the most common shingle sends one entry per block.
    """
    sizes = np.array([len(s) for s in sets], dtype="<u4")
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="<u4"), sizes)
    order = np.argsort(shingles, kind="stable")
    first = np.append(True, np.diff(shingles[order]) != 0)
    held = np.diff(np.append(np.flatnonzero(first), len(order)))
    common = np.empty(len(order), dtype=bool)
    common[order] = np.repeat(held > 1, held)
    known = np.bincount(owner[common], minlength=len(sets)).astype("<u4")
    yield {"part": block % parts, "block": block, "keys": b"".join(keys), "counts": sizes.tobytes(), "shingles": known.tobytes()}
    part, short = (shingles % np.uint64(parts)).astype(np.int64), (shingles >> np.uint64(32)).astype("<u4")
    once = np.flatnonzero(~common)
    once = once[np.argsort(part[once], kind="stable")]
    ends = np.searchsorted(part[once], np.arange(parts + 1))
    heads = order[first & np.repeat(held > 1, held)]
    heads = heads[np.argsort(part[heads], kind="stable")]
    head_ends = np.searchsorted(part[heads], np.arange(parts + 1))
    for p in range(parts):
        own, shared = once[ends[p] : ends[p + 1]], heads[head_ends[p] : head_ends[p + 1]]
        if len(own) or len(shared):
            owners, counts = np.unique(owner[own], return_counts=True)
            values = np.concatenate([short[own], short[shared]])  # those without an owner stand last
            yield {
                "part": p,
                "block": block,
                "owners": _packed(np.diff(owners.astype(np.int64), prepend=0)),
                "counts": _packed(counts),
                "shingles": values.tobytes(),
            }


def deal_shingles(parts: int):
    """For ``mapInArrow`` over ``text_key, text``: the rows of ``SHEET``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, block, held = Shingler(), {}, 0
        number = TaskContext.get().partitionId() << 32

        def sheets() -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(list(_sheets(number, list(block), list(block.values()), parts)), SHEET)

        for batch in batches:
            for key, text in zip(batch.column("text_key"), batch.column("text"), strict=True):
                key = key.as_py()
                if key not in block:
                    block[key] = shingler.of(text.as_py())
                    held += len(block[key])
                if held >= BLOCK_SHINGLES:
                    yield from sheets()
                    block, held, number = {}, 0, number + 1
        if block:
            yield from sheets()

    return run


TOTALS = pa.schema([("block", pa.int64()), *[(c, pa.binary()) for c in ("keys", "owners", "counts", "shared")]])


def count_shared(sheets: pa.Table) -> pa.Table:
    """For each block, how many shingles of one part its texts share with others: one row.

    Texts that share none of the part are left out.
    """
    totals, dealt = [], []
    for row in sheets.to_pylist():
        if row["keys"] is not None:
            totals.append({"block": row["block"], "keys": row["keys"], "counts": row["counts"], "shared": row["shingles"]})
        else:
            owners = np.cumsum(_unpacked(row["owners"]))
            dealt.append((row["block"], owners, _unpacked(row["counts"]), np.frombuffer(row["shingles"], "<u4")))
    if dealt:
        every = np.concatenate([values for *_, values in dealt])
        _, inverse, held = np.unique(every, return_inverse=True, return_counts=True)
        again = held[inverse] > 1
        start = 0
        for block, owners, counts, values in dealt:
            sums = np.append(0, np.cumsum(again[start : start + counts.sum()]))
            ends = np.cumsum(counts)
            shared = sums[ends] - sums[ends - counts]
            some = shared > 0
            if some.any():
                steps = np.diff(owners[some], prepend=0)
                totals.append({"block": block, "owners": _packed(steps), "shared": _packed(shared[some])})
            start += len(values)
    return pa.Table.from_pylist(totals, TOTALS)


SHARES = pa.schema([("text_key", pa.binary()), ("n_shingles", pa.int64()), ("shared", pa.int64())])


def add_up_shares(totals: pa.Table) -> pa.Table:
    """Per text of one block, its number of shingles, and of those that other texts hold."""
    rows = totals.to_pylist()
    texts = next(row for row in rows if row["keys"] is not None)
    shared = np.frombuffer(texts["shared"], "<u4").astype(np.int64)
    for row in rows:
        if row["keys"] is None:
            shared[np.cumsum(_unpacked(row["owners"]))] += _unpacked(row["shared"])
    keys = [texts["keys"][at : at + KEY_BYTES] for at in range(0, len(texts["keys"]), KEY_BYTES)]
    return pa.table([keys, np.frombuffer(texts["counts"], "<u4").astype(np.int64), shared], schema=SHARES)
