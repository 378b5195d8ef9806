"""Interpolated Kneser-Ney character models of several languages in sorted hash arrays."""

from __future__ import annotations

import numpy as np

ORDER = 5
DISCOUNT = 0.75
EDGE = 0x20  # stands before and after each word


class Windows:
    """Character n-grams of padded words: ``hashes[k][i]`` is the k-gram that ends at ``i``."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)  # with the end of the word
        lead = chr(EDGE) * (ORDER - 1)
        padded = "".join(f"{lead}{w}{chr(EDGE)}" for w in words)
        chars = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        starts = np.cumsum(self.lengths + ORDER - 1) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        within = np.arange(len(self.word)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.ends = np.repeat(starts, self.lengths) + within
        self.hashes = [np.zeros(len(chars), dtype=np.uint64)]
        for k in range(1, ORDER + 1):
            older = np.concatenate([np.zeros(k - 1, dtype=np.uint64), chars[: len(chars) - k + 1]])[: len(chars)]
            mixed = (self.hashes[-1] ^ (older + np.uint64(k))) * np.uint64(0x9E3779B97F4A7C15)
            self.hashes.append(mixed ^ (mixed >> np.uint64(31)))

    def grams(self, k: int) -> np.ndarray:
        return self.hashes[k][self.ends]

    def contexts(self, k: int) -> np.ndarray:
        """What stands before the last character of each k-gram."""
        return self.hashes[k - 1][self.ends - 1]


def fit_language(words: list[str], counts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Per order: n-grams with their probability, and contexts with their back-off weight."""
    windows = Windows(words)
    weight = counts[windows.word].astype(float)
    count_of = {}
    for k in range(ORDER, 0, -1):
        grams, first, inverse = np.unique(windows.grams(k), return_index=True, return_inverse=True)
        if k == ORDER:
            seen = np.bincount(inverse, weights=weight)
        else:  # the number of different characters before the n-gram
            longer = count_of[k + 1][1]
            seen = np.bincount(np.searchsorted(grams, windows.grams(k)[longer]), minlength=len(grams)).astype(float)
        count_of[k] = grams, first, seen
    orders, shorter = [], None
    for k in range(1, ORDER + 1):
        grams, first, seen = count_of[k]
        contexts, of = np.unique(windows.contexts(k)[first] if k > 1 else np.zeros(len(grams)), return_inverse=True)
        total, kinds = np.bincount(of, weights=seen), np.bincount(of)
        backoff = DISCOUNT * kinds / total
        if shorter is None:
            lower = np.full(len(grams), 1 / (len(grams) + 1))
        else:
            lower = shorter[1][np.searchsorted(shorter[0], windows.grams(k - 1)[first])]
        chance = np.maximum(seen - DISCOUNT, 0) / total[of] + backoff[of] * lower
        orders.append({"grams": grams, "chance": chance, "contexts": contexts, "backoff": backoff})
        shorter = grams, chance
    return orders


def _joined(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, dtype=np.float32)
    for i, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), i] = v
    return keys, values


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where((table[0][at] == keys)[:, None], table[1][at], np.float32(missing))


class CharacterModels:
    """One model per language, scored together."""

    def __init__(self, words: dict[str, tuple[list[str], np.ndarray]]):
        self.languages = sorted(words)
        fitted = [fit_language(*words[name]) for name in self.languages]
        self.unseen = np.array([m[0]["backoff"][0] / (len(m[0]["grams"]) + 1) for m in fitted], dtype=np.float32)
        self.chances = [_joined([(m[k]["grams"], m[k]["chance"]) for m in fitted], np.nan) for k in range(ORDER)]
        self.backoffs = [_joined([(m[k]["contexts"], m[k]["backoff"]) for m in fitted], 1) for k in range(ORDER)]

    def losses(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats that each language needs for each word, and the characters counted."""
        windows = Windows(words)
        chance = _look_up(self.chances[0], windows.grams(1), np.nan)
        chance = np.where(np.isnan(chance), self.unseen, chance)
        for k in range(2, ORDER + 1):
            direct = _look_up(self.chances[k - 1], windows.grams(k), np.nan)
            chance = np.where(np.isnan(direct), chance * _look_up(self.backoffs[k - 1], windows.contexts(k), 1), direct)
        starts = np.cumsum(windows.lengths) - windows.lengths
        return np.add.reduceat(-np.log(chance), starts, axis=0), windows.lengths
