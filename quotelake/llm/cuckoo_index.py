"""A cuckoo filter whose slots lead to the stored keys."""

from __future__ import annotations

from array import array

SLOTS = 4  # fingerprints in a bucket
MOST_MOVES = 400


class CuckooIndex:
    """Numbers live keys; finds, inserts and deletes them by fingerprint.

    A key is a uniformly distributed digest of at least 10 bytes. The filter keeps 16 bits
    of it in one of two buckets. Beside each fingerprint stands the number of the stored
    key, so a hit is verified against the content of its bucket and is never false. When
    an insertion finds no room, the filter doubles and is refilled from the stored keys.
    """

    def __init__(self, buckets: int = 1024):
        self.keys: list[bytes | None] = []
        self._free: list[int] = []
        self._clear(buckets)

    def __len__(self) -> int:
        return len(self.keys) - len(self._free)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1  # buckets is a power of two
        self._prints = array("H", bytes(2 * SLOTS * buckets))  # 0: an empty slot
        self._numbers = array("l", bytes(8 * SLOTS * buckets))

    def _places(self, key: bytes) -> tuple[int, int, int]:
        print_ = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:10], "little") & self._mask
        return print_, first, self._other(first, print_)

    def _other(self, bucket: int, print_: int) -> int:
        return (bucket ^ (print_ * 0x5BD1E995)) & self._mask

    def _slot(self, key: bytes) -> int:
        print_, first, second = self._places(key)
        for bucket in (first, second):
            start = SLOTS * bucket
            if print_ in self._prints[start : start + SLOTS]:
                for slot in range(start, start + SLOTS):
                    if self._prints[slot] == print_ and self.keys[self._numbers[slot]] == key:
                        return slot
        return -1

    def find(self, key: bytes) -> int | None:
        """The number of a live key, or None."""
        slot = self._slot(key)
        return None if slot < 0 else self._numbers[slot]

    def insert(self, key: bytes) -> int:
        """Store a key that is not live yet and return its number."""
        if self._free:
            number = self._free.pop()
            self.keys[number] = key
        else:
            number = len(self.keys)
            self.keys.append(key)
        if not self._settle(key, number):
            self._grow()
        return number

    def delete(self, key: bytes) -> bool:
        """Forget a key; false if it was not live. Its number may be given out again."""
        slot = self._slot(key)
        if slot < 0:
            return False
        number = self._numbers[slot]
        self._prints[slot] = 0
        self.keys[number] = None
        self._free.append(number)
        return True

    def _settle(self, key: bytes, number: int) -> bool:
        print_, bucket, second = self._places(key)
        if 0 not in self._prints[SLOTS * bucket : SLOTS * bucket + SLOTS]:
            bucket = second
        for move in range(MOST_MOVES):
            start = SLOTS * bucket
            for slot in range(start, start + SLOTS):
                if not self._prints[slot]:
                    self._prints[slot], self._numbers[slot] = print_, number
                    return True
            slot = start + move % SLOTS
            self._prints[slot], print_ = print_, self._prints[slot]
            self._numbers[slot], number = number, self._numbers[slot]
            bucket = self._other(bucket, print_)
        return False

    def _grow(self) -> None:
        buckets = self._mask + 1
        full = True
        while full:
            buckets *= 2
            self._clear(buckets)
            full = not all(self._settle(k, n) for n, k in enumerate(self.keys) if k is not None)
