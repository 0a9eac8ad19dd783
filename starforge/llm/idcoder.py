"""A context-mixing range coder for token ids.

Three predictions of the next id are mixed: the id that last followed the two
ids before (order 2), the one that last followed the id before (order 1), and
how often each id occurs (order 0).  How often the first two have been right
lately decides their shares of the coding range; the rest goes to order 0.

Every block starts from the same fresh model and carries a
checksum, so blocks decode alone.  Blocks that are coded together share the
table of order 0, ``id_shares``.  Numpy codes many blocks side by side, one id
of each at a time.

A block is: the number of ids and their CRC-32 (two little-endian 32-bit
integers), then the range coder's output as big-endian 16-bit words.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np

BLOCK = 4096
ORDER1, ORDER2 = 1 << 10, 1 << 11
#: Orders share 2**12 parts of the range; order 0 divides its own by 2**20 among the ids.
ORDERS, IDS = 12, 20
U = np.uint64
FULL = U(2 ** 64 - 1)
#: A step divides the range into 2**32 parts, so it never shrinks below 2**40.
PARTS, LEAST = U(32), U(1 << 40)


def id_shares(counts: np.ndarray) -> np.ndarray:
    """Each id's share of order 0, in parts of 2**IDS, by its count; ids that occur have one part at least."""
    counts = counts.astype(np.int64)
    free = (1 << IDS) - np.count_nonzero(counts)
    return (counts > 0) + counts * free // max(int(counts.sum()), 1)


@lru_cache(maxsize=1)
def rank_shares() -> np.ndarray:
    """Shares for ids of unknown frequency: vocabularies list frequent pieces first."""
    return id_shares((1 << 32) // (np.arange(1 << 16) + 256))


class _Coder:
    """Ranges and predictions of many blocks at once; encoder and decoder keep equal ones."""

    def __init__(self, lanes: int, shares: np.ndarray):
        self.rows = np.arange(lanes)
        self.low, self.span = np.zeros(lanes, U), np.full(lanes, FULL)
        self.shares, self.starts = shares, np.cumsum(shares) - shares
        # The id that followed a context last, times 8, plus how far it is trusted.
        self.seen = [np.zeros(lanes * ORDER1, np.int32), np.zeros(lanes * ORDER2, np.int32)]
        self.first_seen = [self.rows * ORDER1, self.rows * ORDER2]
        # Chance of a hit for each order and level of trust, of 65536.
        self.hits = [np.full(lanes * 8, 8192, np.int64), np.full(lanes * 8, 8192, np.int64)]
        self.first_hit = self.rows * 8
        self.before = self.last = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        """Look up the guesses and the shares of the three orders."""
        hashed = self.last * 40503
        self.at = [self.first_seen[0] + (hashed >> 6 & ORDER1 - 1),
                   self.first_seen[1] + (hashed + self.before * 25173 >> 5 & ORDER2 - 1)]
        self.entry = [seen.take(at) for seen, at in zip(self.seen, self.at)]
        self.guess = [entry >> 3 for entry in self.entry]
        self.level = [self.first_hit + (entry & 7) for entry in self.entry]
        self.chance = [hits.take(level) for hits, level in zip(self.hits, self.level)]
        self.second = self.chance[1] >> 16 - ORDERS
        # A guess that both orders share needs one place only.
        self.first = ((1 << ORDERS) - self.second) * self.chance[0] * (self.guess[0] != self.guess[1]) >> 16
        self.taken = self.second + self.first
        self.plain = (1 << ORDERS) - self.taken

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``ids`` lie in the range and how much of it they have, in parts."""
        self.right = [guess == ids for guess in self.guess]
        start = (self.taken << IDS) + self.plain * self.starts.take(ids)
        size = self.plain * self.shares.take(ids)
        by_first = self.right[0] & (self.first > 0)
        np.copyto(start, self.second << IDS, where=by_first)
        np.copyto(size, self.first << IDS, where=by_first)
        np.copyto(start, 0, where=self.right[1])
        np.copyto(size, self.second << IDS, where=self.right[1])
        return start, size

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids last placed."""
        fresh = ids << 3
        for order in (0, 1):
            right, entry, chance = self.right[order], self.entry[order], self.chance[order]
            self.hits[order][self.level[order]] = chance + (right * 62000 + 256 - chance >> 5)
            known = entry & 7
            # A right guess gains trust; a wrong one loses half of it, or its place if it had little.
            wrong = np.where(known < 2, fresh, entry - known + (known >> 1))
            self.seen[order][self.at[order]] = np.where(right, entry + (known < 7), wrong)
        self.before, self.last = self.last, ids

    def narrow(self, start: np.ndarray, size: np.ndarray, shift) -> None:
        """Go on with the given part of the range; ``shift(rows)`` moves 16 settled bits of ``rows``."""
        part = self.span >> PARTS
        self.low += part * start.astype(U)
        self.span = part * size.astype(U)
        rows, low, span = self.rows, self.low, self.span
        while True:
            same = (low ^ (low + span)) < U(1 << 48)
            ready = np.flatnonzero(same | (span < LEAST))
            if not len(ready):
                return
            rows, low, span, same = rows[ready], low[ready], span[ready], same[ready]
            # A short range across a border of the top bits ends at the border.
            span = np.where(same, span, (~low + U(1)) & (LEAST - U(1)))
            shift(rows)
            low, span = low << U(16), span << U(16)
            self.low[rows], self.span[rows] = low, span


def _encode(ids: np.ndarray, last: int, shares: np.ndarray) -> list[bytes]:
    """Code the rows of ``ids``, one block each; of the last row, the first ``last`` ids count."""
    lanes, length = ids.shape
    coder = _Coder(lanes, shares)
    out, used = np.zeros((lanes, 3 * length + 8), np.uint16), np.zeros(lanes, np.int64)

    def emit(rows):
        out[rows, used[rows]] = coder.low[rows] >> U(48)
        used[rows] += 1

    for step, column in enumerate(np.ascontiguousarray(ids.T).astype(np.int64)):
        if step == last:  # the decoder has read four words ahead by then
            end = used[-1] + 4
        coder.predict()
        coder.narrow(*coder.place(column), emit)
        coder.learn(column)
    for _ in range(4):
        emit(coder.rows)
        coder.low <<= U(16)
    if last < length:
        used[-1] = end
    return [row[:count].astype(">u2").tobytes() for row, count in zip(out, used)]


def _decode(coded: list[bytes], length: int, shares: np.ndarray) -> np.ndarray:
    lanes = len(coded)
    coder = _Coder(lanes, shares)
    # Which id has each part of order 0; parts that no id has can only come from damage.
    owner = np.zeros(1 << IDS, np.int64)
    owner[:shares.sum()] = np.repeat(np.arange(len(shares)), shares)
    words = np.zeros((lanes, max(map(len, coded)) // 2 + 8), np.uint16)
    for row, block in enumerate(coded):
        words[row, :len(block) // 2] = np.frombuffer(block[:len(block) // 2 * 2], ">u2")
    value, used = np.zeros(lanes, U), np.zeros(lanes, np.int64)

    def take(rows):
        value[rows] = value[rows] << U(16) | words[rows, np.minimum(used[rows], words.shape[1] - 1)]
        used[rows] += 1

    for _ in range(4):
        take(coder.rows)
    ids = np.zeros((length, lanes), np.uint16)
    for step in range(length):
        coder.predict()
        place = ((value - coder.low) // (coder.span >> PARTS)).astype(np.int64)
        column = owner.take((place - (coder.taken << IDS)) // coder.plain, mode="clip")
        np.copyto(column, coder.guess[0], where=place < coder.taken << IDS)
        np.copyto(column, coder.guess[1], where=place < coder.second << IDS)
        coder.narrow(*coder.place(column), take)
        ids[step] = column
        coder.learn(column)
    return ids.T


def encode_blocks(ids: np.ndarray, shares: np.ndarray | None = None, size: int = BLOCK) -> list[bytes]:
    """Cut ``ids`` (unsigned 16-bit) into blocks of ``size`` and code them; the last may be shorter.

    ``shares`` (from ``id_shares``) must cover all ids; the default does.
    """
    if not len(ids):
        return []
    size = min(size, len(ids))
    missing = -len(ids) % size
    whole = np.concatenate([ids, np.repeat(ids[-1:], missing)]).reshape(-1, size)
    coded = _encode(whole, size - missing, rank_shares() if shares is None else shares)
    return [struct.pack("<II", len(part), zlib.crc32(part.tobytes())) + block
            for part, block in zip((ids[at:at + size] for at in range(0, len(ids), size)), coded)]


def decode_blocks(blocks: list[bytes], shares: np.ndarray | None = None) -> list[np.ndarray]:
    """The ids of every block, by the shares they were coded with; a damaged block raises ValueError."""
    if not blocks:
        return []
    heads = [struct.unpack_from("<II", block) for block in blocks]
    # Shorter blocks decode on into nothing; only their own ids are kept.
    decoded = _decode([block[8:] for block in blocks], max(count for count, _ in heads), rank_shares() if shares is None else shares)
    found = [np.ascontiguousarray(ids[:count]) for ids, (count, _) in zip(decoded, heads)]
    for at, (ids, (_, checksum)) in enumerate(zip(found, heads)):
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError(f"block {at} is damaged")
    return found
