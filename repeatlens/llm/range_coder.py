"""Adaptive context-mixing range coder for token ids.

A block of ids is cut into equal lanes that are coded in step, each by a range coder of its own.  All lanes share one model, which
starts empty with every block and learns from the ids of all lanes after each step, in the same way when coding and when decoding:

* order 0: how often each id has occurred so far;
* order 1 and 2: for each id, or hashed pair of ids, the id that followed it, and how surely it did.

The three predictions are mixed: how much of the probability goes to the order-1 and order-2 guesses depends on how often guesses as
sure as these have come true.  A block is its header, the number of words of each lane, and the words of all lanes; the header holds a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID1"
HEADER = struct.Struct("<4sIIII")  # magic, number of ids, lanes, bound of the ids, checksum of the ids
MAX_LANES = 4096
MIN_STEPS = 64
SURE_BITS = 3
SURE = 1 << SURE_BITS
MIX_BITS = 10
PAIR_BITS = 18
MAX_IDS = 1 << 18
U = np.uint64
FULL, TOP, BOTTOM, LOW_BITS = U(2**64 - 1), U(1 << 48), U(1 << 32), U((1 << 32) - 1)


class Model:
    """Predictions for the next id of each lane, learned from the ids of all lanes so far."""

    def __init__(self, bound: int, lanes: int):
        self.bound, self.bits = bound, max(18, int(bound - 1).bit_length() + 4)
        self.counts = np.zeros(bound, np.int64)
        self.recent: list[np.ndarray] = []
        self.seen = self.refreshed = 0
        self.guesses = [np.zeros(bound, np.int32), np.zeros(1 << PAIR_BITS, np.int32)]  # an id, and in the lowest bits how sure it is
        self.outcomes = np.ones((SURE * SURE * 2, 3), np.int64)  # nothing, order 1 or order 2 came true
        self.previous, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.bound)
            self.recent.clear()
        room = (1 << self.bits) - self.bound
        sizes = 1 + self.counts * room // max(1, self.seen)
        sizes[np.argmax(sizes)] += (1 << self.bits) - sizes.sum()
        self.sizes = sizes.astype(U)
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(U)
        self.ids = None
        self.refreshed = self.seen

    def look(self) -> None:
        """Find the guesses for the next id of each lane, and the share that each order gets."""
        pair = (self.before * 0x9E3779B1 + self.previous * 0x85EBCA77) >> 12 & ((1 << PAIR_BITS) - 1)
        self.at = [self.previous, pair]
        self.found = [guesses[at] for guesses, at in zip(self.guesses, self.at, strict=True)]
        self.one, self.two = (f >> SURE_BITS for f in self.found)
        self.context = ((self.found[0] & (SURE - 1)) * SURE + (self.found[1] & (SURE - 1))) * 2 + (self.one == self.two)
        share = self.outcomes * ((1 << MIX_BITS) - 1) // self.outcomes.sum(1, keepdims=True)
        one, two = share[:, 1], share[:, 2]
        self.shares = [s.astype(U)[self.context] for s in ((1 << MIX_BITS) - one - two, one, two)]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the interval of each lane's id, out of ``1 << bits + MIX_BITS``."""
        rest, one, two = self.shares
        start = rest * self.starts[ids] + ((one * (self.one < ids) + two * (self.two < ids)) << U(self.bits))
        return start, rest * self.sizes[ids] + ((one * (self.one == ids) + two * (self.two == ids)) << U(self.bits))

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``value``, for each lane."""
        rest, one, two = self.shares
        swap = self.one > self.two
        found = np.full(len(value), -1, np.int64)
        for guess, share in ((np.where(swap, self.two, self.one), np.where(swap, two, one)), (np.where(swap, self.one, self.two), np.where(swap, one, two))):
            extra = share << U(self.bits)
            start = rest * self.starts[guess]
            above = (value >= start) & (found < 0)
            inside = above & (value < start + rest * self.sizes[guess] + extra)
            found[inside] = guess[inside]
            value = value - np.where(above & ~inside, extra, U(0))
        left = np.flatnonzero(found < 0)
        if self.ids is None:  # the id at each place of the order-0 scale
            self.ids = np.repeat(np.arange(self.bound, dtype=np.int32), self.sizes.astype(np.int64))
        found[left] = self.ids[value[left] // rest[left]]
        return found

    def learn(self, ids: np.ndarray) -> None:
        """Take in the id that came in each lane."""
        hits = [self.one == ids, self.two == ids]
        came = np.where(hits[0], 1, np.where(hits[1], 2, 0))
        self.outcomes += np.bincount(self.context * 3 + came, minlength=self.outcomes.size).reshape(-1, 3)
        for guesses, at, found, hit in zip(self.guesses, self.at, self.found, hits, strict=True):
            sure = found & (SURE - 1)
            missed = np.where(sure == 0, ids << SURE_BITS, found - sure + (sure >> 1))
            guesses[at] = np.where(hit, found + (sure < SURE - 1), missed)
        self.recent.append(ids)
        self.seen += len(ids)
        if self.seen >= self.refreshed + (self.refreshed >> 3):
            self._refresh()
        self.before, self.previous = self.previous, ids

    def shrink(self, lanes: int) -> None:
        self.before, self.previous = self.before[:lanes], self.previous[:lanes]


def shape(n: int) -> tuple[int, int]:
    """Lanes and steps for ``n`` ids; the last lanes may be one id short."""
    lanes = min(MAX_LANES, max(1, n // MIN_STEPS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids from 0 to ``MAX_IDS - 1`` as one self-contained block."""
    ids = np.asarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < MAX_IDS:
        raise ValueError(f"ids must lie between 0 and {MAX_IDS - 1}")
    bound, checksum = int(ids.max(initial=0)) + 1, zlib.crc32(ids.astype("<u4").tobytes())
    header = lambda lanes: HEADER.pack(MAGIC, len(ids), lanes, bound, checksum)
    if not len(ids):
        return header(0)
    lanes, steps = shape(len(ids))
    longer = len(ids) - lanes * (steps - 1)  # lanes that have an id in the last step
    first = np.arange(lanes) * (steps - 1) + np.minimum(np.arange(lanes), longer)
    model, low, width = Model(bound, lanes), np.zeros(lanes, U), np.full(lanes, FULL)
    total = U(model.bits + MIX_BITS)
    lane_of, words = [], []
    for step in range(steps):
        if step == steps - 1 and longer < lanes:
            model.shrink(longer)
        n = len(model.previous)
        now = ids[first[:n] + step]
        model.look()
        start, size = model.interval(now)
        unit = width[:n] >> total
        low[:n] += start * unit
        width[:n] = size * unit
        model.learn(now)
        for lane in _ready(low, width, np.arange(n)):
            lane_of.append(lane)
            words.append((low[lane] >> U(48)).astype("<u2"))
            low[lane] <<= U(16)
            width[lane] <<= U(16)
    last = (low + (width - U(1))) & ~LOW_BITS  # two words name a place inside the interval
    for shift in (48, 32):
        lane_of.append(np.arange(lanes))
        words.append((last >> U(shift)).astype("<u2"))
    lane_of, words = np.concatenate(lane_of), np.concatenate(words)
    return header(lanes) + np.bincount(lane_of, minlength=lanes).astype("<u4").tobytes() + words[np.argsort(lane_of, kind="stable")].tobytes()


def _ready(low: np.ndarray, width: np.ndarray, lane: np.ndarray):
    """Lanes whose top 16 bits are settled, again and again; the caller shifts these bits out."""
    while True:
        a, w = low[lane], width[lane]
        settled = (a ^ (a + w)) < TOP
        narrow = ~settled & (w < BOTTOM)
        if narrow.any():  # cut the interval so that its top bits are settled
            cut = lane[narrow]
            width[cut] = (U(0) - low[cut]) & LOW_BITS
        lane = lane[settled | narrow]
        if not len(lane):
            return
        yield lane


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises a ValueError."""
    magic, count, lanes, bound, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    ids = np.zeros(count, np.int64)
    if count:
        steps = -(-count // lanes)
        longer = count - lanes * (steps - 1)
        first = np.arange(lanes) * (steps - 1) + np.minimum(np.arange(lanes), longer)
        ends = np.cumsum(np.frombuffer(block, "<u4", lanes, HEADER.size), dtype=np.int64)
        words = np.append(np.frombuffer(block, "<u2", -1, HEADER.size + 4 * lanes), 0).astype(U)
        at = np.concatenate([[0], ends[:-1]])

        def read(lane: np.ndarray) -> np.ndarray:
            place = at[lane]
            at[lane] = place + 1
            return words[np.where(place < ends[lane], place, -1)]

        model, low, width, code = Model(bound, lanes), np.zeros(lanes, U), np.full(lanes, FULL), np.zeros(lanes, U)
        for _ in range(4):
            code = code << U(16) | read(np.arange(lanes))
        total = U(model.bits + MIX_BITS)
        largest = (U(1) << total) - U(1)
        for step in range(steps):
            if step == steps - 1 and longer < lanes:
                model.shrink(longer)
            n = len(model.previous)
            model.look()
            unit = width[:n] >> total
            now = model.find(np.minimum((code[:n] - low[:n]) // unit, largest))
            start, size = model.interval(now)
            low[:n] += start * unit
            width[:n] = size * unit
            model.learn(now)
            ids[first[:n] + step] = now
            for lane in _ready(low, width, np.arange(n)):
                code[lane] = code[lane] << U(16) | read(lane)
                low[lane] <<= U(16)
                width[lane] <<= U(16)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the checksum of a block of token ids is wrong")
    return ids
