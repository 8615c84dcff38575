"""Canonical, length-limited Huffman coding of runs of ids.

A code is fixed by one length per id: codes are dealt in order of (length, id).
Every run starts on a whole byte and notes how many bits each STEP ids take, so
a reader decodes all steps of all runs at once, by table look-ups.
"""

from __future__ import annotations

import numpy as np

STEP = 128
MAX_BITS = 18


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code: the shortest code for `counts` with none above `limit`.

    Ids that never occur get 0.  Package-merge: the weights are paired `limit`
    times over, and an id's length is how often it is among the cheapest pairs.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    items, packed = weights, [np.zeros(len(order), bool)]
    for _ in range(limit - 1):
        both = np.concatenate([weights, items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)])
        by_weight = np.argsort(both, kind="stable")
        items = both[by_weight]
        packed.append(by_weight >= len(order))
    taken = 2 * len(order) - 2
    for is_pair in reversed(packed):
        pairs = int(is_pair[:taken].sum())
        lengths[order[:taken - pairs]] += 1
        taken = 2 * pairs
    return lengths


class Code:
    """Codes and decoding table of given code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        share = 1 << (self.bits - self.lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(share) - share) >> (self.bits - self.lengths[used])
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[:share.sum()] = np.repeat(used, share)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Step sizes in bits (16-bit numbers) and coded bytes of each run; `sizes` are the runs' numbers of ids."""
        if not len(ids):
            return [b""] * len(sizes), [b""] * len(sizes)
        bits = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        whole = np.diff(ends[cuts])
        # Each run gets words of its own.
        words = (whole + 63) // 64
        first = np.concatenate([[0], np.cumsum(words)])
        at = ends[:-1] + np.repeat(first[:-1] * 64 - ends[cuts[:-1]], sizes)
        packed = _packed(self.codes[ids], bits, at, int(first[-1])).tobytes()
        steps = (sizes + STEP - 1) // STEP
        owner = np.repeat(np.arange(len(sizes)), steps)
        behind = np.concatenate([[0], np.cumsum(steps)])
        begins = cuts[owner] + (np.arange(len(owner)) - behind[owner]) * STEP
        marks = (ends[np.minimum(begins + STEP, cuts[owner + 1])] - ends[begins]).astype("<u2").tobytes()
        return ([marks[2 * a:2 * b] for a, b in zip(behind, behind[1:])],
                [packed[8 * a:8 * a + (n + 7) // 8] for a, n in zip(first.tolist(), whole.tolist())])

    def decode(self, sizes: np.ndarray, marks: bytes, data: bytes) -> np.ndarray:
        """Ids of consecutive runs, whose step sizes and coded bytes are each joined."""
        steps = (sizes + STEP - 1) // STEP
        widths = np.frombuffer(marks, "<u2").astype(np.int64)
        if not len(widths):
            return np.empty(0, np.uint32)
        ends = np.concatenate([[0], np.cumsum(widths)])
        behind = np.concatenate([[0], np.cumsum(steps)])
        whole = np.diff(ends[behind])
        size = (whole + 7) // 8
        at = ends[:-1] + np.repeat((np.cumsum(size) - size) * 8 - ends[behind[:-1]], steps)
        raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(STEP * self.bits // 8 + 8, np.uint8)])
        raw = raw.astype(np.uint32)
        view = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.empty((STEP, len(at)), np.uint32)
        drop = np.uint32(32 - self.bits)
        for i in range(STEP):
            out[i] = self.table[view[at >> 3] << (at & 7).astype(np.uint32) >> drop]
            at += self.lengths[out[i]]
        left = np.full(len(at), STEP)
        full = steps > 0
        left[behind[1:][full] - 1] = sizes[full] - (steps[full] - 1) * STEP
        return out.T[np.arange(STEP) < left[:, None]]


def _packed(codes: np.ndarray, bits: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """Big-endian 64-bit words holding each code at its bit offset; every word begins within or at a code."""
    word, room = at >> 6, 64 - (at & 63) - bits
    fits = room >= 0
    high = np.where(fits, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
    out = np.zeros(words, np.uint64)
    new = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    out[word[new]] = np.bitwise_or.reduceat(high, new)
    over = np.flatnonzero(~fits)
    out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8")
