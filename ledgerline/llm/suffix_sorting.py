"""External induced sorting of the suffixes of a text shard, with common-prefix lengths.

A *seed* is a suffix that is smaller than both its neighbours in the text; there is at most one
for every two positions. Seeds are sorted by recursion on ties: those that agree in eight bytes are
sorted by the next six, as deep as matters. Everything else is induced. A pass up the alphabet
places the suffixes that are larger than their successor, a pass down places the others: whoever
leaves the queue brings in the suffix one position before it.

The queue holds pairs of a position and its common prefix with the pair before it. Priorities are
first bytes, so the queue is a row of first-in-first-out lanes, one per byte. A lane keeps a bounded
number of pairs in memory and the others in a scratch file, which goes when it is read. A common
prefix is one more than the smallest one passed since the lane's last entry.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

LIMIT = 127  # the longest common prefix that is told apart; it fits the low byte of a pair
LANE_PAIRS = 1 << 19
SEGMENT = 1 << 22
TIES_AT_ONCE = 1 << 15  # so that tie numbers mostly fit beside six bytes


class Lane:
    """A first-in-first-out queue of pairs (position << 8 | common prefix) that moves to disk when it grows."""

    def __init__(self, limit: int):
        self.limit, self.recent, self.held, self.file = limit, [], 0, None

    def push(self, pairs: np.ndarray) -> None:
        self.recent.append(pairs)
        self.held += len(pairs)
        if self.held > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            np.concatenate(self.recent).tofile(self.file)
            self.recent, self.held = [], 0

    def drain(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """All pairs in bounded pieces, from either end; what is pushed meanwhile waits for the next call."""
        file, recent = self.file, [np.concatenate(self.recent)] if self.held else []
        self.file, self.recent, self.held = None, [], 0
        if backwards:
            yield from recent
        if file:
            count = file.tell() // 8
            starts = range(0, count, self.limit)
            for start in reversed(starts) if backwards else starts:
                file.seek(8 * start)
                yield np.fromfile(file, np.int64, min(self.limit, count - start))
            file.close()
        if not backwards:
            yield from recent


class SuffixSorter:
    """Sorts the suffixes of ``text`` by their first ``LIMIT`` bytes or more, largest first."""

    def __init__(self, text: np.ndarray, lane_pairs: int = LANE_PAIRS):
        self.size, self.lane_pairs = len(text), lane_pairs
        self.text = np.concatenate((text, np.zeros(LIMIT + 9, np.uint8)))
        # Eight bytes from any position as one big-endian number.
        self.eight = np.ndarray(len(self.text) - 7, ">u8", self.text, strides=(1,))

    def _lanes(self) -> list[Lane]:
        return [Lane(self.lane_pairs) for _ in range(256)]

    def _eight(self, at: np.ndarray) -> np.ndarray:
        # Past the end, the text goes on with zeros.
        return self.eight[np.minimum(at, len(self.eight) - 1)].astype(np.uint64)

    @staticmethod
    def _equal_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differ = a ^ b
        return sum((differ < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8)) + (differ == 0)

    def _common(self, a: int, b: int) -> int:
        """Common prefix of two suffixes."""
        x, y = self.text[a:a + LIMIT], self.text[b:b + LIMIT]
        size = min(len(x), len(y))
        differ = np.flatnonzero(x[:size] != y[:size])
        return int(differ[0]) if len(differ) else size

    def _seeds(self) -> list[Lane]:
        """Positions of seeds by first byte, found from the end of the text to its start."""
        lanes, rising_after = self._lanes(), False
        for low in reversed(range(0, self.size, SEGMENT)):
            high = min(low + SEGMENT, self.size)
            part = self.text[low:high + 1].astype(np.int16)
            change = np.diff(part)
            if high == self.size:
                change[-1] = -1  # the end is smaller than any byte
            turn = np.where(change != 0, np.arange(len(change)), len(change))
            turn = np.minimum.accumulate(turn[::-1])[::-1]
            rising = np.append(change > 0, rising_after)[turn]
            rising_after = bool(rising[0])
            before = np.concatenate((self.text[low - 1:low] if low else [0], part[:-2])).astype(np.int16)
            seeds = np.flatnonzero(rising & (before > part[:-1])) + low
            self._deal(seeds, self.text[seeds], lanes)
        return lanes

    @staticmethod
    def _deal(values: np.ndarray, to: np.ndarray, lanes: list[Lane]) -> None:
        order = np.argsort(to, kind="stable")
        bytes_, heads = np.unique(to[order], return_index=True)
        for byte, part in zip(bytes_, np.split(order, heads[1:])):
            lanes[byte].push(values[part])

    def _sort_seeds(self, at: np.ndarray) -> np.ndarray:
        """Pairs of seeds with one first byte, in order."""
        key = self._eight(at)
        order = np.argsort(key)
        at, key = at[order], key[order]
        common = np.concatenate(([0], self._equal_bytes(key[1:], key[:-1])))
        heads = np.flatnonzero(common < 8)
        cuts = np.unique(heads[np.searchsorted(heads, np.arange(0, heads[-1] + 1, TIES_AT_ONCE))])
        for low, high in zip(cuts, [*cuts[1:], len(at)]):
            self._sort_ties(at[low:high], common[low:high], 8)
        return at << 8 | np.minimum(common, LIMIT)

    def _sort_ties(self, at: np.ndarray, common: np.ndarray, depth: int) -> None:
        """Sort, in place, neighbours that agree in ``depth`` bytes by the next six, and so on."""
        tied = common == depth
        if depth >= LIMIT or not tied.any():
            return
        member = np.flatnonzero(tied | np.append(tied[1:], False))
        six = self._eight(at[member] + depth) >> np.uint64(16)
        run = np.cumsum(~tied)[member].astype(np.uint64)
        order = np.argsort(run << np.uint64(48) | six) if run[-1] < 1 << 16 else np.lexsort((six, run))
        at[member], six = at[member][order], six[order]
        later = np.flatnonzero(tied[member])
        common[member[later]] = depth + np.minimum(6, self._equal_bytes(six[later] << np.uint64(16), six[later - 1] << np.uint64(16)))
        self._sort_ties(at, common, depth + 6)

    def _induce(self, pairs: np.ndarray, low: int, high: int, lanes: list[Lane], passed: np.ndarray) -> None:
        """Queue the suffixes one position before these whose first byte lies in low..high."""
        at, common = (pairs >> 8) - 1, pairs & 255
        byte = self.text[at]  # position -1 is a padding byte and left out next
        chosen = np.flatnonzero((at >= 0) & (byte >= low) & (byte <= high))
        order = chosen[np.argsort(byte[chosen], kind="stable")]
        since = np.minimum(passed, common.min())
        bytes_, heads = np.unique(byte[order], return_index=True)
        for b, part in zip(bytes_, np.split(order, heads[1:])):
            smallest = np.minimum.reduceat(common[:part[-1] + 1], np.concatenate(([0], part[:-1] + 1)))
            smallest[0] = min(smallest[0], passed[b])
            lanes[b].push(at[part] << 8 | np.minimum(smallest + 1, LIMIT))
            since[b] = common[part[-1] + 1:].min(initial=LIMIT)
        passed[:] = since

    def _falling(self) -> list[Lane]:
        """The pass up the alphabet: suffixes larger than their successor, by first byte, smallest first."""
        seeds, lanes, done, passed = self._seeds(), self._lanes(), self._lanes(), np.full(256, -1)
        last = self.text[self.size - 1]
        lanes[last].push(np.array([self.size - 1 << 8]))
        passed[last] = LIMIT
        for byte in range(256):
            latest = None
            while lanes[byte].held or lanes[byte].file:
                for pairs in lanes[byte].drain():
                    done[byte].push(pairs)
                    latest = int(pairs[-1] >> 8)
                    self._induce(pairs, byte, 255, lanes, passed)
            if own := list(seeds[byte].drain()):
                pairs = self._sort_seeds(np.concatenate(own))
                if latest is not None:
                    pairs[0] |= self._common(latest, int(pairs[0] >> 8))
                self._induce(pairs, byte, 255, lanes, passed)
        return done

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pass down: positions of all suffixes, largest first, and common prefixes with the one before."""
        if not self.size:
            return
        falling, lanes, passed = self._falling(), self._lanes(), np.full(256, -1)
        for byte in reversed(range(256)):
            latest = None
            while lanes[byte].held or lanes[byte].file:
                for pairs in lanes[byte].drain():
                    yield pairs >> 8, pairs & 255
                    latest = int(pairs[-1] >> 8)
                    self._induce(pairs, 0, byte, lanes, passed)
            following = None
            for pairs in falling[byte].drain(backwards=True):
                at, common = pairs[::-1] >> 8, pairs[::-1] & 255
                if following is None:
                    following = 0 if latest is None else self._common(latest, int(at[0]))
                common, following = np.concatenate(([following], common[:-1])), int(common[-1])
                yield at, common
                if byte:
                    self._induce(at << 8 | common, 0, byte - 1, lanes, passed)
