"""Polynomial hashes of all prefixes of a text, and a short fingerprint made of them.

With c the code points of a text, the arrays hold the sums of c[i] * base**i
up to every position, modulo a prime. A difference of two entries, scaled back
to exponent 0, is the hash of the span between them, so any two spans of any
texts are compared in constant time, and a binary search finds how far two
texts agree.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np

PRIME = 2**31 - 1
BASES = (1_103_515_245, 48_271_997)
#: Prefixes and suffixes whose hashes a fingerprint keeps, at most.
MARKS = 32


class _Powers:
    """Powers of each base and of its inverse, computed once up to the longest text met."""

    def __init__(self):
        self.up = self.down = np.ones((len(BASES), 1), np.int64)

    def reach(self, length: int) -> None:
        while self.up.shape[1] <= length:
            size = self.up.shape[1]
            step = np.array([[pow(b, size, PRIME)] for b in BASES])
            back = np.array([[pow(b, -size, PRIME)] for b in BASES])
            self.up = np.hstack([self.up, self.up * step % PRIME])
            self.down = np.hstack([self.down, self.down * back % PRIME])


_POWERS = _Powers()


class PrefixHashes:
    """Span hashes of one text. Different spans share a 62-bit hash only by chance."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        self.length = len(codes)
        _POWERS.reach(self.length)
        self.sums = np.zeros((len(BASES), self.length + 1), np.int64)
        np.cumsum(codes * _POWERS.up[:, : self.length] % PRIME, axis=1, out=self.sums[:, 1:])

    def spans(self, starts: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the spans of so many code points from these positions."""
        starts, lengths = np.broadcast_arrays(starts, lengths)
        sums = (self.sums[:, starts + lengths] - self.sums[:, starts]) % PRIME
        one, two = sums * _POWERS.down[:, starts] % PRIME
        return one << 31 | two

    def agree_from(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at these positions."""
        most = min(self.length - start, other.length - other_start)
        return bisect_left(range(1, most + 1), True, key=lambda n: self.spans(start, n) != other.spans(other_start, n))

    @cached_property
    def fingerprint(self) -> Fingerprint:
        step = _spacing(self.length)
        marks = np.arange(step, self.length + 1, step)
        low = 2**31 - 1
        return Fingerprint(
            self.length,
            int(self.spans(0, self.length)),
            (self.spans(0, marks) & low).tolist() if len(marks) else [],
            (self.spans(self.length - marks, marks) & low).tolist() if len(marks) else [],
        )


@dataclass(frozen=True)
class Fingerprint:
    """Length and hash of a text, with hashes of 17 to 32 of its prefixes and as many suffixes.

    Their lengths are the multiples of a power of two, so fingerprints of texts
    of different length still have lengths in common. Texts of up to 32 code
    points have all their prefixes.
    """

    length: int
    whole: int
    prefixes: list[int]
    suffixes: list[int]

    def __str__(self) -> str:
        return f"{self.length:x}.{self.whole:016x}." + "".join(f"{h:08x}" for h in self.prefixes + self.suffixes)

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        length, whole, marks = text.split(".")
        hashes = [int(marks[i : i + 8], 16) for i in range(0, len(marks), 8)]
        half = len(hashes) // 2
        return cls(int(length, 16), int(whole, 16), hashes[:half], hashes[half:])

    def likeness(self, other: Fingerprint) -> float:
        """Share of the longer text that lies in the common beginning and end, 0 to 1.

        Both are rounded down to the spacing of the kept hashes. Equal texts,
        empty ones too, give 1.
        """
        if (self.length, self.whole) == (other.length, other.whole):
            return 1.0
        if not self.length or not other.length:
            return 0.0
        steps = [_spacing(self.length), _spacing(other.length)]
        step = max(steps)
        mine, theirs = step // steps[0], step // steps[1]
        common = 0
        for own, others in ((self.prefixes, other.prefixes), (self.suffixes, other.suffixes)):
            own, others = own[mine - 1 :: mine], others[theirs - 1 :: theirs]
            common += bisect_left(range(min(len(own), len(others))), True, key=lambda k: own[k] != others[k])
        return min(common * step, self.length, other.length) / max(self.length, other.length)


def _spacing(length: int) -> int:
    """The smallest power of two of which ``length`` holds at most 32."""
    return 1 << max(0, (length - 1) // MARKS).bit_length()
