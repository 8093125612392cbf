"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The signs in the LDL' factors of a shifted matrix tell how many eigenvalues lie
above the shift. Halving by these counts isolates one eigenvalue at a time;
Rayleigh quotient iteration then finds it with its vector, and two more counts
prove that it is the k-th largest.
"""

from __future__ import annotations

import numpy as np

_ALPHA = (1 + 17**0.5) / 8


def count_positive(matrix: np.ndarray) -> int:
    """Number of positive eigenvalues, from an LDL' factorisation with pivots of one or two rows."""
    rest, found = matrix.copy(), 0
    while rest.size:
        diagonal = np.abs(np.diag(rest))
        one = int(diagonal.argmax())
        i, j = divmod(int(np.abs(rest).argmax()), len(rest))
        if not rest[i, j]:
            break
        if diagonal[one] >= _ALPHA * abs(rest[i, j]):
            pivot = [one]
            found += rest[one, one] > 0
        else:
            pivot = [i, j]
            found += 1  # its determinant is negative: one eigenvalue of each sign
        others = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)] - beside.T @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside)
    return int(found)


class Spectrum:
    """Eigenvalues of one symmetric matrix by rank, 1 being the largest."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.size = len(matrix)
        self.reach = float(np.abs(matrix).sum(1).max(initial=0.0))
        self.tolerance = 64 * np.finfo(float).eps * self.reach
        self.counts = {-self.reach - self.tolerance: self.size, self.reach + self.tolerance: 0}

    def above(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = count_positive(self.matrix - shift * np.eye(self.size))
        return self.counts[shift]

    def isolate(self, rank: int, widest: float) -> tuple[float, float]:
        """An interval no wider than ``widest`` around the eigenvalue of this rank, alone in it if distinct from others."""
        low = max(s for s, n in self.counts.items() if n >= rank)
        high = min(s for s, n in self.counts.items() if n < rank)
        while high - low > self.tolerance and (high - low > widest or self.above(low) - self.above(high) > 1):
            middle = (low + high) / 2
            if self.above(middle) >= rank:
                low = middle
            else:
                high = middle
        return low, high

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """One inverse iteration; a shift that is an eigenvalue to the last bit is moved a little."""
        for moved in (shift, shift + self.tolerance):
            try:
                out = np.linalg.solve(self.matrix - moved * np.eye(self.size), vector)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(out).all():
                return out / np.abs(out).max()
        raise ArithmeticError(f"no inverse near {shift}")

    def _iterate(self, shift: float, vector: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
        """Two steps with a fixed shift, then Rayleigh quotient iteration, at right angles to ``found``."""
        best = (np.inf, shift, vector)
        for step in range(20):
            vector = self._solve(shift, vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
            value = float(vector @ self.matrix @ vector)
            error = float(np.linalg.norm(self.matrix @ vector - value * vector))
            if step > 2 and error >= best[0]:
                break
            best = min(best, (error, value, vector), key=lambda b: b[0])
            shift = value if step else shift
        return best[1], best[2]

    def leading(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` largest eigenvalues that are positive beyond rounding, and their unit vectors as rows.

        Equal eigenvalues get vectors at right angles to each other.
        """
        values: list[float] = []
        vectors = np.zeros((0, self.size))
        draw = np.random.default_rng(0)
        for rank in range(1, min(most, self.above(self.tolerance)) + 1 if self.size else 1):
            widest = self.reach
            while True:
                low, high = self.isolate(rank, widest)
                value, vector = self._iterate((low + high) / 2, draw.standard_normal(self.size), vectors)
                slack = self.tolerance
                if self.above(value - slack) >= rank > self.above(value + slack):
                    break
                if high - low <= self.tolerance:
                    raise ArithmeticError(f"eigenvalue {rank} could not be separated")
                widest = (high - low) / 4
            values.append(value)
            vectors = np.vstack([vectors, vector])
        return np.array(values), vectors
