"""A seeded permutation of ``0 .. size - 1`` as a SQL expression, without a lookup table."""

from __future__ import annotations

from math import isqrt

_ROUNDS = 8


class FeistelPermutation:
    """A Feistel network on a grid just large enough for ``size``, with cycle walking.

    When an index maps to an unused grid cell, the network is reapplied until the result is in
    range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). The grid has at most
    ``sqrt(size)`` unused cells, which bounds both the number and length of cycle walks, so the
    expression is exact without an iteration cutoff. Methods take and return SQL strings.
    """

    def __init__(self, size: int, seed: int):
        self._size, self._seed = max(size, 1), seed
        self._n_rows = isqrt(self._size - 1) + 1
        self._n_columns = -(-self._size // self._n_rows)

    def forward(self, index: str) -> str:
        """Return SQL that applies the permutation to ``index``."""
        return self._walk(index, f"sequence(0, {_ROUNDS - 1})", "+")

    def inverse(self, index: str) -> str:
        """Return SQL that applies the inverse permutation to ``index``."""
        return self._walk(index, f"sequence({_ROUNDS - 1}, 0)", "-")

    def _walk(self, index: str, rounds: str, sign: str) -> str:
        n_unused = self._n_rows * self._n_columns - self._size
        step_sql = f"if(_at < {self._size}L, _at, {self._network('_at', rounds, sign)})"
        walk_sql = f"aggregate(array_repeat(0, {n_unused}), _first, (_at, _step) -> {step_sql})"
        initial_sql = self._network(f"CAST({index} AS bigint)", rounds, sign)
        result_sql = f"if(_first < {self._size}L, _first, {walk_sql})"
        return f"transform(array({initial_sql}), _first -> {result_sql})[0]"

    def _network(self, index: str, rounds: str, sign: str) -> str:
        """Build the network: even rounds shift the row by a column hash, odd rounds vice versa."""

        def shift_axis(axis: str, other_axis: str, modulus: int) -> str:
            shift = (
                f"pmod(xxhash64({self._seed}L, _round, _cell.{other_axis}), {modulus})"
            )
            return f"pmod(_cell.{axis} {sign} {shift}, {modulus})"

        return f"""aggregate(
            {rounds},
            named_struct('y', {index} DIV {self._n_columns}, 'x', {index} % {self._n_columns}),
            (_cell, _round) -> named_struct(
                'y', if(_round % 2 = 0, {shift_axis("y", "x", self._n_rows)}, _cell.y),
                'x', if(_round % 2 = 1, {shift_axis("x", "y", self._n_columns)}, _cell.x)),
            _cell -> _cell.y * {self._n_columns} + _cell.x)"""
