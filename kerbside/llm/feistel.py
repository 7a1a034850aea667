"""A keyed permutation of mixed-radix numbers, as a column expression.

Uses an alternating Feistel network (Black and Rogaway, CT-RSA 2002): each round adds a keyed hash of the digits at
even positions to those at odd positions, or vice versa, modulo their radices. This is a bijection for any radices,
so it is format-preserving and needs no cycle-walking.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    transform,
    when,
)

ROUNDS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


class Feistel:
    """A tweakable Feistel cipher keyed by ``key``. Set ``inverse`` to decrypt."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._sign = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Apply the cipher to an array of digits, each below its radix. Each ``tweak`` selects its own permutation."""

        def apply_rounds(bound_radices: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, pos: (pos + round_index) % 2 == 0
                ).cast("string")
                seed = concat_ws(
                    "|",
                    lit(self._key),
                    tweak,
                    bound_radices.cast("string"),
                    round_index,
                    fixed_half,
                )

                def shift_digit(
                    round_seed: Column, digit: Column, pos: Column
                ) -> Column:
                    offset = conv(
                        sha2(concat_ws("|", round_seed, pos), 256).substr(1, 14), 16, 10
                    ).cast("long")
                    shifted = pmod(
                        digit + self._sign * offset, bound_radices[pos]
                    ).cast("int")
                    return when((pos + round_index) % 2 == 0, digit).otherwise(shifted)

                return bind(
                    seed,
                    lambda s: transform(
                        state, lambda digit, pos: shift_digit(s, digit, pos)
                    ),
                )

            return aggregate(
                lit(list(range(ROUNDS))[:: self._sign]),
                digits.cast("array<int>"),
                apply_round,
            )

        return bind(radices, apply_rounds)
