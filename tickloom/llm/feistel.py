"""A keyed permutation of mixed-radix numbers, as a column expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.expressions import bind

_NUM_ROUNDS = 10


def permute(
    numerals: Column, tweak: Column, secret: str, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of ``digit, radix`` structs, preserving the radices.

    This is an alternating Feistel network whose halves are the even and odd positions. Each round adds to one half a
    SHA-256 hash of the key, the ``tweak`` and the other half. Each digit is reduced modulo its own radix, so the
    permutation is format-preserving and needs no cycle walking.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    rounds, sign = (
        (range(_NUM_ROUNDS)[::-1], -1) if inverse else (range(_NUM_ROUNDS), 1)
    )

    def apply_round(state: Column, round_idx: Column) -> Column:
        def is_active(pos: Column) -> Column:
            return (pos + round_idx) % 2 == 0

        def shift_digit(numeral: Column, pos: Column, seed: Column) -> Column:
            offset = F.conv(
                F.substring(F.sha2(F.concat_ws(":", seed, pos), 256), 1, 14), 16, 10
            ).cast("long")
            digit = F.pmod(numeral["digit"] + sign * offset, numeral["radix"]).cast(
                "int"
            )
            return F.when(is_active(pos), numeral.withField("digit", digit)).otherwise(
                numeral
            )

        inactive_digits = F.transform(
            state,
            lambda numeral, pos: F.when(
                ~is_active(pos), numeral["digit"].cast("string")
            ),
        )
        digest = F.sha2(
            F.concat_ws(
                ":",
                F.lit(key),
                tweak,
                round_idx,
                F.array_join(inactive_digits, ",", ""),
            ),
            256,
        )
        return bind(
            digest,
            lambda seed: F.transform(
                state, lambda numeral, pos: shift_digit(numeral, pos, seed)
            ),
        )

    return F.aggregate(
        F.lit(list(rounds)),
        numerals.cast("array<struct<digit: int, radix: int>>"),
        apply_round,
    )
