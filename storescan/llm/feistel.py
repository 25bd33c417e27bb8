"""Format-preserving encryption as a column expression.

A value is an array of digits, each less than its own radix. Every round adds a keyed hash of one
half of the digits to the other half: a Feistel network with digit-wise modular addition (Bellare,
Rogaway and Spies, "The FFX Mode of Operation for Format-Preserving Encryption"). Each round is
invertible, so distinct values never collide. Running time is linear in the length of the value.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    conv,
    flatten,
    floor,
    length,
    lit,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from storescan.functions.arrays import bind

ROUNDS = 10
_HEX_PER_SHIFT = 8
_SHIFTS_PER_HASH = 128 // _HEX_PER_SHIFT


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate `segments`, following each with the corresponding element of `insertions`."""
    return concat_ws(
        "", zip_with(segments, insertions, lambda a, b: concat_ws("", a, b))
    )


class FeistelCipher:
    """Format-preserving cipher whose key is derived from a secret and the kind of value."""

    def __init__(self, secret: str, kind: str):
        self._key = hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest()

    def permute(self, digits: Column, radices: Column) -> Column:
        """Encrypt an array of mixed-radix digits into another array with the same radices."""

        def apply_rounds(radix_halves: Column) -> Column:
            def apply_round(halves: Column, round_index: Column) -> Column:
                left, right = halves[0], halves[1]
                hash_inputs = (
                    lit(self._key),
                    round_index,
                    radix_halves.cast("string"),
                    right.cast("string"),
                )
                seed = sha2(concat_ws("|", *hash_inputs), 256)
                shifts = bind(seed, lambda seed: _expand_seed(seed, size(left)))
                sums = zip_with(left, shifts, lambda digit, shift: digit + shift)
                new_right = zip_with(
                    sums,
                    radix_halves[round_index % 2],
                    lambda total, radix: total % radix,
                )
                return array(right, new_right)

            round_indices = sequence(lit(0), lit(ROUNDS - 1))
            return flatten(
                aggregate(
                    round_indices,
                    _split_halves(digits.cast("array<bigint>")),
                    apply_round,
                )
            )

        return bind(_split_halves(radices), apply_rounds).cast("array<int>")

    def respell(self, value: Column, alphabets: Sequence[str]) -> Column:
        """Encrypt a string, keeping each character in its alphabet and leaving others unchanged."""
        char_pattern = f"[{''.join(alphabets)}]"

        def find_alphabet(character: Column) -> Column:
            return coalesce(
                *(
                    when(lit(alphabet).contains(character), alphabet)
                    for alphabet in alphabets
                )
            )

        def encrypt_characters(characters: Column) -> Column:
            def encrypt_with_alphabets(char_alphabets: Column) -> Column:
                digits = zip_with(
                    characters,
                    char_alphabets,
                    lambda c, alphabet: position(c, alphabet) - 1,
                )
                encrypted = self.permute(
                    digits, transform(char_alphabets, lambda alphabet: length(alphabet))
                )
                return zip_with(
                    char_alphabets,
                    encrypted,
                    lambda alphabet, i: substring(alphabet, i + 1, 1),
                )

            return bind(transform(characters, find_alphabet), encrypt_with_alphabets)

        characters = regexp_extract_all(value, lit(char_pattern), lit(0))
        return interleave(
            F.split(value, char_pattern), bind(characters, encrypt_characters)
        )


def _split_halves(values: Column) -> Column:
    def split(elements: Column) -> Column:
        middle = shiftright(size(elements), 1)
        return array(
            F.slice(elements, 1, middle), F.slice(elements, middle + 1, size(elements))
        )

    return bind(values, split)


def _expand_seed(seed: Column, count: Column) -> Column:
    """Derive `count` 32-bit integers by hashing the seed with a counter."""

    def hash_block(counter: Column) -> Column:
        digest = sha2(concat_ws("|", seed, counter), 512)
        return regexp_extract_all(digest, lit(f".{{{_HEX_PER_SHIFT}}}"), lit(0))

    counters = sequence(lit(0), floor((count - 1) / _SHIFTS_PER_HASH))
    hex_values = F.slice(flatten(transform(counters, hash_block)), 1, count)
    return transform(
        hex_values, lambda hex_value: conv(hex_value, 16, 10).cast("bigint")
    )
