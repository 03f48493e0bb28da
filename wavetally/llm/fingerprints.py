"""Document fingerprints based on polynomial prefix hashes.

A text is treated as a polynomial whose coefficients are its code points, modulo two primes. Given the prefix hashes,
any span can be hashed in constant time. Spans can thus be compared without scanning them, and a binary search finds
the longest common extension of two texts from any pair of positions. The collision probability is about 1 in 2^62;
the hash is not designed to resist adversarial input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wavetally.llm.texts import (
    to_code_points,
    iter_row_slices,
    make_text_udf,
    whole_text,
)

# (prime, base) pairs, with each prime below 2^31.
HASH_PARAMS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 911_382_323))

_PRIME_BITS = 31

_COMPARISON_SCHEMA = "struct<fingerprint:string,common_prefix:bigint,common_suffix:bigint,likeness:double>"


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` using division by a constant, which is several times faster than modulo in NumPy."""
    return values - values // prime * prime


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(
            powers,
            _fast_mod(
                powers[: count - len(powers)] * pow(base, len(powers), prime), prime
            ),
        )
    return powers


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. Every method is vectorised and returns one result per text."""

    def __init__(self, texts: Sequence[str]):
        code_points, offsets = to_code_points(texts)
        self.origins = offsets[:-1]
        self.lengths = np.diff(offsets)
        max_length = int(self.lengths.max())
        self._tables = []
        for prime, base in HASH_PARAMS:
            powers = _modular_powers(base, prime, max_length)
            terms = np.concatenate(
                [powers[:length] for length in self.lengths.tolist()]
            )
            # Add one so that U+0000 contributes to the hash.
            terms *= code_points + 1
            prefixes = np.zeros(len(code_points) + 1, np.uint64)
            np.cumsum(_fast_mod(terms, prime), out=prefixes[1:])
            self._tables.append(
                (
                    prime,
                    prefixes,
                    _modular_powers(pow(base, -1, prime), prime, max_length + 1),
                )
            )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of one span per text."""
        absolute_starts, hashes = self.origins + starts, 0
        for prime, prefixes, inverse_powers in self._tables:
            shifted = (
                prefixes[absolute_starts + lengths] - prefixes[absolute_starts]
            ) % prime
            hashes = hashes << _PRIME_BITS | shifted * inverse_powers[starts] % prime
        return hashes

    def fingerprints(self) -> list[str]:
        """Return the length and hash of each full text, encoded as 24 hex digits."""
        hashes = self.span_hashes(np.zeros_like(self.lengths), self.lengths).tolist()
        return [
            f"{length:08x}{text_hash:016x}"
            for length, text_hash in zip(self.lengths.tolist(), hashes, strict=True)
        ]

    def extensions(
        self,
        starts: np.ndarray,
        other: PrefixHashes,
        other_starts: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return each text pair's longest common extension in code points, forwards or backwards from the offsets."""
        limits = (
            (starts, other_starts)
            if backwards
            else (self.lengths - starts, other.lengths - other_starts)
        )
        low = np.zeros_like(self.lengths)
        high = np.minimum(*limits)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid * backwards
            is_match = self.span_hashes(starts - shift, mid) == other.span_hashes(
                other_starts - shift, mid
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low


def _compare_prefix_hashes(
    reference: PrefixHashes, other: PrefixHashes
) -> pa.StructArray:
    starts = np.zeros_like(reference.lengths)
    min_lengths = np.minimum(reference.lengths, other.lengths)
    max_lengths = np.maximum(reference.lengths, other.lengths)
    prefix = reference.extensions(starts, other, starts)
    suffix = np.minimum(
        reference.extensions(reference.lengths, other, other.lengths, backwards=True),
        min_lengths - prefix,
    )
    similarity = np.where(
        max_lengths > 0, (prefix + suffix) / np.maximum(max_lengths, 1), 1.0
    )
    names = ["fingerprint", "common_prefix", "common_suffix", "likeness"]
    return pa.StructArray.from_arrays(
        [other.fingerprints(), prefix, suffix, similarity], names
    )


def compare_fingerprints(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the full text's ``n_chars`` and ``fingerprint``, plus one field per entry in ``others``.

    Each such field holds the other text's ``fingerprint``, the lengths of the ``common_prefix`` and the non-overlapping
    ``common_suffix``, and ``likeness``, a similarity from 0 to 1: the fraction of the longer text that the two cover.
    Null is treated as an empty string, and two empty strings have a similarity of 1.
    """
    names = list(others)

    def compare_batch(
        texts: Sequence[str], *other_texts: Sequence[str]
    ) -> dict[str, Sequence]:
        reference = PrefixHashes(texts)
        comparisons = {
            name: _compare_prefix_hashes(reference, PrefixHashes(other))
            for name, other in zip(names, other_texts, strict=True)
        }
        return {
            "n_chars": reference.lengths,
            "fingerprint": reference.fingerprints(),
            **comparisons,
        }

    schema = ", ".join(
        [
            "n_chars bigint",
            "fingerprint string",
            *(f"{name} {_COMPARISON_SCHEMA}" for name in names),
        ]
    )
    return make_text_udf(compare_batch, schema)(text, *others.values())


def fingerprint(text: Column | str = "text") -> Column:
    """Return the fingerprint of a full text. Equal texts have equal fingerprints, and null is treated as empty."""
    return compare_fingerprints(text)["fingerprint"]


def longest_common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Count the consecutive matching code points in two texts, starting at the given zero-based positions.

    The result is 0 if a text or a position is null, or if a position is out of bounds.
    """

    @F.arrow_udf("bigint")
    def compute_extensions(
        left_texts: pa.Array,
        right_texts: pa.Array,
        left_starts: pa.Array,
        right_starts: pa.Array,
    ) -> pa.Array:
        def prepare_inputs(
            texts: pa.Array, starts: pa.Array
        ) -> tuple[PrefixHashes, np.ndarray]:
            hashes = PrefixHashes(texts.to_pylist())
            positions = starts.fill_null(-1).to_numpy()
            return hashes, np.where(
                positions < 0, hashes.lengths, np.minimum(positions, hashes.lengths)
            )

        lengths = []
        for rows in iter_row_slices(left_texts, right_texts):
            left_hashes, starts = prepare_inputs(left_texts[rows], left_starts[rows])
            lengths.append(
                left_hashes.extensions(
                    starts, *prepare_inputs(right_texts[rows], right_starts[rows])
                )
            )
        return pa.array(np.concatenate(lengths))

    return compute_extensions(
        whole_text(left),
        whole_text(right),
        left_start.cast("bigint"),
        right_start.cast("bigint"),
    )


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Check whether both texts contain the same ``length`` code points at these positions; null for a null length."""
    return longest_common_extension(left, left_start, right, right_start) >= length
