"""Bloom filters built with Spark, and filter cascades for exact membership tests over a known universe of keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.llm.arrays import make_list_array, mix64, sizes_to_offsets
from featuretable.llm.tasks import Batches, map_batches, map_column
from featuretable.runtime import BROADCAST_BYTES, broadcast_if_small, materialize

BITS_PER_KEY = 16


def key_hash(key: Column) -> Column:
    """Return a 128-bit hash of the key as a struct of two longs, ``first`` and ``second``."""
    return F.struct(
        F.xxhash64(F.lit(1), key).alias("first"),
        F.xxhash64(F.lit(2), key).alias("second"),
    )


def _split_hash_halves(hashes: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in hashes.flatten()]


def get_filter_size_bytes(keys: int, bits_per_key: int) -> int:
    """Return the size in bytes of a Bloom filter for the given number of keys."""
    return 8 * max(math.ceil(keys * bits_per_key / 64), 1)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashed keys. Filters with different salts produce different false positives."""

    bits: int
    probes: int
    salt: int
    words: Broadcast | None = None

    @classmethod
    def build(
        cls,
        hashes_df: DataFrame,
        count: int,
        bits_per_key: int = BITS_PER_KEY,
        salt: int = 0,
    ) -> "BloomFilter":
        """Build a filter from approximately ``count`` rows with hash columns ``first`` and ``second``.

        The size is capped at ``BROADCAST_BYTES``. Exceeding that capacity only raises the false positive rate.
        """
        bits = 8 * min(get_filter_size_bytes(count, bits_per_key), BROADCAST_BYTES)
        empty_filter = cls(
            bits,
            max(round(min(bits / max(count, 1), bits_per_key) * math.log(2)), 1),
            salt,
        )

        def compute_bit_positions(batches: Batches) -> Batches:
            for batch in batches:
                for positions in empty_filter._positions(
                    *_split_hash_halves(batch.to_struct_array())
                ):
                    yield pa.record_batch({"position": positions.view(np.int64)})

        positions_df = map_batches(
            hashes_df.select("first", "second"), compute_bit_positions, "position long"
        )
        grouped_by_word = positions_df.groupBy(F.expr("position DIV 64").alias("place"))
        word_table = grouped_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(position % 64))) AS word")
        ).toArrow()
        words = np.zeros(bits // 64, np.uint64)
        words[word_table["place"].to_numpy()] = (
            word_table["word"].to_numpy().view(np.uint64)
        )
        return replace(
            empty_filter, words=hashes_df.sparkSession.sparkContext.broadcast(words)
        )

    def _positions(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        state = mix64(first + np.uint64(self.salt))
        for _ in range(self.probes):
            state = mix64(state + second)
            yield state % self.bits

    def _is_set(self, positions: np.ndarray) -> np.ndarray:
        return (self.words.value[positions >> 6] >> (positions & 63) & 1).astype(bool)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        mask = self._is_set(next(self._positions(first, second)))
        candidates = np.flatnonzero(mask)
        mask[candidates] = np.all(
            [
                self._is_set(positions)
                for positions in self._positions(first[candidates], second[candidates])
            ],
            0,
        )
        return mask

    def select(self, hashes_df: DataFrame) -> DataFrame:
        """Filter to the rows whose hash (``first``, ``second``) may be in the set."""
        return hashes_df.filter(
            map_column(
                F.struct("first", "second"),
                lambda hashes: pa.array(self.contains(*_split_hash_halves(hashes))),
                "boolean",
            )
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters in which each level stores the false positives of the previous one.

    The first level holds the members, the second the non-members that pass the first, the third the members that pass
    the second, and so on until a level has no false positives. A key is a member if it passes an odd number of
    consecutive levels, starting from the first.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = BROADCAST_BYTES,
    ) -> "BloomCascade | None":
        """Build a cascade that is exact for every ``key`` in ``universe_df``, or return None if over ``max_bytes``.

        The universe is scanned once. Only its distinct keys that pass the first level are shuffled.
        """
        include_df, exclude_df = (
            keys_df.select(key_hash(F.col("key")).alias("hash"))
            for keys_df in (members_df, universe_df)
        )
        include_df = materialize(include_df.select("hash.*").distinct())
        exclude_df = exclude_df.select("hash.*")
        levels, total_bytes = [], 0
        while count := include_df.count():
            total_bytes += get_filter_size_bytes(count, bits_per_key)
            if total_bytes > max_bytes:
                return None
            levels.append(
                BloomFilter.build(include_df, count, bits_per_key, salt=len(levels))
            )
            false_positives_df = levels[-1].select(exclude_df)
            if len(levels) == 1:
                member_hashes_df = broadcast_if_small(include_df, max_bytes=64 * count)
                false_positives_df = false_positives_df.distinct().join(
                    member_hashes_df, ["first", "second"], "anti"
                )
            include_df, exclude_df = materialize(false_positives_df), include_df
        return cls(tuple(levels))

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask. The result is exact only for keys in the universe."""
        is_member = np.zeros(len(first), bool)
        candidates = np.arange(len(first))
        for level in self.levels:
            candidates = candidates[
                level.contains(first[candidates], second[candidates])
            ]
            is_member[candidates] ^= True
        return is_member

    def flags(self, keys: Column) -> Column:
        """Map an array column of keys from the universe to an array of membership flags."""

        def check_membership(hashes: pa.ListArray) -> pa.Array:
            return make_list_array(
                self.contains(*_split_hash_halves(hashes.flatten())),
                sizes_to_offsets(hashes.value_lengths().to_numpy()),
            )

        return map_column(
            F.transform(keys, key_hash), check_membership, "array<boolean>"
        )


def semi_join_array(
    df: DataFrame,
    keys: str,
    members_df: DataFrame,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Filter the array column ``keys``, which must have no nulls, to the elements found in ``members_df.key``.

    A Bloom filter cascade over all keys in ``df`` gives an exact result, so ``df`` is scanned twice but not joined or
    shuffled. Falls back to a join only if the cascade exceeds ``max_bytes`` (about 30 million members by default).
    """
    cascade = BloomCascade.build(
        members_df, df.select(F.explode(keys).alias("key")), bits_per_key, max_bytes
    )
    found_col = f"{keys}_found"
    if cascade is not None:
        flagged_df = df.withColumn(found_col, cascade.flags(F.col(keys)))
        return flagged_df.withColumn(
            keys, F.filter(keys, lambda _, index: F.get(found_col, index))
        ).drop(found_col)
    matches_df = (
        df.select(keys)
        .distinct()
        .withColumn("key", F.explode(keys))
        .join(members_df, "key", "semi")
    )
    joined_df = df.join(
        materialize(
            matches_df.groupBy(keys).agg(F.collect_list("key").alias(found_col))
        ),
        keys,
        "left",
    )
    return joined_df.withColumn(keys, F.coalesce(found_col, F.slice(keys, 1, 0))).drop(
        found_col
    )
