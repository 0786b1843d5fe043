"""Pre-filter rows by key without shuffling them.

Uses a blocked Bloom filter, stored as a small table and applied with a broadcast join. There are no false
negatives, but false positives are possible, so matches still need an exact comparison. The filter's size is
bounded: more keys raise the false positive rate, which affects performance but not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.functions.columns import aliased_exprs, quoted
from farehouse.functions.keys import fingerprint
from farehouse.sources.scratch import Materializer

# At most about a million 64-bit blocks. Each key hash selects one block and sets three of its bits.
_BLOCK_INDEX_EXPR = "shiftrightunsigned(_fingerprint, 44)"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_fingerprint, {shift}) & 63))"
    for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter defined by its `key` schema and materialized bit `blocks`. Null keys compare as equal."""

    key: StructType
    blocks: DataFrame

    @classmethod
    def of_keys(cls, keys_df: DataFrame, materializer: Materializer) -> BloomFilter:
        """Build a filter from all keys in `keys_df`."""
        return cls(
            keys_df.schema, materializer(_build_bloom_blocks(_hash_keys(keys_df)))
        )

    @classmethod
    def of_repeats(cls, keys_df: DataFrame, materializer: Materializer) -> BloomFilter:
        """Build a filter from the duplicate keys in `keys_df`. Only 64-bit key hashes are shuffled."""
        duplicate_hashes_df = (
            _hash_keys(keys_df).groupBy("_fingerprint").count().where("count > 1")
        )
        return cls(
            keys_df.schema, materializer(_build_bloom_blocks(duplicate_hashes_df))
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sifted(df, "=")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(df, "<>")

    def _sifted(self, df: DataFrame, comparison: str) -> DataFrame:
        # Equal numbers of different widths hash differently, so cast keys to the types the filter was built with.
        cast_keys = {
            f"_key{i}": F.col(quoted(field.name)).try_cast(field.dataType)
            for i, field in enumerate(self.key)
        }
        return (
            df.withColumns(cast_keys)
            .withColumn("_fingerprint", fingerprint(cast_keys))
            .join(
                F.broadcast(self.blocks),
                F.expr(f"_block = {_BLOCK_INDEX_EXPR}"),
                "left",
            )
            .where(f"(({_BIT_MASK_EXPR}) & ~coalesce(_marks, 0L)) {comparison} 0")
            .selectExpr(*map(quoted, df.columns))
        )


def _hash_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.select(
        fingerprint(map(quoted, keys_df.columns)).alias("_fingerprint")
    )


def _build_bloom_blocks(hashes_df: DataFrame) -> DataFrame:
    return hashes_df.groupBy(*aliased_exprs(_block=_BLOCK_INDEX_EXPR)).agg(
        *aliased_exprs(_marks=f"bit_or({_BIT_MASK_EXPR})")
    )
