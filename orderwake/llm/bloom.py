"""A blocked Bloom filter that is built and probed with SQL functions.

A key sets one bit in each of the eight words of one block, so a probe touches a single cache line.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.llm.expressions import let
from orderwake.llm.staging import num_partitions_for

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK

# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Enough for 33 million keys. More keys raise the false positive rate but never cause false negatives.
MAX_FILTER_BYTES = 64 << 20


def build_bloom_filter(
    keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Build a Bloom filter on ``key`` as one row of ``words``, capped at ``max_bytes`` but at least one block."""
    num_blocks = max(
        1,
        min(
            num_partitions_for(keys_df.count(), KEYS_PER_BLOCK),
            max_bytes // BLOCK_BYTES,
        ),
    )
    hashed_df = keys_df.select(F.xxhash64("key").alias("digest"))
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        for bit in _bit_masks(F.col("digest"))
    ]
    populated_df = hashed_df.groupBy(
        F.pmod("digest", F.lit(num_blocks)).alias("id")
    ).agg(F.array(*words).alias("words"))
    empty_block = F.array_repeat(F.lit(0).cast("long"), WORDS_PER_BLOCK)
    block = F.struct("id", F.coalesce("words", empty_block).alias("words"))
    all_blocks_df = keys_df.sparkSession.range(num_blocks).join(
        populated_df, "id", "left"
    )
    return all_blocks_df.agg(
        F.flatten(F.sort_array(F.collect_list(block))["words"]).alias("words")
    )


def might_contain(words: Column, key: Column) -> Column:
    """Test whether the key may be in the filter. False positives are possible; false negatives are not."""

    def all_bits_set(bindings: Column) -> Column:
        bitset = bindings["words"]
        digest = bindings["digest"]
        block_start = (
            F.pmod(digest, (F.size(bitset) / WORDS_PER_BLOCK).cast("long"))
            * WORDS_PER_BLOCK
        ).cast("int")
        bit_checks = (
            F.getbit(bitset[block_start + i], bit) == 1
            for i, bit in enumerate(_bit_masks(digest))
        )
        return reduce(operator.and_, bit_checks)

    return let(
        F.struct(words.alias("words"), F.xxhash64(key).alias("digest")), all_bits_set
    )


def apply_bloom_filter(df: DataFrame, bloom_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in the filter. Spark inlines it into the predicate, avoiding a copy per row."""
    return (
        df.withColumn("words", bloom_df.scalar())
        .where(might_contain(F.col("words"), F.col("key")))
        .drop("words")
    )


def _bit_masks(digest: Column) -> list[Column]:
    """Return the key's bit position in each word, rehashing so that it is independent of the block index."""
    return [
        F.shiftright(F.xxhash64(digest), 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    ]
