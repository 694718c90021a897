"""Detect gaps in sequences of integer slots using bitmaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    lag,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
)

# Number of bits in a long, excluding the sign bit.
_SLOTS_PER_WORD = 63


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def count_distinct_slots(slot: Column, num_slots: int) -> Column:
    """Return an exact distinct-count aggregate for ``slot`` values in ``[0, num_slots)``.

    Uses one bitmap per group, whereas ``count_distinct`` shuffles a row per distinct value.
    """
    mask = bit_mask(slot % _SLOTS_PER_WORD)
    words = (
        bit_or(
            when(slot.between(start, start + _SLOTS_PER_WORD - 1), mask).otherwise(0)
        )
        for start in range(0, num_slots, _SLOTS_PER_WORD)
    )
    return sum(map(bit_count, words), lit(0).cast("bigint"))


def absent_runs(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per gap between observed ``slot`` values of the same key.

    The output has the keys, ``first_absent`` and ``next_present``. Duplicate slots are allowed.
    Slots are packed into bitmaps before the shuffle, reducing a year of quarter hours to 557 longs.
    """
    word_start = col("slot") - pmod("slot", _SLOTS_PER_WORD)
    words = slots.groupBy(*keys, word_start.alias("start")).agg(
        bit_or(bit_mask(pmod("slot", _SLOTS_PER_WORD))).alias("bits")
    )

    def slot_after_highest_bit(bits: Column) -> Column:
        return when(bits != 0, col("start") + length(F.bin(bits)))

    bits, position = col("bits"), col("position")
    window = Window.partitionBy(*keys).orderBy("start")
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    lower_bits = bits.bitwiseAND(bit_mask(position) - 1)
    return (
        words.withColumn(
            "after_previous_word", lag(slot_after_highest_bit(bits)).over(window)
        )
        .withColumn("position", explode(sequence(lit(0), lit(_SLOTS_PER_WORD - 1))))
        .filter(bit_get(run_starts, position) == 1)
        .select(
            *keys,
            coalesce(slot_after_highest_bit(lower_bits), "after_previous_word").alias(
                "first_absent"
            ),
            (col("start") + position).alias("next_present"),
        )
        .filter(col("first_absent") < col("next_present"))
    )
