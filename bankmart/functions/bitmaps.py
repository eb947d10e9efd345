"""Bitmaps for exact integer sets, stored as one 64-bit word per block and aggregated with `bit_or`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64


def block_index(number: Column) -> Column:
    """Return the number divided by `BLOCK_SIZE`, rounded down."""
    return F.shiftright(number, 6)


def bit_offset(number: Column) -> Column:
    """Return the number's bit position within its block."""
    return number.bitwiseAND(BLOCK_SIZE - 1).cast("int")


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit at the number's offset set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset(number))


def decode_bitmap(block: Column, bitmap: Column) -> Column:
    """Decode a block's bitmap into an array of the integers whose bits are set."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)),
        lambda offset: F.bit_get(bitmap, offset) == 1,
    )
    return F.transform(offsets, lambda offset: block * BLOCK_SIZE + offset)
