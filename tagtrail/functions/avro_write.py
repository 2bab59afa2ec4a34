"""Avro binary encoding of strings and string lists, using native expressions that run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    size,
    transform,
    unhex,
    when,
)

MAX_LENGTH_BYTES = 5
CONTINUATION_BITS = 0x80_80_80_80_80


def encode_length(length: Column) -> Column:
    """Encode a length or count as a minimal zigzag varint: seven bits per byte, least significant first."""
    zigzag = shiftleft(length.cast("bigint"), 1)
    # Pack all five bytes with continuation bits set, then drop unused bytes and clear the last continuation bit.
    padded = lit(CONTINUATION_BITS)
    for index in range(MAX_LENGTH_BYTES):
        group = shiftright(zigzag, 7 * index).bitwiseAND(0x7F)
        padded = padded.bitwiseOR(shiftleft(group, 8 * (MAX_LENGTH_BYTES - 1 - index)))
    unused_bytes = floor((7 * MAX_LENGTH_BYTES - F.length(F.bin(zigzag))) / 7).cast(
        "int"
    )
    varint = call_function("shiftright", padded, shiftleft(unused_bytes, 3)).bitwiseXOR(
        0x80
    )
    return unhex(F.hex(when(zigzag < 0x80, zigzag).otherwise(varint)))


def encode_string(text: Column) -> Column:
    """Encode a string as length-prefixed UTF-8 bytes. Null input returns null."""
    return concat(encode_length(octet_length(text)), text.cast("binary"))


def encode_string_list(items: Column) -> Column:
    """Encode a list as one block with a positive count, followed by the terminator. Elements must not be null."""
    terminator = lit(b"\x00")
    # Casts between binary and string preserve the bytes, so array_join can concatenate them in one pass.
    block = array_join(
        transform(items, lambda item: encode_string(item).cast("string")), ""
    )
    encoded = concat(encode_length(size(items)), block.cast("binary"), terminator)
    return when(size(items) > 0, encoded).otherwise(terminator)
