"""Packed keys: split keys (cell << 32 | bucket), stream regions and row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of a message that lies in no cell.
UNLOCATED_REGION = 9223372036854775807
LOW32 = 4294967295


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.col(v)


def bucket(taxi_id, n: int) -> Column:
    """Non-negative hash bucket of a taxi: taxi_id mod n."""
    return F.pmod(_c(taxi_id), F.lit(n))


def pack_split_key(cell_id, bucket_col) -> Column:
    """cell_id * 2^32 + bucket as one bigint (negative for cell -1)."""
    return F.shiftleft(_c(cell_id).cast("bigint"), 32) + _c(bucket_col).cast("bigint")


def unpack_cell(key) -> Column:
    return F.shiftright(_c(key), 32)


def unpack_bucket(key) -> Column:
    return _c(key).bitwiseAND(F.lit(LOW32))


def region_key(cell_id, taxi_id, n: int = 7) -> Column:
    """Stream region: packed split key, or the unlocated key for cell -1."""
    return F.when(_c(cell_id) == -1, F.lit(UNLOCATED_REGION).cast("bigint")).otherwise(
        pack_split_key(cell_id, bucket(taxi_id, n))
    )


def _hex_twos(v: Column, digits: int) -> Column:
    # hex() of a negative bigint already gives its 16-digit two's complement.
    return F.lpad(F.hex(v), digits, "0")


def row_key(region, taxi_id, t) -> Column:
    """40 upper-case hex digits: region (16), taxi id low 32 bits (8), time (16)."""
    low = _c(taxi_id).bitwiseAND(F.lit(LOW32))
    return F.concat(
        _hex_twos(_c(region), 16),
        F.lpad(F.hex(low), 8, "0"),
        _hex_twos(_c(t), 16),
    )
