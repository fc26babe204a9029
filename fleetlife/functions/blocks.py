"""Time ranges used to partition a long engine history across tasks.

A *block* spans at most `BLOCK_CYCLES` cycles, and a *region* spans many blocks. Blocks are assigned
round-robin to a fixed number of buckets (*lanes*), which bounds the number of splits per engine.
"""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, shiftright

_BLOCK_BITS = 12
_REGION_BITS = 28
BLOCK_CYCLES = 1 << _BLOCK_BITS
REGION_CYCLES = 1 << _REGION_BITS

# Use a prime so that periodic gaps in time do not skew blocks towards a few lanes.
LANES = 65_521


def block_id() -> Column:
    """Return the id of the block containing the row's `time`."""
    return shiftright("time", _BLOCK_BITS)


def region_id() -> Column:
    """Return the id of the region containing the row's `time`."""
    return shiftright("time", _REGION_BITS)


def lane_for_block(block: Column) -> Column:
    """Return the lane (bucket) that a block is assigned to."""
    return pmod(block, LANES)
