"""Repeatable uniform draws for the simulated market series.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on another cluster size
would draw different numbers. Here each draw is a hash of the seed and the row's own key, so the
same seed always gives the same series, whatever the partitioning, and the draw stays an exact
decimal with six places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A draw has this many decimal places: u takes the values 0, 0.000001, ..., 0.999999.
DRAW_PLACES = 6
_DRAW_TYPE = DecimalType(DRAW_PLACES, DRAW_PLACES)


def unit_draw(seed: int | str, stream: str, *keys: Column) -> Column:
    """Uniform ``decimal(6,6)`` in [0, 1) keyed by seed, a stream name and the row's key."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(stream), *[k.cast("string") for k in keys])
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    scaled = (word % F.lit(10**DRAW_PLACES)).cast(DecimalType(DRAW_PLACES, 0))
    return (scaled * F.lit(Decimal(1).scaleb(-DRAW_PLACES))).cast(_DRAW_TYPE)


def uniform(seed: int | str, stream: str, lo: str, hi: str, *keys: Column) -> Column:
    """Uniform draw in [lo, hi) as an exact decimal; lo and hi are decimal strings."""
    lo_d, hi_d = Decimal(lo), Decimal(hi)
    return F.lit(lo_d) + F.lit(hi_d - lo_d) * unit_draw(seed, stream, *keys)
