"""Counting words: runs of characters other than ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def count_in(text: bytes, piece: int = 1 << 24) -> int:
    """Words in a UTF-8 text, read in pieces so that memory stays bounded."""
    total, after_space = 0, True
    for at in range(0, len(text), piece):
        space = _SPACE[np.frombuffer(text, np.uint8, min(piece, len(text) - at), at)]
        total += int(np.count_nonzero(space[:-1] & ~space[1:])) + int(after_space and not space[0])
        after_space = bool(space[-1])
    return total


@F.arrow_udf(LongType())
def _count(texts: pa.Array) -> pa.Array:
    return pa.array([count_in(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.binary())], pa.int64())


def word_count(text: Column | str) -> Column:
    """Number of words in a text; null and empty texts have none."""
    return _count(text)
