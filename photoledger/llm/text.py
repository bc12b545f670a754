"""Shared text handling: A-Z lower-casing as a column, and words as NumPy arrays inside Arrow passes.

The Arrow passes read the UTF-8 bytes of a batch in place. A word is a run of bytes that are not
separators; its 64-bit hash is a polynomial over the bytes, taken from one running sum, so no Python
object is made per word. Long batches are cut between texts into pieces of about ``PIECE_BYTES``,
which bounds the arrays; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from photoledger.session import ship_package

PIECE_BYTES = 1_000_000
BATCH_ROWS = 1000  # texts that a Python worker receives at once
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and keep the batches of texts they receive small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was; NULL counts as empty.

    ``lower`` does exactly that to a text of ASCII characters only and is several times faster.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For the words between ``separator`` bytes: which bytes separate, and each byte's hash value
    (the same for ``A`` and ``a``)."""
    apart = np.zeros(256, bool)
    apart[list(separator)] = True
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return apart, mix(folded + np.uint64(0x5851F42D4C957F2D))


#: Words are runs of anything but white space.
BY_SPACE = byte_table(b" \t\n\v\f\r")
#: Words are runs of digits, letters and characters beyond ASCII.
BY_SYMBOL = byte_table(bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)))


class Words(NamedTuple):
    """The words of several texts, in order."""

    hashes: np.ndarray  # of each word
    first: np.ndarray  # index of each text's first word; one more entry closes the last text
    starts: np.ndarray  # byte where each word begins
    ends: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes (of the word, if it is shorter)."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power_table(len(self.sums))[1][self.starts])


def _power_table(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def words(data: np.ndarray, offsets: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> Words:
    """Words of the texts that lie at ``offsets`` in ``data`` (UTF-8 bytes)."""
    apart, values = table
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    outside = apart[data]
    begins, closes = ~outside, ~outside
    begins[1:] &= outside[:-1] | edge[1:n]
    closes[:-1] &= outside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    power, inverse = _power_table(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * power[:n], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets), starts, ends, sums)


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows with about ``size`` bytes of text.

    NULL is an empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, to, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to
