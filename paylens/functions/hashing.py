"""Hash encoders that turn categorical text into numeric model features.

Both hashes run over the UTF-8 bytes of the text:

* ``poly31``: start at 0 and, for each byte read as signed (-128..127), ``h = h*31 + b`` wrapped to
  a signed 32-bit integer. NULL text hashes to 0.
* ``fnv1a64``: 64-bit FNV-1a, ``h = (h XOR b) * prime`` from the offset basis, read as signed.
  NULL text stays NULL.

Spark has neither, so they are Arrow UDFs that work on a whole Arrow batch at once with NumPy:
the strings' bytes are one buffer with offsets, so ``poly31`` is a weighted sum per string
(weights are powers of 31 modulo 2^32, summed with ``reduceat``) and ``fnv1a64`` is one pass per
byte position over the strings still that long. No Python runs per row, and only the one column
being hashed is sent to the Python worker.

``scaled`` turns a hash into a feature: ``|h| / 1e19`` as a double, the absolute value taken in
double precision so that the smallest integer does not overflow.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The UDFs carry this module's code to the executors, so Python workers need no installed copy
# of the package, only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# FNV-1a 64-bit offset basis and prime.
FNV_OFFSET = np.uint64(0xCBF29CE484222325)
FNV_PRIME = np.uint64(0x100000001B3)
SCALE_DIVISOR = 1e19


def _bytes_of(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets (n+1), lengths (n) and the byte buffer of a string array, NULLs as empty."""
    binary = arr.cast(pa.large_binary())
    n = len(binary)
    bufs = binary.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[binary.offset : binary.offset + n + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    return offsets, np.diff(offsets), data


def poly31_array(arr: pa.Array) -> np.ndarray:
    """Signed 32-bit polynomial hash of each string of an Arrow array; NULL gives 0."""
    offsets, lens, data = _bytes_of(arr)
    out = np.zeros(len(lens), dtype=np.uint32)
    filled = lens > 0
    if filled.any():
        first, last = int(offsets[0]), int(offsets[-1])
        signed = data[first:last].view(np.int8).astype(np.int64).astype(np.uint32)
        powers = np.concatenate(([1], np.cumprod(np.full(int(lens.max()), 31, dtype=np.uint32), dtype=np.uint32)))
        ends = np.repeat(offsets[1:] - first, lens)
        weights = powers[ends - 1 - np.arange(last - first)]
        out[filled] = np.add.reduceat(signed * weights, (offsets[:-1] - first)[filled], dtype=np.uint32)
    return out.view(np.int32)


def fnv1a64_array(arr: pa.Array) -> np.ndarray:
    """Signed 64-bit FNV-1a hash of each string of an Arrow array (NULL rows are left to the caller)."""
    offsets, lens, data = _bytes_of(arr)
    order = np.argsort(-lens, kind="stable")
    sorted_lens, starts = lens[order], offsets[:-1][order]
    h = np.full(len(lens), FNV_OFFSET, dtype=np.uint64)
    neg = -sorted_lens
    with np.errstate(over="ignore"):
        for k in range(int(lens.max()) if len(lens) else 0):
            m = int(np.searchsorted(neg, -k, side="left"))
            h[:m] = (h[:m] ^ data[starts[:m] + k].astype(np.uint64)) * FNV_PRIME
    out = np.empty(len(lens), dtype=np.uint64)
    out[order] = h
    return out.view(np.int64)


def _poly31_batch(text: pa.Array) -> pa.Array:
    return pa.array(poly31_array(text), type=pa.int32())


def _fnv1a64_batch(text: pa.Array) -> pa.Array:
    return pa.array(fnv1a64_array(text), type=pa.int64(), mask=np.asarray(text.is_null()))


def _udf(kind: str):
    """The Arrow UDF of one hash, made when a column uses it, so it binds to the current session."""
    if kind == "poly31":
        return F.arrow_udf(_poly31_batch, "int")
    return F.arrow_udf(_fnv1a64_batch, "long")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def poly31(col: Column | str) -> Column:
    """Signed 32-bit polynomial hash of a text column (int), 0 for NULL."""
    return _udf("poly31")(_col(col).cast("string"))


def fnv1a64(col: Column | str) -> Column:
    """Signed 64-bit FNV-1a hash of a text column (bigint), NULL for NULL."""
    return _udf("fnv1a64")(_col(col).cast("string"))


def scaled(hash_col: Column) -> Column:
    """``|h| / 1e19`` as a double, the absolute value taken in double precision."""
    return F.abs(hash_col.cast("double")) / F.lit(SCALE_DIVISOR)


def encode32(col: Column | str) -> Column:
    """Scaled 32-bit feature code of a text column: ``|poly31(x)| / 1e19``; NULL text gives 0."""
    return scaled(poly31(col))


def encode64(col: Column | str) -> Column:
    """Scaled 64-bit feature code of a text column: ``|fnv1a64(x)| / 1e19``; NULL stays NULL."""
    return scaled(fnv1a64(col))


def encode_columns(df, cols: list[str], bits: int = 32):
    """Replace text columns by their scaled 32-bit (``poly31``) or 64-bit (FNV-1a) codes."""
    enc = encode32 if bits == 32 else encode64
    return df.withColumns({c: enc(c) for c in cols})
