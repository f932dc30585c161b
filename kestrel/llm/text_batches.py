"""Arrow-batched work on a text column, with the words of a whole batch found and hashed at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text handed to one call of the per-batch function; a longer single text is handed over alone.
BATCH_BYTES = 1_500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: Longer words are hashed one by one.
_LONG_WORD = 64
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def byte_table(characters: bytes) -> np.ndarray:
    """A 256-entry lookup that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
CONTINUATION = byte_table(bytes(range(0x80, 0xC0)))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


class Words:
    """Every word of a batch of texts: byte positions, row, and 64-bit hashes.

    ``data`` holds the texts end to end and ``offsets`` their borders; word
    ``i`` is ``data[start[i]:end[i]]`` and belongs to text ``row[i]``, and text
    ``r`` has the words from ``first[r]`` to ``first[r + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower_case: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower_case:
            self.data = LOWER_CASE[self.data]
        size = len(self.data)
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = ~separators[self.data]
        border = np.zeros(size + 1, dtype=bool)
        border[self.offsets] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)

    def hashes(self) -> np.ndarray:
        """One hash per word, equal for equal bytes in every batch and process."""
        size = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight_from = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        out = size.astype(np.uint64) * _STEP
        left = np.arange(len(size))
        for step in range(0, _LONG_WORD, 8):
            left = left[size[left] > step]
            if not len(left):
                break
            part = eight_from[self.start[left] + step] & _LOW_BYTES[np.minimum(size[left] - step, 8)]
            out[left] = scrambled(out[left] ^ part)
        for i in np.flatnonzero(size > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.end[i]].tobytes())
        return out

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value per word."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.first])


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes (across texts too; the caller drops those)."""
    n = max(0, len(words) - size + 1)
    total = words[:n].copy()
    for i in range(1, size):
        total = total * _MIX + words[i : i + n]
    return scrambled(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text and of the end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def byte_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the number of bytes that are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _sizes(values: pa.Array) -> list[int]:
    """Length of each text in bytes, or of each array in elements; for other values their mean size."""
    if pa.types.is_struct(values.type):
        return [values.nbytes // max(1, len(values))] * len(values)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return length(values).fill_null(0).to_pylist()


def text_slices(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Row ranges of at most BATCH_BYTES in all, or of one longer text."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > BATCH_BYTES:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def with_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, object]],
    fields: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
    finish: Callable[[], None] | None = None,
) -> DataFrame:
    """Add the columns that ``compute`` derives from batches of the text (or array) column.

    ``fields`` declares them (``"n_words long, ..."``).  A column of ``df`` with
    the name of a new one is replaced; ``keep`` names the other columns to
    return (default: all).  ``finish`` is called at the end of each task, to let
    go of what ``compute`` remembers.  The work is done where the rows are,
    without a shuffle.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*[f"`{c}`" for c in kept], df[f"`{text}`"].alias("__text"))
    schema = StructType([f for f in source.schema.fields if f.name != "__text"] + new.fields)
    names = new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in text_slices(_sizes(whole.column("__text"))):
                batch = whole.slice(start, stop - start)
                made = compute(batch.column("__text"))
                columns = [batch.column(c) for c in kept] + [
                    made[n] if isinstance(made[n], pa.Array) else pa.array(made[n]) for n in names
                ]
                yield pa.RecordBatch.from_arrays(columns, kept + names)
            # Workers live on between tasks; give back what the batch needed.
            pa.default_memory_pool().release_unused()
        if finish:
            finish()

    return source.mapInArrow(run, schema)
