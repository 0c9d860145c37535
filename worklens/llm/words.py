"""Words of whole text columns as numpy arrays of 64-bit hashes.

The functions work on Arrow string columns inside Spark tasks. They go through
a column in runs of rows of bounded size, so memory does not follow the batch.
A text that is null has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN_BYTES = 4 << 20
LONG_WORD = 256


def _bytes_where(keep: Callable[[int], bool]) -> np.ndarray:
    return np.array([keep(b) for b in range(256)])


# Letters a-z in either case, digits, and every byte of a non-ASCII character.
WORD_BYTES = _bytes_where(lambda b: b >= 0x80 or chr(b).isalnum())
# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
PRINTED_BYTES = _bytes_where(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SAME = np.arange(256, dtype=np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number; ``x`` is overwritten."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


class Texts(NamedTuple):
    """Consecutive texts: their bytes end to end, and where each begins (one more at the end)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about ``run_bytes``; a longer text is a run of its own."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(slice(row, end), data[offsets[row]:offsets[end]],
                    offsets[row:end + 1] - offsets[row])
        row = end


def find_words(texts: Texts, word_bytes: np.ndarray = WORD_BYTES,
               fold: np.ndarray = LOWER) -> Words:
    """Longest runs of ``word_bytes`` in each text, hashed after each byte is replaced by ``fold``."""
    _, data, offsets = texts
    size = len(data)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    border = offsets[(offsets > 0) & (offsets < size)]
    begins[border] = inside[border]
    ends[border - 1] = inside[border - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts

    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = fold[data]
    eight = np.ndarray((size + 1,), "<u8", padded, strides=(1,))
    hashes = eight[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]
    hashes = mix(hashes + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    done, rest = 8, np.flatnonzero(lengths > 8)
    while len(rest) and done < LONG_WORD:
        more = eight[starts[rest] + done] & _FIRST_BYTES[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) + more)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in rest:
        word = padded[starts[i]:starts[i] + lengths[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` consecutive words inside one text."""
    if len(words.hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = words.text_of_word()
    at = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
    hashes = np.zeros(len(words.hashes) - n + 1, np.uint64)
    for k, factor in enumerate(odd_numbers(n, n)):
        hashes += words.hashes[k:k + len(hashes)] * factor
    return at, mix(hashes[at])


def text_hashes(words: Words, seed: int) -> np.ndarray:
    """One hash for the words of each text in their order; 0 for a text without words."""
    out = np.zeros(len(words.first) - 1, np.uint64)
    some = np.flatnonzero(np.diff(words.first))
    if len(some):
        place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
        terms = mix(words.hashes + mix(place.astype(np.uint64) + np.uint64(seed << 32)))
        out[some] = np.add.reduceat(terms, words.first[some])
    return out


def with_text_columns(df: DataFrame, text: str, schema: str,
                      compute: Callable[[Texts], list[pa.Array]]) -> DataFrame:
    """``df`` with columns that ``compute`` derives from the texts of column ``text``.

    ``schema`` names the new columns in the order in which ``compute`` returns
    them. A column of ``df`` with the name of a new one is replaced.
    """
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(schema)
    kept = [c for c in df.columns if c not in new.names]
    source = df if text in kept else df.select("*")
    out = StructType([f for f in df.schema if f.name in kept] + list(new))

    def run(batches):
        for batch in batches:
            for texts in text_runs(batch.column(batch.schema.get_field_index(text))):
                part = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(c)) for c in kept] + compute(texts),
                    names=kept + new.names)

    return source.mapInArrow(run, out)
