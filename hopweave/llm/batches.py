"""Vectorised work on texts inside a task: bounded chunks, words and their hashes."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hopweave.plans.shipping import ship_package
from hopweave.session import setting

# Working memory is a small multiple of this, or of the longest text if that is larger.
CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Entry n masks the n lowest bytes of a 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of several texts; those of text i are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


def chunked_udf(
    compute: Callable[..., pa.Array], result_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that calls `compute` on Arrow arrays, cut so that the first holds about `size` bytes."""

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in chunks(
                *(batch if isinstance(batch, tuple) else (batch,)), size=size
            ):
                yield compute(*arrays)

    ship_package(SparkSession.active())
    run.__name__ = compute.__name__
    return arrow_udf(run, result_type)


def limit_arrow_batch_bytes(
    frame: DataFrame, size: int = CHUNK_BYTES
) -> AbstractContextManager[None]:
    """Have the jobs inside the block hand Python `size` bytes at a time, since a batch is held several times over."""
    return setting(
        frame.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(size)
    )


def chunks(
    values: pa.Array, *others: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Slices of equally long arrays, each with whole texts or lists of `values` and about `size` bytes or entries."""
    offsets = (
        values.offsets.to_numpy()
        if pa.types.is_nested(values.type)
        else to_utf8_buffers(values)[1]
    )
    firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(values)], strict=False):
        yield tuple(array.slice(first, end - first) for array in (values, *others))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the offsets between them. Null counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decoded(texts: pa.Array) -> list[str]:
    """The texts as Python strings. Null counts as empty, and malformed UTF-8 as the replacement character."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space and give each word a 64-bit hash that ignores the case of A to Z."""
    data, offsets = to_utf8_buffers(texts)
    inside = (data != 32) & (data - np.uint8(9) > 4)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lengths = np.flatnonzero(inside & ~continues[1:]) + 1 - starts

    # A word is read eight bytes at a time.
    octets = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )
    octet_offsets = sizes_to_offsets((lengths + 7) // 8)
    word = owners(octet_offsets)
    place = 8 * places(octet_offsets)
    values = (
        octets[starts[word] + place]
        & LOW_BYTE_MASKS[np.minimum(lengths[word] - place, 8)]
    )
    sums = group_sums(
        mix64(values + place.astype(np.uint64) * GOLDEN_RATIO_64), octet_offsets
    )
    return Words(
        mix64(sums + lengths.astype(np.uint64)),
        lengths,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets between consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its group."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """For each element, its position within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each group of whole numbers or booleans; 0 for an empty group."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[offsets])


def run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets between the runs of equal values."""
    changes = np.ones(len(ordered) + 1, bool)
    changes[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def distinct_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each group, how often each occurs in it, and the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    changes[offsets] = True
    runs = np.flatnonzero(changes)
    return values[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The groups as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one Arrow array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
