"""NumPy and Arrow helpers for processing a batch of texts as one flat array within a task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1024

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a string or binary array to bound task memory. An oversized value gets its own slice."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS))
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        stop = max(start + 1, stop_within_limit)
        yield slice(start, stop)
        start = stop


def iter_passages(texts: Sequence[str], sep: str) -> Iterator[tuple[str, np.ndarray]]:
    """Join texts with ``sep`` and yield roughly chunk-sized passages, splitting only after ``sep``.

    Yields at least one passage, each paired with the offsets of all texts relative to its start.
    """
    joined, start = sep.join(texts) + sep, 0
    offsets = lengths_to_offsets([len(text) + len(sep) for text in texts])
    while start < len(joined):
        stop = joined.index(
            sep, min(start + CHUNK_BYTES, len(joined) - len(sep))
        ) + len(sep)
        yield joined[start:stop], offsets - start
        start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each segment as one value."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of texts, with a newline after each text."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def translate(
    code_points: np.ndarray, map_char: Callable[[str], tuple], dtypes: str
) -> list[np.ndarray]:
    """Map code points to one array per ``map_char`` field, calling it once per distinct character."""
    code_points = code_points.astype(np.int64)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_codes.max(initial=0) + 1, dtypes)
    lookup_table[distinct_codes] = [map_char(chr(code)) for code in distinct_codes]
    return [lookup_table[name].take(code_points) for name in lookup_table.dtype.names]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def derive_random_bits(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return 64 deterministic pseudorandom bits for each seed and counter."""
    steps = np.atleast_1d(counters).astype(np.uint64) + np.uint64(1)
    return mix64(seeds + steps * np.uint64(_GOLDEN_RATIO))


def uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to uniform floats in [2**-53, 1 - 2**-53]."""
    return ((bits >> np.uint64(12)) + 0.5) * 2.0**-52


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    count = len(values)
    powers = np.cumprod(np.full(count + 1, _GOLDEN_RATIO, np.uint64))
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(
        (values.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=prefix_sums[1:]
    )
    inverse_powers = powers[count - starts] * np.uint64(
        pow(_GOLDEN_RATIO, -count, 1 << 64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)
