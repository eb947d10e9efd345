"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values has its minimum subtracted and is bit-packed at the width needed for a given percentile of
the residuals. Wider values are exceptions: their positions and high bits are stored separately and patched on decode.

The encoded layout is little-endian:

    header      the value count (u64) and the byte width of each exception's high bits (u8)
    index       one entry per block plus an end sentinel: minimum, first plane, first exception (u32 each)
    planes      each block's bit planes, least significant first; a plane holds one bit of all 128 values
    positions   each exception's position within its block (u8)
    high bits   each exception's bits above its block's bit width

The index allows any range of values to be decoded without reading the other blocks.
"""

import numpy as np

from bankmart.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype([("values", "<u8"), ("upper_bytes", "u1")])
_INDEX = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode `values` at bit widths that fit at least `percentile` percent of each block. The last block is padded."""
    padding = np.repeat(
        values[-BLOCK_SIZE:].min(initial=2**32 - 1), -len(values) % BLOCK_SIZE
    )
    blocks = np.concatenate([values, padding], dtype="<u4").reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    thresholds = np.sort(blocks, axis=1)[
        :, max(0, int(np.ceil(percentile / 100 * BLOCK_SIZE)) - 1)
    ]
    widths = np.frexp(thresholds)[1]

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)

    blocks >>= widths[:, None].astype(np.uint32)
    exceptions = np.flatnonzero(blocks > 0)
    high_bits = blocks.ravel()[exceptions]
    high_bits = high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, _INDEX)
    index["minimum"][:-1], index["first_plane"] = minimums, lengths_to_offsets(widths)
    index["first_exception"] = np.searchsorted(
        exceptions, np.arange(len(index)) * BLOCK_SIZE
    )
    used_planes = planes[np.arange(planes.shape[1]) < widths[:, None]]
    header = np.array((len(values), high_bits.itemsize), _HEADER)
    positions = (exceptions % BLOCK_SIZE).astype(np.uint8)
    return b"".join(
        section.tobytes()
        for section in (header, index, used_planes, positions, high_bits)
    )


def decode(
    encoded: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in the range [`start`, `stop`), or all values by default."""
    count, index, all_planes, positions, high_bits = _parse_sections(encoded)
    start, stop, _ = slice(start, stop).indices(count)
    first_block = start // BLOCK_SIZE
    index = index[first_block : max(first_block, -(-stop // BLOCK_SIZE)) + 1]
    widths = np.diff(index["first_plane"])

    planes = np.zeros((len(widths), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = all_planes[
        slice(*index["first_plane"][[0, -1]])
    ]
    value_bytes = np.zeros((4, len(widths) * BLOCK_SIZE), np.uint8)
    for bit in range(planes.shape[1]):
        value_bytes[bit // 8] |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
    blocks = np.stack(value_bytes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    exceptions = slice(*index["first_exception"][[0, -1]])
    block_ids = np.repeat(np.arange(len(widths)), np.diff(index["first_exception"]))
    blocks[block_ids, positions[exceptions]] |= (
        high_bits[exceptions].astype(np.uint32) << widths[block_ids]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(0, stop - start)]


def _parse_sections(
    encoded: bytes | memoryview,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    count, high_bits_itemsize = np.frombuffer(encoded, _HEADER, 1).item()
    index = np.frombuffer(
        encoded, _INDEX, -(-count // BLOCK_SIZE) + 1, _HEADER.itemsize
    )
    _, plane_count, exception_count = index[-1].tolist()
    sizes = [
        plane_count * _PLANE_BYTES,
        exception_count,
        exception_count * high_bits_itemsize,
    ]
    body = np.frombuffer(encoded, np.uint8, sum(sizes), _HEADER.itemsize + index.nbytes)
    planes, positions, high_bits = np.split(body, np.cumsum(sizes)[:-1])
    return (
        count,
        index,
        planes.reshape(-1, _PLANE_BYTES),
        positions,
        high_bits.view(f"<u{high_bits_itemsize}"),
    )
