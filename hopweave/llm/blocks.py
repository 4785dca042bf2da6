"""Columns of whole numbers as one compact value, for shuffles in which a row per number would dwarf the text."""

import numpy as np
import zstandard

_HEADER_FIELDS = 3


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of non-negative whole numbers, of any lengths.

    Each column is stored less its minimum and byte by byte, since its high bytes vary far less than its low ones.
    """
    header, planes = [len(columns)], []
    for column in columns:
        min_value = column.min() if len(column) else 0
        residuals = (column - min_value).astype("<u8")
        width = (int(residuals.max(initial=0)).bit_length() + 7) // 8
        header += [len(column), int(min_value), width]
        planes += [
            plane.copy() for plane in residuals.view(np.uint8).reshape(-1, 8).T[:width]
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [np.array(header, "<u8").tobytes(), *planes]
    compressed = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(compressed) + compressor.flush()


def unpack(block: bytes) -> list[np.ndarray]:
    """Decompress a block created by `pack` and return its columns as signed 64-bit arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    num_columns = int.from_bytes(data[:8], "little")
    header = np.frombuffer(data, "<i8", _HEADER_FIELDS * num_columns, 8).reshape(
        num_columns, _HEADER_FIELDS
    )
    columns, offset = [], 8 + header.nbytes
    for length, min_value, width in header.tolist():
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = np.frombuffer(
                data, np.uint8, length, offset + plane * length
            )
        columns.append(value_bytes.view("<i8").ravel() + min_value)
        offset += length * width
    return columns
