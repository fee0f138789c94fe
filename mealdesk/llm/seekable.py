"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
as a regular stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and binary layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")  # magic number, payload size in bytes
_TABLE_ENTRY = struct.Struct("<II")  # compressed and decompressed frame size
_TABLE_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic number


class SeekableWriter:
    """Writes frames to an open stream, followed by their seek table."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def write_frame(self, data: bytes) -> int:
        """Write ``data`` as an independently compressed frame and return its index."""
        compressed_size = self._stream.write(self._compressor.compress(data))
        self._entries.append(_TABLE_ENTRY.pack(compressed_size, len(data)))
        return len(self._entries) - 1

    def write_seek_table(self) -> None:
        """Finalize the file by writing the seek table."""
        table = b"".join(self._entries) + _TABLE_FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames from an open file. Raises ValueError if the seek table is missing."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = max(file.size() - _TABLE_FOOTER.size, 0)
        footer = file.read_at(_TABLE_FOOTER.size, footer_offset).ljust(
            _TABLE_FOOTER.size
        )
        num_frames, flags, magic = _TABLE_FOOTER.unpack(footer)
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file doesn't end in a seek table")
        table = file.read_at(
            num_frames * _TABLE_ENTRY.size,
            footer_offset - num_frames * _TABLE_ENTRY.size,
        )
        sizes = (
            compressed_size for compressed_size, _ in _TABLE_ENTRY.iter_unpack(table)
        )
        self._bounds = list(accumulate(sizes, initial=0))
        self._file = file

    def read_frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._bounds[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
