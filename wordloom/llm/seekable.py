"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from wordloom.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR, _PAIR_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame = bytearray()
        self._frames = bytearray()
        self._entries = []

    @property
    def n_bytes(self) -> int:
        """The compressed size of the frames flushed so far."""
        return len(self._frames)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset in that frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        return b"".join(
            [
                self._frames,
                struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(self._open_frame)))
        self._frames += frame
        self._open_frame.clear()


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain Zstandard seek table")
        seek_table = file.read_at(
            n_frames * _PAIR_BYTES, footer_offset - n_frames * _PAIR_BYTES
        )
        self.n_frames = n_frames
        self._file = file
        self._starts = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::2]
        ).tolist()

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
