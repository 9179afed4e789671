"""A compressed file format for token ids that supports random access.

The ids are split into fixed-size blocks. Each block is transposed into planes, one per byte or per bit of an id, and
each plane is stored as one checksummed zstandard frame. High-order planes are nearly constant and compress very well.
All numbers are little-endian::

    frames      the planes of block 0 (least significant first), the planes of block 1, ...
    index       uint64: the start offset of each frame, then the end offset of the last frame
    documents   one frame of records: doc_id int64, has_id uint8, n_tokens int64
    footer      n_tokens uint64, index offset uint64, ids per block uint32, bits per plane uint32, "TOKPLN01"
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

from tillhouse.llm.kernels.arrays import lengths_to_offsets, find_runs
from tillhouse.llm.kernels.encoding import TOKEN_ID_DTYPE

BLOCK_IDS = 2**16
BYTE_PLANES, BIT_PLANES = 8, 1

_MAGIC = b"TOKPLN01"
_FOOTER = struct.Struct("<QQII8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

# Approximate number of token ids per batch when reading documents.
_IDS_PER_READ = 2**21


def _to_planes(block: bytes, plane_bits: int) -> Iterator[bytes]:
    for plane in np.frombuffer(block, np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T:
        if plane_bits == BYTE_PLANES:
            yield np.ascontiguousarray(plane).tobytes()
        else:
            yield from (np.packbits(plane >> bit & 1).tobytes() for bit in range(8))


def _from_planes(planes: list[bytes], plane_bits: int, count: int) -> np.ndarray:
    ids = np.zeros(count, TOKEN_ID_DTYPE)
    for plane_idx, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        if plane_bits == BIT_PLANES:
            values = np.unpackbits(values, count=count)
        ids |= values.astype(TOKEN_ID_DTYPE) << plane_idx * plane_bits
    return ids


class PlaneWriter:
    """Writes documents to a stream, buffering less than one block of token ids between calls."""

    def __init__(
        self,
        stream: BinaryIO,
        plane_bits: int = BYTE_PLANES,
        block_ids: int = BLOCK_IDS,
    ):
        if plane_bits not in (BYTE_PLANES, BIT_PLANES):
            raise ValueError("a plane has 8 bits or 1")
        self.n_tokens = 0
        self._stream = stream
        self._plane_bits = plane_bits
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = bytearray()
        self._documents = bytearray()
        self._frame_sizes = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document."""
        self._documents += struct.pack(
            "<q?q", doc_id or 0, doc_id is not None, len(ids) // TOKEN_ID_DTYPE.itemsize
        )
        self.n_tokens += len(ids) // TOKEN_ID_DTYPE.itemsize
        self._waiting += ids
        while len(self._waiting) >= self._block_ids * TOKEN_ID_DTYPE.itemsize:
            self._write_block()

    def _write_block(self) -> None:
        block_bytes = self._block_ids * TOKEN_ID_DTYPE.itemsize
        for plane in _to_planes(self._waiting[:block_bytes], self._plane_bits):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_sizes.append(len(frame))
        del self._waiting[:block_bytes]

    def finish(self) -> None:
        """Flush the last block, then write the index, the document records and the footer."""
        if self._waiting:
            self._write_block()
        index = lengths_to_offsets(self._frame_sizes)
        self._stream.write(index.astype("<u8").tobytes())
        self._stream.write(self._compressor.compress(self._documents))
        self._stream.write(
            _FOOTER.pack(
                self.n_tokens, index[-1], self._block_ids, self._plane_bits, _MAGIC
            )
        )


class PlaneReader:
    """Reads token ids from a seekable stream, loading only the requested blocks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        footer = self._read(max(file_size - _FOOTER.size, 0), file_size)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        self.n_tokens, index_start, self._block_ids, self._plane_bits, _ = (
            _FOOTER.unpack(footer)
        )
        self._n_planes = 8 * TOKEN_ID_DTYPE.itemsize // self._plane_bits
        metadata = self._read(index_start, file_size - _FOOTER.size)
        self._index = np.frombuffer(
            metadata, "<i8", self._blocks_before(self.n_tokens) * self._n_planes + 1
        )
        self._documents = np.frombuffer(
            self._decompressor.decompress(metadata[self._index.nbytes :]),
            _DOCUMENT_DTYPE,
        )

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _blocks_before(self, position: int) -> int:
        return -(-position // self._block_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"the file has {self.n_tokens} ids")
        blocks = range(start // self._block_ids, self._blocks_before(end))
        offsets = self._index[
            blocks.start * self._n_planes : blocks.stop * self._n_planes + 1
        ].tolist()
        data = self._read(offsets[0], offsets[-1])
        frames = (
            data[low - offsets[0] : high - offsets[0]]
            for low, high in zip(offsets, offsets[1:])
        )
        decoded = [np.zeros(0, TOKEN_ID_DTYPE)]
        for block in blocks:
            planes = [
                self._decompressor.decompress(next(frames))
                for _ in range(self._n_planes)
            ]
            count = min(self._block_ids, self.n_tokens - block * self._block_ids)
            decoded.append(_from_planes(planes, self._plane_bits, count))
        base_offset = blocks.start * self._block_ids
        return np.concatenate(decoded)[start - base_offset : end - base_offset]

    def documents(self) -> Iterator[tuple[np.ma.MaskedArray, np.ndarray, list[bytes]]]:
        """Yield all documents in batches of (document ids, token offsets within the file, token ids)."""
        offsets = lengths_to_offsets(self._documents["n_tokens"])
        for start, count in zip(*find_runs(offsets[:-1] // _IDS_PER_READ)):
            records = self._documents[start : start + count]
            bounds = offsets[start : start + count + 1]
            tokens = np.split(self.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0])
            doc_ids = np.ma.array(records["doc_id"].copy(), mask=~records["has_id"])
            yield doc_ids, bounds[:-1], [doc_tokens.tobytes() for doc_tokens in tokens]
