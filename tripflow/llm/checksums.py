"""Masked CRC-32C checksums of many records at once, as record files carry them."""

import functools

import numpy as np

CHUNK = 256


def _advance(state: np.ndarray, n_bytes: int) -> np.ndarray:
    """The checksum states after ``n_bytes`` further zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    for _ in range(n_bytes):
        state = (state >> 8) ^ table[state & 255]
    return state


@functools.cache
def _tables(n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """``_advance`` by a fixed distance for each lower and each upper half of a state."""
    half = np.arange(1 << 16, dtype=np.uint32)
    return _advance(half, n_bytes), _advance(half << 16, n_bytes)


def _move(state: np.ndarray, n_bytes: int) -> np.ndarray:
    low, high = _tables(n_bytes)
    return low[state & 0xFFFF] ^ high[state >> 16]


def masked_crc32c(records: list[bytes]) -> np.ndarray:
    """One masked checksum per record.

    Leading zeros leave a checksum state of zero unchanged. Records are therefore padded in front
    to whole chunks, all chunks are summed side by side, and the chunks of a record are combined.
    """
    lengths = np.array([len(r) for r in records], dtype=np.int64)
    chunks = np.maximum(1, -(-(lengths + 4) // CHUNK))  # room for the four bytes of the start value
    ends = np.cumsum(chunks)
    padded = np.zeros(int(ends[-1]) * CHUNK if len(records) else 0, dtype=np.uint8)
    for record, end in zip(records, ends * CHUNK):
        start = end - len(record)
        padded[start:end] = np.frombuffer(record, dtype=np.uint8)
    # The start value of all ones is the same as inverting the first four bytes. For shorter
    # records it reaches past their end, so it is applied to the result instead.
    long = lengths >= 4
    for k in range(4):
        padded[(ends * CHUNK - lengths)[long] + k] ^= 255
    state = np.zeros(len(padded) // CHUNK, dtype=np.uint32)
    for words in np.ascontiguousarray(padded.view("<u4").reshape(-1, CHUNK // 4).T):
        state = _move(state ^ words, 4)
    crc, first = np.zeros(len(records), dtype=np.uint32), ends - chunks
    for k in range(int(chunks.max()) if len(records) else 0):
        open_ = np.flatnonzero(chunks > k)
        crc[open_] = _move(crc[open_], CHUNK) ^ state[first[open_] + k]
    for i in np.flatnonzero(~long):
        crc[i] ^= _advance(np.array([0xFFFFFFFF], dtype=np.uint32), int(lengths[i]))[0]
    crc ^= np.uint32(0xFFFFFFFF)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
