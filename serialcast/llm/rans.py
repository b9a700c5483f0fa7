"""Static range asymmetric numeral coding of token ids, many interleaved lanes at a time.

One frequency table serves all blocks. In a block, token i belongs to lane
i mod ``lanes``, and each lane has a 64-bit state of its own, so NumPy codes a
whole row of lanes in one step. The lanes share one stream of 32-bit words.
Every ``CHECKPOINT_STEPS`` rows the states and the stream position are kept;
decoding can start at any of these checkpoints. A checksum covers the block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_SLOTS = np.uint64((1 << SCALE_BITS) - 1)
_HEADER = "<IQIII"
_HEADER_SIZE = struct.calcsize(_HEADER)


class CorruptBlock(ValueError):
    """A block's bytes do not match its checksum."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to a sum of 2**SCALE_BITS, with at least 1 for every counted token."""
    total, room = int(counts.sum()), 1 << SCALE_BITS
    out = np.zeros(len(counts), dtype=np.int64)
    if not total:
        return out
    seen = np.flatnonzero(counts)
    if len(seen) > room:
        raise ValueError(f"{len(seen)} different tokens do not fit a table of {room}")
    spare = room - len(seen)
    out[seen] = 1 + (counts[seen].astype(np.float64) / total * spare).astype(np.int64)
    # Rounding leaves a little: it goes to the most frequent token.
    out[seen[np.argmax(counts[seen])]] += room - int(out.sum())
    return out


def encode(ids: np.ndarray, frequencies: np.ndarray, lanes: int = LANES) -> bytes:
    """Code one block; every id needs a frequency above 0."""
    ids = np.asarray(ids, dtype=np.int64)
    lanes = max(1, min(lanes, len(ids) // 64))
    starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    sizes = frequencies.astype(np.uint64)
    if len(ids) and not sizes[ids].all():
        raise ValueError("a token is missing from the frequency table")
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW, dtype=np.uint64)
    stream: list[np.ndarray] = []
    kept_states: list[np.ndarray] = []
    kept_at: list[int] = []
    written = 0
    for step in range(steps - 1, -1, -1):
        row = ids[step * lanes : (step + 1) * lanes]
        x, size = state[: len(row)], sizes[row]
        full = x >= size << np.uint64(63 - SCALE_BITS)
        if full.any():
            stream.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(stream[-1])
            x = np.where(full, x >> _WORD, x)
        whole = x // size
        state[: len(row)] = (whole << _SCALE) + (x - whole * size) + starts[row]
        if step % CHECKPOINT_STEPS == 0:
            kept_states.append(state.copy())
            kept_at.append(written)
    kept_states.reverse()
    at = written - np.array(kept_at[::-1], dtype="<u8")
    body = b"".join([at.tobytes(), *(s.astype("<u8").tobytes() for s in kept_states), *(w.tobytes() for w in stream[::-1])])
    head = struct.pack(_HEADER, lanes, len(ids), len(at), CHECKPOINT_STEPS, SCALE_BITS)
    return head + body + struct.pack("<I", zlib.crc32(head + body))


def decoding_tables(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token of each slot, and each token's frequency and first slot."""
    starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    tokens = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
    return tokens, frequencies.astype(np.uint64), starts


def decode(
    block: bytes, tables: tuple[np.ndarray, np.ndarray, np.ndarray], begin: int = 0, end: int | None = None
) -> np.ndarray:
    """The ids ``begin`` to ``end`` of a block, read from the nearest checkpoint before them."""
    if len(block) < _HEADER_SIZE + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise CorruptBlock("checksum mismatch")
    lanes, n, checkpoints, every, _ = struct.unpack_from(_HEADER, block)
    end = n if end is None else min(end, n)
    if begin >= end:
        return np.zeros(0, dtype=np.uint32)
    tokens, sizes, starts = tables
    at = np.frombuffer(block, "<u8", checkpoints, _HEADER_SIZE)
    states = np.frombuffer(block, "<u8", checkpoints * lanes, _HEADER_SIZE + 8 * checkpoints).reshape(-1, lanes)
    stream = np.frombuffer(block[_HEADER_SIZE + 8 * checkpoints * (lanes + 1) : -4], "<u4").astype(np.uint64)
    k = begin // (lanes * every)
    first, last = k * every, -(-end // lanes)
    state, read = states[k].astype(np.uint64), int(at[k])
    out = np.empty((last - first) * lanes, dtype=np.uint32)
    for step in range(first, last):
        width = min(lanes, n - step * lanes)
        x = state[:width]
        slot = x & _SLOTS
        found = tokens[slot]
        out[(step - first) * lanes : (step - first) * lanes + width] = found
        x = sizes[found] * (x >> _SCALE) + slot - starts[found]
        low = np.flatnonzero(x < _LOW)
        if len(low):
            x[low] = (x[low] << _WORD) | stream[read : read + len(low)]
            read += len(low)
        state[:width] = x
    return out[begin - first * lanes : end - first * lanes]
