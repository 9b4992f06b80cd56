"""CRC-32C (Castagnoli) of many byte strings at once, in numpy.

A CRC is linear: the checksum of a message is the exclusive-or of the
checksums of its blocks, each moved past the bytes that follow it. All blocks
of all messages are therefore summed side by side, one byte column at a time.
"""

from __future__ import annotations

from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78
BLOCK = 64


@cache
def _tables(doublings: int) -> np.ndarray:
    """4 x 256 table that moves a checksum past 2**doublings zero bytes, one byte of it at a time."""
    if doublings:
        half = _tables(doublings - 1)
        return _move(half, half)
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(POLYNOMIAL), values >> 1)
    rest = [np.arange(256, dtype=np.uint32) << np.uint32(8 * (k - 1)) for k in (1, 2, 3)]
    return np.stack([values, *rest])


def _move(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return (tables[0][sums & 255] ^ tables[1][(sums >> 8) & 255]
            ^ tables[2][(sums >> 16) & 255] ^ tables[3][sums >> 24])


def crc32c(messages: list[bytes]) -> np.ndarray:
    """The CRC-32C of each message, as unsigned 32-bit integers."""
    if not messages:
        return np.zeros(0, np.uint32)
    # four bytes in front stand for the initial value: the state after them is all ones
    lengths = np.fromiter(map(len, messages), np.int64, len(messages)) + 4
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    data = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    for message, length, end in zip(messages, lengths.tolist(), (ends * BLOCK).tolist()):
        data[end - length:end - length + 4] = INITIAL
        data[end - length + 4:end] = np.frombuffer(message, np.uint8)
    columns = np.ascontiguousarray(data.reshape(-1, BLOCK).T)
    sums, byte = np.zeros(len(data) // BLOCK, np.uint32), _tables(0)[0]
    for column in columns:
        sums = byte.take((sums ^ column) & 255) ^ (sums >> 8)
    after = np.repeat(ends, blocks) - np.arange(1, len(sums) + 1)  # blocks of the message that follow
    for bit in range(int(after.max()).bit_length()):
        late = (after >> bit) & 1 == 1
        sums[late] = _move(_tables(BLOCK.bit_length() - 1 + bit), sums[late])
    return np.bitwise_xor.reduceat(sums, ends - blocks) ^ np.uint32(0xFFFFFFFF)


def _initial_bytes() -> np.ndarray:
    """The four bytes that take an empty checksum to all ones."""
    byte = _tables(0)[0]
    top = {int(v) >> 24: i for i, v in enumerate(byte)}
    state, picks = 0xFFFFFFFF, []
    for _ in range(4):  # undo one byte at a time: the table entry used is known by its highest byte
        pick = top[state >> 24]
        picks.append(pick)
        state = ((state ^ int(byte[pick])) << 8) & 0xFFFFFFFF
    out, state = [], 0
    for pick in reversed(picks):
        out.append(pick ^ (state & 255))
        state = int(byte[pick]) ^ (state >> 8)
    return np.array(out, np.uint8)


INITIAL = _initial_bytes()


def masked(sums: np.ndarray) -> np.ndarray:
    """Checksums as stored beside the data they cover: rotated by 15 bits, plus a constant."""
    return ((sums >> np.uint32(15)) | (sums << np.uint32(17))) + np.uint32(0xA282EAD8)
