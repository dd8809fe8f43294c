"""TFRecord framing: length-delimited records with masked CRC-32C checksums.

A record consists of the 8-byte payload length, the length's checksum, the payload and the payload's
checksum, all little-endian. The length has its own checksum so a reader never trusts a corrupt length.
Checksums are masked because a CRC over data that embeds its own CRC is weak.
"""

from collections.abc import Sequence

import numpy as np

from wattledger.llm.arrays import RaggedArray

# The bit-reversed Castagnoli polynomial, and the constant TFRecord adds to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_LANE_BYTES = 128


class CorruptRecordError(ValueError):
    """Raised when the record at position ``place`` is truncated or corrupt."""

    def __init__(self, place: int) -> None:
        super().__init__("its length or a checksum does not match")
        self.place = place


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a framed record."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Validate each record's length and both checksums, and return the payloads."""
    payloads = [
        record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for record in records
    ]
    for index, (record, expected) in enumerate(zip(records, frame_records(payloads))):
        if record != expected:
            raise CorruptRecordError(index)
    return payloads


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksums of a batch of messages.

    A CRC is linear, and leading zeros leave a zero register unchanged. Messages can therefore be split into
    short lanes that are processed in parallel. Each lane's register is then advanced past the bytes after it.
    """
    sizes = np.array([len(message) for message in messages], np.int64)
    padded = b"".join(
        part
        for message in messages
        for part in (bytes(-len(message) % _LANE_BYTES), message)
    )
    words = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    registers = np.zeros(len(words), np.uint32)
    for word in words.T:
        registers = _skipped(registers ^ word, _SKIP_TABLES[2])
    lanes = RaggedArray.of_sizes(registers, -(-sizes // _LANE_BYTES))
    trailing_bytes = (
        lanes.offsets[lanes.owners + 1] - 1 - np.arange(len(registers))
    ) * _LANE_BYTES
    checksums = _advance_by_zero_bytes(
        np.full(len(messages), 0xFFFFFFFF, np.uint32), sizes
    )
    np.bitwise_xor.at(
        checksums, lanes.owners, _advance_by_zero_bytes(registers, trailing_bytes)
    )
    return ~checksums


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    masked = (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)
    return [
        checksum.to_bytes(_CHECKSUM_BYTES, "little") for checksum in masked.tolist()
    ]


def _skipped(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Advance registers past a run of zero bytes by looking up each of their four bytes in that run's table."""
    byte0, byte1, byte2, byte3 = (
        table[i].take(registers >> 8 * i & 0xFF) for i in range(4)
    )
    return byte0 ^ byte1 ^ byte2 ^ byte3


def _advance_by_zero_bytes(
    registers: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    registers = registers.copy()
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> power & 1)
        registers[indices] = _skipped(registers[indices], _SKIP_TABLES[power])
    return registers


def _build_skip_tables() -> list[np.ndarray]:
    """Build lookup tables for skipping 1, 2, 4, ... zero bytes by composing each table with itself."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(_POLYNOMIAL)
    tables = [table]
    while len(tables) < 32:
        tables.append(_skipped(tables[-1], tables[-1]))
    return tables


_SKIP_TABLES = _build_skip_tables()
