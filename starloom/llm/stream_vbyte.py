"""Stream VByte (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes, with lengths stored separately.

A control byte holds four byte lengths, each minus one, in two bits each, starting from the lowest bits. Since lengths
are not interleaved with the data, one table lookup per control byte decodes a whole array without a loop.
"""

import numpy as np

_BYTE_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(4) & 3) + 1
# For each control byte, which of the 16 little-endian bytes of its four integers are stored.
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """How many control bytes so many numbers have."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and the data bytes. Zeros fill up the last four numbers."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from control bytes and data bytes."""
    positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(positions) != len(data) or len(control) != control_size(count):
        raise ValueError("The control bytes don't match the data")
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[positions] = data
    return buffer.view("<u4")[:count]
