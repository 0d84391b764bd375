"""Golomb-Rice coding (a Golomb code with a power-of-two divisor) for sorted integers.

Each delta between consecutive values is split into a binary-coded remainder and a unary-coded quotient. All remainders
are stored before all quotients, which takes the same space as interleaving them and allows vectorized decoding. For
hash values, the encoded size is within two bits per value of the theoretical minimum.
"""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers from 0 to 2**63. The first output byte is the remainder width in bits."""
    deltas = np.diff(values, prepend=0).astype("<u8")
    width = (int(deltas.sum()) // (2 * max(len(deltas), 1))).bit_length()
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    unary_ends = np.cumsum((deltas >> width).astype(np.int64) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode`` back into the original ``count`` integers."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8)[1:])
    packed = np.packbits(
        bits[: count * width].reshape(count, width), axis=1, bitorder="little"
    )
    remainders = np.zeros((count, 8), np.uint8)
    remainders[:, : packed.shape[1]] = packed
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders.view("<i8").ravel())
