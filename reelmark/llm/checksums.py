"""Validate the checksums embedded in credential formats to filter out false positives."""

from __future__ import annotations

import zlib
from functools import reduce
from hashlib import sha256

# Standard encoding alphabets, ordered by digit value, and the Bech32 checksum generator (BIP 173).
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_base62_crc(token: str) -> bool:
    """Check that the last six Base62 digits encode the CRC-32 of the payload after the prefix's underscore."""
    body = token.rpartition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_base58_checksum(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    number = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_checksum(token: str) -> bool:
    """Verify the Bech32 checksum over the human-readable part (HRP) and the data after the last "1"."""
    hrp, _, data = token.lower().rpartition("1")
    hrp_bytes = hrp.encode()
    remainder = 1
    for value in [
        *(byte >> 5 for byte in hrp_bytes),
        0,
        *(byte & 31 for byte in hrp_bytes),
        *map(BECH32.index, data),
    ]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
