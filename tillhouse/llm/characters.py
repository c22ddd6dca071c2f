"""Character classification based on the leading byte of each UTF-8 character."""

from __future__ import annotations

import string

import numpy as np

# Leading bytes of each class. Outside ASCII, a leading byte covers a range of Unicode blocks.
_LEADING_BYTES_BY_CLASS = {
    "control": [*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F],
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b"!\"'(),-.:;?",
    "markup": b"#*$%&|<>",
    "other_ascii": b"+/=@[\\]^_`{}~",
    "typographic": [0xC2, 0xE2],
    "accented_latin": range(0xC3, 0xCE),
    "greek_to_arabic": range(0xCE, 0xE0),
    "south_asian": range(0xE0, 0xE2),
    "east_asian": range(0xE3, 0xEE),
    "rare": [0xC0, 0xC1, *range(0xEE, 0x100)],
}

CHAR_CLASSES = list(_LEADING_BYTES_BY_CLASS)

# The class index that ``classify_bytes`` returns for UTF-8 continuation bytes.
CONTINUATION = len(CHAR_CLASSES)

_CLASS_INDEX_BY_BYTE = {
    byte: index
    for index, leading_bytes in enumerate(_LEADING_BYTES_BY_CLASS.values())
    for byte in leading_bytes
}
_CLASS_LOOKUP = np.array(
    [_CLASS_INDEX_BY_BYTE.get(byte, CONTINUATION) for byte in range(256)], np.uint8
)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each leading byte to its index in ``CHAR_CLASSES``, and all other bytes to ``CONTINUATION``."""
    return _CLASS_LOOKUP[data]


def histograms(bins: np.ndarray, lengths: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a histogram with ``num_bins`` bins for each consecutive run of the given lengths."""
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths)
    flat_indices += bins
    return np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
