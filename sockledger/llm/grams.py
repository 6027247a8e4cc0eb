"""Hashed counts of a text's n-grams: the features of the linear text models."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; bounds the memory of a long text.
CHUNK = 1 << 20
#: Odd multiplier that spreads a packed n-gram over the slots.
SPREAD = 0x9E3779B1


def gram_counts(text: str, slots: int, size: int = 3) -> np.ndarray:
    """Occurrences of every ``size``-byte gram of the text's UTF-8, by hash slot.

    ``slots`` is a power of two.  A shorter text has no grams.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(slots, np.int64)
    shift = 32 - slots.bit_length() + 1
    for start in range(0, len(data) - size + 1, CHUNK):
        part = data[start:start + CHUNK + size - 1].astype(np.uint32)
        grams = part[:len(part) - size + 1]
        for at in range(1, size):
            grams = (grams << np.uint32(8)) | part[at:len(part) - size + 1 + at]
        counts += np.bincount((grams * np.uint32(SPREAD)) >> np.uint32(shift), minlength=slots)
    return counts
