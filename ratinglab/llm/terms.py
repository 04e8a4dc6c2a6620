"""Terms: runs of letters and digits, A-Z lower-cased. Every character beyond ASCII counts as a letter."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

#: Byte by byte in UTF-8: A-Z to a-z, all other ASCII but letters and digits to a space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def term_lists(texts: pa.LargeStringArray) -> pa.Array:
    """Lists of each text's terms, with empty strings between and around them. Texts start at offset 0."""
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer(data.to_pybytes().translate(FOLDED)) if data else None
    return pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), offsets, folded), " ")
