"""Parsing of gzip-compressed IDX files (digit images and their labels).

After gunzip an IDX file holds a 4-byte magic number, big-endian uint32
dimensions (count; then rows and columns for images) and the uint8 data.
"""

from __future__ import annotations

import gzip
import struct
import zlib

# Magic numbers of IDX label files (1-D) and image files (3-D) of unsigned bytes.
LABELS_MAGIC = 2049
IMAGES_MAGIC = 2051


def parse_idx(content: bytes) -> dict:
    """Header facts and payload of one gzip IDX file.

    Returns ``magic``, ``count``, ``rows``, ``cols`` (1 for labels), ``data``
    and ``problem`` (NULL when the file is intact, else why it is not): the
    header is checked against the magic number and the data length against
    the header.
    """
    out = {"magic": None, "count": None, "rows": None, "cols": None, "data": b"", "problem": None}
    try:
        raw = gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        out["problem"] = "bad_gzip"
        return out
    if len(raw) < 8:
        out["problem"] = "short_header"
        return out
    magic, count = struct.unpack(">II", raw[:8])
    out.update(magic=magic, count=count)
    if magic == IMAGES_MAGIC:
        if len(raw) < 16:
            out["problem"] = "short_header"
            return out
        rows, cols = struct.unpack(">II", raw[8:16])
        body = raw[16:]
    elif magic == LABELS_MAGIC:
        rows, cols = 1, 1
        body = raw[8:]
    else:
        out["problem"] = "bad_magic"
        return out
    out.update(rows=rows, cols=cols, data=body)
    if len(body) != count * rows * cols:
        out["problem"] = "bad_length"
    return out
