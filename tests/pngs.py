"""A small independent PNG writer for tests: any colour type, bit depth, filter, and Adam7."""

import struct
import zlib

import numpy as np

ADAM7 = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


def _chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _pack_rows(samples, depth):
    """samples: (h, w*c) ints -> list of byte rows."""
    rows = []
    for line in samples:
        if depth == 16:
            rows.append(b"".join(struct.pack(">H", int(v)) for v in line))
        elif depth == 8:
            rows.append(bytes(int(v) for v in line))
        else:
            bits = "".join(format(int(v), f"0{depth}b") for v in line)
            bits += "0" * (-len(bits) % 8)
            rows.append(bytes(int(bits[i:i + 8], 2) for i in range(0, len(bits), 8)))
    return rows


def _filter_rows(rows, bpp, ftype):
    out, prev = [], bytes(len(rows[0])) if rows else b""
    for row in rows:
        cur = bytearray()
        for i, x in enumerate(row):
            a = row[i - bpp] if i >= bpp else 0
            b = prev[i]
            c = prev[i - bpp] if i >= bpp else 0
            if ftype == 0:
                p = 0
            elif ftype == 1:
                p = a
            elif ftype == 2:
                p = b
            elif ftype == 3:
                p = (a + b) // 2
            else:
                q = a + b - c
                pa, pb, pc = abs(q - a), abs(q - b), abs(q - c)
                p = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            cur.append((x - p) & 0xFF)
        out.append(bytes([ftype]) + bytes(cur))
        prev = row
    return out


def write_png(samples, ctype, depth=8, palette=None, ftype=4, interlace=False):
    """samples: (h, w, channels) array of raw sample values for the colour type."""
    samples = np.asarray(samples)
    h, w, c = samples.shape
    bpp = max(1, c * depth // 8)
    passes = ADAM7 if interlace else [(0, 0, 1, 1)]
    raw = b""
    for r0, c0, dr, dc in passes:
        sub = samples[r0::dr, c0::dc]
        if sub.size == 0:
            continue
        rows = _pack_rows(sub.reshape(sub.shape[0], -1), depth)
        raw += b"".join(_filter_rows(rows, bpp, ftype))
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, ctype, 0, 0, int(interlace)))
    if palette is not None:
        out += _chunk(b"PLTE", bytes(np.asarray(palette, dtype=np.uint8).ravel()))
    return out + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
