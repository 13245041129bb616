"""PNG decoding to NumPy arrays, for use inside Spark tasks.

A file decodes only when it is complete and valid: signature, chunk CRCs, a well-formed
header, a zlib stream that ends, scanline filters 0-4 and exactly the expected number of
bytes. Every bit depth and colour type is supported, interlaced (Adam7) files too.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each colour type: grey, RGB, palette, grey + alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
ALLOWED_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Channels of the decoded picture as reported: palette images count as RGB.
SOURCE_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}
# Adam7 passes: (row start, column start, row step, column step).
ADAM7 = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise PngError("not a PNG signature")
    pos = 8
    while True:
        if pos + 8 > len(data):
            raise PngError("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError("truncated chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError(f"bad CRC in {kind!r}")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: memoryview, rows: int, stride: int, bpp: int) -> np.ndarray:
    """Scanlines without their filters, as (rows, stride) bytes."""
    lines = np.frombuffer(raw, dtype=np.uint8, count=rows * (1 + stride)).reshape(rows, 1 + stride)
    filters, deltas = lines[:, 0], lines[:, 1:]
    if filters.max() > 4:
        raise PngError(f"bad filter type {filters.max()}")
    if filters.max() > 2:
        return _unfilter_diagonals(filters, deltas.reshape(rows, -1, bpp))
    out = np.zeros((rows + 1, stride), dtype=np.uint8)
    for y, kind in enumerate(filters):
        if kind == 1:
            out[y + 1] = np.cumsum(deltas[y].reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        else:
            out[y + 1] = deltas[y] + out[y] if kind else deltas[y]
    return out[1:]


def _unfilter_diagonals(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """As ``_unfilter`` for any mix of filters.

    A pixel needs the ones to its left, above, and above left. All pixels of an anti-diagonal can
    therefore be decoded at once. With a border of zeros, they lie ``width`` pixels apart in memory.
    """
    rows, width, bpp = deltas.shape
    framed = np.zeros((rows + 1, width + 1, bpp), dtype=np.int16)
    framed[1:, 1:] = deltas
    pixels = framed.reshape(-1, bpp)
    kinds = filters[:, None]
    use_left, use_up = np.isin(kinds, (1, 3)).astype(np.int16), np.isin(kinds, (2, 3)).astype(np.int16)
    halve, paeth = (kinds == 3).astype(np.int16), kinds == 4
    for diagonal in range(rows + width - 1):
        first, last = max(0, diagonal - width + 1), min(rows - 1, diagonal)
        start = (first + 1) * (width + 1) + diagonal - first + 1
        stop = start + (last - first) * width + 1
        left, up, corner = (pixels[start - back:stop - back:width] for back in (1, width + 1, width + 2))
        part = slice(first, last + 1)
        by_left, by_up = up - corner, left - corner
        far_left, far_up, far_corner = abs(by_left), abs(by_up), abs(by_left + by_up)
        nearest = np.where(far_left <= np.minimum(far_up, far_corner), left, np.where(far_up <= far_corner, up, corner))
        mean = left * use_left[part] + up * use_up[part] >> halve[part]
        current = pixels[start:stop:width]
        current += np.where(paeth[part], nearest, mean)
        current &= 0xFF
    return framed[1:, 1:].astype(np.uint8).reshape(rows, -1)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Filtered-free scanlines -> (rows, width, channels) array of raw sample values."""
    if depth == 16:
        values = rows.reshape(rows.shape[0], -1).view(">u2").astype(np.uint16)
    elif depth == 8:
        values = rows
    else:
        bits = np.unpackbits(rows, axis=1)
        per = bits.reshape(rows.shape[0], -1, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
        values = (per * weights).sum(axis=2).astype(np.uint8)
    return values[:, :width * channels].reshape(rows.shape[0], width, channels)


def decode(data: bytes) -> tuple[np.ndarray, int]:
    """Decode PNG bytes to an (H, W, 3) uint8 RGB array and the source channel count.

    Grey is copied to the three channels, alpha is dropped, palettes are expanded and
    16-bit samples keep their high byte. Raises ``PngError`` for anything invalid.
    """
    if not data:
        raise PngError("empty file")
    header = None
    palette = None
    idat = []
    seen_end = False
    for kind, body in _chunks(bytes(data)):
        if header is None:
            if kind != b"IHDR" or len(body) != 13:
                raise PngError("first chunk is not IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            if len(body) % 3:
                raise PngError("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise PngError("missing IHDR, IDAT or IEND")
    width, height, depth, ctype, compression, filt, interlace = header
    if (width == 0 or height == 0 or ctype not in CHANNELS or depth not in ALLOWED_DEPTHS[ctype]
            or compression != 0 or filt != 0 or interlace not in (0, 1)):
        raise PngError("unsupported header")
    if ctype == 3 and palette is None:
        raise PngError("palette image without PLTE")
    channels = CHANNELS[ctype]
    passes = ADAM7 if interlace else [(0, 0, 1, 1)]
    size = sum(-(-(height - r0) // dr) * (-(-(-(-(width - c0) // dc) * channels * depth) // 8) + 1)
               for r0, c0, dr, dc in passes if height > r0 and width > c0)
    inflater = zlib.decompressobj()
    try:  # never more than the header claims, and nothing of that size before the data is there
        raw = inflater.decompress(b"".join(idat), min(size + 1, sys.maxsize))
        if len(raw) == size and not inflater.eof:
            raw += inflater.decompress(inflater.unconsumed_tail, 1)
    except zlib.error as exc:
        raise PngError(f"bad zlib stream: {exc}") from exc
    if len(raw) > size:
        raise PngError("image data too long")
    if not inflater.eof:
        raise PngError("truncated zlib stream")
    if len(raw) < size:
        raise PngError("image data too short")
    bpp = max(1, channels * depth // 8)
    dtype = np.uint16 if depth == 16 else np.uint8
    image = np.zeros((height, width, channels), dtype=dtype)
    view = memoryview(raw)
    pos = 0
    for r0, c0, dr, dc in passes:
        pw = (width - c0 + dc - 1) // dc if width > c0 else 0
        ph = (height - r0 + dr - 1) // dr if height > r0 else 0
        if pw == 0 or ph == 0:
            continue
        stride = (pw * channels * depth + 7) // 8
        need = ph * (stride + 1)
        if pos + need > len(raw):
            raise PngError("image data too short")
        rows = _unfilter(view[pos:pos + need], ph, stride, bpp)
        pos += need
        image[r0::dr, c0::dc] = _samples(rows, pw, channels, depth)
    if pos != len(raw):
        raise PngError("image data too long")
    if depth == 16:
        image = (image >> 8).astype(np.uint8)
    elif depth < 8 and ctype == 0:
        image = (image.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if ctype == 3:
        idx = image[:, :, 0]
        if idx.max() >= len(palette):
            raise PngError("palette index out of range")
        rgb = palette[idx]
    elif ctype in (0, 4):
        rgb = np.repeat(image[:, :, :1], 3, axis=2)
    else:
        rgb = image[:, :, :3]
    return np.ascontiguousarray(rgb, dtype=np.uint8), SOURCE_CHANNELS[ctype]


def encode(rgb: np.ndarray) -> bytes:
    """Encode an (H, W, 3) uint8 array as an 8-bit RGB PNG (filter 0); used to write image copies."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
