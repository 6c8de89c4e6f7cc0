"""PNG decoding and encoding with NumPy and the standard library's zlib.

These run inside Arrow tasks (``mapInArrow``), one Arrow batch of files at a
time; they are the per-row helpers of the image operators, not a general codec.

Decoding follows the layout of Spark's image data source: gray images (with or
without alpha) give one channel, colour images give three channels stored blue,
green, red, and colour images with alpha give four channels stored blue, green,
red, alpha. Supported: colour types 0, 2, 3, 4 and 6, bit depths 1 to 16 (16-bit
samples keep their high byte), all five row filters, no interlacing. Anything
else, and empty, truncated or non-PNG bytes, is reported as undecodable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Spark image-source modes (OpenCV type codes) by channel count.
MODE_BY_CHANNELS = {1: 0, 3: 16, 4: 24}

_SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class Decoded:
    """A decoded image: ``pixels`` is uint8 (height, width, channels) in stored order."""

    __slots__ = ("height", "width", "channels", "pixels")

    def __init__(self, pixels: np.ndarray):
        self.pixels = pixels
        self.height, self.width, self.channels = pixels.shape

    @property
    def mode(self) -> int:
        return MODE_BY_CHANNELS[self.channels]


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray | None:
    """Undo PNG row filters; ``rows`` is (height, 1 + stride) uint8."""
    ftypes = rows[:, 0]
    data = rows[:, 1:]
    if not (ftypes > 4).any() and not ftypes.any():
        return data
    if (ftypes > 4).any():
        return None
    height, stride = data.shape
    out = np.empty((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        f = int(ftypes[y])
        line = data[y].astype(np.int32)
        if f == 0:
            cur = line
        elif f == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1) if stride % bpp == 0 else _sequential(line, prev, bpp, 1)
        elif f == 2:
            cur = (line + prev) & 0xFF
        else:
            cur = _sequential(line, prev, bpp, f)
        out[y] = cur
        prev = cur.astype(np.int32)
    return out


def _sequential(line: np.ndarray, prev: np.ndarray, bpp: int, f: int) -> np.ndarray:
    """Average (3) and Paeth (4) filters, which depend on the pixel to the left."""
    stride = line.shape[0]
    cur = np.zeros(stride, dtype=np.int32)
    for i in range(0, stride, bpp):
        seg = slice(i, min(i + bpp, stride))
        n = seg.stop - seg.start
        a = cur[i - bpp:i - bpp + n] if i >= bpp else np.zeros(n, dtype=np.int32)
        b = prev[seg]
        if f == 1:
            pred = a
        elif f == 3:
            pred = (a + b) >> 1
        else:
            c = prev[i - bpp:i - bpp + n] if i >= bpp else np.zeros(n, dtype=np.int32)
            p = a + b - c
            pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
            pred = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        cur[seg] = (line[seg] + pred) & 0xFF
    return cur


def decode(buf: bytes | None) -> Decoded | None:
    """Decode PNG bytes to the image-source layout, or ``None`` if they do not decode."""
    if not buf or len(buf) < 8 or buf[:8] != SIGNATURE:
        return None
    try:
        return _decode(buf)
    except (ValueError, zlib.error, struct.error, IndexError):
        return None


def _decode(buf: bytes) -> Decoded | None:
    pos = 8
    ihdr = None
    palette = None
    trns = None
    idat = []
    while pos + 8 <= len(buf):
        length, ctype = struct.unpack(">I4s", buf[pos:pos + 8])
        end = pos + 8 + length
        if end > len(buf):
            return None
        body = buf[pos + 8:end]
        if ctype == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body[:13])
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            trns = body
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            break
        pos = end + 4
    if ihdr is None or not idat:
        return None
    width, height, depth, ctype_code, _comp, _filt, interlace = ihdr
    if width == 0 or height == 0 or interlace != 0 or ctype_code not in _SAMPLES_PER_PIXEL:
        return None
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and ctype_code not in (0, 3)):
        return None
    d = zlib.decompressobj()
    raw = d.decompress(b"".join(idat))
    if not d.eof:
        return None
    spp = _SAMPLES_PER_PIXEL[ctype_code]
    stride = (width * spp * depth + 7) // 8
    expected = height * (stride + 1)
    if len(raw) < expected:
        return None
    rows = np.frombuffer(raw, dtype=np.uint8, count=expected).reshape(height, stride + 1)
    bpp = max(1, spp * depth // 8)
    data = _unfilter(rows, bpp)
    if data is None:
        return None
    if depth == 16:
        samples = data.reshape(height, width * spp, 2)[:, :, 0]
    elif depth == 8:
        samples = data
    else:
        bits = np.unpackbits(data, axis=1).reshape(height, -1, depth)[:, :width, :]
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
        samples = (bits * weights).sum(axis=2).astype(np.uint8)
        if ctype_code == 0:
            samples = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    px = np.ascontiguousarray(samples).reshape(height, width, spp)
    if ctype_code == 0:
        return Decoded(px)
    if ctype_code == 4:
        return Decoded(np.ascontiguousarray(px[:, :, :1]))
    if ctype_code == 2:
        return Decoded(np.ascontiguousarray(px[:, :, ::-1]))
    if ctype_code == 6:
        return Decoded(np.ascontiguousarray(px[:, :, [2, 1, 0, 3]]))
    if palette is None:
        return None
    idx = px[:, :, 0]
    if int(idx.max()) >= palette.shape[0]:
        return None
    rgb = palette[idx]
    if trns is not None:
        alpha = np.full(palette.shape[0], 255, dtype=np.uint8)
        t = np.frombuffer(trns, dtype=np.uint8)[: palette.shape[0]]
        alpha[: t.shape[0]] = t
        return Decoded(np.ascontiguousarray(np.dstack([rgb[:, :, ::-1], alpha[idx]])))
    return Decoded(np.ascontiguousarray(rgb[:, :, ::-1]))


def stored_to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Stored channel order (gray, BGR or BGRA) to RGB; alpha is dropped, gray repeated."""
    c = pixels.shape[2]
    if c == 1:
        return np.repeat(pixels, 3, axis=2)
    if c in (3, 4):
        return np.ascontiguousarray(pixels[:, :, [2, 1, 0]])
    raise ValueError(f"unsupported channel count {c}")


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


def encode_rgb(pixels: np.ndarray, level: int = 6) -> bytes:
    """Encode uint8 (height, width, 3) RGB pixels as an 8-bit RGB PNG."""
    height, width, channels = pixels.shape
    if channels != 3:
        raise ValueError("encode_rgb expects three channels")
    rows = np.zeros((height, width * 3 + 1), dtype=np.uint8)
    rows[:, 1:] = pixels.reshape(height, width * 3)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(rows.tobytes(), level)) + _chunk(b"IEND", b"")
