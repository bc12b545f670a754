"""Builders of small image files for tests: headers only, assembled with ``struct``.

All files here are made up for the tests; the pixel data is filler.
"""

from __future__ import annotations

import struct
import zlib

ASCII, SHORT, LONG, RATIONAL = 2, 3, 4, 5


def _pack_value(order, typ, values):
    if typ == ASCII:
        data = values if isinstance(values, bytes) else values.encode() + b"\x00"
        return len(data), data
    if typ == SHORT:
        return len(values), struct.pack(order + "H" * len(values), *values)
    if typ == LONG:
        return len(values), struct.pack(order + "I" * len(values), *values)
    if typ == RATIONAL:
        flat = [x for pair in values for x in pair]
        return len(values), struct.pack(order + "I" * len(flat), *flat)
    raise ValueError(typ)


def _ifd(order, entries, start, next_ifd=0):
    """Bytes of one directory placed at ``start`` with its out-of-line data right after it."""
    head = struct.pack(order + "H", len(entries))
    body, extra = b"", b""
    data_at = start + 2 + 12 * len(entries) + 4
    for tag, typ, values in entries:
        count, data = _pack_value(order, typ, values)
        if len(data) <= 4:
            field = data.ljust(4, b"\x00")
        else:
            field = struct.pack(order + "I", data_at + len(extra))
            extra += data + (b"\x00" if len(data) % 2 else b"")
        body += struct.pack(order + "HHI", tag, typ, count) + field
    return head + body + struct.pack(order + "I", next_ifd) + extra


def tiff_block(order="<", model=None, exif=None, ifd0_extra=(), ifd0_offset=8):
    """A TIFF structure with IFD0 (camera model, pointer to the Exif directory) and an Exif IFD."""
    magic = b"II*\x00" if order == "<" else b"MM\x00*"
    ifd0 = list(ifd0_extra)
    if model is not None:
        ifd0.append((0x0110, ASCII, model))
    exif = exif or []
    if exif:
        ifd0.append((0x8769, LONG, [0]))  # placeholder, fixed below
    ifd0.sort(key=lambda e: e[0])
    first = _ifd(order, ifd0, 8)
    if exif:
        exif_at = 8 + len(first)
        ifd0 = [(t, ty, [exif_at] if t == 0x8769 else v) for t, ty, v in ifd0]
        first = _ifd(order, ifd0, 8)
        second = _ifd(order, sorted(exif, key=lambda e: e[0]), exif_at)
    else:
        second = b""
    return magic + struct.pack(order + "I", ifd0_offset) + first + second


def six_tags(focal=(50, 1), exposure=(1, 250), when="2015:03:07 14:05:09", fnumber=(56, 10), iso=(100,)):
    return [
        (0x920A, RATIONAL, [focal]),
        (0x829A, RATIONAL, [exposure]),
        (0x9003, ASCII, when),
        (0x829D, RATIONAL, [fnumber]),
        (0x8827, SHORT, list(iso)),
    ]


def _segment(marker, payload):
    return bytes([0xFF, marker]) + struct.pack(">H", len(payload) + 2) + payload


def jpeg(width, height, exif_block=None, progressive=False, thumbnail=None):
    """SOI, optional APP1 Exif (with an optional embedded thumbnail), SOF, SOS, filler, EOI."""
    out = b"\xff\xd8"
    if exif_block is not None:
        out += _segment(0xE1, b"Exif\x00\x00" + exif_block + (thumbnail or b""))
    sof = struct.pack(">BHHB", 8, height, width, 3) + b"\x01\x22\x00\x02\x11\x01\x03\x11\x01"
    out += _segment(0xC2 if progressive else 0xC0, sof)
    out += _segment(0xDA, b"\x03\x01\x00\x02\x11\x03\x11\x00\x3f\x00")
    return out + b"\x12\x34\x56\x78" * 8 + b"\xff\xd9"


def png(width, height):
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunk = b"IHDR" + ihdr
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + chunk + struct.pack(">I", zlib.crc32(chunk)) + b"\x00" * 12


def gif(width, height):
    return b"GIF89a" + struct.pack("<HHBBB", width, height, 0, 0, 0) + b";"


def bmp(width, height):
    dib = struct.pack("<IiiHHIIiiII", 40, width, -height, 1, 24, 0, 0, 2835, 2835, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + 40, 0, 0, 54) + dib


def webp_lossy(width, height):
    frame = b"\x9d\x01\x00" + b"\x9d\x01\x2a" + struct.pack("<HH", width, height) + b"\x00" * 8
    chunk = b"VP8 " + struct.pack("<I", len(frame)) + frame
    return b"RIFF" + struct.pack("<I", 4 + len(chunk)) + b"WEBP" + chunk


def webp_lossless(width, height):
    bits = (width - 1) | ((height - 1) << 14)
    frame = b"\x2f" + struct.pack("<I", bits) + b"\x00" * 8
    chunk = b"VP8L" + struct.pack("<I", len(frame)) + frame
    return b"RIFF" + struct.pack("<I", 4 + len(chunk)) + b"WEBP" + chunk


def tiff(width, height, order="<", model="Cam T"):
    return tiff_block(order, model=model, ifd0_extra=[(0x0100, SHORT, [width]), (0x0101, LONG, [height])])
