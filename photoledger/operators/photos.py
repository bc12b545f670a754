"""Image bytes to metadata: pixel size, readability and six EXIF fields.

No imaging library is needed: the pass reads only headers. It understands JPEG (baseline and
progressive frames; the EXIF thumbnail inside APP1 is skipped, so the size is the main image's),
PNG, GIF, BMP, WebP and TIFF. EXIF is read from a JPEG's APP1 ``Exif`` segment or a TIFF's own
directories, in either byte order, with every offset checked against the data.

The pass runs in ``mapInArrow`` on the scan's own tasks, so image bytes are never shuffled:
each blob row becomes one small metadata row carrying a SHA-256 digest of its bytes, and all
later steps (latest download per URL, joins with pending images) move only those rows.
"""

from __future__ import annotations

import struct
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.operators.batches import in_parts
from photoledger.operators.latest import latest_fetches
from photoledger.session import ship_package, work_root

# EXIF tags read, as (directory, tag id): the camera model from the first image directory, the
# rest from the Exif directory that tag 0x8769 points to.
TAG_MODEL = 0x0110
TAG_EXIF_IFD = 0x8769
EXIF_TAGS = {
    0x920A: "exif_focal_length",
    0x829A: "exif_exposure_time",
    0x9003: "exif_date_time_raw",
    0x829D: "exif_aperture_value",
    0x8827: "exif_iso",
}
EXIF_FIELDS = [
    "exif_camera_model",
    "exif_focal_length",
    "exif_exposure_time",
    "exif_date_time_raw",
    "exif_aperture_value",
    "exif_iso",
]

# JPEG start-of-frame markers (all SOFn except DHT 0xC4, JPG 0xC8 and DAC 0xCC).
_SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}
# TIFF field types: size in bytes of one value.
_TYPE_SIZE = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8}


class _Bad(Exception):
    """An offset or length points outside the data."""


# ---------------------------------------------------------------- EXIF (TIFF structure)


def _fmt_values(values: list) -> str:
    return str(values[0]) if len(values) == 1 else "[" + ", ".join(str(v) for v in values) + "]"


def _ratio(num: int, den: int) -> str:
    if den == 0:
        return f"{num}/{den}"
    f = Fraction(num, den)
    return str(f.numerator) if f.denominator == 1 else f"{f.numerator}/{f.denominator}"


def _read_ifd(tiff: bytes, offset: int, order: str) -> dict[int, str | int | None]:
    """Entries of one directory as printed text (int for LONG offsets such as tag 0x8769)."""
    if offset < 8 or offset + 2 > len(tiff):
        raise _Bad()
    (count,) = struct.unpack_from(order + "H", tiff, offset)
    if offset + 2 + 12 * count > len(tiff):
        raise _Bad()
    out: dict[int, str | int | None] = {}
    for i in range(count):
        tag, typ, n, raw = struct.unpack_from(order + "HHI4s", tiff, offset + 2 + 12 * i)
        size = _TYPE_SIZE.get(typ)
        if size is None or n == 0:
            continue
        total = size * n
        if total <= 4:
            data = raw[:total]
        else:
            (ptr,) = struct.unpack(order + "I", raw)
            if ptr + total > len(tiff):
                out[tag] = None
                continue
            data = tiff[ptr : ptr + total]
        out[tag] = _print_value(typ, n, data, order)
    return out


def _print_value(typ: int, n: int, data: bytes, order: str):
    if typ == 2:
        return data.split(b"\x00", 1)[0].decode("utf-8", errors="replace")
    if typ in (1, 7):
        return _fmt_values(list(data[:n]))
    if typ == 6:
        return _fmt_values(list(struct.unpack(f"{n}b", data)))
    if typ in (3, 8):
        return _fmt_values(list(struct.unpack(order + ("H" if typ == 3 else "h") * n, data)))
    if typ in (4, 9):
        vals = list(struct.unpack(order + ("I" if typ == 4 else "i") * n, data))
        return vals[0] if (n == 1 and typ == 4) else _fmt_values(vals)
    if typ in (5, 10):
        code = "I" if typ == 5 else "i"
        vals = struct.unpack(order + code * (2 * n), data)
        return _fmt_values([_ratio(vals[2 * i], vals[2 * i + 1]) for i in range(n)])
    if typ in (11, 12):
        vals = struct.unpack(order + ("f" if typ == 11 else "d") * n, data)
        return _fmt_values(list(vals))
    return None


def parse_exif(tiff: bytes) -> dict[str, str | None]:
    """The six EXIF fields of a TIFF-structured block; all NULL when the block or a directory
    offset is outside the data."""
    empty = {f: None for f in EXIF_FIELDS}
    if len(tiff) < 8:
        return empty
    if tiff[:4] == b"II*\x00":
        order = "<"
    elif tiff[:4] == b"MM\x00*":
        order = ">"
    else:
        return empty
    try:
        (ifd0,) = struct.unpack_from(order + "I", tiff, 4)
        first = _read_ifd(tiff, ifd0, order)
        out = dict(empty)
        model = first.get(TAG_MODEL)
        out["exif_camera_model"] = None if model is None else str(model)
        exif_ptr = first.get(TAG_EXIF_IFD)
        if exif_ptr is not None:
            if not isinstance(exif_ptr, int):
                raise _Bad()
            sub = _read_ifd(tiff, exif_ptr, order)
            for tag, name in EXIF_TAGS.items():
                v = sub.get(tag)
                out[name] = None if v is None else str(v)
        return out
    except (_Bad, struct.error):
        return empty


# ---------------------------------------------------------------- image headers


def _jpeg(data: bytes):
    """(width, height, exif block or None) of a JPEG, or None when unreadable."""
    pos, n = 2, len(data)
    size = None
    exif = None
    while True:
        while pos < n and data[pos] != 0xFF:
            pos += 1  # junk between segments
        while pos < n and data[pos] == 0xFF:
            pos += 1  # fill bytes
        if pos >= n:
            return None
        marker = data[pos]
        pos += 1
        if marker == 0xD8 or marker == 0x01 or 0xD0 <= marker <= 0xD7:
            continue
        if marker == 0xD9:
            return None
        if pos + 2 > n:
            return None
        (length,) = struct.unpack_from(">H", data, pos)
        if length < 2 or pos + length > n:
            return None
        seg = data[pos + 2 : pos + length]
        if marker in _SOF and size is None:
            if len(seg) < 6 or seg[5] not in (1, 3, 4):
                return None
            height, width = struct.unpack_from(">HH", seg, 1)
            size = (width, height)
        elif marker == 0xE1 and exif is None and seg[:6] == b"Exif\x00\x00":
            exif = seg[6:]
        elif marker == 0xDA:
            return None if size is None else (size[0], size[1], exif)
        pos += length


def _png(data: bytes):
    if len(data) < 33 or data[12:16] != b"IHDR":
        return None
    (length,) = struct.unpack_from(">I", data, 8)
    if length < 13:
        return None
    w, h = struct.unpack_from(">II", data, 16)
    return w, h, None


def _gif(data: bytes):
    if len(data) < 13:
        return None
    w, h = struct.unpack_from("<HH", data, 6)
    return w, h, None


def _bmp(data: bytes):
    if len(data) < 18:
        return None
    (hsize,) = struct.unpack_from("<I", data, 14)
    if len(data) < 14 + hsize:
        return None
    if hsize == 12:
        w, h = struct.unpack_from("<HH", data, 18)
        return w, h, None
    if hsize in (40, 52, 56, 64, 108, 124):
        w, h = struct.unpack_from("<ii", data, 18)
        return w, abs(h), None
    return None


def _webp(data: bytes):
    chunk = data[12:16]
    if data[8:12] != b"WEBP" or len(data) < (25 if chunk == b"VP8L" else 30):
        return None
    if chunk == b"VP8 ":
        if data[23:26] != b"\x9d\x01\x2a":
            return None
        w, h = struct.unpack_from("<HH", data, 26)
        return w & 0x3FFF, h & 0x3FFF, None
    if chunk == b"VP8L":
        if data[20] != 0x2F:
            return None
        (bits,) = struct.unpack_from("<I", data, 21)
        return (bits & 0x3FFF) + 1, ((bits >> 14) & 0x3FFF) + 1, None
    if chunk == b"VP8X":
        w = int.from_bytes(data[24:27], "little") + 1
        h = int.from_bytes(data[27:30], "little") + 1
        return w, h, None
    return None


def _tiff(data: bytes):
    """The bytes may end after the directory entries that give the size."""
    order = "<" if data[:2] == b"II" else ">"
    size: dict[int, int] = {}
    try:
        (ifd0,) = struct.unpack_from(order + "I", data, 4)
        (count,) = struct.unpack_from(order + "H", data, ifd0)
        for at in range(ifd0 + 2, ifd0 + 2 + 12 * count, 12):
            tag, kind, _ = struct.unpack_from(order + "HHI", data, at)
            if tag in (0x0100, 0x0101) and kind in (1, 3, 4):
                (size[tag],) = struct.unpack_from(order + {1: "B", 3: "H", 4: "I"}[kind], data, at + 8)
            if len(size) == 2:
                return size[0x0100], size[0x0101], data
    except struct.error:  # cut before both were read
        pass
    return None


def probe(data: bytes | None) -> dict:
    """``readable``, ``width``, ``height`` and the six raw EXIF fields of one blob."""
    out = {"readable": False, "width": None, "height": None} | {f: None for f in EXIF_FIELDS}
    if not data:
        return out
    head = data[:12]
    if head[:3] == b"\xff\xd8\xff":
        found = _jpeg(data)
    elif head[:8] == b"\x89PNG\r\n\x1a\n":
        found = _png(data)
    elif head[:6] in (b"GIF87a", b"GIF89a"):
        found = _gif(data)
    elif head[:2] == b"BM":
        found = _bmp(data)
    elif head[:4] == b"RIFF" and data[8:12] == b"WEBP":
        found = _webp(data)
    elif head[:4] in (b"II*\x00", b"MM\x00*"):
        found = _tiff(data)
    else:
        found = None
    if found is None:
        return out
    width, height, exif = found
    out.update(readable=True, width=width, height=height)
    if exif is not None:
        out.update(parse_exif(exif))
    return out


# ---------------------------------------------------------------- the Spark pass

PROBED_SCHEMA = (
    "url string, fetched_at timestamp, has_content boolean, digest string, file_size bigint, "
    "readable boolean, width int, height int, "
    + ", ".join(f"{f} string" for f in EXIF_FIELDS)
)

_ARROW = pa.schema(
    [
        ("url", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("has_content", pa.bool_()),
        ("digest", pa.string()),
        ("file_size", pa.int64()),
        ("readable", pa.bool_()),
        ("width", pa.int32()),
        ("height", pa.int32()),
    ]
    + [(f, pa.string()) for f in EXIF_FIELDS]
)

_INT32 = 2**31


def _probe_batches(batches):
    for batch in in_parts(batches, "content"):
        cols = {name: [] for name in _ARROW.names}
        cols["url"] = batch.column("url").to_pylist()
        cols["digest"] = batch.column("digest").to_pylist()
        for data in batch.column("content").to_pylist():
            info = probe(data)
            if info["readable"] and not all(0 <= info[k] < _INT32 for k in ("width", "height")):
                info = probe(None)
            cols["has_content"].append(data is not None)
            cols["file_size"].append(None if data is None else len(data))
            for key, value in info.items():
                cols[key].append(value)
        arrays = [
            batch.column("fetched_at").cast(field.type) if name == "fetched_at" else pa.array(cols[name], type=field.type)
            for name, field in zip(_ARROW.names, _ARROW)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=_ARROW)


def probe_blobs(blobs: DataFrame) -> DataFrame:
    """One metadata row per blob row (schema ``PROBED_SCHEMA``), computed where the bytes are read.
    ``digest`` is the SHA-256 of the bytes."""
    ship_package(blobs.sparkSession)
    src = blobs.select(
        "url",
        "fetched_at",
        "content",
        F.sha2(F.col("content"), 256).alias("digest"),
    )
    return src.mapInArrow(_probe_batches, PROBED_SCHEMA)


def pick_latest(probed: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per URL of ``probed`` (probe rows with ``any_content``), as ``latest_fetches`` chooses it; ``any_content``
    tells whether any of the URL's rows had bytes."""
    any_content = probed.groupBy("url").agg(F.max("any_content").alias("any_content"))
    latest = latest_fetches(probed.drop("any_content"), lambda: blobs, "content", "has_content")
    return latest.join(any_content, "url")


def latest_probes(blobs: DataFrame) -> DataFrame:
    """Metadata of each URL's latest download (see ``pick_latest``). ``any_content`` tells whether any
    download of the URL had bytes. The probe output is checkpointed (small rows, no bytes), so blobs
    are decoded once."""
    work_root(blobs.sparkSession)
    probed = probe_blobs(blobs).withColumn("any_content", F.col("has_content")).checkpoint()
    return pick_latest(probed, blobs)
