"""The image-header and EXIF reader on files built in the test, and the latest-download choice."""

from __future__ import annotations

import datetime as dt
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from photoledger import schemas
from photoledger.operators.photos import latest_probes, probe
from photoledger.plans import images
from tests import imagebytes as ib

FULL = {
    "exif_camera_model": "Cam A",
    "exif_focal_length": "50",
    "exif_exposure_time": "1/250",
    "exif_date_time_raw": "2015:03:07 14:05:09",
    "exif_aperture_value": "28/5",
    "exif_iso": "100",
}
NO_EXIF = dict.fromkeys(FULL)


def test_jpeg_with_six_tags_in_both_byte_orders():
    for order in "<>":
        data = ib.jpeg(1000, 667, ib.tiff_block(order, model="Cam A", exif=ib.six_tags()))
        got = probe(data)
        assert got == {"readable": True, "width": 1000, "height": 667} | FULL


def test_progressive_jpeg_reports_the_main_image_not_the_thumbnail():
    thumb = ib.jpeg(160, 120)
    data = ib.jpeg(4000, 3000, ib.tiff_block("<", model="Cam A", exif=ib.six_tags()), progressive=True, thumbnail=thumb)
    got = probe(data)
    assert (got["width"], got["height"]) == (4000, 3000)
    assert got["exif_camera_model"] == "Cam A"


def test_multiple_iso_values_and_unreduced_rationals():
    exif = ib.six_tags(iso=(100, 100), focal=(500, 10), fnumber=(9, 5), exposure=(30, 1))
    got = probe(ib.jpeg(10, 10, ib.tiff_block(">", model="X", exif=exif)))
    assert got["exif_iso"] == "[100, 100]"
    assert got["exif_focal_length"] == "50"
    assert got["exif_aperture_value"] == "9/5"
    assert got["exif_exposure_time"] == "30"


def test_text_fields_stop_at_nul_and_stay_untrimmed():
    got = probe(ib.jpeg(10, 10, ib.tiff_block("<", model=b"Korvex D7 \x00\x00junk", exif=ib.six_tags(when="  "))))
    assert got["exif_camera_model"] == "Korvex D7 "
    assert got["exif_date_time_raw"] == "  "


def test_missing_or_broken_exif_keeps_the_size():
    assert probe(ib.jpeg(640, 480)) == {"readable": True, "width": 640, "height": 480} | NO_EXIF
    broken = ib.tiff_block("<", model="Cam A", exif=ib.six_tags(), ifd0_offset=10_000)
    assert probe(ib.jpeg(640, 480, broken)) == {"readable": True, "width": 640, "height": 480} | NO_EXIF


def test_other_formats_state_their_size():
    cases = {
        "png": (ib.png(1200, 800), (1200, 800)),
        "gif": (ib.gif(1024, 683), (1024, 683)),
        "bmp": (ib.bmp(1000, 667), (1000, 667)),
        "webp": (ib.webp_lossy(640, 480), (640, 480)),
        "webp lossless": (ib.webp_lossless(333, 222), (333, 222)),
        "tiff": (ib.tiff(300, 200), (300, 200)),
        "tiff big-endian": (ib.tiff(301, 201, ">"), (301, 201)),
    }
    for name, (data, size) in cases.items():
        got = probe(data)
        assert got["readable"], name
        assert (got["width"], got["height"]) == size, name
    assert probe(ib.tiff(300, 200))["exif_camera_model"] == "Cam T"
    for order in "<>":  # cut right after the entries that give the size, and just before
        whole = ib.tiff(300, 200, order)
        entry = {tag: whole.index(struct.pack(order + "HH", tag, kind)) for tag, kind in ((0x0100, 3), (0x0101, 4))}
        end = max(entry.values()) + 12
        assert [probe(whole[:end])[k] for k in ("readable", "width", "height")] == [True, 300, 200]
        assert not probe(whole[: end - 4])["readable"]


def test_unreadable_bytes():
    # made-up broken downloads: empty, an error page, cut-off headers, unknown formats
    full = ib.jpeg(1000, 667, ib.tiff_block("<", model="Cam A", exif=ib.six_tags()))
    bad = [None, b"", b"<html><body>502 Bad Gateway</body></html>", b"\xff\xd8\xff\xc0\x00\x11", b"\xff\xd8",
           full[:40], ib.png(10, 10)[:20], b"GIF89a\x01", b"BM" + b"\x00" * 10, b"RIFF\x00\x00\x00\x00WEBPVP8 ",
           b"\x00" * 64]
    for data in bad:
        got = probe(data)
        assert got == {"readable": False, "width": None, "height": None} | NO_EXIF, data


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=300))
def test_random_bytes_never_fail(data):
    got = probe(data)
    assert set(got) == {"readable", "width", "height"} | set(FULL)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 400))
def test_truncations_never_fail(cut):
    data = ib.jpeg(1000, 667, ib.tiff_block(">", model="Cam A", exif=ib.six_tags()), thumbnail=ib.jpeg(8, 8))
    got = probe(data[:cut])
    if cut < len(data) - 60:
        assert not got["readable"] or (got["width"], got["height"]) == (1000, 667)


@settings(max_examples=200, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    w=st.integers(1, 65535),
    h=st.integers(1, 65535),
    order=st.sampled_from("<>"),
    model=st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), min_size=1, max_size=20),
    num=st.integers(0, 10**6),
    den=st.integers(1, 10**6),
    iso=st.lists(st.integers(0, 65535), min_size=1, max_size=3),
)
def test_exif_round_trip(w, h, order, model, num, den, iso):
    import fractions

    data = ib.jpeg(w, h, ib.tiff_block(order, model=model, exif=ib.six_tags(focal=(num, den), iso=tuple(iso))))
    got = probe(data)
    f = fractions.Fraction(num, den)
    assert (got["width"], got["height"]) == (w, h)
    assert got["exif_camera_model"] == model
    assert got["exif_focal_length"] == (str(f.numerator) if f.denominator == 1 else f"{f.numerator}/{f.denominator}")
    assert got["exif_iso"] == (str(iso[0]) if len(iso) == 1 else "[" + ", ".join(map(str, iso)) + "]")


def test_latest_download_per_url(spark):
    t0 = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(hours=1)
    small, big = ib.jpeg(10, 10), ib.jpeg(20, 20)
    rows = [
        ("a", small, t0), ("a", big, t1),          # the later download wins
        ("b", big, t1), ("b", None, t1),           # present bytes beat a failed download at one time
        ("c", small, t1), ("c", big, t1),          # same time: the greater bytes win
        ("d", None, t1), ("d", None, t1),          # only failed downloads
        ("e", b"junk", t0), ("e", b"junk", t0),    # exact repeats collapse
        ("f", big, t0), ("f", None, t1),           # a later failure is the latest download
    ]
    blobs = spark.createDataFrame(rows, schemas.IMAGE_BLOBS)
    got = {r.url: r for r in images.image_dimensions(latest_probes(blobs)).collect()}
    assert set(got) == set("abcdef")
    assert (got["a"].width, got["b"].width) == (20, 20)
    winner = max(small, big)
    assert got["c"].width == probe(winner)["width"]
    assert got["d"].readable is False and got["d"].file_size is None
    assert got["e"].readable is False and got["e"].file_size == 4
    assert got["f"].readable is False and got["f"].file_size is None
