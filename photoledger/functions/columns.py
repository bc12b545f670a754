"""Column expressions: all native Spark SQL, so they stay inside whole-stage code generation.

Each function takes and returns a ``Column``. Where Spark's own parsers disagree with the rules
the blog's data follows (bare datetime patterns accept year 0 and three-digit fields, ``trim`` keeps
tabs), the text is matched with an explicit regular expression first and the fields are checked
one by one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.isspace() treat as white space, as a Java regex class
# (with the UNICODE_CHARACTER_CLASS flag, \s covers Unicode White_Space; the four information
# separators U+001C..U+001F are added because Python counts them as white space too).
_WS = r"[\s\x{1c}-\x{1f}]"

# Genitive Russian month names as they appear in the blog's dates, January to December.
RUSSIAN_MONTHS = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text cleaning


def blank_to_null(c: Column | str) -> Column:
    """NULL for a missing, empty or white-space-only value; any other value untouched (not trimmed)."""
    c = _col(c)
    return F.when(~c.rlike(rf"(?U)\A{_WS}*\z"), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip()`` does."""
    return F.regexp_replace(_col(c), rf"(?U)\A{_WS}+|{_WS}+\z", "")


def repair_url(c: Column | str, site_host: str = "blog.example", add_scheme: bool = True) -> Column:
    """Normalise an image URL taken from a post body into the stored image key.

    A protocol-relative ``//host/...`` first gets ``http:``. Then exactly one rule applies, the
    first whose text starts the URL, and replaces every occurrence of that text:
    ``http:/<site>`` → ``http://<site>``, ``http:////`` → ``http://``, ``http:///`` → ``http://``.
    Anything else (https, relative paths, other hosts) is unchanged. Apply once only.
    """
    u = _col(c)
    if add_scheme:
        u = F.when(u.startswith("//"), F.concat(F.lit("http:"), u)).otherwise(u)
    site = f"http:/{site_host}"
    return (
        F.when(u.startswith(site), F.replace(u, F.lit(site), F.lit(f"http://{site_host}")))
        .when(u.startswith("http:////"), F.replace(u, F.lit("http:////"), F.lit("http://")))
        .when(u.startswith("http:///"), F.replace(u, F.lit("http:///"), F.lit("http://")))
        .otherwise(u)
    )


def skip_image_src(c: Column | str, suffixes: tuple[str, ...] = (".ico", ".svg", ".gif")) -> Column:
    """True for image sources not worth fetching: NULL, empty, or ending in one of ``suffixes``.

    The suffix test is case-sensitive and looks only at the very end of the text.
    """
    c = _col(c)
    cond = c.isNull() | (c == "")
    for suffix in suffixes:
        cond = cond | c.endswith(suffix)
    return cond


# ---------------------------------------------------------------- dates


def _timestamp(year, month, day, hour, minute, second) -> Column:
    """A wall-clock UTC timestamp from integer fields, NULL unless every field is in range."""
    in_range = (
        (year >= 1)
        & month.between(1, 12)
        & day.between(1, 31)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    return F.when(in_range, F.try_make_timestamp(year, month, day, hour, minute, second))


_EXIF_SHAPE = (
    r"(?U)\A([0-9]{4})([-:])([0-9]{1,2})\2( [0-9]|[0-9]{1,2})"
    rf"(?:{_WS}+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})"
    r"|[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[Zz]?"
    r"|[Tt]([0-9]{1,2}):([0-9]{1,2})[Zz])\z"
)


def parse_exif_timestamp(c: Column | str) -> Column:
    """Capture time from EXIF text, or NULL unless it is a real date in one of seven shapes.

    Shapes: ``Y-M-D H:M:S``, ``Y:M:D H:M:S``, ``Y-M-DTH:M:S``, ``Y:M:DTH:M:S``, the last two also
    with a final ``Z``, and ``Y-M-DTH:MZ``; T and Z count in either case. The year has four digits and is at least 1, other fields
    one or two digits; the space is one or more white-space characters and the day may be padded
    with a space. Offsets and trailing text make it invalid.
    """
    c = _col(c)

    def g(i: int) -> Column:
        return F.regexp_extract(c, _EXIF_SHAPE, i)

    def num(col: Column) -> Column:
        return F.when(col != "", F.trim(col).cast("int"))

    matched = c.rlike(_EXIF_SHAPE)
    short = g(11) != ""
    hour = F.coalesce(num(g(5)), num(g(8)), num(g(11)))
    minute = F.coalesce(num(g(6)), num(g(9)), num(g(12)))
    second = F.coalesce(num(g(7)), num(g(10)), F.lit(0))
    ts = _timestamp(num(g(1)), num(g(3)), num(g(4)), hour, minute, second)
    # The minutes-only shape exists only with dashes.
    ok_shape = matched & ~(short & (g(2) != "-"))
    return F.when(ok_shape, ts)


def exif_timestamp_valid(c: Column | str) -> Column:
    """NULL for blank text; otherwise whether ``parse_exif_timestamp`` accepts it."""
    c = _col(c)
    return F.when(blank_to_null(c).isNotNull(), parse_exif_timestamp(c).isNotNull())


_ISO_Z = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"
_CLOCK = r"\A([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?\z"


def parse_post_date(c: Column | str) -> Column:
    """Publication or modification time of a post from the text of its ``<time>`` element.

    Accepts an exact zero-padded ``YYYY-MM-DDTHH:MM:SSZ``, or the blog's Russian form
    ``7 марта 2015, 14:05``: the text before the first comma split on single spaces into day,
    lower-case genitive month and four-digit year (later words ignored), and the stripped text
    between the first and second comma as ``H:M`` or ``H:M:S``. The result is that wall-clock time
    in UTC. Anything else, including a leading space, gives NULL.
    """
    c = _col(c)

    def iso(i: int) -> Column:
        return F.regexp_extract(c, _ISO_Z, i).cast("int")

    iso_ts = F.when(c.rlike(_ISO_Z), _timestamp(iso(1), iso(2), iso(3), iso(4), iso(5), iso(6)))

    head = F.substring_index(c, ",", 1)
    words = F.split(head, " ")
    day_w, month_w, year_w = F.get(words, 0), F.get(words, 1), F.get(words, 2)
    months = F.create_map(*[x for i, m in enumerate(RUSSIAN_MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(months, month_w)
    clock = strip_ws(F.get(F.split(c, ","), 1))

    def clk(i: int) -> Column:
        part = F.regexp_extract(clock, _CLOCK, i)
        return F.when(part != "", part.cast("int"))

    day = F.when(day_w.rlike(r"\A[0-9]{1,9}\z"), day_w.cast("int"))
    year = F.when(year_w.rlike(r"\A[0-9]{4}\z"), year_w.cast("int"))
    ru_ts = F.when(
        F.instr(c, ",") > 0,
        F.when(
            clock.rlike(_CLOCK) & month.isNotNull(),
            _timestamp(year, month, day, clk(1), clk(2), F.coalesce(clk(3), F.lit(0))),
        ),
    )
    return F.coalesce(iso_ts, ru_ts)


def utc_year(c: Column | str) -> Column:
    """Calendar year of a timestamp (the session time zone is pinned to UTC)."""
    return F.year(_col(c))


def year_text(c: Column | str) -> Column:
    """Four-digit text of the UTC year, NULL for a NULL time."""
    return F.date_format(_col(c), "yyyy")


def year_start(c: Column | str) -> Column:
    """Midnight on 1 January (UTC) of the timestamp's year."""
    return F.date_trunc("year", _col(c))


# ---------------------------------------------------------------- labels and colours


def size_label(width: Column | str, height: Column | str) -> Column:
    """``"<long side> x <short side>"``; a NULL side is skipped, so one NULL side repeats the other
    and two NULL sides give ``" x "``. Portrait and landscape of one size share a label."""
    w, h = _col(width), _col(height)
    big = F.coalesce(F.greatest(w, h).cast("string"), F.lit(""))
    small = F.coalesce(F.least(w, h).cast("string"), F.lit(""))
    return F.concat(big, F.lit(" x "), small)


def heat_color(value: Column | str, peak: Column | str) -> Column:
    """Heat-map colour of a cell: with ``s = value / peak * 250`` (0 when peak is 0), red is 0x30,
    green ``floor(255 - s)`` and blue ``floor(s)``, as ``#rrggbb`` in lower-case hex."""
    v, p = _col(value).cast("double"), _col(peak).cast("double")
    s = F.when(p > 0, v / p * F.lit(250.0)).otherwise(F.lit(0.0))
    green = F.floor(F.lit(255.0) - s).cast("int")
    blue = F.floor(s).cast("int")
    return F.format_string("#30%02x%02x", green, blue)


# ---------------------------------------------------------------- sort keys


def integer_text_order(c: Column | str) -> list[Column]:
    """Sort expressions: texts that are an optional minus and digits by integer value, then all
    other texts; ties (``100`` and ``0100``, or non-integers) by text in code-point order."""
    c = _col(c)
    is_int = c.rlike(r"\A-?[0-9]+\z")
    value = F.when(is_int, c.try_cast("decimal(38,0)"))
    return [F.when(is_int, 0).otherwise(1).asc(), value.asc_nulls_last(), c.asc()]


def fraction_text_order(c: Column | str) -> list[Column]:
    """Sort expressions: texts that are digits or ``digits/digits`` by numeric value (``1/4000``
    before ``1/250`` before ``2``), then all other texts; ties by text in code-point order.
    A zero denominator has no value and sorts with the other texts."""
    c = _col(c)
    shape = c.rlike(r"\A[0-9]+(/[0-9]+)?\z")
    num = F.split(c, "/").getItem(0).try_cast("double")
    den = F.coalesce(F.get(F.split(c, "/"), 1).try_cast("double"), F.lit(1.0))
    value = F.when(shape & (den != 0), num / den)
    return [F.when(value.isNotNull(), 0).otherwise(1).asc(), value.asc_nulls_last(), c.asc()]
