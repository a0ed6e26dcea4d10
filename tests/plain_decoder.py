"""A plain-Python decoder of feed lines, written directly from the column rules.

It serves as the brute-force check of the Spark decoder: both must give the same value
for every line. It is deliberately simple and slow, one line at a time.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")
FLOAT_RE = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def to_int(s, bits=32):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s)
    lim = 1 << (bits - 1)
    return v if -lim <= v < lim else None


def to_long(s):
    return to_int(s, 64)


def to_float(s):
    if s is None or not FLOAT_RE.match(s):
        return None
    return float(s)


def to_dec(s, precision):
    if s == "":
        return Decimal(0).quantize(Decimal("1e-7"))
    if s is None or not FLOAT_RE.match(s):
        return None
    try:
        d = Decimal(s.strip()).quantize(Decimal("1e-7"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (precision - 7) else None


def to_time(s):
    if s is None or not re.fullmatch(r"\d{14}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def conv(value, kind):
    if kind == "s":
        return value
    if kind == "i":
        return to_int(value)
    if kind == "l":
        return to_long(value)
    if kind == "d":
        return to_float(value)
    if kind == "lat":
        return to_dec(value, 9)
    if kind == "lon":
        return to_dec(value, 10)
    raise ValueError(kind)


def default(kinds):
    out = []
    for k in kinds:
        if k == "s":
            out.append("")
        elif k in ("lat", "lon"):
            out.append(Decimal(0).quantize(Decimal("1e-7")))
        elif k == "d":
            out.append(0.0)
        else:
            out.append(0)
    return tuple(out)


def items(field, sep, sub, kinds, arity, drop, at_least=False, extra=None):
    if field == "":
        return None
    parts = field.split(sep)
    if drop:
        parts = parts[:-1]
    out = []
    for it in parts:
        p = it.split(sub)
        ok = len(p) >= arity if at_least else len(p) == arity
        if ok:
            vals = [conv(p[i], k) for i, k in enumerate(kinds)]
            if extra:
                vals.append(to_int(p[arity]) if len(p) > arity else None)
            out.append(tuple(vals))
        else:
            d = default(kinds)
            out.append(d + ((0,) if extra else ()))
    return out


COUNT = ["s", "l", "s", "i", "s", "s", "s", "lat", "lon", "s"]


def record_id(f):
    if f == "":
        return (0, False, 0)
    parts = f.split("-")
    stamp = to_long(parts[0])
    rest = parts[1] if len(parts) > 1 else None
    if rest is None:
        return (stamp, None, None)
    if rest.startswith("T"):
        t = rest.split("T")
        return (stamp, True, to_int(t[1]) if len(t) > 1 else None)
    return (stamp, False, to_int(rest))


COLLECTIONS = {"1": "WEB", "2": "CITATIONONLY", "3": "CORE", "4": "DTIC", "5": "JSTOR", "6": "NONTEXTUALSOURCE", "_": "WEB"}


def wrapped_list(f, drop):
    if f == "":
        return None
    p = f.split(";")
    return (p[:-1] if drop else p,)


def tone(f):
    if f == "":
        return (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0)
    p = f.split(",")
    get = lambda i: p[i] if i < len(p) else None
    return tuple(to_float(get(i)) for i in range(6)) + (to_int(get(6)),)


def gcam(f):
    if f == "":
        return None
    out = []
    for it in f.split(","):
        if it == "":
            out.append(("", 0.0))
            continue
        p = it.split(":")
        out.append((p[0], to_float(p[1]) if len(p) > 1 else None))
    return out


def translation(f):
    if f == "":
        return (None, None)
    p = f.split(";")
    if len(p) != 2:
        return ("", None)
    a = p[0].split(":")
    b = p[1].split(":")
    return ("srclc: " + a[1] if len(a) > 1 else None, "eng: " + b[1] if len(b) > 1 else None)


TAGS = ["PAGE_TITLE", "PAGE_AUTHORS", "PAGE_LINKS", "PAGE_ALTURL_AMP", "PAGE_ALTURL_MOBILE", "PAGE_PRECISEPUBTIMESTAMP"]


def extras(f):
    if f == "":
        return (None,) * 6
    block = f.strip("<").strip(">")
    found = {}
    for piece in block.split("><"):
        for tag in TAGS:
            if piece.startswith(tag + ">") and piece.endswith("</" + tag):
                found[tag] = piece.split(">")[1].split("<")[0]
    vals = [found.get(t) or None for t in TAGS]
    vals[5] = to_time(vals[5]) if vals[5] is not None else None
    return tuple(vals)


def decode_line(value):
    """All 27 decoded columns of a line, as plain tuples and lists; None for a corrupt line."""
    f = value.split("\t")
    if len(f) != 27:
        return None
    return {
        "GkgRecordId": record_id(f[0]),
        "V21Date": (to_time(f[1]),),
        "V2SrcCollectionId": (COLLECTIONS.get(f[2], "null"),),
        "V2SrcCmnName": (f[3],),
        "V2DocId": (f[4],),
        "V1Counts": items(f[5], ";", "#", COUNT, 10, True, True),
        "V21Counts": items(f[6], ";", "#", COUNT, 10, True, True, extra=True),
        "V1Themes": wrapped_list(f[7], True),
        "V2EnhancedThemes": items(f[8], ";", ",", ["s", "i"], 2, True),
        "V1Locations": items(f[9], ";", "#", ["i", "s", "s", "s", "lat", "lon", "s"], 7, False),
        "V2Locations": items(f[10], ";", "#", ["i", "s", "s", "s", "s", "lat", "lon", "s", "i"], 9, False),
        "V1Persons": wrapped_list(f[11], False),
        "V2Persons": items(f[12], ";", ",", ["s", "i"], 2, False),
        "V1Orgs": wrapped_list(f[13], False),
        "V2Orgs": items(f[14], ";", ",", ["s", "i"], 2, False),
        "V15Tone": tone(f[15]),
        "V21EnhancedDates": items(f[16], ";", "#", ["i"] * 5, 5, False),
        "V2GCAM": gcam(f[17]),
        "V21ShareImg": (f[18],) if f[18] != "" else None,
        "V21RelImg": wrapped_list(f[19], False),
        "V21SocImage": wrapped_list(f[20], True),
        "V21SocVideo": wrapped_list(f[21], True),
        "V21Quotations": items(f[22], "#", "|", ["i", "i", "s", "s"], 4, False),
        "V21AllNames": items(f[23], ";", ",", ["s", "i"], 2, False),
        "V21Amounts": items(f[24], ";", ",", ["d", "s", "i"], 3, True),
        "V21TransInfo": translation(f[25]),
        "V2ExtrasXML": extras(f[26]),
    }
