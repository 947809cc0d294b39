"""Plain-Python restatements of the payload parsers, used as brute-force references in tests.

They read one payload at a time with the standard library, so they are an
independent check of the Spark array-function pipelines.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

ID_NAMES = {"dt", "data", "hora", "date", "time", "unidade", "estacao", "estação", "local"}
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
DAY_FIRST = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$")
ISO_LOCAL = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$")
ISO_MINUTE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$")
ISO_OFFSET = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
WEATHER_FIELDS = [
    ("temp_c", "TEM_INS", "temp"), ("umid_pct", "UMD_INS", "umidade"), ("press_hpa", "PRE_INS", "pressao"),
    ("wind_dir_deg", "VEN_DIR", "vento_direcao"), ("wind_vel_mps", "VEN_VEL", "vento_velocidade"),
    ("rain_mm", "CHUVA", "precip"),
]


def _dt(y, mo, d, h=0, mi=0, s=0):
    try:
        return datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None


def day_first(s):
    m = s is not None and DAY_FIRST.match(s)
    return _dt(m[3], m[2], m[1], m[4], m[5], m[6]) if m else None


def month_first(s):
    m = s is not None and DAY_FIRST.match(s)
    return _dt(m[3], m[1], m[2], m[4], m[5], m[6]) if m else None


def iso_local(s):
    m = s is not None and ISO_LOCAL.match(s)
    return _dt(m[1], m[2], m[3], m[4], m[5], m[6]) if m else None


def iso_or_month_first(s):
    return iso_local(s) or month_first(s)


def plain(s):
    return float(s) if s is not None and PLAIN.match(s) else None


def header(raw: str):
    name = raw.strip().lower().replace(" ", "_")
    pollutant = name.split("(", 1)[0].strip()
    m = re.match(r"^[^(]*\(([^)]*)\)", name)
    unit = (m[1].strip() or None) if m else None
    return name, pollutant, unit


def export_lines(body: bytes) -> list[str]:
    lines = body.decode("latin-1").split("\n")
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    return [ln for ln in lines if ln != ""]


def export_columns(lines: list[str]):
    raw = lines[0].split(";") if lines else []
    names = [header(r)[0] for r in raw]
    if "data" in names and "hora" in names:
        rule, time_cols = "data_hora", [names.index("data"), names.index("hora")]
    elif "datahora" in names:
        rule, time_cols = "datahora", [names.index("datahora")]
    else:
        rule, time_cols = "first_column", [0]
    cols = []
    for i, r in enumerate(raw):
        name, pollutant, unit = header(r)
        if i in time_cols:
            role = "time"
        elif name in ID_NAMES:
            role = "identifier"
        elif name == "" or pollutant == "":
            role = "skipped"
        else:
            role = "pollutant"
        cols.append((i, r, name, role, pollutant if role == "pollutant" else None, unit if role == "pollutant" else None))
    return rule, time_cols, cols


def parse_export(export_id, station_code, station_name, body):
    """(rows, unparsed) of one export: long rows and lines whose time does not parse."""
    lines = export_lines(body)
    rule, time_cols, cols = export_columns(lines)
    rows, unparsed = [], []
    for line_no, line in enumerate(lines[1:], start=1):
        cells = line.split(";")

        def get(i, cells=cells):
            return cells[i] if i < len(cells) else None

        if rule == "data_hora":
            a, b = get(time_cols[0]), get(time_cols[1])
            text = None if a is None or b is None else f"{a} {b}"
            dt = day_first(text)
        else:
            text = get(time_cols[0])
            dt = iso_or_month_first(text)
        if dt is None:
            unparsed.append((export_id, line_no, text))
            continue
        for i, _raw, _name, role, pollutant, unit in cols:
            if role != "pollutant":
                continue
            cell = get(i)
            value = plain(cell.replace(".", "").replace(",", ".")) if cell is not None else None
            rows.append((export_id, line_no, i, station_code, station_name, dt, pollutant, value, unit))
    return rows, unparsed


def json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def latest_flat(doc_id, station_code, status, body):
    """Flattened measurements of one document (empty on a bad status or a non-object body)."""
    if status != 200:
        return []
    try:
        js = json.loads(body)
    except ValueError:
        return []
    if not isinstance(js, dict):
        return []
    out = []
    for lp, loc in enumerate(js.get("results") or []):
        for mp, m in enumerate(loc.get("measurements") or []):
            out.append((doc_id, lp, mp, loc.get("location"), m.get("parameter"), json_text(m.get("value")),
                        m.get("unit"), m.get("lastUpdated"), station_code))
    return out


def latest_rows(doc_id, station_code, status, body):
    out = []
    for d, lp, mp, loc, param, vtext, unit, upd, code in latest_flat(doc_id, station_code, status, body):
        m = upd is not None and ISO_OFFSET.match(upd)
        dt = _dt(m[1], m[2], m[3], m[4], m[5], m[6]) if m else None
        if dt is None or param is None:
            continue
        out.append((d, lp, mp, code, loc, dt, param.lower(), plain(vtext), unit))
    return out


def weather_rows(payload_id, station_code, status, body):
    """Parsed hourly rows of one payload."""
    if status != 200:
        return []
    try:
        recs = json.loads(body)
    except ValueError:
        return []
    if not isinstance(recs, list):
        return []
    keys = {k for r in recs for k in r}
    if "DT_MEDICAO" in keys and "HR_MEDICAO" in keys:
        rule = "date_hour"
    elif "data" in keys:
        rule = "data"
    else:
        rule = "first_key"
    first = next(iter(recs[0]), None) if recs else None
    out = []
    for pos, r in enumerate(recs):
        if rule == "date_hour":
            d, h = json_text(r.get("DT_MEDICAO")), json_text(r.get("HR_MEDICAO"))
            if d is None or h is None:
                dt = None
            else:
                h = h[:-4] if h.endswith(" UTC") else h
                h = h.rjust(4, "0") if len(h) < 4 else h
                text = f"{d} {h[:2]}:{h[2:]}"
                m = ISO_MINUTE.match(text)
                dt = _dt(m[1], m[2], m[3], m[4], m[5]) if m else None
        else:
            dt = iso_or_month_first(json_text(r.get(rule if rule == "data" else first)))
        if dt is None:
            continue
        vals = []
        for _measure, primary, fallback in WEATHER_FIELDS:
            field = primary if primary in keys else (fallback if fallback in keys else None)
            v = plain(json_text(r.get(field))) if field else None
            vals.append(v if v is None or math.isfinite(v) else None)
        out.append((payload_id, pos, station_code, dt, *vals))
    return out
