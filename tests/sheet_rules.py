"""A plain-Python restatement of the sheet load rules, export by export, used as a test oracle.

It reads the exports table with pyarrow and applies each rule literally, with
loops, so it shares no code or expression with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]
ATTRS = ["Resumido", "Status", "Data", "Escritório"]
INT_RE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$")
TIME = r"(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?"
DMY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})" + TIME + r"\Z")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + TIME + r"\Z")


def blank(s):
    return s is None or s.strip() == "" or all(ch.isspace() for ch in s)


def to_int(s):
    if s is None:
        return None
    m = INT_RE.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def parse_date(s):
    m = DMY.match(s)
    try:
        if m:
            d, mo, y = int(m.group(1)), int(m.group(2)), m.group(3)
            y = int(y) if len(y) == 4 else (2000 + int(y) if int(y) < 30 else 1900 + int(y))
            return dt.datetime(y, mo, d, int(m.group(4) or 0), int(m.group(5) or 0), int(m.group(6) or 0))
        m = ISO.match(s)
        if m:
            return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)),
                               int(m.group(4) or 0), int(m.group(5) or 0), int(m.group(6) or 0))
    except ValueError:
        return None
    return None


def status_of(s):
    u = s.upper()
    if u == "CANCELADO":
        return 2
    if u in ("DESISTENCIA", "DESISTÊNCIA"):
        return 3
    return 1


def headers(grid):
    year = ""
    out = []
    for col in grid:
        if len(col) == 0:
            out.append(None)
            continue
        r0 = col[0]
        four = r0 is not None and re.search(r"[0-9]{4}", r0) is not None
        if four:
            year = r0
        if blank(r0) or four:
            out.append(f"{year}/{col[1]}" if len(col) >= 2 and col[1] is not None else None)
        else:
            out.append(r0)
    return out


def problems(grid):
    hs = headers(grid)
    found = set()
    if any(a not in hs for a in ATTRS):
        found.add("missing_column")
    if any(h is None for h in hs):
        found.add("missing_header")
    named = [h for h in hs if h is not None]
    if len(named) != len(set(named)):
        found.add("duplicate_header")
    n_rec = 0
    if "Resumido" in hs:
        n_rec = max(len(grid[hs.index("Resumido")]) - 4, 0)
    for a in ("Status", "Data", "Escritório"):
        for i, h in enumerate(hs):
            if h == a and max(len(grid[i]) - 4, 0) < n_rec:
                found.add("short_column")
    for i, h in enumerate(hs):
        if i >= 4 and len(grid[i]) > 4 and n_rec > 0:
            parts = h.split("/")
            if not 1 <= (to_int(parts[0]) or 0) <= 9999:
                found.add("bad_year")
            if len(parts) < 2 or parts[1].lower() not in MONTHS:
                found.add("bad_month")
    for i, h in enumerate(hs):
        if h == "Data":
            for v in grid[i][4:4 + n_rec]:
                if not blank(v) and parse_date(v) is None:
                    found.add("bad_date")
    return found


def exports(path):
    t = pq.read_table(path).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["sheet_id"], r["exported_at"]), r["grid"])
    return seen


def load(grid):
    """(records, month cells) of a valid export, without ids."""
    hs = headers(grid)
    idx = {a: hs.index(a) for a in ATTRS}
    n_rec = max(len(grid[idx["Resumido"]]) - 4, 0)
    recs, cells = [], []
    for i in range(n_rec):
        row = i + 4
        d = grid[idx["Data"]][row]
        recs.append(dict(row_idx=row, short_name=grid[idx["Resumido"]][row], status=status_of(grid[idx["Status"]][row]),
                         status_text=grid[idx["Status"]][row],
                         entry_at=None if blank(d) else parse_date(d), office=grid[idx["Escritório"]][row]))
        for c in range(4, len(grid)):
            if len(grid[c]) > row:
                y, m = hs[c].split("/")[0], hs[c].split("/")[1]
                v = grid[c][row]
                cells.append(dict(row_idx=row, col_idx=c, period=dt.date(to_int(y), MONTHS.index(m.lower()) + 1, 1),
                                  quantity=to_int(v) if to_int(v) is not None else 0, value=v))
    return recs, cells
