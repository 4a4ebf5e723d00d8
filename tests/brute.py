"""Brute-force, single-process versions of the jobs, for checking.

They read the Parquet tables with pandas and follow the documented rules
line by line in plain Python, sharing no code with the library.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def visible(name: str, recursive: bool = False) -> bool:
    if recursive:
        return not any(p.startswith(("_", ".")) for p in name.split("/"))
    return "/" not in name and not name.startswith(("_", "."))


def records(data_dir: str, recursive: bool = False, sources=None):
    """(file_id, line_no, input_dir, source, arrived_at, bytes, text) per visible line."""
    listing = load(data_dir, "input_files")
    lines = load(data_dir, "file_lines")
    files = {}
    for r in listing.itertuples(index=False):
        if visible(r.name, recursive) and (sources is None or r.source in sources):
            files[r.file_id] = r
    out = []
    for fid, no, val in zip(lines["file_id"], lines["line_no"], lines["value"]):
        f = files.get(fid)
        if f is None:
            continue
        enc = "gbk" if f.encoding.upper() == "GBK" else "utf-8"
        out.append((fid, no, f.input_dir, f.source, f.arrived_at, val.encode(enc), val))
    return out


def merge_dedup_per_dir(data_dir: str, recursive: bool = False) -> set:
    return {(d, b) for _, _, d, _, _, b, _ in records(data_dir, recursive)}


def duplicate_groups(data_dir: str) -> dict:
    copies, files, srcs = Counter(), defaultdict(set), defaultdict(set)
    for fid, _, _, src, _, b, _ in records(data_dir):
        copies[b] += 1
        files[b].add(fid)
        if src is not None:
            srcs[b].add(src)
    return {b: (n, len(files[b]), len(srcs[b])) for b, n in copies.items() if n > 1}


def input_file_manifest(data_dir: str) -> dict:
    listing = load(data_dir, "input_files")
    lines = load(data_dir, "file_lines").sort_values(["file_id", "line_no"])
    by_file = defaultdict(list)
    for fid, val in zip(lines["file_id"], lines["value"]):
        by_file[fid].append(val)
    term = {"LF": b"\n", "CRLF": b"\r\n", "CR": b"\r"}
    out = {}
    for r in listing.itertuples(index=False):
        vals = by_file.get(r.file_id, [])
        enc = "gbk" if r.encoding.upper() == "GBK" else "utf-8"
        body = term[r.line_end].join(v.encode(enc) for v in vals)
        if vals and r.final_newline:
            body += term[r.line_end]
        if r.bom:
            body = b"\xef\xbb\xbf" + body
        status = ("skipped_subdir" if "/" in r.name else
                  "skipped_hidden" if r.name.startswith(("_", ".")) else "read")
        out[r.file_id] = (r.input_dir, r.name, status, len(vals), len(body))
    return out


def file_bytes(data_dir: str) -> dict:
    """file_id -> (input_dir, name, exact bytes of the file)."""
    listing = load(data_dir, "input_files")
    lines = load(data_dir, "file_lines").sort_values(["file_id", "line_no"])
    by_file = defaultdict(list)
    for fid, val in zip(lines["file_id"], lines["value"]):
        by_file[fid].append(val)
    term = {"LF": b"\n", "CRLF": b"\r\n", "CR": b"\r"}
    out = {}
    for r in listing.itertuples(index=False):
        vals = by_file.get(r.file_id, [])
        enc = "gbk" if r.encoding.upper() == "GBK" else "utf-8"
        body = term[r.line_end].join(v.encode(enc) for v in vals)
        if vals and r.final_newline:
            body += term[r.line_end]
        if r.bom:
            body = b"\xef\xbb\xbf" + body
        out[r.file_id] = (r.input_dir, r.name, body)
    return out


def plain_double(x) -> str:
    if x != x:
        return "NaN"
    t = format(Decimal(repr(float(x))), "f")
    return t if "." in t else t + ".0"


def escape(s: str) -> str:
    return s.replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")


def export_line(row: dict) -> str:
    """A table row (pyarrow ``to_pylist`` form) printed as one export line."""
    def f(v, kind):
        if v is None:
            return "\\N"
        if kind == "double":
            return plain_double(v)
        if kind == "text":
            return escape(v)
        if kind == "decimal":
            return f"{v:.2f}"
        if kind == "date":
            return v.isoformat()
        if kind == "ts":
            return v.strftime("%Y-%m-%d %H:%M:%S.%f")
        return str(v)
    kinds = [("rec_id", "int"), ("name", "text"), ("amount", "decimal"), ("ratio", "double"),
             ("booked_on", "date"), ("updated_at", "ts"), ("note", "text")]
    return "\t".join(f(row[c], k) for c, k in kinds)


def table_rows(data_dir: str, name: str):
    """Rows as dicts with Python values; NULLs are None (NaN stays NaN)."""
    import pyarrow.parquet as pq
    t = pq.read_table(f"{data_dir}/{name}.parquet")
    return t.to_pylist()


WHITE_SPACE = "".join(chr(c) for c in (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x0020, 0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008,
    0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))


def normalize(s: str) -> str:
    return unicodedata.normalize("NFC", s).casefold().strip(WHITE_SPACE)


HEADER = "rec_id\tname\tamount\tratio\tbooked_on\tupdated_at\tnote"


def unescape(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c == "\\" and i + 1 < len(s) and s[i + 1] in "\\tnr":
            out.append({"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}[s[i + 1]])
            i += 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def parse_line(line: str):
    """Typed fields of an exported line, or None when it is malformed."""
    import datetime as dt
    import re
    f = line.split("\t")
    if len(f) != 7:
        return None

    def typed(v, kind):
        if v == "\\N":
            return None, True
        try:
            if kind == "int":
                if not re.fullmatch(r"-?[0-9]+", v) or not -2**63 <= int(v) < 2**63:
                    return None, False
                return int(v), True
            if kind == "dec":
                if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v) or abs(Decimal(v)) >= Decimal(10) ** 16:
                    return None, False
                return Decimal(v).quantize(Decimal("0.01")), True
            if kind == "dbl":
                if not re.fullmatch(r"NaN|-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", v):
                    return None, False
                return float(v), True
            if kind == "date":
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    return None, False
                return dt.date.fromisoformat(v), True
            if kind == "ts":
                m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?", v)
                if not m:
                    return None, False
                base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
                frac = (m.group(2) or ".")[1:].ljust(6, "0")
                return base.replace(microsecond=int(frac)), True
            return unescape(v), True
        except ValueError:
            return None, False

    kinds = ["int", "text", "dec", "dbl", "date", "ts", "text"]
    vals = []
    for v, k in zip(f, kinds):
        x, ok = typed(v, k)
        if not ok:
            return None
        vals.append(x)
    return tuple(vals)
