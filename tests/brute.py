"""Plain-Python versions of line parsing and graph clustering, used as brute-force
references for the distributed jobs."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def split_quoted(line: str, sep: str) -> list[str]:
    """Split on ``sep`` outside double-quoted fields; quotes are kept on the raw field."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    break
                j += 1
            if j < n:  # a closed quoted field, with any text between the closing quote and sep
                k = line.find(sep, j + 1)
                fields.append(line[i:] if k == -1 else line[i:k])
                if k == -1:
                    return fields
                i = k + 1
                continue
        k = line.find(sep, i)
        if k == -1:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def unquote(raw: str) -> str:
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        return raw[1:-1].replace('""', '"')
    return raw


def pipe_value(raw: str):
    v = unquote(raw)
    return None if v in ("", "NA") else v


def table_of(file_name: str) -> str:
    base = file_name.rsplit("/", 1)[-1]
    return base[:-4] if base.endswith(".txt") else base


def land(lines: list[dict], tag: str | None = None):
    """Return (tables, quarantine): tables maps name -> (columns, rows as dicts)."""
    by_file = defaultdict(list)
    for r in lines:
        if tag is None or tag in r["file_name"]:
            by_file[r["file_name"]].append(r)
    headers = {}
    for f, rows in by_file.items():
        for r in rows:
            if r["line_no"] == 1:
                headers[f] = r["line"].split("|")
    columns = defaultdict(list)
    for f in sorted(headers):
        for c in headers[f]:
            if c not in columns[table_of(f)]:
                columns[table_of(f)].append(c)
    tables = {t: (cols, []) for t, cols in columns.items()}
    quarantine = []
    for f, rows in by_file.items():
        if f not in headers:
            continue
        h = headers[f]
        for r in rows:
            if r["line_no"] <= 1:
                continue
            raw = split_quoted(r["line"], "|")
            if len(raw) != len(h):
                quarantine.append((f, r["line_no"], len(raw), len(h)))
                continue
            values = dict(zip(h, (pipe_value(x) for x in raw)))
            tables[table_of(f)][1].append({c: values.get(c) for c in columns[table_of(f)]})
    return tables, quarantine


def components(edges: list[tuple[str, str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    return {x: find(x) for x in parent}
