"""Landing raw pipe-separated clinical files as typed tables.

The raw files arrive as one row per physical line: ``file_name, line_no, line``. Line 1 of
each file is its header. A file's table is its base name without '.txt'; several delivery
folders may hold files of the same table, which stack by column name.

Fields are split on '|' outside double quotes with one Java regular expression evaluated in
the JVM (no Python per line): a field starting with '"' runs to the next lone '"', and '""'
inside it is a literal quote. An empty field or exactly ``NA`` is NULL; all other text is kept
unchanged. Data lines whose field count differs from their header go to quarantine.

Only headers (one row per file) are brought to the driver, to learn each table's columns;
all data stays distributed. Each data line finds its header in a broadcast table of one row per
file, so the lines of a large file stay spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# One field: a quoted field (with doubled quotes inside, and whatever stands between its closing
# quote and the next '|') or a run of non-'|' characters, starting at the line start or right after a '|'. Possessive quantifiers keep matching
# linear and stack-safe on fields tens of kilobytes long.
FIELD_PATTERN = r'(?<=^|\|)("(?:[^"]++|"")*+"[^|]*+|[^|]*+)'


def split_fields(line: Column) -> Column:
    """Raw fields of a line, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquote a raw field and map empty text and 'NA' to NULL.

    A raw field that starts and ends with '"' is a quoted field; its doubled quotes become single
    quotes. One with text after its closing quote is kept as it stands. The
    NULL test looks at the raw text, so the unquoted value is built once.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    text = F.when(quoted, F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')).otherwise(raw)
    return F.when(raw.isin("", "NA", '""', '"NA"'), F.lit(None).cast("string")).otherwise(text)


def table_name_of(file_name: Column) -> Column:
    """Base name without the '.txt' extension."""
    return F.regexp_extract(file_name, r"([^/]+?)(\.txt)?$", 1)


class DuplicateHeaderError(ValueError):
    """A file's header names the same field twice."""


@dataclass
class LandedFiles:
    """Raw lines of a set of pipe files with their headers; tables are parsed on demand."""

    raw_lines: DataFrame  # file_name, line_no, line
    headers: DataFrame  # file_name, table_name, header (array<string>), n_header_fields
    header_rows: list  # collected headers: small, one per file

    def files_of(self, table: str) -> list[str]:
        return sorted(r.file_name for r in self.header_rows if r.table_name == table)

    def parsed(self, files: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
        """Data lines split into fields, with their file's header:
        ``file_name, table_name, line_no, fields, n_fields, n_header_fields, header, idx``.

        With ``files``, only those files' lines are read and parsed (the filter reaches the
        Parquet scan, so other tables' lines are never split). With ``columns``, ``idx``
        holds each column's 1-based position in the line's own header (0 when absent),
        worked out once per file on the driver."""
        lines = self.raw_lines if files is None else self.raw_lines.where(F.col("file_name").isin(files))
        data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line", split_fields(F.col("line")).alias("fields"))
        # Every field of a line is unquoted once, into an array the columns index into, so a
        # column is a small lookup however many times later filters mention it.
        data = data.withColumn("vals", F.transform("fields", field_value))
        # The headers are already on the driver (one row per file), so the lines are not scanned
        # again for them. They are broadcast, as a shuffle by file would give each file to one task.
        chosen = None if files is None else set(files)
        wanted = [r for r in self.header_rows if chosen is None or r.file_name in chosen]

        table_columns = {name: self.columns(name) for name in {r.table_name for r in wanted}} if columns is None else {}

        def positions(r) -> list[int]:
            # Without explicit columns, each file gets positions for its own table's columns.
            cols = columns if columns is not None else table_columns[r.table_name]
            return [list(r.header).index(c) + 1 if c in r.header else 0 for c in cols]

        header_side = self.raw_lines.sparkSession.createDataFrame(
            [(r.file_name, r.table_name, list(r.header), r.n_header_fields, positions(r)) for r in wanted],
            "file_name string, table_name string, header array<string>, n_header_fields int, idx array<int>",
        )
        return data.join(F.broadcast(header_side), "file_name", "inner").select(
            "file_name",
            "table_name",
            "line_no",
            "line",
            "fields",
            F.size("fields").cast("int").alias("n_fields"),
            "n_header_fields",
            "header",
            "idx",
            "vals",
        )

    @property
    def lines(self) -> DataFrame:
        return self.parsed()

    def catalog(self) -> DataFrame:
        """``table_name, column_name, ordinal``: each table's columns in landing order.

        Positions come from the table's first file by name; names only later files have
        follow, in order of first appearance."""
        exploded = self.headers.select("table_name", "file_name", F.posexplode("header").alias("pos", "column_name"))
        first = exploded.groupBy("table_name", "column_name").agg(F.min(F.struct("file_name", "pos")).alias("first"))
        w = Window.partitionBy("table_name").orderBy(F.col("first.file_name"), F.col("first.pos"))
        return first.select("table_name", "column_name", F.row_number().over(w).cast("int").alias("ordinal"))

    def table_names(self) -> list[str]:
        return sorted({r.table_name for r in self.header_rows})

    def columns(self, table: str) -> list[str]:
        """The table's columns in catalog order, from the collected headers."""
        seen: list[str] = []
        for r in sorted((r for r in self.header_rows if r.table_name == table), key=lambda r: r.file_name):
            for name in r.header:
                if name not in seen:
                    seen.append(name)
        return seen

    def n_files(self, table: str) -> int:
        return len(self.files_of(table))

    def quarantine(self, *more: str) -> DataFrame:
        """``file_name, line_no, n_fields, n_header_fields`` of lines that do not fit their header;
        ``more`` may name the ``line`` itself."""
        return self.lines.where(F.col("n_fields") != F.col("n_header_fields")).select(
            "file_name", "line_no", "n_fields", "n_header_fields", *more
        )

    def fields(self) -> DataFrame:
        """``table_name, column_name, value`` of every field of every accepted line, in one pass over
        all tables.

        A line also has a row without a column name, whose value is never NULL, and each column of
        a table one with a NULL value. Counts of values by column thus name every column, and the
        rows without a name give the table's number of lines.
        """
        accepted = self.parsed(columns=[]).where(F.col("n_fields") == F.col("n_header_fields"))
        names = F.concat("header", F.array(F.lit(None).cast("string"))).alias("column_name")
        values = F.concat("vals", F.array(F.lit(""))).alias("value")
        held = accepted.select("table_name", names, values).select("table_name", F.inline(F.arrays_zip("column_name", "value")))
        columns = [(name, column, None) for name in self.table_names() for column in [None, *self.columns(name)]]
        return held.unionByName(self.raw_lines.sparkSession.createDataFrame(columns, "table_name string, column_name string, value string"))

    def table(self, table: str) -> DataFrame:
        """One landed table: every column as text, stacked by name across files. Each column
        picks its value by the position of its name in the line's own header (absent names
        give NULL)."""
        names = self.columns(table)
        rows = self.parsed(self.files_of(table), names).where(F.col("n_fields") == F.col("n_header_fields"))
        return rows.select(
            *[
                F.when(F.col("idx")[i] > 0, F.element_at(F.col("vals"), F.greatest(F.col("idx")[i], F.lit(1)))).alias(name)
                for i, name in enumerate(names)
            ]
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.table_names()}

    def stage(self, path: str) -> dict[str, DataFrame]:
        """Write each table with its own columns, and return the tables as read from there. Whoever
        needs two columns then reads two."""
        for name in self.table_names():
            self.table(name).write.parquet(f"{path}/{name}")
        return {name: self.raw_lines.sparkSession.read.parquet(f"{path}/{name}") for name in self.table_names()}


def land_lines(lines: DataFrame, name_filter: str | None = None) -> LandedFiles:
    """Read the headers of raw pipe-file lines (optionally only files whose name contains
    ``name_filter``); tables are parsed lazily from the returned object.

    Raises ``DuplicateHeaderError`` when a header names a field twice.
    """
    if name_filter is not None:
        lines = lines.where(F.col("file_name").contains(name_filter))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        table_name_of(F.col("file_name")).alias("table_name"),
        F.split(F.col("line"), r"\|", -1).alias("header"),
    ).withColumn("n_header_fields", F.size("header").cast("int"))
    header_rows = headers.collect()
    for r in header_rows:
        if len(set(r.header)) != len(r.header):
            dup = sorted({h for h in r.header if r.header.count(h) > 1})
            raise DuplicateHeaderError(f"{r.file_name}: header repeats {dup}")
    return LandedFiles(lines, headers, header_rows)
