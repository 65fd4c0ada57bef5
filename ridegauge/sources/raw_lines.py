"""Decode raw CSV lines into layout records, with a quarantine.

Input is a table of raw file lines ``(src_file, line_no, line)``. Decoding is
row-local, built from Spark regular expressions, so it runs as one narrow,
code-generated projection over the lines with no shuffle; it works the same
on a batch table and on a stream of landing files.

Rules:

* Cleaning: drop one trailing carriage return; on line 1 drop a leading
  byte-order mark (U+FEFF).
* Layout: a file whose path starts with a layout's ``path_prefix`` is in that
  layout; the layout's header is its field names joined by commas.
* Fields split on commas. A field that opens with a double quote is quoted:
  it ends at the next quote not followed by another quote, a doubled quote
  stands for one quote, and a comma or the end of the line must follow the
  closing quote. Any other field is taken as written, quotes included.
  Empty values are NULL.
* A line is ``blank`` when empty after cleaning, ``header`` when equal to its
  layout's header (anywhere in the file), ``malformed`` when a quoted field
  never closes or its close is followed by something else. Every other line
  is a record; short lines pad with NULL and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.sources.layouts import CAB_LAYOUT, GREEN_LAYOUT, TYPED_COLUMNS, Layout

# One CSV field: a quoted field with doubled quotes inside, or an unquoted
# field that does not open with a quote, or nothing. Possessive quantifiers
# keep matching linear on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
# A whole well-formed line: fields separated by commas, nothing left over.
WELL_FORMED_RE = r"\A" + _FIELD + r"(?:," + _FIELD + r")*+\z"
# Each field with the comma before it; the line is given a leading comma so
# every match is non-empty and matches tile the line.
FIELD_RE = r"," + "(" + _FIELD + ")"

# Byte-order mark some exporters put at the start of a file.
BOM_RE = r"\A\uFEFF"


def clean_line(line: Column, line_no: Column) -> Column:
    """Line text without one trailing CR, and without a BOM on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, BOM_RE, "")).otherwise(no_cr)


def decode_fields(clean: Column) -> Column:
    """ARRAY<STRING> of decoded field values of a well-formed line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(FIELD_RE), 1)

    def decode(f: Column) -> Column:
        unquoted = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        value = F.when(f.startswith('"'), unquoted).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, decode)


def layout_of(src_file: Column, layouts: Sequence[Layout]) -> Column:
    """Source label of the layout whose path prefix the file path starts with."""
    expr = None
    for lay in layouts:
        cond = src_file.startswith(lay.path_prefix)
        expr = F.when(cond, lay.source) if expr is None else expr.when(cond, lay.source)
    return expr


def header_of(source: Column, layouts: Sequence[Layout]) -> Column:
    expr = None
    for lay in layouts:
        cond = source == lay.source
        expr = F.when(cond, lay.header) if expr is None else expr.when(cond, lay.header)
    return expr


DEFAULT_LAYOUTS = (CAB_LAYOUT, GREEN_LAYOUT)


def classify(lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Every line with its layout, cleaned text and verdict.

    Adds ``source``, ``clean`` and ``reason`` (``blank``, ``header``,
    ``malformed`` or NULL for a record). Lines of files in no known layout
    get a NULL source and are left to the caller. Raw lines are separated by
    commas; ``csv_files`` reads files with other separators.
    """
    if any(lay.separator != "," for lay in layouts):
        raise ValueError("raw lines must be separated by commas")
    clean = clean_line(F.col("line"), F.col("line_no"))
    source = layout_of(F.col("src_file"), layouts)
    t = lines.select("src_file", "line_no", "line", source.alias("source"), clean.alias("clean"))
    reason = (F.when(F.col("clean") == "", "blank")
              .when(F.col("clean") == header_of(F.col("source"), layouts), "header")
              .when(~F.col("clean").rlike(WELL_FORMED_RE), "malformed"))
    return t.withColumn("reason", reason)


FIELDS = "_fields"


def with_fields(df: DataFrame, clean: str = "clean") -> DataFrame:
    """``df`` with the decoded field array of its ``clean`` line as ``_fields``.

    The array is its own projection, and every later read of a field takes
    it from there. Catalyst keeps such a projection when its value is read
    more than once and is not cheap, so a line is decoded once however many
    fields are read from it.
    """
    return df.withColumn(FIELDS, decode_fields(F.col(clean)))


def decode_csv_lines(lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Decoded fields of every non-empty, well-formed line, headers included."""
    c = classify(lines, layouts)
    c = c.where((F.col("clean") != "") & F.col("clean").rlike(WELL_FORMED_RE))
    fields = F.col(FIELDS)
    return with_fields(c).select("src_file", "line_no", fields.alias("fields"),
                                 F.size(fields).cast("int").alias("n_fields"))


def header_lines(lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Every header line, the first of each file and repeats inside files."""
    c = classify(lines, layouts).where(F.col("reason") == "header")
    return c.select("src_file", "line_no", (F.col("line_no") == 1).alias("is_first"))


def rejected_lines(lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """The quarantine: blank, header and malformed lines with their reason."""
    c = classify(lines, layouts).where(F.col("reason").isNotNull())
    return c.select("src_file", "line_no", "reason", "line")


def records(classified: DataFrame, layout: Layout) -> DataFrame:
    """Record lines of one layout as text columns named by the layout."""
    c = classified.where((F.col("source") == layout.source) & F.col("reason").isNull())
    fields = F.col(FIELDS)
    return with_fields(c).select("src_file", "line_no", *[
        F.get(fields, i).alias(name) for i, name in enumerate(layout.fields)
    ])


def scan_layout_files(lines: DataFrame, layout: Layout,
                      layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Records of the files of one layout, every header and junk line dropped."""
    return records(classify(lines, layouts), layout)


def scan_cab_files(lines: DataFrame) -> DataFrame:
    """Layout-A records from raw lines."""
    return scan_layout_files(lines, CAB_LAYOUT)


def scan_green_files(lines: DataFrame) -> DataFrame:
    """Layout-B records from raw lines."""
    return scan_layout_files(lines, GREEN_LAYOUT)


def _typed_columns(layouts: Sequence[Layout]) -> list[tuple[str, Column]]:
    """Typed trip columns of a classified line, each a CASE over its layout.

    A line is decoded once (the ``_fields`` column of ``with_fields``); every
    layout reads its fields by position from that array.
    """
    fields = F.col(FIELDS)
    per_layout = {
        lay.source: lay.typed_columns(lambda name, lay=lay: F.get(fields, lay.fields.index(name)))
        for lay in layouts
    }
    out = []
    for name in ("ride_id",) + TYPED_COLUMNS[3:]:
        expr = None
        for src, cols in per_layout.items():
            cond = F.col("source") == src
            expr = F.when(cond, cols[name]) if expr is None else expr.when(cond, cols[name])
        out.append((name, expr))
    return out


def typed_records(lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Record lines of every layout as typed trip rows keyed by (src_file, line_no).

    One pass over the lines whatever the number of layouts.
    """
    classified = classify(lines, layouts).where(
        F.col("source").isNotNull() & F.col("reason").isNull())
    return with_fields(classified).select("src_file", "line_no", "source",
                             *[c.alias(n) for n, c in _typed_columns(layouts)])


def triage(lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Every line, typed or quarantined, in one pass.

    ``status`` is ``record``, the rejection reason, or ``unknown`` for all lines
    of a file in no known layout. Records carry the typed
    trip columns and no raw text; rejected lines carry only the raw ``line``.
    Writing this one table partitioned by status stores the trip table and
    the quarantine with a single scan of the input.
    """
    unknown = F.when(F.col("source").isNull(), "unknown").otherwise(F.col("reason"))
    classified = classify(lines, layouts).withColumn("reason", unknown)
    is_record = F.col("reason").isNull()
    decoded = classified.withColumn(
        FIELDS, F.when(is_record, decode_fields(F.col("clean"))))
    return decoded.select(
        "src_file", "line_no", "source",
        *[F.when(is_record, c).alias(n) for n, c in _typed_columns(layouts)],
        F.when(~is_record, F.col("line")).alias("line"),
        F.coalesce(F.col("reason"), F.lit("record")).alias("status"),
    )
