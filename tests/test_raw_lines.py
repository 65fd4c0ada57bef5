"""Raw-line decoding, header and quarantine rules on lines built here.

The lines are made up for these tests, including deliberately broken ones
(unterminated quotes, junk after a closing quote, stray carriage returns).
"""

from __future__ import annotations

from ridegauge.sources import raw_lines
from ridegauge.sources.layouts import CAB_LAYOUT, GREEN_LAYOUT

CAB_HEADER = CAB_LAYOUT.header
GREEN_HEADER = GREEN_LAYOUT.header


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")


def test_field_decoding(spark):
    rows = [
        ("cab/2016-01/f.csv", 2, 'a,"b,c",,"d""e",f"g'),
        ("cab/2016-01/f.csv", 3, ',x'),
        ("cab/2016-01/f.csv", 4, 'a,'),
        ("cab/2016-01/f.csv", 5, '""," spaced ",x'),
        ("cab/2016-01/f.csv", 6, ' "q" ,z'),
    ]
    got = {r.line_no: list(r.fields) for r in raw_lines.decode_csv_lines(lines_df(spark, rows)).collect()}
    assert got == {
        2: ["a", "b,c", None, 'd"e', 'f"g'],
        3: [None, "x"],
        4: ["a", None],
        5: [None, " spaced ", "x"],
        6: [' "q" ', "z"],
    }


def test_line_verdicts(spark):
    rows = [
        ("cab/2016-01/f.csv", 1, CAB_HEADER + "\r"),
        ("cab/2016-01/f.csv", 2, "x,2016-01-01 00:00:00\r"),
        ("cab/2016-01/f.csv", 3, ""),
        ("cab/2016-01/f.csv", 4, "\r"),
        ("cab/2016-01/f.csv", 5, CAB_HEADER),
        ("cab/2016-01/f.csv", 6, 'x,"open'),
        ("cab/2016-01/f.csv", 7, 'x,"closed"junk,y'),
        ("cab/2016-01/f.csv", 8, "short"),
        ("green/2016/g.csv", 1, "﻿" + GREEN_HEADER),
        ("green/2016/g.csv", 2, "﻿" + GREEN_HEADER),
        ("green/2016/g.csv", 3, CAB_HEADER),
        ("green/2016/g.csv", 4, "x\r\r"),
    ]
    df = lines_df(spark, rows)
    rejected = {(r.src_file[:3], r.line_no): r.reason for r in raw_lines.rejected_lines(df).collect()}
    assert rejected == {
        ("cab", 1): "header", ("cab", 3): "blank", ("cab", 4): "blank", ("cab", 5): "header",
        ("cab", 6): "malformed", ("cab", 7): "malformed", ("gre", 1): "header",
    }
    headers = {(r.src_file[:3], r.line_no, r.is_first) for r in raw_lines.header_lines(df).collect()}
    assert headers == {("cab", 1, True), ("cab", 5, False), ("gre", 1, True)}
    cab = {r.line_no: r for r in raw_lines.scan_cab_files(df).collect()}
    assert sorted(cab) == [2, 8]
    assert cab[2].start_time == "2016-01-01 00:00:00" and cab[2].taxi_id is None
    assert cab[8].ride_id == "short" and cab[8].start_time is None
    green = {r.line_no: r for r in raw_lines.scan_green_files(df).collect()}
    # A BOM is dropped only on line 1; one trailing CR is dropped per line.
    assert sorted(green) == [2, 3, 4]
    assert green[2].vendor == "﻿vendor" and green[4].vendor == "x\r"


def test_every_line_lands_once(spark):
    rows = [("cab/2016-01/f.csv", i, t) for i, t in enumerate(
        [CAB_HEADER, "a,b", "", 'x,"y', CAB_HEADER, "p,q,r"], start=1)]
    df = lines_df(spark, rows)
    typed = raw_lines.typed_records(df).count()
    rejected = raw_lines.rejected_lines(df).count()
    assert typed + rejected == len(rows)
    triaged = {r.line_no: r.status for r in raw_lines.triage(df).collect()}
    assert triaged == {1: "header", 2: "record", 3: "blank", 4: "malformed", 5: "header", 6: "record"}


def test_long_quoted_field_decodes(spark):
    text = "ü" * 20000
    rows = [("cab/2016-01/f.csv", 2, 'a,b,"' + text + '"')]
    fields = raw_lines.decode_csv_lines(lines_df(spark, rows)).first().fields
    assert fields[2] == text
