"""Raw file readers feed the parsers the same rows as the line tables."""

from __future__ import annotations

from pyspark.sql import types as T

from tessera.sources import files
from tessera.sources.flights import parse_flight_lines
from tessera.sources.titles import parse_title_lines


def test_title_file_keeps_whole_lines_in_latin1(spark, tmp_path):
    # Invented title lines, one with commas, quotes and outer spaces, written in ISO-8859-1.
    text = '1,1999,Harbor Lights\n3,NULL,Salt, Smoke and "Rain" \n7,2001,Café  \n'
    p = tmp_path / "titles.txt"
    p.write_bytes(text.encode("latin-1"))
    got = {r.movie_id: (r.release_year, r.title) for r in parse_title_lines(files.scan_title_file(spark, str(p), "ISO-8859-1")).collect()}
    assert got == {1: (1999, "Harbor Lights"), 3: (None, 'Salt, Smoke and "Rain" '), 7: (2001, "Café  ")}


def test_flight_files_carry_file_names(spark, tmp_path):
    # Invented flight records: 50 fields with quoted city names holding commas.
    fields = ["2007", "2", "6", "1", "5", "2007-06-01", '"ZR"', "1", '"ZR"', '"N1"', '"1"', '"ORD"',
              '"Town, ST"', '"ST"', '"1"', '"State"', "1", '"ATL"', '"City, GA"', '"GA"', '"1"', '"Georgia"',
              "1", '"0700"', '"0705"', "5.00", "5.00", "0.00", "0", '"0700-0759"', "1", '"0710"', '"0950"',
              "1", '"1000"', '"1010"', "10.00", "10.00", "0.00", "0", '"1000-1059"', "0.00", "", "0.00",
              "1.00", "1.00", "1.00", "1.00", "100.00", ""]
    header = ",".join(f"F{i}" for i in range(50))
    p = tmp_path / "ontime_2007_06_000.csv"
    p.write_text(header + "\n" + ",".join(fields) + "\n")
    rows = parse_flight_lines(files.scan_flight_files(spark, str(p))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.origin, r.dest, r.dep_time, r.arr_time, r.arr_delay, r.cancelled, r.diverted, r.source_file) == (
        "ORD", "ATL", 705, 1010, 10.0, False, False, "ontime_2007_06_000.csv")


def test_scan_csv_and_lines(spark, tmp_path):
    p = tmp_path / "r.csv"
    p.write_text('1,10,5,2004-01-05\n2,"1x",3,\n')
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("user_id", T.StringType()),
                           T.StructField("rating", T.IntegerType()), T.StructField("rated_on", T.DateType())])
    got = [tuple(r) for r in files.scan_csv(spark, str(p), schema).orderBy("movie_id").collect()]
    assert got[0][:3] == (1, "10", 5) and got[1][:3] == (2, "1x", 3) and got[1][3] is None
    assert files.scan_lines(spark, str(p)).count() == 2
