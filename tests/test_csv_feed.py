"""CSV feed parsing against a plain-Python line parser, on made-up and stored lines."""

import csv
import os

import duckdb
import pytest

from lotline.plans.ingest import csv_ingest_audit, ingest_listing_csv
from lotline.sources.csv_feed import LISTING_CSV_HEADER, classify_csv_lines, parse_csv_lines
from lotline.sources.tables import LayerStore

N = len(LISTING_CSV_HEADER)


def python_csv_parse(file_lines):
    """Brute-force reading of one file's lines by the feed rules, with Python's csv module per line."""
    rows, kinds = [], []
    for no, line in file_lines:
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        unclosed = text.count('"') % 2 == 1
        fields = next(csv.reader([text])) if text else [""]
        if no == 1 or (not unclosed and len(fields) == N and [f.strip() for f in fields] == LISTING_CSV_HEADER):
            kinds.append("header")
        elif text == "":
            kinds.append("blank")
        elif not unclosed and len(fields) == N:
            kinds.append("data")
            rows.append((no, [f if f != "" else None for f in fields]))
        else:
            kinds.append("rejected")
    return rows, kinds


def _typed(v, kind):
    import re

    if v is None:
        return None
    if kind in ("bigint", "int"):
        return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None
    if kind == "double":
        if v == "NaN":
            return "NaN"
        return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None
    return v


TYPES = ["bigint", "int"] + ["string"] * 9 + ["double", "string", "string", "string", "string", "double"]


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


# Made-up feed lines covering the dirty shapes the feed is known to have.
MADE_UP = [
    (1, "\ufeffListing Id, Year ,Make,Model,Kilometres,Body Type,Engine,Transmission,Drivetrain,"
        "Exterior Colour,Interior Colour,Passengers,Doors,Fuel Type,City,Highway,Price\r"),
    (2, '7,2020,Nørvik,"Série 4","53,052 km",SUV,"2.0L I-4, ""Turbo""",Automatic,AWD,Blanc Glacé,,NaN,4,Gas,'
        '9.0L - 9.5L/100km,7.1L/100km,"$31,988"'),
    (3, "8,2019,Make,M,1 km,Sedan,V6,CVT,FWD,Red,Black,5,4 Door,Gas,,,call for price\r"),
    (4, ""),
    (5, "\r"),
    (6, "9,2019,Make,M,1 km,Sedan,V6,CVT,FWD,Red,Black,5,4,Gas,,,12000,extra"),
    (7, '10,2019,Make,"M,1 km,Sedan'),
    (8, " Listing Id ,Year,Make,Model,Kilometres,Body Type,Engine,Transmission,Drivetrain,"
        "Exterior Colour,Interior Colour,Passengers,Doors,Fuel Type,City,Highway,Price"),
    (9, "11,2021, padded ,M,,SUV,,,,,,7,,,,,25000.5"),
]


def test_made_up_lines_follow_the_rules(spark):
    lines = spark.createDataFrame([("f.csv", n, t) for n, t in MADE_UP], "file_name string, line_no long, line string")
    got = {r.line_no: r.kind for r in classify_csv_lines(lines).collect()}
    _, kinds = python_csv_parse(MADE_UP)
    assert [got[n] for n, _ in MADE_UP] == kinds
    rows = {r.line_no: r for r in parse_csv_lines(lines).collect()}
    assert set(rows) == {2, 3, 9}
    assert rows[2].Model == "Série 4" and rows[2].Kilometres == "53,052 km"
    assert rows[2].Engine == '2.0L I-4, "Turbo"' and rows[2].Price is None
    assert rows[2].Interior_Colour is None and rows[2].Passengers != rows[2].Passengers
    assert rows[3].Price is None and rows[9].Make == " padded " and rows[9].Price == 25000.5


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stored_lines_match_python_csv_parser(spark, data_root, which):
    d = os.path.join(data_root, which)
    con = duckdb.connect()
    all_lines = con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{d}/listing_csv_lines.parquet') "
                            "ORDER BY file_name, line_no").fetchall()
    want, audit = {}, {}
    by_file = {}
    for f, no, line in all_lines:
        by_file.setdefault(f, []).append((no, line))
    for f, lines in by_file.items():
        rows, kinds = python_csv_parse(lines)
        for no, fields in rows:
            want[(f, no)] = tuple(_typed(v, t) for v, t in zip(fields, TYPES))
        audit[f] = (len(lines), kinds.count("header"), kinds.count("blank"), kinds.count("data"),
                    kinds.count("rejected"))
    store = LayerStore(spark, os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "csv-" + which))
    got = {(r.source_file, r.line_no): tuple(_norm(v) for v in list(r)[2:])
           for r in ingest_listing_csv(spark, d, store).collect()}
    assert got == want
    got_audit = {r.file_name: tuple(r)[1:] for r in csv_ingest_audit(spark, d).collect()}
    assert got_audit == audit
    rejected = store.read("listing_csv_rejects").count()
    assert rejected == sum(a[4] for a in audit.values())


def test_csv_files_round_trip_with_padded_headers(spark, tmp_path):
    from lotline.sources.csv_feed import read_csv_files

    # Made-up listing rows; header names carry spaces that reading must normalise.
    rows = [(1, " Nørvik ", "53,052 km", 31988.0), (2, "Corvane", None, float("nan")), (3, "", "0 km", None)]
    df = spark.createDataFrame(rows, "`Listing Id` long, ` Make ` string, `Kilometres` string, `Price` double")
    out = str(tmp_path / "feed")
    df.coalesce(1).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(out)
    back = read_csv_files(spark, out, "`Listing Id` long, ` Make ` string, Kilometres string, Price double")
    assert back.columns == ["Listing_Id", "Make", "Kilometres", "Price", "source_file"]
    got = {r.Listing_Id: r for r in back.collect()}
    assert got[1].Make == " Nørvik " and got[1].Kilometres == "53,052 km" and got[1].Price == 31988.0
    assert got[2].Price != got[2].Price and got[3].Price is None
    assert all(r.source_file.endswith(".csv") for r in got.values())
