"""Report CSV dialect and the allowlist file reader."""

import datetime
import glob
import os
from decimal import Decimal

from commitwatch.schemas import FLAG_HEADER, FLAG_SCHEMA, OVERRIDE_HEADER, OVERRIDE_SCHEMA
from commitwatch.sources.csv import read_allowlist_csv, read_report_csv, write_report_csv

TS = datetime.datetime(2025, 1, 31, 8, 5, 9, 120000)

# Made-up comments covering the characters the dialect must carry through.
COMMENTS = ["plain", " lead and trail ", "a,b", 'say "hi"', "tab\there", "two\n\nparagraphs\n",
            "cr\rline", "", None, "#hash", "héllo", "\\back"]


def _override_rows():
    return [(f"T_{i}", TS, "Lee", "School, A", "other", [True, False, None][i % 3], f"S{i}", "T",
             comment, "https://example.com/payments?searchTerm=x&page=0&attribute=studentId", None)
            for i, comment in enumerate(COMMENTS)]


def _files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_override_report_format(spark, scratch):
    df = spark.createDataFrame(_override_rows(), OVERRIDE_SCHEMA).coalesce(1)
    path = os.path.join(scratch, "report")
    write_report_csv(df, path, OVERRIDE_HEADER)
    (only,) = _files(path)
    text = open(only, encoding="utf-8").read()
    assert text.startswith(",".join(OVERRIDE_HEADER) + "\n")
    first = text.split("\n")[1]
    assert first == ("T_0,2025-01-31 08:05:09.120000+00:00,Lee,\"School, A\",other,True,S0,T,plain,"
                     "https://example.com/payments?searchTerm=x&page=0&attribute=studentId,")
    assert "\n#hash," not in text and ',#hash,' in text
    assert ',"say ""hi""",' in text and ", lead and trail ," in text and ",tab\there," in text
    assert ",False," in text
    assert all(not os.path.basename(f).startswith(("_", ".")) for f in _files(path))


def test_override_report_round_trip(spark, scratch):
    rows = _override_rows()
    path = os.path.join(scratch, "report")
    write_report_csv(spark.createDataFrame(rows, OVERRIDE_SCHEMA), path, OVERRIDE_HEADER)
    back = sorted(tuple(r) for r in read_report_csv(spark, path, OVERRIDE_SCHEMA).collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert back == want


def test_flag_report_amounts(spark, scratch):
    rows = [("T_u", TS, "A", Decimal("2500.00"), "multi\nline", "l"), ("T_v", None, None, None, None, None),
            ("T_w", TS, "B", Decimal("0.05"), "x", "l")]
    path = os.path.join(scratch, "flags")
    write_report_csv(spark.createDataFrame(rows, FLAG_SCHEMA).coalesce(1), path, FLAG_HEADER)
    text = open(_files(path)[0], encoding="utf-8").read()
    assert ",2500.00," in text and ",0.05," in text and "T_v,,,,," in text
    back = sorted(tuple(r) for r in read_report_csv(spark, path, FLAG_SCHEMA).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_empty_report_has_header(spark, scratch):
    path = os.path.join(scratch, "empty")
    write_report_csv(spark.createDataFrame([], FLAG_SCHEMA), path, FLAG_HEADER)
    texts = [open(f, encoding="utf-8").read() for f in _files(path)]
    assert texts == [",".join(FLAG_HEADER) + "\n"]
    assert read_report_csv(spark, path, FLAG_SCHEMA).count() == 0


def test_allowlist_file(spark, scratch):
    path = os.path.join(scratch, "allowlist.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿Accepted keys\nT1_S1\nT1_S1\nT1_S2 \n\"T1_a,b\"\nT1_S3,second field\n\n"
                "t1_s1\n559518\n\n")
    keys = sorted(r.key for r in read_allowlist_csv(spark, path).collect())
    assert keys == sorted(["﻿Accepted keys", "T1_S1", "T1_S2 ", "T1_a,b", "t1_s1", "559518"])
