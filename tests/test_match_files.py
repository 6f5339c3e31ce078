"""Reading match files in place gives the same facts as the uploads table."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from rallylytics.operators.archive import archive_facts
from rallylytics.operators.facts import crunch_zone
from rallylytics.sources import scout_text as st
from rallylytics.sources.match_files import read_match_files
from test_invented_match import match_text


def test_files_in_a_folder_read_like_uploads(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["&2024-03-14 9001 HAR-SUM(VM).dvw", "&2024-03-15 9002 HAR+SUM 100%2B.dvw"]
    for name, line_end in zip(names, ["\n", "\r\n"]):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(match_text(line_end))
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as out:
        out.write("not a match file\n")
    os.mkdir(os.path.join(folder, "older"))
    with open(os.path.join(folder, "older", names[0]), "w", encoding="utf-8") as out:
        out.write(match_text())
    files = read_match_files(spark, folder)
    assert sorted(r["source_file"] for r in files.collect()) == sorted(names)
    uploads = spark.createDataFrame(
        [(n, datetime(2024, 3, 15), match_text(e)) for n, e in zip(names, ["\n", "\r\n"])],
        "source_file string, modified_at timestamp, value string",
    )
    from_files = archive_facts(st.lines(files), None).drop("modified_at")
    from_uploads = archive_facts(st.lines(uploads), None)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_uploads.collect()))


def test_symmetric_crunch_rule(spark):
    frame = spark.createDataFrame([(4, 18, 22), (-2, 22, 24), (0, 10, 10)], "d int, h int, v int")
    literal = [r[0] for r in frame.select(crunch_zone(F.col("d"), F.col("h"), F.col("v"))).collect()]
    symmetric = [r[0] for r in frame.select(crunch_zone(F.col("d"), F.col("h"), F.col("v"), "symmetric")).collect()]
    assert literal == [True, True, False]
    assert symmetric == [False, True, False]


def test_a_file_of_one_line_end_has_one_empty_line(spark):
    files = spark.createDataFrame(
        [("a", datetime(2024, 3, 15), "\n"), ("b", datetime(2024, 3, 15), "")], "source_file string, modified_at timestamp, value string"
    )
    assert [(r["source_file"], r["line"]) for r in st.lines(files).collect()] == [("a", "")]
