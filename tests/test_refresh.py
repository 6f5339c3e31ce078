"""Facts refreshed in loads equal facts built at once, and untouched dates keep their files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from table_compare import rows_of
from test_invented_match import match_text

from rallylytics.operators.archive import archive_facts
from rallylytics.plans import archive
from rallylytics.plans.refresh import read_refreshed_facts, refresh_archive_facts, refresh_archive_facts_job
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables


def rows(df):
    return rows_of(df.toPandas(), df.columns)


def test_loads_give_the_last_version_of_each_match(spark, sf_medium, tmp_path):
    uploads = tables.scout_files(spark, sf_medium).toPandas().set_index("source_file")["modified_at"]
    facts = archive.build_archive_facts(spark, sf_medium).toPandas()
    versions = facts.dropna(subset=["match_id", "match_date"])[["match_id", "match_date", "source_file"]].drop_duplicates()
    versions["modified_at"] = versions.source_file.map(uploads)
    latest = versions.sort_values(["modified_at", "source_file"]).groupby(["match_id", "match_date"]).source_file.last()
    unknown = facts.match_id.isna() | facts.match_date.isna()
    kept = facts[unknown | facts.source_file.isin(latest)]
    assert rows(refresh_archive_facts_job(spark, sf_medium, f"{tmp_path}/two")) == rows_of(kept, facts.columns)


def test_a_load_touches_only_its_dates(spark, tmp_path):
    # Made-up uploads of the invented match: two days, then a corrected file and a late older one.
    other_day = match_text().replace("03/14/2024", "03/15/2024")
    corrected = match_text().replace("*03SQ=", "*03SQ-")
    files = {"a": (1, match_text()), "b": (2, other_day), "a2": (5, corrected), "a0": (0, match_text())}
    upload = lambda *names: spark.createDataFrame(
        [(n, datetime(2024, 3, 20 + files[n][0]), files[n][1]) for n in names], "source_file string, modified_at timestamp, value string")
    path = tmp_path / "facts"
    written = lambda day: {f.name for f in Path(path, f"match_date=2024-03-{day}").glob("part-*")}
    refresh_archive_facts(upload("a", "b"), None, str(path))
    first = written(14), written(15)
    for load in (["a2"], ["a0"], ["a2", "a0"]):
        refresh_archive_facts(upload(*load), None, str(path))
        assert rows(read_refreshed_facts(spark, str(path))) == rows(archive_facts(st.lines(upload("a2", "b")), None))
    assert written(14) != first[0] and written(15) == first[1]
