"""CSV file stream: header skipping, parsing, restart from a checkpoint and replay."""

import os

from pyspark.sql import functions as F

from strata.plans import people
from strata.plans.people import bad_lines, ingest_csv_folder
from strata.streaming.sinks import drain


def _drop(folder, name, lines):
    # Made-up people records dropped as CSV files for the test.
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def test_ingest_restart_and_replay(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _drop(landing, "first file.csv", ["Name,Age,Country", "Ann,31,US", "", '"Lee, Bo",abc,CA', " Eva ,42.5, dummy"])
    _drop(landing, "second.csv", ["Tom,7,UK", "Ida,+5,US"])
    target, checkpoint = str(tmp_path / "people"), str(tmp_path / "ckpt")
    first = ingest_csv_folder(spark, landing, target, checkpoint)
    got = sorted((r.Name, r.Age, r.Country, r.fileName) for r in first.collect())
    assert got == [(" Eva ", None, " dummy", "first%20file.csv"), ("Ann", 31, "US", "first%20file.csv"),
                   ("Ida", 5, "US", "second.csv"), ("Lee, Bo", None, "CA", "first%20file.csv")]
    _drop(landing, "third.csv", ["Name,Age,Country", "Max,60,DE"])
    again = ingest_csv_folder(spark, landing, target, checkpoint)
    assert again.count() == 5
    assert again.filter(F.col("fileName") == "third.csv").count() == 1
    replay = ingest_csv_folder(spark, landing, str(tmp_path / "people2"), str(tmp_path / "ckpt2"))
    assert sorted(r[:4] for r in map(tuple, replay.collect())) == sorted(r[:4] for r in map(tuple, again.collect()))
    assert spark.read.parquet(target).count() == 5


def test_small_files_are_looked_up_without_a_job(spark, tmp_path, monkeypatch):
    landing, runs = str(tmp_path / "landing"), []
    os.makedirs(landing)
    for i in range(40):
        _drop(landing, f"{i}.csv", ["Name,Age,Country", f"Ann,{i},US"])
    before = spark.conf.get("spark.sql.sources.ignoreDataLocality")
    monkeypatch.setattr(people, "drain", lambda query: runs.append(drain(query)))
    table = ingest_csv_folder(spark, landing, str(tmp_path / "people"), str(tmp_path / "ckpt"))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(runs[0].runId))) == 1
    assert spark.conf.get("spark.sql.sources.ignoreDataLocality") == before
    assert sorted(r.Age for r in table.collect()) == list(range(40))


def test_long_backlogs_do_not_rewrite_their_file_list(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "people", "ckpt"))
    os.makedirs(landing)
    for i in range(11):
        _drop(landing, f"{i}.csv", ["Name,Age,Country", f"Ann,{i},US"])
    ingest_csv_folder(spark, landing, target, checkpoint, 1)
    assert {str(i) for i in range(11)} <= set(os.listdir(f"{checkpoint}/sources/0"))
    _drop(landing, "new.csv", ["Name,Age,Country", "Ann,11,US"])
    assert sorted(r.Age for r in ingest_csv_folder(spark, landing, target, checkpoint, 1).collect()) == list(range(12))


def test_bad_lines(spark):
    # Made-up landed lines, including malformed ones.
    lines = spark.createDataFrame([
        ("a.csv", 1, "Name,Age,Country"), ("a.csv", 2, "Ann,31,US"), ("a.csv", 3, "Bob,1e2,US"),
        ("a.csv", 4, ""), ("a.csv", 5, "Cy,3"), ("a.csv", 6, '"Lee, Bo",,CA'), ("a.csv", 7, "Dee,-3,UK"),
        ("a.csv", 8, "Eve,3000000000,UK"), ("b.csv", 1, "Kim,12,US")], "file_name string, line_number int, line string")
    got = sorted((r.line_number, r.problem) for r in bad_lines(lines).collect())
    assert got == [(3, "age"), (5, "fields"), (6, "age"), (8, "age")]
