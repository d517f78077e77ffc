from pathlib import Path

import pytest
from portmeter.sources.versioned import VersionedTable, job_root, write_text_by_key


def test_inputs_never_share_an_output_folder(spark):
    long = "/data/" + "x" * 90
    roots = {job_root(spark, "job", p) for p in ("/data/a-b", "/data/a_b", long, "/other" + long)}
    assert len(roots) == 4


def test_an_empty_output_reads_back_as_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.createDataFrame([], "name string, day date"), 1, ["day"])
    assert table.read(1).count() == 0 and set(table.read().columns) == {"name", "day"}


def test_text_files_of_keys_too_long_for_a_folder_name(spark, tmp_path):
    keys = ["port", "long " * 60 + "a", "long " * 60 + "b", "ж/" * 60]
    lines = spark.createDataFrame([(k, i, f"{k} {i}") for k in keys for i in (2, 1)], "name string, at int, line string")
    path = write_text_by_key(lines, "name", "at", "line", str(tmp_path))
    files = [f.read_text().splitlines() for f in Path(path).glob("name=*/*.txt")]
    assert sorted(files) == sorted([f"{k} 1", f"{k} 2"] for k in keys)
    assert Path(path, "name=port").is_dir()
