import os

import pytest

from idgraph.plans.landed import merge_lines, run_merge_job
from idgraph.sources.lines import malformed_lines, parse_lines, read_landed_lines, read_pairs

# Made-up landed lines covering every malformed form and the odd but valid ones.
LINES = [
    ("f1", 1, "PAN,Group_ID"),
    ("f1", 2, "ID01,RULE1_1"),
    ("f1", 3, ""),
    ("f1", 4, "ID02"),
    ("f1", 5, "ID02,"),
    ("f1", 6, ",RULE1_1"),
    ("f1", 7, "a,b,c"),
    ("f1", 8, ' "ID03" ,RULE2_1\r'),
    ("f1", 9, "id01,RULE1_1"),
    ("f2", 1, "ID01,RULE1_1"),
    ("f2", 2, ","),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_reasons(spark):
    got = {(r.file_name, r.line_no): r.reason for r in malformed_lines(_lines(spark)).collect()}
    assert got == {("f1", 3): "blank", ("f1", 4): "one_field", ("f1", 5): "empty_field",
                   ("f1", 6): "empty_field", ("f1", 7): "extra_fields", ("f2", 2): "empty_field"}


def test_parse_round_trip(spark):
    rows = parse_lines(_lines(spark)).collect()
    assert len(rows) == 5
    original = {(f, n): line for f, n, line in LINES}
    assert all(r.id + "," + r.group_id == original[(r.file_name, r.line_no)] for r in rows)


def test_merge_keeps_tokens_verbatim(spark):
    got = {r.Node: r.ClusterID for r in merge_lines(_lines(spark)).collect()}
    assert got["ID01"] == got["RULE1_1"] == got["id01"]
    assert got[' "ID03" '] == got["RULE2_1\r"] != got["ID01"]
    assert got["PAN"] == got["Group_ID"]
    assert sorted(set(got.values())) == [1, 2, 3]


def test_job_writes_once_and_reads_files(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    with open(os.path.join(land, "a.csv"), "w", newline="") as f:
        f.write("A1,G1\nA2,G1\n\nA3\r\nA3,G2")
    lines = read_landed_lines(spark, land)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, "A1,G1"), (2, "A2,G1"), (3, ""), (4, "A3\r"), (5, "A3,G2")]
    out = os.path.join(scratch_dir, "out")
    q = os.path.join(scratch_dir, "quarantine")
    result = run_merge_job(lines, out, quarantine_path=q)
    assert result.count() == 5
    assert spark.read.parquet(q).count() == 2
    with pytest.raises(FileExistsError):
        run_merge_job(lines, out)


def test_read_pairs_raises_or_drops(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p.csv")
    with open(path, "w") as f:
        f.write("a,b\nbad\n")
    assert read_pairs(spark, path, "drop").count() == 1
    with pytest.raises(Exception):
        read_pairs(spark, path, "error").collect()
