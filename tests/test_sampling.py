import os

import pytest

from idgraph.plans.sampling import overlapping_groups_sample, run_sampler

# Made-up memberships: a pair found by two rules, a chain and a lone pair.
ROWS = [("ID01", "RULE1_1"), ("ID02", "RULE1_1"), ("ID01", "RULE2_1"), ("ID02", "RULE2_1"),
        ("ID03", "RULE1_2"), ("ID04", "RULE1_2"), ("ID04", "RULE2_2"), ("ID05", "RULE2_2"),
        ("ID05", "RULE3_1"), ("ID06", "RULE3_1"), ("ID07", "RULE1_3"), ("ID08", "RULE1_3")]


def _members(spark):
    rows = [(i, g, "2026-07-01 00:00:00") for i, g in ROWS] + [(None, "RULE9_9", "2026-07-02 00:00:00"),
                                                             ("ID09", None, "2026-07-02 00:00:00")]
    return spark.createDataFrame(rows, "id string, group_id string, loaded_at string").selectExpr(
        "id", "group_id", "cast(loaded_at as timestamp) as loaded_at")


def test_single_expansion(spark):
    got = sorted((r.id, r.group_id) for r in overlapping_groups_sample(_members(spark), 3).collect())
    assert got == sorted(ROWS[:8])
    got = sorted((r.id, r.group_id) for r in overlapping_groups_sample(_members(spark), 50).collect())
    assert got == sorted(ROWS[:10])


def test_csv_in_and_out(spark, scratch_dir):
    src = os.path.join(scratch_dir, "members.csv")
    with open(src, "w") as f:
        f.write("id,group_id,loaded_at\n")
        for i, g in ROWS:
            f.write(f"{i},{g},2026-07-01 00:00:00\n")
        f.write(" ID01,RULE4_1,2026-07-01 00:00:00\n")
    out = os.path.join(scratch_dir, "sample")
    run_sampler(spark, src, out, n=3)
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    assert lines[0] == "id,group_id,loaded_at"
    assert len(lines) == 9 and not any(line.startswith(" ID01") for line in lines)
    with pytest.raises(FileExistsError):
        run_sampler(spark, src, out, n=3)
