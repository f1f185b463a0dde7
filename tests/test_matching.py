"""Comparing the master records of two IDs."""

from idgraph.plans import matching
from idgraph.plans.matching import FEATURES

RECORD = ("record_id long, tax_id string, full_name string, father_name string, birth_date date, email string, phone string, "
          "gender string, address struct<line1: string, city: string, postcode: string, state: string>")


def _records(spark):
    # People made up for the test.
    rows = [(1, "A", "Ann Lee", None, None, "ann@x.test", "12-34", "F", None),
            (2, "A", "Anna Lee", None, None, None, None, None, ("1 Road", "Town", None, None)),
            (3, "B", " anna  LEE ", "Bo", None, "ann@y.test", "1234", "M", ("2 Road", "town", None, None)),
            (4, "C", None, None, None, None, None, None, None),
            (5, None, "Ann Lee", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, RECORD)


def test_pairs_compare_alike_by_record_and_by_value(spark):
    pairs = spark.createDataFrame([("A", "B", 7), ("A", "C", None), ("B", "D", 1)], "id_low string, id_high string, label int")
    found = []
    for most in (0, 1, 1024):
        rows = matching.pair_features(pairs, _records(spark), most).collect()
        found.append({(r.id_low, r.id_high, r.label): [r[f] for f in FEATURES] for r in rows})
        assert len(rows) == 3
    assert found[0] == found[1] == found[2]
    ab = dict(zip(FEATURES, found[0]["A", "B", 7]))
    assert {f for f in FEATURES[:-2] if ab[f]} == {
        *(f"{k}_{n}" for k in ("shared", "both") for n in ("full_name", "email_user", "phone", "city", "surname", "given_name")),
        "both_email", "both_gender", "both_line1"}
    assert not any(found[0]["B", "D", 1][:-2]) and found[0]["B", "D", 1][-1] == 0


def test_records_of_a_pair_are_shuffled_as_hashes(spark):
    pairs = spark.createDataFrame([("A", "B")], "id_low string, id_high string")
    plan = matching.compare_by_record(pairs, _records(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan, "a row for each value of a record multiplies what is shuffled"
    assert plan.count("Join") == 2
