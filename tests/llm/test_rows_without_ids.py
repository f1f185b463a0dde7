"""Steps that drop or change rows judge each row by itself, also if it has no id or repeats one.

All texts and personal data are made up for these tests.
"""

from collections import Counter

from pyspark.sql import functions as F

from idgraph.llm import private_data, quality, simhash

SCHEMA = "doc_id long, text string, lang string"


def test_personal_data_goes_from_every_row(spark):
    rows = [(None, "write to ann@home.example", "en"), (None, "nothing here", "en"), (7, "call +1 (386) 555-3733.", "de"),
            (7, "call +1 (386) 555-3733.", "de"), (7, "fine", None), (8, None, "en")]
    found = private_data.sanitise(spark.createDataFrame(rows, SCHEMA), disclosure=5.0)
    assert found.columns == ["doc_id", "text", "lang"]
    assert Counter(map(tuple, found.collect())) == Counter([
        (None, "write to <email>", "en"), (None, "nothing here", "en"), (7, "call <phone>.", "de"),
        (7, "call <phone>.", "de"), (7, "fine", None), (8, None, "en")])


def test_one_document_stays_of_each_near_copy(spark):
    rows = [(None, "a b c d", "1"), (None, "e f g h", "2"), (None, "E f g h", "2"), (5, "a b c d", "3"), (3, "A b c d", "4"),
            (3, "a B c d", "4"), (9, "i j k l", "5"), (9, "m n o p", "6")]
    kept = Counter(r.lang for r in simhash.one_per_group(spark.createDataFrame(rows, SCHEMA)).collect())
    assert kept == Counter(["2", "4", "5", "6"])


def test_quality_is_judged_row_by_row(spark):
    good, bad = "some words of plain prose about nothing at all " * 9, "BUY!! NOW!! $$$ CLICK!! " * 12
    rows = [(i, f"{good if i % 2 else bad} {i}", "x") for i in range(300)]
    rows += [(None, f"{good} 41", "good"), (None, f"{bad} 42", "bad"), (1, f"{bad} 44", "bad"), (2, f"{good} 43", "good")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("lang = 'x'").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert Counter(r.lang for r in kept.collect()) == {"x": 150, "good": 2}
