"""Hash trees of web archives and terms that disclose personal data, against plain versions.

All pages, people and addresses are made up for these tests.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from idgraph.llm import private_data, warc


@pytest.fixture(scope="module")
def records(spark):
    """4,096 records of one archive and 300 equal ones of another."""
    rows = [("a", i, f"r{i}", f"page {i}", 100 + i % 7) for i in range(4096)] + [("b", i, "r", "same", 50) for i in range(300)]
    return spark.createDataFrame(rows, "archive string, position long, record_id string, digest string, length long").select(
        "archive", "position", "record_id", (F.col("position") * 100).alias("offset"), "length", F.sha2("digest", 256).alias("digest"))


def test_a_lost_record_changes_few_nodes(records):
    moved = F.when((F.col("archive") == "a") & (F.col("position") > 1000), 1).otherwise(0)
    damaged = (records.where("archive != 'a' OR position != 1000")
               .withColumn("offset", F.col("offset") - 100 * moved).withColumn("position", F.col("position") - moved))
    trees = [warc.hash_tree(r) for r in (records, damaged)]
    assert trees[0][-1].count() == 2
    for one, other in zip(*trees):
        one, other = (Counter((r.archive, r.digest) for r in level.collect()) for level in (one, other))
        assert sum((one - other).values()) <= 3 and sum((other - one).values()) <= 3
        assert all(archive == "a" for archive, _ in (one - other) + (other - one))


def test_nodes_stay_small(records):
    for level in warc.hash_tree(records)[:-1]:
        assert level.groupBy("archive", "parent").count().agg(F.max("count")).first()[0] <= warc.MOST


def test_tree_of_no_records(records):
    assert [level.count() for level in warc.hash_tree(records.limit(0))] == [0, 0]


def plain_terms(texts, near, disclosure):
    """Disclosing words, found text by text."""
    texts = {t or "" for t in texts}
    together, entities, words = defaultdict(set), defaultdict(set), defaultdict(set)
    for text in texts:
        for word in private_data.WORD.findall(text):
            words[word.lower()].add(text)
        for kind, start, stop in private_data.base_spans(text):
            entity = text[start:stop].lower()
            entities[entity].add(text)
            around = private_data.WORD.findall(text[:start])[-near:] + private_data.WORD.findall(text[stop:])[:near]
            for word in around:
                together[entity, word.lower()].add(text)
    found = set()
    for (entity, word), both in together.items():
        shared = math.log(len(both) * len(texts) / len(words[word]) / len(entities[entity]))
        likely = shared / (1 + 2 * near * math.exp(-len(both) * shared))
        if likely >= disclosure * -math.log(len(entities[entity]) / len(texts)):
            found.add(word)
    return found


def test_terms_equal_counting_text_by_text(spark):
    draw = random.Random(4)
    common = ["".join(draw.choices("abcdé", k=draw.randint(1, 3))) for _ in range(60)]
    texts = [None, "", "12345 " * 500]
    for i in range(400):
        text = draw.choices(common, k=draw.randint(5, 30))
        if i % 4 == 0:
            owner = draw.randrange(30)
            text[3:3] = [f"Owner{'abcdefghij'[owner % 10] * 4}", " " * 300, f"p{owner}@home.example", draw.choice(common)]
        texts.append(" ".join(text))
    texts += texts[3:60] * 3 + [texts[7]] * 200
    # Some rows have no id and some repeat one.
    rows = [(None if i % 5 == 0 else i // 2, text) for i, text in enumerate(texts)]
    terms = plain_terms(texts, 4, 0.7)
    assert 5 < len(terms) < 60
    expected = Counter()
    for doc_id, text in rows:
        spans = private_data.base_spans(text or "")
        spans += [("term", *m.span()) for m in private_data.WORD.finditer(text or "") if m[0].lower() in terms]
        expected[doc_id, tuple(spans)] += 1
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"), disclosure=0.7)
    assert Counter((r.doc_id, tuple(map(tuple, r.spans))) for r in found.collect()) == expected
