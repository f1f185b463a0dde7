"""The corpus operators against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from idgraph.llm import exact_dedup, lm_score, mixing, packing, private_data, quality, simhash, suffix_dedup, topk, warc
from idgraph.session import fresh_path, work_path
from idgraph.sources.sinks import folder_names

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, score double"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Null, empty and blank texts, copies, near copies, a long text and a null source; all made up."""
    shared = words(1, 150)
    texts = [None, "", " \t\n", "one", "one two", shared, shared.replace(" ", "\n"), shared + " tail", words(2, 9000),
             "x" * 1500, "ab " * 700, *[f"{words(50 + i, 60)} {shared} {words(90 + i, 5 * i)}" for i in range(12)],
             *[words(200 + i, 30 + 9 * i) for i in range(30)]]
    return [(i, t, None, None if i % 7 == 0 else f"s{i % 4}", None, "clash", 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_and_a_second_batch(spark, docs, rows, none):
    def key(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = defaultdict(list)
    for row in rows:
        groups[key(row[1])].append(row[0])
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digests"), buckets=4)
    found = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    for i, text, *_ in rows:
        group = groups[key(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(group), len(group), i == min(group))
        assert found[i].digest == hashlib.sha256(key(text).encode()).digest()
    later = spark.createDataFrame([(1000, "one"), (1001, "new"), (1002, "new"), (None, "new")], "doc_id long, text string")
    kept = exact_dedup.new_documents(later, index).collect()
    assert [tuple(r) for r in kept] == [(1001, "new")]
    assert index.read().count() == len(groups) + 1
    assert exact_dedup.new_documents(none, index).columns == none.columns


def test_near_copies_equal_all_pairs(spark, docs, rows, none):
    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain(text) for i, text, *_ in rows}
    assert all(found[i].fingerprint % 2 ** 64 == p for i, p in prints.items())
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == label
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.one_per_group(docs).columns == docs.columns


def test_crowded_anchors_are_compared_in_blocks(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) for b in base for _ in range(12)})
    table = spark.createDataFrame([(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints], "p long")
    links = simhash.near_links(table, 4, cell_rows=8).collect()
    label = np.arange(len(prints))
    place = {p: i for i, p in enumerate(prints)}
    found = np.array([[place[x % 2 ** 64] for x in r] for r in links])
    every = np.array([(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4])
    assert (simhash._join_labels(label.copy(), *found.T) == simhash._join_labels(label.copy(), *every.T)).all()


def test_packed_pieces_restore_all_tokens(docs, rows, none):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = docs.sparkSession.createDataFrame([(500, "a  b <|endoftext|> c"), (501, "it's\r\n two\n\n x ")], "doc_id long, text string")
    pieces = packing.pack(docs.select("doc_id", "text").unionByName(special), folder, size=128, open_windows=4).collect()
    texts = {r[0]: r[1] or "" for r in rows} | {r.doc_id: r.text for r in special.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
    for spans in by_sequence.values():
        spans.sort()
        assert [s[0] for s in spans] == np.cumsum([0, *(s[1] for s in spans)])[:-1].tolist() and sum(spans[-1]) <= 128
    assert packing.pack(none, folder).count() == 0


def test_mix_meets_its_targets(docs, rows, none):
    table, taken = mixing.draw_mix(docs, block_docs=3, shard_blocks=2)
    table, got = {r.doc_id: r for r in table.collect()}, Counter()
    for r in taken.collect():
        got[r.doc_id] += r.words
    by_source, target = Counter(), {}
    for i, text, _, source, *_ in rows:
        assert table[i].size == len((text or "").split()) and got[i] <= 3 * table[i].size
        by_source[source] += got[i]
        target[source] = table[i].target
    assert all(abs(by_source[s] - t) < 1 for s, t in target.items())
    assert mixing.target_sizes([10, 90, 0], [3.0, 1.0, 2.0]) == [30.0, 70.0, 0.0]
    mixed = mixing.mix(docs, block_docs=3)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(got.values())
    assert mixing.mix(none).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_mixed_once(spark):
    rows = [(None, words(i, 9 + i), "s") for i in range(20)] + [(i // 3, words(100 + i // 3, 12), "s") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # The only source gets just its own size, so the mix is the table itself.
    assert Counter(map(tuple, mixing.mix(table, block_docs=4).collect())) == Counter(rows)
    found, taken = mixing.draw_mix(table, block_docs=4)
    got = found.join(taken.groupBy("_row").agg(F.sum("words").alias("taken")), "_row", "left").collect()
    assert len(got) == len(rows) and all(r.taken == r.size for r in got)


def test_one_row_stays_of_those_that_repeat_id_and_text(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "d"), (2, "a")]
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digests"), buckets=4)
    kept = exact_dedup.new_documents(spark.createDataFrame(rows, "doc_id long, text string"), index).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "a"), (None, "b"), (None, "c"), (2, "d")])


def test_repeated_passages_equal_all_windows(docs, rows, none):
    raw = {i: (text or "").encode() for i, text, *_ in rows}
    seen = Counter(r[k:k + 400] for r in raw.values() for k in range(len(r) - 399))
    for r in suffix_dedup.remove_repeats(docs, lambda b: hashlib.sha256(b).hexdigest()).collect():
        text, gone = raw[r.doc_id], set()
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone |= set(range(k, k + 400))
        assert {x for a, b in r.spans for x in range(a, b)} == gone
        rest = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r.rest or r.sha256) == hashlib.sha256(rest).hexdigest()
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_passages_leave_no_tables_that_are_not_read_again(spark, docs):
    tables = lambda: folder_names(spark, work_path(spark, "runs"))
    before = tables()
    left = suffix_dedup.remove_repeats(docs)
    # The numbered documents, what is known of them, and their repeated runs.
    assert len(tables() - before) == 3
    assert left.where("size(spans) > 0").count() > 0


def test_passages_repeated_in_rows_without_an_id(spark):
    shared = "".join(random.Random(6).choices("abcdefgh", k=600))
    table = spark.createDataFrame([(None, "x" + shared), (None, shared + "y"), (1, "z" + shared)], "doc_id long, text string")
    assert sorted(r.rest for r in suffix_dedup.remove_repeats(table).collect()) == ["x", "y", "z"]


def test_top_k_equals_full_scores(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(40)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, []), (904, [2.0])]
    table = topk.scaled(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(1024 * np.array((v + [0.0] * 8)[:8])).astype(int) for i, v in vectors + [odd[3], odd[4]]}
    found = defaultdict(list)
    for r in topk.top_k(table, table.where("vec_id % 20 = 0"), 5, cell_rows=50).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in (i for i in whole if i % 20 == 0):
        best = sorted(((-int(v @ whole[q]), i) for i, v in whole.items() if i != q))[:5]
        assert found[q] == [(i, -s) for s, i in best]
    assert topk.top_k(table.where("vec_id < 3"), table.where("vec_id < 1"), 5).count() == 2


def test_a_repeated_query_gets_its_own_ranks(spark):
    draw = np.random.default_rng(8)
    table = topk.scaled(spark.createDataFrame([(i, [float(x) for x in draw.normal(size=8)]) for i in range(200)],
                                              "vec_id long, embedding array<double>"))
    query = table.where("vec_id = 7")
    once = Counter(map(tuple, topk.top_k(table, query, 6, cell_rows=50).collect()))
    thrice = Counter(map(tuple, topk.top_k(table, query.union(query).union(query), 6, cell_rows=50).collect()))
    assert len(once) == 6 and thrice == Counter({r: 3 * n for r, n in once.items()})


def test_quality_of_held_out_documents(spark, none):
    texts = [(i, words(i, 80) if i % 3 else words(i, 40).upper().replace(" ", "!! ")) for i in range(400)] + [(400, None), (401, "")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")).where("doc_id < 400")
    found = quality.score_quality(table, labels).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in unseen) > 0.95 * len(unseen)
    assert {r.score for r in quality.score_quality(table.limit(3), labels.limit(0)).collect()} == {0.5}
    raw, share = quality.isotonic(np.arange(4.0), np.array([1, 0, 2, 2]), np.array([2, 2, 2, 2]))
    assert raw.tolist() == [0.5, 2.5] and share.tolist() == [0.25, 1.0]


def test_private_data_and_disclosing_terms(spark, none):
    # Invented people and numbers.
    texts = ["mail a.b@c.de_x@y.org now, 10.0.0.256 and 010.1.2.3", "card 4111 1111-1111 1111, or 4111111111111112",
             "call +1 (386) 555-3733.", None, "@ @x a@b", *[f"{words(i, 20)} zorblatt ann@home.example {words(i + 50, 9)}" for i in range(5)],
             *[words(i + 300, 40) for i in range(30)], "only zorblatt here"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.stop]) for s in r.spans] for r in private_data.find_private_data(table).collect()}
    assert found[0] == [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "010.1.2.3")]
    assert found[1] == [("card", "4111 1111-1111 1111")] and found[2] == [("phone", "+1 (386) 555-3733")]
    assert found[3] == found[4] == found[12] == []
    assert found[5] == [("email", "ann@home.example"), ("term", "zorblatt")] and found[len(texts) - 1] == [("term", "zorblatt")]
    clean = {r.doc_id: r.text for r in private_data.sanitise(table).collect()}
    assert clean[2] == "call <phone>." and clean[len(texts) - 1] == "only  here" and clean[3] is None
    assert private_data.find_private_data(none).count() == 0


def test_a_word_discloses_an_entity_of_one_text(spark):
    # Invented people.
    texts = [f"the report of {words(i, 12)} is here" for i in range(3000)]
    texts += ["the wombleton bob@home.example is here", "here the old wombleton is"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.stop]) for s in r.spans]
             for r in private_data.find_private_data(table).where("size(spans) > 0").collect()}
    assert found == {3000: [("email", "bob@home.example"), ("term", "wombleton")], 3001: [("term", "wombleton")]}


def test_language_model_prefers_what_it_has_seen(spark, none):
    texts = [(i, "the cat sat on the mat and the dog sat on the rug " * 20) for i in range(60)]
    texts += [(100, "rug the on sat dog the and mat the on sat cat the " * 20), (101, None), (102, " ")]
    found = {r.doc_id: r for r in lm_score.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), 16).collect()}
    assert found[0].per_word > found[100].per_word and found[0].n_words == 260
    assert (found[101].n_words, found[101].log_likelihood, found[102].per_word) == (0, 0.0, 0.0)
    assert lm_score.score_documents(none).count() == 0


def test_language_model_tells_rare_words_of_one_bucket_apart(spark):
    # With one known word and three buckets, these two share a bucket.
    one, two = [w for w in ("mead", "loch", "fell", "moor", "glen", "dale") if zlib.crc32(w.encode()) % 3 == 0][:2]
    texts = [(i, f"the {one}") for i in range(30)] + [(30, f"the {two}"), (None, f"the {two}"), (None, f"the {one}")]
    found = lm_score.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), 1, 3).collect()
    assert len(found) == 33
    scores = sorted(r.log_likelihood for r in found)
    # 31 texts have the one word and two the other, and all else is equal.
    assert np.allclose(np.diff(scores), [0, np.log(31 / 2), *[0] * 30], atol=1e-5)


def test_language_model_scores_equal_guessing_word_by_word(spark, docs, rows):
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    split = [(r[0], [w for w in re.split(r"[\x20\x09-\x0D]+", (r[1] or "").lower()) if w]) for r in rows]
    counts = Counter(w for _, words in split for w in words)
    vocabulary = lm_score.Vocabulary(sorted(counts, key=lambda w: (-counts[w], w))[:20], 40)
    (inputs, offset, kinds, kind_offsets, vectors, offsets), spots = lm_score.train(texts, vocabulary)
    assert sorted(spots) == list(range(-1, vocabulary.edge))
    buckets = Counter()
    for word, n in counts.items():
        buckets[vocabulary[word]] += n
    found = {r.doc_id: r for r in lm_score.score_documents(docs, 20, 40).collect()}
    for doc_id, words in split:
        ids = [vocabulary.edge] * 3 + [vocabulary[w] for w in words] + [vocabulary.edge] * 3
        total = 0.0
        for i, word in enumerate(words):
            near = ids[i:i + 3] + ids[i + 4:i + 7]
            hidden = np.tanh(offset + sum(inputs[n].reshape(6, -1)[j] for j, n in enumerate(near)))
            kind, slot = divmod(spots[vocabulary[word]], vocabulary.classes)
            for scores, own in ((kinds @ hidden + kind_offsets, kind), (vectors[kind] @ hidden + offsets[kind], slot)):
                total += scores[own] - np.log(np.exp(scores).sum())
            total += np.log(counts[word] / buckets[vocabulary[word]])
        assert found[doc_id].n_words == len(words)
        assert np.isclose(found[doc_id].log_likelihood, total, rtol=1e-3, atol=1e-3)


def test_archive_audit_finds_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", None if i == 5 else f"<p>{i}</p>\r\n\r\n" * (i % 9)) for i in range(200)],
                                  "page_id long, url string, html string").coalesce(2)
    paths = [fresh_path(spark, n) for n in ("archive", "same", "damaged")]
    warc.write_archives(pages, paths[0])
    warc.write_archives(pages, paths[1])
    broken = pages.where("page_id != 20").withColumn("html", F.when(F.col("page_id") == 70, "changed").otherwise(F.col("html")))
    warc.write_archives(broken, paths[2])
    assert warc.read_records(spark, paths[0]).count() == 200
    assert warc.audit(spark, paths[0], paths[1]).count() == 0
    assert sorted((r.record_id, r.status) for r in warc.audit(spark, paths[0], paths[2]).collect()) == [
        ("<urn:page:20>", "missing"), ("<urn:page:70>", "altered")]


def test_archive_audit_misses_one_of_two_equal_records(spark):
    rows = [(i, f"http://x/{i}", f"<p>{i}</p>") for i in (*range(40), 3, 3)]
    paths = [fresh_path(spark, n) for n in ("archive", "damaged")]
    for path, some in zip(paths, (rows, rows[:3] + rows[4:])):
        warc.write_archives(spark.createDataFrame(some, "page_id long, url string, html string").coalesce(1), path)
    for one, other, status in ((*paths, "missing"), (*paths[::-1], "extra")):
        assert [(r.record_id, r.status) for r in warc.audit(spark, one, other).collect()] == [("<urn:page:3>", status)]
