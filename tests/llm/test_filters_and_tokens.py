"""The filter audit, the merge replay and the token alignment against plain versions.

All texts are made up for these tests, odd ones among them.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idgraph.llm import filter_audit, merge_replay, token_alignment
from idgraph.llm.tokens import PATTERN

SCHEMA = "doc_id long, text string, lang string, ids string, part string, mask int"
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def draw_text(draw, words):
    return "".join(draw.choice(["the", "Zürich", "日本語", "x" * 40, "aab", "ÉCOLE", "1234", "don't", "#", "🙂", "\x00"])
                   + draw.choice([" ", " ", " ", "  ", "\n", "\t ", "\x85", "\x1f", "　"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a", "SHOUT", "<|endoftext|>", "</s> <s>", "▁x", "aaaaaaa", "one two " * 60,
             draw_text(draw, 9000), *[draw_text(draw, draw.randint(1, 300)) for _ in range(40)],
             *[" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 300)]]
    made = [(i, t, [None, "en", "de", ""][i % 4], "clash", "clash", 7) for i, t in enumerate(texts)]
    return made + [(90, "a", "en", None, None, None), (91, "one two " * 60, "de", None, None, None), made[3], made[20],
                   (None, "only here", "en", None, None, None), (None, "a", "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_filter_orders_match_filtering_document_by_document(spark, docs, rows):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    marked = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in first and (i is None or i > first[text])}.items() if fails}
        marked.append((lang or "", failed, i is not None and i % 3 == 0))
    expected, shapley = {}, Counter()
    for part in {lang for lang, *_ in marked}:
        for order in permutations("ABCDE"):
            left, gone = [m for m in marked if m[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                expected[part, "".join(order), step] = (
                    len(left), len(removed), sum(letter in m[1] for m in gone),
                    sum(m[0] == part and m[1] == {letter} for m in marked), sum(m[2] for m in removed))
                shapley[part, letter] += len(removed)
                gone += removed
    masks = filter_audit.failure_masks(docs, filter_audit.TextFilters(), "lang")
    found = filter_audit.filter_orders(masks, "ABCDE", {"third": F.col("doc_id") % 3 == 0}).collect()
    assert len(found) == len(expected) == 120 * 5 * 3
    for r in found:
        assert tuple(r[3:8]) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_replayed_merges_equal_the_tokenizer_library(docs, rows):
    encoded = merge_replay.decode(merge_replay.encode(docs, RANKS), RANKS).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merge_replay.Merges(RANKS).ranks,
                                special_tokens={})
    expected = Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                       for i, t, *_ in rows)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in encoded) == expected


def test_merges_of_tokens_glued_together():
    """Words of odd tokens, where a merge can open one of lower rank."""
    merges, draw = merge_replay.Merges(RANKS), random.Random(8)
    words = [b"".join(draw.choices(merges.tokens, k=draw.randint(1, 7))) for _ in range(3000)] + [b"ab" * 500, b"a"]
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=merges.ranks, special_tokens={})
    for word, ids in zip(words, merges.replay(words)):
        if word not in merges.ranks:
            assert np.frombuffer(ids, "<u4").tolist() == library._encode_single_piece(word)


def plain_alignment(text, a, b, letters, tokens_b):
    """Groups as (ids of a, ids of b) by comparing the sets of all ends."""
    whole = f" {text}".encode()
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    cut = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [tokens_b[i] for i in ids[1]])
    if not text or any(b"".join(tokens) != whole for tokens in cut):
        return []
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in cut]
    groups, start = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        after = tuple(e.index(end, s) + 1 for e, s in zip(ends, start))
        groups.append(tuple(i[s:t] for i, s, t in zip(ids, start, after)))
        start = after
    return groups


def test_aligned_tokens_match_comparing_all_ends(docs, rows):
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    aligned = [(i, plain_alignment(t or "", a, b, letters, token_alignment.aligner(FOLDER).tokens_b)) for i, t, *_ in rows]
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for _, groups in aligned]
    held = Counter(link for document in links for link in set(document))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = Counter(
        (i, sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(document),
         ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups),
         sum(held[link] == most[link[0]] for link in document), sum(held[link] for link in document))
        for (i, groups), document in zip(aligned, links))
    found = token_alignment.weigh_links(token_alignment.align(docs, FOLDER)).collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(1 for _, groups in aligned if not groups) >= 3


def test_common_ends_on_random_cuts():
    draw = random.Random(2)
    for _ in range(300):
        n = draw.randint(1, 60)
        a, b = (sorted({*draw.sample(range(1, n + 1), draw.randint(0, n)), n}) for _ in range(2))
        irregular = np.array(token_alignment.common_ends(a, b)).reshape(-1, 4).astype(int)
        starts = token_alignment.group_starts(len(a), irregular)
        both = sorted(set(a) & set(b))
        assert [x.tolist() for x in starts] == [[0, *[s.index(e) + 1 for e in both]] for s in (a, b)]


def test_tables_without_rows(none):
    masks = filter_audit.failure_masks(none, filter_audit.TextFilters(), "lang")
    assert filter_audit.filter_orders(masks, "ABCDE", {}).count() == 0
    assert merge_replay.decode(merge_replay.encode(none, RANKS), RANKS).count() == 0
    assert token_alignment.weigh_links(token_alignment.align(none, FOLDER)).count() == 0


def test_digests_of_the_groups(docs):
    plain = {(r.doc_id, r.groups) for r in token_alignment.align(docs, FOLDER).collect()}
    digests = {(r.doc_id, r.groups) for r in token_alignment.align(docs, FOLDER, digest=True).collect()}
    assert digests == {(i, g and hashlib.sha256(g.encode()).hexdigest()) for i, g in plain}
