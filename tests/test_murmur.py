import random

from pyspark.sql import functions as F

from idgraph.functions.murmur import murmur3_string_hash
from idgraph.plans.memberships import key_collisions, murmur_keys, tokens_of


def _brute(text: str) -> int:
    """Straightforward MurmurHash3 x86_32 over UTF-16 code units, seed 0xf7ca7fd2."""
    units = list(text.encode("utf-16-be"))
    units = [(units[i] << 8) | units[i + 1] for i in range(0, len(units), 2)]
    m = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & m

    def scramble(k):
        return (rotl((k * 0xCC9E2D51) & m, 15) * 0x1B873593) & m

    h = 0xF7CA7FD2
    i = 0
    while i + 1 < len(units):
        h ^= scramble(((units[i] << 16) + units[i + 1]) & m)
        h = (rotl(h, 13) * 5 + 0xE6546B64) & m
        i += 2
    if i < len(units):
        h ^= scramble(units[i])
    h ^= len(units)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_known_keys(spark):
    df = spark.createDataFrame([("RULE46_1",), ("RULE21_64",), ("RULE10_243",), ("",),
                                ("ID00110845",), ("ID00207323",), (None,)], "s string")
    got = [r[0] for r in df.select(murmur3_string_hash(F.col("s"))).collect()]
    assert got == [-487913280, -1201084071, 2118038210, 377927480, 644953045, 644953045, None]


def test_matches_brute_force_on_odd_text(spark):
    rnd = random.Random(11)
    alphabet = "aZ09 ,_\t\r\"'éßø€😀中\u0000"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 40))) for _ in range(300)]
    texts.append("x" * 5000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r["h"] for r in df.select("s", murmur3_string_hash(F.col("s")).alias("h")).collect()}
    assert all(got[t] == _brute(t) for t in texts)


def test_shared_keys_are_found_with_one_key_for_each_token(spark):
    members = spark.createDataFrame([("ID00110845", "g1"), ("ID00207323", "g1"), ("ID00110845", "g1"), ("ID00110845", "g2"),
                                     ("", "g2"), (None, "g3"), ("ID00207323", None)], "id string, group_id string")
    shared = key_collisions(murmur_keys(tokens_of(members)))
    assert sorted(tuple(r) for r in shared.collect()) == [(644953045, "ID00110845", 2), (644953045, "ID00207323", 2)]
    assert shared._jdf.queryExecution().optimizedPlan().toString().count("UTF-16BE") == 1


def test_tokens_without_a_key_share_none(spark):
    keyed = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (2, "d"), (2, None)], "id long, node string")
    assert {tuple(r) for r in key_collisions(keyed).collect()} == {(2, "d", 2), (2, None, 2)}
