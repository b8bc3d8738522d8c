from __future__ import annotations

import random

from tweetsift.llm import simhash


def test_fingerprints_follow_the_words(spark):
    words = [f"word{i}" for i in range(400)]
    near = words[:380] + [f"other{i}" for i in range(20)]
    far = [f"thing{i}" for i in range(400)]
    texts = [" ".join(words), "\n".join(words), " ".join(near), " ".join(far), None, "", "a", "a", "a b " * 90_000]
    df = spark.createDataFrame([(None if i == 7 else i, t, 9) for i, t in enumerate(texts)], "id int, text string, fingerprint int")
    rows = simhash.fingerprints(df).collect()
    assert len(rows) == len(texts)
    prints = {r.id: r.fingerprint for r in rows}
    bits = lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count()
    assert bits(0, 1) == 0 and bits(0, 2) < 16 < bits(0, 3)
    assert prints[4] == prints[5] == 0 and prints[6] == prints[None] != 0
    assert simhash.fingerprints(df.limit(0)).count() == 0


def test_search_finds_every_pair_within_the_radius(spark):
    rng = random.Random(11)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = list(base)
    for b in base:
        for _ in range(6):
            flipped = b
            for bit in rng.sample(range(64), rng.randrange(7)):
                flipped ^= 1 << bit
            values.append(flipped)
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    queries = values[::3]
    frame = lambda v: spark.createDataFrame([(x,) for x in [*v, None]], "fingerprint long")
    for radius in (0, 3):
        found = simhash.near_fingerprints(frame(queries), frame(values), radius).collect()
        expected = {
            (q, v) for q in queries for v in values if ((q ^ v) & (1 << 64) - 1).bit_count() <= radius
        }
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
