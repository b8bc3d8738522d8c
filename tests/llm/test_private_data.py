"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
from helpers import data_dir

from tweetsift.llm import boosting, private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else None,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text):
    spans = [
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m.group())
    ]
    return sorted(spans)


ODD = [
    None, "", "x", "a@b.c%d@e.f x@y@z.com .@-.- é🙂 q@w.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "a" * 3000,
    "9" * 3000, "4111 1111 1111 1111 1", "4111-1111-1111-1111", "+1 (234) 555-0100, +12", "1 2 3 4 5 6 7 8 9 0 1 2 3",
    "a.b." * 900 + "@", "me@" + "a." * 2000 + "com", "é 10.0.0.1 🙂 +49 30 1234567 ", "1- 2-3 " * 400,
]


def test_certain_spans_match_the_patterns(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet", columns=["text"])
    texts = ODD + table.column(0).to_pylist()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, kind int")
    for r in private_data.find(df).collect():
        assert [tuple(s) for s in r.certain] == expected(texts[r.id])
        assert set(r.certain) <= set(r.spans) and r.kind == 1


def test_very_long_texts(spark):
    runs = ["a" * 400_000, "9" * 400_000, "a.b." * 100_000 + "@", "1.2." * 20_001 + "x", "+1 " * 99_999]
    rows = [("me@" + "a." * 100_000 + "com",), (" ".join(runs) + " me@example.com",)]
    found = [r.certain for r in private_data.find(spark.createDataFrame(rows, "text string")).collect()]
    assert [tuple(s) for s in found[0]] == [(0, 0, 200_006)]
    assert (len(rows[1][0]) - 14, 0, len(rows[1][0])) in [tuple(s) for s in found[1]]


def test_redaction_replaces_spans_and_nothing_else(spark):
    texts = [None, "no digits", "mail a@b.co now", "é +1 (234) 555-0100!", "ip 10.0.0.1\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    out = [r.text for r in private_data.redact(df).orderBy("id").collect()]
    assert out == [None, "no digits", "mail <email> now", "é <phone>!", "ip <ip>\n"]
    assert private_data.redact(df.limit(0)).count() == 0


def test_trees_in_sql_equal_the_trees_in_python(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 9, (600, 3)).astype(float)
    y = ((x[:, 0] > 4) ^ (x[:, 1] > 6)).astype(float)
    trees = boosting.fit(x[:400], y[:400])
    scores = trees.predict(x)
    assert ((scores[400:] > 0) == y[400:]).mean() > 0.95
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "i int, f array<double>")
    got = [r.s for r in df.select("i", trees.score(df.f).alias("s")).orderBy("i").collect()]
    assert np.allclose(got, scores)


def test_phone_numbers_that_no_pattern_matches(spark):
    """Half of the made-up numbers lack the country code that the pattern needs."""
    rng = np.random.default_rng(8)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    texts = []
    for i in range(3000):
        number = f"({digits(3)}) {digits(3)}-{digits(4)}"
        texts += [f"call me: +1 {number} today", f"or call {number} instead"]
        texts += [f"order {digits(9)} of 2024-05-{i % 28 + 1:02} shipped", f"version 10.{digits(2)}.{digits(5)} page {digits(8)}"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    added = [0, 0, 0, 0]
    for r in private_data.find(df).collect():
        extra = set(r.spans) - set(r.certain)
        added[r.id % 4] += bool(extra)
        assert all(texts[r.id][s.start : s.end].startswith("(") for s in extra)
    assert added[1] > 2900 and added[0] == added[2] == added[3] == 0
