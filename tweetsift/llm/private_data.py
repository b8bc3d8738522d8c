"""Finding personal data: exact patterns, and boosted trees for what they miss.

Patterns with checks of their own (Luhn sum, address range, digit counts) give
the spans that are certain. Two generators then propose every e-mail-like and
number-like run of characters, overlapping the certain spans and more. Boosted
trees judge these candidates by format and context.

No text comes with labels, so the certain spans have to teach. Candidates that
overlap one are known to be personal data. The others are not known to be harmless:
they are unlabelled, and a phone number without a country code is among them. The
trees therefore learn how likely a candidate is to be *known*, from features that
say nothing of what the patterns ask for. If a share c of all personal data is
known, a candidate is personal data with the probability of being known, divided by
c. That share is measured for each kind on all candidates kept back from learning,
and candidates over ``CERTAINTY`` that touch no certain span are added. What fails a
pattern's own check (Luhn sum, address range) is known to be harmless.

The search and the trees are Spark SQL expressions over each text; only the
sample passes through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetsift.llm import boosting, tables
from tweetsift.llm.native import let

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts at the first character of a run or where the previous
# match ended, and takes whole runs at once, so that the search is linear in
# the length of a text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

EMAIL_LIKE = r"(?:(?<![^\s@])|\G)[^\s@]++@[^\s@]++"
NUMBER_LIKE = r"(?:(?<![0-9])|\G)[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"

MATCHES = "array<struct<value:string,start:int,end:int>>"
BLOCK_MATCHES = 128

CONTEXT_CHARS = 24
CONTACT_WORDS = "phone|tel|call|fax|mobile|mail|contact|card|visa|account|address|host|server"
OTHER_WORDS = "version|license|isbn|chapter|section|page|build|release|token|hash"

# Texts and candidates that the trees learn from.
SAMPLE_TEXTS = 10_000
SAMPLE_CANDIDATES = 20_000
CERTAINTY = 0.8
# Kinds whose patterns cannot rule out what they do not match.
OPEN_KINDS = (KINDS.index("email"), KINDS.index("phone"))
_STEPS = 200

_PART = r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"


def _start(spans: Column) -> Column:
    return F.struct(spans.alias("spans"), F.lit(0).alias("at"))


def _span(value: Column, start: Column, end: Column) -> Column:
    return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))


def _add_match(state: Column, step: Column) -> Column:
    begin = state["at"] + step["gap"]
    end = begin + F.length(step["value"])
    spans = F.array_append(state["spans"], _span(step["value"], begin, end))
    return F.struct(spans.alias("spans"), end.alias("at"))


def _add_block(state: Column, block: Column) -> Column:
    moved = F.transform(
        block["spans"], lambda m: _span(m["value"], m["start"] + state["at"], m["end"] + state["at"])
    )
    return F.struct(
        F.array_append(state["spans"], moved).alias("spans"), (state["at"] + block["at"]).alias("at")
    )


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as array<struct<value, start, end>>, in code
    points, end exclusive."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        steps = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
        # Growing an array copies it, so offsets are first summed up in blocks.
        blocks = let(
            F.slice(steps, F.lit(1), F.size(found)),
            lambda s: F.transform(
                F.sequence(F.lit(1), F.size(s), F.lit(BLOCK_MATCHES)),
                lambda i: F.slice(s, i, F.lit(BLOCK_MATCHES)),
            ),
        )
        placed_blocks = F.transform(blocks, lambda b: F.aggregate(b, _start(_no_matches()), _add_match))
        nested = F.array().cast(f"array<{MATCHES}>")
        return F.flatten(F.aggregate(placed_blocks, _start(nested), _add_block, lambda s: s["spans"]))

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, _no_matches()).otherwise(placed(found)),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n_digits = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(_PART))
    if kind == "card":
        return n_digits.between(12, 19) & _luhn(value)
    if kind == "phone":
        return n_digits.between(9, 15)
    return F.lit(True)


def certain_spans(text: Column) -> Column:
    """array<struct<start, kind, end>> of the checked patterns, ``kind`` being
    a position in ``KINDS``; sorted by start, then kind."""
    worth = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike("[0-9]"),
        "phone": F.contains(text, F.lit("+")),
    }
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

    def spans(i: int, kind: str) -> Column:
        found = F.when(worth[kind], matches(text, patterns[kind])).otherwise(_no_matches())
        return F.transform(
            F.filter(found, lambda m: _valid(kind, m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end")),
        )

    return F.array_sort(F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS))))


def _no_matches() -> Column:
    return F.array().cast(MATCHES)


FEATURES = (
    "last_digits earlier_digits separator brackets slashes dots letters at host_dot "
    "contact_word other_word after_word before_letter after_letter"
).split()


def candidates(text: Column) -> Column:
    """array<struct<start, kind, end, f>> of everything that looks like an
    address or a long number; ``f`` holds the values of ``FEATURES``."""
    proposed = F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL_LIKE)).otherwise(_no_matches()),
        F.when(text.rlike("[0-9]"), matches(text, NUMBER_LIKE)).otherwise(_no_matches()),
    )

    def described(m: Column) -> Column:
        value = m["value"]
        before_at = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, before_at + 1, m["start"] - before_at))
        after = F.substring(text, m["end"] + 1, F.lit(1))
        number = lambda c: c.cast("double")
        count = lambda chars: number(F.length(value) - F.length(F.translate(value, chars, "")))
        four = value.rlike(r"^[0-9]+(\.[0-9]+){3}$")
        at, plus = F.contains(value, F.lit("@")), F.substring(value, 1, 1).isin("+", "(")
        kind = F.when(at, 0).when(four, 1).when(plus, 3).when(count("0123456789") < 12, 3).otherwise(2)
        # A country code changes nothing about the last two groups of digits.
        tail = F.right(value, F.lit(CONTEXT_CHARS))
        group = lambda pattern: number(F.length(F.regexp_extract(tail, pattern, 1)))
        separator = F.regexp_extract(tail, r"([^0-9]*)[0-9]+$", 1)
        features = [
            group(r"([0-9]+)$"),
            group(r"([0-9]+)[^0-9]+[0-9]+$"),
            number(F.when(separator == "", 0).when(separator == "-", 1).when(separator == " ", 2).otherwise(3)),
            number(count("()") > 0),
            number(count("/") > 0),
            number(count(".") > 0),
            number(value.rlike(r"\p{L}")),
            number(at),
            number(value.rlike(r"@[^.]+\.[^.]")),
            number(before.rlike(CONTACT_WORDS)),
            number(before.rlike(OTHER_WORDS)),
            number(after.rlike(r"\s|^$")),
            number(before.rlike(r"\p{L}$")),
            number(after.rlike(r"^\p{L}")),
        ]
        return F.struct(
            m["start"].alias("start"), kind.alias("kind"), m["end"].alias("end"), F.array(*features).alias("f")
        )

    return F.transform(proposed, described)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _labelled(texts: DataFrame, text: str, wanted: Column) -> DataFrame:
    """The candidates of the wanted texts, by ``h``, the hash of the text: kind,
    f, and whether they are known to be personal data."""
    body = F.col("_text")
    return (
        texts.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .select("_text", F.xxhash64("_text").alias("h"))
        .where(wanted & body.rlike("[0-9@]"))
        .select("h", certain_spans(body).alias("spans"), candidates(body).alias("c"))
        .select("h", "spans", F.explode("c").alias("c"))
        .select("h", F.col("c.start").alias("s"), "c.kind", "c.f", _overlaps(F.col("c"), F.col("spans")).alias("known"))
    )


def _chance(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def train(texts: DataFrame, text: str = "text") -> tuple[boosting.Trees, dict[int, float]]:
    """Trees, and per kind the chance of being known that makes a candidate
    personal data.

    The trees learn from the candidates of about ``SAMPLE_TEXTS`` different texts,
    picked by their hash, ``SAMPLE_CANDIDATES`` at most. The limits come from all
    candidates of the other half of the texts. Kinds of which none is known add
    nothing.
    """
    n_texts = texts.where(F.col(text).rlike("[0-9@]")).count()
    share = min(SAMPLE_TEXTS / max(n_texts, 1), 1.0)
    learning = F.pmod("h", F.lit(2)) == 0
    sampled = learning & (F.pmod(F.shiftright("h", 1), F.lit(1_000_000)) < 2 * share * 1_000_000)
    sample = _labelled(texts, text, sampled).dropDuplicates(["h", "s", "kind"])
    rows = sample.orderBy("h", "s", "kind").limit(SAMPLE_CANDIDATES).collect()
    if not any(r.known for r in rows):
        return boosting.Trees(0.0, []), {}
    trees = boosting.fit(np.array([r.f for r in rows]), np.array([r.known for r in rows], float))
    step = F.floor(_chance(trees.score(F.col("f"))) * _STEPS)
    counted = _labelled(texts, text, ~learning).where("known").groupBy("kind", step.alias("step")).count()
    known: dict[int, list[tuple[float, int]]] = {}
    for r in counted.orderBy("kind", "step").collect():
        known.setdefault(r.kind, []).append(((r.step + 0.5) / _STEPS, r["count"]))
    limits = {k: sum(p * n for p, n in v) / sum(n for _, n in v) * CERTAINTY for k, v in known.items() if k in OPEN_KINDS}
    return trees, limits


def find(docs: DataFrame, text: str = "text", spans: str = "spans", certain: str = "certain") -> DataFrame:
    """Add the certain spans and all spans of each text as two columns of
    array<struct<start, kind, end>>.

    Offsets are code points, ``end`` exclusive. Null and empty texts have no
    spans. All other columns stay; columns with the two names are replaced.
    """
    trees, limits = train(docs, text)
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn(certain, F.when(body.rlike("[0-9@]"), certain_spans(body)).otherwise(_no_spans()))
    if not limits:
        return docs.withColumn(spans, F.col(certain))
    def chosen(known: Column) -> Column:
        picked = F.filter(
            candidates(body),
            lambda c: (_chance(trees.score(c["f"])) >= _limit(limits, c["kind"])) & ~_overlaps(c, known),
        )
        plain = F.transform(picked, lambda c: F.struct(c["start"], c["kind"], c["end"]))
        return F.array_sort(F.concat(known, plain.cast("array<struct<start:int,kind:int,end:int>>")))

    return docs.withColumn(spans, F.when(body.rlike("[0-9@]"), let(F.col(certain), chosen)).otherwise(_no_spans()))


def _limit(limits: dict[int, float], kind: Column) -> Column:
    """The kind's threshold; kinds without one are never selected."""
    out = F.lit(float("inf"))
    for k, limit in limits.items():
        out = F.when(kind == k, limit).otherwise(out)
    return out


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span found in a text by its kind, as in ``<email>``.

    Spans that overlap become one, named by the first. Null texts stay null,
    and all other columns stay as they are.
    """
    found = find(docs, text, "_spans", "_certain")
    names = F.array(*map(F.lit, KINDS))

    def replaced(spans: Column) -> Column:
        start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

        def step(state: Column, s: Column) -> Column:
            gap = F.substring(F.col(text), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            tag = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), F.get(names, s["kind"]), F.lit(">")))
            return F.struct(
                F.concat(state["out"], gap, F.coalesce(tag, F.lit(""))).alias("out"),
                F.greatest(state["at"], s["end"]).alias("at"),
            )

        rest = lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.length(text)))
        return F.aggregate(spans, start, step, rest)

    clean = F.when(F.size("_spans") > 0, let(F.col("_spans"), replaced)).otherwise(F.col(text))
    return found.withColumn(text, clean).drop("_spans", "_certain")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: certain spans counted by kind, and
    digests and lists of the spans."""
    found = find(tables.documents(spark, folder).select("doc_id", "text"))
    count = lambda i: F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
