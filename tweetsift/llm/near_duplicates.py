"""Near-duplicate documents through SetSketch registers.

A document is the set of its distinct runs of ``SHINGLE_WORDS`` words. Documents
belong together when their sets overlap by ``MIN_PERCENT`` percent or more,
directly or through others.

1. Each set is sketched: every element scatters random points over the
   registers, and a register keeps its smallest point on an exponential scale.
   Two registers agree about as often as the sets overlap. Equal sets are
   handled once from here on.
2. Bands of registers that agree make two sets candidates. Each set is linked
   with one member of its bucket only, so links grow with the number of sets.
   The overlap is estimated from all registers by maximum likelihood, and links
   that came about by chance are dropped.
3. Where links were dropped, as among many documents with one licence text, two
   near copies may both have lost theirs. The sets of such buckets are joined on
   their rarest shingles, which finds every pair that overlaps enough.
4. The candidates that hang together form a family. All sets of a family are
   compared in full, in blocks of bounded size, whatever linked them.

A pair at exactly 80 percent shares no band with a probability below one in a
million; a pair that shares one ends up in the same family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetsift.llm import tables
from tweetsift.llm.components import components
from tweetsift.llm.stages import stored
from tweetsift.llm.words import Words, hashed_words, mix, ngram_hashes
from tweetsift.operators.joins import join_checked

SHINGLE_WORDS = 5
MIN_PERCENT = 80

BANDS = 60
BAND_REGISTERS = 7
REGISTERS = BANDS * BAND_REGISTERS
# Ratio of neighbouring register values, and the value of a point at 1.
SCALE_BASE = 1.001
SCALE_TOP = 20_000
# Points drawn at a time while a block of texts is sketched.
POINTS_AT_A_TIME = 1 << 15
# Links estimated below this overlap came about by chance.
CHANCE_OVERLAP = 0.4

# Shingles are counted in this many hash buckets to tell rare from common ones.
COUNT_BUCKETS = 1 << 20

# Sets of one family that are compared with one another in one task.
BLOCK_SETS = 512


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text index and hash, sorted. A text
    with fewer than ``n`` words is one shingle; without words it has none."""
    grams = ngram_hashes(words.hash, n)
    owner = words.text[: len(grams)]
    inside = owner == words.text[n - 1 :][: len(grams)]
    owners, hashes = [owner[inside]], [grams[inside]]
    bounds = words.bounds()
    for text in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < n)):
        run = words.hash[bounds[text] : bounds[text + 1]]
        owners.append(np.array([text]))
        hashes.append(mix(ngram_hashes(run, len(run)) + np.uint64(len(run))))
    owner, value = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.ones(len(value), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[first], value[first]


def sketch(owner: np.ndarray, value: np.ndarray, n_texts: int) -> np.ndarray:
    """The registers of each text's set, one row per text.

    Every element sends out points at exponentially distributed steps, each to
    a random register. A text's elements stop once they are past its largest
    register, so large sets cost only a few points an element. The fewer
    elements are left, the more points each sends out at a time: a set of one
    element needs thousands.
    """
    lowest = np.full(n_texts * REGISTERS, np.inf)
    first = owner.astype(np.int64) * REGISTERS
    at, drawn = np.zeros(len(value)), 0
    while len(value):
        steps = np.arange(drawn, drawn + max(POINTS_AT_A_TIME // len(value), 1), dtype=np.uint64)
        drawn += len(steps)
        state = mix(value[:, None] + (steps + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        gaps[:, 0] += at
        points = np.cumsum(gaps, axis=1)
        register = ((mix(state) >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        np.minimum.at(lowest, (first[:, None] + register.astype(np.int64)).ravel(), points.ravel())
        largest = lowest.reshape(n_texts, REGISTERS).max(axis=1)
        at = points[:, -1]
        active = at < largest[first // REGISTERS]
        first, value, at = first[active], value[active], at[active]
    # Points of a register come at rate 1 / REGISTERS for each element.
    scaled = SCALE_TOP - np.log(np.maximum(lowest, 1e-300) / REGISTERS) / np.log(SCALE_BASE)
    return np.clip(scaled, 0, 65_535).astype("<u2").reshape(n_texts, REGISTERS)


def estimated_overlap(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from how many registers
    are larger, equal and smaller, and the sizes of both sets."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x):
        ratio = (SCALE_BASE - 1) / SCALE_BASE
        return np.clip(-np.log1p(-x * ratio) / np.log(SCALE_BASE), 1e-12, 1)

    p_more, p_less = chance(u - v * j), chance(v - u * j)
    p_equal = np.maximum(1 - p_more - p_less, 1e-12)
    likelihood = more * np.log(p_more) + less * np.log(p_less) + (a.shape[1] - more - less) * np.log(p_equal)
    return j[np.arange(len(j)), likelihood.argmax(axis=1)]


def _sketch_texts(shingle_words: int):
    schema = pa.schema(
        [("text_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("registers", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), lower=True):
                owner, value = shingle_sets(words, shingle_words)
                size = np.bincount(owner, minlength=words.n_texts)
                registers = sketch(owner, value, words.n_texts)
                rows = batch.column(0).slice(words.first_text, words.n_texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows,
                        pa.array(size, pa.int64()),
                        pa.array(set_ids(owner, value, words.n_texts)),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                    ],
                    schema=schema,
                )

    return run


def set_ids(owner: np.ndarray, value: np.ndarray, n_texts: int) -> np.ndarray:
    """A 64-bit id of each text's set, the same for equal sets."""
    total = np.zeros(n_texts, np.uint64)
    np.add.at(total, owner, mix(value ^ np.uint64(0xD6E8FEB86659FD93)))
    return mix(total).view(np.int64)


def _band_keys(registers: pa.Array) -> pa.Array:
    rows = np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(-1, BANDS, BAND_REGISTERS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_REGISTERS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i].astype(np.uint64))
    offsets = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set and the smallest of a bucket it is in; ``likely``
    tells whether they seem to overlap."""
    band_keys = F.arrow_udf(_band_keys, "array<long>")
    bands = sets.select(F.col("set_id").alias("a"), F.explode(band_keys("registers")).alias("band"))
    shared = bands.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top")
    shared = stored(shared.select("band", "b"), "shared-bands")
    links = bands.join(shared, "band").where("a <> b").select("a", "b").distinct()
    return stored(_estimated(links, sets), "candidates")


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links that connect the same sets as the candidate links ``links``.

    A set keeps the link to its smallest ``b``; its other ones are linked with that
    one in its place. Near copies have most of these in common, so a large group
    is left with about one link a set instead of one a band.
    """
    # A set has one ``b`` a band at most, so the arrays are short.
    stars = links.groupBy("a").agg(F.min("b").alias("low"), F.collect_set("b").alias("others"))
    ends = F.explode(F.array_append("others", F.col("a")))
    return stars.select(ends.alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def _estimated(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``likely`` to pairs (a, b) of sets: false where the registers show
    that they share a band or a shingle by chance."""
    side = lambda name: sets.select(
        F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}")
    )

    def overlap(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(r.to_pylist()), "<u2").reshape(-1, REGISTERS) for r in (a, b)]
        return pa.array(estimated_overlap(*rows, n_a.to_numpy(), n_b.to_numpy()))

    estimate = F.arrow_udf(overlap, "double")
    likely = estimate("r_a", "r_b", "n_a", "n_b") >= CHANCE_OVERLAP
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", likely.alias("likely"))


def _count_shingles(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for words in hashed_words(batch.column(1), lower=True):
                _, value = shingle_sets(words, shingle_words)
                np.add.at(counts, (value % np.uint64(COUNT_BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def _rarest_shingles(shingle_words: int, min_percent: int, counts: np.ndarray):
    """Of each set the rarest shingles, one of which any set that overlaps
    enough must share. ``n_left`` counts the set's shingles from this one on."""
    schema = pa.schema([(name, pa.int64()) for name in ("set_id", "shingle", "n_left", "n")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), lower=True):
                owner, value = shingle_sets(words, shingle_words)
                order = np.lexsort((value, counts[(value % np.uint64(len(counts))).astype(np.int64)], owner))
                value = value[order]
                n = np.bincount(owner, minlength=words.n_texts)[owner]
                n_left = n - (np.arange(len(owner)) - np.searchsorted(owner, owner))
                rare = 100 * n_left >= min_percent * n
                ids = batch.column(0).slice(words.first_text, words.n_texts).to_numpy()
                columns = ids[owner[rare]], value[rare].view(np.int64), n_left[rare], n[rare]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return run


def _links_beside(
    links: DataFrame,
    families: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    min_percent: int,
) -> DataFrame:
    """Links between sets whose common bucket lost a link, unless likely links
    connect them already. ``families`` has the components of the likely links.

    Sets that overlap enough share one of their rarest shingles, in whatever
    order all shingles are ranked. Ranking by count keeps text that many
    documents share out of the join.
    """
    smallest = links.where("NOT likely").select("b").distinct()
    members = links.join(smallest, "b").select("a").union(smallest).distinct().withColumnRenamed("a", "set_id")
    family = families.select(F.col("node").alias("set_id"), "component")
    members = stored(
        members.join(sets.select("set_id", "text_id"), "set_id")
        .join(family, "set_id", "left")
        .select("set_id", "text_id", F.coalesce("component", "set_id").alias("family")),
        "crowded-sets",
    )
    crowded = join_checked(texts, members, ["text_id"]).select("set_id", "text")
    rows = crowded.mapInArrow(_count_shingles(shingle_words), "bucket long, n long")
    rows = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    rarest = crowded.mapInArrow(
        _rarest_shingles(shingle_words, min_percent, counts), "set_id long, shingle long, n_left long, n long"
    )
    rarest = stored(join_checked(rarest.distinct(), members.drop("text_id"), ["set_id"]), "rare-shingles")
    between = rarest.groupBy("shingle").agg(F.min("family").alias("low"), F.max("family").alias("high"))
    rarest = rarest.join(between.where("low < high").select("shingle"), "shingle")
    a, b = rarest.alias("a"), rarest.alias("b")
    least = F.least("a.n_left", "b.n_left") * (100 + min_percent)
    enough = least >= (F.col("a.n") + F.col("b.n")) * min_percent
    apart = (F.col("a.set_id") > F.col("b.set_id")) & (F.col("a.family") != F.col("b.family"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & enough)
    pairs = pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    return _estimated(pairs, sets).where("likely").select("a", "b")


def _compare_block(shingle_words: int, min_percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(block: pa.Table) -> pa.Table:
        ids, owner, value = _block_sets(block, shingle_words)
        links = overlapping(owner, value, len(ids), min_percent)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]}, schema=schema)

    return run


def _block_sets(block: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct sets of a block's texts."""
    column = block.column("text").combine_chunks()
    wanted = block.column("set_id").to_numpy()
    ids, owners, values = [], [], []
    seen = set()
    for words in hashed_words(column, lower=True):
        owner, value = shingle_sets(words, shingle_words)
        found = set_ids(owner, value, words.n_texts)
        bounds = np.searchsorted(owner, np.arange(words.n_texts + 1))
        for i in range(words.n_texts):
            if found[i] == wanted[words.first_text + i] and found[i] not in seen:
                seen.add(found[i])
                values.append(value[bounds[i] : bounds[i + 1]])
                owners.append(np.full(len(values[-1]), len(ids)))
                ids.append(found[i])
    if not ids:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.array(ids), np.concatenate(owners), np.concatenate(values)


def overlapping(owner: np.ndarray, value: np.ndarray, n: int, min_percent: int) -> np.ndarray:
    """Links that connect all sets that overlap enough: every such pair lies
    in one component, but pairs that already do are not listed."""
    size = np.bincount(owner, minlength=n)
    order = np.argsort(value, kind="stable")
    _, group, count = np.unique(value[order], return_inverse=True, return_counts=True)
    start = np.cumsum(count) - count
    group_of = np.empty(len(value), np.int64)
    group_of[order] = group
    holders = owner[order]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    parent = np.arange(n)
    links = []
    for i in range(n):
        groups = group_of[bounds[i] : bounds[i + 1]]
        groups = groups[count[groups] > 1]
        lengths = count[groups]
        at = np.repeat(start[groups] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[at], minlength=n)
        close = 100 * common >= min_percent * (size + size[i] - common)
        for j in np.flatnonzero(close[:i] & (parent[:i] != parent[i])):
            if parent[j] != parent[i]:
                links.append((i, j))
                parent[parent == parent[i]] = parent[j]
    return np.array(links, np.int64).reshape(-1, 2)


def _verified_links(texts: DataFrame, families: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Compare the sets of each family in full.

    ``texts`` has text_id and text; ``families`` has text_id, set_id, family.
    A family of several blocks meets in one group per pair of blocks.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("n_blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks").cast("int"))
    members = join_checked(texts, placed, ["text_id"]).dropDuplicates(["text_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    groups = members.select("family", "set_id", "text", "block", other.alias("other")).select(
        "family",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "set_id",
        "text",
    )
    return groups.groupBy("family", "low", "high").applyInArrow(
        _compare_block(shingle_words, min_percent), "a long, b long"
    )


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: the key, ``text_id`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the smallest key among the documents it
    belongs with) and ``kept``.

    ``kept`` is true for the row with that key; rows that repeat it are all
    kept. Null and empty texts belong with nothing and stay. A null key is never
    the smallest unless all keys of the group are null; its ``component_id``
    then is null. Other columns are left out.
    """
    body = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    body = body.withColumn("text_id", F.xxhash64("text"))
    sketched = stored(
        body.select("text_id", "text").mapInArrow(
            _sketch_texts(shingle_words), "text_id long, n_shingles long, set_id long, registers binary"
        ),
        "sketches",
    )
    sets = stored(sketched.where("n_shingles > 0").dropDuplicates(["set_id"]), "sets")
    candidates = _candidate_links(sets)
    families = components(_fewer_links(candidates.where("likely")))
    if not candidates.where("NOT likely").isEmpty():
        texts = body.select("text_id", "text")
        beside = _links_beside(candidates, families, texts, sets, shingle_words, min_percent)
        families = components(families.selectExpr("node AS a", "component AS b").union(beside))
    families = families.select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    families = families.join(sets.select("set_id", "text_id"), "set_id")
    links = _verified_links(body.select("text_id", "text"), families, shingle_words, min_percent)
    joined = components(links).select(F.col("node").alias("set_id"), "component")
    set_of = sketched.select("text_id", "n_shingles", "set_id").distinct()
    set_of = stored(
        set_of.join(joined, "set_id", "left").select(
            "text_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
        ),
        "members",
    )
    rows = body.select("key", "text_id").join(set_of, "text_id")
    first = rows.where("n_shingles > 0").groupBy("component").agg(F.min("key").alias("first"))
    rows = rows.join(stored(first, "first-keys"), "component", "left")
    alone = F.col("n_shingles") == 0
    return rows.select(
        F.col("key").alias(key),
        "text_id",
        "n_shingles",
        F.when(alone, F.col("key")).otherwise(F.col("first")).alias("component_id"),
        (alone | F.col("key").eqNullSafe(F.col("first"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest key of each group.

    Of rows that repeat both key and text one stays. All columns stay.
    """
    groups = group_near_duplicates(docs, key, text)
    dropped = groups.where("NOT kept").select(F.col(key).alias("_key"), F.col("text_id").alias("_dropped"))
    rows = docs.withColumn("_text_id", F.xxhash64(F.coalesce(text, F.lit(""))))
    same = (F.col("_text_id") == F.col("_dropped")) & rows[key].eqNullSafe(F.col("_key"))
    return rows.join(dropped, same, "left_anti").dropDuplicates([key, "_text_id"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs overlap by 80 percent."""
    groups = group_near_duplicates(tables.documents(spark, folder), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
