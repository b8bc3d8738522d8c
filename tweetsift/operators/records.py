"""DataFrame transforms from raw lines to the tweet table.

Each function takes and returns a DataFrame and composes with
``DataFrame.transform``. None of them shuffles: decoding, validation and
projection are one pipelined, per-row stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetsift.functions import records as R
from tweetsift.schema import REQUIRED_KEYS, TWEET_COLUMNS


def _passthrough(df: DataFrame, value: str) -> list[str]:
    return [c for c in df.columns if c != value]


def decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded form of ``value`` as column ``_decoded`` (kept beside
    every other column), decoding each line exactly once."""
    return df.selectExpr("*", R.decode_once(value))


def classify(df: DataFrame, value: str = "value", keep_value: bool = True) -> DataFrame:
    """Give every raw line the six tweet columns plus ``reason``.

    ``reason`` is NULL for a valid tweet and otherwise the first failing
    check; a dropped line has NULL tweet columns. Columns of ``df`` other
    than ``value`` are carried along, and ``value`` itself when
    ``keep_value`` is true. No line raises.

    The plan is decode (a generator), then one projection computing each
    member's checks once, then a second one-row generator giving the
    reason, then a projection building the fields. Filters on the reason
    stop at the second generator, so they never re-run the decode or the
    checks, and text a query does not read is never copied.
    """
    others = [R.quote(c) for c in _passthrough(df, value)]
    keep = [*others, R.quote(value)] if keep_value else others
    extracted = [
        f"CASE WHEN reason IS NULL THEN {expr} END AS {R.quote(name)}" for name, expr in R.fields().items()
    ]
    return (
        decode(df, value)
        .selectExpr(*others, R.quote(value), *R.line_facts())
        .selectExpr("*", R.exact_numbers(value), R.exact_texts(value), R.broken_json(value))
        .selectExpr("*", R.reason_once())
        .selectExpr(*keep, *extracted, "reason")
    )


def parse_tweets(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Raw lines to valid tweets: the six tweet columns, preceded by the
    columns named in ``keep``. Every unusable line is dropped."""
    keep = list(keep or [])
    return (
        classify(df.select(*keep, value), value, keep_value=False)
        .where("reason IS NULL")
        .select(*keep, *TWEET_COLUMNS)
    )


def key_presence(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per line that holds exactly one JSON object, with a
    ``has_<key>`` flag for each required top-level key (true even when the
    key holds JSON null). Other lines give no row."""
    keep = [R.quote(c) for c in (keep or [])]
    flags = [f"{R.has_key(k)} AS {R.quote(R.FACT + k + '_p')}" for k in REQUIRED_KEYS]
    return (
        decode(df.select(*(keep or []), value), value)
        .selectExpr(*keep, R.quote(value), f"{R.is_malformed()} AS {R.quote(R.FACT + 'malformed')}", *flags)
        .selectExpr("*", R.broken_json(value))
        .where(f"NOT {R.quote(R.FACT + 'malformed')} AND NOT {R.quote(R.FACT + 'broken')}")
        .selectExpr(*keep, *[f"{R.listed_key(value, k)} AS has_{k}" for k in REQUIRED_KEYS])
    )


def filter_language(df: DataFrame, language: str) -> DataFrame:
    """Keep tweets whose language tag equals ``language`` exactly: case and
    white space count, and nothing is detected from the text."""
    return df.where(F.col("language") == F.lit(language))


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping every duplicate."""
    if not dfs:
        raise ValueError("union_inputs needs at least one DataFrame")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def to_json_lines(df: DataFrame, columns: list[str] | None = None, name: str = "json") -> DataFrame:
    """Render the tweet columns of each row as one JSON object string.

    Members follow ``columns`` (the six tweet columns by default), integers
    are JSON numbers and NULL members are left out. Line breaks inside
    strings are escaped, so each string is one line.
    """
    columns = columns or TWEET_COLUMNS
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}).alias(name))


def with_integer(df: DataFrame, name: str, path: str, value: str = "value") -> DataFrame:
    """Add column ``name``, the integer that each line holds at ``path``, a dotted
    list of keys. Integers are read like tweet ids; NULL where there is none."""
    out = df
    for expressions in R.other_integer(value, path):
        out = out.selectExpr("*", *expressions)
    return out.select(*df.columns, F.col("_integer").alias(name))
