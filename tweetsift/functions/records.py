"""Spark SQL expressions that decode one raw JSON line into tweet fields.

Everything here is a built-in Spark expression, so decoding runs inside the
JVM and no row ever reaches Python. The expressions are written as Spark
SQL text for ``selectExpr``: a few dozen nested checks then cost one call
into the JVM instead of one per sub-expression.

How a line is read:

* One leading byte-order mark (U+FEFF) is dropped.
* The line is wrapped in ``[`` and ``]`` and decoded by ``from_json`` as an
  array of records whose five interesting members are kept as variants. The
  wrapping makes trailing content visible: a line holding two objects, or an
  object followed by junk, no longer decodes to exactly one element.
* A line is *malformed* unless the array holds exactly one non-NULL record.
* A key that is absent is SQL NULL; a key holding JSON ``null`` is a
  non-NULL variant. That separates ``missing_<key>`` from ``invalid_<key>``.
* Integers convert from JSON numbers (fractions truncate toward zero) and
  from strings of decimal digits with an optional sign; anything else, or a
  value beyond 64 bits, is invalid. A number written with an exponent is
  read exactly as written, not through the nearest double.
* Strings convert from JSON strings, numbers and booleans; objects, arrays
  and JSON ``null`` are invalid.

Decoding is split in steps so that every costly expression runs once per
line: :func:`decode_once` parses the text, :func:`line_facts` takes each
member's type and integer conversions once, :func:`exact_numbers` re-reads
the rare lines with exponent integers, :func:`reason_once` combines those
facts with cheap comparisons, and :func:`fields` extracts the output
columns, which Spark computes only where a query reads them.
"""

from __future__ import annotations

from tweetsift.schema import MALFORMED

# Schema handed to from_json: the five keys the decoder needs, each as a
# variant so that any JSON value survives decoding and can be checked later.
DECODE_SCHEMA = (
    "array<struct<id:variant,text:variant,user:variant,"
    "lang:variant,timestamp_ms:variant>>"
)

# Exact reading of the three integer fields. A number written with an
# exponent (1.8967482807342922e+18) becomes a double inside a variant, and a
# double cannot hold the value as written; read as a decimal it keeps every
# written digit. Scale 18 leaves 20 integer digits, more than 64 bits need.
_EXACT = "decimal(38,18)"
EXACT_SCHEMA = f"array<struct<id:{_EXACT},timestamp_ms:{_EXACT},user:struct<id:{_EXACT}>>>"

# A quoted integer must be a whole decimal number with an optional sign.
_INTEGER_TEXT = "^[+-]?[0-9]+$"

# Column holding the decoded array, and the prefix of the per-member fact
# columns, between the decoding steps.
DECODED = "_decoded"
FACT = "_f_"

# Members that hold integers, with their path inside the exact reading.
LONG_MEMBERS = {"id": "id", "timestamp_ms": "timestamp_ms", "user_id": "user.id"}

# Members that hold text, likewise, and the schema that reads them as written.
TEXT_MEMBERS = {"text": "text", "lang": "lang", "user_name": "user.name"}
TEXT_SCHEMA = "array<struct<text:string,lang:string,user:struct<name:string>>>"


def quote(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _wrapped(value: str) -> str:
    # Spark SQL unescapes the \uFEFF escape in these string literals to the
    # byte-order mark itself.
    v = quote(value)
    no_bom = f"CASE WHEN startswith({v}, '\\uFEFF') THEN substr({v}, 2) ELSE {v} END"
    return f"concat('[', {no_bom}, ']')"


def decode_once(value: str) -> str:
    """The decode of column ``value`` as a one-row generator.

    Catalyst pushes filters below projections by copying the projected
    expression into the condition, which would run the JSON decode once per
    reference. A filter cannot move below a generator, so exploding a
    one-element array keeps exactly one decode per line without adding or
    losing rows. Unparseable text decodes to NULL; nothing raises.
    """
    return f"explode(array(from_json({_wrapped(value)}, '{DECODE_SCHEMA}'))) AS {quote(DECODED)}"


def broken_json(value: str) -> str:
    """True for a line whose text is not valid JSON although the decode kept
    some members.

    The decoder gives up on a member whose value it cannot read and keeps
    the others, so a line broken inside one member (a bad escape in its
    text, say) would look like a line merely missing that member. Only lines
    with a missing member can be such lines, so only they are parsed again,
    as a whole, to tell the two apart; a line that does not parse is
    malformed.
    """
    missing = " OR ".join(f"NOT {_fact(k + '_p')}" for k in ("id", "text", "user", "lang", "timestamp_ms"))
    check = f"json_array_length({_wrapped(value)}) IS NULL"
    return f"CASE WHEN NOT {_fact('malformed')} AND ({missing}) THEN {check} ELSE false END AS {_fact('broken')}"


def exact_texts(value: str) -> str:
    """The line's text members as written, only for lines that hold a number
    there which was read as a double (NULL otherwise): an integer of more than
    38 digits keeps all of them this way."""
    needs = " OR ".join(f"{_fact(name + '_k')} = 'DOUBLE'" for name in TEXT_MEMBERS)
    parsed = f"get(from_json({_wrapped(value)}, '{TEXT_SCHEMA}'), 0)"
    return f"CASE WHEN {needs} THEN {parsed} END AS {_fact('texts')}"


def exact_numbers(value: str) -> str:
    """The line's id, timestamp_ms and user.id read as exact decimals, only
    for lines that write one of them with an exponent (NULL otherwise).

    It is its own projection: ``from_json`` has no generated code, and
    keeping it out of the reason and the fields lets those run in
    whole-stage generated code.
    """
    needs = " OR ".join(f"{_fact(name + '_k')} = 'DOUBLE'" for name in LONG_MEMBERS)
    parsed = f"get(from_json({_wrapped(value)}, '{EXACT_SCHEMA}'), 0)"
    return f"CASE WHEN {needs} THEN {parsed} END AS {_fact('exact')}"


_D = quote(DECODED)
_RECORD = f"(CASE WHEN size({_D}) = 1 THEN get({_D}, 0) END)"
_MALFORMED = f"(coalesce(size({_D}) != 1, true) OR get({_D}, 0) IS NULL)"


def has_key(key: str) -> str:
    """True when the single record of a decoded line holds ``key``, even as
    JSON null."""
    return f"{_RECORD}.{key} IS NOT NULL"


def listed_key(value: str, key: str) -> str:
    """Whether the object of a line has ``key``. The decoder leaves out a
    member whose value repeats a key, so a member that seems to be missing is
    looked up among the object's keys."""
    keys = f"json_object_keys(trim(LEADING '\\uFEFF' FROM {quote(value)}))"
    return f"({_fact(key + '_p')} OR coalesce(array_contains({keys}, '{key}'), false))"


def is_malformed() -> str:
    """True unless the decoded line is exactly one JSON object."""
    return _MALFORMED


def _members() -> dict[str, str]:
    user = f"{_RECORD}.user"
    return {
        "id": f"{_RECORD}.id",
        "text": f"{_RECORD}.text",
        "lang": f"{_RECORD}.lang",
        "timestamp_ms": f"{_RECORD}.timestamp_ms",
        "user_id": f"try_variant_get({user}, '$.id', 'variant')",
        "user_name": f"try_variant_get({user}, '$.name', 'variant')",
    }


def line_facts() -> list[str]:
    """Facts the drop reason needs, one expression each.

    For every member: whether it is present (``_p``), its variant type name
    (``_k``) and its text form (``_s``); integer members also get their
    plain BIGINT conversion (``_l``). ``user_obj`` tells whether ``user`` is
    an object, ``malformed`` whether the line is one JSON object at all.

    A text member is usable exactly when its type is a scalar, so the reason
    never reads the text forms of ``text``, ``lang`` and ``user.name``; Spark
    prunes them from queries that do not output them, and the text is then
    never copied.
    """
    user = f"{_RECORD}.user"
    facts = {
        "malformed": _MALFORMED,
        "user_p": f"{user} IS NOT NULL",
        "user_obj": f"try_variant_get({user}, '$', 'struct<>') IS NOT NULL",
    }
    for name, v in _members().items():
        facts[f"{name}_p"] = f"{v} IS NOT NULL"
        facts[f"{name}_k"] = f"schema_of_variant({v})"
        facts[f"{name}_s"] = f"try_variant_get({v}, '$', 'string')"
        if name in LONG_MEMBERS:
            facts[f"{name}_l"] = f"try_variant_get({v}, '$', 'bigint')"
    return [f"{expr} AS {quote(FACT + name)}" for name, expr in facts.items()]


def _fact(name: str) -> str:
    return quote(FACT + name)


def _is_number(kind: str) -> str:
    return f"({kind} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR startswith({kind}, 'DECIMAL'))"


def _long(name: str) -> str:
    return _integer(name, f"{_fact('exact')}.{LONG_MEMBERS[name]}")


def _integer(name: str, exact: str) -> str:
    kind, text, plain = _fact(f"{name}_k"), _fact(f"{name}_s"), _fact(f"{name}_l")
    exact = f"try_cast({exact} AS BIGINT)"
    integer_text = f"({kind} = 'STRING' AND {text} RLIKE '{_INTEGER_TEXT}')"
    return (
        f"(CASE WHEN {kind} = 'DOUBLE' THEN {exact} "
        f"WHEN {_is_number(kind)} OR {integer_text} THEN {plain} END)"
    )


def _is_text(name: str) -> str:
    kind = _fact(f"{name}_k")
    return f"({kind} IN ('STRING', 'BOOLEAN') OR {_is_number(kind)})"


def _text(name: str) -> str:
    written = f"{_fact('texts')}.{TEXT_MEMBERS[name]}"
    return (
        f"(CASE WHEN {_fact(name + '_k')} = 'DOUBLE' AND {written} RLIKE '{_INTEGER_TEXT}' THEN {written} "
        f"WHEN {_is_text(name)} THEN {_fact(name + '_s')} END)"
    )


def reason() -> str:
    """The drop reason from the columns of :func:`line_facts`,
    :func:`broken_json` and :func:`exact_numbers`: NULL for a valid tweet, otherwise the first
    failing check in this order: shape, id, text, user, user.id, user.name,
    lang, timestamp_ms."""
    checks = [
        (f"{_fact('malformed')} OR {_fact('broken')}", MALFORMED),
        (f"NOT {_fact('id_p')}", "missing_id"),
        (f"{_long('id')} IS NULL", "invalid_id"),
        (f"NOT {_fact('text_p')}", "missing_text"),
        (f"NOT {_is_text('text')}", "invalid_text"),
        (f"NOT {_fact('user_p')}", "missing_user"),
        (f"NOT {_fact('user_obj')}", "invalid_user"),
        (f"{_fact('user_id_p')} AND {_long('user_id')} IS NULL", "invalid_user_id"),
        (f"{_fact('user_name_p')} AND NOT {_is_text('user_name')}", "invalid_user_name"),
        (f"NOT {_fact('lang_p')}", "missing_lang"),
        (f"NOT {_is_text('lang')}", "invalid_lang"),
        (f"NOT {_fact('timestamp_ms_p')}", "missing_timestamp_ms"),
        (f"{_long('timestamp_ms')} IS NULL", "invalid_timestamp_ms"),
    ]
    return "CASE " + " ".join(f"WHEN {cond} THEN '{label}'" for cond, label in checks) + " END"


def reason_once() -> str:
    """:func:`reason` as a one-row generator, so that filters on the reason
    stop above it instead of copying the checks below it."""
    return f"explode(array({reason()})) AS reason"


def fields() -> dict[str, str]:
    """The six tweet columns from the facts of a line; each is computed only
    when a query uses it."""
    return {
        "tweetId": _long("id"),
        "text": _text("text"),
        "userId": _long("user_id"),
        "userName": _text("user_name"),
        "language": _text("lang"),
        "timestampMs": _long("timestamp_ms"),
    }


def may_hold(value: str, key: str) -> str:
    """False only for lines that cannot have ``key`` with a value other than
    null. Most lines are told apart this way without parsing them again. A key
    may be spelled with escaped letters."""
    v = quote(value)
    return f"""({v} RLIKE '"{key}"\\\\s*:\\\\s*[^n\\\\s]' OR {v} RLIKE '\\\\\\\\u00[4-7]')"""


def other_integer(value: str, path: str) -> list[list[str]]:
    """The integer at ``path`` (``delete.status.id``, say) of a line, which need
    not be a valid tweet, converted like a tweet id. Some projections, one after
    another, so that each line is parsed once; the last one gives ``_integer``.
    It is NULL unless the line is exactly one JSON object that holds such a value.
    """
    top, *inner = path.split(".")
    wrapped, member, members = _wrapped(value), _fact("member"), _fact("members")
    found = f"from_json({wrapped}, 'array<struct<{top}:variant>>')"
    at = f"try_variant_get({member}, '$.{'.'.join(inner)}', 'variant')" if inner else member
    kind = _EXACT
    for key in reversed(path.split(".")):
        kind = f"struct<{key}:{kind}>"
    one = f"CASE WHEN size({members}) = 1 AND json_array_length({wrapped}) = 1 THEN get({members}, 0).{top} END"
    exact = f"CASE WHEN {_fact('other_k')} = 'DOUBLE' THEN get(from_json({wrapped}, 'array<{kind}>'), 0).{path} END"
    return [
        [f"CASE WHEN {may_hold(value, top)} THEN {found} END AS {members}"],
        [f"{one} AS {member}"],
        [
            f"schema_of_variant({at}) AS {_fact('other_k')}",
            f"try_variant_get({at}, '$', 'string') AS {_fact('other_s')}",
            f"try_variant_get({at}, '$', 'bigint') AS {_fact('other_l')}",
        ],
        [f"{exact} AS {_fact('other_exact')}"],
        [f"{_integer('other', _fact('other_exact'))} AS _integer"],
    ]
