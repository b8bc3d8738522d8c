"""Hand-written raw lines and what the decoder must make of each.

All values are made up for the tests. ``KEEP`` rows start from ``BASE`` with
the listed columns replaced; every other row names the reason it is dropped.
"""

from __future__ import annotations

BASE = {
    "tweetId": 1,
    "text": "hola",
    "userId": 7,
    "userName": "ana",
    "language": "es",
    "timestampMs": 1526151600123,
}

_U = '"user":{"id":7,"name":"ana"}'
_TS = '"timestamp_ms":"1526151600123"'


def _line(id_='"id":1', text='"text":"hola"', user=_U, lang='"lang":"es"', ts=_TS, extra=""):
    parts = [p for p in (id_, text, user, lang, ts) if p]
    return "{" + ",".join(parts) + extra + "}"


GOOD = _line()

# (line, expected): expected is a dict of replaced columns for a kept line,
# or the reason string for a dropped one.
CASES: list[tuple[str, object]] = [
    # kept
    (GOOD, {}),
    (_line(ts='"timestamp_ms":1526151600123'), {}),
    (_line(id_='"id":"12"'), {"tweetId": 12}),
    (_line(id_='"id":9007199254740993'), {"tweetId": 9007199254740993}),
    (_line(id_='"id":-1.9'), {"tweetId": -1}),
    (_line(id_='"id":1e3'), {"tweetId": 1000}),
    (_line(text='"text":""'), {"text": ""}),
    (_line(text='"text":42'), {"text": "42"}),
    (_line(text='"text":true'), {"text": "true"}),
    (_line(text='"text":"a\\n\\"b\\" <&> ñ 😀"'), {"text": 'a\n"b" <&> ñ 😀'}),
    (_line(user='"user":{"name":"ana"}'), {"userId": None}),
    (_line(user='"user":{"id":7}'), {"userName": None}),
    (_line(user='"user":{}'), {"userId": None, "userName": None}),
    (_line(extra=',"extra":{"id":99,"lang":"en"}'), {}),
    (_line(lang='"lang":"ES"'), {"language": "ES"}),
    (_line(extra=',"lang":"en"'), {"language": "en"}),
    (
        "{'id':1,'text':'hola','user':{'id':7,'name':'ana'},'lang':'es',"
        "'timestamp_ms':'1526151600123'}",
        {},
    ),
    ("\ufeff" + GOOD, {}),
    (_line(id_='"id":"+12"'), {"tweetId": 12}),
    (_line(user='"user":{"id":"7","name":"  ana  "}'), {"userName": "  ana  "}),
    (_line(text='"text":"\\u2028x\\ud83d\\ude00"'), {"text": "\u2028x\U0001F600"}),
    # missing or invalid fields
    (_line(id_=""), "missing_id"),
    (_line(text=""), "missing_text"),
    (_line(user=""), "missing_user"),
    (_line(lang=""), "missing_lang"),
    (_line(ts=""), "missing_timestamp_ms"),
    (_line(text="", lang=""), "missing_text"),
    ('{"delete":{"status":{"id":1}}}', "missing_id"),
    ('{"limit":{"track":5}}', "missing_id"),
    (_line(id_='"ID":1'), "missing_id"),
    (_line(lang='"lang":null'), "invalid_lang"),
    (_line(id_='"id":"abc"'), "invalid_id"),
    (_line(id_='"id":true'), "invalid_id"),
    (_line(id_='"id":null'), "invalid_id"),
    (_line(text='"text":{"a":1}'), "invalid_text"),
    (_line(text='"text":null'), "invalid_text"),
    (_line(user='"user":"ana"'), "invalid_user"),
    (_line(user='"user":[1]'), "invalid_user"),
    (_line(user='"user":null'), "invalid_user"),
    (_line(user='"user":{"id":null,"name":"ana"}'), "invalid_user_id"),
    (_line(user='"user":{"id":"x7","name":"ana"}'), "invalid_user_id"),
    (_line(user='"user":{"id":7,"name":null}'), "invalid_user_name"),
    (_line(user='"user":{"id":7,"name":{"a":1}}'), "invalid_user_name"),
    (_line(lang='"lang":["es","en"]'), "invalid_lang"),
    (_line(ts='"timestamp_ms":" 12 "'), "invalid_timestamp_ms"),
    (_line(ts='"timestamp_ms":"soon"'), "invalid_timestamp_ms"),
    (_line(ts='"timestamp_ms":""'), "invalid_timestamp_ms"),
    (_line(ts='"timestamp_ms":"1.5"'), "invalid_timestamp_ms"),
    # not exactly one JSON object
    ("", "malformed"),
    ("   ", "malformed"),
    ("null", "malformed"),
    ("42", "malformed"),
    ('"text"', "malformed"),
    ("[" + GOOD + "]", "malformed"),
    (GOOD[:-1], "malformed"),
    (GOOD[:20], "malformed"),
    (GOOD + " junk", "malformed"),
    (GOOD + GOOD, "malformed"),
    (GOOD + "," + GOOD, "malformed"),
    ("\ufeff\ufeff" + GOOD, "malformed"),
    # accepted differences from a lenient per-record decoder
    (_line(id_='"id":9223372036854775808'), "invalid_id"),
    (_line(id_='"id":[1]'), "invalid_id"),
    ('{"id":1,text:"hola",' + _U + ',"lang":"es",' + _TS + "}", "malformed"),
    (_line(text='"text":1.50'), {"text": "1.5"}),
    (_line(user='"user":{"id":7,"id":8}'), "missing_user"),
    (GOOD + "] junk", {}),
    (_line(text='"text":"\\ud83d"'), {"text": "?"}),
    (_line(text='"text":"a\tb"'), "malformed"),
]

# Numbers written with an exponent keep the value as written.
CASES += [
    (_line(id_='"id":1.8967482807342922e+18'), {"tweetId": 1896748280734292200}),
    (_line(id_='"id":1.896750032418263e+18'), {"tweetId": 1896750032418263000}),
    (_line(id_='"id":-2.5E2'), {"tweetId": -250}),
    (_line(id_='"id":1.5e300'), "invalid_id"),
    (_line(id_='"id":NaN'), "invalid_id"),
    (_line(ts='"timestamp_ms":1.7145e12'), {"timestampMs": 1714500000000}),
    (_line(id_='"id":"n/a"'), "invalid_id"),
    (_line(text='"text":{"full_text":"hola"}'), "invalid_text"),
]

# Invalid JSON inside a member's value: the whole line is malformed, even
# though the other members could be read.
CASES += [
    (_line(text='"text":"bad escape \\u12"'), "malformed"),
    (_line(text='"text":"cut \\ud8', user="", lang="", ts=""), "malformed"),
]

# A key repeated deeper inside user: the line is dropped (the exact reason is
# not pinned; the decoder cannot hold such a user object).
DROPPED: list[str] = [
    _line(user='"user":{"id":7,"name":{"a":1,"a":2}}'),
]
