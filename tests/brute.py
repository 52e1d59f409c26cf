"""Plain-Python versions of the delivery rules, to check the Spark jobs against.

They read the small test tables with pyarrow and follow the written rules
line by line with Python's ``json`` module, sharing no code with the library.
"""

from __future__ import annotations

import json
import re

LONG = {"ts", "sessionId", "itemInSession", "status", "registration"}
DOUBLE = {"length"}
EVENT_FIELDS = [
    "ts", "userId", "firstName", "lastName", "gender", "level", "page", "song", "artist", "length",
    "sessionId", "itemInSession", "location", "userAgent", "auth", "method", "status", "registration",
]
SONG_STRING = {"artist_id", "artist_location", "artist_name", "song_id", "title"}
SONG_DOUBLE = {"artist_latitude", "artist_longitude", "duration"}
SONG_LONG = {"num_songs", "year"}


def _reject_constant(name):
    raise ValueError(name)


def one_object(text):
    """The dict when the text is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def blank(text):
    return text is None or re.fullmatch(r"\s*", text) is not None


def as_string(v, text_kinds):
    k = kind(v)
    if k == "string":
        return v
    if k in text_kinds:
        return json.dumps(v)
    return None


def as_long(v):
    if kind(v) == "integer" and -(2**63) <= v < 2**63:
        return v
    return None


def as_double(v):
    return float(v) if kind(v) in ("integer", "number") else None


def line_status(line):
    if blank(line):
        return "empty"
    d = one_object(line)
    if d is None:
        return "malformed"
    if "ts" not in d or kind(d["ts"]) != "integer":
        return "bad_ts"
    for f in ("sessionId", "itemInSession", "status", "registration"):
        if f in d and d[f] is not None and kind(d[f]) != "integer":
            return "bad_type"
    if "length" in d and d["length"] is not None and kind(d["length"]) not in ("integer", "number"):
        return "bad_type"
    return "ok"


def parse_event(line):
    d = one_object(line) or {}
    out = {}
    for f in EVENT_FIELDS:
        v = d.get(f)
        if f in LONG:
            out[f] = as_long(v)
        elif f in DOUBLE:
            out[f] = as_double(v)
        else:
            out[f] = as_string(v, ("integer", "number", "boolean"))
    return out


def file_records(body):
    """JSON object texts of a readable catalog body, else an empty list."""
    if blank(body):
        return []
    if one_object(body) is not None:
        return [body]
    lines = [x for x in re.split(r"\r?\n", body) if not blank(x)]
    if lines and all(one_object(x) is not None for x in lines):
        return lines
    return []


def file_status(body):
    if blank(body):
        return "empty", 0
    recs = file_records(body)
    if not recs:
        return "malformed", 0
    docs = [one_object(r) for r in recs]
    if any(kind(d.get("song_id")) != "string" for d in docs):
        return "no_song_id", len(recs)
    for d in docs:
        for f in ("year", "num_songs", "duration", "artist_latitude", "artist_longitude"):
            if f in d and d[f] is not None and kind(d[f]) not in ("integer", "number"):
                return "bad_type", len(recs)
    return "ok", len(recs)


def parse_record(text):
    d = one_object(text)
    out = {}
    for f in ["song_id", "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
              "artist_longitude", "year", "duration", "num_songs"]:
        v = d.get(f)
        if f in SONG_STRING:
            out[f] = as_string(v, ("integer", "number"))
        elif f in SONG_DOUBLE:
            out[f] = as_double(v)
        else:
            out[f] = as_long(v)
    return out
