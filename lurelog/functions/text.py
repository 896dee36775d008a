"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelog.functions import patterns as P


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Removes leading and trailing white space as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(P.WHITE_SPACE))


def lenient_utf8(c) -> Column:
    """Reads bytes as UTF-8, dropping every byte that is not part of a
    well-formed sequence (Python's ``decode('utf-8', 'ignore')``).

    The bytes are read as Latin-1, so that each byte is one character; each
    well-formed sequence is kept and every other single character is removed;
    the result is turned back into the same bytes and read as UTF-8.
    """
    latin = F.decode(_col(c), "ISO-8859-1")
    kept = F.regexp_replace(latin, F.lit(r"(?s)(" + P.UTF8_SEQUENCE + r")|."), F.lit("$1"))
    return F.decode(F.encode(kept, "ISO-8859-1"), "UTF-8")


def received_text(c) -> Column:
    """The text the honeypot acts on for a received chunk: lenient UTF-8, trimmed."""
    return strip_white_space(lenient_utf8(c))


def redact_tokens(c) -> Column:
    """Hides every ``token=`` value, up to the next white space or ``&``."""
    return F.regexp_replace(_col(c), F.lit(P.TOKEN_VALUE), F.lit(P.TOKEN_REPLACEMENT))


def header_time(c, at_start: bool = False) -> Column:
    """The time of a header line, or null when the line is no header.

    Only the first bracketed run of digits, dashes, spaces and colons counts;
    it must hold a valid ``yyyy-M-d H:m:s`` time (leading zeros optional).
    """
    pattern = P.TIME_BRACKET_AT_START if at_start else P.TIME_BRACKET
    inner = F.regexp_extract(_col(c), pattern, 1)
    parts = F.split(inner, "[- :]")
    field = [F.get(parts, i).cast("int") for i in range(6)]
    valid = inner.rlike(P.TIME_TEXT) & (field[0] >= 1) & (field[5] <= 59)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(field[0], field[1], field[2], field[3], field[4], field[5]),
    )


def port_of_file(c) -> Column:
    """The listening port in a port log's file name, as INT."""
    return F.regexp_extract(_col(c), P.PORT_FROM_FILE_NAME, 1).try_cast("int")


def endpoint_ip(c) -> Column:
    return F.split_part(_col(c), F.lit(":"), F.lit(1))


def endpoint_port(c) -> Column:
    return F.split_part(_col(c), F.lit(":"), F.lit(2))


def endpoint_ok(endpoint, honeypot_port) -> Column:
    """True when an endpoint is exactly one ':' between a non-empty ip and a
    client port, and both ports fit a 32-bit signed integer."""
    ep = _col(endpoint)
    client = endpoint_port(ep)
    return (
        (F.size(F.split(ep, ":")) == 2)
        & (endpoint_ip(ep) != "")
        & client.rlike("^[0-9]+$")
        & client.try_cast("int").isNotNull()
        & _col(honeypot_port).try_cast("int").isNotNull()
    )


def nonempty_group(c, pattern: str, idx: int) -> Column:
    """``regexp_extract`` that gives null instead of '' when nothing matches."""
    return F.nullif(F.regexp_extract(_col(c), pattern, idx), F.lit(""))


GEO_SCHEMA = ", ".join(f"{k} STRING" for k in P.GEO_KEYS) + ", _corrupt STRING"


def geo_answer(body) -> Column:
    """Parses a geolocation answer into a struct ``ok, as_name, as_domain,
    country, continent`` as the honeypot prints it.

    ``ok`` is true for a valid JSON object. A missing key reads 'Unknown', a
    JSON null 'None', a string its decoded value and any other value its JSON
    text; all four are null when the body is no valid object.
    """
    b = _col(body)
    keys = F.json_object_keys(b)
    parsed = F.from_json(b, GEO_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    # In an array, text after the object makes the whole invalid.
    alone = F.size(F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})) == 1
    ok = keys.isNotNull() & parsed["_corrupt"].isNull() & F.coalesce(alone, F.lit(False))
    fields = []
    for k in P.GEO_KEYS:
        value = (
            F.when(~ok, F.lit(None).cast("string"))
            .when(~F.array_contains(keys, k), F.lit(P.GEO_MISSING))
            .when(parsed[k].isNull(), F.lit(P.GEO_NULL))
            .otherwise(parsed[k])
        )
        fields.append(value.alias(k))
    return F.struct(ok.alias("ok"), *fields)


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later``, without any time zone."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def seconds_between(later, earlier) -> Column:
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def hour_start(c) -> Column:
    """Start of the one-hour window [h, h + 1 h) that holds a naive time."""
    return F.window(_col(c), "1 hour").start


def day_of(c) -> Column:
    return _col(c).cast("date")
