"""From raw port-log lines to classified events.

The honeypot appends one text log per listening port. A record is a header
line ``[yyyy-MM-dd HH:mm:ss] <message>`` plus the continuation lines after
it, because payloads are logged unescaped and may span lines. The jobs here
rebuild records and events as Spark plans over the ``log_lines`` table:

* ``scan_lines`` - physical lines in file order (``\\r\\n`` and ``\\r`` end
  lines too, as a text-mode reader sees them);
* ``assemble_records`` - headers with their continuation lines;
* ``classify_records`` - the event type and fields of each record;
* ``number_events`` - the total event order ``ord``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS, fill_forward, global_rank

POSITION = ["sensor", "file_name", "line_no", "piece"]
EVENT_ORDER = ["ts", "sensor", "file_name", "line_no", "piece"]
BLOCK_LINES = 1 << 16  # lines of a file that one task joins to records


def scan_lines(log_lines: DataFrame) -> DataFrame:
    """Physical lines of every port log, in file order ``(line_no, piece)``.

    Files not named ``honeypot_port_<digits>.log`` are ignored; copies of a
    ``(sensor, file_name, line_no)`` count once. A stored line is cut at each
    ``\\r\\n`` and lone ``\\r``; a final ``\\r`` only ends the line.
    """
    return _cut_lines(_port_logs(log_lines).dropDuplicates(["sensor", "file_name", "line_no"]))


def _port_logs(log_lines: DataFrame) -> DataFrame:
    return log_lines.filter(F.col("file_name").rlike(P.PORT_LOG_NAME)).select("sensor", "file_name", "line_no", "line")


def _pieces() -> Column:
    """The physical lines in a stored line."""
    cut = F.split(F.regexp_replace("line", r"\r\z", ""), r"\r\n|\r", -1)
    return F.when(F.col("line").contains("\r"), cut).when(F.col("line").isNotNull(), F.array("line"))


def _cut_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line, the ``piece`` of its stored line."""
    rest = [c for c in lines.columns if c != "line"]
    return lines.select(*rest, F.posexplode(_pieces()).alias("piece", "text")).withColumn("piece", F.col("piece").cast("int"))


def count_lines(log_lines: DataFrame) -> int:
    """The number of rows of ``scan_lines``, without moving the text."""
    place = ["sensor", "file_name", "line_no"]
    counted = _port_logs(log_lines).select(*place, F.coalesce(F.size(_pieces()), F.lit(0)).alias("pieces"))
    return counted.groupBy(*place).agg(F.max("pieces").alias("pieces")).agg(F.sum("pieces")).first()[0] or 0


def _header(clean: bool) -> Column:
    """Position and time of a header line, null for any other."""
    ts = T.header_time("text", at_start=clean)
    return F.when(ts.isNotNull(), F.struct(F.col("line_no").alias("h_line"), F.col("piece").alias("h_piece"), ts.alias("h_ts")))


def tie_lines(lines: DataFrame, clean: bool = False, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Adds ``_header`` to each line: position and time of the latest header at
    or before it in its file, null before the first.

    Files can be very large, so the header is found per block of ``bucket_rows``
    line numbers and carried across blocks (see ``fill_forward``).
    """
    return fill_forward(
        lines,
        keys=["sensor", "file_name"],
        order_cols=["line_no", "piece"],
        bucket=F.floor(F.col("line_no") / F.lit(bucket_rows)),
        value=_header(clean),
        out_col="_header",
    )


def join_lines(tied: DataFrame, together: tuple = ("sensor", "file_name")) -> DataFrame:
    """The records of lines that ``tie_lines`` has tied to their headers. Lines
    of one record agree in ``together``."""
    grouped = tied.filter(F.col("_header").isNotNull()).groupBy(*together, "_header").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "piece", "text"))).alias("_lines")
    )
    return grouped.select(
        "sensor",
        "file_name",
        F.col("_header.h_line").alias("line_no"),
        F.col("_header.h_piece").alias("piece"),
        F.col("_header.h_ts").alias("ts"),
        F.concat(F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"), F.lit("\n")).alias("text"),
    )


def assemble_records(
    lines: DataFrame, clean: bool = False, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """One row per record: the header's position and time, and ``text``, its
    lines each followed by ``\\n``. Lines before a file's first header belong
    to no record."""
    return join_lines(tie_lines(lines, clean, bucket_rows))


def filter_since(records: DataFrame, since=None, until=None) -> DataFrame:
    """Keeps records strictly newer than ``since`` and not newer than ``until``."""
    out = records
    if since is not None:
        out = out.filter(F.col("ts") > F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        out = out.filter(F.col("ts") <= F.lit(until).cast("timestamp_ntz"))
    return out


def _first_tag(text: Column, clean: bool) -> Column:
    kind = None
    for name, tag in P.EVENT_TAGS:
        if clean:
            test = text.rlike(P.CLEAN_PREFIX + tag.replace("[", r"\[").replace("]", r"\]"))
        else:
            test = text.contains(tag)
        kind = F.when(test, F.lit(name)) if kind is None else kind.when(test, F.lit(name))
    return kind


def _drop_final_newline(c: Column) -> Column:
    return F.regexp_replace(c, r"\n\z", "")


def _detail_patterns(clean: bool) -> dict:
    """The pattern of each login, password and shell record, and how its payload ends."""
    if clean:
        return {
            "LOGIN": (P.CLEAN_LOGIN_PATTERN, _drop_final_newline),
            "PASSWORD": (P.CLEAN_PASSWORD_PATTERN, _drop_final_newline),
            "SHELL": (P.CLEAN_SHELL_PATTERN, _drop_final_newline),
        }
    return {
        "LOGIN": (P.LOGIN_PATTERN, lambda g: g),
        "PASSWORD": (P.PASSWORD_PATTERN, lambda g: g),
        "SHELL": (P.SHELL_PATTERN, lambda g: g),
    }


def with_payload(records: DataFrame, clean: bool = False) -> DataFrame:
    """Adds ``payload`` to classified records. It is part of ``text``, so tables
    that have the whole text needn't store it too."""
    payload = F.lit(None).cast("string")
    for name, (pattern, finish) in _detail_patterns(clean).items():
        payload = F.when(F.col("tag") == name, finish(T.nonempty_group(F.col("text"), pattern, 2))).otherwise(payload)
    return records.withColumn("payload", payload)


def classify_records(records: DataFrame, clean: bool = False) -> DataFrame:
    """Adds the event columns to each record.

    ``tag`` is the record's type: the first of the four tags it contains
    (with ``clean``, only a tag right after the header's time bracket).
    ``is_event`` is true when that type's pattern matches; there is no
    fall-through to a later tag. Fields: ``endpoint``, ``honeypot_port``
    (text), ``as_name``, ``as_domain``, ``country`` (connections) and
    ``payload`` (logins, passwords and shell commands).
    """
    text = F.col("text")
    tag = _first_tag(text, clean)
    d = records.withColumn("tag", tag)
    null = F.lit(None).cast("string")

    def group(pattern, i):
        return T.nonempty_group(text, pattern, i)

    if not clean:
        conn = [group(P.CONNECTION_PATTERN, i) for i in range(1, 6)]
        conn_ok = conn[0].isNotNull()
        geo = conn[2:5]
    else:
        conn = [group(P.CLEAN_CONNECTION_PATTERN, i) for i in (1, 2)]
        conn_ok = conn[0].isNotNull()
        rest = F.regexp_extract(text, P.CLEAN_CONNECTION_PATTERN, 3)
        geo = [T.strip_white_space(T.nonempty_group(rest, P.CLEAN_GEO_PATTERN, i)) for i in (1, 2, 3)]
    detail = _detail_patterns(clean)

    def pick(conn_value, detail_index):
        out = F.when(F.col("tag") == "CONNECTION", conn_value)
        for name, (pattern, _) in detail.items():
            out = out.when(F.col("tag") == name, group(pattern, detail_index) if detail_index else null)
        return out

    is_event = F.when(F.col("tag") == "CONNECTION", conn_ok)
    for name, (pattern, _) in detail.items():
        is_event = is_event.when(F.col("tag") == name, group(pattern, 1).isNotNull())
    classified = d.select(
        *records.columns,
        "tag",
        F.coalesce(is_event, F.lit(False)).alias("is_event"),
        pick(conn[1], 1).alias("endpoint"),
        pick(conn[0], None).alias("honeypot_port"),
        pick(geo[0], None).alias("as_name"),
        pick(geo[1], None).alias("as_domain"),
        pick(geo[2], None).alias("country"),
    )
    return with_payload(classified, clean)


def _usual_text() -> Column:
    """A login, password or shell record as the honeypot writes it, from its fields."""
    text = F.lit(None).cast("string")
    for kind, tag, label in [("LOGIN", P.TAG_LOGIN, "User"), ("PASSWORD", P.TAG_PASSWORD, "Password"), ("SHELL", P.TAG_SHELL, "Command")]:
        parts = [F.lit("["), F.col("ts").cast("string"), F.lit(f"] {tag} From "), F.col("endpoint"), F.lit(f" | {label}: ")]
        text = F.when(F.col("type") == kind, F.concat(*parts, _drop_final_newline("payload"), F.lit("\n"))).otherwise(text)
    return text


def slim_events(events: DataFrame) -> DataFrame:
    """Events without ``text`` where their other columns tell it all, so that it
    isn't moved with them: accepted connections, whose text nothing needs, and
    details written as usual, whose text ``whole_text`` restores."""
    told = (F.col("type") == "CONNECTION") & T.endpoint_ok("endpoint", "honeypot_port") | (F.col("text") == _usual_text())
    return events.withColumn("text", F.when(~F.coalesce(told, F.lit(False)), F.col("text")))


def whole_text() -> Column:
    """The text of a detail that ``slim_events`` may have taken away."""
    return F.coalesce("text", _usual_text())


def number_events(classified: DataFrame) -> DataFrame:
    """The events of classified records, with ``ord``, their 1-based rank in
    total event order ``(ts, sensor, file_name, line_no, piece)``, slimmed."""
    events = classified.filter(F.col("is_event")).withColumnRenamed("tag", "type").drop("is_event")
    return global_rank(slim_events(events), EVENT_ORDER, "ord")


def records_of(log_lines: DataFrame, clean: bool = False, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The records of a table of lines, as ``assemble_records`` makes them of
    its physical lines, in one shuffle of the lines.

    A file is cut into blocks of line numbers. Lines before a block's first
    header continue a record of an earlier block and are dealt to that one, so
    that every record is whole within its block."""
    file, place = ["sensor", "file_name"], F.struct("line_no", "piece")
    block = F.floor(F.col("line_no") / F.lit(min(bucket_rows, BLOCK_LINES)))
    lines = _cut_lines(_port_logs(log_lines)).withColumn("_block", block)
    blocks = lines.groupBy(*file, "_block").agg(F.min(F.when(_header(clean).isNotNull(), place)).alias("_first"))
    before = Window.partitionBy(*file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_earlier", F.last(F.when(F.col("_first").isNotNull(), F.col("_block")), ignorenulls=True).over(before))
    home = [*file, "_home"]
    continues = F.col("_first").isNull() | (place < F.col("_first"))
    # One row per block: the blocks' size bounds the broadcast.
    dealt = lines.join(F.broadcast(blocks), [*file, "_block"], "left").select(
        *POSITION, "text", F.coalesce(F.when(continues, F.col("_earlier")), F.col("_block")).alias("_home")
    )
    dealt = dealt.repartition(*home).dropDuplicates([*home, "line_no", "piece"])
    so_far = Window.partitionBy(*home).orderBy("line_no", "piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return join_lines(dealt.withColumn("_header", F.last(_header(clean), ignorenulls=True).over(so_far)), tuple(home))


EVENT_COLUMNS = [
    "ord",
    "sensor",
    "file_name",
    "line_no",
    "piece",
    "ts",
    "type",
    "endpoint",
    "honeypot_port",
    "as_name",
    "as_domain",
    "country",
    "payload",
]
