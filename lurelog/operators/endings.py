"""How imported sessions ended, from the end records that hold no event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.functions import patterns as P
from lurelog.functions import text as T
from lurelog.operators.ordered import DEFAULT_BUCKET_ROWS, fill_forward


def session_ends(records: DataFrame, session_keys: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``session_id, reason, ended_at, duration_s`` of every session.

    A session ends with the next end record of its endpoint in its file, unless
    a record that may open a connection from that endpoint comes first. File
    order counts, not the printed times. So of all openings and ends of one
    endpoint in one file, only the row right after a session's own matters, and
    an end record serves one session at most. That row is found by a fill in
    reverse file order, which no busy endpoint can pile up in one task.
    """
    place = ["sensor", "file_name", "line_no", "piece"]
    reason, endpoint = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, pattern in P.END_LINES:
        found = T.nonempty_group("text", pattern, 1)
        reason, endpoint = F.when(found.isNotNull(), F.lit(name)).otherwise(reason), F.coalesce(found, endpoint)
    ends = records.select(*place, "ts", reason.alias("reason"), endpoint.alias("endpoint")).filter("reason is not null")
    opened = F.array_distinct(F.regexp_extract_all("text", F.lit(P.OPENED_ENDPOINT), F.lit(1)))
    openings = records.filter(F.col("text").contains(P.TAG_CONNECTION)).select(*place, F.explode(opened).alias("endpoint"))
    own = session_keys.select(*place, "endpoint", F.col("id").alias("session_id"), F.col("ts").alias("started"))
    openings = openings.join(own, [*place, "endpoint"], "left")
    rows = openings.unionByName(ends, allowMissingColumns=True).select(
        "*",
        (-F.col("line_no")).alias("_line"),
        (-F.col("piece")).alias("_piece"),
        # A record can both end a connection and hold an opening: its end comes first.
        F.col("reason").isNotNull().cast("int").alias("_end"),
    )
    following = fill_forward(
        rows,
        keys=["sensor", "file_name", "endpoint"],
        order_cols=["_line", "_piece", "_end"],
        bucket=F.floor(F.col("_line") / F.lit(bucket_rows)),
        value=F.struct("reason", "ts"),
        out_col="_next",
        include_current=False,
    )
    ended = F.when(F.col("_next.reason").isNotNull(), F.col("_next.ts"))
    return following.filter("session_id is not null").select(
        "session_id",
        F.col("_next.reason").alias("reason"),
        ended.alias("ended_at"),
        F.timestamp_diff("SECOND", F.col("started"), ended).cast("bigint").alias("duration_s"),
    )
