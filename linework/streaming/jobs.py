"""Structured Streaming jobs over landing tables.

Each ``start_*`` function wires a streaming read of a landing table to a
sink and returns the running query; progress (source offsets, state and
committed batches) lives in the ``progress`` folder, so stopping a query and
starting it again with the same folders resumes exactly where it stopped:
no row is counted twice or missed.

* Row-wise jobs (non-A marks, de-duplicated bill lines) append to a
  Parquet file sink, which commits each batch exactly once.
* Aggregating jobs keep their running totals in the state store and run
  in update mode: each batch publishes only the keys it changed to a keyed
  table that is merged on read (:mod:`linework.streaming.tables`). The
  inbound-link upsert merges each batch's lists into the rows it touches.
* The daily totals job keeps open and closed bill days in one such table;
  its readers take the closed ones.

The ``streaming_*`` functions run a job to completion over what is in the
table now (``availableNow``) in new folders of the work area, and return
the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.functions.fields import day_from_path
from linework.functions.text import tokens
from linework.session import checkpoint, fresh_dir
from linework.sources.landing import stream_table
from linework.sources.layouts import bill_fields, decimal_bills, link_edges, marks
from linework.streaming.tables import current_rows, merge_rows

# DuckDB: the end state of the streaming jobs once every row has arrived.
# Each bill line once (copies are identical).
FIRST_ARRIVALS_SQL = """
SELECT DISTINCT line_id, file_name, line_no, line, received_at FROM bill_lines
"""

# Every mark line whose grade is not exactly 'A', copies included.
NON_A_MARK_LINES_SQL = """
WITH f AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ','), ',') END AS p
  FROM mark_lines
)
SELECT line_id, CASE WHEN len(p) < 3 THEN error('short mark line') ELSE p[3] END AS grade, p[2] AS name
FROM f WHERE p[3] IS DISTINCT FROM 'A'
"""

# Valid bills received at most 48 hours after their bill day ended, per day and branch.
ON_TIME_DAILY_TOTALS_SQL = r"""
WITH f AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS parts,
         CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day
  FROM bill_lines
), valid AS (
  SELECT day, parts[1] AS branch_id,
         CAST(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS amount
  FROM f
  WHERE len(parts) = 2 AND received_at IS NOT NULL
    AND CAST(received_at AS TIMESTAMP) <= CAST(day AS TIMESTAMP) + INTERVAL 72 HOUR
)
SELECT day, branch_id, count(*) AS bills, sum(amount) AS total FROM valid GROUP BY 1, 2
"""

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


# ---------------------------------------------------------------- appends


def start_non_a_marks(lines: DataFrame, out: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Append ``line_id, grade, name`` of every arriving mark line whose grade is not exactly ``A``.

    A line with fewer than three fields stops the query with an error.
    """
    kept = marks(lines).where(F.col("grade") != "A").select("line_id", "grade", "name")
    writer = kept.writeStream.format("parquet").option("path", out).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streaming_non_a_marks(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "stream-non-a-marks")
    _run(start_non_a_marks(stream_table(spark, folder, "mark_lines"), out, ck))
    return spark.read.parquet(out)


def start_bill_dedup(lines: DataFrame, out: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Append each bill line the first time its ``line_id`` arrives.

    Seen ids are kept in the state store (keyed and partitioned by
    ``line_id``), which survives restarts. With the RocksDB state store
    provider the state spills to local disk and is checkpointed
    incrementally, so it is not bounded by executor memory.
    """
    first = lines.select("line_id", "file_name", "line_no", "line", "received_at").dropDuplicates(["line_id"])
    writer = first.writeStream.format("parquet").option("path", out).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streaming_bill_dedup(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "stream-bill-dedup")
    _run(start_bill_dedup(stream_table(spark, folder, "bill_lines"), out, ck))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- running aggregates


# Every this many batches a keyed table is rewritten as a full snapshot, so
# readers never merge more than this many batches of changes.
SNAPSHOT_EVERY = 50


def _publish_changes(table: str, keys: list[str], finish=None, snapshot_every: int = SNAPSHOT_EVERY):
    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        if snapshot_every and batch_id % snapshot_every == 0 and batch_id > 0:
            # A snapshot reads the changes twice; evaluate the stateful batch once.
            rows = checkpoint(rows)
        merge_rows(batch.sparkSession, rows, table, keys, batch_id, snapshot_every)

    return publish


def _start_updates(
    agg: DataFrame, table: str, progress: str, keys: list[str], finish=None, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode: each batch publishes only the keys it changed."""
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .foreachBatch(_publish_changes(table, keys, finish))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _latest(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    rows = current_rows(spark, table, keys)
    return rows if rows is not None else spark.createDataFrame([], schema)


def start_branch_means(lines: DataFrame, table: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``branch_id, bills, total, avg_amount`` over valid bills current after each batch.

    A two-field line with a non-number amount stops the query with an error.
    """
    agg = decimal_bills(lines).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("total")
    )
    return _start_updates(
        agg,
        table,
        progress,
        ["branch_id"],
        lambda b: b.withColumn("avg_amount", F.col("total") / F.col("bills")),
        available_now,
    )


def streaming_branch_means(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "stream-branch-means")
    _run(start_branch_means(stream_table(spark, folder, "bill_lines"), out, ck))
    return _latest(spark, out, ["branch_id"], "branch_id string, bills bigint, total double, avg_amount double")


def start_line_quality_counts(lines: DataFrame, table: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``status, lines`` counts of valid, bad-amount and wrong-field-count lines; never fails."""
    agg = bill_fields(lines).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    return _start_updates(agg, table, progress, ["status"], available_now=available_now)


def streaming_line_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "stream-line-quality")
    _run(start_line_quality_counts(stream_table(spark, folder, "bill_lines"), out, ck))
    return _latest(spark, out, ["status"], "status string, lines bigint")


def start_word_count(lines: DataFrame, table: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``word, n`` token counts current after each batch."""
    agg = lines.select(F.explode(tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_updates(agg, table, progress, ["word"], available_now=available_now)


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "stream-word-count")
    _run(start_word_count(stream_table(spark, folder, "corpus_lines"), out, ck))
    return _latest(spark, out, ["word"], "word string, n bigint")


# ---------------------------------------------------------------- upserted lists


def start_inbound_links_upsert(lines: DataFrame, table: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``dest, sources`` (sorted source list, one entry per edge) current by upserts.

    The stream itself is stateless: each batch groups its own edges by
    destination and merges them into the previous version of the table,
    replacing only the destinations it touches. A replayed batch merges
    into the same previous version, so it is never applied twice.
    """
    edges = link_edges(lines).select("src", "dest")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.groupBy("dest").agg(F.collect_list("src").alias("_new"))
        previous = current_rows(spark, table, ["dest"], before=batch_id, only=touched)
        if previous is None:
            changes = touched.select("dest", F.sort_array("_new").alias("src_list"))
        else:
            changes = touched.join(previous, "dest", "left").select(
                "dest",
                F.sort_array(F.concat(F.coalesce("src_list", F.array().cast("array<string>")), F.col("_new"))).alias(
                    "src_list"
                ),
            )
        # Materialize first: the changes are computed from the table they are written to.
        merge_rows(spark, checkpoint(changes), table, ["dest"], batch_id, SNAPSHOT_EVERY)

    writer = edges.writeStream.option("checkpointLocation", progress).foreachBatch(upsert)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streaming_inbound_links_upsert(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "stream-inbound-upsert")
    _run(start_inbound_links_upsert(stream_table(spark, folder, "link_lines"), out, ck))
    table = _latest(spark, out, ["dest"], "dest string, src_list array<string>")
    return table.select("dest", F.concat(F.lit("("), F.array_join("src_list", ","), F.lit(")")).alias("sources"))


# ---------------------------------------------------------------- closed days


# ---------------------------------------------------------------- daily totals


_DAY_COLUMNS = "day date, branch_id string, bills bigint, total double, latest timestamp"


def _cutoff(day: str) -> F.Column:
    """The end of a bill day plus 48 hours."""
    return F.to_timestamp(F.col(day)) + F.expr("INTERVAL 72 HOURS")


def start_daily_branch_totals(lines: DataFrame, table: str, progress: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``day, branch_id, bills, total, latest`` current after each batch.

    A bill counts if it was received by its day's cutoff (``day 00:00 UTC +
    72h``), however late it is processed, so order and batches don't change
    the totals. ``latest`` is the last receive time of any of the group's
    bills, late ones included; it tells which days are closed.
    """
    bills = decimal_bills(lines).where(F.col("received_at").isNotNull()).withColumn("day", day_from_path("file_name"))
    on_time = F.col("received_at") <= _cutoff("day")
    agg = bills.groupBy("day", "branch_id").agg(
        F.count_if(on_time).alias("bills"),
        F.sum(F.when(on_time, F.col("amount"))).alias("total"),
        F.max("received_at").alias("latest"),
    )
    return _start_updates(agg, table, progress, ["day", "branch_id"], available_now=available_now)


def daily_totals(spark: SparkSession, table: str, closed_only: bool = True) -> DataFrame:
    """``day, branch_id, bills, total`` of closed days, or with the days that are still open.

    A day closes once any bill received after its cutoff has been processed. An
    on-time bill processed after that corrects the day's row.
    """
    rows = _latest(spark, table, ["day", "branch_id"], _DAY_COLUMNS)
    if closed_only:
        seen = rows.agg(F.max("latest").alias("_seen"))
        rows = rows.join(F.broadcast(seen), F.col("_seen") > _cutoff("day"))
    return rows.where(F.col("bills") > 0).select("day", "branch_id", "bills", "total")


def streaming_daily_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals after every arrived row: closed days and those still open."""
    out, ck = _folders(spark, "stream-daily-totals")
    _run(start_daily_branch_totals(stream_table(spark, folder, "bill_lines"), out, ck))
    return daily_totals(spark, out, closed_only=False)
