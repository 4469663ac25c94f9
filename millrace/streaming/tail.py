"""Following log files that grow while they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import attach_positions
from ..sources.landing import batch_labels, publish_batch, read_batches
from .jobs import run_batches

#: What is known of each file between batches: the last piece taken, the lines finished, and the text after them.
STATE = "file_name string, last_chunk bigint, n_lines bigint, rest string"
LINES = "file_name string, line_no bigint, line string"


def finish_lines(pieces: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that new pieces of text finish, and the state after them.

    ``pieces`` has ``chunk_id``, ``file_name`` and ``data``: text as it was appended, in the order of
    ``chunk_id``, which may begin or end inside a line.  Copies and pieces that were already taken
    are left out.

    A line's number is one more than the line feeds before it.  These are summed over ranges of
    pieces, so one file with most of the text is shared by all tasks.  Lines within one piece
    are finished where they are; only the ends of pieces are put together.
    """
    taken = state.select("file_name", "last_chunk")
    fresh = pieces.join(taken, "file_name", "left").where("last_chunk IS NULL OR chunk_id > last_chunk")
    fresh = fresh.dropDuplicates(["chunk_id"]).select("file_name", "chunk_id", "data")
    left_over = state.select("file_name", F.col("last_chunk").alias("chunk_id"), F.col("rest").alias("data"))
    text = fresh.unionByName(left_over).withColumn("feeds", F.regexp_count("data", F.lit("\n")).cast("bigint"))
    placed = attach_positions(
        text, [F.col("file_name"), F.col("chunk_id")], weight="feeds", weighted_position="before"
    )
    files = placed.groupBy("file_name").agg(
        F.min("before").alias("first"), F.sum("feeds").alias("finished"), F.max("chunk_id").alias("last_chunk")
    ).join(state.select("file_name", "n_lines"), "file_name", "left").withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
    parts = placed.join(files, "file_name").select(
        "file_name", "chunk_id", "feeds", (F.col("n_lines") + F.col("finished")).alias("last_line"),
        (F.col("n_lines") + F.col("before") - F.col("first") + 1).alias("start"),
        F.posexplode(F.split("data", "\n", -1)).alias("at", "part"),
    ).withColumn("line_no", F.col("start") + F.col("at"))
    inside = (F.col("at") > 0) & (F.col("at") < F.col("feeds"))
    ends = parts.where(~inside).groupBy("file_name", "line_no", "last_line").agg(
        F.sort_array(F.collect_list(F.struct("chunk_id", "part"))).alias("parts")
    ).withColumn("line", F.array_join("parts.part", ""))
    lines = parts.where(inside).select("file_name", "line_no", F.col("part").alias("line")).unionByName(
        ends.where("line_no <= last_line").select("file_name", "line_no", "line")
    )
    rest = ends.where("line_no > last_line").select("file_name", F.col("line").alias("rest"))
    after = files.select("file_name", "last_chunk", (F.col("n_lines") + F.col("finished")).alias("n_lines"))
    return lines, after.join(rest, "file_name")


def follow(pieces: DataFrame, lines: str, state: str, checkpoint: str) -> None:
    """Deliver each finished line of a stream of pieces once, then stop; a later call goes on from there.

    Each batch publishes its lines and the state after it in folders of its own.  A batch
    that is repeated after a failure starts from the state before it and adds nothing twice.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [int(label) for label in batch_labels(spark, state) if int(label) < batch_id]
        known = spark.createDataFrame([], STATE)
        if earlier:
            known = spark.read.schema(STATE).parquet(f"{state}/batch={max(earlier)}")
        finished, after = finish_lines(batch, known)
        publish_batch(finished, lines, str(batch_id))
        publish_batch(after, state, str(batch_id))

    run_batches(pieces, checkpoint, take)


def read_lines(spark: SparkSession, lines: str) -> DataFrame:
    """All lines delivered so far."""
    return read_batches(spark, lines, spark.createDataFrame([], LINES).schema)
