"""Streaming jobs: like deduplication and maintained counts.

Each job is run with ``trigger(availableNow=True)``: it processes every file present
when it starts, in as many micro-batches as ``max_files_per_trigger`` asks for, and
stops. Run it again after new files land (or after a crash) and it continues from its
checkpoint. Rows are accepted in any order: no watermark is set, so state is kept for
every key, on the executors' disks (RocksDB) unless the session names another store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapmetrics.operators import engagement
from snapmetrics.sources.store import ResultStore
from snapmetrics.streaming.sources import read_stream


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class StreamRun:
    """Sources, checkpoints and stored files of one streaming job below ``root``."""

    def __init__(
        self, spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
    ):
        self.spark = spark
        self.source_path = source_path
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.fmt = fmt
        if not spark.conf.get(STATE_STORE, "").strip() or "HDFSBacked" in spark.conf.get(STATE_STORE):
            spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.source_path, name, self.fmt, self.max_files)

    def sink(self, name: str) -> str:
        return f"{self.root}/sinks/{name}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def to_files(self, frame: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to an exactly-once Parquet file sink."""
        return (
            frame.writeStream.format("parquet")
            .option("checkpointLocation", self._checkpoint(name))
            .trigger(availableNow=True)
            .start(self.sink(name))
        )

    def maintain(self, frame: DataFrame, name: str) -> StreamingQuery:
        """Keep an aggregating stream up to date; its rows live in the query's state only."""
        return (
            frame.writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", self._checkpoint(name))
            .trigger(availableNow=True)
            .start()
        )

    def maintained(self, name: str, schema: str) -> DataFrame:
        """Rows that :meth:`maintain` has kept, as of the last finished micro-batch; none before the first.

        ``schema`` names the grouping columns and then the aggregates, in their order.
        """
        columns = T.StructType.fromDDL(schema)
        folder = self._checkpoint(name)
        operators = self.spark.read.format("state-metadata").load(folder).where("operatorName = 'stateStoreSave'")
        kept = operators.select("operatorId").first()
        if kept is None:
            return self.spark.createDataFrame([], columns)
        state = self.spark.read.format("statestore").option("operatorId", kept["operatorId"]).load(folder)
        rows = state.select("key.*", "value.*").toDF(*columns.names)
        return rows.select(*[F.col(c.name).cast(c.dataType) for c in columns])

    def read_files(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.sink(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


def _like_pairs(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())


OWNERS = "photo_id long, owner_id long"
LIKES = "user_id long, photo_id long, created_at timestamp_ntz"


def _likes(run: StreamRun) -> StreamingQuery:
    """Earliest known time of every like; a replay or late row may move it to an earlier one."""
    earliest = _like_pairs(run.stream("likes")).groupBy("user_id", "photo_id").agg(F.min("created_at"))
    return run.maintain(earliest, "likes")


def _owners(run: StreamRun) -> StreamingQuery:
    """The owner of every post, as a file sink."""
    return run.to_files(run.stream("photos").select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id")), "photo_owners")


def _likers(run: StreamRun) -> StreamingQuery:
    """Distinct likers per post."""
    counts = _like_pairs(run.stream("likes")).dropDuplicates(["user_id", "photo_id"]).groupBy("photo_id").count()
    return run.maintain(counts, "post_like_counts")


def like_dedup(run: StreamRun) -> DataFrame:
    """One row per like, timed by its earliest non-null time, stored as a table."""
    await_all([_likes(run)])
    store = ResultStore(run.spark, run.sink("likes_deduplicated"))
    store.write("likes", run.maintained("likes", LIKES))
    return store.read("likes")


def post_like_counts(run: StreamRun) -> DataFrame:
    """Distinct likers per post, maintained as the like stream arrives."""
    await_all([_likers(run)])
    return run.maintained("post_like_counts", "photo_id long, total_likes long")


def follower_counts(run: StreamRun) -> DataFrame:
    """Distinct followers per followed account, maintained from the follow stream."""
    edges = run.stream("follows").where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
    counts = edges.dropDuplicates(["follower_id", "followee_id"]).groupBy("followee_id").count()
    await_all([run.maintain(counts, "follower_counts")])
    return run.maintained("follower_counts", "user_id long, followers_count long")


def _hour(column: str = "created_at"):
    return F.hour(column).cast("long").alias("posting_hour")


def hourly_activity(run: StreamRun) -> DataFrame:
    """Likes, comments and posts per hour of day, each maintained from its stream.

    Likes are counted from the maintained likes, as a replay can move one to another hour.
    """
    timed = F.col("created_at").isNotNull()
    hours = {name: run.stream(name).where(timed).groupBy(_hour()).count() for name in ("comments", "photos")}
    await_all([_likes(run), *(run.maintain(counts, f"{name}_hours") for name, counts in hours.items())])
    likes = run.maintained("likes", LIKES).where(timed).groupBy(_hour()).agg(F.count(F.lit(1)).alias("total_likes"))
    comments = run.maintained("comments_hours", "posting_hour long, total_comments long")
    posts = run.maintained("photos_hours", "posting_hour long, total_post long")
    return likes.join(comments, "posting_hour").join(posts, "posting_hour").orderBy("posting_hour")


def user_activity_summary(run: StreamRun, users: DataFrame) -> DataFrame:
    """Posts and received likes and comments per account, from streams against static accounts.

    Counts are maintained per post; owners come from the photo sink when the result is
    read, so a like that arrives before its post is credited once the post lands.
    """
    comments = run.stream("comments").where(F.col("photo_id").isNotNull()).groupBy("photo_id").count()
    await_all([_owners(run), _likers(run), run.maintain(comments, "post_comment_counts")])
    per_owner = (
        run.read_files("photo_owners", OWNERS)
        .join(run.maintained("post_like_counts", "photo_id long, _likes long"), "photo_id", "left")
        .join(run.maintained("post_comment_counts", "photo_id long, _comments long"), "photo_id", "left")
        .groupBy(F.col("owner_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("count_post"),
            F.sum(F.coalesce("_likes", F.lit(0))).alias("likes_got"),
            F.sum(F.coalesce("_comments", F.lit(0))).alias("comments_got"),
        )
    )
    return users.select(F.col("id").alias("user_id")).join(per_owner, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("count_post", "likes_got", "comments_got")]
    )


def monthly_engagement(run: StreamRun, users: DataFrame) -> DataFrame:
    """Monthly engagement scores and ranks from event streams against static accounts.

    Given counts are maintained per (account, month) and received counts per (post,
    month). Likes are counted from the maintained likes when the result is read, as a
    replay can move one to an earlier month, and so are zero-fill and ranks.
    """
    month = engagement.month_of_year(F.col("created_at")).alias("period")
    counts = {"total_posts": ("photos", "user_id"), "comments_given": ("comments", "user_id"), "comments_got": ("comments", "photo_id")}
    started = [run.maintain(run.stream(table).groupBy(who, month).count(), column) for column, (table, who) in counts.items()]
    await_all([_owners(run), _likes(run), *started])
    counted = {column: run.maintained(column, f"{who} long, period long, n long") for column, (_, who) in counts.items()}
    for column, who in (("likes_given", "user_id"), ("likes_got", "photo_id")):
        counted[column] = run.maintained("likes", LIKES).groupBy(who, month).agg(F.count(F.lit(1)).alias("n"))
    owners = run.read_files("photo_owners", OWNERS)
    parts = []
    for column, current in counted.items():
        if column.endswith("_got"):
            current = current.join(owners, "photo_id").select(F.col("owner_id").alias("user_id"), "period", "n")
        parts.append(
            current.select(
                "user_id", "period", *[(F.col("n") if c == column else F.lit(0)).cast("long").alias(c) for c in engagement.COUNTS]
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    aggregated = engagement.sum_counts(rows, ["user_id", "period"]).where(
        F.greatest(*[F.col(c) for c in engagement.COUNTS]) > 0
    )
    return engagement.rank_periods(users, aggregated, "month")
