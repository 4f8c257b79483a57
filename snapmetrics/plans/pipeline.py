"""Jobs that store their results: audits, ingest, published views and the full analysis.

Each job writes below an output folder through a ``ResultStore``: results become
visible only when committed, and a rerun with the same output folder and run id skips
what was already committed, so a job stopped midway finishes with the same results.
When no folder is given, one below the session's shared folder is used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.operators import activity, content, engagement, graph, interactions, marketing, quality
from snapmetrics.schema import ALL_TABLES
from snapmetrics.session import shared_folder
from snapmetrics.sources import batch, ingest, snapshot, text_files
from snapmetrics.sources.store import ResultStore
from snapmetrics.sources.tables import SocialTables, load_tables


class RunStopped(RuntimeError):
    """Raised when a run was asked to stop after a number of steps."""


def _output_root(spark: SparkSession, job: str, output_root: str | None, key: str | None = None) -> str:
    if output_root:
        return output_root.rstrip("/")
    suffix = hashlib.sha1(key.encode()).hexdigest()[:16] if key else uuid.uuid4().hex
    return f"{shared_folder(spark)}/snapmetrics/{job}/{suffix}"


def data_quality_audit(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Run every audit, store each finding list and the summary; return the summary.

    The finding lists are committed together, and the summary is computed from the
    stored lists, so no check runs twice. The input tables are only read.
    """
    store = ResultStore(spark, _output_root(spark, "data_quality_audit", output_root))
    return audit_into(store, load_tables(spark, path))


def audit_into(store: ResultStore, tables: SocialTables) -> DataFrame:
    checks = quality.audit_checks(tables)
    store.write_all(checks)
    summary = quality.audit_summary({name: store.read(name) for name in checks})
    store.write("audit_summary", summary)
    return store.read("audit_summary")


ENGAGEMENT_VIEWS = ("user_activity_summary", "monthly_engagement", "lifetime_engagement")


def _view_frames(t: SocialTables, store: ResultStore) -> dict[str, Callable[[], DataFrame]]:
    """The shared relations; lifetime engagement is summed from the stored monthly table."""
    return {
        "user_activity_summary": lambda: activity.user_activity_summary(t.users, t.photos, t.likes, t.comments),
        "monthly_engagement": lambda: engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments),
        "lifetime_engagement": lambda: engagement.lifetime_from_monthly(store.read("monthly_engagement")),
    }


def publish_views(store: ResultStore, tables: SocialTables) -> DataFrame:
    """Store the three shared engagement relations and register them as temp views.

    Each write commits a new version, so publishing again replaces the relations.
    Returns (view_name, row_count).
    """
    spark = store.spark
    counts = []
    for name, make in _view_frames(tables, store).items():
        counts.append((name, store.write(name, make())["rows"]))
        store.read(name).createOrReplaceTempView(name)
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def publish_engagement_views(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Store activity summary, monthly and lifetime engagement under fixed names.

    Without an output folder the store is keyed by the input path, so publishing the
    same tables again replaces the earlier versions.
    """
    store = ResultStore(spark, _output_root(spark, "engagement_views", output_root, key=path))
    return publish_views(store, load_tables(spark, path))


def ingest_social_tables(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Load the raw tables with declared schemas, quarantine bad rows, return the load report."""
    store = ResultStore(spark, _output_root(spark, "ingest", output_root))
    return ingest.ingest_tables(load_tables(spark, path), store)


def consistent_snapshot(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Store the seven tables without broken references; return the rows read, kept and removed of each."""
    store = ResultStore(spark, _output_root(spark, "snapshot", output_root))
    return snapshot.store_consistent(load_tables(spark, path), store)


def load_text_exports(spark: SparkSession, folders: dict[str, str], output_root: str | None = None) -> DataFrame:
    """Load all tables from the export folder of each file format, store them typed, and return their column profile.

    ``folders`` maps ``csv`` and ``json`` to folders with one export per table. Stored tables are named ``<format>_<table>``.
    """
    store = ResultStore(spark, _output_root(spark, "text_exports", output_root))
    exports = {fmt: load_tables(spark, folder, fmt) for fmt, folder in folders.items()}
    store.write_all({f"{fmt}_{name}": tables.table(name) for fmt, tables in exports.items() for name in ALL_TABLES})
    return text_files.profile_tables({(fmt, name): store.read(f"{fmt}_{name}") for fmt in exports for name in ALL_TABLES})


def reconcile_interaction_log(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Compare the log with the stored likes and comments of every post; store the pairs found on one side only."""
    store = ResultStore(spark, _output_root(spark, "reconciliation", output_root))
    t = load_tables(spark, path)
    store.write("compared", interactions.compared_interactions(t.user_interactions, t.interaction_targets, t.likes, t.comments))
    compared = store.read("compared")
    side = F.when(F.col("in_log"), "log").otherwise("table").alias("side")
    store.write("one_sided", compared.where("not (in_log and in_table)").select("photo_id", "kind", "user_id", side))
    return interactions.reconcile_interaction_log(compared)


def rename_engagement_type(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Relabel 'Like' (any letter case) as 'Heart' in the interaction log, into a new table."""
    store = ResultStore(spark, _output_root(spark, "interactions", output_root))
    source = load_tables(spark, path).user_interactions
    store.write("user_interactions_relabelled", batch.replace_value(source, "engagement_type", "Like", "Heart"))
    return store.read("user_interactions_relabelled")


def resume_interrupted_load(
    spark: SparkSession, path: str, output_root: str | None = None, chunks: int = 8, stop_after: int | None = None
) -> DataFrame:
    """Load the comment table in id-ordered chunks with progress records; return the target.

    Started again after a stop, the load of the same tables goes on with the first chunk
    that is missing; after a finished load, a new one begins. ``stop_after`` stops after
    that many chunks (for drills).
    """
    runs = ResultStore(spark, _output_root(spark, "comment_load", output_root, key=path))
    number = runs.open_run()
    loaded = batch.chunked_load(load_tables(spark, path).comments, f"{runs.root}/load={number}", "id", chunks, stop_after)
    runs.finish_run(number)
    return loaded


def analysis_steps(t: SocialTables, store: ResultStore) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The analysis in dependency order; later steps read the stored shared relations."""
    read = store.read
    checks = quality.audit_checks(t)
    return [
        *((name, lambda frame=frame: frame) for name, frame in checks.items()),
        ("data_quality_audit", lambda: quality.audit_summary({name: read(name) for name in checks})),
        ("user_activity_summary", lambda: activity.user_activity_summary(t.users, t.photos, t.likes, t.comments)),
        ("monthly_engagement", lambda: engagement.monthly_engagement(t.users, t.photos, t.likes, t.comments)),
        ("lifetime_engagement", lambda: engagement.lifetime_from_monthly(read("monthly_engagement"))),
        ("user_activity_type", lambda: activity.user_activity_type(read("user_activity_summary"))),
        ("top_engagement_user", lambda: activity.top_engagement_user(read("user_activity_summary"))),
        ("engagement_rate_per_post", lambda: activity.engagement_rate_per_post(read("user_activity_summary"))),
        ("users_never_liked", lambda: activity.users_never_liked(t.users, t.likes)),
        ("user_totals_with_tags", lambda: activity.user_totals_with_tags(read("user_activity_summary"), t.photos, t.photo_tags)),
        ("engagement_category", lambda: engagement.engagement_category(read("lifetime_engagement"))),
        ("most_active_users", lambda: activity.most_active_users(t.users, t.photos)),
        ("users_without_posts", lambda: activity.users_without_posts(t.users, t.photos)),
        ("avg_tags_per_post", lambda: content.avg_tags_per_post(t.photos, t.photo_tags)),
        ("hashtag_engagement", lambda: content.hashtag_engagement(t.photo_tags, t.tags, t.likes, t.comments)),
        ("hashtag_content_performance", lambda: content.hashtag_content_performance(t.photos, t.photo_tags, t.tags, t.likes, t.comments)),
        ("top_hashtags_by_avg_likes", lambda: content.top_hashtags_by_avg_likes(t.photo_tags, t.tags, t.likes)),
        ("hashtag_usage", lambda: content.hashtag_usage(t.tags, t.photo_tags)),
        ("hashtag_total_engagement", lambda: content.hashtag_total_engagement(t.photo_tags, t.tags, t.likes, t.comments)),
        ("most_liked_posts", lambda: content.most_liked_posts(t.likes)),
        ("most_commented_posts", lambda: content.most_commented_posts(t.comments)),
        ("hourly_activity", lambda: content.hourly_activity(t.likes, t.comments, t.photos)),
        ("platform_totals", lambda: content.platform_totals(t.users, t.photos, t.likes, t.comments)),
        ("follower_counts", lambda: graph.follower_counts(t.follows)),
        ("following_counts", lambda: graph.following_counts(t.follows)),
        ("max_follower_users", lambda: graph.tied_for_max(read("follower_counts"), "followers_count")),
        ("max_following_users", lambda: graph.tied_for_max(read("following_counts"), "following_count")),
        ("follow_backs", lambda: graph.follow_backs(t.follows)),
        ("influencer_scores", lambda: marketing.influencer_scores(read("lifetime_engagement"), read("follower_counts"))),
        ("user_tag_affinity", lambda: marketing.user_tag_affinity(t.likes, t.comments, t.photo_tags, t.tags)),
        ("interest_segments", lambda: marketing.interest_segments(read("user_tag_affinity"))),
        ("brand_ambassadors", lambda: marketing.brand_ambassadors(read("lifetime_engagement"), read("follower_counts"))),
        ("rename_engagement_type", lambda: batch.replace_value(t.user_interactions, "engagement_type", "Like", "Heart")),
    ]


def run_analysis(
    tables: SocialTables, store: ResultStore, run_id: str, stop_after: int | None = None
) -> DataFrame:
    """Run every check and report in dependency order, storing each under its name.

    Steps already committed in this run are skipped, so a run restarted with the same
    store and run id continues where it stopped. ``stop_after`` stops after that many
    newly computed steps (for drills). Returns (report_name, row_count).
    """
    spark = store.spark
    done = store.latest(run=run_id)
    fresh = 0

    def step(name: str, make: Callable[[], DataFrame]) -> None:
        nonlocal fresh
        if name in done:
            return
        if stop_after is not None and fresh >= stop_after:
            raise RunStopped(f"stopped after {fresh} steps")
        done[name] = store.write(name, make(), run=run_id)
        fresh += 1

    steps = analysis_steps(tables, store)
    for name, make in steps:
        step(name, make)
    rows = [(name, done[name]["rows"]) for name, _ in steps]
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def full_analysis_run(
    spark: SparkSession,
    path: str,
    output_root: str | None = None,
    run_id: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the whole analysis end to end and store every report; return the stored row counts.

    Without a run id, a run over the same tables that was stopped is continued, and a new
    one begins after a finished run.
    """
    store = ResultStore(spark, _output_root(spark, "full_analysis", output_root, key=path))
    number = store.open_run()
    report = run_analysis(load_tables(spark, path), store, run_id or f"run-{number}", stop_after)
    if run_id is None:
        store.finish_run(number)
    return report
