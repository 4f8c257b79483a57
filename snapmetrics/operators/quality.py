"""Data-quality audits over the tables as stored.

The tables come from files, so nothing enforced keys, references, required columns or
lengths when they were written. These audits report such faults without repairing
anything; each is one aggregate or one anti join per table, never a row-by-row scan
on the driver. Strings are compared ignoring letter case where a report says so;
white space and accents stay significant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import round_ratio
from snapmetrics.schema import ALL_TABLES, SOCIAL_TABLES, TABLES
from snapmetrics.sources.tables import SocialTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(tables: SocialTables, names: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Every column with its type, declared nullability, key membership and null count.

    One aggregate per table counts the nulls of all its columns in a single pass; the
    counts are then turned into one row per column.
    """
    frames = []
    for name in names:
        table = TABLES[name]
        raw = tables.raw(name)
        entries = [
            F.struct(
                F.lit(table.stored_name(c.name)).alias("column_name"),
                F.lit(c.type_name).alias("data_type"),
                F.lit(c.nullable).alias("nullable"),
                F.lit(c.name in table.key).alias("in_key"),
                F.count_if(F.col(table.stored_name(c.name)).isNull()).alias("null_count"),
            )
            for c in table.columns
        ]
        frames.append(
            raw.agg(F.array(*entries).alias("_cols")).select(F.lit(name).alias("table_name"), F.inline("_cols"))
        )
    return _union(frames)


def null_timestamp_rows(tables: SocialTables) -> DataFrame:
    """Every row whose creation time is missing, in all timed tables, with its identity."""
    ids = {
        "users": ("id", None),
        "photos": ("id", None),
        "comments": ("id", None),
        "likes": ("user_id", "photo_id"),
        "follows": ("follower_id", "followee_id"),
        "tags": ("id", None),
    }
    frames = []
    for name, (first, second) in ids.items():
        frame = tables.table(name)
        frames.append(
            frame.where(F.col("created_at").isNull()).select(
                F.lit(name).alias("table_name"),
                F.col(first).cast("long").alias("id1"),
                (F.col(second) if second else F.lit(None)).cast("long").alias("id2"),
            )
        )
    return _union(frames)


def _duplicates(frame: DataFrame, exact: list[str], folded: str) -> DataFrame:
    """Groups of rows equal on ``exact`` and on ``folded`` ignoring case, held more than once.

    Most groups have one row, so they are dealt out first: grouping them in the task that reads a file would fill its memory.
    """
    return (
        frame.select(*exact, folded, F.lower(F.col(folded)).alias("_folded"))
        .repartition(*exact, "_folded")
        .groupBy(*exact, "_folded")
        .agg(F.min(folded).alias(folded), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*exact, folded, "n")
    )


def duplicate_comments(comments: DataFrame) -> DataFrame:
    """The same text (ignoring case) by the same account on the same post, more than once."""
    return _duplicates(comments, ["user_id", "photo_id"], "comment_text")


def duplicate_photos(photos: DataFrame) -> DataFrame:
    """The same image URL (ignoring case) posted more than once by one account."""
    return _duplicates(photos, ["user_id"], "image_url")


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Usernames (ignoring case) held by more than one account; NULL names form one group."""
    return _duplicates(users, [], "username")


def key_violations(tables: SocialTables) -> DataFrame:
    """For each declared key and the unique tag name: key values held by more than one row.

    NULL counts as one value. Every check gives exactly one row, zero included. Most keys come once, so they are dealt out
    before they are grouped.
    """
    checks = [(name, list(TABLES[name].key), False) for name in SOCIAL_TABLES]
    checks.insert(checks.index(("tags", ["id"], False)) + 1, ("tags", ["tag_name"], True))
    frames = []
    for name, key, fold in checks:
        frame = tables.table(name)
        columns = [F.lower(F.col(c)).alias(c) for c in key] if fold else [F.col(c) for c in key]
        frames.append(
            frame.select(*columns)
            .repartition(*key)
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key"), "duplicate_keys")
        )
    return _union(frames)


def orphan_rows(tables: SocialTables) -> DataFrame:
    """Foreign key values without a parent row, with the number of child rows holding each.

    Children are counted per value before the anti join, so a hot value is one row
    when it meets the parent keys.
    """
    frames = []
    for name in SOCIAL_TABLES:
        for ref in TABLES[name].references:
            child = (
                tables.table(name)
                .where(F.col(ref.column).isNotNull())
                .groupBy(F.col(ref.column).alias("missing_id"))
                .agg(F.count(F.lit(1)).alias("n"))
            )
            parent = (
                tables.table(ref.parent_table)
                .where(F.col(ref.parent_column).isNotNull())
                .select(F.col(ref.parent_column).alias("missing_id"))
                .distinct()
            )
            frames.append(
                child.join(parent, "missing_id", "left_anti").select(
                    F.lit(name).alias("table_name"), F.lit(ref.column).alias("column_name"), "missing_id", "n"
                )
            )
    return _union(frames)


def column_violations(tables: SocialTables, names: tuple[str, ...] = SOCIAL_TABLES) -> DataFrame:
    """NULLs in required columns and strings longer than declared (in characters).

    One pass per table counts every rule; only rules with offending rows are kept.
    """
    frames = []
    for name in names:
        table = TABLES[name]
        frame = tables.table(name)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"), F.lit("null").alias("rule"), F.count_if(F.col(c).isNull()).alias("n")
            )
            for c in table.required_columns
        ] + [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("too_long").alias("rule"),
                F.count_if(F.length(F.col(c)) > F.lit(limit)).alias("n"),
            )
            for c, limit in table.length_rules
        ]
        frames.append(
            frame.agg(F.array(*entries).alias("_rules"))
            .select(F.lit(name).alias("table_name"), F.inline("_rules"))
            .where(F.col("n") > 0)
        )
    return _union(frames)


# Tables each check covers, for the zero-filled audit summary.
CHECK_TABLES: dict[str, tuple[str, ...]] = {
    "column_profile": ALL_TABLES,
    "null_timestamp_rows": ("users", "photos", "comments", "likes", "follows", "tags"),
    "duplicate_comments": ("comments",),
    "duplicate_photos": ("photos",),
    "duplicate_usernames": ("users",),
    "key_violations": SOCIAL_TABLES,
    "orphan_rows": ("photos", "comments", "likes", "follows", "photo_tags"),
    "column_violations": SOCIAL_TABLES,
}

# Column summed for the findings of a check; other checks count rows.
CHECK_MEASURE = {"column_profile": "null_count", "key_violations": "duplicate_keys", "column_violations": "n"}


def audit_checks(tables: SocialTables) -> dict[str, DataFrame]:
    """All finding lists of the audit, by check name."""
    return {
        "column_profile": column_profile(tables),
        "null_timestamp_rows": null_timestamp_rows(tables),
        "duplicate_comments": duplicate_comments(tables.comments),
        "duplicate_photos": duplicate_photos(tables.photos),
        "duplicate_usernames": duplicate_usernames(tables.users),
        "key_violations": key_violations(tables),
        "orphan_rows": orphan_rows(tables),
        "column_violations": column_violations(tables),
    }


def audit_summary(findings: dict[str, DataFrame]) -> DataFrame:
    """One row per check and covered table: finding rows, or summed counts for the tally checks."""
    frames = []
    for check, frame in findings.items():
        tables = CHECK_TABLES[check]
        if "table_name" in frame.columns:
            measure = F.sum(CHECK_MEASURE[check]) if check in CHECK_MEASURE else F.count(F.lit(1))
            per_table = frame.groupBy("table_name").agg(measure.cast("long").alias("findings"))
            totals = F.map_from_entries(F.collect_list(F.struct("table_name", "findings")))
            found = per_table.agg(totals.alias("_m"))
        else:
            found = frame.agg(F.map_from_arrays(F.array(F.lit(tables[0])), F.array(F.count(F.lit(1)))).alias("_m"))
        frames.append(
            found.select(F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"), "_m").select(
                F.lit(check).alias("check_name"),
                "table_name",
                F.coalesce(F.col("_m")[F.col("table_name")], F.lit(0)).cast("long").alias("findings"),
            )
        )
    return _union(frames)


def comment_text_quality(comments: DataFrame) -> DataFrame:
    """Length, emptiness and repetition of each account's comment texts, for moderation.

    One row per account with a comment: ``comments`` (rows), ``empty_comments`` (text
    missing or only spaces), ``repeated_comments`` (non-empty comments whose text,
    ignoring case, the account already wrote, on any post), ``avg_length`` (mean
    characters per comment, a missing text counting 0, rounded half up to 2 places)
    and ``max_length``.

    The distinct texts are counted by Spark's two-phase distinct aggregation, keyed
    by (account, text) first, so an account with a third of all comments is spread
    over many tasks before its texts are counted.
    """
    text = F.col("comment_text")
    empty = text.isNull() | (F.trim(text) == F.lit(""))
    length = F.coalesce(F.char_length(text), F.lit(0))
    per_user = comments.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(empty).alias("empty_comments"),
        F.count_if(~empty).alias("_non_empty"),
        F.count_distinct(F.when(~empty, F.lower(text))).alias("_texts"),
        F.sum(length).alias("_chars"),
        F.max(length).alias("max_length"),
    )
    return per_user.select(
        "user_id",
        F.col("comments").cast("long").alias("comments"),
        F.col("empty_comments").cast("long").alias("empty_comments"),
        (F.col("_non_empty") - F.col("_texts")).cast("long").alias("repeated_comments"),
        round_ratio(F.col("_chars"), F.col("comments"), 2).alias("avg_length"),
        F.col("max_length").cast("long").alias("max_length"),
    )
