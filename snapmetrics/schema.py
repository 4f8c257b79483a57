"""Declared schema of the social tables.

Each table is described once: its columns with Spark types and declared nullability,
its primary key, the maximum string lengths it declares, and the foreign keys that
point from it to other tables. Loaders, audits and ingest all read these declarations,
so a rule is stated in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type_name: str
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Reference:
    column: str
    parent_table: str
    parent_column: str = "id"


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique_ignoring_case: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    time_column: str | None = None
    stored_names: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def stored_name(self, column: str) -> str:
        """Name of a column as it is stored in the raw files."""
        return self.stored_names.get(column, column)

    def spark_schema(self, stored: bool = False) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.stored_name(c.name) if stored else c.name, _SPARK_TYPES[c.type_name], c.nullable)
                for c in self.columns
            ]
        )

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def length_rules(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]


# The photo table stores its posting time as ``created_dat``; every loader maps it to
# the canonical ``created_at`` and every audit reports it under the stored name.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "users",
            (
                Column("id", "bigint"),
                Column("username", "string", max_length=255),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("id",),
            time_column="created_at",
        ),
        Table(
            "photos",
            (
                Column("id", "bigint"),
                Column("image_url", "string", max_length=355),
                Column("user_id", "bigint"),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("id",),
            references=(Reference("user_id", "users"),),
            time_column="created_at",
            stored_names={"created_at": "created_dat"},
        ),
        Table(
            "comments",
            (
                Column("id", "bigint"),
                Column("comment_text", "string", max_length=255),
                Column("user_id", "bigint"),
                Column("photo_id", "bigint"),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("id",),
            references=(Reference("user_id", "users"), Reference("photo_id", "photos")),
            time_column="created_at",
        ),
        Table(
            "likes",
            (
                Column("user_id", "bigint"),
                Column("photo_id", "bigint"),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("user_id", "photo_id"),
            references=(Reference("user_id", "users"), Reference("photo_id", "photos")),
            time_column="created_at",
        ),
        Table(
            "follows",
            (
                Column("follower_id", "bigint"),
                Column("followee_id", "bigint"),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("follower_id", "followee_id"),
            references=(Reference("follower_id", "users"), Reference("followee_id", "users")),
            time_column="created_at",
        ),
        Table(
            "tags",
            (
                Column("id", "bigint"),
                Column("tag_name", "string", max_length=255),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("id",),
            unique_ignoring_case=("tag_name",),
            time_column="created_at",
        ),
        Table(
            "photo_tags",
            (Column("photo_id", "bigint"), Column("tag_id", "bigint")),
            key=("photo_id", "tag_id"),
            references=(Reference("photo_id", "photos"), Reference("tag_id", "tags")),
        ),
        # The interaction log has no declared constraints beyond its id.
        Table(
            "user_interactions",
            (
                Column("id", "bigint", nullable=True),
                Column("user_id", "bigint", nullable=True),
                Column("engagement_type", "string", nullable=True),
            ),
            key=("id",),
        ),
        # Content type of classified posts.
        Table(
            "photo_media",
            (Column("photo_id", "bigint"), Column("media_type", "string", nullable=True)),
            key=("photo_id",),
        ),
        # Post and time of logged interactions whose target is known.
        Table(
            "interaction_targets",
            (
                Column("interaction_id", "bigint"),
                Column("photo_id", "bigint", nullable=True),
                Column("created_at", "timestamp_ntz", nullable=True),
            ),
            key=("interaction_id",),
            time_column="created_at",
        ),
    )
}

# The seven tables of the social graph proper; user_interactions is a side log.
SOCIAL_TABLES = ("users", "photos", "comments", "likes", "follows", "tags", "photo_tags")
ALL_TABLES = SOCIAL_TABLES + ("user_interactions",)
