"""Typed reads of raw tables landed as UTF-8 CSV.

Files carry a header and may start with a byte-order mark; fields holding
commas, quotes or newlines are quoted (quotes doubled). Everything is read as
text first, so ids such as ``007`` keep their zeros, then cast by name to the
declared type. Whole numbers written as ``10.0`` cast through decimal. An
empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

NOVELS_SCHEMA = (
    "novel_id string, title string, author string, genres string, tags string, chapter_count bigint, "
    "total_view_count bigint, like_count bigint, preference_count bigint, serialization_status string, "
    "created_at timestamp_ntz, crawled_at timestamp, run_id string, cohort string, ingest_seq bigint"
)

EPISODES_SCHEMA = (
    "novel_id string, episode_id string, title string, published_at timestamp_ntz, access_type string, "
    "view_count bigint, like_count bigint, comment_count bigint, order_index bigint, crawled_at timestamp, "
    "run_id string, cohort string, ingest_seq bigint"
)

NOVEL_STATS_SCHEMA = (
    "novel_id string, section string, entry_count bigint, comment_count bigint, score double, "
    "purchased_count bigint, rented_count bigint, hit_count bigint, good_count bigint, prefer_count bigint, "
    "char_count bigint, genre_main string, genre_sub string, is_finished boolean, is_adult boolean, "
    "is_exclusive boolean, crawled_at timestamp, run_id string, ingest_seq bigint"
)

SCHEMAS = {"novels": NOVELS_SCHEMA, "episodes": EPISODES_SCHEMA, "novel_stats": NOVEL_STATS_SCHEMA}


def _typed(column: str, dtype) -> F.Column:
    # An empty field is NULL whether or not it was quoted.
    c = F.nullif(F.col(column), F.lit(""))
    if isinstance(dtype, LongType):
        # '10.0' is how a whole number lands when its batch held a missing value.
        return F.coalesce(c.try_cast("long"), c.try_cast("decimal(38,6)").try_cast("long")).alias(column)
    return c.try_cast(dtype).alias(column)


def typed_csv_scan(
    spark: SparkSession, path: str, schema: str | StructType, columns: list[str] | None = None
) -> DataFrame:
    """Read CSV text under ``path`` into ``schema``'s types; ``columns`` picks a subset, in that order."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # A byte-order mark can stick to the first header name.
    raw = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    wanted = columns or [f.name for f in struct.fields]
    types = {f.name: f.dataType for f in struct.fields}
    return raw.select(*[_typed(c, types[c]) for c in wanted])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header (ISO timestamps, quotes doubled)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        # The writer trims blanks at field edges unless told not to; text must land unchanged.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )
