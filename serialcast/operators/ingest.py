"""Landed collection responses to typed raw tables.

The input is a table of responses that have already landed (``run_id,
section, kind, novel_id, page, http_status, crawled_at, body``), ``kind`` being
``list`` (catalog list pages), ``detail`` (one novel's description) or
``chapters`` (pages of a novel's episode list). Bodies are parsed once into
``VARIANT`` values; every mapping below is a column expression, and every
per-novel decision (how far the chapter pages reach, the first paid episode,
whether a payload is malformed) is an aggregate joined back on the novel key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.constants import (
    ACCESS_FREE,
    ACCESS_PAID,
    BLOCKED_STATUSES,
    CHAPTER_PAGE_SIZE,
    PAID_SECTION,
    STATUS_FINISHED,
    STATUS_ONGOING,
    STATUS_PAUSED,
)
from serialcast.functions import json as J
from serialcast.operators.sequences import dedupe_keep_first

NOVEL_KEY = ["run_id", "novel_id"]

# Field aliases of novel details, first present non-null one wins.
NOVEL_ALIASES = {
    "novel_id": ["id", "novelId", "novel_id"],
    "title": ["title", "novelTitle"],
    "author": ["author", "authorName", "penName"],
    "genres": ["genres", "genre"],
    "tags": ["tags"],
    "chapter_count": ["chapterCount", "chapter_count", "episodeCount"],
    "total_view_count": ["viewCount", "view_count", "totalViewCount"],
    "like_count": ["likeCount", "like_count"],
    "preference_count": ["preferenceCount", "preference_count"],
    "status": ["status", "serializationStatus"],
    "created_at": ["createdAt", "created_at", "firstPublishedAt"],
}

# Field aliases of chapter items.
EPISODE_ALIASES = {
    "episode_id": ["id", "episode_id"],
    "title": ["title", "episodeTitle"],
    "published_at": ["publishedAt", "published_at", "createdAt"],
    "access_type": ["accessType", "access_type"],
    "view_count": ["viewCount", "view_count"],
    "like_count": ["likeCount", "like_count"],
    "comment_count": ["commentCount", "comment_count"],
    "order_index": ["order", "orderIndex", "no", "num"],
}

# List-item statistics fields, in table order.
STATS_FIELDS = [
    ("entry_count", "nvSumEntry", "bigint"),
    ("comment_count", "nvSumComment", "bigint"),
    ("score", "nvSumScore", "double"),
    ("purchased_count", "nvSumPurchased", "bigint"),
    ("rented_count", "nvSumRented", "bigint"),
    ("hit_count", "nvSumHit", "bigint"),
    ("good_count", "nvSumGood", "bigint"),
    ("prefer_count", "nvSumPrefer", "bigint"),
    ("char_count", "nvSumChar", "bigint"),
    ("genre_main", "nvGnMain", "string"),
    ("genre_sub", "nvGnSub", "string"),
]
FLAG_FIELDS = [("is_finished", "nvOptFinish"), ("is_adult", "nvOptAdult"), ("is_exclusive", "nvOptExclusive")]

# Field aliases reported by the alias audit of novel details.
AUDIT_FIELDS = {
    "title": ["title", "novelTitle"],
    "author": ["author", "authorName", "penName"],
    "views": ["viewCount", "view_count", "totalViewCount"],
    "chapters": ["chapterCount", "chapter_count", "episodeCount"],
}


def distinct_landed(landed: DataFrame) -> DataFrame:
    """Landed rows with identical replays counted once."""
    return landed.dropDuplicates()


def parsed(landed: DataFrame, kind: str, ok_only: bool = True) -> DataFrame:
    """Distinct landed rows of one kind (status 200 only by default), with the body parsed as ``v``."""
    rows = distinct_landed(landed).where(F.col("kind") == kind)
    if ok_only:
        rows = rows.where(F.col("http_status") == 200)
    return rows.withColumn("v", F.try_parse_json("body"))


# ---------------------------------------------------------------- list pages


def list_items(landed: DataFrame) -> DataFrame:
    """One row per listed novel of each valid list page (``item`` holds the element).

    A (run, page) landed more than once is read from its earliest landing;
    elements without an id, and later repeats of an id within a page, are dropped.
    """
    pages = parsed(landed, "list").where(F.col("v").isNotNull())
    pages = dedupe_keep_first(pages, ["run_id", "page"], seq_col="crawled_at")
    last = F.try_variant_get("v", "$.last", "bigint")
    exploded = pages.select(
        "run_id",
        "section",
        "page",
        "crawled_at",
        F.when(F.coalesce(last, F.lit(0)) == 0, F.lit(1)).otherwise(last).cast("long").alias("page_total"),
        F.posexplode(F.try_variant_get("v", "$.list", "array<variant>")).alias("pos", "item"),
    )
    ids = exploded.withColumn("novel_id", J.as_text(J.field(F.col("item"), "nvSrl"))).where(
        F.col("novel_id").isNotNull()
    )
    first = dedupe_keep_first(ids, ["run_id", "page", "novel_id"], seq_col="pos")
    return first.select(
        "run_id",
        "section",
        "page",
        F.col("pos").cast("long"),
        "novel_id",
        J.as_text(J.field(F.col("item"), "nvTitle")).alias("title"),
        "page_total",
        "crawled_at",
        "item",
    )


def list_page_range(items: DataFrame, start_page: int = 1, max_pages: int | None = None) -> DataFrame:
    """Pages a run walks: ``start_page <= page <= max_pages``, through the first that reaches its total."""
    pages = items.select("run_id", "page", "page_total").distinct()
    pages = pages.where(F.col("page") >= start_page)
    if max_pages is not None:
        pages = pages.where(F.col("page") <= max_pages)
    stop = pages.groupBy("run_id").agg(F.min(F.when(F.col("page") >= F.col("page_total"), F.col("page"))).alias("_stop"))
    return (
        pages.join(stop, "run_id")
        .where(F.col("_stop").isNull() | (F.col("page") <= F.col("_stop")))
        .select("run_id", "page", "page_total")
    )


def items_in_range(items: DataFrame, start_page: int = 1, max_pages: int | None = None) -> DataFrame:
    """List items of the pages :func:`list_page_range` keeps."""
    kept = list_page_range(items, start_page, max_pages).select("run_id", "page")
    return items.join(kept, ["run_id", "page"], "left_semi")


def normalize_stats(items: DataFrame) -> DataFrame:
    """Typed ``novel_stats`` rows from list items, stamped with the page's section, time and run."""
    item = F.col("item")
    cols = [F.try_variant_get(J.field(item, key), "$", t).alias(name) for name, key, t in STATS_FIELDS]
    flags = [J.truthy(J.field(item, key)).alias(name) for name, key in FLAG_FIELDS]
    return items.select("run_id", "page", "novel_id", "section", *cols, *flags, "crawled_at")


def coerce_flags(items: DataFrame) -> DataFrame:
    """One row per list item and flag: the raw JSON and its loose boolean value."""
    item = F.col("item")
    rows = F.array(
        *[
            F.struct(
                F.lit(key).alias("flag"),
                J.compact_json(J.field(item, key)).alias("raw_json"),
                J.truthy(J.field(item, key)).alias("value"),
            )
            for _, key in FLAG_FIELDS
        ]
    )
    return items.select("run_id", "page", "novel_id", F.inline(rows))


# ---------------------------------------------------------------- novel details


def _info(v) -> F.Column:
    return J.at(v, "$.result.novelInfo")


def details(landed: DataFrame) -> DataFrame:
    """Distinct status-200 detail rows with ``v`` (parsed body) and ``info`` (result.novelInfo)."""
    rows = parsed(landed, "detail")
    return rows.withColumn("info", _info(F.col("v")))


def valid_details(landed: DataFrame) -> DataFrame:
    """Detail rows whose result.novelInfo is a JSON object."""
    return details(landed).where(J.is_object(F.col("info")))


def coalesce_aliases(landed: DataFrame) -> DataFrame:
    """Per valid detail row and audited field: which alias supplied the value, and the value as JSON."""
    rows = valid_details(landed)
    info = F.col("info")
    picks = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                J.first_alias(info, keys).getField("alias").alias("alias"),
                J.compact_json(J.first_alias(info, keys).getField("value")).alias("value_json"),
            )
            for name, keys in AUDIT_FIELDS.items()
        ]
    )
    return rows.select("run_id", F.col("novel_id").alias("requested_id"), "crawled_at", F.inline(picks))


def flatten_label_lists(landed: DataFrame) -> DataFrame:
    """Genres and tags of valid details as comma-joined text."""
    rows = valid_details(landed)
    info = F.col("info")
    return rows.select(
        "run_id",
        F.col("novel_id").alias("requested_id"),
        "crawled_at",
        J.label_text(J.first_value(info, NOVEL_ALIASES["genres"])).alias("genres"),
        J.label_text(J.first_value(info, NOVEL_ALIASES["tags"])).alias("tags"),
    )


def _status(info) -> F.Column:
    explicit = J.as_text(J.first_value(info, NOVEL_ALIASES["status"]))
    finish = J.field(info, "finish")
    pause = J.field(info, "pause")
    derived = (
        F.when(finish.isNull() & pause.isNull(), F.lit(None).cast("string"))
        .when(F.coalesce(J.truthy(finish), F.lit(False)), F.lit(STATUS_FINISHED))
        .when(F.coalesce(J.truthy(pause), F.lit(False)), F.lit(STATUS_PAUSED))
        .otherwise(F.lit(STATUS_ONGOING))
    )
    return F.when(F.length(explicit) > 0, explicit).otherwise(derived)


def map_novels(valid: DataFrame) -> DataFrame:
    """Typed novels rows from valid detail rows (``info`` column), one per distinct landing."""
    info = F.col("info")

    def text(name):
        return J.as_text(J.first_value(info, NOVEL_ALIASES[name]))

    def count(name):
        return F.try_variant_get(J.first_value(info, NOVEL_ALIASES[name]), "$", "bigint")

    rows = valid.dropDuplicates(["run_id", "novel_id", "crawled_at"])
    return rows.select(
        "run_id",
        F.col("novel_id").alias("requested_id"),
        "crawled_at",
        F.coalesce(text("novel_id"), F.col("novel_id")).alias("novel_id"),
        text("title").alias("title"),
        text("author").alias("author"),
        J.label_text(J.first_value(info, NOVEL_ALIASES["genres"])).alias("genres"),
        J.label_text(J.first_value(info, NOVEL_ALIASES["tags"])).alias("tags"),
        count("chapter_count").alias("chapter_count"),
        count("total_view_count").alias("total_view_count"),
        count("like_count").alias("like_count"),
        count("preference_count").alias("preference_count"),
        _status(info).alias("serialization_status"),
        F.try_variant_get(J.first_value(info, NOVEL_ALIASES["created_at"]), "$", "timestamp_ntz").alias("created_at"),
        "section",
    )


# ---------------------------------------------------------------- chapter pages


def chapter_pages(landed: DataFrame) -> DataFrame:
    """Status-200 chapter pages, one per (run, novel, page) from its earliest landing.

    Adds ``v`` (parsed body, NULL when invalid), ``items`` (result.list as an
    array, NULL when absent or not an array) and ``n_items``.
    """
    rows = parsed(landed, "chapters").where(F.col("page").isNotNull())
    rows = dedupe_keep_first(rows, [*NOVEL_KEY, "page"], seq_col="crawled_at")
    items = F.try_variant_get("v", "$.result.list", "array<variant>")
    return rows.select(
        "run_id", "section", "novel_id", "page", "crawled_at", "v", items.alias("items"),
        F.coalesce(F.size(items), F.lit(0)).alias("n_items"),
    )


def reached_pages(pages: DataFrame, page_size: int = CHAPTER_PAGE_SIZE) -> DataFrame:
    """Pages read from page 1 upward without gaps, through the first short page.

    A page whose list is absent, empty or unreadable is short. The end of each
    novel is an aggregate: the first short page, or the page before the first
    missing one.
    """
    present = pages.select(*NOVEL_KEY, "page")
    after = present.select(*NOVEL_KEY, (F.col("page") + 1).alias("page"))
    missing = after.join(present, [*NOVEL_KEY, "page"], "left_anti")
    first_missing = missing.groupBy(*NOVEL_KEY).agg(F.min("page").alias("_missing"))
    has_first = present.where(F.col("page") == 1).select(*NOVEL_KEY).distinct()
    short = pages.groupBy(*NOVEL_KEY).agg(
        F.min(F.when(F.col("n_items") < page_size, F.col("page"))).alias("_short")
    )
    end = (
        has_first.join(first_missing, NOVEL_KEY, "left")
        .join(short, NOVEL_KEY, "left")
        .select(*NOVEL_KEY, F.least(F.col("_missing") - 1, F.col("_short")).alias("_end"))
    )
    return pages.join(end, NOVEL_KEY).where((F.col("page") >= 1) & (F.col("page") <= F.col("_end"))).drop("_end")


def chapter_items(pages: DataFrame) -> DataFrame:
    """One row per item of the reached pages, with ``page``, ``pos`` and the item variant."""
    reached = reached_pages(pages)
    return reached.select(
        "run_id", "section", "novel_id", "page", "crawled_at",
        F.posexplode("items").alias("pos", "item"),
    ).withColumn("pos", F.col("pos").cast("long"))


def _identity(df: DataFrame) -> DataFrame:
    return df


def assemble_chapter_pages(landed: DataFrame, keep=None) -> DataFrame:
    """``run_id, novel_id, page, pos, item_id`` for every item of every novel's reached pages.

    ``keep`` is applied to the parsed chapter pages, which several steps read
    (pass a checkpointing function to parse the bodies once).
    """
    items = chapter_items((keep or _identity)(chapter_pages(landed)))
    return items.select(*NOVEL_KEY, "page", "pos", J.as_text(J.field(F.col("item"), "id")).alias("item_id"))


def _access(item) -> F.Column:
    explicit = J.as_text(J.first_value(item, EPISODE_ALIASES["access_type"]))
    free = J.field(item, "free")
    derived = F.when(free.isNull(), F.lit(None).cast("string")).when(
        F.coalesce(J.truthy(free), F.lit(False)), F.lit(ACCESS_FREE)
    ).otherwise(F.lit(ACCESS_PAID))
    return F.coalesce(explicit, derived)


def map_episodes(items: DataFrame) -> DataFrame:
    """Typed episodes rows of chapter items (``item`` column)."""
    item = F.col("item")

    def get(name, t):
        return F.try_variant_get(J.first_value(item, EPISODE_ALIASES[name]), "$", t)

    return items.select(
        *NOVEL_KEY,
        "page",
        "pos",
        get("episode_id", "string").alias("episode_id"),
        get("title", "string").alias("title"),
        get("published_at", "timestamp_ntz").alias("published_at"),
        _access(item).alias("access_type"),
        get("view_count", "bigint").alias("view_count"),
        get("like_count", "bigint").alias("like_count"),
        get("comment_count", "bigint").alias("comment_count"),
        get("order_index", "bigint").alias("order_index"),
        "crawled_at",
        "section",
    )


# ---------------------------------------------------------------- malformed payloads

_REASONS = [
    "detail_invalid_json",
    "detail_not_object",
    "chapters_invalid_json",
    "chapters_not_object",
    "list_not_array",
    "item_not_object",
]


def _first_paid_page(episodes: DataFrame) -> DataFrame:
    return episodes.groupBy(*NOVEL_KEY).agg(
        F.min(F.when(F.col("access_type").eqNullSafe(ACCESS_PAID), F.col("page"))).alias("_paid_page")
    )


def quarantine_payloads(landed: DataFrame, keep=None) -> DataFrame:
    """``run_id, novel_id, reason`` for every novel whose examined payloads are malformed.

    Details are checked first (invalid JSON, then result.novelInfo not an
    object); then the chapter pages the assembly reaches, in page order, and for
    finished paid serials none after the page holding the first paid episode.
    ``keep`` is applied to the parsed details and chapter pages.
    """
    keep = keep or _identity
    return quarantine_from(keep(details(landed)), keep(chapter_pages(landed)))


def quarantine_from(det: DataFrame, pages: DataFrame) -> DataFrame:
    """:func:`quarantine_payloads` over already parsed detail rows and chapter pages."""
    det_code = F.when(F.col("v").isNull(), F.lit(1)).when(~J.is_object(F.col("info")), F.lit(2))
    det_reason = det.groupBy(*NOVEL_KEY).agg(F.min(det_code).alias("_code"))
    reached = reached_pages(pages)
    result = J.at(F.col("v"), "$.result")
    lst = J.at(F.col("v"), "$.result.list")
    bad_item = F.exists(F.col("items"), lambda e: ~J.is_object(e))
    page_code = (
        F.when(F.col("v").isNull(), F.lit(3))
        .when(~J.is_object(result), F.lit(4))
        .when(F.coalesce(J.truthy(lst), F.lit(False)) & ~J.is_array(lst), F.lit(5))
        .when(F.coalesce(bad_item, F.lit(False)), F.lit(6))
    )
    coded = reached.withColumn("_code", page_code)
    eps = map_episodes(chapter_items(pages))
    paid_page = _first_paid_page(eps.where(F.col("section") == PAID_SECTION))
    examined = coded.join(paid_page, NOVEL_KEY, "left").where(
        F.col("_paid_page").isNull() | (F.col("page") <= F.col("_paid_page"))
    )
    page_reason = examined.where(F.col("_code").isNotNull()).groupBy(*NOVEL_KEY).agg(
        F.min_by("_code", "page").alias("_pcode")
    )
    codes = det_reason.join(page_reason, NOVEL_KEY, "left").select(
        *NOVEL_KEY, F.coalesce(F.col("_code"), F.col("_pcode")).alias("_c")
    )
    names = F.array(*[F.lit(r) for r in _REASONS])
    return codes.where(F.col("_c").isNotNull()).select(*NOVEL_KEY, F.element_at(names, F.col("_c")).alias("reason"))


def normalize_novels(landed: DataFrame, keep=None) -> DataFrame:
    """Typed novels rows of valid details of novels not quarantined.

    ``keep`` is applied to the parsed details and chapter pages.
    """
    keep = keep or _identity
    det = keep(details(landed))
    rejected = quarantine_from(det, keep(chapter_pages(landed)))
    valid = det.where(J.is_object(F.col("info"))).join(rejected, NOVEL_KEY, "left_anti")
    return map_novels(valid).drop("section")


def normalize_episodes(landed: DataFrame, keep=None) -> DataFrame:
    """Typed episodes rows of assembled chapter items of novels not quarantined.

    ``keep`` is applied to the parsed details and chapter pages.
    """
    keep = keep or _identity
    pages = keep(chapter_pages(landed))
    rejected = quarantine_from(keep(details(landed)), pages)
    items = chapter_items(pages).join(rejected, NOVEL_KEY, "left_anti")
    return map_episodes(items).drop("section")


# ---------------------------------------------------------------- per-id outcome of a landed run


def requested_ids(landed: DataFrame, start_page: int = 1, max_pages: int | None = None) -> DataFrame:
    """Ids a run asked about: listed on its walked pages, or fetched as a detail."""
    listed = items_in_range(list_items(landed), start_page, max_pages).select(*NOVEL_KEY)
    fetched = distinct_landed(landed).where((F.col("kind") == "detail") & F.col("novel_id").isNotNull()).select(
        *NOVEL_KEY
    )
    return listed.unionByName(fetched).distinct()


def detail_status(landed: DataFrame) -> DataFrame:
    """Per (run, novel) with a detail response: whether all were blocked, whether any succeeded."""
    det = distinct_landed(landed).where(F.col("kind") == "detail")
    blocked = F.col("http_status").isin(*BLOCKED_STATUSES)
    return det.groupBy(*NOVEL_KEY).agg(
        F.min(blocked.cast("int")).cast("boolean").alias("all_blocked"),
        F.max((F.col("http_status") == 200).cast("int")).cast("boolean").alias("any_ok"),
    )


class LandedIngest:
    """Everything one landed run yields, computed from a shared set of plans.

    ``novels``, ``episodes`` and ``stats`` are the typed rows to write;
    ``rejects`` the quarantined novels with a reason; ``outcomes`` one row per
    requested id: ``outcome`` ('blocked', 'unavailable', 'rejected', 'done'),
    ``episode_rows`` written and whether a ``stats_row`` was written.

    ``keep`` is applied to the parsed inputs and the per-id results that several
    outputs share (pass a checkpointing function to compute them once).
    """

    def __init__(self, landed: DataFrame, start_page: int = 1, max_pages: int | None = None, keep=None):
        keep = keep or (lambda df: df)
        self.landed = landed
        self.pages = keep(chapter_pages(landed))
        self.details = keep(details(landed))
        items = keep(items_in_range(list_items(landed), start_page, max_pages))
        self.rejects = keep(quarantine_from(self.details, self.pages))
        status = detail_status(landed)
        listed = items.select(*NOVEL_KEY)
        fetched = distinct_landed(landed).where((F.col("kind") == "detail") & F.col("novel_id").isNotNull())
        ids = listed.unionByName(fetched.select(*NOVEL_KEY)).distinct()
        rejected = self.rejects.select(*NOVEL_KEY, F.lit(True).alias("_rejected"))
        outcome = (
            F.when(F.coalesce(F.col("all_blocked"), F.lit(False)), F.lit("blocked"))
            .when(~F.coalesce(F.col("any_ok"), F.lit(False)), F.lit("unavailable"))
            .when(F.coalesce(F.col("_rejected"), F.lit(False)), F.lit("rejected"))
            .otherwise(F.lit("done"))
        )
        decided = keep(
            ids.join(status, NOVEL_KEY, "left").join(rejected, NOVEL_KEY, "left").select(
                *NOVEL_KEY, outcome.alias("outcome")
            )
        )
        done = decided.where(F.col("outcome") == "done").select(*NOVEL_KEY)
        mapped = map_episodes(chapter_items(self.pages).join(done, NOVEL_KEY, "left_semi"))
        paid = mapped.where(F.col("section") == PAID_SECTION)
        cut = cut_paid(paid).unionByName(mapped.where(F.col("section") != PAID_SECTION))
        self.episodes = keep(cut.drop("section"))
        valid = self.details.where(J.is_object(F.col("info")))
        self.novels = map_novels(valid.join(done, NOVEL_KEY, "left_semi")).drop("section")
        first_items = dedupe_keep_first(
            items.withColumn("_order", F.struct("page", "pos")), NOVEL_KEY, seq_col="_order"
        ).drop("_order")
        not_blocked = decided.where(F.col("outcome") != "blocked").select(*NOVEL_KEY)
        self.stats = normalize_stats(first_items.join(not_blocked, NOVEL_KEY, "left_semi")).drop("page")
        ep_counts = self.episodes.groupBy(*NOVEL_KEY).agg(F.count("*").alias("_e"))
        has_stats = self.stats.select(*NOVEL_KEY, F.lit(True).alias("_s"))
        self.outcomes = keep(
            decided.join(ep_counts, NOVEL_KEY, "left").join(has_stats, NOVEL_KEY, "left").select(
                *NOVEL_KEY,
                "outcome",
                F.when(F.col("outcome") == "done", F.coalesce(F.col("_e"), F.lit(0))).otherwise(F.lit(0))
                .cast("long").alias("episode_rows"),
                F.coalesce(F.col("_s"), F.lit(False)).alias("stats_row"),
            )
        )


def cut_paid(episodes: DataFrame) -> DataFrame:
    """Freshly mapped chapter items cut before each novel's first paid one, in (page, pos) order."""
    from serialcast.operators.sequences import truncate_at_first_paid

    return truncate_at_first_paid(episodes, F.struct("page", "pos"))


def stats_snapshot(landed: DataFrame, start_page: int = 1, max_pages: int | None = None) -> DataFrame:
    """One statistics row per (run, listed id) from its first listing (lowest page, then position)."""
    items = items_in_range(list_items(landed), start_page, max_pages)
    first = dedupe_keep_first(items.withColumn("_order", F.struct("page", "pos")), NOVEL_KEY, seq_col="_order")
    return normalize_stats(first.drop("_order")).drop("page")
