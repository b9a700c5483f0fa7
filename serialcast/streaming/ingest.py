"""Resumable ingest of landed responses with Structured Streaming.

A stream over the landed-responses table feeds ``foreachBatch``. Each
micro-batch:

1. stages its rows under ``staged/batch_id=N`` (overwritten on replay);
2. reads its own detail and chapter rows plus the rows still open after the
   previous batch (its *carry*), minus ids the ledger finished in *earlier* batches;
3. finishes the ids whose responses are complete: a usable detail response landed,
   and the chapter pages reached their last (short) page or, for finished paid
   serials, a paid episode;
4. overwrites ``novels``, ``episodes``, ``novel_stats``, ``rejects`` and
   ``outcomes`` at ``batch_id=N`` for those ids, then the ledger partition
   ``ledger/batch_id=N``, then the carry of the rows still open.

A replayed batch rewrites the same partitions, so nothing is written twice,
and a restart resumes from the stream checkpoint. When the input is exhausted, a
final pass reads all list pages once, writes the statistics rows and finishes
every remaining id: what failed so far might still have been retried, and an
earlier listing of an id might still have landed. Blocked ids are reported but
never enter the ledger. The final pass takes the number of the next batch, which
replaces it if more responses land later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialcast.constants import ACCESS_PAID, CHAPTER_PAGE_SIZE, PAID_SECTION
from serialcast.operators import ingest as ing
from serialcast.session import materialize

NOVEL_KEY = ["run_id", "novel_id"]
OUTPUT_TABLES = ("novels", "episodes", "novel_stats", "rejects", "outcomes")


def _path_kind(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def landed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset folder, or over one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _path_kind(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


class IngestStopped(RuntimeError):
    """Raised inside a micro-batch to stop an ingest part-way (the batch is replayed on resume)."""


class IngestStore:
    """The folder of one ingest: staged input, written tables, ledger and stream checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={int(batch_id)}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_stream_checkpoint"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def read(self, name: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
        if not _exists(self.spark, self.path(name)):
            if schema is None:
                return None
            return self.spark.createDataFrame([], f"{schema}, batch_id int")
        df = self.spark.read.parquet(self.path(name))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def carry(self, batch_id: int, like: DataFrame) -> DataFrame:
        """The open rows carried out of ``batch_id`` (none before the first batch), shaped like ``like``."""
        path = self.path("carry", batch_id)
        if batch_id < 0 or not _exists(self.spark, path):
            return like.limit(0)
        return self.spark.read.parquet(path).select(*like.columns)

    def latest_batch(self) -> int:
        staged = self.read("staged")
        if staged is None:
            return -1
        row = staged.agg(F.max("batch_id")).first()
        return -1 if row[0] is None else int(row[0])


def _chapters_complete(pages: DataFrame) -> DataFrame:
    """(run, novel) whose reached chapter pages end on a short page, or hold a paid episode (paid section)."""
    reached = ing.reached_pages(pages)
    last = reached.groupBy(*NOVEL_KEY).agg(F.max_by("n_items", "page").alias("_last_n"))
    ended = last.where(F.col("_last_n") < CHAPTER_PAGE_SIZE).select(*NOVEL_KEY)
    eps = ing.map_episodes(ing.chapter_items(pages))
    paid = eps.where((F.col("section") == PAID_SECTION) & F.col("access_type").eqNullSafe(ACCESS_PAID))
    return ended.unionByName(paid.select(*NOVEL_KEY)).distinct()


def process_landed(
    store: IngestStore,
    batch_id: int,
    final: bool = False,
    start_page: int = 1,
    max_pages: int | None = None,
) -> None:
    """Finish the ready ids of everything staged up to ``batch_id`` (every remaining id when ``final``)."""
    staged = store.read("staged")
    fresh = staged.where((F.col("batch_id") == batch_id) & (F.col("kind") != "list")).drop("batch_id")
    done = store.read("ledger", "run_id string, novel_id string, outcome string", before=batch_id)
    # Unfinished detail and chapter rows of earlier batches come from the previous
    # batch's carry, so a batch reads its own rows and what is still open, not
    # the whole history.
    carried = store.carry(batch_id - 1, fresh)
    open_rows = carried.unionByName(fresh).join(done.select(*NOVEL_KEY), NOVEL_KEY, "left_anti")
    if final:
        lists = staged.where((F.col("batch_id") <= batch_id) & (F.col("kind") == "list")).drop("batch_id")
        open_rows = open_rows.unionByName(lists)
    pending = materialize(open_rows)
    result = ing.LandedIngest(pending, start_page, max_pages, keep=materialize)
    # Listed ids that are finished are not requested again.
    outcomes = result.outcomes.join(done.select(*NOVEL_KEY), NOVEL_KEY, "left_anti").drop("stats_row")
    ready = outcomes.select(*NOVEL_KEY)
    if not final:
        usable = outcomes.where(F.col("outcome") == "done").select(*NOVEL_KEY)
        ready = usable.join(_chapters_complete(result.pages), NOVEL_KEY, "left_semi")
    ready = materialize(ready.distinct())
    store.write(result.novels.join(ready, NOVEL_KEY, "left_semi"), "novels", batch_id)
    store.write(result.episodes.join(ready, NOVEL_KEY, "left_semi"), "episodes", batch_id)
    store.write(result.stats if final else result.stats.limit(0), "novel_stats", batch_id)
    store.write(result.rejects.join(ready, NOVEL_KEY, "left_semi"), "rejects", batch_id)
    finished = outcomes.join(ready, NOVEL_KEY, "left_semi")
    store.write(finished, "outcomes", batch_id)
    # The ledger goes after the data: an id counts as finished only once its rows are stored.
    ledger = finished.where(F.col("outcome") != "blocked").select(*NOVEL_KEY, "outcome")
    store.write(ledger, "ledger", batch_id)
    if not final:
        # What stays open is carried into the next batch; a replay rewrites it identically.
        store.write(pending.join(ledger.select(*NOVEL_KEY), NOVEL_KEY, "left_anti"), "carry", batch_id)


def run_landed_ingest(
    spark: SparkSession,
    source: str,
    store_root: str,
    max_files_per_trigger: int | None = None,
    start_page: int = 1,
    max_pages: int | None = None,
    finalize: bool = True,
    stop_after: int | None = None,
) -> IngestStore:
    """Ingest every landed response under ``source`` into ``store_root``; resumable.

    ``stop_after`` aborts the stream when that many micro-batches have been
    processed in this call, in the middle of the next one, as a crash would;
    calling again with the same ``store_root`` resumes from the stream checkpoint.
    """
    store = IngestStore(spark, store_root)
    schema = spark.read.parquet(source).schema
    seen = {"n": 0}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "staged", batch_id)
        if stop_after is not None and seen["n"] >= stop_after:
            raise IngestStopped(f"stopped before finishing micro-batch {batch_id}")
        process_landed(store, batch_id, start_page=start_page, max_pages=max_pages)
        seen["n"] += 1

    stream = landed_stream(spark, source, schema, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        if stop_after is None:
            raise
        return store
    if stop_after is not None and seen["n"] >= stop_after and query.exception() is not None:
        return store
    if finalize:
        process_landed(store, store.latest_batch() + 1, final=True, start_page=start_page, max_pages=max_pages)
    return store


def read_table(store: IngestStore, name: str) -> DataFrame:
    """Rows of one written table across all batches."""
    return store.read(name).drop("batch_id")


def read_outcomes(store: IngestStore) -> DataFrame:
    """The outcome of every finished or blocked id, and whether it has a statistics row."""
    listed = read_table(store, "novel_stats").select(*NOVEL_KEY, F.lit(True).alias("stats_row"))
    return read_table(store, "outcomes").join(listed, NOVEL_KEY, "left").fillna(False, ["stats_row"])


def ingest_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: novels, episodes and stats rows written, rejected ids, and whether a block aborted it."""
    return outcomes.groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "done").cast("long").alias("novel_count"),
        F.coalesce(F.sum("episode_rows"), F.lit(0)).cast("long").alias("episode_count"),
        F.count_if(F.col("stats_row")).cast("long").alias("stats_count"),
        F.sort_array(F.collect_list(F.when(F.col("outcome") == "rejected", F.col("novel_id")))).alias("rejected_ids"),
        F.max(F.col("outcome") == "blocked").alias("aborted"),
    ).select(
        "run_id",
        "novel_count",
        "episode_count",
        "stats_count",
        "rejected_ids",
        "aborted",
        F.when(F.col("aborted"), F.lit("blocked")).alias("abort_reason"),
    )


# ---------------------------------------------------------------- statistics snapshot from list pages


def settle_lists(store: IngestStore, start_page: int = 1, max_pages: int | None = None) -> None:
    """Append the statistics row of every listed id that the ledger lacks, then enter those ids.

    The first listing of an id may land last, so this runs once the input is
    exhausted. Rows written earlier stay as they are. A stop before the ledger was
    written leaves rows that the next call replaces.
    """
    done = store.read("ledger", "run_id string, novel_id string")
    last = done.agg(F.max("batch_id")).first()[0]
    batch = 0 if last is None else last + 1
    listed = ing.stats_snapshot(store.read("staged").drop("batch_id"), start_page, max_pages)
    new = materialize(listed.join(done, NOVEL_KEY, "left_anti"))
    if batch == 0 or not new.isEmpty():
        store.write(new, "novel_stats", batch)
        store.write(new.select(*NOVEL_KEY), "ledger", batch)


def run_stats_ingest(
    spark: SparkSession,
    source: str,
    store_root: str,
    max_files_per_trigger: int | None = None,
    start_page: int = 1,
    max_pages: int | None = None,
) -> IngestStore:
    """Write a statistics snapshot of all landed list pages to ``store_root``; resumable."""
    store = IngestStore(spark, store_root)
    schema = spark.read.parquet(source).schema
    lists = landed_stream(spark, source, schema, max_files_per_trigger).where(F.col("kind") == "list")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "staged", batch_id)

    query = (
        lists.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    settle_lists(store, start_page, max_pages)
    return store
