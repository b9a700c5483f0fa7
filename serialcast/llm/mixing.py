"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and that stream of
words is cut into blocks of equal size. The mix is a sequence of slots. Slot k
has the k-th point of the golden-ratio sequence, and the source whose share of
the cumulative weights covers that point fills the slot with its next block, so
any stretch of the mix is close to the wanted proportions. A source that is to
give more than it has starts again from its first block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialcast.llm.frames import free_name
from serialcast.session import checkpoint_root

BLOCK_WORDS = 1024
MAX_EPOCHS = 3

# Slot points are k * GOLDEN modulo 2**31: the golden-ratio sequence in whole numbers.
_POINT_BITS = 31
_GOLDEN = 1327217885
_RUN = 1 << 16
# Rows of one source meet this many copies of its facts, so a large source is joined in many tasks.
_COPIES = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _kept(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its number from 1, source_size and target, both in words.

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on in turn. The
    targets share the words of all sources by weight, none above ``max_epochs``
    times its source's size; what that leaves over goes to the others by weight.
    """
    # One row per source from here on: small enough to order in one task.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("_full_at", "number")
    everything = Window.partitionBy()
    return (
        totals.withColumn("number", F.row_number().over(by_name).cast("long"))
        .withColumn("_weight", ((F.col("number") - 1) % 3 + 1).cast("double"))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        # Words per unit of weight if exactly the sources before this one are at their cap.
        .withColumn("_capped", F.sum("_cap").over(full_first) - F.col("_cap"))
        .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(full_first) + F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_capped")) / F.col("_open"))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
        .select("number", "source", "source_size", "target")
    )


def _placed(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source's documents and add ``offset``, the words of its stream before each."""
    order = [F.col(c) for c in ("_hash", "doc_id", "size")]
    counted = sizes.groupBy("source").agg(F.ceil(F.count("*") / _RUN).alias("_runs"))
    facts = (
        sources.join(counted, sources["source"].eqNullSafe(counted["source"]))
        .drop(counted["source"])
        .withColumnRenamed("source", "_source")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1))))
    )
    hashed = sizes.withColumn("_hash", F.xxhash64("doc_id", F.lit(seed)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.pmod("_hash", F.lit(_COPIES)) == F.col("_copy"))
    docs = hashed.join(facts, same).drop("_source", "_copy").withColumn("_run", F.pmod("_hash", "_runs"))
    # A large source is summed in runs of bounded length, then over its runs.
    runs = docs.groupBy("number", "_run").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("number").orderBy("_run")
    starts = runs.select("number", "_run", (F.sum("_words").over(before) - F.col("_words")).alias("_start"))
    inside = Window.partitionBy("number", "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        docs.withColumn("_upto", F.sum("size").over(inside))
        .join(starts, ["number", "_run"])
        .withColumn("offset", F.col("_start") + F.col("_upto") - F.col("size"))
        .drop("_hash", "_run", "_runs", "_start", "_upto")
    )


def _schedule(quotas: DataFrame) -> DataFrame:
    """The slots of the mix: ``place`` orders them, ``rank`` counts those of one source from 0.

    ``quotas`` has ``number`` and ``slots``, how many slots each source gets. The
    points alone give each source its quota within a few slots. Slots beyond a
    quota are left out, and missing ones are spread evenly over the mix.
    """
    spark = quotas.sparkSession
    total, n_sources = quotas.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    cell_bits = min(_POINT_BITS, max(12, int(n_sources).bit_length() + 2))
    upto = F.sum("slots").over(Window.orderBy("number"))
    bound = lambda c: F.floor(c / F.lit(float(max(total, 1))) * F.lit(float(1 << _POINT_BITS))).cast("long")
    shift = _POINT_BITS - cell_bits
    # Both sides meet on equal cells of the unit interval, so no slot meets every source.
    ranges = (
        quotas.select("number", bound(upto - F.col("slots")).alias("_from"), bound(upto).alias("_to"))
        .where("_to > _from")
        .withColumn("_cell", F.explode(F.sequence(F.shiftright("_from", shift), F.shiftright(F.col("_to") - 1, shift))))
    )
    points = spark.range(int(total)).select(
        F.col("id"), F.pmod(F.pmod("id", F.lit(1 << _POINT_BITS)) * _GOLDEN, F.lit(1 << _POINT_BITS)).alias("_point")
    )
    drawn = (
        points.withColumn("_cell", F.shiftright("_point", shift))
        .join(ranges, "_cell")
        .where("_point >= _from and _point < _to")
        .select("id", "number", F.floor(F.col("id") / _RUN).alias("_run"))
    )
    counts = drawn.groupBy("number", "_run").agg(F.count("*").alias("_n"))
    starts = counts.select(
        "number", "_run", (F.sum("_n").over(Window.partitionBy("number").orderBy("_run")) - F.col("_n")).alias("_start")
    )
    ranked = (
        drawn.withColumn("_k", F.row_number().over(Window.partitionBy("number", "_run").orderBy("id")))
        .join(starts, ["number", "_run"])
        .select("number", (F.col("_start") + F.col("_k") - 1).alias("rank"), F.col("id").cast("double").alias("place"))
    )
    given = quotas.join(counts.groupBy("number").agg(F.sum("_n").alias("_given")), "number", "left").fillna(0, ["_given"])
    missing = (
        given.where("_given < slots")
        .select("number", "slots", F.explode(F.sequence("_given", F.col("slots") - 1)).alias("rank"))
        .select("number", "rank", ((F.col("rank") + 0.5) / F.col("slots") * F.lit(float(total))).alias("place"))
    )
    return ranked.join(quotas, "number").where("rank < slots").drop("slots").unionByName(missing)


def mix_sources(
    sizes: DataFrame, block_words: int = BLOCK_WORDS, max_epochs: int = MAX_EPOCHS, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of documents given as ``doc_id``, ``source`` and ``size`` in words.

    Returns the documents, each with its source's ``number``, ``source_size`` and
    ``target`` and its ``offset`` in the source's stream; and the mix, one row per
    piece of a document in a slot: ``place`` (order by it), ``number``, ``offset``,
    ``doc_id``, ``from_word`` and ``to_word``. ``number`` and ``offset`` name a
    document with words exactly, repeated rows included. Each source gives its
    target, rounded to whole words. Documents without words are in no slot.
    """
    sizes = _kept(sizes.select("doc_id", "source", "size"))
    sources = _kept(source_targets(sizes, max_epochs))
    documents = _kept(_placed(sizes, sources, seed))
    block = F.lit(block_words)
    wanted = F.round("target").cast("long")
    plan = sources.where("source_size > 0").select(
        "number",
        F.ceil(F.col("source_size") / block).alias("_blocks"),
        F.floor(wanted / F.col("source_size")).alias("_whole"),
        (wanted % F.col("source_size")).alias("_rest"),
    )
    slots = F.col("_whole") * F.col("_blocks") + F.ceil(F.col("_rest") / block)
    schedule = (
        _schedule(plan.select("number", slots.alias("slots")))
        .join(plan, "number")
        .withColumn("_block", F.col("rank") % F.col("_blocks"))
        # The last, partial pass through a source ends within a block.
        .withColumn("_stop", F.when(F.floor(F.col("rank") / F.col("_blocks")) == F.col("_whole"), F.col("_rest")))
    )
    last_word = F.col("offset") + F.col("size") - 1
    pieces = (
        documents.where("size > 0")
        .select("number", "doc_id", "offset", "size",
                F.explode(F.sequence(F.floor(F.col("offset") / block), F.floor(last_word / block))).alias("_block"))
        .withColumn("_begin", F.greatest("offset", F.col("_block") * block))
        .withColumn("_end", F.least(F.col("offset") + F.col("size"), (F.col("_block") + 1) * block))
    )
    mix = (
        pieces.join(schedule.select("number", "_block", "_stop", "place"), ["number", "_block"])
        .withColumn("_end", F.least("_end", "_stop"))
        .where("_end > _begin")
        .select("place", "number", "offset", "doc_id", (F.col("_begin") - F.col("offset")).alias("from_word"),
                (F.col("_end") - F.col("offset")).alias("to_word"))
    )
    return documents, mix


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a planned mix with ``taken``, the words the mix takes of each, repeats counted."""
    taken = mix.groupBy("number", F.col("offset").alias("_at")).agg(F.sum(F.expr("to_word - from_word")).alias("taken"))
    return (
        documents.withColumn("_at", F.when(F.col("size") > 0, F.col("offset")))
        .join(taken, ["number", "_at"], "left")
        .fillna(0, ["taken"])
        .drop("_at")
    )


def repeat_documents(documents: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents``, columns unchanged, each as often as the mix takes its whole text.

    A document that the mix takes in part is there if that part is half or more.
    Documents without words, and those that the mix passes over, are left out.
    """
    size, source, copies = (free_name(documents, n) for n in ("_size", "_source", "_copies"))
    sized = documents.withColumn(size, word_count(F.col("text")))
    placed, mix = mix_sources(sized.select("doc_id", "source", F.col(size).alias("size")), **options)
    shares = (
        words_taken(placed, mix)
        .where("taken > 0")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias(source), F.col("size").alias("_words"))
        .agg((F.sum("taken") / F.sum("size")).alias(copies))
        .withColumn(copies, F.round(copies).cast("int"))
        .where(F.col(copies) > 0)
    )
    same = (
        sized["doc_id"].eqNullSafe(shares["_doc"])
        & sized["source"].eqNullSafe(shares[source])
        & (sized[size] == shares["_words"])
    )
    again = F.explode(F.array_repeat(F.lit(0), F.col(copies))).alias(copies)
    return sized.join(shares, same).select(*[sized[c] for c in documents.columns], again).drop(copies)
