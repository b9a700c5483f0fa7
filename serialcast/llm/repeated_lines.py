"""Find lines that repeat an earlier line, up to one word.

Two lines match if they are equal or, from ``EDIT_WORDS`` words on, if one word was
inserted, left out or replaced. Shorter lines have too little else in common to
count as a repeat. Lines that differ in one word share a variant: a line without one of its words equals the other line, or both
without the word at the same place are equal. Variants are joined by hash, and the
earliest line of each is compared word by word. Only lines that share their
beginning or end with another line, as any matching line does, get variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialcast.llm.frames import stored
from serialcast.llm.lines import split_lines
from serialcast.llm.similar import id_bits, in_bits
from serialcast.llm.words import mix, split_words

# Lines of fewer words match only if equal.
EDIT_WORDS = 4

_BASE = np.uint64(0xE7037ED1A0B428DB)
_INVERSE = np.uint64(pow(0xE7037ED1A0B428DB, -1, 1 << 64))
# How a variant came about: nothing left out, a word left out, the word at a given place left out.
_SELF, _SHORTER, _BLANKED = 0, 1, 2


def _sums(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of word hashes, and the inverse powers that shift them to the start."""
    n = len(h)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]), dtype=np.uint64)
    return np.concatenate([[np.uint64(0)], np.cumsum(h * powers[:-1], dtype=np.uint64)]), inverse


def _whole_and_halves(sums: np.ndarray, inverse: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Each line's hash, and those of its beginnings and ends of half its length, rounded both ways."""
    span = lambda a, b: (sums[b] - sums[a]) * inverse[a]
    n = last - first
    halves = []
    for half in (n // 2, np.maximum(n - 1, 0) // 2):
        tag = half.astype(np.uint64) * np.uint64(2)
        halves += [mix(span(first, first + half) + tag), mix(span(last - half, last) + tag + np.uint64(1))]
    return mix(span(first, last) + n.astype(np.uint64)), np.stack(halves, axis=1)


def line_variants(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all variants of one line given as word hashes, and how each came about."""
    n = len(words)
    sums, _ = _sums(words)
    without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    place = np.arange(n, dtype=np.uint64) << np.uint64(32) | np.uint64(n)
    keys = [mix(sums[-1:] + np.uint64(n)), mix(without + np.uint64(n - 1)), mix(mix(without) ^ mix(place))]
    return np.concatenate(keys), np.repeat([_SELF, _SHORTER, _BLANKED], [1, n, n])


def within_one_word(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether at most one word was inserted, left out or replaced."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    same = short == long[: len(short)]
    front = len(short) if same.all() else int(np.argmin(same))
    return bool((short[front + (len(short) == len(long)) :] == long[front + 1 :]).all())


def _each_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1)):
            lines = split_lines(words)
            sums, inverse = _sums(words.hashes())
            whole, halves = _whole_and_halves(sums, inverse, lines.first_word, lines.last_word)
            doc = np.repeat(np.arange(len(words.counts)), np.diff(lines.bounds))
            number = np.arange(len(doc)) - lines.bounds[doc]
            offsets = pa.array(np.arange(len(doc) + 1) * 4, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc + words.first)),
                    pa.array(number, pa.int32()),
                    pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(halves.ravel().view(np.int64))),
                ],
                ["doc_id", "line", "whole", "halves"],
            )


def _variants_of(bits: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                lines = split_lines(words)
                hashes = words.hashes()
                whole, _ = _whole_and_halves(*_sums(hashes), lines.first_word, lines.last_word)
                _, new = np.unique(whole, return_index=True)
                new = new[(lines.last_word - lines.first_word)[new] >= EDIT_WORDS]
                rows = []
                for k in new[in_bits(bits, whole[new].view(np.int64))].tolist():
                    own = hashes[lines.first_word[k] : lines.last_word[k]]
                    keys, kinds = line_variants(own)
                    rows.append((int(whole[k].view(np.int64)), own.view(np.int64), keys.view(np.int64), kinds))
                types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["whole", "words", "keys", "kinds"]
                )

    return work


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(1), batch.column(2), strict=True)
        near = [within_one_word(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near, pa.bool_()))], ["whole"])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """One row for each line that matches an earlier one: doc_id, line (of those with words, from 0) and ``exact``.

    Lines are ordered by doc_id and place; white space inside them makes no
    difference. Lines of fewer than ``EDIT_WORDS`` words match only equal ones. A line without words, a NULL text and a row without a doc_id have
    no lines. ``exact`` tells whether an earlier line has the very same words.
    """
    source = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stored(source.mapInArrow(_each_line, "doc_id long, line int, whole long, halves array<long>"), "lines")
    # Equal lines are one from here on, placed where the first of them is.
    first = stored(lines.groupBy("whole").agg(F.min(F.struct("doc_id", "line")).alias("first")), "first-lines")
    halves = lines.select("whole", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("whole").alias("_a"), F.max("whole").alias("_b")).where("_a <> _b")
    alike = halves.join(shared.select("half"), "half", "left_semi").select(F.col("whole").alias("doc_id")).distinct()
    found = stored(
        source.mapInArrow(_variants_of(id_bits(alike)), "whole long, words array<long>, keys array<long>, kinds array<int>")
        .dropDuplicates(["whole"])
        .join(first, "whole"),
        "line-variants",
    )
    each = found.select("whole", "first", F.explode(F.arrays_zip("keys", "kinds")).alias("_v")).select(
        "whole", "first", F.col("_v.keys").alias("key"), F.col("_v.kinds").alias("kind")
    )
    place = F.struct("first", "whole")
    earliest = each.groupBy("key").agg(
        *[F.min(F.when(F.col("kind") == k, place)).alias(f"_{k}") for k in (_SELF, _SHORTER, _BLANKED)],
        F.count("*").alias("_n"),
    )
    other = F.when(F.col("kind") == _SELF, F.col(f"_{_SHORTER}")).when(F.col("kind") == _SHORTER, F.col(f"_{_SELF}"))
    pairs = (
        each.join(earliest.where("_n > 1").drop("_n"), "key")
        .withColumn("_other", other.otherwise(F.col(f"_{_BLANKED}")))
        .where("_other.first < first")
        .select("whole", F.col("_other.whole").alias("other"))
        .distinct()
    )
    spelled = found.select("whole", "words")
    near = (
        pairs.join(spelled, "whole")
        .join(spelled.select(F.col("whole").alias("other"), F.col("words").alias("_words")), "other")
        .select("whole", "words", "_words")
        .mapInArrow(_verify, "whole long")
        .distinct()
        .withColumn("near", F.lit(True))
    )
    return (
        lines.drop("halves")
        .join(first.join(near, "whole", "left"), "whole")
        .withColumn("exact", F.struct("doc_id", "line") > F.col("first"))
        .where("exact or near")
        .select("doc_id", "line", "exact")
    )
