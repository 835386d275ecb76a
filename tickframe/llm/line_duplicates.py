"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered by rarity. Two lines of Jaccard
similarity 0.8 or more must share one of the few rarest words of each, so only
lines that meet at such a word are compared (the prefix filter). Most of these
pairs fall to bounds that need no full set: how long the two lines are, where in
them the shared word stands, and a sketch of 128 parity bits, which differs in no
more places than the sets do. The full sets decide about the others.

One earlier match is enough to remove a line. So each line first brings forward
only the earlier line whose sketch is closest. Where that one is not similar and
there were others, all of them are verified.

Words are ordered by how often their bucket of hashes occurs in the corpus. Any
order common to all lines gives the exact result; a rare-first one keeps the
groups small. The bucket table has a fixed size and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import Ragged, WordHasher, mix64, small_slices
from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage

BUCKET_BITS = 20

# Lines that share a word and are compared in one task.
BLOCK_LINES = 20_000

# Rows that a task compares at once, unless a group is larger.
STEP_ROWS = 100_000

PLACE = ["doc_id", "line"]


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, total = WordHasher(), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for part in small_slices(batch, "text"):
            total += np.bincount(_bucket(hasher.words(part.column("text")).values), minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


class Rarity(NamedTuple):
    """The rank of every bucket of words, the rarest first, and the first rank that may crowd a group."""

    rank: np.ndarray
    crowded: int


def _rarity(texts: DataFrame) -> Rarity:
    counts = texts.select("text").mapInArrow(_count_words, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    rank = np.empty(len(total), np.uint64)
    rank[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return Rarity(rank, int((total <= BLOCK_LINES).sum()))


def _split(part: pa.RecordBatch) -> pa.ListArray:
    """The lines of every text of a batch."""
    return pc.split_pattern(pc.fill_null(part.column("text").cast(pa.large_string()), ""), "\n")


def _word_sets(lines: pa.Array, hasher: WordHasher, rank: np.ndarray) -> Ragged:
    """The distinct words of every line from rare to frequent.

    A word's code is its hash with the bucket replaced by the bucket's rank, so codes sort by rarity.
    """
    words, offsets = hasher.words(lines)
    below = np.uint64(64 - BUCKET_BITS)
    codes = rank[_bucket(words)] << below | words & ((np.uint64(1) << below) - np.uint64(1))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        codes[a:b].sort()
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return Ragged(codes[new], np.concatenate([[0], np.cumsum(new)])[offsets])


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a line's rarest words must contain one that a similar line has in its own."""
    return size - (size * percent + 99) // 100 + 1


def sketch(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Two times 64 bits for every non-empty set: whether an odd number of its words fall on each."""
    bit = np.uint64(1) << (words & np.uint64(63))
    upper = (words & np.uint64(64)) > 0
    return [np.bitwise_xor.reduceat(np.where(upper == half, bit, np.uint64(0)), starts) if len(starts) else bit for half in (False, True)]


def _ragged_list(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _described(rarity, percent: int):
    """Every line's place, size, identity and those of its rarest words that are frequent; lines without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in small_slices(batch, "text"):
                lines = _split(part)
                per_text = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(per_text)), per_text)
                number = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + part.column("base").to_numpy()[row]
                words, ends = _word_sets(lines.flatten(), hasher, rarity.value.rank)
                filled = np.flatnonzero(np.diff(ends))
                size, starts = np.diff(ends)[filled], ends[filled]
                key = np.add.reduceat(mix64(words), starts) if len(filled) else words
                rare = np.arange(len(words)) - np.repeat(starts, size) < np.repeat(prefix_length(size, percent), size)
                frequent = rare & (_bucket(words) >= rarity.value.crowded)
                columns = [
                    part.column("doc_id").take(pa.array(row[filled])),
                    pa.array(number[filled]),
                    pa.array(size.astype(np.int32)),
                    pa.array(mix64(key).view(np.int64)),
                    _ragged_list(words[frequent], np.bincount(np.repeat(np.arange(len(size)), size)[frequent], minlength=len(size))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "size", "key", "frequent"])

    return run


def _wanted_lines(part: pa.RecordBatch, hasher: WordHasher, rank: np.ndarray) -> tuple[pa.Array, np.ndarray, Ragged]:
    """Document, number and words of the lines whose numbers stand in ``wanted``."""
    lines = _split(part)
    per_text = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    of = pc.list_parent_indices(part.column("wanted")).to_numpy()
    number = part.column("wanted").flatten().to_numpy()
    line = number - part.column("base").to_numpy()[of]
    # The other numbers belong to another text with the same id.
    here = (line >= 0) & (line < per_text[of])
    of, number, line = of[here], number[here], line[here]
    chosen = lines.flatten().take(pa.array((np.cumsum(per_text) - per_text)[of] + line))
    return part.column("doc_id").take(pa.array(of)), number, _word_sets(chosen, hasher, rank)


def _entries(rarity, percent: int):
    """A row for each of the rarest words of the wanted lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in small_slices(batch, "text"):
                doc, number, (words, ends) = _wanted_lines(part, hasher, rarity.value.rank)
                size = np.diff(ends)
                position = np.arange(len(words)) - np.repeat(ends[:-1], size)
                length = prefix_length(size, percent)
                rare, line = position < np.repeat(length, size), np.repeat(np.arange(len(size)), length)
                low, high = sketch(words, ends[:-1])
                columns = [
                    pa.array(words[rare].view(np.int64)), doc.take(pa.array(line)), pa.array(number[line]), pa.array(size[line].astype(np.int32)),
                    pa.array(position[rare].astype(np.int32)), pa.array(low[line].view(np.int64)), pa.array(high[line].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["word", "doc_id", "line", "size", "position", "low", "high"])

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Sorted rows as arrays, cut only between groups; ``group`` numbers the groups."""
    held, rows = [], 0

    def arrays(table: pa.Table) -> dict[str, np.ndarray]:
        found = {name: table.column(name).to_numpy() for name in table.column_names}
        new = np.ones(len(table), bool)
        new[1:] = (np.diff(found["word"]) != 0) | (np.diff(found["pair"]) != 0)
        return found | {"group": np.cumsum(new)}

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= STEP_ROWS:
            table = pa.Table.from_batches(held)
            found = arrays(table)
            cut = int(np.searchsorted(found["group"], found["group"][-1]))
            if cut:
                yield {name: values[:cut] for name, values in found.items()}
            held = table.slice(cut).to_batches()
            rows = 0
    if held:
        yield arrays(pa.Table.from_batches(held))


def _close_pairs(at: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Later line, earlier line and distance of sketches of every pair that may be similar.

    Rows are sorted by size within a group, so a row is done with its group once the
    other one is too long. No row comes up twice as the later line of one yield.
    """
    size, position, group, doc, line = at["size"], at["position"], at["group"], at["doc_id"], at["line"]
    a, step = np.arange(len(size)), 0
    while len(a):
        step += 1
        a = a[a + step < len(size)]
        b = a + step
        near = (group[a] == group[b]) & (100 * size[a] >= percent * size[b])
        a, b = a[near], b[near]
        both = size[a] + size[b]
        shared = -(-percent * both // (100 + percent))
        apart = np.bitwise_count(at["low"][a] ^ at["low"][b]).astype(np.int64) + np.bitwise_count(at["high"][a] ^ at["high"][b])
        left = np.minimum(size[a] - position[a], size[b] - position[b])
        # Equal rows put the same line there twice.
        close = (apart <= both - 2 * shared) & (left >= shared) & ((doc[a] != doc[b]) | (line[a] != line[b]))
        x, y, apart = a[close], b[close], apart[close]
        first = (doc[x] < doc[y]) | ((doc[x] == doc[y]) & (line[x] < line[y]))
        yield y[first], x[first], apart[first]
        yield x[~first], y[~first], apart[~first]


def _candidates(percent: int, every: bool):
    """For each line of a group the closest earlier one and how many there are, or else every one of the unsure lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in _whole_groups(batches):
            at = {name: values.astype(np.int64) for name, values in at.items()} | {k: at[k].view(np.uint64) for k in ("low", "high")}

            def found(later, earlier, apart, n, at=at):
                values = [at["doc_id"][later], at["line"][later], apart, at["doc_id"][earlier], at["line"][earlier], n]
                return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["doc_id", "line", "apart", "doc_id2", "line2", "n"])

            best, nearest, n = np.full(len(at["size"]), 999), np.zeros(len(at["size"]), np.int64), np.zeros(len(at["size"]), np.int64)
            for later, earlier, apart in _close_pairs(at, percent):
                if every:
                    unsure = at["unsure"][later] == 1
                    yield found(later[unsure], earlier[unsure], apart[unsure], np.ones(unsure.sum(), np.int64))
                    continue
                n[later] += 1
                closer = apart < best[later]
                best[later[closer]], nearest[later[closer]] = apart[closer], earlier[closer]
            later = np.flatnonzero(n)
            yield found(later, nearest[later], best[later], n[later])

    return run


def _sets(rarity):
    """The word sets of the wanted lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in small_slices(batch, "text"):
                doc, number, (words, ends) = _wanted_lines(part, hasher, rarity.value.rank)
                yield pa.RecordBatch.from_arrays([doc, pa.array(number), _ragged_list(words, np.diff(ends))], ["doc_id", "line", "words"])

    return run


def _with_wanted(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The texts that hold some of the given lines, with the numbers of these lines as ``wanted``."""
    wanted = cut_lineage(places.groupBy("doc_id").agg(F.collect_list("line").alias("wanted")))
    return texts.join(bounded_broadcast(wanted), "doc_id")


def _similar(texts: DataFrame, pairs: DataFrame, rarity, percent: int) -> DataFrame:
    """Those ``pairs`` of lines whose full sets are similar enough."""
    places = pairs.select(*PLACE).union(pairs.select("doc_id2", "line2")).distinct()
    sets = cut_lineage(_with_wanted(texts, places).mapInArrow(_sets(rarity), "doc_id long, line long, words array<long>"))
    other = sets.toDF("doc_id2", "line2", "words2")
    shared = F.size(F.array_intersect("words", "words2"))
    alike = 100 * shared >= percent * (F.size("words") + F.size("words2") - shared)
    return pairs.join(sets, PLACE).join(other, ["doc_id2", "line2"]).where(alike).select(*PLACE)


def _placed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``base``, the number of the text's first line.

    It is 0, except where several rows have the same id: there it comes from the
    text, so that no two different texts share a place.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    repeated = cut_lineage(texts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("again")))
    if repeated.isEmpty():
        return texts.withColumn("base", F.lit(0).cast("long"))
    base = F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit((1 << 32) - 1)), 31)
    return texts.join(bounded_broadcast(repeated), "doc_id", "left").select("doc_id", "text", F.when(F.col("again"), base).otherwise(F.lit(0)).cast("long").alias("base"))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that is similar to an earlier one.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same
    document. Similar means that the sets of words, with A-Z in lower case, have
    a Jaccard similarity of at least ``percent`` / 100. A line that matches only
    lines which are themselves removed is removed too. Lines without words, and
    null texts, are never repeated lines.
    """
    return _repeated_lines(_placed(documents), percent)


def _repeated_lines(placed: DataFrame, percent: int) -> DataFrame:
    texts = placed.where("doc_id is not null")
    rarity = placed.sparkSession.sparkContext.broadcast(_rarity(texts))
    lines = cut_lineage(texts.mapInArrow(_described(rarity, percent), "doc_id long, line long, size int, key long, frequent array<long>"))
    firsts = cut_lineage(lines.groupBy("key", "size").agg(F.min(F.struct(*PLACE)).alias("first")).select("first.*"))

    def entries(places: DataFrame) -> DataFrame:
        schema = "word long, doc_id long, line long, size int, position int, low long, high long"
        return _with_wanted(texts, places).mapInArrow(_entries(rarity, percent), schema)

    # Every two blocks of a crowded word's lines meet in one task.
    met_often = lines.select(F.explode("frequent").alias("word")).groupBy("word").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    crowded = cut_lineage(met_often.where("blocks > 1"))
    block = F.pmod(F.xxhash64(*PLACE), F.col("blocks")).cast("int")
    partners = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    pairs = F.transform(partners, lambda other: F.greatest(block, other) * F.col("blocks") + F.least(block, other))
    dealt = entries(firsts).join(bounded_broadcast(crowded), "word", "left").withColumn(
        "pair", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0))))
    )

    def met(rows: DataFrame, every: bool) -> DataFrame:
        together = rows.drop("blocks").repartition("word", "pair").sortWithinPartitions("word", "pair", "size")
        return together.mapInArrow(_candidates(percent, every), "doc_id long, line long, apart long, doc_id2 long, line2 long, n long")

    other = F.struct("doc_id2", "line2")
    closest = cut_lineage(
        met(dealt, every=False).groupBy(*PLACE).agg(
            F.min(F.struct("apart", "doc_id2", "line2")).alias("best"), ((F.max("n") > 1) | (F.min(other) != F.max(other))).alias("others")
        ).select(*PLACE, "best.doc_id2", "best.line2", "others")
    )
    matched = cut_lineage(_similar(texts, closest, rarity, percent))
    unsure = cut_lineage(closest.where("others").join(matched, PLACE, "left_anti").select(*PLACE))
    if not unsure.isEmpty():
        words = cut_lineage(entries(unsure).groupBy("word").agg(F.min("size").alias("shortest"), F.max("size").alias("longest")))
        possible = (100 * F.col("size") >= percent * F.col("shortest")) & (100 * F.col("longest") >= percent * F.col("size"))
        near = dealt.join(bounded_broadcast(words), "word").where(possible).drop("shortest", "longest")
        marked = near.join(bounded_broadcast(unsure.withColumn("unsure", F.lit(1))), PLACE, "left")
        rest = met(marked.fillna(0, ["unsure"]), every=True)
        matched = matched.union(_similar(texts, cut_lineage(rest.select(*PLACE, "doc_id2", "line2").distinct()), rarity, percent))
    kept = firsts.join(matched, PLACE, "left_anti")
    return lines.select(*PLACE).join(kept, PLACE, "left_anti")


def drop_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` without repeated lines, for every document.

    The other lines keep their order and their characters. A null text stays null.
    Different texts with the same ``doc_id`` are told apart and follow each other
    in a fixed order; rows that are equal in both lose the same lines.
    """
    placed = _placed(documents)
    removed = _repeated_lines(placed, percent).groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    lines = F.split("text", "\n", -1)
    gone = F.coalesce("removed", F.array().cast("array<long>"))
    kept = F.filter(lines, lambda _, i: ~F.array_contains(gone, i + F.col("base")))
    n_lines, n_kept = F.coalesce(F.size(lines), F.lit(0)), F.coalesce(F.size("kept"), F.lit(0))
    return (
        placed.join(bounded_broadcast(cut_lineage(removed)), "doc_id", "left")
        .select("doc_id", "text", n_lines.alias("n_lines"), F.when(F.size(gone) > 0, kept).otherwise(lines).alias("kept"))
        .select("doc_id", "n_lines", (F.col("n_lines") - n_kept).alias("n_removed"), F.array_join("kept", "\n").alias("text"))
    )
