"""Removing passages that occur more than once in a corpus, byte by byte.

Most passages can be judged without looking at the bytes again. Every window of
400 bytes is assigned to the place in it where the hash of the next 100 bytes,
its core, is smallest. Equal windows have equal cores, wherever they stand.
Neighbouring windows mostly share a core, and all bytes around it that belong to
one of them make up its surroundings. Where core and surroundings occur twice, all
these windows do; where a core is unique, none does.

What remains are cores with several surroundings, mostly at the edges of shared
passages. Their texts are sorted with Burrows-Wheeler transforms. One symbol
stands for 100 bytes. Every shard of texts gets its own transform, and the
transforms are merged by refining the order in which their entries interleave:
each pass orders them by one symbol more, from the symbols that precede them
alone. Entries that are still together after four passes share 400 bytes.

A core with more surroundings than one task should hold is taken apart by longer
cores, which fewer texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import mix64, powers, small_slices, text_bytes
from tickframe.session import cut_lineage

# Bytes of a passage that must not repeat, of the first cores, and of a symbol.
WINDOW, CORE, SYMBOL = 400, 100, 100

# Different surroundings of one core that a single task compares.
GROUP_LIMIT = 2_000

# Bytes sorted into one transform, and those of the transforms merged at a time.
SHARD_BYTES, MERGED_BYTES = 250_000, 1_000_000

# Bytes of a long text handled at once; places within them fit into 24 bits.
SEGMENT = 4_000_000
PLACE = np.uint64((1 << 24) - 1)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(400).integers(1, 1 << 63, 256, np.uint64)


class RollingHash:
    """Hashes of any stretch of a byte array; equal stretches have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE, len(data))[: len(data)], out=self.sums[1:])
        self.down = powers(_INVERSE, len(data))

    def __call__(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        return mix64((self.sums[stops] - self.sums[starts]) * self.down[starts])


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    padded = np.concatenate([values, np.full(-len(values) % width, values.max())]).reshape(-1, width)
    up = np.minimum.accumulate(padded, axis=1).ravel()
    down = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(down[:count], up[width - 1 : width - 1 + count])


def cores(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same core: text number, first and last window, hash of the core and of the surroundings.

    Text i is ``data[offsets[i]:offsets[i + 1]]``. No window crosses a border.
    """
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64))
    hashed = RollingHash(data)
    hashes = hashed(slice(0, len(data) - size + 1), slice(size, None))
    at = smallest_ahead(hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), WINDOW - size + 1) & PLACE
    text = np.searchsorted(offsets, np.arange(len(data)), "right") - 1
    starts = np.flatnonzero(text[: len(at)] == text[WINDOW - 1 :])
    at, text = at[starts].astype(np.int64), text[starts]
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(text) != 0), [True]])) if len(starts) else np.zeros(1, int)
    first, last = starts[edges[:-1]], starts[edges[1:] - 1]
    at, text = at[edges[:-1]], text[edges[:-1]]
    shape = mix64(((at - first) * WINDOW + last - first).astype(np.uint64))
    return text, first - offsets[text], last - offsets[text], hashes[at], mix64(hashed(first, last + WINDOW) + shape)


def _cores(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                for begin in range(0, max(1, len(data) - WINDOW + 1), SEGMENT):
                    end = min(len(data), begin + SEGMENT + WINDOW - 1)
                    text, first, last, core, around = cores(data[begin:end], np.clip(offsets, begin, end) - begin, size)
                    ahead = np.maximum(begin - offsets[text], 0)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row").take(pa.array(text)), pa.array(first + ahead), pa.array(last + ahead), pa.array(core.view(np.int64)), pa.array(around.view(np.int64))],
                        ["row", "first", "last", "core", "around"],
                    )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every wanted piece of a text."""
    for batch in batches:
        for part in small_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            pieces = part.column("pieces")
            start = np.repeat(offsets[:-1], pieces.value_lengths().to_numpy(zero_copy_only=False))
            flat = pieces.flatten()
            first, last = (flat.field(f).to_numpy(zero_copy_only=False) for f in ("first", "last"))
            made = pa.array([data[a:b].tobytes() for a, b in zip(start + first, start + last + WINDOW, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([flat.field("core"), flat.field("around"), made], ["core", "around", "text"])


def stable_order(values: np.ndarray) -> np.ndarray:
    """The order that sorts whole numbers below the number of values, equal ones as they come."""
    return np.argsort(values * len(values) + np.arange(len(values)))


class Transform:
    """The Burrows-Wheeler transform of a shard of texts in symbols of 100 bytes.

    A text is read in 100 ways, one per starting byte, each of them a string of
    symbols with an end mark. ``order`` has the places of all symbols and end
    marks in sorted order, ``before`` the symbol that precedes each (0: none).
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray) -> None:
        """``symbols`` has a number from 1 for every place with a symbol and 0 for end marks; text i ends before ``ends[i]``."""
        n, places = len(symbols), np.arange(len(symbols))
        closed = symbols == 0
        # End marks differ from each other, so that equal strings have an order too.
        rank = np.where(closed, np.cumsum(closed), np.unique(symbols, return_inverse=True)[1] + closed.sum())
        ahead = np.minimum(places + SYMBOL, n - 1)
        while True:
            key = rank * (n + 1) + np.where(closed, 0, rank[ahead])
            self.order = np.argsort(key)
            differs = np.diff(key[self.order]) != 0
            if differs.all():
                break
            rank = np.empty(n, np.int64)
            rank[self.order] = np.concatenate([[1], 1 + np.cumsum(differs)])
            closed, ahead = closed | closed[ahead], ahead[ahead]
        sizes = np.diff(ends, prepend=0)
        inside = places - np.repeat(ends - sizes, sizes)
        self.before = np.where(inside >= SYMBOL, symbols[places - SYMBOL], 0)[self.order]


def interleave(transforms: list[Transform], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """How the entries of all transforms interleave when sorted by their first ``passes`` symbols.

    Returns for each merged entry the transform that it comes from and its
    block: entries of one block agree in these symbols. The n-th entry from a
    transform is the n-th in its own order.
    """
    before = np.concatenate([t.before for t in transforms])
    source = np.repeat(np.arange(len(transforms)), [len(t.order) for t in transforms])
    marks = source[before == 0]
    block = np.zeros(len(source), np.int64)
    for _ in range(passes):
        symbol = np.empty_like(before)
        symbol[stable_order(source)] = before
        order = stable_order(symbol)
        symbol, block, source = symbol[order], block[order], source[order]
        source[: len(marks)], block[: len(marks)] = marks, 0
        block = np.concatenate([[0], np.cumsum((np.diff(symbol) != 0) | (np.diff(block) != 0))])
    return source, block


def repeated_windows(texts: list[bytes], shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each text, whether each of its windows also starts elsewhere in the texts, which have 400 bytes or more."""
    ends = np.cumsum([len(t) + 1 for t in texts])  # with a place for the last end mark
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data)) - 1
    hashes = RollingHash(data)(slice(0, len(data) - SYMBOL + 1), slice(SYMBOL, None))
    numbers = np.concatenate([np.unique(hashes, return_inverse=True)[1] + 1, np.zeros(SYMBOL - 1, np.int64)])
    symbols = np.where(left >= SYMBOL, numbers, 0)

    cuts = np.unique(np.searchsorted(ends, np.arange(shard_bytes, ends[-1] + shard_bytes, shard_bytes)).clip(max=len(texts) - 1)) + 1
    transforms, begins = [], [0, *ends[cuts - 1]]
    for a, b, begin, end in zip([0, *cuts[:-1]], cuts, begins[:-1], begins[1:], strict=True):
        transforms.append(Transform(symbols[begin:end], ends[a:b] - begin))
    source, block = interleave(transforms, WINDOW // SYMBOL)
    places = np.empty(len(data), np.int64)
    places[stable_order(source)] = np.concatenate([begin + t.order for begin, t in zip(begins, transforms, strict=False)])
    whole = left[places] >= WINDOW
    found = np.zeros(len(data), bool)
    found[places] = whole & (np.bincount(block[whole], minlength=len(data))[block] > 1)
    return [found[end - len(t) - 1 : end - WINDOW] for t, end in zip(texts, ends, strict=True)]


def _ranges(flags: np.ndarray) -> np.ndarray:
    """First and last place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2) - [0, 1]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of pieces that arrive core by core; as many cores as fit are merged together."""

    def judged(pieces: list[tuple]) -> pa.RecordBatch:
        ranges = [_ranges(flags) for flags in repeated_windows([text for *_, text in pieces])]
        times = [len(r) for r in ranges]
        both = np.concatenate(ranges).astype(np.int64)
        keys = [pa.array(np.repeat([p[k] for p in pieces], times).astype(np.int64)) for k in range(2)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(both[:, 0]), pa.array(both[:, 1])], ["core", "around", "first", "last"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for piece in zip(*(batch.column(c).to_pylist() for c in ("core", "around", "text")), strict=True):
            if size >= MERGED_BYTES and piece[0] != held[-1][0]:
                yield judged(held)
                held, size = [], 0
            held.append(piece)
            size += len(piece[2])
    if held:
        yield judged(held)


def repeated_ranges(texts: DataFrame, core: int = CORE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Runs of windows that start more than once in ``texts``: ``row``, ``first`` and ``last`` byte at which they start.

    ``texts`` has ``row``, a key of each text, and ``text``. Rows with the same
    key must have the same text.
    """
    kind = texts.schema["row"].dataType.simpleString()
    # Read twice rather than stored: finding the cores again costs less than keeping them all.
    placed = texts.mapInArrow(_cores(core), f"row {kind}, first bigint, last bigint, core bigint, around bigint")
    seen = placed.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
    shared = cut_lineage(placed.join(cut_lineage(seen.where("n > 1").select("core", (F.col("least") < F.col("most")).alias("mixed"))), "core"))
    alike, mixed = shared.where("not mixed").select("row", "first", "last"), shared.where("mixed")
    if core >= WINDOW:
        return alike

    place = F.struct("row", "first", "last")
    classes = cut_lineage(mixed.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(place).alias("place")))
    again = mixed.join(classes.where("n > 1").select("core", "around"), ["core", "around"], "left_semi")
    settled = alike.union(again.select("row", "first", "last"))

    kinds = classes.groupBy("core").agg(F.count("*").alias("kinds"))
    wanted = classes.select("core", "around", "n", "place.*")
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("core", "around", "first", "last")).alias("pieces"))
    cut = texts.join(lists, "row").select("text", "pieces").mapInArrow(_cut, "core bigint, around bigint, text binary").dropDuplicates(["core", "around"])
    pieces = cut_lineage(cut.join(kinds, "core"))

    # Sorting takes far longer than its few bytes suggest, so these partitions are not to be joined up.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = pieces.where(F.col("kinds") <= group_limit).drop("kinds").repartition(tasks, "core").sortWithinPartitions("core")
    found = few.mapInArrow(_merge, "core bigint, around bigint, first bigint, last bigint")
    many = pieces.where(F.col("kinds") > group_limit)
    if not many.isEmpty():
        longer = (core + WINDOW + 1) // 2
        nested = repeated_ranges(many.select(F.struct("core", "around").alias("row"), "text"), longer, group_limit)
        found = found.union(nested.select("row.*", "first", "last"))
    # Surroundings that occur more than once are settled; the others have one place.
    single = wanted.where("n = 1").select("core", "around", "row", F.col("first").alias("begin"))
    return settled.union(found.join(single, ["core", "around"]).select("row", F.col("begin") + F.col("first"), F.col("begin") + F.col("last")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans that the repeated windows cover, and the bytes outside them."""
    for batch in batches:
        for part in small_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            kept, starts, stops, counts = [], [], [], []
            for a, b, ranges in zip(offsets[:-1], offsets[1:], part.column("ranges"), strict=True):
                own = data[a:b]
                if ranges.is_valid:
                    first, last = (ranges.values.field(f).to_numpy(zero_copy_only=False) for f in ("first", "last"))
                    depth = np.bincount(first, minlength=len(own) + 1) - np.bincount(last + WINDOW, minlength=len(own) + 1)
                    covered = np.cumsum(depth)[:-1] > 0
                    spans = _ranges(covered)
                    own = own[~covered]
                else:
                    spans = np.zeros((0, 2), np.int64)
                kept.append(own.tobytes())
                starts.append(spans[:, 0])
                stops.append(spans[:, 1] + 1)
                counts.append(len(spans))
            fields = [pa.array(np.concatenate(x), pa.int64()) for x in (starts, stops)]
            ends = pa.array(np.cumsum([0, *counts]), pa.int32())
            spans = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "stop"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
            )


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the bytes of passages that occur more than once.

    Texts count as UTF-8 bytes. A byte goes if it lies in a string of 400 bytes
    that starts at another place too, in the same document or another one;
    strings may overlap and never cross documents. Returns one row per row of
    ``documents``: ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``stop`` of
    every removed stretch) and ``kept``, the remaining bytes. They may begin or
    end inside a character, so they are not a string.

    A null text counts as empty. Texts under 400 bytes stay whole. Rows may
    repeat ids or lack them; rows that repeat each other are copies like any
    others. Other columns are left out.
    """
    row = F.unhex(F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), "text")))
    texts = documents.select("doc_id", "text", row.alias("row"))
    ranges = repeated_ranges(texts.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    return texts.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(_without, schema)
