"""Link documents whose word shingles overlap, and group the linked ones.

Two sets of similar size with a high Jaccard similarity differ in few shingles.
The universe of shingles is cut into segments by hash, one more than that
number, so at least one segment of both sets is equal. Where sets are small and
many, some segments tolerate one difference: they are looked up with each of
their shingles left out, and then count for two. Documents that meet in no
segment cannot be linked; those that do are compared exactly.

Each document pays only for segments that tell it apart. Bands have some spare
segments, and a document leaves out those whose content many others share (empty
ones, a common passage) as long as the rest still number one more than the
possible differences. Documents without enough others keep them all.

The steps: equal sets become one; sets that share a segment, and whose sketches
do not rule out a link, join a family; the sets of each family are compared;
links become components. Tables with a row for each document, set or pair are
joined by sorting and merging, so none of them passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm import text_arrays as ta
from labelscope.llm.shared import bit_filter, components, keep, passes
from labelscope.sources.tables import read_table

#: Size bands grow by this factor. Shingles of all sets compared in one task: about twice this many.
BAND_GROWTH = 1.5
BLOCK_SHINGLES = 2_000_000
#: Part of the segments that may be left out, and how many sets make a segment's content common.
SPARE = 0.1
COMMON_SETS = 16
#: Guesses that only steer cost: the share of pairs that look alike, and the share of shingles these have in common.
LOOKALIKE_PAIRS = 1e-4
LOOKALIKE_OVERLAP = 0.7


def most_different(total: int, percent: int) -> int:
    """Most shingles in which two sets with ``total`` shingles together may differ."""
    return (100 - percent) * total // (100 + percent)


class Bands:
    """Size bands of sets and, for each, how its segments are looked up.

    ``low[k]`` is the least size in band k, ``needed[k]`` one more than the most
    differences of linked sets. The band has ``segments[k]`` segments, of which
    the first ``tolerant[k]`` allow one difference. Their numbers weigh the
    signatures to send against the false candidates expected from the number of
    documents of that size; any choice finds every link.
    """

    def __init__(self, sizes: dict[int, int], percent: int):
        least = next(n for n in range(1, 10_000) if most_different(2 * n, percent))
        self.percent, low = percent, [least]
        while low[-1] <= max(sizes, default=0):
            low.append(max(low[-1] + 1, int(low[-1] * BAND_GROWTH)))
        self.low = np.array(low, np.int64)
        amount = np.zeros(len(low))
        for size, docs in sizes.items():
            amount[max(0, np.searchsorted(self.low, size, "right") - 1)] += docs
        top = np.append(self.low[1:] - 1, int(low[-1] * BAND_GROWTH))
        self.needed = np.array([most_different(2 * int(n), percent) + 1 for n in top])
        self.segments, self.tolerant = (np.array(x) for x in zip(*map(self._plan, self.low, self.needed, amount)))

    @staticmethod
    def _plan(size: int, needed: int, docs: float) -> tuple[int, int]:
        """The cheapest (segments, tolerant ones) for sets of one band."""
        best = (np.inf, 0, 0)
        for tolerant in sorted({0, 1, 2, needed // 4, (needed + 1) // 2}):
            parts = max(tolerant, needed - tolerant, 1)
            while parts <= 2 * size:
                each = size / parts
                some, several = 1 - np.exp(-each), 1 - (1 + each) * np.exp(-each)
                if parts * some + tolerant * several >= (1 + SPARE) * needed or parts == 1 and tolerant and needed == 2:
                    break
                parts = max(parts + 1, int(parts * 1.02))
            sent = parts - tolerant + tolerant * (each + 1)
            false = (parts - tolerant) * LOOKALIKE_OVERLAP**each + tolerant * (each + 1) * LOOKALIKE_OVERLAP ** max(each - 1, 0)
            best = min(best, (sent + docs * LOOKALIKE_PAIRS * false, parts, tolerant))
        return best[1:]

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (set, band) to sign: a set's own band, and the next if a partner may lie there."""
        own = np.searchsorted(self.low, sizes, "right") - 1
        after = np.minimum(own + 1, len(self.low) - 1)
        reaches = (after > own) & (100 * sizes >= self.percent * self.low[after])
        first, second = np.flatnonzero(own >= 0), np.flatnonzero(reaches)
        return np.concatenate([first, second]), np.concatenate([own[first], after[second]])


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and where each row's begin (n + 1 values).

    A text with fewer words than ``width`` has its whole sequence as one shingle.
    """
    data, offsets = ta.text_bytes(column, lower=True)
    starts, lengths, first = ta.word_spans(data, offsets)
    words = ta.hash_spans(data, starts, lengths)
    hashes, at = ta.window_hashes(words, first, width)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        has = counts[short] > k
        whole[has] = ta.mix(whole[has] + words[first[short[has]] + k] + np.uint64(k + 1))
    sizes = np.maximum(counts - width + 1, 0)
    sizes[short] = 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(bounds[-1], np.uint64)
    is_whole = np.zeros(len(out), bool)
    is_whole[bounds[short]] = True
    out[is_whole], out[~is_whole] = whole, hashes
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    return ta.mix(_sums(ta.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketches(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[bytes]:
    """For each set, whether an odd number of its shingles falls on each of some bits.

    Two sets differ in at least as many shingles as their sketches in bits. A
    set has about eight bits for each difference that a link allows.
    """
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        bits = max(64, 1 << int(8 * most_different(2 * int(b - a), percent)).bit_length())
        odd = np.bincount((hashes[a:b] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out.append(np.packbits(odd.astype(np.uint8), bitorder="little").tobytes())
    return out


def least_different(first: bytes, second: bytes) -> int:
    """A lower bound of the number of shingles in which two sketched sets differ."""
    if len(first) > len(second):
        first, second = second, first
    one, two, width = int.from_bytes(first, "little"), int.from_bytes(second, "little"), 8 * len(first)
    while two >> width:
        one, two = one ^ (two & ((1 << width) - 1)), two >> width
    return (one ^ two).bit_count()


def signatures(hashes: np.ndarray, bounds: np.ndarray, bands: Bands, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the set of each.

    With ``common``, a filter of signatures that many sets have, a set leaves
    these out where its other segments suffice.
    """
    rows, band = bands.of(np.diff(bounds))
    sizes = np.diff(bounds)[rows]
    at = np.repeat(bounds[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    token = hashes[at]
    pick = np.repeat(np.arange(len(rows)), sizes)
    segment = ((token >> np.uint64(20)) % bands.segments[band][pick].astype(np.uint64)).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(bands.segments[band])])
    cell = base[pick] + segment
    value = ta.mix(token + np.uint64(0x2545F4914F6CDD1D))
    content = np.zeros(base[-1], np.uint64)
    np.add.at(content, cell, value)
    owner = np.repeat(np.arange(len(rows)), np.diff(base))
    number = np.arange(base[-1]) - base[owner]
    place = ta.mix((number + (band[owner] << 40)).astype(np.uint64) + np.uint64(1))
    without = np.flatnonzero(segment < bands.tolerant[band][pick])
    found = np.concatenate([ta.mix(content + place), ta.mix(content[cell[without]] - value[without] + place[cell[without]])]).view(np.int64)
    cells = np.concatenate([np.arange(base[-1]), cell[without]])
    if common is not None:
        hot = passes(common, found)
        worth = np.minimum(np.bincount(cell, minlength=base[-1]), 1 + (number < bands.tolerant[band][owner]))
        worth[cells[hot]] = 0
        enough = np.bincount(owner, worth, len(rows)) >= bands.needed[band]
        keep_ = ~(hot & enough[owner[cells]])
        found, cells = found[keep_], cells[keep_]
    return found, rows[owner[cells]]


def link_sets(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Component label of each set, where sets link at ``percent`` Jaccard similarity.

    Each set is described by its differences from a centre, the shingles that
    most sets hold. Whether two sets link follows from their sizes, the numbers
    of their differences, and how many differences they share. Sets close to the
    centre are all linked with the closest one; only the others are looked at
    one by one, and only against sets that they are not yet connected with.

    Sets that merely have a passage in common are dropped first: a linked set
    has ``percent`` of its shingles in other sets that have links.
    """
    rows, sizes = len(bounds) - 1, np.diff(bounds)
    _, token = np.unique(hashes, return_inverse=True)
    alive = np.ones(rows, bool)
    while True:
        within = np.repeat(alive, sizes)
        elsewhere = _sums((np.bincount(token[within], minlength=len(token)) > 1)[token].astype(np.int64), bounds)
        still = alive & (100 * elsewhere >= percent * sizes)
        if still.all() or (still == alive).all():
            break
        alive = still
    if not alive.all():
        labels, left = np.arange(rows), np.flatnonzero(alive)
        if len(left):
            labels[left] = left[link_sets(hashes[within], np.concatenate([[0], np.cumsum(sizes[left])]), percent)]
        return labels
    central = np.bincount(token) * 2 > rows
    order = np.cumsum(central) - 1
    middle = np.flatnonzero(central)
    differences = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        inside = central[token[a:b]]
        missing = np.ones(len(middle), bool)
        missing[order[token[a:b][inside]]] = False
        differences.append(np.concatenate([token[a:b][~inside], middle[missing]]))
    counts = np.array([len(d) for d in differences])
    flat, starts = np.concatenate(differences), np.concatenate([[0], np.cumsum(counts)])
    unit = 100 + percent
    slack = (100 - percent) * sizes - unit * counts
    reach = slack + 2 * unit * counts
    labels = np.arange(rows)
    closest = int(np.argmax(slack))
    near = slack + slack[closest] >= 0
    labels[near] = closest
    mark = np.zeros(len(central), np.int32)
    for x in np.flatnonzero(~near):
        open_ = np.flatnonzero((labels != labels[x]) & (slack[x] + reach >= 0) & (slack + reach[x] >= 0))
        if not len(open_):
            continue
        mark[differences[x]] = 1
        shared = _sums(mark[flat], starts)[open_]
        mark[differences[x]] = 0
        linked = open_[slack[x] + slack[open_] + 2 * unit * shared >= 0]
        if len(linked):
            labels[np.isin(labels, labels[linked])] = labels[x]
    return labels


def _candidates(meetings: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of keys that put all sets which may be linked into one family.

    Where few sets share a signature, each two are paired unless their sketches
    differ too much. Where many do, all are hung on the least of them, so their
    pairs are never listed.
    """
    few = meetings.filter(F.col("n") <= COMMON_SETS).groupBy("signature").agg(F.collect_set("key").alias("keys"))
    pairs = few.select(F.explode("keys").alias("a"), "keys").select("a", F.explode("keys").alias("b")).filter("a < b").distinct()
    one, two = (sketched.select(F.col("key").alias(n), F.col("size").alias(f"size_{n}"), F.col("sketch").alias(f"sketch_{n}")) for n in "ab")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("size_a", "size_b", "sketch_a", "sketch_b"))
            may = [least_different(p, q) <= most_different(m + n, percent) for m, n, p, q in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))

    near = pairs.join(one.hint("merge"), "a").join(two.hint("merge"), "b").mapInArrow(screen, "a long, b long")
    many = meetings.filter((F.col("n") > COMMON_SETS) & (F.col("key") != F.col("low")))
    return near.unionByName(many.select(F.col("key").alias("a"), F.col("low").alias("b")))


def _linked_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each family: (a, b) pairs, every linked document with its group's least.

    A family with many shingles is cut into blocks of about two million, and
    every two blocks are compared in a task of their own.
    """

    def compare(family: pa.Table) -> pa.Table:
        lists = family.column("hashes").combine_chunks()
        docs = family.column("doc_id").to_numpy()
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        labels = link_sets(lists.flatten().to_numpy().view(np.uint64), bounds, percent)
        least = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(least, labels, docs)
        return pa.table({"a": docs, "b": least[labels]}).filter(pa.array(docs != least[labels]))

    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    placed = (
        members.join(blocks.hint("merge"), "family").withColumn("own", own).withColumn("other", F.explode(others))
        .select("doc_id", "family", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )
    return placed.join(sets.hint("merge"), "doc_id").groupBy("family", "left", "right").applyInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle similarity: (doc_id, n_shingles, component_id).

    ``docs`` has a unique long doc_id and text; other columns are ignored. Words
    are split at ASCII white space and compared without regard to A-Z case. Two
    documents link when ``percent`` of the union of their sets of ``width``-word
    shingles is common. ``component_id`` is the least doc_id that can be reached
    over links. Null and blank texts have no shingles and stay alone.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            keys = pa.array(set_keys(hashes, bounds), mask=sizes == 0)
            drawn = pa.array(sketches(hashes, bounds, percent), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), keys, pa.array(sizes), drawn], ["doc_id", "key", "n_shingles", "sketch"])

    described = keep(texts.mapInArrow(describe, "doc_id long, key long, n_shingles long, sketch binary"))
    first = described.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
    first = keep(first)
    bands = Bands({r["size"]: r["count"] for r in first.groupBy("size").count().collect()}, percent)

    def sign(filters: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
        """Signatures of all sets, or only those that sets have in common."""
        shared = None if filters is None else spark.sparkContext.broadcast(filters)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in ta.slices(batches, "text"):
                hashes, bounds = shingle_sets(batch.column("text"), width)
                keys = set_keys(hashes, bounds)
                _, distinct = np.unique(keys, return_index=True)
                shared_by_some, common = (None, None) if shared is None else shared.value
                found, rows = signatures(hashes, bounds, bands, common)
                once = np.zeros(len(keys), bool)
                once[distinct] = True
                found, rows = found[once[rows]], rows[once[rows]]
                if shared is not None:
                    seen = passes(shared_by_some, found)
                    found, rows = found[seen], rows[seen]
                yield pa.record_batch([pa.array(found), pa.array(keys[rows])], ["signature", "key"])

        return texts.mapInArrow(run, "signature long, key long")

    counts = sign(None).groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count(F.lit(1)).alias("n"))
    met = keep(counts.filter("low <> high").drop("high"))
    filters = bit_filter(met, "signature"), bit_filter(met.filter(F.col("n") > COMMON_SETS), "signature")
    meetings = keep(sign(filters).join(met.hint("merge"), "signature"))
    sketched = first.join(described.select("doc_id", "sketch").hint("merge"), "doc_id").select("key", "size", "sketch")
    families = components(_candidates(meetings, sketched, percent), by_node=True)
    members = families.withColumnRenamed("node", "key").join(first.hint("merge"), "key").select("doc_id", "size", F.col("component").alias("family"))
    members = keep(members)
    wanted = spark.sparkContext.broadcast(bit_filter(members, "doc_id"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            batch = batch.filter(pa.array(passes(wanted.value, batch.column("doc_id").to_numpy())))
            if batch.num_rows:
                hashes, bounds = shingle_sets(batch.column("text"), width)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "hashes"])

    sets = texts.mapInArrow(collect_sets, "doc_id long, hashes array<long>")
    groups = components(_linked_members(members, sets, percent), by_node=True).withColumnRenamed("node", "doc_id")
    named = first.join(groups.hint("merge"), "doc_id", "left").select("key", F.coalesce("component", "doc_id").alias("component_id"))
    alone = described.filter("key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return described.join(named.hint("merge"), "key").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return link_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)
