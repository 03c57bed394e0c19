"""Exact Jaccard self-join of texts on word shingles, and the groups its links make.

1. Every text becomes a set of shingle hashes; texts with equal sets are one node.
2. Sets are filed in tiles, so that any two that link share one. Of a large set
   some samples of a few shingles are drawn by hash, as many for any size, and a
   tile holds the sets that agree on a whole sample. Texts that share a short
   passage only seldom do. A small set is filed under its rarest shingles, one of
   which a linked set must have. The smaller set of a pair has it early in that
   order, so sets that are alike in a common passage only don't meet. Tiles
   with the same members are merged.
3. The members of a tile are compared by hashed bitmaps, many at once: bits that
   only one side has bound the overlap from above. Tiles over MEETING sets are
   split into blocks that meet two by two, so no task holds a whole tile. Near
   copies share many tiles; a pair is passed on from the first of them only.
4. Each set is first held against two others that leave room for a link, the
   best connected and the closest one. This joins nearly all groups of copies,
   and members of one group need no further comparison. Then all pairs between
   different groups follow, without the sets that had no such other. The exact
   intersection of both sets settles a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.llm.components import connected_components
from sightrank.llm.counters import packed, total_counts
from sightrank.llm.shingles import mixed, shingle_sets
from sightrank.llm.words import kept, ragged, slices
from sightrank.operators.joins import broadcast_if_small
from sightrank.sources import table_path
from sightrank.sources.tables import checkpoint_root

#: Texts link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Sets from this size on are filed by samples.
LARGE = 256
#: A pair that links shares no sample with at most this probability, less than that of equal hashes in a large corpus.
MISSED = 1e-15
#: Samples of a set, at most, as long as they have more than one shingle.
SAMPLES = 128
#: Sets that are compared with each other at once. Bounds a task's memory.
MEETING = 2048
#: Counters of the frequency sketch for the shingles of small sets.
COUNTERS = 1 << 22


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part, texts in slices(batch):
        yield part, *shingle_sets([t.encode() for t in texts])


def _node_ids(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set, the same for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(sets), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return (mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, then the task's shingle counts in chunks."""
    names = ["id", "node", "n_shingles", "bits", "chunk", "counts"]
    counts, kind, seen = np.zeros(COUNTERS, np.uint8), None, False
    for batch in batches:
        for part, sets, sizes in _sets(batch):
            nodes, ids = _node_ids(sets, sizes), part.column("id")
            kind, n = ids.type, len(sizes)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nodes, mask=sizes == 0), pa.array(sizes), _bitmaps(sets, sizes), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
            places, more = np.unique(sets[np.repeat(sizes < LARGE, sizes)] % np.uint64(COUNTERS), return_counts=True)
            counts[places] = np.minimum(counts[places] + more, 255)
            seen = seen or len(sets) > 0
    if seen:
        chunks, contents = packed(counts)
        none = [pa.nulls(len(chunks), t) for t in (kind, pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, chunks, contents], names)


def _frequency_classes(chunks: DataFrame) -> bytes:
    """For every counter how far it stands above the mean, as a power of two. Has COUNTERS bytes whatever the input's size."""
    total = total_counts(chunks, COUNTERS)
    return np.log2(np.maximum(total / (2 * total.mean() + 1), 1)).astype(np.uint8).tobytes()


def _classes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8)


def _bitmaps(sets: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each set as a power of two of bits, four at least for an element."""
    rows, end = [], 0
    places = sets >> np.uint64(40)
    for n in sizes.tolist():
        size = 1 << max(9, (4 * n - 1).bit_length())
        bits = np.zeros(size, bool)
        bits[places[end : end + n] & np.uint64(size - 1)] = True
        rows.append(np.packbits(bits).tobytes())
        end += n
    return pa.array(rows, pa.binary())


def _needed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The least intersection at which sets of these sizes link."""
    return -(-percent * (n + m) // (100 + percent))


def _room(bits: list[bytes], n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sets that their bitmaps leave room to link, and the greatest overlap over the needed one. Sets come by size.

    Each bit that only one side has is an element that the other lacks. A
    bitmap of twice the width folds to the width of the smaller set's.
    """
    widths = np.array([len(x) for x in bits])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for width in np.unique(widths).tolist():
        first, middle, last = np.searchsorted(widths, (width, width + 1, 2 * width + 1)).tolist()
        same, twice = (np.frombuffer(b"".join(x), np.uint64) for x in (bits[first:middle], bits[middle:last]))
        words = np.concatenate((same.reshape(-1, width // 8), np.bitwise_or.reduce(twice.reshape(-1, 2, width // 8), axis=1))).T.copy()
        sizes = n[first:last]
        hidden = sizes - np.bitwise_count(words).sum(axis=0, dtype=np.int64)
        step = 1 + 500_000 // len(sizes)
        for start in range(0, middle - first, step):
            end = min(start + step, middle - first)
            stop = int(np.searchsorted(sizes, sizes[end - 1] * 100 // percent, "right"))
            both = np.zeros((end - start, stop - start), np.int32)
            for word in words:
                both += np.bitwise_count(word[start:end, None] & word[start:stop])
            most = both + np.minimum(hidden[start:end, None], hidden[start:stop])
            needed = _needed(sizes[start:end, None], sizes[start:stop], percent)
            i, j = np.nonzero(np.triu(most >= needed, 1))
            found.append((i + start + first, j + start + first, most[i, j] / needed[i, j]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _in_first_tile(filed: pa.ListArray, tile: np.ndarray, n: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether no smaller tile compares the pairs of rows ``i`` and ``j`` too.

    ``filed`` has each row's tiles, inverted where its set doesn't have the
    shingle early. Rows come by size.
    """
    lengths = filed.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts, tiles = np.cumsum(lengths) - lengths, filed.flatten().to_numpy()
    early = tiles >= 0
    tiles = np.where(early, tiles, ~tiles)
    names, codes = np.unique(tiles, return_inverse=True)
    keys = np.repeat(np.arange(len(lengths)), lengths) * len(names) + codes
    order = np.argsort(keys)
    keys, first = keys[order], np.ones(len(i), bool)
    small, large = np.minimum(i, j), np.maximum(i, j)
    ends = np.cumsum(lengths[small])
    start = 0
    while start < len(i):  # a bounded number of look-ups at once
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 2_000_000, "right")))
        a, b = small[start:end], large[start:end]
        pair, at = np.repeat(np.arange(end - start), lengths[a]), ragged(starts[a], lengths[a])
        before = tiles[at] < tile[a][pair]
        pair, at = pair[before], at[before]
        wanted = b[pair] * len(names) + codes[at]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        shared = (keys[place] == wanted) & (early[at] | early[order[place]] & (n[a] == n[b])[pair])
        first[start + pair[shared]] = False
        start = end
    return first


def _compare(sets: pa.Table, percent: int, every: bool) -> pa.Table:
    """Pairs from different groups that may link, the smaller set having the tile's shingle early.

    All of them, or for each set ``b`` the best connected and the closest ``a``.
    """
    names = ("meeting", "node", "n", "root", "early", "tile", "above", "block")
    meeting, node, n, root, early, tile, above, block = (sets.column(c).to_numpy() for c in names)
    order = np.lexsort((node, n, meeting))
    meeting, node, n, root, early, tile, above, block = (x[order] for x in (meeting, node, n.astype(np.int64), root, early, tile, above, block))
    bits, filed = (sets.column(c).combine_chunks().take(pa.array(order)) for c in ("bits", "filed"))
    bits = bits.to_pylist()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    bounds = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1], [True]))).tolist()
    for start, end in zip(bounds, bounds[1:]):
        i, j, room = _room(bits[start:end], n[start:end], percent)
        i, j = i + start, j + start
        keep = (root[i] != root[j]) & (early[i] | early[j] & (n[i] == n[j]))
        keep &= ~(above[i] & above[j]) & ((block[i] != block[j]) | (block[i] < 0))  # else they meet elsewhere too
        i, j, room = i[keep], j[keep], room[keep]
        if not every:
            i, j, room = np.concatenate((i, j)), np.concatenate((j, i)), np.concatenate((room, room))
        known = np.bincount(i - start, minlength=end - start)[i - start]
        if not every:
            best = [np.lexsort((node[i], x, j)) for x in (known, room)]
            best = np.unique(np.concatenate([x[np.flatnonzero(np.diff(j[x], append=-1))] for x in best]))
            i, j, room, known = i[best], j[best], room[best], known[best]
        found.append((i, j, room, known))
    i, j, room, known = (np.concatenate(x) for x in zip(*found))
    first = _in_first_tile(filed, tile, n, i, j)
    return pa.table([pa.array(x[first]) for x in (node[i], node[j], room, known)], ["a", "b", "room", "known"])


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose exact intersection is large enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            keep.append(len(np.intersect1d(a, b, assume_unique=True)) >= _needed(len(a), len(b), percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _samples(percent: int) -> tuple[int, int]:
    """Samples for each set, and shingles in a sample: three, or fewer where links need little in common.

    Two sets have the same least shingle under a random order with a
    probability of their likeness, so a sample of k agrees with its k-th power.
    """
    for shingles in (3, 2, 1):
        agree = min(percent / 100, 0.999) ** shingles
        samples = int(np.ceil(np.log(MISSED) / np.log1p(-agree)))
        if samples <= SAMPLES:
            break
    return samples, shingles


def _file_by_samples(sets: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each sample of each large set, and the number of the set. Sets that may link with a large one count as large."""
    own = np.flatnonzero(100 * sizes >= percent * LARGE)
    if not len(own):
        return np.zeros(0, np.uint64), own
    samples, shingles = _samples(percent)
    starts = np.cumsum(sizes) - sizes
    elements = (sets[ragged(starts[own], sizes[own])] >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes[own]) - sizes[own]
    orders = np.random.default_rng(LARGE).integers(0, 1 << 31, (samples, shingles), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    keys = np.repeat(np.arange(1, samples + 1, dtype=np.uint64)[:, None], len(own), axis=1)
    for key, factors in zip(keys, orders):
        for factor in factors:
            key[:] = mixed(key + np.minimum.reduceat(elements * factor, starts))
    return keys.ravel(), np.tile(own, samples)


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets, sizes in _sets(batch):
            own = [x.tobytes() for x in np.split(sets, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(_node_ids(sets, sizes)), pa.array(own, pa.binary())], ["node", "set"])


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every text under links of at least ``percent`` % Jaccard similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest id reachable by links. A text that
    is null, empty or without words has no shingles and is a group of its own.
    Rows that repeat an id share its groups. Ids are integers; a null id
    forms or joins a group without lending it its id. Other columns are dropped.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    described = rows.mapInArrow(_describe, "id bigint, node bigint, n_shingles bigint, bits binary, chunk int, counts binary").checkpoint()
    texts = described.where("chunk IS NULL").select("id", "node", "n_shingles")
    classes = spark.sparkContext.broadcast(_frequency_classes(described.where("chunk IS NOT NULL").select("chunk", "counts")))

    def file_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, done = kept(_classes, classes.value), set()
        for batch in batches:
            for _, sets, sizes in _sets(batch):
                nodes, starts = _node_ids(sets, sizes), np.cumsum(sizes) - sizes
                fresh = np.array([n > 0 and node not in done for n, node in zip(sizes.tolist(), nodes.tolist())], bool)
                done.update(nodes[fresh].tolist())
                if len(done) > 200_000:
                    done.clear()
                small = np.flatnonzero(fresh & (sizes < LARGE))
                prefixes, early = [np.zeros(0, np.uint64)], []
                for start, n in zip(starts[small].tolist(), sizes[small].tolist()):
                    own = sets[start : start + n]
                    own = own[np.argsort(order[own % np.uint64(COUNTERS)], kind="stable")]
                    prefixes.append(own[: n + (-percent * n // 100) + 1])
                    early.append(np.arange(len(prefixes[-1])) < n + (-2 * percent * n // (100 + percent)) + 1)
                keys, owners = _file_by_samples(sets[np.repeat(fresh, sizes)], np.where(fresh, sizes, 0), percent)
                owners = np.concatenate((np.repeat(small, [len(x) for x in prefixes[1:]]), owners)).astype(np.int64)
                by_sample = np.arange(len(owners)) >= len(owners) - len(keys)
                early = np.concatenate((*early, np.ones(len(keys), bool)))
                keys = np.concatenate((*prefixes, keys)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, nodes[owners], 4 * sizes[owners] + 2 * by_sample + early)], ["shingle", "node", "packed"])

    # Nearly all of these rows are alone with their shingle. They are shuffled
    # with three numbers only, so the window takes no expression of these.
    filed = rows.select("text").mapInArrow(file_in_tiles, "shingle bigint, node bigint, packed bigint")
    shared = Window.partitionBy("shingle")
    members = {"low": F.min("node").over(shared), "high": F.max("node").over(shared), "all": F.bit_xor("node").over(shared), "sum": F.sum("packed").over(shared), "flags": F.bit_or("packed").over(shared)}
    crowded = filed.withColumns(members).where("low <> high AND flags & 1 = 1").select(F.shiftrightunsigned(F.xxhash64("low", "high", "all", "sum"), 1).alias("tile"), "node", "packed").distinct()
    crowded = crowded.select("tile", "node", F.expr("int(packed >> 2)").alias("n"), F.expr("packed & 2 > 0").alias("by_sample"), F.expr("packed & 1 > 0").alias("early"))
    step = float(np.log(100 / percent)) if percent < 100 else 1e-9
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(step) + 1e-9)
    bands = F.when(F.col("by_sample"), F.array(F.lit(-1).cast("bigint"))).otherwise(F.array(band, band + 1))
    tiles = crowded.select("tile", "node", "n", "early", F.posexplode(bands).alias("above", "band"))
    tiles = tiles.withColumns({"above": F.col("above") > 0, "root": F.col("node")})
    tiles = _open_tiles(tiles, percent).checkpoint()

    bits = described.where("node IS NOT NULL").select("node", "bits").join(tiles.select("node").distinct(), "node").dropDuplicates(["node"]).checkpoint()
    links = None
    for every in (False, True):
        pairs = _meet(tiles, bits, percent, every).checkpoint()
        found = None if pairs.isEmpty() else _exact_links(pairs, rows, texts, percent)
        if found is not None and not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = connected_components(links)
            tiles = tiles.drop("root").join(roots.withColumnRenamed("root", "found"), "node", "left").withColumn("root", F.coalesce("found", "node")).drop("found")
        if not every:  # each set that has room for a link with any other is in a pair
            tiles = tiles.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
            tiles = _open_tiles(tiles, percent).checkpoint()

    nodes = texts.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first"))
    if links is not None:
        nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        group = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
        nodes = nodes.join(group, "root").select("node", "component_id")
    else:
        nodes = nodes.select("node", F.col("first").alias("component_id"))
    with_words = texts.where("node IS NOT NULL").join(nodes, "node").select("id", "n_shingles", "component_id")
    without = texts.where("node IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return with_words.union(without).withColumnRenamed("id", id_col)


def _open_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Members that are near another one in size, of tiles that hold more than one group and a set that has the tile's shingle early.

    Sets that are all from the band below meet there.
    """
    tile = Window.partitionBy("tile", "band")
    by_size = tile.orderBy("n")
    tiles = tiles.withColumns({"less": F.lag("n").over(by_size), "more": F.lead("n").over(by_size)})
    near = (F.col("less") * 100.0 >= F.col("n") * float(percent)) | (F.col("more") * float(percent) <= F.col("n") * 100.0)
    tiles = tiles.where(near).drop("less", "more")
    marks = {"low": F.min("root").over(tile), "high": F.max("root").over(tile), "any_early": F.max("early").over(tile), "all_above": F.min("above").over(tile)}
    return tiles.withColumns(marks | {"members": F.count(F.lit(1)).over(tile)}).where("low <> high AND any_early AND NOT all_above").drop(*marks)


def _meet(tiles: DataFrame, bits: DataFrame, percent: int, every: bool) -> DataFrame:
    """``(a, b)``: pairs of a tile's members that may link, each once; ``every`` as for ``_compare``."""
    blocks = F.when(F.col("members") > MEETING, F.ceil(F.col("members") * 2 / MEETING)).otherwise(1).cast("int")
    tiles = tiles.withColumn("blocks", blocks).withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    other = F.explode(F.expr("IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))"))
    met = tiles.withColumn("other", other).withColumn("meeting", F.xxhash64("tile", "band", F.least("block", "other"), F.greatest("block", "other")))
    # Sets of one block meet in the company of every other block, and count in that of the next.
    met = met.withColumn("block", F.expr("IF(blocks = 1 OR other = (block + 1) % blocks, -1, block)"))
    filed = tiles.groupBy("node").agg(F.collect_set(F.when(F.col("early"), F.col("tile")).otherwise(F.bitwise_not("tile"))).alias("filed"))
    size = tiles.agg(F.sum(F.greatest(F.lit(1), F.col("blocks") - 1))).first()[0] or 0
    # Small tiles share a group, which costs less than a group for each.
    packed_up = met.select(F.pmod("meeting", F.lit(1 + size // MEETING)).alias("pack"), "meeting", "node", "n", "root", "early", "tile", "above", "block").join(bits.join(filed, "node"), "node")
    pairs = packed_up.groupBy("pack").applyInArrow(lambda sets: _compare(sets, percent, every), "a bigint, b bigint, room double, known bigint")
    if every:
        return pairs.select("a", "b").distinct()
    best = pairs.groupBy("b").agg(*[F.max(F.struct(c, "a"))["a"].alias(c) for c in ("known", "room")])
    best = best.select("b", F.explode(F.array("known", "room")).alias("a"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _exact_links(pairs: DataFrame, rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs that link, by the sets of one text for each node."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted, _ = broadcast_if_small(texts.join(nodes, "node").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct())
    sets = rows.join(wanted, "id", "left_semi").mapInArrow(_write_sets, "node bigint, set binary").dropDuplicates(["node"])
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}")), side)
    return pairs.mapInArrow(lambda batches: _link(batches, percent), "a bigint, b bigint").checkpoint()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
