"""Group documents whose sets of word shingles are similar.

Two sets link if their Jaccard similarity reaches a threshold. The join works on
tiles: documents that agree in a band of min-hashes, ordered by set size, with a
1024-bit signature each. A signature flips one bit per shingle, so the bits in which two of
them differ bound the sets' difference from below, and so their overlap from above;
pairs beyond the bound are out. What remains falls into small families, and within a
family exact intersections of sorted arrays decide.

Equal sets are joined first and count once. Two sets at the threshold share no band with
a chance below 1e-10, and far less when they are more alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.tables import by_text, stored
from marquee.llm.tokens import ragged
from marquee.llm.words import mixed, split_words, window_hashes

BANDS, ROWS = 64, 4
SIGNATURE_BITS = 1024
#: Sets of a tile; larger groups of equal bands go on as one family.
TILE = 512
#: Shingles that one task compares with all members of a family, or with a part of them.
BLOCK_SHINGLES = 400_000
_FACTORS = np.random.default_rng(20240301).integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and where each text's begin.

    A text with fewer than ``width`` words has one shingle, its whole word sequence; without
    words it has none.
    """
    words = split_words(texts, lower=True)
    own = words.texts
    counts = np.diff(words.first)
    hashes = window_hashes(words.hashes, width)
    inside = np.flatnonzero(own[: len(hashes)] == own[width - 1 :][: len(hashes)])
    rows, values = [own[inside]], [hashes[inside]]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        rows.append(short)
        values.append(mixed(window_hashes(words.hashes, size)[words.first[short]] + np.uint64(size)) if len(short) else hashes[:0])
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bit per shingle, flipped, so that shared shingles cancel between two signatures."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bits = np.bincount(rows * SIGNATURE_BITS + (values >> np.uint64(54)).astype(np.int64), minlength=(len(first) - 1) * SIGNATURE_BITS)
    return np.packbits((bits & 1).astype(bool)).reshape(-1, SIGNATURE_BITS // 8)


def _bands(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """BANDS hashes per set, each of ROWS minima over differently permuted shingles."""
    full = np.flatnonzero(np.diff(first))
    short = (values >> np.uint64(17)).astype(np.uint32)
    out = np.zeros((len(first) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(full), band, np.uint64)
        for row in range(ROWS):
            least = np.minimum.reduceat(short * _FACTORS[band * ROWS + row], first[full])
            key = mixed(key + least)
        out[full, band] = key
    return out


def describe_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per document: id, n (set size), digest of the set, signature and bands."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, first = shingle_sets(batch.column("text"), width)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values), out=sums[1:])
        digest = mixed(sums[first[1:]] - sums[first[:-1]])
        bands = _bands(values, first).view(np.int64)
        signature = _signatures(values, first)
        edges = np.arange(batch.num_rows + 1)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first)), pa.array(digest.view(np.int64)), _binary(signature, edges * signature.shape[1]),
             pa.ListArray.from_arrays(pa.array(edges * BANDS, pa.int32()), pa.array(bands.ravel()))],
            ["id", "n", "digest", "signature", "bands"])

    return docs.mapInArrow(lambda b: by_text(b, describe), "id long, n long, digest long, signature binary, bands array<long>")


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least node that each of ``count`` nodes is linked with."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        np.minimum.at(root, before[left], least)
        np.minimum.at(root, before[right], least)
        root = root[root]
        if (root == before).all():
            return root


def _tile_links(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Within each tile, link every set to the least one it may be similar to, directly or through others."""
    tiles = batch.column("members")
    sizes = tiles.value_lengths().to_numpy()
    members = tiles.flatten()
    ids, n = members.field("id").to_numpy(), members.field("n").to_numpy()
    bits = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
    begins = np.cumsum(sizes) - sizes
    own = np.arange(len(ids)) - np.repeat(begins, sizes)  # each member meets those before it in its tile
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(own)
    start = 0
    while start < len(ids):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 200_000, "right")))
        right = np.repeat(np.arange(start, end), own[start:end])
        left = ragged((np.arange(start, end) - own[start:end]), own[start:end])
        fits = 100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right])
        left, right = left[fits], right[fits]
        apart = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1, dtype=np.int64)
        total = n[left] + n[right]
        # overlap <= (total - apart) / 2, and overlap / (total - overlap) must reach the threshold
        may = (100 + percent) * (total - apart) >= 2 * percent * total
        lefts.append(left[may])
        rights.append(right[may])
        start = end
    root = _roots(len(ids), np.concatenate(lefts), np.concatenate(rights))
    linked = np.flatnonzero(root != np.arange(len(ids)))
    pairs = pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}).drop_duplicates()
    return pa.RecordBatch.from_pandas(pairs, preserve_index=False)


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect at least all sets which share a band and may be similar."""
    keys = sets.select("id", "n", F.explode("bands").alias("band"))
    same = Window.partitionBy("band")
    shared = keys.withColumn("size", F.count("*").over(same)).withColumn("least", F.min("id").over(same)).where("size > 1")
    shared = stored(shared, "shared_bands")
    large = shared.where(F.col("size") > TILE).select(F.col("id").alias("a"), F.col("least").alias("b")).where("a != b")
    small = shared.where(F.col("size") <= TILE).join(sets.select("id", "signature"), "id")
    tiles = small.groupBy("band").agg(F.array_sort(F.collect_list(F.struct("n", "id", "signature"))).alias("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield _tile_links(batch.slice(start, 500), percent)

    found = tiles.select("members").mapInArrow(link, "a long, b long")
    return found.unionByName(large).distinct()


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted arrays of distinct values."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    at[at == len(other)] = 0
    shared = int(np.count_nonzero(other[at] == one))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _compare_block(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect each member of a block with the hubs it is similar to, directly or through others."""
    frame = table.to_pandas().sort_values(["hub", "id"], ascending=[False, True], ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in frame["shingles"]]
    first = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
    bits = _signatures(np.concatenate(sets), first).view(np.uint64)
    n, hubs = np.diff(first), int(frame["hub"].sum())
    root = pd.factorize(frame["known"])[0]  # sets already connected need no more tests
    ids, links = frame["id"].to_numpy(), []
    for at in range(1, len(sets)):
        others = np.flatnonzero(root[: min(at, hubs)] != root[at])
        total = n[others] + n[at]
        apart = np.bitwise_count(bits[others] ^ bits[at]).sum(axis=1, dtype=np.int64)
        others = others[(100 + percent) * (total - apart) >= 2 * percent * total]
        for other in others[np.argsort(np.abs(n[others] - n[at]), kind="stable")].tolist():
            if root[other] != root[at] and _similar(sets[at], sets[other], percent):
                links.append((ids[at], ids[other]))
                root[root == root[at]] = root[other]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges that connect exactly the similar sets of each family.

    ``members`` has family, id, n and shingles. In each round some members, the hubs, are
    compared with all of their family, which is dealt to blocks of bounded size; all links of a
    hub are then settled. A family is done when its unsettled members are all connected
    already, which for a group of copies is after one or two rounds, whatever its size.
    """
    spark = members.sparkSession
    known = members.select("family", "id", "n", F.col("id").alias("known"), F.lit(False).alias("settled"))
    links = None
    while True:
        main = known.groupBy("family", "known").count().groupBy("family").agg(F.max(F.struct("count", "known")).alias("m"))
        state = known.join(main.select("family", F.col("m.known").alias("main")), "family")
        open_sets = F.sum(F.when(~F.col("settled") & (F.col("known") != F.col("main")), 1).otherwise(0)).over(Window.partitionBy("family"))
        state = state.withColumn("open", open_sets).where("open > 0")
        order = Window.partitionBy("family").orderBy(F.col("settled"), F.col("known") == F.col("main"), F.xxhash64("id"), "id")
        before = F.sum("n").over(order) - F.col("n")
        state = state.withColumn("before", before).withColumn("hub", ~F.col("settled") & (F.col("before") < BLOCK_SHINGLES))
        state = stored(state.select("family", "id", "n", "known", "before", "hub", "settled"), "families")
        if state.isEmpty():
            return links if links is not None else spark.createDataFrame([], "a long, b long")
        blocks = state.groupBy("family").agg(F.floor(F.max("before") / BLOCK_SHINGLES).cast("int").alias("last"))
        place = F.when(F.col("hub"), F.sequence(F.lit(0), F.col("last"))).otherwise(
            F.array(F.floor(F.col("before") / BLOCK_SHINGLES).cast("int")))
        rows = state.join(blocks, "family").select("family", "id", "known", "hub", F.explode(place).alias("block"))
        rows = rows.join(members.select("id", "shingles"), "id")
        found = rows.groupBy("family", "block").applyInArrow(lambda table: _compare_block(table, percent), "a long, b long")
        found = stored(found, "links")
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        settled = state.where("hub").select("id", F.lit(True).alias("now"))
        known = (
            state.drop("known", "before", "hub").join(groups, "id", "left").join(settled, "id", "left")
            .select("family", "id", "n", F.coalesce("component", "id").alias("known"), (F.col("settled") | F.col("now").isNotNull()).alias("settled"))
        )


def near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): the class of similar documents that each belongs to.

    A class holds all documents that links of at least ``percent`` per cent similarity connect;
    its id is the least doc_id in it. Null, empty and blank texts have no shingles and stay alone.
    doc_id must be unique and not null; other columns are not looked at.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = stored(describe_sets(texts, width), "shingle_sets")
    filled = sets.where("n > 0")
    first = stored(filled.groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_sets")
    distinct = filled.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    families = components(candidate_links(distinct, percent)).withColumnRenamed("component", "family")

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, edges = shingle_sets(batch.column("text"), width)
        return pa.RecordBatch.from_arrays(
            [batch.column("family"), batch.column("id"), pa.array(np.diff(edges)), _binary(values.view(np.uint8), edges * 8)],
            ["family", "id", "n", "shingles"])

    members = texts.join(families, "id").select("family", "id", "text").mapInArrow(
        lambda batches: by_text(batches, shingles), "family long, id long, n long, shingles binary")
    groups = components(_exact_links(stored(members, "members"), percent))
    classes = first.join(groups, F.col("first") == F.col("id"), "left").select(
        "digest", "n", F.coalesce("component", "first").alias("component_id"))
    return sets.select("id", "n", "digest").join(classes, ["digest", "n"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def first_of_each(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each class of near copies, that of the least doc_id.

    Rows with the same doc_id and text count once. Documents without a doc_id, or that share one
    but differ in text, are compared like all others; in a class, those without an id come last.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    if not rows.groupBy("_row").count().where("count > 1").isEmpty():
        rows = stored(rows.dropDuplicates(["_row"]), "distinct_documents")
    classes = near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), width, percent).withColumnRenamed("doc_id", "_row")
    classes = stored(classes.join(rows.select("_row", "doc_id"), "_row"), "copy_classes")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = classes.groupBy("component_id").agg(F.min_by("_row", order).alias("kept"), F.count("*").alias("size")).where("size > 1")
    # Most documents have no copies, so those to remove are the shorter list. It is stored, since
    # only then does Spark know its size before it decides whether the texts must be shuffled.
    removed = stored(classes.join(kept, "component_id").where("_row != kept").select("_row"), "removed_copies")
    return rows.join(removed, "_row", "left_anti").drop("_row")
