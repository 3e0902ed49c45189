"""Groups of documents with nearly the same words, by an LSH forest of MinHash signatures.

A document's set holds its distinct shingles: ``words`` consecutive words, A-Z in
lower case. Two documents are linked when their sets overlap by at least
``percent`` of their union; a group is what links connect.

1. Equal sets are one node from the start, so copies are never compared.
2. Each tree of the forest sorts the nodes by its own ``DEPTH`` hash values.
   Neighbours in that order that agree on their first ``SHALLOW`` values are
   candidates. Where more than ``DENSE`` nodes agree, the region asks for one more
   value, and again, so common passages alone do not tie documents together.
   Two sets at 80 percent meet in some tree with a chance above 0.99999, in a dense
   region above 0.999.
3. Candidates form clusters. Within each, links are confirmed on the full sets,
   until every node is reached or compared with all that it does not reach. In a
   cluster too large for one task the candidate pairs are confirmed first. Only sets
   that this leaves in different groups are then compared, by pairs of tiles, each a
   task of its own. So no group has to fit in one place and nothing is capped.

Documents without words have an empty set and no links. Of rows that share an id,
each gets the group of its own text; groups with the same smallest id are one. Rows
without an id share the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.graph import components
from stayline.llm.keyfilter import KeyFilter, key_filter
from stayline.llm.storage import Scratch
from stayline.llm.words import LOWER, Texts, mix, multipliers, span_hashes, split_words, sum_runs, text_chunks, window_hashes, window_owner

TREES, DEPTH, SHALLOW, DENSE = 24, 6, 4, 64
TILE_SHINGLES = 2_000_000
NO_ID = -(1 << 63)

LABEL = 2 * DEPTH  # bytes


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin (and the last ends)."""
    words = split_words(texts)
    hashes = span_hashes(LOWER[texts.data], words.starts, words.stops)
    starts, owner = window_owner(words.first, size)
    found = window_hashes(hashes, size)[starts]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        whole[has] += hashes[words.first[short[has]] + k] * multipliers(size)[k]
    owner, found = np.r_[owner, short], np.r_[found, mix(whole)]
    order = np.argsort(mix(found + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    repeat = np.r_[np.zeros(min(len(order), 1), dtype=bool), (found[order][1:] == found[order][:-1]) & (owner[order][1:] == owner[order][:-1])]
    kept = np.ones(len(found), dtype=bool)
    kept[order[repeat]] = False
    owner, found = owner[kept], found[kept]
    if len(short):
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    return found, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, values: int) -> np.ndarray:
    """``values`` 16-bit MinHash values for each non-empty set."""
    out = np.empty((int((np.diff(first) > 0).sum()), values), dtype=">u2")
    begins = first[:-1][np.diff(first) > 0]
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    for k, factor in enumerate(multipliers(2 * values).astype(np.uint32).reshape(values, 2) if len(begins) else ()):
        h = base * factor[0]
        h ^= h >> np.uint32(15)
        h *= factor[1]
        out[:, k] = np.minimum.reduceat(h, begins).astype(np.uint16)
    return out


def signer(size: int):
    """(id, n_shingles, set_key, signature) of every row; key and signature are null for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                found, first = shingle_sets(texts, size)
                count = np.diff(first)
                some = count > 0
                keys = mix(sum_runs(mix(found), first[:-1], first[1:]) + count.astype(np.uint64)).view(np.int64)
                marks = np.full(len(texts), None, dtype=object)
                marks[some] = [row.tobytes() for row in signatures(found, first, TREES * DEPTH)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(count), pa.array(keys, mask=~some),
                     pa.array(marks, pa.binary())],
                    ["id", "n_shingles", "set_key", "signature"],
                )

    return sign


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs (a, b) of one sorted stretch of the forest, and its two ends.

    Rows of a region are paired with its first row. The ends carry the stretch's
    number, so that a region cut in two is tied together afterwards."""
    names = ["a", "b", "stretch", "tree", "label"]
    table = pa.Table.from_batches(list(batches))
    if not len(table):
        return
    tree, ids = np.asarray(table["tree"].combine_chunks()), np.asarray(table["rep"].combine_chunks())
    labels = table["label"].combine_chunks()
    values = np.frombuffer(b"".join(labels.to_pylist()), dtype=np.uint16).reshape(len(ids), DEPTH)
    agree = np.cumprod(values[1:] == values[:-1], axis=1).sum(axis=1) * (tree[1:] == tree[:-1])
    agree = np.r_[0, agree]
    new = agree < SHALLOW
    for depth in range(SHALLOW + 1, DEPTH + 1):
        region = np.cumsum(new) - 1
        dense = np.bincount(region)[region] > DENSE
        new |= dense & (agree < depth)
    new[0] = True
    head = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    a, b = ids[~new], ids[head[~new]]
    none = pa.nulls(len(a), pa.int32())
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none, pa.nulls(len(a), pa.binary())], names)
    ends, stretch = [0, len(ids) - 1], TaskContext.get().partitionId()
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[ends]), pa.array([0, 1], pa.int64()), pa.array([stretch] * 2, pa.int32()), pa.array(tree[ends], pa.int32()),
         labels.take(pa.array(ends))], names
    )


def candidate_pairs(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of nodes (rep, signature) that are neighbours in some tree."""
    label = F.expr(f"substring(signature, tree * {LABEL} + 1, {LABEL})")
    forest = nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select("tree", label.alias("label"), "rep")
    ordered = forest.repartitionByRange("tree", "label", "rep").sortWithinPartitions("tree", "label", "rep")
    found = scratch.save(ordered.mapInArrow(neighbours, "a long, b long, stretch int, tree int, label binary"))
    # two rows for each stretch: the last of one and the first of the next
    ends, before = found.where("stretch is not null"), Window.orderBy("stretch", "b")
    seams = ends.select(
        "a", F.lag("a").over(before).alias("b"),
        ((F.lag("tree").over(before) == F.col("tree")) & F.lag("label").over(before).startswith(F.substring("label", 1, 2 * SHALLOW))).alias("tied"),
    ).where("tied")
    return found.where("stretch is null").select("a", "b").union(seams.select("a", "b"))


def confirmed_links(ids: np.ndarray, shingles: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all links would, each confirmed on full sets.

    A set is taken from those reached and compared with all not reached yet; what it
    links to is reached as well. When nothing reached is left to take, the next set
    opens a group."""
    _, spelled = np.unique(shingles, return_inverse=True)
    size = np.diff(first)
    marked = np.zeros(int(spelled.max()) + 1 if len(spelled) else 0, dtype=np.int32)
    left, out, reached = np.arange(len(ids)), [], []
    left_spelled, left_first = spelled, first[:-1]
    while len(left):
        now = reached.pop() if reached else int(left[0])
        own = spelled[first[now] : first[now + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[left_spelled], left_first)
        marked[own] = 0
        linked = 100 * shared >= percent * (size[left] + size[now] - shared)
        linked |= left == now
        if linked.any():
            new = left[linked]
            new = new[new != now]
            out += [(int(ids[k]), int(ids[now])) for k in new]
            reached += new.tolist()
            left_spelled = left_spelled[np.repeat(~linked, size[left])]
            left = left[~linked]
            left_first = np.cumsum(size[left]) - size[left]
    return out


def tile_checker(percent: int):
    """Confirms the links of every (cluster, pair of tiles) in a group of such units."""

    def check(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending"), ("id", "ascending")])
        unit = np.stack([np.asarray(table[c].combine_chunks()) for c in ("component", "low", "high")])
        cuts = np.flatnonzero(np.r_[True, (unit[:, 1:] != unit[:, :-1]).any(axis=0), True])
        ids, sets = np.asarray(table["id"].combine_chunks()), table["shingles"].to_pylist()
        out = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            first = np.r_[0, np.cumsum([len(s) // 8 for s in sets[a:b]])]
            out += confirmed_links(ids[a:b], np.frombuffer(b"".join(sets[a:b]), dtype=np.uint64), first, percent)
        pairs = np.array(out, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return check


def set_writer(size: int):
    """Adds the full set to the texts of clustered documents; other columns pass through."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                found, first = shingle_sets(texts, size)
                rows = batch.slice(texts.first_row, len(texts))
                sets = [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(sets, pa.binary())], [*rows.schema.names[1:], "shingles"])

    return write


def row_filter(ids: KeyFilter):
    """Only the rows whose id may be among ``ids``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(ids.passes(np.asarray(batch.column(0)))))

    return keep


def checked(sets: DataFrame, weighed: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) of the units in ``sets``; ``weighed`` has the shingles ``n`` of every row of them."""
    total = weighed.agg(F.sum("n")).first()[0] or 0
    bins = max(1, -(-total // max(1, TILE_SHINGLES // 4)))
    binned = sets.withColumn("bin", F.pmod(F.xxhash64("component", "low", "high"), F.lit(bins)))
    return binned.select("bin", "component", "low", "high", "id", "shingles").groupBy("bin").applyInArrow(tile_checker(percent), "a long, b long")


def tiles_for(n: Column) -> Column:
    return F.ceil(n / F.lit(TILE_SHINGLES)).cast("int")


def star_units(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Units that hold each ``a`` together with its ``b``; those around one ``b`` are dealt to as many as they need."""
    around = pairs.join(weights.withColumnRenamed("id", "a"), "a")
    hubs = around.groupBy("b").agg(tiles_for(F.sum("n")).alias("parts"))
    ends = around.join(hubs, "b").select(F.col("a").alias("id"), "b", F.pmod(F.xxhash64("a"), "parts").cast("int").alias("low"), "n")
    centres = hubs.join(weights.withColumnRenamed("id", "b"), "b").select(
        F.col("b").alias("id"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("low"), "n")
    return ends.union(centres).select("id", F.col("b").alias("component"), "low", F.col("low").alias("high"), "n")


def tile_units(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Units in which every two sets of a cluster meet that are not yet in one group.

    A group of more than a tile has tiles of its own, which are never paired with each other."""
    member = large.join(groups.select("id", F.col("component").alias("group")), "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = member.groupBy("component", "group").agg(F.sum("n").alias("total"))
    before = Window.partitionBy("component").orderBy("group")
    own = sizes.where(F.col("total") > TILE_SHINGLES).withColumn("own", tiles_for(F.col("total")))
    own = own.select("component", "group", "own", (F.sum("own").over(before) - F.col("own")).alias("start"))
    shared = F.sum(F.when(F.col("total") <= TILE_SHINGLES, F.col("total")).otherwise(0))
    alone = F.sum(F.when(F.col("total") > TILE_SHINGLES, tiles_for(F.col("total"))).otherwise(0))
    tiles = sizes.groupBy("component").agg(tiles_for(shared).alias("shared"), alone.alias("alone"))
    start = F.col("shared") + F.col("start")
    dealt = member.join(tiles, "component").join(own, ["component", "group"], "left").select(
        "id", "component", "n", F.when(F.col("own").isNull(), F.pmod(F.xxhash64("id"), "shared")).otherwise(
            start + F.pmod(F.xxhash64("id"), "own")).cast("int").alias("tile"),
        F.sequence(F.lit(0), (F.col("shared") + F.col("alone") - 1).cast("int")).alias("all"),
        F.coalesce(start, F.lit(-1)).alias("start"), F.coalesce("own", F.lit(0)).alias("own"))
    others = F.filter("all", lambda t: (t < F.col("start")) | (t >= F.col("start") + F.col("own")))
    return dealt.withColumn("other", F.explode(others)).select(
        "id", "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "n")


def large_cluster_links(large: DataFrame, candidates: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links that connect the sets of clusters larger than a tile exactly as all their links would."""
    weights = large.select("id", "n")

    def confirm(units: DataFrame) -> DataFrame:
        units = scratch.save(units)
        return scratch.save(checked(units.join(sets, "id"), units, percent))

    pairs = candidates.where("a <> b").join(large.select(F.col("id").alias("a")), "a", "left_semi")
    pairs = scratch.save(pairs.groupBy("a", "b").agg(F.count("*").alias("trees")))
    closest = pairs.groupBy("a").agg(F.max(F.struct("trees", "b"))["b"].alias("b"))
    links = confirm(star_units(closest, weights))
    groups = scratch.save(components(links, scratch))
    group_of = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
    apart = pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    links = links.union(confirm(star_units(apart, weights)))
    groups = scratch.save(components(links, scratch))
    return links.union(confirm(tile_units(large, groups)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` (the smallest id of
    its group, itself included) and ``kept`` (true for that smallest id)."""
    scratch = Scratch(docs.sparkSession, "near")
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    signed = scratch.save(docs.mapInArrow(signer(words), "id long, n_shingles long, set_key long, signature binary"))
    nodes = scratch.save(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("rep"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n")))

    candidates = candidate_pairs(nodes, scratch)
    clusters = components(candidates, scratch).join(nodes.groupBy(F.col("rep").alias("id")).agg(F.sum("n").alias("n")), "id")
    clusters = scratch.save(clusters)
    sizes = clusters.groupBy("component").agg((F.sum("n") > TILE_SHINGLES).alias("large"))
    member = scratch.save(clusters.join(sizes, "component"))
    small, large = member.where("not large"), member.where("large").select("id", "component", "n")
    # most documents are in no cluster; their texts are dropped before the join can shuffle them
    clustered = docs.mapInArrow(row_filter(key_filter(member, F.col("id"))), "id long, text string")
    sets_of = lambda members: clustered.join(members, "id").select("text", "id", "component").mapInArrow(
        set_writer(words), "id long, component long, shingles binary")
    links = checked(sets_of(small).withColumns({"low": F.lit(0), "high": F.lit(0)}), small, percent)
    if not large.isEmpty():
        sets = scratch.save(sets_of(large).select("id", "shingles"))
        links = links.union(large_cluster_links(large, candidates, sets, percent, scratch))
    groups = scratch.save(components(links, scratch))

    of_set = scratch.save(nodes.join(groups, nodes.rep == groups.id, "left").select("set_key", F.coalesce("component", "rep").alias("component_id")))
    result = signed.select("id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component = F.coalesce("component_id", "id")
    real = lambda c: F.when(c != F.lit(NO_ID), c)
    return result.select(real(F.col("id")).alias("id"), "n_shingles", real(component).alias("component_id"), (F.col("id") == component).alias("kept"))
