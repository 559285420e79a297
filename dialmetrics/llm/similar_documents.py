"""Near duplicates by an exact Jaccard join with grouped prefixes.

A text's set holds its distinct five-word shingles. Two sets that are similar
enough share one of their rarest shingles, so only a prefix of each set is
indexed. The steps:

1. Texts with equal sets collapse into one class.
2. Classes with an identical indexed prefix and size collapse into one group.
3. Members are compared with their group's first member and with the hubs of
   their longest list. This links most of a large family of near copies by one
   comparison each.
4. What those links leave apart is joined in full: group pairs that share a
   prefix shingle are filtered by size, by how much of the prefixes they share
   and by bit signatures that never overstate a difference, expanded to members
   and verified on whole sets.

Every link that is skipped joins two texts that are already connected, so
components are exact. Sets are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmetrics.llm.common import saved, slices
from dialmetrics.llm.components import components
from dialmetrics.llm.words import mixed, shingle_sets

#: Two sets link when ``100 * common >= PERCENT * united``.
PERCENT = 80
#: Cells of the table of shingle counts that orders prefixes; it fits any driver whatever the corpus.
CELLS = 1 << 16
#: Least and most bits of the filter that keeps texts without candidates out of the joins. It has eight bits a pair
#: between these; false positives only cost space.
FILTER_BITS = (1 << 25, 1 << 30)
#: Signature words of 64 bits.
SIGNATURE = 8
#: Hubs that the rows of one list are compared with.
HUBS = 4
BITS = [f"s{i}" for i in range(SIGNATURE)]


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its class, size and signature, and this task's shingle counts as rows ``(cell, count)``.

    Each bit of a signature is the parity of the shingles in its part of the hash range.
    """
    counts = np.zeros(CELLS, dtype=np.int64)
    names = ["doc_id", "class", "size", "cell", "count", *BITS]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), *[pa.int64()] * SIGNATURE)

    def rows(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([c.cast(k) for c, k in zip(columns, kinds)], names)

    for batch in slices(batches):
        classes, sizes, signs = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            np.add.at(counts, (shingles % np.uint64(CELLS)).astype(np.int64), 1)
            classes.append(_class_of(shingles))
            sizes.append(len(shingles))
            bits = np.bincount((shingles >> np.uint64(20)) % np.uint64(64 * SIGNATURE), minlength=64 * SIGNATURE) & 1
            signs.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
        none = pa.nulls(len(sizes))
        words = [pa.array(np.ascontiguousarray(w)) for w in np.array(signs).reshape(-1, SIGNATURE).T]
        yield rows(batch.column(0), pa.array(classes, pa.int64()), pa.array(sizes), none, none, *words)
    cells = np.flatnonzero(counts)
    none = pa.nulls(len(cells))
    yield rows(none, none, none, pa.array(cells), pa.array(counts[cells]), *[none] * SIGNATURE)


def _class_of(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    total = mixed(shingles).sum() + np.uint64(len(shingles))
    return int(mixed(np.array([total ^ shingles[0]], dtype=np.uint64)).view(np.int64)[0])


def _prefixes(percent: int, ranks):
    """Rows ``(shingle, class, size)`` for the rarest shingles of every text's set, each class once a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = ranks.value
        for batch in slices(batches, 2048):
            seen, shingle, owner, size = set(), [], [], []
            for s in shingle_sets(batch.column(0)):
                c = _class_of(s)
                if c is None or c in seen:
                    continue
                seen.add(c)
                n = len(s)
                least = n - -(-percent * n // 100) + 1
                rare = s[np.lexsort((s, order[(s % np.uint64(CELLS)).astype(np.int64)]))[:least]]
                shingle.append(rare.view(np.int64))
                owner.append(c)
                size.append((n, len(rare)))
            if owner:
                n, many = np.array(size).T
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(shingle)),
                        pa.array(np.repeat(np.array(owner, dtype=np.int64), many)),
                        pa.array(np.repeat(n.astype(np.int32), many)),
                    ],
                    ["shingle", "class", "size"],
                )

    return run


def _picked(wanted):
    """The rows whose ``cell`` is set in a bitmap: a cheap filter ahead of a join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, dtype=np.uint8)
        for batch in batches:
            cell = batch.column(0).to_numpy()
            yield batch.filter(pa.array((bits[cell >> 3] >> (cell & 7) & 1).astype(bool)))

    return run


def _similar(percent: int):
    """The pairs ``(a, b, x, y)`` of texts whose whole sets are similar enough, as ``(a, b)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            linked = []
            for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def _added(terms: list[Column]) -> Column:
    return reduce(lambda x, y: x + y, terms)


def _near_size(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(F.col(f"{a}.size"), F.col(f"{b}.size")) >= percent * F.greatest(
        F.col(f"{a}.size"), F.col(f"{b}.size")
    )


def _most_apart(a: str, b: str, percent: int) -> Column:
    """The most shingles that two linked sets can have outside their common part."""
    return (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent) / (100 + percent)


def _differ(a: str, b: str) -> Column:
    """Shingles that two sets surely don't share, by their signatures."""
    return _added([F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in BITS])


def _verified(pairs: DataFrame, members: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose whole sets are similar enough."""
    ids = members.select("class", "doc_id")
    pairs = saved(
        pairs.join(ids.toDF("a", "x_id"), "a").join(ids.toDF("b", "y_id"), "b").select("a", "b", "x_id", "y_id"), "pairs"
    )
    least, most = FILTER_BITS
    size = min(most, max(least, 1 << (8 * pairs.count()).bit_length()))
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    cells = pairs.select(F.explode(F.array("x_id", "y_id")).alias("doc_id")).select((cell + 1).alias("cell"))  # bitmaps count from 1
    parts = cells.groupBy(F.bitmap_bucket_number("cell").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")))
    bitmap = bytearray(size // 8)
    for n, bits in parts.collect():  # ``size`` bits in all
        bitmap[(n - 1) * len(bits) : n * len(bits)] = bits
    wanted = rows.sparkSession.sparkContext.broadcast(bytes(bitmap))
    texts = rows.select(cell.cast("int").alias("cell"), "doc_id", "text").mapInArrow(
        _picked(wanted), "cell int, doc_id long, text string"
    )
    x, y = (texts.select(F.col("doc_id").alias(f"{v}_id"), F.col("text").alias(v)) for v in "xy")
    return pairs.join(x, "x_id").join(y, "y_id").select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long")


def _shared_prefixes(rows: DataFrame, ranks, percent: int) -> DataFrame:
    """Index rows ``(shingle, class, size)`` of prefix shingles that two classes or more have."""
    prefixes = rows.mapInArrow(_prefixes(percent, ranks), "shingle long, class long, size int")
    by_class = Window.partitionBy("shingle").orderBy("class")
    whole_list = by_class.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = prefixes.select(
        "*", F.lag("class").over(by_class).alias("previous"), F.last("class").over(whole_list).alias("last")
    )
    first_of_class = F.col("previous").isNull() & (F.col("last") != F.col("class"))
    return placed.where((F.col("previous") != F.col("class")) | first_of_class).select("shingle", "class", "size")


def _hub_pairs(members: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Every class with its group's first member, and every group with the nearest hub of its longest list."""
    groups = members.where("class = group")
    weighed = shared.join(groups.select("class", "weight"), "class")
    hubs = [F.max_by("class", F.struct("weight", "class"))]
    hubs += [F.min_by("class", F.xxhash64("class", F.lit(i))) for i in range(1, HUBS)]
    lists = weighed.groupBy("shingle").agg(F.count("*").alias("n"), F.array(*hubs).alias("hubs"))
    longest = (
        weighed.join(lists.select("shingle", "n"), "shingle")
        .groupBy("class").agg(F.max_by("shingle", F.struct("n", "shingle")).alias("shingle"))
    )
    to_hubs = longest.join(lists, "shingle").select("class", F.explode(F.array_distinct("hubs")).alias("hub"))
    to_group = members.select("class", F.col("group").alias("hub"))
    near = (_differ("a", "b") <= _most_apart("a", "b", percent)) & _near_size("a", "b", percent)
    measured = (
        to_hubs.unionByName(to_group).where("class <> hub").join(members.alias("a"), "class")
        .join(members.alias("b"), F.col("hub") == F.col("b.class")).where(near)
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b"), _differ("a", "b").alias("apart"))
    )
    return measured.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))


def _remaining_pairs(members: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that may be similar and that no link connects yet."""
    bounds = [F.bit_and(b).alias(f"all_{b}") for b in BITS] + [F.bit_or(b).alias(f"any_{b}") for b in BITS]
    groups = members.groupBy("group", "size").agg(F.min("root").alias("low"), F.max("root").alias("high"), *bounds)
    lists = shared.select("shingle", F.col("class").alias("group"))
    ends = lists.join(groups.select("group", "low", "high"), "group")
    apart = ends.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l <> h")
    lists = lists.join(apart.select("shingle"), "shingle", "left_semi").join(groups, "group")

    def surely_differ(b: str) -> Column:
        p_not_q = F.col(f"p.all_{b}").bitwiseAND(F.bitwise_not(f"q.any_{b}"))
        q_not_p = F.col(f"q.all_{b}").bitwiseAND(F.bitwise_not(f"p.any_{b}"))
        return F.bit_count(p_not_q.bitwiseOR(q_not_p))

    connected = (F.col("p.low") == F.col("p.high")) & (F.col("q.low") == F.col("q.high")) & (F.col("p.low") == F.col("q.low"))
    near = (
        (F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.group") < F.col("q.group"))
        & _near_size("p", "q", percent) & ~connected
        & (_added([surely_differ(b) for b in BITS]) <= _most_apart("p", "q", percent))
    )
    met = lists.alias("p").join(lists.alias("q"), near).groupBy(
        F.col("p.group").alias("p"), F.col("q.group").alias("q"), F.col("p.size").alias("m"), F.col("q.size").alias("n")
    ).agg(F.count("*").alias("common"))
    # Of two prefixes, one ends no later in the common order: what it doesn't share, the other set lacks.
    lacks = " or ".join(
        f"{v} - ceil({percent} * {v} / 100) + 1 - common <= {v} - {percent} * (m + n) / {100 + percent}" for v in "mn"
    )
    pairs = met.where(lacks).select("p", "q")
    within = groups.where("low <> high").select(F.col("group").alias("p"), F.col("group").alias("q"))
    pairs = pairs.unionByName(within)

    expanded = (
        pairs.join(members.alias("a"), F.col("p") == F.col("a.group"))
        .join(
            members.alias("b"),
            (F.col("q") == F.col("b.group")) & (F.col("a.root") != F.col("b.root"))
            & ((F.col("p") != F.col("q")) | (F.col("a.class") < F.col("b.class")))
            & (_differ("a", "b") <= _most_apart("a", "b", percent)),
        )
    )
    return expanded.select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))


def _linked_classes(rows: DataFrame, classes: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """The linked classes as ``node``, with the ``root`` of their component."""
    prefixes = shared.groupBy("class", "size").agg(
        F.bit_xor(F.xxhash64("shingle")).alias("prefix"), F.count("*").alias("weight")
    )
    groups = prefixes.groupBy("prefix", "size").agg(F.min("class").alias("group"))
    first = classes.where("doc_id is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), *[F.min(b).alias(b) for b in BITS]  # equal within a class
    )
    members = saved(prefixes.join(groups, ["prefix", "size"]).drop("prefix").join(first, "class"), "members")
    links = _verified(_hub_pairs(members, shared, percent), members, rows, percent)
    found = saved(components(links), "components")
    rooted = members.join(found.withColumnRenamed("node", "class"), "class", "left")
    rooted = saved(rooted.withColumn("root", F.coalesce("root", "class")), "members")
    more = _verified(_remaining_pairs(rooted, shared, percent).distinct(), members, rows, percent)
    return components(more.unionByName(found.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least ``doc_id`` reachable over links between texts
    whose Jaccard similarity is ``percent`` hundredths or more. Null texts and
    texts without words have no shingles, link with nothing and are their own
    component. Repeated rows are returned as often as they occur; other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    noted = saved(
        rows.mapInArrow(
            _classify, "doc_id long, class long, size int, cell int, count long, " + ", ".join(f"{b} long" for b in BITS)
        ),
        "classes",
    )
    classes = noted.where("cell is null").drop("cell", "count")
    cells = noted.where("cell is not null").groupBy("cell").agg(F.sum("count").alias("count")).collect()
    order = np.zeros(CELLS, dtype=np.int64)
    for cell, count in cells:  # at most CELLS rows
        order[cell] = count
    ranks = spark.sparkContext.broadcast(order)

    shared = saved(_shared_prefixes(rows.where("doc_id is not null").select("text"), ranks, percent), "prefixes")
    linked = _linked_classes(rows, classes, shared, percent).withColumnRenamed("node", "class")
    rooted = classes.join(linked, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stand first in their component, with unchanged columns.

    Of each component the row with the least ``doc_id`` stays. Rows without a ``doc_id`` all stay.
    """
    found = similar_documents(docs, doc_id, text, percent)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(copies, doc_id, "left_anti")
