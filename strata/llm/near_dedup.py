"""Near duplicates by MinHash: documents whose shingle sets have a Jaccard
similarity of at least a threshold, and the groups that such links form.

1. Each text gets the minima of many universal hashes over its word shingles.
   Texts that agree in all minima of one band are candidates; bands are chosen
   so that a pair at the threshold shares none with a chance below ``MISS``.
   Texts with equal sets are one candidate from here on.
2. Connected candidates form clusters, found from one link per text and band.
3. Within clusters, signatures are compared first and full shingle sets confirm
   each link.  A text is compared with others only until all that are left are
   known to be connected, and only links that connect something are returned.
   Clusters over ``BLOCK`` texts are first worked on in blocks.  Afterwards each
   text outside a cluster's main component meets the others: those of the whole
   cluster where few are outside, else those that share a band with it.  They
   meet in groups of bounded size, whatever the size of a cluster or band.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import keep_marked, possible_member, stored
from strata.llm.words import document_shingles, mix, slices, split_words

MISS = 1e-6
MOST_HASHES = 300
BLOCK = 2000
_CHECKED = 64  # minima compared before full sets
_SLACK = 0.25  # by which an estimate from them may be too low; over five standard deviations


def band_shape(similarity: float) -> tuple[int, int]:
    """(rows, bands): the longest bands for which ``MISS`` needs at most ``MOST_HASHES``."""
    best = (1, math.ceil(math.log(MISS) / math.log(1 - similarity)) if similarity < 1 else 1)
    for rows in range(2, 20):
        bands = math.ceil(math.log(MISS) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if rows * bands <= MOST_HASHES:
            best = (rows, bands)
    return best


def minima(found: np.ndarray, begins: np.ndarray, count: int) -> np.ndarray:
    """Minima of ``count`` hashes x*a+b over each run of shingles, one row a run."""
    x = (found >> np.uint64(32)).astype(np.uint32)
    draw = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    factor, shift = (draw[:count] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (draw[count:] >> np.uint64(32)).astype(np.uint32)
    out, hashed = np.empty((count, len(begins)), np.uint32), np.empty_like(x)
    for k in range(count):
        np.multiply(x, factor[k], out=hashed)
        np.add(hashed, shift[k], out=hashed)
        np.minimum.reduceat(hashed, begins, out=out[k])
    return out.T


def _sketch(shingle: int, rows: int, bands: int):
    """Per text: number of shingles, a hash of the set, and a key for each band."""

    def sketch(texts: pa.Array) -> pa.Array:
        sizes, names, keys = [], [], []
        for part in slices(texts):
            doc, found = document_shingles(split_words(part, lower=True), shingle)
            size = np.bincount(doc, minlength=len(part))
            has, begins = np.unique(doc, return_index=True)
            name, key = np.zeros(len(part), np.uint64), np.zeros((len(part), bands), np.uint64)
            if len(has):
                name[has] = mix(np.add.reduceat(mix(found), begins))
                least = minima(found, begins, rows * bands).reshape(len(has), bands, rows)
                joined = np.arange(1, bands + 1, dtype=np.uint64) * np.ones((len(has), 1), np.uint64)
                for r in range(rows):
                    joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + least[:, :, r])
                key[has] = joined
            sizes.append(size)
            names.append(name)
            keys.append(key)
        flat = np.concatenate([k.ravel() for k in keys]).view(np.int64) if keys else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(flat))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(np.concatenate(names).view(np.int64) if names else [], pa.int64()), lists],
            ["n", "name", "bands"],
        )

    return F.arrow_udf(sketch, "struct<n:long,name:long,bands:array<long>>")


def _link(group: np.ndarray, found: np.ndarray, ends: np.ndarray, least: np.ndarray, percent: int, mark: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the texts of one cluster as all links at the threshold would.

    ``group`` has equal numbers for texts already known to be connected; text i
    has the shingles numbered found[ends[i]:ends[i+1]]; ``mark`` has a place for each
    shingle, all false."""
    group, links, waiting = group.copy(), [], np.ones(len(group), dtype=bool)
    size = np.diff(ends)
    while waiting.any():
        left = np.flatnonzero(waiting)
        _, where, count = np.unique(group[left], return_inverse=True, return_counts=True)
        apart = left[where != count.argmax()]
        if not len(apart):
            break
        one = apart[0]
        waiting[one] = False
        near = np.flatnonzero(group != group[one])
        near = near[100 * np.minimum(size[near], size[one]) >= percent * np.maximum(size[near], size[one])]
        near = near[np.count_nonzero(least[near] == least[one], axis=1) >= (percent / 100 - _SLACK) * _CHECKED]
        if not len(near):
            continue
        own = found[ends[one] : ends[one + 1]]
        mark[own] = True
        if len(near) * 8 > len(group):
            shared = np.add.reduceat(mark[found[ends[0] : ends[-1]]], ends[:-1] - ends[0], dtype=np.int64)[near]
        else:
            shared = np.array([np.count_nonzero(mark[found[ends[i] : ends[i + 1]]]) for i in near])
        mark[own] = False
        for other in near[100 * shared >= percent * (size[one] + size[near] - shared)]:
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def _link_block(shingle: int, percent: int):
    """Confirmed links within each cluster of a block (cluster, name, known, text)."""

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("cluster").combine_chunks()
        cluster, name, known = (block.column(c).to_numpy() for c in ("cluster", "name", "known"))
        doc, found, least, before = [], [], [], 0
        for part in slices(block.column("text").combine_chunks() if block.num_rows else pa.array([], pa.string())):
            of, shingles = document_shingles(split_words(part, lower=True), shingle)
            doc.append(of + before)
            found.append(shingles)
            least.append(minima(shingles, np.unique(of, return_index=True)[1], _CHECKED))
            before += len(part)
        doc, found, least = np.concatenate(doc), np.concatenate(found), np.concatenate(least)
        ends = np.searchsorted(doc, np.arange(len(cluster) + 1))
        distinct, found = np.unique(found, return_inverse=True)
        mark = np.zeros(len(distinct), dtype=bool)
        bounds = np.append(np.unique(cluster, return_index=True)[1], len(cluster))
        pairs = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            pairs += [(name[a + i], name[a + j]) for i, j in _link(known[a:b], found, ends[a : b + 1], least[a:b], percent, mark)]
        u, v = zip(*pairs) if pairs else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return link


def _confirmed_links(docs: DataFrame, sketches: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(name, component) for all distinct sets that are linked to others."""
    sets = stored(sketches.where("n > 0").groupBy("name").agg(F.min(F.struct("a", "b")).alias("one")).select("name", "one.*"), "sets")
    # Texts with equal sets have equal bands: one of them is enough.
    bands = sketches.join(sets, ["name", "a", "b"], "left_semi").select("name", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("name").alias("hub"), F.max("name").alias("last")).where("hub != last").drop("last")
    near = bands.join(stored(hubs, "hubs"), "band").select(F.col("name").alias("u"), F.col("hub").alias("v"))
    clusters = connected_components(near)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK)
    members = (
        clusters.join(sizes, "component")
        .select(F.col("component").alias("cluster"), F.col("node").alias("name"), "members", blocks.alias("blocks"))
        .join(sets, "name")
    )
    members = stored(members, "members")
    candidates = docs.where(possible_member(members, "a")(F.col("a"))).select("a", "b", "text")

    def linked(rows: DataFrame, count: int) -> DataFrame:
        # Clusters of one block share groups, each block of a large one is a group by itself.
        shared = F.pmod(F.xxhash64("cluster"), F.lit(1 + count // BLOCK))
        texts = rows.withColumn("block", F.when(F.col("blocks") == 1, shared).otherwise(F.xxhash64("cluster", "block")))
        texts = texts.join(candidates, ["a", "b"]).select("block", "cluster", "name", "known", "text")
        return texts.groupBy("block").applyInArrow(_link_block(shingle, percent), "u long, v long")

    # A few texts visit all blocks of their cluster, so that what is alike in them becomes one component.
    visitor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("name", F.lit(1)), F.col("members")) < BLOCK // 30)
    visits = F.when(visitor, _numbers("blocks")).otherwise(F.array(_part("blocks")))
    links = linked(members.withColumns({"block": F.explode(visits), "known": F.col("name")}), members.count())
    found = stored(connected_components(links).withColumnRenamed("node", "name"), "found")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return found
    large = large.join(found, "name", "left").select("cluster", "name", F.coalesce("component", "name").alias("known"), "a", "b")
    large = stored(large, "large")
    open_clusters = stored(_open_clusters(large), "open")
    wide = open_clusters.where("guests > 1")
    meetings = _meetings(large, open_clusters.where("guests = 1"))
    if not wide.isEmpty():
        by_band = large.join(wide, "cluster", "left_semi").drop("cluster").join(bands.withColumnRenamed("band", "cluster"), "name")
        by_band = stored(by_band.select(large.columns), "by-band")
        meetings = meetings.unionByName(_meetings(by_band, stored(_open_clusters(by_band), "open")))
    meetings = stored(meetings, "meetings")
    more = linked(meetings, meetings.count())
    known = found.select(F.col("name").alias("u"), F.col("component").alias("v"))
    return connected_components(known.unionByName(more)).withColumnRenamed("node", "name")


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _part(count: str) -> Column:
    """The one of ``count`` parts that a text belongs to."""
    return F.pmod(F.xxhash64("name"), F.col(count))


def _open_clusters(rows: DataFrame) -> DataFrame:
    """Clusters of more than one known component: the ``main`` one, and the number of
    blocks for the texts outside it (``guests``) and for all texts (``hosts``)."""
    sizes = rows.groupBy("cluster", "known").count().groupBy("cluster")
    found = sizes.agg(F.max_by("known", F.struct("count", "known")).alias("main"), F.max("count").alias("most"), F.sum("count").alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK)
    return found.where("n > most").select("cluster", "main", blocks(F.col("n") - F.col("most")).alias("guests"), blocks(F.col("n")).alias("hosts"))


def _meetings(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``rows`` of ``clusters`` dealt to blocks, one for each pair of a guest and a host block,
    so that each text outside the main component is in some block with any other text."""
    host = F.transform(_numbers("guests"), lambda guest: guest * F.col("hosts") + _part("hosts"))
    guest = F.transform(_numbers("hosts"), lambda host: _part("guests") * F.col("hosts") + host)
    visits = F.when(F.col("known") == F.col("main"), host).otherwise(F.array_union(host, guest))
    dealt = rows.join(clusters, "cluster").withColumns({"block": F.explode(visits), "blocks": F.col("guests") * F.col("hosts")})
    return dealt.drop("main", "guests", "hosts")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(id_col).alias("a"), F.xxhash64(text_col).alias("b"), F.col(text_col).alias("text")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``n_shingles``, ``component_id``, ``kept``,
    and ``a`` and ``b``, hashes of its id and text.

    Words are compared with A-Z lower-cased.  A text with fewer words than
    ``shingle`` is one shingle; null, empty and wordless texts have none and are
    groups of their own.  ``component_id`` is the smallest id of the group, and
    ``kept`` marks its row; among rows with that id, those with one text.  Rows
    that repeat id and text are marked alike.  ``similarity`` counts in whole percent.
    """
    rows, percent = _keyed(docs, id_col, text_col), round(100 * similarity)
    sketch = _sketch(shingle, *band_shape(percent / 100))("text")
    sketches = stored(rows.withColumn("sketch", sketch).select("id", "a", "b", "sketch.*"), "sketches")
    found = _confirmed_links(rows, sketches, shingle, percent)
    grouped = sketches.drop("bands").join(found, "name", "left").withColumn("component", F.coalesce("component", "name"))
    first = (
        grouped.where("n > 0")
        .groupBy("component")
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "b")).alias("first"))
    )
    alone = F.col("n") == 0
    return grouped.join(first, "component", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.b") == F.col("b")))).alias("kept"),
        "a",
        "b",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged.
    Of rows that repeat id and text one stays."""
    groups = near_duplicate_groups(docs, shingle, similarity, id_col, text_col)
    return keep_marked(_keyed(docs, id_col, text_col).select("doc", "a", "b"), groups.select("a", "b", "kept"))
