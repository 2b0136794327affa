"""Exact links between similar sets, from the keys of a locality-sensitive hash.

Sets of similar size that share a key are candidates.  A group of near copies may hold a large
part of all rows, so pairs are never listed within a group.  Three steps find
every link that matters for the connected components:

1. In each key's group all sets are compared with the group's smallest id only.
   Almost all links of a large group are found this way.
2. Where the others of a group lie in several components, they are compared with
   the next ``FURTHER_SETS`` smallest ids too.  This settles the many small groups
   whose sets share a key by chance.
3. Sets that still share a key with a set of another component, other than those
   smallest ones, go through a prefix-filtered join: shingles are ordered by rarity, and two sets that are
   similar enough must share one of their rarest shingles at positions that
   leave room for the required overlap.  This finds all remaining links exactly
   and skips pairs that only have frequent shingles in common.

Most sets that share a key by chance are far from similar, and their number grows
faster than the input.  So each set has a *sketch*, one bit of each of its minhashes.
Bits of similar sets rarely differ, and pairs whose bits differ too often are dropped
before their sets are loaded.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.tables import Scratch
from wordloom.operators.graph import connected_components


#: Sizes of sets may be this much farther apart than the similarity allows, as they are not counted exactly.
SIZE_SLACK = 1.02

#: Sets of a group, after its first, that are compared with the rest before the prefix-filtered join.
FURTHER_SETS = 16

#: Chance that the sketches of two sets that are just similar enough tell them apart.
MISSED_BY_SKETCH = 1e-5

#: Turns the named columns of a table, as they come with the sets, into arrays of shingles.
Expand = Callable[[DataFrame, list[str]], DataFrame]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, expand: Expand) -> DataFrame:
    """The pairs ``(u, v)`` whose full sets have a Jaccard similarity of ``percent`` or more."""
    a = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a"))
    b = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (
        expand(pairs.join(a, "u").join(b, "v"), ["a", "b"])
        .where(F.least(F.size("a"), F.size("b")) * 100 >= F.greatest(F.size("a"), F.size("b")) * percent)
        .withColumn("common", common)
        .where(F.col("common") * (100 + percent) >= (F.size("a") + F.size("b")) * percent)
        .select("u", "v")
    )


def _rare_prefixes(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """``(id, component, n, shingle, place)`` for the rarest shingles of each set that a partner must share.

    A partner contains at least ``percent`` of the set, so one of the rarest
    ``n - ceil(n * percent / 100) + 1`` shingles is in it.
    """
    # The component joins last, as these rows are many and shuffled twice.
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    shared = rows.join(counts, "shingle")
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("held_by", "shingle"))
    return (
        shared.withColumn("place", alone + place)
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
        .join(components, "id")
        .select("id", "component", "n", "shingle", "place")
    )


def _rare_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a rare shingle and can still overlap enough."""
    a = prefixes.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "component", "n", "place")])
    b = prefixes.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "component", "n", "place")])
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    return (
        a.join(b, "shingle")
        .where("id_a < id_b and component_a <> component_b")
        .where(room * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        .select(F.col("id_a").alias("u"), F.col("id_b").alias("v"))
        .distinct()
    )


def most_apart(bits: int, percent: int) -> int:
    """How many of ``bits`` may differ between the sketches of sets with a Jaccard similarity of ``percent``.

    A minhash differs with the probability that the similarity leaves, and then its bit does in half of all cases.
    """
    differs, missed = (1 - percent / 100) / 2, 1.0
    for apart in range(bits + 1):
        missed -= comb(bits, apart) * differs**apart * (1 - differs) ** (bits - apart)
        if missed < MISSED_BY_SKETCH:
            return apart
    return bits


def _alike(pairs: DataFrame, sketches: DataFrame, apart: int) -> DataFrame:
    """The pairs ``(u, v)`` of which at most ``apart`` bits of the sketches differ.

    Few bits tell most sets apart that share a key or a rare shingle by chance, before any set is loaded.
    """
    a = sketches.select(F.col("id").alias("u"), F.col("sketches").alias("a"))
    b = sketches.select(F.col("id").alias("v"), F.col("sketches").alias("b"))

    def close(x: Column, y: Column) -> Column:
        return F.bit_count(x[0].bitwiseXOR(y[0])) + F.bit_count(x[1].bitwiseXOR(y[1])) <= apart

    return (
        pairs.join(a, "u").join(b, "v").where(F.exists("a", lambda x: F.exists("b", lambda y: close(x, y)))).select("u", "v")
    )


def _groups(keyed: DataFrame, percent: int) -> DataFrame:
    """``(key, id, first)`` of the sets that share a key with one of similar size; ``first`` is the smallest id with that key.

    All rows are dealt by their first key once: both windows and the removal of copies need no other exchange.
    """
    same_key, same_size = Window.partitionBy("key"), Window.partitionBy("key", "step")
    # Similar sets have similar sizes, so these lie in the same or in neighbouring steps of a geometric scale.
    step = F.floor(F.log("n") / log(SIZE_SLACK * 100 / percent))
    return (
        keyed.select("id", "n", F.explode("keys").alias("key"))
        .select("id", "n", "key", F.min("id").over(same_key).alias("first"), F.max("id").over(same_key).alias("last"))
        .where("first < last")
        .select("id", "key", F.explode(F.array(step, step + 1)).alias("step"))
        .select("id", "key", "step", F.min("id").over(same_size).alias("first"), F.max("id").over(same_size).alias("last"))
        .where("first < last")
        .select("key", "step", "id", "first")
        .distinct()
        .select(F.xxhash64("key", "step").alias("key"), "id", "first")
    )


def _star_links(stars: DataFrame, sets: DataFrame, percent: int, scratch: Scratch, expand: Expand) -> DataFrame:
    """Links ``(u, v)`` that join all sets which are similar to the first set of one of their groups.

    ``stars`` has the pairs ``(u, v)`` of first sets and others.

    Near copies share many keys, whose groups may begin with different sets.  So each set is compared with the smallest
    of these first, and with the others only where that has not joined the two.
    """
    stars = scratch.write(stars.withColumn("nearest", F.min("u").over(Window.partitionBy("v"))))
    links = scratch.write(_confirmed(stars.where("u = nearest").select("u", "v"), sets, percent, expand))
    rest = (
        stars.where("u <> nearest")
        .join(links.select("v", F.col("u").alias("above_v")), "v", "left")
        .join(links.select(F.col("v").alias("u"), F.col("u").alias("above_u")), "u", "left")
        .where(F.coalesce("above_u", "u") != F.coalesce("above_v", "v"))
        .select("u", "v")
    )
    return links.union(scratch.write(_confirmed(scratch.write(rest), sets, percent, expand)))


def _mixed_groups(placed: DataFrame) -> DataFrame:
    """The sets ``(key, id, component)`` of groups with several components.

    ``next`` has the group's ``FURTHER_SETS`` smallest ids with their components, and ``open`` tells whether the set is
    none of them and the sets after them still lie in several components.
    """
    group = Window.partitionBy("key")
    later = F.when(F.col("place") > FURTHER_SETS, F.col("component"))
    early = F.when(F.col("place") <= FURTHER_SETS, F.struct("id", "component"))
    return (
        placed.withColumn("place", F.row_number().over(group.orderBy("id")))
        .withColumn("mixed", F.min("component").over(group) < F.max("component").over(group))
        .withColumn("next", F.collect_list(early).over(group))
        .withColumn("open", (F.col("place") > FURTHER_SETS) & (F.min(later).over(group) < F.max(later).over(group)))
        .where("mixed")
        .select("key", "id", "component", "next", F.coalesce("open", F.lit(False)).alias("open"))
    )


def link_similar_sets(
    keyed: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    scratch: Scratch,
    bits: int,
    expand: Expand = lambda rows, columns: rows,
) -> DataFrame:
    """``(id, component)`` of every set that is linked with another one.

    ``keyed`` has a row for each distinct set, possibly several times: ``id bigint``, ``keys
    array<bigint>``, ``sketch array<bigint>``, two numbers that hold a bit for each of ``bits`` minhashes, and ``n``, the size
    of the set, which may be off by a hundredth.  ``load_sets`` gets a table of ids and returns ``(id,
    shingles array<bigint>)`` for them.  It may return something smaller in place
    of the shingles, from which ``expand`` makes them when they are compared, so
    that they are never written or shuffled.  ``component`` is the smallest id that
    can be reached over links.  Sets that share no key with another have no row.
    """
    groups = scratch.write(_groups(keyed, percent))
    # Written first, so that the planner knows their size and need not shuffle texts for a short list of ids.
    ids = scratch.write(groups.select("id").distinct())
    sets = scratch.write(load_sets(ids))
    sketches = scratch.write(
        keyed.select("id", "sketch").join(ids, "id", "left_semi").groupBy("id").agg(F.collect_set("sketch").alias("sketches"))
    )
    apart = most_apart(bits, percent)

    stars = groups.where("id <> first").select(F.col("first").alias("u"), F.col("id").alias("v")).distinct()
    links = _star_links(_alike(stars, sketches, apart), sets, percent, scratch, expand)
    nodes = ids.withColumnRenamed("id", "node")
    found = scratch.write(connected_components(nodes, links).withColumnRenamed("node", "id"))

    # The first set of a group has been compared with all others; what may be open is between those.
    mixed = scratch.write(_mixed_groups(groups.where("id <> first").select("key", "id").join(found, "id")))
    compared = mixed.select("id", "component", F.explode("next").alias("next")).where("next.id < id and component <> next.component")
    unsettled = scratch.write(mixed.where("open").select("id", "component").distinct())
    prefixes = scratch.write(_rare_prefixes(expand(sets.join(unsettled, "id", "left_semi"), ["shingles"]), unsettled, percent))
    candidates = compared.select(F.col("next.id").alias("u"), F.col("id").alias("v")).union(_rare_pairs(prefixes, percent))
    more = scratch.write(_confirmed(scratch.write(_alike(candidates.distinct(), sketches, apart)), sets, percent, expand))

    bridges = (
        more.join(found.select(F.col("id").alias("u"), F.col("component").alias("cu")), "u")
        .join(found.select(F.col("id").alias("v"), F.col("component").alias("cv")), "v")
        .select(F.col("cu").alias("u"), F.col("cv").alias("v"))
    )
    ends = bridges.select(F.col("u").alias("node")).union(bridges.select("v"))
    joined = connected_components(ends, bridges).select(F.col("node").alias("component"), F.col("component").alias("root"))
    return (
        found.join(joined, "component", "left")
        .select("id", F.coalesce("root", "component").alias("component"))
    )
