"""Find IP addresses with similar behaviour, using the Jaccard similarity of their activity.

Both searches first deduplicate equivalent addresses (`twins`), which compare identically to all
others, into one representative (`leader`). Only leaders that share a rare token or an LSH band are
compared, so neither a frequent token nor a large duplicate group causes an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.clock import SECOND, intervals_since_epoch
from clicksieve.operators.events import is_click
from clicksieve.operators.graphs import connected_components, union_sets
from clicksieve.operators.overlaps import LINK_SCHEMA, link_tiles
from clicksieve.operators.skew import join_back, spread
from clicksieve.session import materialize

# Target number of addresses per task when many share a join key.
TILE_ROWS = 500

# Approximate maximum number of slots per chunk when comparing blocks of addresses.
LIST_SLOTS = 50_000

# Number of Arrow batches per chunk when aggregating links.
_TALLIED_BATCHES = 100
_TALLY = "leader string, twins bigint, partners bigint, first string"

# Hash buckets that break ties between equally frequent slots. More buckets give a tighter prefix.
_LOTS = 8


@dataclass(frozen=True)
class SimilarityGraph:
    """A graph of similar addresses, with equivalent addresses collapsed to keep it compact.

    Attributes:
        members: Each `ip`, its `leader` (the smallest equivalent address) and `twins`, the number
            of addresses that the leader represents.
        links: One row per pair of similar leaders, `leader_a` and `leader_b`, with `overlap` and
            with `size` and `twins` for each side. Equivalent addresses that are similar to each
            other appear as a self-loop on their leader.
    """

    members: DataFrame
    links: DataFrame

    def pairs(self) -> DataFrame:
        """Return similar pairs: `ip_a` < `ip_b`, `overlap`, `size_a`, `size_b` and `similarity`."""
        pairs = self.links
        for side in ("a", "b"):
            side_members = self.members.select(
                *_side_columns(self.members.columns, side)
            )
            pairs = _tiled_join(
                pairs, side_members, [f"leader_{side}"], f"twins_{side}", f"ip_{side}"
            )
        a = F.expr("struct(ip_a AS ip, size_a AS size)")
        b = F.expr("struct(ip_b AS ip, size_b AS size)")
        first, second = F.least(a, b), F.greatest(a, b)
        union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
        return pairs.filter("leader_a != leader_b or ip_a < ip_b").select(
            first.ip.alias("ip_a"),
            second.ip.alias("ip_b"),
            "overlap",
            first.size.alias("size_a"),
            second.size.alias("size_b"),
            (F.col("overlap") / union_size).alias("similarity"),
        )

    def groups(self) -> DataFrame:
        """Return each linked `ip` with the smallest address in its connected component (`group`),
        the component size (`members`) and its degree (`partners`).

        Links are neither shuffled nor stored. The task that finds them emits only each leader's
        partial degree and one edge to the root of its local component.
        """
        link_summary = materialize(
            self.links.mapInArrow(_aggregate_links, _TALLY), "link-tally"
        )
        roots = connected_components(link_summary.select("leader", "first").distinct())
        leaders = materialize(
            link_summary.groupBy("leader", "twins")
            .agg(F.sum("partners").alias("partners"))
            .join(roots.toDF("leader", "group"), "leader", "left")
            .withColumn("group", F.coalesce("group", "leader")),
            "leaders",
        )
        group_sizes = leaders.groupBy("group").agg(F.sum("twins").alias("members"))
        leader_groups = join_back(leaders, group_sizes, ["group"], "members")
        return join_back(
            self.members.drop("twins"), leader_groups, ["leader"], "twins"
        ).select("ip", "group", "members", "partners")


def _aggregate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    while chunk := list(islice(batches, _TALLIED_BATCHES)):
        links = pa.concat_batches(chunk)
        encoded = pa.concat_arrays(
            [links["leader_a"], links["leader_b"]]
        ).dictionary_encode()
        leaders, (a, b) = encoded.dictionary, encoded.indices.to_numpy().reshape(2, -1)
        member_counts = np.zeros(len(leaders), np.int64)
        roots = np.arange(len(leaders))
        member_counts[a], member_counts[b] = links["twins_a"], links["twins_b"]
        # A self-loop adds the other addresses that the leader represents to its degree.
        degrees = np.bincount(a, member_counts[b] - (a == b), len(leaders))
        degrees += np.bincount(b, member_counts[a] * (a != b), len(leaders))
        union_sets(roots, a, b)
        columns = [
            leaders,
            member_counts,
            degrees.astype(np.int64),
            leaders.take(roots),
        ]
        yield pa.record_batch(columns, ["leader", "twins", "partners", "first"])


@dataclass(frozen=True)
class _SimilarityThreshold:
    """The minimum overlap and Jaccard similarity for two sets to count as similar."""

    min_shared: int
    threshold: Fraction

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        meets_jaccard = (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return (overlap >= self.min_shared) & meets_jaccard

    def possible(self, overlap: Column, size: Column) -> Column:
        """Return whether a set sharing at most `overlap` can match its best case, a subset."""
        return self.reached(overlap, size, overlap)


def build_lockstep_graph(
    events: DataFrame, min_shared: int = 10, threshold: Fraction = Fraction(1, 3)
) -> SimilarityGraph:
    """Build an exact graph of addresses that repeatedly click the same category in the same second.

    A *slot* is a (category, second) pair. Two addresses are linked if they share at least
    `min_shared` slots and their slot sets have a Jaccard similarity of at least `threshold`.
    """
    criteria = _SimilarityThreshold(min_shared, threshold)
    second = intervals_since_epoch("unix_time", SECOND).alias("second")
    clicks = materialize(
        events.filter(is_click()).select("ip", "category_id", second).distinct(),
        "clicks",
    )
    shared_slots = _find_shared_slots(clicks)

    # For unshared slots only the count matters. Shared slots are compared by a 128-bit
    # fingerprint, so no task has to collect all slots of an address.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "slot")) for seed in (1, 2))
    )
    size, overlap = F.col("size"), F.col("overlap")
    minhash = F.min(F.xxhash64("slot")).alias("anchor")
    addresses = (
        shared_slots.groupBy("ip")
        .agg(F.count("*").alias("overlap"), fingerprint.alias("fingerprint"), minhash)
        .join(clicks.groupBy("ip").agg(F.count("*").alias("size")), "ip")
        .filter(criteria.possible(overlap, size))
    )
    members = _group_identical_addresses(addresses, ["size", "overlap", "fingerprint"])
    leaders = members.filter(F.col("ip") == F.col("leader"))

    leader_cols = ("leader", "size", "twins")
    self_links = leaders.filter(F.col("twins") > 1).select(
        *_side_columns(leader_cols, "a"), *_side_columns(leader_cols, "b"), "overlap"
    )
    links = _find_similar_leader_pairs(leaders, shared_slots, criteria).unionByName(
        self_links
    )
    similar_links = links.filter(
        criteria.reached(overlap, F.col("size_a"), F.col("size_b"))
    )
    return SimilarityGraph(members.select("ip", "leader", "twins"), similar_links)


def _find_shared_slots(clicks: DataFrame) -> DataFrame:
    """Return `ip`, `slot` and the slot's IP count (`crowd`) for slots with more than one IP."""
    slot_keys = ["category_id", "second"]
    slot_counts = (
        clicks.groupBy(*slot_keys).agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    # The generated ids are nondeterministic, so materialize them before use.
    slot_ids = materialize(
        slot_counts.withColumn("slot", F.monotonically_increasing_id()), "slots"
    )
    shared_slots = join_back(clicks, slot_ids, slot_keys, "crowd").select(
        "ip", "slot", "crowd"
    )
    return materialize(shared_slots, "shared-slots")


def _find_similar_leader_pairs(
    leaders: DataFrame, shared_slots: DataFrame, criteria: _SimilarityThreshold
) -> DataFrame:
    """Return similar pairs of distinct leaders, with their exact `overlap`.

    Leaders with the same `anchor`, the MinHash of their slots, form *blocks* of bounded size.
    This puts most of a click ring in a few blocks. Candidates are generated between blocks, and
    each block pair is compared by matrix multiplication, so slots are shuffled once per block pair
    rather than once per address pair.
    """
    anchor_counts = leaders.groupBy("anchor").agg(F.count("*").alias("crowd"))
    salt = F.pmod(F.xxhash64("leader"), F.ceil(F.col("crowd") / TILE_ROWS))
    blocked_leaders = materialize(
        join_back(leaders, anchor_counts, ["anchor"], "crowd")
        .withColumn("block", F.xxhash64("anchor", salt))
        .withColumn(
            "seat",
            F.row_number().over(Window.partitionBy("block").orderBy("leader")) - 1,
        ),
        "seats",
    )
    # Include all addresses in the join, so that hot keys are salted even if they are not leaders.
    ip_counts = (
        shared_slots.groupBy("ip")
        .count()
        .join(blocked_leaders.drop("crowd"), "ip", "left")
    )
    leader_slots = join_back(shared_slots, ip_counts, ["ip"], "count").filter(
        F.col("leader").isNotNull()
    )
    slots = materialize(
        leader_slots.select("leader", "size", "block", "seat", "slot", "crowd"), "slots"
    )

    block_members = blocked_leaders.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("leader", "size", "twins"))).alias(
            "roster"
        ),
        F.sum("overlap").alias("slots"),
    )
    # Hash slots into as many chunks as the largest block needs, the same way for every block.
    max_slots = block_members.agg(F.max("slots")).first()[0] or 0
    chunk_id = F.pmod(F.xxhash64("slot"), F.lit(1 + max_slots // LIST_SLOTS)).alias(
        "part"
    )
    slot_chunks = (
        slots.groupBy("block", chunk_id)
        .agg(F.collect_list(F.struct("seat", "slot")).alias("slots"))
        .join(block_members.drop("slots"), "block")
    )
    block_cols = ("block", "roster", "slots")
    tiles = (
        _find_prefix_candidates(slots, criteria)
        .join(slot_chunks.select("part", *_side_columns(block_cols, "a")), "block_a")
        .join(
            slot_chunks.select("part", *_side_columns(block_cols, "b")),
            ["block_b", "part"],
        )
    )
    sorted_tiles = spread(tiles, "block_a", "block_b").sortWithinPartitions(
        "block_a", "block_b"
    )
    return sorted_tiles.mapInArrow(
        partial(link_tiles, alike=criteria.reached), LINK_SCHEMA
    )


def _find_prefix_candidates(
    slots: DataFrame, criteria: _SimilarityThreshold
) -> DataFrame:
    """Return the distinct block pairs that may contain two similar leaders.

    Order each leader's slots by ascending frequency. If two leaders are similar, both have enough
    slots remaining (`left`) from their first common slot onward to reach the threshold. Only slots
    that can satisfy this are used as join keys, which excludes the frequent ones. This is the
    prefix and position filter of Xiao et al., "Efficient similarity joins for near duplicate
    detection" (2008). Slots are ranked in tiers to avoid sorting those of a high-volume address.
    """
    tier_keys = ["leader", "crowd", "lot"]
    tiered = slots.withColumn("lot", F.pmod(F.xxhash64("slot"), F.lit(_LOTS)))
    suffix_window = Window.partitionBy("leader").orderBy(F.desc("crowd"), F.desc("lot"))
    tiers = (
        tiered.groupBy(*tier_keys)
        .count()
        .withColumn("left", F.sum("count").over(suffix_window))
    )
    ranked = join_back(tiered, tiers, tier_keys, "count")

    remaining, size = F.col("left"), F.col("size")
    prefixes = materialize(
        ranked.filter(criteria.possible(remaining, size)), "prefixes"
    )
    bounds = (
        F.max(remaining).alias("left"),
        F.min(size).alias("size"),
        F.max(size).alias("largest"),
    )

    def aggregate_bounds(df: DataFrame, side: str) -> DataFrame:
        """Return the best-case bounds for a match, per slot and block."""
        block_bounds = df.groupBy("slot", "crowd", "block").agg(*bounds)
        return block_bounds.select(
            "slot", "crowd", *_side_columns(block_bounds.columns[2:], side)
        )

    # The smaller side is only compared with sets at least as large, so a shorter prefix suffices.
    short_prefixes = prefixes.filter(criteria.reached(remaining, size, size))
    return (
        _tiled_join(
            aggregate_bounds(short_prefixes, "a"),
            aggregate_bounds(prefixes, "b"),
            ["slot"],
            "crowd",
            "block_b",
        )
        .filter("size_a <= largest_b")
        .filter(
            criteria.reached(
                F.least("left_a", "left_b"), F.col("size_a"), F.col("size_b")
            )
        )
        .selectExpr(
            "least(block_a, block_b) AS block_a",
            "greatest(block_a, block_b) AS block_b",
        )
        .distinct()
    )


def build_crawler_graph(
    events: DataFrame,
    min_categories: int = 20,
    threshold: Fraction = Fraction(7, 10),
    num_bands: int = 48,
    band_size: int = 6,
) -> SimilarityGraph:
    """Link addresses with large category sets whose Jaccard similarity is at least `threshold`.

    There are too few categories for any to be rare, so candidates come from MinHash LSH. Every
    candidate is verified exactly. A pair of similarity s is missed with probability
    (1 - s ** band_size) ** num_bands: by default 0.25% at the threshold, and less above it.
    """
    criteria = _SimilarityThreshold(1, threshold)
    addresses = (
        events.select("ip", "category_id")
        .distinct()
        .groupBy("ip")
        .agg(
            F.sort_array(F.collect_list("category_id")).alias("ids"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") >= min_categories)
        .withColumn("fingerprint", F.sha2(F.col("ids").cast("string"), 256))
    )
    members = _group_identical_addresses(addresses, ["fingerprint"])
    leaders = members.filter(F.col("ip") == F.col("leader"))

    self_links = leaders.filter("twins > 1").select("leader", "leader")
    candidates = _find_lsh_candidates(leaders, criteria, num_bands, band_size).union(
        self_links
    )
    leader_cols = ("leader", "size", "twins", "ids")
    links = (
        candidates.join(leaders.select(*_side_columns(leader_cols, "a")), "leader_a")
        .join(leaders.select(*_side_columns(leader_cols, "b")), "leader_b")
        .withColumn("overlap", F.size(F.array_intersect("ids_a", "ids_b")).cast("long"))
        .filter(criteria.reached(F.col("overlap"), F.col("size_a"), F.col("size_b")))
        .drop("ids_a", "ids_b")
    )
    return SimilarityGraph(members.select("ip", "leader", "twins"), links)


def _find_lsh_candidates(
    leaders: DataFrame, criteria: _SimilarityThreshold, num_bands: int, band_size: int
) -> DataFrame:
    """Return leader pairs that pass the size filter and match on all hashes of some band."""

    def compute_minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("ids", lambda x: F.xxhash64("band", F.lit(seed), x))
        )

    hashed = materialize(
        spread(leaders, "leader")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select(
            "leader",
            "size",
            F.xxhash64(*map(compute_minhash, range(band_size))).alias("bucket"),
        ),
        "bands",
    )
    bucket_counts = (
        hashed.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    collisions = materialize(
        join_back(hashed, bucket_counts, ["bucket"], "crowd"), "shared-bands"
    )
    side_a = collisions.select(
        "bucket", "crowd", *_side_columns(["leader", "size"], "a")
    )
    side_b = collisions.select(
        "bucket", "crowd", *_side_columns(["leader", "size"], "b")
    )
    return (
        _tiled_join(side_a, side_b, ["bucket"], "crowd", "leader_b")
        .filter(F.col("leader_a") < F.col("leader_b"))
        .filter(
            criteria.possible(
                F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
            )
        )
        .select("leader_a", "leader_b")
        .distinct()
    )


def _group_identical_addresses(addresses: DataFrame, alike: Sequence[str]) -> DataFrame:
    """Add the smallest IP (`leader`) and size (`twins`) of each group of equal `alike` columns."""
    addresses = materialize(addresses, "addresses")
    groups = addresses.groupBy(*alike).agg(
        F.min("ip").alias("leader"), F.count("*").alias("twins")
    )
    return materialize(join_back(addresses, groups, alike, "twins"), "twins")


def _side_columns(names: Sequence[str], side: str) -> list[Column]:
    """Alias columns with the suffix `_<side>` for one side of a self-join."""
    return [F.col(name).alias(f"{name}_{side}") for name in names]


def _tiled_join(
    replicated: DataFrame,
    salted: DataFrame,
    keys: Sequence[str],
    count: str,
    *salt_cols: str,
) -> DataFrame:
    """Run a salted many-to-many join that spreads the output of a hot key across tasks.

    Both sides have a column `count`, an upper bound on the key's number of `salted` rows. Those
    rows are assigned to tiles by the hash of `salt_cols`, and `replicated` rows go to every tile.
    """
    join_keys = [*keys, count, "_tile"]
    num_tiles = F.ceil(F.col(count) / TILE_ROWS)
    replicated = replicated.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted = salted.withColumn("_tile", F.pmod(F.xxhash64(*salt_cols), num_tiles))
    return (
        spread(replicated, *join_keys)
        .join(spread(salted, *join_keys), join_keys)
        .drop("_tile")
    )
