"""Group near-duplicate documents using MinHash bands, odd sketches and exact set verification.

Only connectivity is computed, never all similar pairs, so a large cluster of near duplicates costs
about as much as the same number of unrelated texts:

1. Exact duplicates collapse into one *node*. Nodes that share a band bucket with another node are
   *candidates* (``suspects``).
2. A candidate's *weight* is the sum of its bucket sizes, and its *hub* is the highest-weight node
   in those buckets. Each hub's candidates are partitioned into bounded *blocks*, and each block is
   linked together with the hub. This gives every candidate a component *label*, and nearly all
   members of a large cluster the same one.
3. Buckets that still contain multiple labels are merged where they overlap, so a large cluster is
   searched once rather than once per band. They are split into bounded tiles, skipping tiles that
   would compare the most common label with itself. Odd sketches select texts that may match there.
4. Wide sketches of those texts determine which pairs of blocks to compare, and on which texts.
   Connected components are then computed over the edges from steps 2 and 4.

Buckets and match lists are never truncated. Texts that are similar but not linked, such as pages
generated from one template, therefore have their sketches replicated across tiles and compared
pairwise. The full text is shuffled to another block only for a potential match within about three
percentage points of the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesieve.llm.columns import named, nulls_last, text_or_empty, unique_column_name
from namesieve.llm.dedup.near_steps import (
    EDGE_SCHEMA,
    TILE_ASSIGNMENT_SCHEMA,
    CANDIDATE_SCHEMA,
    SKETCH_SCHEMA,
    WIDE_SKETCH_SCHEMA,
    NearDedupSteps,
)
from namesieve.llm.dedup.sketches import SimilarityConfig
from namesieve.llm.workers import per_group, prepare_workers
from namesieve.operators.components import find_component_roots
from namesieve.operators.joins import (
    Lookup,
    with_join_hint,
    selective_join,
    with_shuffle_hint,
)
from namesieve.sources.folders import store_scratch

# A text uses one slot in a slice per this many shingles, since its wide sketch grows with them.
_SHINGLES_PER_PLACE = 4096
# Number of salt values used to spread a block over a bucket's slices: enough to balance the slices,
# but few enough that the same two blocks don't appear together in every tile.
_LOTS_PER_BLOCK = 8


@dataclass(frozen=True)
class TilingConfig:
    """Limits on how much data one task compares at a time. These never affect the result.

    Attributes:
        block_bytes: approximate text size of a block, counting 1 KiB of overhead per text.
        slice_nodes: approximate maximum number of sketches on one side of a bucket tile.
    """

    block_bytes: int = 2 << 20
    slice_nodes: int = 1024


def with_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    that is null or has no words has no shingles and forms its own group. Rows are linked by text,
    not by id. Null ids sort last, and all rows that tie on their group's minimum id are ``kept``.
    Empty input produces empty output.
    """
    groups = Lookup(
        _compute_text_groups(documents, similarity, doc_id, text, tiling), ["digest"]
    )
    digest_col = unique_column_name(documents, "digest")
    group_col = unique_column_name(documents, "duplicate_group")
    grouped = groups.attach(
        documents.withColumn(digest_col, _digest(text)), [digest_col], group_col
    )
    component_id = F.when(F.col(group_col).isNull(), named(doc_id)).otherwise(
        F.col(f"{group_col}.component_id")
    )
    new_columns = {
        "n_shingles": F.coalesce(f"{group_col}.n_shingles", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(named(doc_id)),
    }
    return grouped.withColumns(new_columns).drop(digest_col, group_col)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep exactly one row per group from :func:`with_duplicate_groups`, even when ids tie.

    Duplicates are identified by id and digest and removed with one anti join on both, which avoids
    skew from heavily duplicated texts. Texts are shuffled for this join only if the keys to remove
    are too large to broadcast.
    """
    groups = _compute_text_groups(documents, similarity, doc_id, text, tiling)
    row_key = F.struct(_digest(text).alias("digest"), named(doc_id).alias("doc_id"))
    duplicates = store_scratch(
        _find_redundant_rows(documents.select(row_key.alias("row")), groups), "surplus"
    )

    key = unique_column_name(documents, "row")
    keyed = documents.withColumn(key, row_key)
    duplicates = duplicates.withColumnRenamed("row", key)
    deduplicated = keyed.join(with_join_hint(duplicates.select(key)), key, "anti")
    if not (tied_keys := duplicates.where("stays_once").select(key)).isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(with_join_hint(tied_keys), key, "semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)


def _compute_text_groups(
    documents: DataFrame,
    similarity: SimilarityConfig,
    doc_id: str,
    text: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Run the four steps in the module docstring and return the output of :func:`_assign_groups`."""
    prepare_workers(documents.sparkSession)
    steps = NearDedupSteps(similarity)
    texts = documents.select(
        named(doc_id).alias("doc_id"),
        _digest(text).alias("digest"),
        text_or_empty(text).alias("text"),
    )
    nodes = store_scratch(_build_nodes(texts, steps), "nodes")
    suspects = store_scratch(
        _assign_blocks(_suspects(nodes), tiling.block_bytes), "suspects"
    )
    bodies = store_scratch(_bodies(suspects, texts), "bodies")

    hub_edges = store_scratch(_link(_build_hub_tiles(suspects), bodies, steps), "links")
    labelled = suspects.join(with_shuffle_hint(hub_edges), "node", "left").selectExpr(
        "coalesce(root, node) AS label",
        *("node", "weight", "hub", "block", "buckets", "n_shingles", "sketch"),
    )
    members = _unresolved_bucket_members(store_scratch(labelled, "labelled"))
    tile_assignments = _build_block_tiles(
        _build_bucket_tiles(members, tiling.slice_nodes), bodies, steps
    )
    edges = hub_edges.union(_link(tile_assignments, bodies, steps)).selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return _assign_groups(nodes, find_component_roots(edges))


def _find_redundant_rows(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return non-canonical ``row`` keys, plus repeated canonical keys flagged ``stays_once``."""
    return (
        Lookup(groups.where("n_rows > 1 OR NOT leads"), ["digest"])
        .attach(store_scratch(rows, "rows"), ["row.digest"], "text")
        .where("text IS NOT NULL")
        .groupBy(
            "row",
            F.expr("text.leads AND text.component_id <=> row.doc_id AS stays_once"),
        )
        .count()
        .where("count > 1 OR NOT stays_once")
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(named(text), F.lit("")), 256))


def _build_nodes(texts: DataFrame, steps: NearDedupSteps) -> DataFrame:
    """Return one node per distinct text with at least one word, with its minimum document id."""
    sized = texts.withColumn("n_bytes", F.octet_length("text"))
    schema = StructType(
        [*sized.drop("text").schema, *StructType.fromDDL(SKETCH_SCHEMA)]
    )
    feature_aggs = [
        F.first(name).alias(name)
        for name in ("n_bytes", "n_shingles", "buckets", "sketch")
    ]
    return (
        sized.mapInArrow(steps.sketch, schema)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"), *feature_aggs
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _suspects(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their ``weight`` and only their shared ``buckets``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = Lookup(
        members.groupBy("bucket").count().where("count > 1"), ["bucket"]
    )
    weights = (
        shared_buckets.attach(members, ["bucket"], "shared")
        .where("shared IS NOT NULL")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("shared.count").alias("weight"),
        )
    )
    return store_scratch(
        nodes.drop("buckets").join(with_shuffle_hint(weights), "node"), "weights"
    )


def _assign_blocks(suspects: DataFrame, block_bytes: int) -> DataFrame:
    """Add each candidate's ``hub`` and ``block``."""
    members = suspects.select("node", "weight", F.explode("buckets").alias("bucket"))
    top_members = members.groupBy("bucket").agg(
        F.max(F.struct("weight", "node")).alias("member")
    )
    hubs = (
        Lookup(top_members, ["bucket"])
        .attach(members, ["bucket"], "heaviest")
        .groupBy("node")
        .agg(F.max("heaviest.member")["node"].alias("hub"))
    )
    with_hubs = store_scratch(suspects.join(with_shuffle_hint(hubs), "node"), "hubs")
    block_counts = with_hubs.groupBy("hub").agg(
        F.expr(f"ceil(sum(n_bytes + 1024L) / {block_bytes}) AS n")
    )
    return (
        Lookup(block_counts, ["hub"])
        .attach(with_hubs, ["hub"], "blocks")
        .withColumn("block", F.expr("xxhash64(hub, pmod(xxhash64(node), blocks.n))"))
        .drop("blocks")
    )


def _bodies(suspects: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the columns needed to link each candidate, reading its text from its first row only."""
    keys = ["digest", F.xxhash64("doc_id").alias("first_row")]
    candidate_keys = suspects.select(*keys, "node")
    matched_texts = selective_join(
        texts.select(*keys, "text"), candidate_keys, ["digest", "first_row"]
    )
    sketches = with_shuffle_hint(
        suspects.select("node", "weight", "n_shingles", "sketch")
    )
    return (
        matched_texts.groupBy("node")
        .agg(F.first("text").alias("text"))
        .join(sketches, "node")
    )


def _build_hub_tiles(suspects: DataFrame) -> DataFrame:
    """Build one tile for each block and its hub, in which any two texts may be compared."""
    tile_assignments = suspects.selectExpr(
        "block AS tile", "explode(array(node, hub)) AS node"
    ).distinct()
    return tile_assignments.selectExpr("tile", "node", "node AS label", "node AS side")


def _unresolved_bucket_members(labelled: DataFrame) -> DataFrame:
    """Return the members of each ``bucket`` that spans multiple labels and multiple blocks.

    Buckets whose highest-weight members share a hub are merged if that leaves fewer pairs to
    compare. Texts that shared a bucket before the merge still share one afterwards.
    """
    members = labelled.withColumn("bucket", F.explode("buckets"))
    unresolved = Lookup(_unresolved_groups(members, "bucket"), ["bucket"])
    pool_members = (
        unresolved.attach(members.select("node", "bucket"), ["bucket"], "open")
        .where("open IS NOT NULL")
        .groupBy("node", F.col("open.top_hub").alias("pool"))
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(with_shuffle_hint(labelled.drop("buckets")), "node")
    )
    pool_members = store_scratch(pool_members, "offers")
    unmerged_pair_counts = unresolved.table.groupBy(F.col("top_hub").alias("pool")).agg(
        F.sum("n_pairs").alias("n_pairs_apart")
    )
    pools = _unresolved_groups(pool_members, "pool").join(
        with_shuffle_hint(unmerged_pair_counts), "pool"
    )
    return (
        Lookup(pools.where("n_pairs < n_pairs_apart").select("pool"), ["pool"])
        .attach(pool_members, ["pool"], "merged")
        .withColumn(
            "bucket", F.expr("explode(if(merged IS NULL, buckets, array(pool)))")
        )
        .drop("weight", "hub", "buckets", "pool", "merged")
    )


def _unresolved_groups(members: DataFrame, key: str) -> DataFrame:
    """Return groups that span multiple labels and blocks, with their highest-weight member's hub.

    ``n_pairs`` counts a group's ordered pairs, excluding those within its most common label.
    """
    return (
        members.groupBy(key, "label")
        .agg(
            F.count("*").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
            F.max(F.struct("weight", "node", "hub")).alias("heaviest"),
        )
        .groupBy(key)
        .agg(
            F.max("heaviest")["hub"].alias("top_hub"),
            F.expr("(sum(n) - max(n)) * double(sum(n) + max(n)) AS n_pairs"),
            F.expr("min(low) < max(high) AS spans_blocks"),
        )
        .where("n_pairs > 0 AND spans_blocks")
        .drop("spans_blocks")
    )


def _build_bucket_tiles(members: DataFrame, slice_nodes: int) -> DataFrame:
    """Replicate each bucket member to every slice pair (``low``, ``high``) that includes its slice.

    Members with the bucket's most common label fill its last slices, which are never paired with
    each other. Those slices are smaller when the other members are few and so cheap to replicate.
    """
    common_slice_size = (
        f"least(greatest(sum(n) - max(n), {slice_nodes} / 8), {slice_nodes})"
    )
    slice_counts = (
        members.groupBy("bucket", "label")
        .agg(F.expr(f"sum(ceil(n_shingles / {_SHINGLES_PER_PLACE})) AS n"))
        .groupBy("bucket")
        .agg(
            F.expr("max((n, label)).label AS common_label"),
            F.expr(f"ceil(max(n) / {common_slice_size}) AS n_common"),
            F.expr(f"ceil((sum(n) - max(n)) / {slice_nodes}) AS n_rare"),
        )
    )
    salt = F.pmod(F.xxhash64("block", "node"), F.lit(_LOTS_PER_BLOCK))
    is_common = "label = cut.common_label"
    own_slice = f"if({is_common}, cut.n_rare + pmod(draw, cut.n_common), pmod(draw, cut.n_rare))"
    paired_slices = f"sequence(0, cut.n_rare + if({is_common}, 0, cut.n_common) - 1)"
    return (
        Lookup(slice_counts, ["bucket"])
        .attach(members, ["bucket"], "cut")
        .withColumn("draw", F.xxhash64("block", salt))
        .selectExpr("*", f"{own_slice} AS own", f"explode({paired_slices}) AS other")
        .selectExpr(
            *members.columns,
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "if(own = other, node, own) AS side",
        )
    )


def _build_block_tiles(
    bucket_tiles: DataFrame, bodies: DataFrame, steps: NearDedupSteps
) -> DataFrame:
    """Build one tile per block pair, with the texts that both sketch filters match across the pair."""
    tile_keys = "bucket", "low", "high"
    candidates = per_group(
        steps.shortlist, CANDIDATE_SCHEMA, bucket_tiles.groupBy(*tile_keys)
    )
    sketches = bodies.select("node", "n_shingles", "text").mapInArrow(
        steps.widen, WIDE_SKETCH_SCHEMA
    )
    tile_assignments = candidates.withColumnRenamed("block", "tile").join(
        with_shuffle_hint(sketches), "node"
    )
    return per_group(
        steps.sift, TILE_ASSIGNMENT_SCHEMA, tile_assignments.groupBy(*tile_keys)
    ).distinct()


def _link(seats: DataFrame, bodies: DataFrame, steps: NearDedupSteps) -> DataFrame:
    return per_group(
        steps.link,
        EDGE_SCHEMA,
        seats.join(with_shuffle_hint(bodies), "node").groupBy("tile"),
    )


def _assign_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each distinct text with its group's minimum id and whether it is canonical (``leads``)."""
    with_roots = (
        nodes.select("node", "digest", "doc_id", "n_rows", "n_shingles")
        .join(with_join_hint(roots), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sort_key = nulls_last(F.col("doc_id"), F.col("digest"))
    components = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("member"), F.count("*").alias("n_nodes")
    )
    canonical = F.coalesce("first.member", sort_key)
    return (
        Lookup(components.where("n_nodes > 1"), ["root"])
        .attach(with_roots, ["root"], "first")
        .select(
            *("digest", "n_rows", "n_shingles"),
            canonical["key"].alias("component_id"),
            (canonical["digest"] == F.col("digest")).alias("leads"),
        )
    )
