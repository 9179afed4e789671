"""Near-duplicate detection using a chosen-path similarity join over MinHash signatures.

The trees of :mod:`tillhouse.llm.kernels.chosen_path` are expanded on the cluster until a node fits in one task, and
then locally within that task. Candidate pairs are never materialized: a task returns one edge per set that it connects.

* Documents with identical shingle sets are collapsed into a single *vertex*.
* Nodes from any tree that share a minimum vertex contain mostly the same documents. They are grouped into one *cell*,
  so each text is shuffled about once rather than once per tree.
* A node that is too large for one task is first hash-partitioned into cells, which connects a large group of
  near-duplicates in linear time. If few of its vertices remain outside its largest component, they are compared with
  all the others in tiles (pairs of blocks). Otherwise the node is split again. Nothing is capped or dropped.
* Both sides of every join grow with the corpus, so nothing is broadcast.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.kernels.chosen_path import (
    CHOICES,
    MAX_LEVELS,
    TOKENS_PER_CHOICE,
    SearchConfig,
    find_connected_components,
)
from tillhouse.llm.kernels.shingles import SIGNATURE_LENGTH, ShingleSets
from tillhouse.llm.tasks import ColumnValues, annotate, map_slices, row_key, text_bytes
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import lookup, hint_shuffle_join
from tillhouse.operators.rows import get_first_per_key
from tillhouse.storage.scratch import Stage, materialize, releasing_shuffles, staging

# Maximum total text size in bytes for a node to fit in one task. A cell holds up to five such nodes.
NODE_BYTES = 8 * 1024**2

# Minimum weight of a text in bytes, which also bounds the number of vertices per node.
_MIN_WEIGHT = 1024

_SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, signature BINARY"


def _compute_sketches(docs: DataFrame, config: SearchConfig) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> ColumnValues:
        shingles = ShingleSets(texts, config.shingle_words)
        return (
            shingles.sizes,
            shingles.digests(),
            [signature.tobytes() for signature in shingles.signatures()],
        )

    weight = greatest(octet_length("text"), lit(_MIN_WEIGHT))
    return annotate(
        docs.select(row_key(), weight.alias("weight"), "text"),
        _SKETCH_SCHEMA,
        sketch_batch,
    ).drop("text")


def _build_vertices(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with the key of its first document. Null ids sort last."""
    non_empty = sketches.filter("n_shingles > 0")
    deduplicated = get_first_per_key(
        non_empty, ["digest"], [asc_nulls_last("key.id"), col("key.hash")]
    )
    return deduplicated.withColumn("vertex", monotonically_increasing_id())


def _branch(members: DataFrame, n_choices: int) -> DataFrame:
    """Assign each member to one child of its ``node`` per choice. The path hash selects each signature position."""
    choice = explode(sequence(lit(1), lit(n_choices)))
    members = members.withColumn("choice", choice).withColumn(
        "node", xxhash64("node", "choice")
    )
    for _ in range(TOKENS_PER_CHOICE):
        token = substring(
            "signature", (2 * pmod("node", lit(SIGNATURE_LENGTH)) + 1).cast("int"), 2
        )
        members = members.withColumn("node", xxhash64("node", token))
    return members.select("node", "vertex", "weight")


def _get_shared_node_members(members: DataFrame, node_bytes: int) -> DataFrame:
    """Return the members of multi-member nodes, adding the node's ``leader`` and ``is_large``, and their ``cell``."""
    nodes = members.groupBy("node").agg(
        count("*").alias("members"),
        F.min("vertex").alias("leader"),
        F.sum("weight").alias("load"),
    )
    nodes = nodes.filter("members > 1").withColumn("is_large", col("load") > node_bytes)
    leader_window = Window.partitionBy("leader", "is_large")
    cell_columns = {
        "place": floor(
            F.sum("load").over(leader_window.orderBy("node")) / (4 * node_bytes)
        ),
        "places": ceil(F.sum("load").over(leader_window) / (4 * node_bytes)),
    }
    joined = lookup(members, hint_shuffle_join(nodes.withColumns(cell_columns)), "node")
    bucket = when(
        col("is_large"), pmod(xxhash64("vertex", "leader"), "places")
    ).otherwise(col("place"))
    return joined.select(
        *members.columns,
        "leader",
        "is_large",
        xxhash64("leader", "is_large", bucket).alias("cell"),
    )


def _with_component_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the smallest vertex known to be connected to each ``vertex``."""
    return lookup(rows, hint_shuffle_join(roots), "vertex", how="left").withColumn(
        "root", coalesce("root", "vertex")
    )


def _filter_multi_component_nodes(members: DataFrame) -> DataFrame:
    """Return the members of nodes that span multiple components.

    Adds ``host``, the root of the node's largest component by weight, and ``outside``, the total weight of the others.
    """
    components = members.groupBy("node", "root").agg(F.sum("weight").alias("load"))
    host_root = F.max(struct("load", "root"))["root"]
    nodes = components.groupBy("node").agg(
        host_root.alias("host"), (F.sum("load") - F.max("load")).alias("outside")
    )
    return lookup(members, hint_shuffle_join(nodes.filter("outside > 0")), "node")


def _tiles(members: DataFrame, node_bytes: int) -> DataFrame:
    """Assign cells so that each vertex outside the ``host`` component is compared with every other member.

    Blocks within the host component are never paired with each other.
    """
    is_outside_host = col("root") != col("host")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / node_bytes)

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("vertex"), n_blocks)

    members = members.select("host", "vertex", "root", "weight").distinct()
    counts = members.groupBy("host").agg(
        count_blocks(is_outside_host).alias("outer"),
        count_blocks(~is_outside_host).alias("inner"),
    )
    n_outer, n_inner = col("outer"), col("inner")
    block = when(is_outside_host, hash_to_block(n_outer)).otherwise(
        n_outer + hash_to_block(n_inner)
    )
    partner_blocks = sequence(
        lit(0), when(is_outside_host, n_outer + n_inner).otherwise(n_outer) - 1
    )
    assigned = lookup(members, hint_shuffle_join(counts), "host").withColumn(
        "own", block
    )
    block_pairs = assigned.withColumn("partner", explode(partner_blocks))
    cell = xxhash64("host", least("own", "partner"), greatest("own", "partner"))
    return block_pairs.filter("own != partner").select(cell.alias("cell"), "vertex")


def _link_within_cells(
    cells: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return (``vertex``, ``root``) edges for the connected components found within each ``cell``."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = ShingleSets(batch["text"].to_pylist(), config.shingle_words)
            yield from zip(
                batch["cell"].to_pylist(),
                batch["vertex"].to_pylist(),
                sets.sets(),
                sets.signatures(),
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, cell_members in groupby(iter_members(batches), itemgetter(0)):
            _, vertices, sets, signatures = zip(*cell_members)
            components = find_connected_components(
                sets, np.array(signatures), config
            ).tolist()
            yield from (
                (vertices[i], vertices[root_idx])
                for i, root_idx in enumerate(components)
                if i != root_idx
            )

    def iter_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, 10_000)):
            yield np.array(edge_batch).T

    partitioned = (
        lookup(cells, hint_shuffle_join(texts), "vertex")
        .repartition("cell")
        .sortWithinPartitions("cell", "vertex")
    )
    return map_slices(partitioned, "vertex BIGINT, root BIGINT", iter_edge_batches)


def _find_component_roots(
    docs: DataFrame,
    vertices: DataFrame,
    config: SearchConfig,
    node_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Map each non-root ``vertex`` to its ``root``, the smallest vertex in its connected component."""

    def merge_components(known_roots: DataFrame, cells: DataFrame) -> DataFrame:
        edges = known_roots.unionByName(_link_within_cells(cells, texts, config))
        return connected_components(edges, "vertex", "root").toDF("vertex", "root")

    def expand_level(parents: DataFrame, n_choices: int) -> DataFrame:
        return stage(_get_shared_node_members(_branch(parents, n_choices), node_bytes))

    members = expand_level(vertices.withColumn("node", lit(0)), config.trees * CHOICES)
    candidate_vertices = hint_shuffle_join(members.select("vertex").distinct())
    candidate_keys = hint_shuffle_join(
        vertices.select("key", "vertex").join(candidate_vertices, "vertex")
    )
    texts = stage(
        docs.select(row_key(), text_bytes())
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
        .drop("key")
    )
    roots = create_empty_df(docs.sparkSession, "vertex BIGINT, root BIGINT")
    for level in range(1, MAX_LEVELS + 1):
        with_leaders = members.select(
            "cell", explode(array("vertex", "leader")).alias("vertex")
        )
        roots = merge_components(roots, with_leaders.distinct())
        oversized = members.filter("is_large")
        if oversized.isEmpty():
            break
        unresolved = stage(
            _filter_multi_component_nodes(_with_component_root(oversized, roots))
        )
        should_tile = (col("outside") <= node_bytes) | lit(level == MAX_LEVELS)
        if not unresolved.filter(should_tile).isEmpty():
            roots = merge_components(
                roots, _tiles(unresolved.filter(should_tile), node_bytes)
            )
        if unresolved.filter(~should_tile).isEmpty():
            break
        signatures = hint_shuffle_join(vertices.select("vertex", "signature"))
        members = expand_level(
            lookup(unresolved.filter(~should_tile), signatures, "vertex"), CHOICES
        )
    return roots


def _assign_canonical_docs(
    docs: DataFrame, config: SearchConfig, node_bytes: int
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and ``keeper``, the key of its group's canonical document."""
    spark = docs.sparkSession
    with staging(spark) as stage, releasing_shuffles(spark):
        sketches = stage(_compute_sketches(docs, config))
        vertices = stage(_build_vertices(sketches))
        roots = _find_component_roots(docs, vertices, config, node_bytes, stage)
        with_roots = _with_component_root(
            vertices.select("vertex", "digest", "key"), roots
        )
        canonical_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
        canonical_by_root = with_roots.groupBy("root").agg(
            canonical_key.alias("keeper")
        )
        canonical_by_digest = lookup(
            with_roots, hint_shuffle_join(canonical_by_root), "root"
        ).select("digest", "keeper")
        assigned = lookup(
            sketches, hint_shuffle_join(canonical_by_digest), "digest", how="left"
        )
        return materialize(
            assigned.select(
                "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SearchConfig = SearchConfig(), node_bytes: int = NODE_BYTES
) -> DataFrame:
    """Group documents into connected components of near-duplicate texts.

    Texts are compared as sets of word shingles, after splitting on ASCII whitespace and lowercasing A-Z. Every edge is
    verified against the full sets. Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    A text that is null or has no words matches nothing. Rows that share an id are each evaluated on their own text,
    and duplicate rows get identical results. ``component_id`` is null only if the group has no non-null id. Other
    columns are ignored. Empty input produces empty output.
    """
    doc_id = col("key.id")
    component_id = col("keeper.id")
    return _assign_canonical_docs(docs, config, node_bytes).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig(), node_bytes: int = NODE_BYTES
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per group from :func:`find_near_duplicate_groups`.

    Ties are broken by text hash and then by the other columns. Rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _assign_canonical_docs(docs, config, node_bytes)
        .filter("key = keeper")
        .select("key")
        .distinct()
    )
    rows = docs.select(row_key(), struct("*").alias("row"))
    deduplicated = get_first_per_key(
        rows, ["key"], [to_json(col("row").dropFields("text"))]
    )
    return deduplicated.join(hint_shuffle_join(canonical_keys), "key").select("row.*")
