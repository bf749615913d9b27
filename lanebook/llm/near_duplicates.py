"""Near-duplicate clustering: Order MinHash finds candidate pairs and banded alignment verifies them.

Texts whose sketches match in a band share an LSH bucket. A bucket may hold a third of the corpus,
so its pairs are never enumerated. Instead:

1. Texts with identical word sequences are deduplicated into one node.
2. Each bucket gets two leaders: its shortest text, which best represents the shared content, and
   one sampled by hash, which likely belongs to its largest cluster. Each node is aligned with its
   most frequent leader of each type. Two alignments per node connect almost every cluster of near
   duplicates, regardless of size.
3. The clusters can now only change through pairs that share a bucket but are in *different*
   clusters after step 2. Only those are compared, so leader selection affects performance only.

Boilerplate skews unrelated texts into a few large buckets. Step 3 processes these in tiles, using
a word-overlap prefilter with no false negatives to skip most alignments.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lanebook.llm.alignment import FLOAT_TOLERANCE, max_allowed_edits, edit_distance
from lanebook.llm.corpus import join_findings, doc_key, columns_with_replacements
from lanebook.llm.crowds import link_large_buckets
from lanebook.llm.order_minhash import OrderMinHash, hash_word_sequences
from lanebook.llm.sieve import sparse_join
from lanebook.llm.tokens import text_udf
from lanebook.operators.graphs import connected_components_from_edges
from lanebook.operators.joins import (
    broadcast_if_small,
    make_hot_key_finder,
    lookup_join,
    salted_join,
)
from lanebook.operators.ordering import number_rows
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise

_TILE_NODES = 512


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for near-duplicate matching.

    Two texts match if their edit similarity, 1 - word edit distance / longer text's word count, is
    at least ``similarity``. A matching pair is always connected if it shares a bucket of any size.
    With the default sketch, the probability of sharing no bucket is about 1 in 600 at a shingle
    Jaccard similarity of 0.5, and about 1 in 4 at 0.3.

    Buckets with more than ``crowd`` texts are compared in tiles, which only affects performance.
    """

    similarity: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    crowd: int = 16


def find_duplicate_clusters(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Assign each input row to a cluster, a connected component of the near-duplicate graph.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` (row count),
    ``is_representative`` (whether this is the document with that id) and the document key ``doc``.

    Case and ASCII punctuation are ignored. Texts shorter than a shingle must have identical words
    to match, texts without words must be equal, and null is treated as empty. Null ids sort first,
    and ties on id are broken by text digest. Duplicate rows get the same result.
    """
    sketch = matching.sketch.sketch("text").alias("sketch")
    sketches = materialise(docs.select(doc_key(), sketch).select("doc", "sketch.*"))
    unique_sketches = sketches.groupBy("fingerprint").agg(
        F.min("doc").alias("doc"),
        count("*").alias("n_rows"),
        *(F.first(name).alias(name) for name in ("n_words", "bands")),
    )
    nodes = number_rows(unique_sketches, "node", ["n_words", "doc", "fingerprint"])

    labelled_nodes = nodes.join(
        broadcast_if_small(_find_components(nodes, docs, matching)), "node", "left"
    )
    duplicates = labelled_nodes.filter(
        col("component").isNotNull() | (col("n_rows") > 1)
    )
    component = coalesce("component", "node").alias("component")
    duplicates = materialise(
        duplicates.select("fingerprint", "doc", "n_rows", component)
    )
    clusters = duplicates.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("n_rows").alias("class_size")
    )
    cluster_lookup = lookup_join(
        duplicates.select("fingerprint", "component"), clusters, ["component"]
    )
    members = lookup_join(
        sketches.select("doc", "fingerprint"), cluster_lookup, ["fingerprint"], "left"
    )
    representative = coalesce("first", "doc")
    return members.select(
        col("doc.id").alias("doc_id"),
        representative["id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (representative == col("doc")).alias("is_representative"),
        "doc",
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from ``find_duplicate_clusters``, with all its columns.

    The representative's row is kept. If that row is duplicated, an arbitrary copy is chosen.
    """
    duplicates = find_duplicate_clusters(docs, matching).filter(col("class_size") > 1)
    row_counts = duplicates.groupBy("doc", "is_representative").agg(
        count("*").alias("n_rows")
    )
    keys_to_drop = materialise(
        row_counts.filter(~col("is_representative") | (col("n_rows") > 1))
    )
    unique_docs, _ = join_findings(docs, keys_to_drop.select("doc"), "left_anti")
    repeated_representatives = keys_to_drop.filter("is_representative").select("doc")
    if repeated_representatives.isEmpty():
        return unique_docs
    representative_docs, _ = join_findings(docs, repeated_representatives, "left_semi")
    return unique_docs.union(
        representative_docs.dropDuplicates(["doc_id", "text"]).select(
            columns_with_replacements(docs)
        )
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return (``node``, ``component``) for every node that has a near duplicate."""
    members = materialise(_find_shared_buckets(nodes))
    texts, leader_pairs = run_concurrently(
        docs.sparkSession,
        lambda: materialise(_lookup_texts(members, docs)),
        lambda: materialise(_leader_pairs(members, matching)),
    )
    components = connected_components_from_edges(
        _filter_similar_pairs(leader_pairs, texts, matching.similarity)
    )
    cross_edges = _find_cross_component_links(members, components, texts, matching)
    return (
        components
        if cross_edges.isEmpty()
        else connected_components_from_edges(cross_edges.union(components))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, with its shared ``buckets`` sorted by ascending size.

    Nearly all buckets are singletons, so the only shuffle over all buckets carries just counts.
    """
    entries = nodes.select("node", "doc", "n_words", explode("bands").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    shared_entries = materialise(
        sparse_join(entries, materialise(bucket_sizes), ["bucket"], salt_by="node")
    )

    def select_leader(sort_key: Column) -> Column:
        return struct(
            *(min_by(name, sort_key).alias(name) for name in ("node", "n_words"))
        )

    # Node ids are ordered by word count, so the smallest id is the shortest text.
    leaders = array(select_leader(col("node")), select_leader(xxhash64("node"))).alias(
        "leaders"
    )
    with_leaders = salted_join(
        shared_entries,
        shared_entries.groupBy("bucket").agg(leaders),
        ["bucket"],
        salt_by=["node"],
    )
    buckets = sort_array(collect_list(struct("size", "bucket", "leaders")))
    return with_leaders.groupBy("node", "doc", "n_words").agg(buckets.alias("buckets"))


def _lookup_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    joined, findings = join_findings(
        docs.select("doc_id", "text"), members.select("doc", "node")
    )
    return joined.select(findings["node"].alias("node"), "text").dropDuplicates(
        ["node"]
    )


def _passes_length_filter(first: Column, second: Column, similarity: float) -> Column:
    return least(first, second) >= (similarity - FLOAT_TOLERANCE) * greatest(
        first, second
    )


def _leader_pairs(members: DataFrame, matching: MatchConfig) -> DataFrame:
    node, leader = col("node"), col("leader")

    def is_candidate(other: Column) -> Column:
        has_similar_length = _passes_length_filter(
            col("n_words"), other["n_words"], matching.similarity
        )
        return has_similar_length & (other["node"] != node)

    def get_candidate_leaders(leader_type: int) -> Column:
        leaders = transform(
            "buckets.leaders", lambda bucket_leaders: bucket_leaders[leader_type]
        )
        return F.filter(leaders, is_candidate)["node"]

    def frequency_sort_key(candidate: Column) -> Column:
        return struct(size(array_remove("met", candidate)), candidate.alias("node"))

    candidates = members.select(
        node,
        explode(array(get_candidate_leaders(0), get_candidate_leaders(1))).alias("met"),
    )
    most_frequent_leader = array_min(
        transform(array_distinct("met"), frequency_sort_key)
    )["node"]
    pairs = candidates.filter(size("met") > 0).select(
        node, most_frequent_leader.alias("leader")
    )
    return (
        pairs.select(least(node, leader), greatest(node, leader))
        .toDF("a", "b")
        .distinct()
    )


def _find_cross_component_links(
    members: DataFrame, components: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return edges between near duplicates that share a bucket but are in different ``components``.

    Each pair is compared once, in its smallest shared bucket.
    """
    entries = _explode_buckets(members, components, matching)
    component_sizes = entries.groupBy("bucket", "component").agg(count("*").alias("n"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("component", "n").alias("largest"), count("*").alias("n_components")
    )
    candidate_buckets = materialise(
        bucket_stats.filter(col("n_components") > 1).drop("n_components")
    )
    candidates = materialise(
        sparse_join(entries, candidate_buckets, ["bucket"], salt_by="node")
    )
    small_buckets = candidates.filter(~col("crowded"))
    large_buckets = candidates.filter("crowded")

    self_joined = small_buckets.alias("a").join(small_buckets.alias("b"), "bucket")
    pairs = self_joined.filter(
        (col("a.component") < col("b.component"))
        & _passes_length_filter(col("a.n_words"), col("b.n_words"), matching.similarity)
        & ~arrays_overlap("a.earlier", "b.earlier")
    ).select(col("a.node").alias("a"), col("b.node").alias("b"))
    edges = _filter_similar_pairs(materialise(pairs), texts, matching.similarity)
    if large_buckets.isEmpty():
        return edges
    return edges.union(
        link_large_buckets(large_buckets, texts, matching.similarity, _TILE_NODES)
    )


def _explode_buckets(
    members: DataFrame, components: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per node and shared bucket, with the node's smaller buckets in ``earlier``."""
    labelled_nodes = members.join(
        broadcast_if_small(components), "node", "left"
    ).select(
        "node", "n_words", coalesce("component", "node").alias("component"), "buckets"
    )
    entries = labelled_nodes.select("*", posexplode("buckets").alias("place", "entry"))
    return entries.select(
        *("node", "n_words", "component", "entry.bucket"),
        (col("entry.size") > matching.crowd).alias("crowded"),
        F.slice("buckets.bucket", 1, col("place")).alias("earlier"),
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return the pairs whose full texts meet the ``similarity`` threshold."""
    if pairs.isEmpty():
        return pairs
    pairs_with_text = pairs
    for side, other_side in ("ab", "ba"):
        hot_key_finder = make_hot_key_finder(pairs, [side])
        side_texts = texts.toDF(side, f"text_{side}")
        pairs_with_text = salted_join(
            pairs_with_text,
            side_texts,
            [side],
            salt_by=[other_side],
            hot_keys=hot_key_finder,
        )
    similarity_udf = text_udf(partial(_are_similar, similarity), "similar boolean")
    return materialise(
        pairs_with_text.filter(similarity_udf("text_a", "text_b")["similar"]).select(
            "a", "b"
        )
    )


def _are_similar(
    similarity: float, firsts: list[bytes], seconds: list[bytes]
) -> list[list[bool]]:
    unique_texts = list({*firsts, *seconds})
    word_hashes = dict(zip(unique_texts, hash_word_sequences(unique_texts)))
    results = []
    for first, second in zip(
        map(word_hashes.get, firsts), map(word_hashes.get, seconds)
    ):
        max_edits = int(max_allowed_edits(max(len(first), len(second)), similarity))
        results.append(edit_distance(first, second, max_edits) is not None)
    return [results]
