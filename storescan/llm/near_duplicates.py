"""Cluster near-duplicate documents using MinHash signatures and exact Jaccard verification."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
    to_json,
)

from storescan.llm.batches import mix_hashes
from storescan.llm.columns import content_digest, pack_row, unpack_row, text_or_empty
from storescan.llm.crowds import PrefixFilterIndex, with_component_id
from storescan.llm.signature_join import (
    CHUNKS,
    SIGNATURE_LENGTH,
    hamming_join,
    pack_chunks,
)
from storescan.operators.graphs import assign_component_leaders, connected_components
from storescan.operators.relational import first_per_key, join_lookup
from storescan.sources.scratch import MaterializationScope, materialize

MIN_SIMILARITY_PERCENT = 80

_MINHASH_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", n) | 1 for n in range(SIGNATURE_LENGTH)], np.uint32
)
_SHINGLE_BATCH_SIZE = 2048


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `kept_digest` for each row.

    A text's shingles are its distinct n-grams of `shingle_words` words after ASCII lowercasing; a
    shorter text forms a single shingle. Two texts are linked if their Jaccard similarity is at
    least `percent` percent. Each connected component is identified by its minimum ID, and rows with
    that ID are marked `kept`.

    Every pair within the signature Hamming distance threshold is a candidate, and every link is
    verified on the full shingle sets. The false negative rate is 1 in 8,700 at exactly 80%
    similarity and 1 in 30 million at 85%. Lower values of `percent` would miss more pairs and raise
    ValueError. Texts in oversized signature buckets are matched by prefix filtering on their
    shingle sets instead, which has no false negatives.

    Null, empty and blank texts have no shingles and are never linked. Rows that share an ID are
    still compared by their own texts. A component's ID is null only if it has no non-null IDs. If
    several texts share the kept ID, `kept_digest` identifies the one to keep. Texts are never
    truncated. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    if not MIN_SIMILARITY_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {MIN_SIMILARITY_PERCENT} to 100")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        "doc_id", content_digest(text_bytes).alias("digest"), text_bytes.alias("data")
    )
    sketched_texts = texts.withColumn(
        "sketch", _minhash_column(col("data"), shingle_words)
    )
    sketches = materialize(sketched_texts.select("doc_id", "digest", "sketch.*"))
    with MaterializationScope() as scope:
        nodes = scope.store(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("digest", "signature")
            .agg(F.min("doc_id").alias("least_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        distinct_texts = texts.groupBy("digest").agg(any_value("data").alias("data"))
        components = _find_components(
            nodes, distinct_texts, shingle_words, percent, scope
        )
        scope.keep(nodes)
    # Exact duplicates form a component even when they are not linked to any other text.
    exact_duplicates = nodes.filter(col("copies") > 1).select("digest", _node_label())
    memberships = components.select("node.digest", "component").union(exact_duplicates)
    component_by_digest = memberships.groupBy("digest").agg(
        F.min("component").alias("component")
    )
    component_id = coalesce("component.least_id", "doc_id")
    return join_lookup(sketches, component_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        coalesce("component.digest", "digest").alias("kept_digest"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` component, even if rows are repeated."""
    dedup_key = struct("doc_id", content_digest(text_or_empty()).alias("digest"))
    components = find_near_duplicates(docs, shingle_words, percent)
    kept_key = struct("doc_id", col("kept_digest").alias("digest"))
    keys_to_keep = (
        components.filter("kept").select(kept_key.alias("identity")).distinct()
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    unique_rows = first_per_key(
        pack_row(docs, identity=dedup_key), ["identity"], [tiebreaker]
    )
    return unpack_row(unique_rows.join(keys_to_keep, "identity", "left_semi"), {})


def shingle_set(text_bytes: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct word shingles, using ASCII rules for case and whitespace."""
    words = text_bytes.lower().split()
    return set(
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
    )


def hash_shingles(text_bytes: bytes, shingle_words: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle in the text's `shingle_set`."""
    words = text_bytes.lower().split()
    shingles = word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for offset in range(1, min(shingle_words, len(words))):
        shingles = mix_hashes(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(mix_hashes(shingles))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def compute_minhash(text_bytes: bytes, shingle_words: int) -> tuple[int, np.ndarray]:
    """Return the text's distinct shingle count and MinHash signature."""
    shingles = hash_shingles(text_bytes, shingle_words)
    odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        permuted = (
            _MINHASH_MULTIPLIERS[:, None]
            * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(1), out=min_hashes)
    return len(shingles), min_hashes >> 1


def _node_label() -> Column:
    """Build a label that sorts by minimum ID, nulls last. A component takes its smallest label."""
    return struct(isnull("least_id").alias("nameless"), "least_id", "digest", "node")


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    scope: MaterializationScope,
) -> DataFrame:
    """Find connected components in two passes.

    The first pass verifies one likely pair per node. The second verifies all candidate pairs whose
    nodes are still in different components.
    """
    candidate_pairs, skewed_nodes = hamming_join(nodes, scope)
    candidate_nodes = (
        candidate_pairs.select(explode(array("a", "b")).alias("node"))
        .union(skewed_nodes)
        .distinct()
    )
    candidate_texts = texts.join(nodes.join(candidate_nodes, "node"), "digest")
    node_texts = scope.store(
        candidate_texts.select("node", _node_label().alias("label"), "data")
    )
    hashed = node_texts.join(skewed_nodes, "node").withColumn(
        "hashes", _shingle_hashes_column(col("data"), shingle_words)
    )
    shingles = hashed.selectExpr(
        "node", "bigint(size(hashes)) size", "explode_outer(hashes) shingle"
    )
    prefix_index = PrefixFilterIndex(shingles, percent, scope)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = join_lookup(
                pairs,
                node_texts.toDF(side, f"{side}_label", f"{side}_data"),
                [side],
                "inner",
            )
        verified = pairs.filter(
            _is_similar(col("a_data"), col("b_data"), shingle_words, percent)
        )
        return verified.select("a_label", "b_label").toDF("a", "b")

    seed_pairs = (
        candidate_pairs.groupBy("b")
        .agg(F.min("a").alias("a"))
        .unionByName(prefix_index.pairs_with_leaders())
    )
    leader_edges = assign_component_leaders(verify_pairs(seed_pairs))
    components = leader_edges.select("node.node", col("leader.node").alias("component"))
    for side in "ab":
        candidate_pairs = with_component_id(
            candidate_pairs, components, side, f"{side}_class"
        )
    cross_pairs = (
        candidate_pairs.filter("a_class != b_class")
        .select("a", "b")
        .union(prefix_index.pairs_across(components))
    )
    return connected_components(verify_pairs(cross_pairs).union(leader_edges))


def _shingle_hashes_column(text_bytes: Column, shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def hash_shingles_udf(texts: pa.Array) -> pa.Array:
        shingle_hashes = [
            hash_shingles(text.as_py(), shingle_words).view(np.int64) for text in texts
        ]
        return pa.array(shingle_hashes, pa.list_(pa.int64()))

    return hash_shingles_udf(text_bytes)


def _minhash_column(text_bytes: Column, shingle_words: int) -> Column:
    @arrow_udf("n_shingles long, signature array<long>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        counts, hashes = zip(
            *(compute_minhash(text.as_py(), shingle_words) for text in texts),
            strict=True,
        )
        offsets = np.arange(len(texts) + 1) * CHUNKS
        signatures = pa.ListArray.from_arrays(
            offsets, pack_chunks(np.array(hashes)).ravel()
        )
        return pa.StructArray.from_arrays(
            [counts, signatures], ["n_shingles", "signature"]
        )

    return minhash_udf(text_bytes)


def _is_similar(
    left: Column, right: Column, shingle_words: int, percent: int
) -> Column:
    def meets_jaccard_threshold(left: pa.Scalar, right: pa.Scalar) -> bool:
        a = shingle_set(left.as_py(), shingle_words)
        b = shingle_set(right.as_py(), shingle_words)
        intersection_size = len(a & b)
        return 100 * intersection_size >= percent * (
            len(a) + len(b) - intersection_size
        )

    @arrow_udf("boolean")
    def is_similar_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(meets_jaccard_threshold, left_texts, right_texts)), pa.bool_()
        )

    return is_similar_udf(left, right)
