"""Set similarity self-join that finds owners with similar item sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from storescan.operators.relational import join_lookup
from storescan.operators.tiling import (
    tiled_self_join,
    tiled_join,
    get_shuffle_partitions,
)
from storescan.sources.scratch import materialize

_SKETCH_WORDS = 4
_FLOAT_TOLERANCE = 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of owners whose item sets have a Jaccard similarity of at least `threshold`.

    Takes `owner` and `item` columns and returns `owner_a`, `owner_b` and `jaccard`. Results are
    exact at any scale. Identical sets are deduplicated for the search and expanded afterwards.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    members = materialize(members.select("owner", "item").distinct())
    owners = materialize(_with_representatives(members))
    is_representative = col("owner") == col("representative")
    distinct_sets = owners.filter(is_representative).select("owner", "size", "sketch")
    prefix_items = _select_prefix_items(
        join_lookup(members, distinct_sets, ["owner"], "inner"), threshold
    )
    verified_pairs = _verify_candidates(
        _generate_candidate_pairs(prefix_items, threshold), members, threshold
    )

    owner_mapping = owners.select("representative", "owner")
    similar_pairs = (
        verified_pairs.join(owner_mapping.toDF("small", "one"), "small")
        .repartition(get_shuffle_partitions(members), "one", "large")
        .join(owner_mapping.toDF("large", "other"), "large")
        .select(least("one", "other"), greatest("one", "other"), "jaccard")
    )
    identical_pairs = tiled_self_join(owner_mapping, "representative", "owner")
    pairs = similar_pairs.union(identical_pairs.select("a.owner", "b.owner", lit(1.0)))
    return pairs.toDF("owner_a", "owner_b", "jaccard")


def _with_representatives(members: DataFrame) -> DataFrame:
    """Return each owner's set `size`, bitmap `sketch` and the minimum owner with the same digest.

    Every item flips one bit of the sketch, so the Hamming distance between two sketches is at most
    the size of their sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter").
    """
    digest = array(*[bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)])
    bit_index = f"pmod(hash(item), {64 * _SKETCH_WORDS})"
    sketch = struct(
        *(
            expr(
                f"bit_xor(if({bit_index} div 64 = {n}, shiftleft(1L, {bit_index} % 64), 0L)) AS word_{n}"
            )
            for n in range(_SKETCH_WORDS)
        )
    )
    set_summaries = members.groupBy("owner").agg(
        count("*").alias("size"), digest.alias("digest"), sketch.alias("sketch")
    )
    representatives = set_summaries.groupBy("size", "digest").agg(
        F.min("owner").alias("representative")
    )
    return join_lookup(
        set_summaries, representatives, ["size", "digest"], "inner"
    ).drop("digest")


def _select_prefix_items(items: DataFrame, threshold: float) -> DataFrame:
    """Select each set's prefix: its rarest items, at least one of which any similar set contains.

    An item's `reach` counts the set's items that are at least as frequent, which bounds the overlap
    with another set if this is their rarest shared item. `leads` marks a shorter prefix that is
    enough to find the larger similar sets. Very frequent items therefore generate no candidates
    (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search").
    """
    item_frequencies = items.groupBy("item").agg(count("*").alias("owners"))
    shared_items = join_lookup(
        items, item_frequencies.filter(col("owners") > 1), ["item"], "inner"
    )
    # Rank items in (frequency, shard) buckets to keep window partitions small even for huge sets.
    sharded_items = shared_items.withColumn("shard", pmod(xxhash64("item"), lit(64)))
    bucket_keys = ["owner", "owners", "shard"]
    frequency_window = Window.partitionBy("owner").orderBy(desc("owners"), "shard")
    overlap_bounds = (
        sharded_items.groupBy(bucket_keys)
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
    )
    in_short_prefix = _is_at_least(
        "reach", _compute_min_overlap(2 * col("size"), threshold)
    )
    return materialize(
        join_lookup(sharded_items, overlap_bounds, bucket_keys, "inner")
        .filter(_is_at_least("reach", threshold * col("size")))
        .select(
            "item", "owner", "size", "sketch", "reach", in_short_prefix.alias("leads")
        )
    )


def _generate_candidate_pairs(prefix_items: DataFrame, threshold: float) -> DataFrame:
    """Pair `small` and `large` sets that share a prefix item with enough `reach` in both.

    Resellers that draw on one supplier's images all share prefix items, so the bitmap filter
    prunes those pairs within the join.
    """
    hamming_distance = sum(
        expr(f"bit_count(a.sketch.word_{n} ^ b.sketch.word_{n})")
        for n in range(_SKETCH_WORDS)
    )
    total_size = col("a.size") + col("b.size")
    min_overlap = _compute_min_overlap(total_size, threshold)
    is_smaller = struct("a.size", "a.owner") < struct("b.size", "b.owner")
    return (
        tiled_join(prefix_items.filter("leads"), prefix_items, "item")
        .filter(
            is_smaller
            & _is_at_least("a.reach", min_overlap)
            & _is_at_least("b.reach", min_overlap)
        )
        .filter(
            (total_size - hamming_distance) / 2 >= min_overlap * (1 - _FLOAT_TOLERANCE)
        )
        .select("a.owner", "b.owner", total_size)
        .toDF("small", "large", "sizes")
        .distinct()
    )


def _compute_min_overlap(total_size: Column, threshold: float) -> Column:
    return total_size * threshold / (1 + threshold)


def _is_at_least(count_col: str, bound: Column) -> Column:
    return col(count_col) >= bound * (1 - _FLOAT_TOLERANCE)


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by exact Jaccard, looking up the small set's items in the large set."""
    overlap = count("*")
    return (
        candidates.join(members.toDF("small", "item"), "small")
        .join(members.toDF("large", "item"), ["large", "item"], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg((overlap / (col("sizes") - overlap)).alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
