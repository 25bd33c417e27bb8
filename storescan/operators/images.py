"""Find products and stores with identical or near-duplicate images by perceptual hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_distinct,
    isnotnull,
    lit,
    lower,
    lpad,
    shiftleft,
    substring,
    when,
)

from storescan.operators.hamming import HammingSearch
from storescan.operators.relational import join_lookup, prefilter_by_keys
from storescan.operators.set_similarity import find_similar_sets
from storescan.operators.tiling import tiled_self_join, tiled_join
from storescan.sources.scratch import materialize

MAX_HAMMING_DISTANCE = 6
CATALOG_SIMILARITY_THRESHOLD = 0.5


def _get_latest_hashed_images(images: DataFrame) -> DataFrame:
    """Return the hashed images of the latest snapshot date, collected first to prune the scan."""
    latest_date = images.agg(F.max("snapshot_date")).first()[0]
    hashed_images = images.filter(
        (col("snapshot_date") == lit(latest_date)) & isnotnull("phash")
    )
    return hashed_images.select(
        "phash", "domain", "product_handle", "product_title", "image_url"
    )


def similar_products(images: DataFrame, domain: str = "", phash: str = "") -> DataFrame:
    """Return cross-domain product pairs that share an image hash on the latest snapshot date.

    The output is quadratic in the number of stores that share a hash; `find_shared_images` gives
    the same information in one row per image. Pass `domain` or `phash` to generate only its pairs.
    """
    latest_images = _get_latest_hashed_images(images)
    if phash:
        latest_images = latest_images.filter(col("phash") == phash)
    pairs = (
        _build_pairs_for_domain(latest_images, domain)
        if domain
        else tiled_self_join(latest_images, "phash", "domain")
    )
    return pairs.select(
        col("a.domain").alias("domain_a"),
        col("a.product_handle").alias("product_a"),
        col("a.product_title").alias("title_a"),
        col("b.domain").alias("domain_b"),
        col("b.product_handle").alias("product_b"),
        col("b.product_title").alias("title_b"),
        col("a.image_url").alias("image_a"),
        col("b.image_url").alias("image_b"),
        col("a.phash").alias("phash"),
    )


def _build_pairs_for_domain(latest_images: DataFrame, domain: str) -> DataFrame:
    domain_images = materialize(latest_images.filter(col("domain") == domain))
    other_images = prefilter_by_keys(
        latest_images.filter(col("domain") != domain), domain_images, "phash"
    )
    a, b = col("a"), col("b")
    is_ordered = a.domain < b.domain
    return tiled_join(domain_images, other_images, "phash").select(
        when(is_ordered, a).otherwise(b).alias("a"),
        when(is_ordered, b).otherwise(a).alias("b"),
    )


def find_shared_images(images: DataFrame) -> DataFrame:
    """Return the latest date's images whose hash spans domains, with its domain and image counts."""
    latest_images = _get_latest_hashed_images(images)
    hash_counts = latest_images.groupBy("phash").agg(
        count_distinct("domain").alias("domains"), count("*").alias("images")
    )
    return join_lookup(
        latest_images, hash_counts.filter(col("domains") > 1), ["phash"], "inner"
    )


def compute_image_overlap(images: DataFrame) -> DataFrame:
    """Compute hash counts and Jaccard similarity for domain pairs sharing a hash on the latest date."""
    hashes = materialize(
        _get_latest_hashed_images(images).select("phash", "domain").distinct()
    )
    hash_counts = hashes.groupBy("domain").count()
    overlap = (
        tiled_self_join(hashes, "phash", "domain")
        .groupBy(col("a.domain").alias("domain_a"), col("b.domain").alias("domain_b"))
        .agg(count("*").alias("shared_hashes"))
    )
    for side in "ab":
        join_key = f"domain_{side}"
        overlap = join_lookup(
            overlap, hash_counts.toDF(join_key, f"hashes_{side}"), [join_key], "inner"
        )
    shared_count = col("shared_hashes")
    jaccard = shared_count / (col("hashes_a") + col("hashes_b") - shared_count)
    return overlap.select(
        "domain_a",
        "domain_b",
        shared_count,
        "hashes_a",
        "hashes_b",
        jaccard.alias("jaccard"),
    )


def _parse_valid_hashes(images: DataFrame) -> DataFrame:
    """Parse well-formed hashes into distinct `bits` and `store_id` pairs across all dates."""
    high, low = (
        conv(substring("phash", start, 8), 16, 10).cast("bigint") for start in (1, 9)
    )
    bits = shiftleft(high, 32).bitwiseOR(low)
    valid_images = images.filter(col("phash").rlike(r"^[0-9a-fA-F]{16}\z"))
    return valid_images.select(bits.alias("bits"), "store_id").distinct()


def _to_hex(column_name: str) -> Column:
    return lower(lpad(F.hex(column_name), 16, "0"))


def find_near_duplicates(
    images: DataFrame, distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return hash pairs that share a 16-bit prefix and differ in at most `distance` bits."""
    store_counts = materialize(_parse_valid_hashes(images).groupBy("bits").count())
    pairs = HammingSearch(distance).pairs(store_counts)
    for side in "ab":
        pairs = pairs.join(store_counts.toDF(side, f"stores_{side}"), side)
    phash_columns = [_to_hex(side).alias(f"phash_{side}") for side in "ab"]
    return pairs.select(*phash_columns, "distance", "stores_a", "stores_b")


def cluster_images(
    images: DataFrame, distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Assign each valid hash to a cluster: its connected component in the near-duplicate graph."""
    store_hashes = materialize(_parse_valid_hashes(images))
    hashes = store_hashes.select("bits").distinct()
    components = (
        HammingSearch(distance).families(hashes).toDF("bits", "cluster", "size")
    )

    def with_cluster(df: DataFrame) -> DataFrame:
        return join_lookup(df, components, ["bits"]).withColumn(
            "cluster", coalesce("cluster", "bits")
        )

    store_counts = (
        with_cluster(store_hashes)
        .groupBy("cluster")
        .agg(count_distinct("store_id").alias("stores"))
    )
    return join_lookup(with_cluster(hashes), store_counts, ["cluster"], "inner").select(
        _to_hex("bits").alias("phash"),
        _to_hex("cluster").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_hashes"),
        col("stores").alias("cluster_stores"),
    )


def find_stores_with_similar_images(
    images: DataFrame, threshold: float = CATALOG_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return store pairs whose hash sets, across all dates, meet the Jaccard `threshold`."""
    hashed_images = images.filter(isnotnull("phash"))
    set_members = hashed_images.select(
        col("store_id").alias("owner"), lower("phash").alias("item")
    )
    return find_similar_sets(set_members, threshold).toDF(
        "store_a", "store_b", "jaccard"
    )
