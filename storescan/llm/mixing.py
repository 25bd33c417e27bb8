"""Mix sources to target weights using full epochs plus a quality-weighted sample.

Sampling follows Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir": each
document's key is an exponential variate divided by its weight, and each source's documents are
selected in key order until its word budget is reached.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from storescan.llm.columns import (
    WORD_PATTERN,
    bind,
    pack_row,
    unpack_row,
    text_or_empty,
)
from storescan.operators.relational import number_rows
from storescan.sources.scratch import MaterializationScope, materialize

# Each key bucket holds at most about 1/2,800 of a source, regardless of the document weights.
_BUCKETS_PER_LOG_UNIT = 1024
_MIN_QUALITY = 0.01

SourceWeightsFn = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> SourceWeightsFn:
    """Return a function that cycles `weights` over the sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [asc_nulls_last("source")]
        numbered = number_rows(
            sources.withColumn("corpus", lit(0)), ["corpus"], order, "place"
        )
        weight_index = (col("place") % len(weights)).cast("int")
        return numbered.select(
            "source", lit(list(map(float, weights)))[weight_index].alias("weight")
        )

    return assign_weights


def text_quality_score(text: Column) -> Column:
    """Score text from 0 to 1: the distinct-line ratio times the squared letter-and-space ratio."""
    non_letter_count = regexp_count(text, lit(r"[^a-z \p{L}\p{M}\s]"))
    letter_ratio = 1 - non_letter_count / greatest(length(text), lit(1))
    distinct_line_ratio = bind(
        split(text, "\n"), lambda lines: F.size(array_distinct(lines)) / F.size(lines)
    )
    return distinct_line_ratio * F.pow(letter_ratio, 2)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | SourceWeightsFn,
    total_share: float = 1.5,
    max_epochs: float = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `copies` and the word counts `size`, `source_size`, `target` and `taken`.

    `weights` is a DataFrame of `source` and `weight`, or a function that builds one from the
    sources. The total budget, `total_share` times the corpus word count, is split by weight. Each
    source is capped at `max_epochs` times its size, and the excess is redistributed to the others.
    A null source is treated like any other, and a source without a weight gets no budget. Each
    source ends up within half a document of its target.

    `quality` is the sampling weight and defaults to `text_quality_score`; nulls and values below
    0.01 are treated as 0.01. Sampling keys are derived from `seed`, `doc_id` and `text`, so results
    are deterministic and rows with the same values are sampled together. Null and empty texts have
    size 0 and no copies. Texts are never truncated.

    The documents are scanned twice and joined to one row per source, but never sorted. Input
    columns are preserved unless they share a name with an output column. Empty input produces
    empty output.
    """
    text = text_or_empty()
    weight = nanvl(
        (text_quality_score(text) if quality is None else quality).cast("double"),
        lit(0),
    )
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text), 12)
    exponential = -log((random_bits + 0.5) / 2.0**52)
    keyed_docs = pack_row(
        docs,
        origin=struct("source"),
        size=regexp_count(text, lit(WORD_PATTERN)).cast("bigint"),
        key=exponential / greatest(weight, lit(_MIN_QUALITY)),
    )
    with MaterializationScope() as scope:
        keys = scope.store(keyed_docs.drop("row"))
        source_sizes = scope.store(
            keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        weights_df = (
            weights(source_sizes.select("origin.source"))
            if callable(weights)
            else weights
        )
        source_weights = weights_df.groupBy(struct("source").alias("origin")).agg(
            F.sum(col("weight").cast("double")).alias("weight")
        )
        sources = scope.store(source_sizes.join(source_weights, "origin", "left"))
        budgets = _compute_source_budgets(sources, total_share, max_epochs)
        plan = materialize(
            budgets.join(_compute_cutoff_keys(keys, budgets, scope), "origin", "left")
        )

    size = col("size")
    is_sampled = coalesce(col("key") < col("cutoff"), lit(True))
    copies = when(size > 0, col("epochs") + is_sampled.cast("int")).otherwise(0)
    output_columns = {name: name for name in ("size", "source_size", "target")}
    output_columns |= {"taken": copies * size, "copies": copies}
    return unpack_row(keyed_docs.join(plan, "origin"), output_columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | SourceWeightsFn,
    quality: Column | None = None,
    **options
) -> DataFrame:
    """Return the mixed corpus, repeating each document unchanged per its `copies` in `plan_mix`."""
    quality = text_quality_score(text_or_empty()) if quality is None else quality
    input_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    packed_docs = pack_row(docs, **input_columns, quality=quality)
    plan = plan_mix(packed_docs, weights, quality=col("quality"), **options)
    return unpack_row(
        plan.select(explode(array_repeat("row", "copies")).alias("row")), {}
    )


def _compute_source_budgets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and a `remainder` of words to sample."""
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    max_words = size * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        remaining_words, uncapped_weight, num_capped = sources.agg(
            total_share * F.sum(size)
            - max_epochs * F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped
    target = least(weight * words_per_weight, max_words)
    epochs = floor(target / greatest(size, lit(1))).cast("int")
    columns = {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    return sources.withColumns(columns).drop("weight")


def _compute_cutoff_keys(
    keys: DataFrame, budgets: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Find the key of each source's first document whose midpoint exceeds the remainder.

    The prefix sum is computed over key buckets first, then over the documents in the bucket where
    the budget runs out. This avoids sorting an entire source in a single task.
    """
    words = col("words")
    bucket_offset = col("before")
    remainder = col("remainder")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("origin").orderBy("key")) - words
    )
    scaled_log_key = log(greatest("key", lit(1e-300))) * _BUCKETS_PER_LOG_UNIT
    bucketed_keys = keys.filter(col("size") > 0).withColumn(
        "range", floor(scaled_log_key)
    )
    boundary_buckets = scope.store(
        bucketed_keys.groupBy("origin", "range")
        .agg(F.sum("size").alias("words"), F.min("key").alias("key"))
        .withColumn("before", preceding_words)
        .join(budgets.select("origin", "remainder"), "origin")
        .filter(bucket_offset + words > remainder)
        .withColumn(
            "place", row_number().over(Window.partitionBy("origin").orderBy("key"))
        )
        .filter(col("place") <= 2)
    )
    cutoff_buckets = boundary_buckets.filter(col("place") == 1).select(
        "origin", "range", bucket_offset, remainder
    )
    excluded_keys = (
        bucketed_keys.join(cutoff_buckets, ["origin", "range"])
        .groupBy("origin", "key", bucket_offset, remainder)
        .agg(F.sum("size").alias("words"))
        .withColumn("middle", bucket_offset + preceding_words + words / 2)
        .filter(col("middle") > remainder)
        .select("origin", "key")
        .union(boundary_buckets.filter(col("place") == 2).select("origin", "key"))
    )
    return excluded_keys.groupBy("origin").agg(F.min("key").alias("cutoff"))
