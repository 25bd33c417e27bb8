"""Exact Hamming distance search over 64-bit values that share a prefix bucket."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from storescan.operators.graphs import connected_components
from storescan.operators.relational import join_lookup
from storescan.operators.tiling import tiled_self_join, get_shuffle_partitions
from storescan.sources.scratch import materialize

BUCKET_BITS = 16
SUFFIX_BITS = 64 - BUCKET_BITS

_ROWS_PER_CHAIN = 100_000


@cache
def covering_masks(bits: Sequence[int], distance: int) -> list[int]:
    """Build masks over `bits` such that any `distance` bits are all excluded by at least one mask.

    Each bit gets a label of `distance` + 1 bits, and each non-zero selector keeps the bits whose
    label has odd parity under it, about half of them. For any `distance` labels, some selector
    gives all of them even parity, so two values within that distance are equal under its mask
    (Pagh, "CoveringLSH").
    """
    selectors = range(1, 2 ** (distance + 1))

    def parity(label: int, selector: int) -> int:
        return (label & selector).bit_count() % 2

    masks = dict.fromkeys(selectors, 0)
    for bit in bits:
        # Any labeling is correct; this greedy choice favors the least selective masks so far.
        collision_rates = {
            selector: 0.5 ** mask.bit_count() for selector, mask in masks.items()
        }
        gains = {
            label: sum(
                collision_rates[selector]
                for selector in selectors
                if parity(label, selector)
            )
            for label in selectors
        }
        label = max(gains, key=gains.get)
        for selector in selectors:
            masks[selector] |= parity(label, selector) << bit
    return list(masks.values())


def build_half_masks(distance: int) -> list[int]:
    """Build fewer but less selective covering masks, each over one half of the suffix bits.

    One half holds at most half of the differing bits, and a smaller distance needs fewer masks.
    """
    low_distance = distance // 2
    split_bit = SUFFIX_BITS * (low_distance + 1) // (distance + 1)
    high_masks = covering_masks(
        range(split_bit, SUFFIX_BITS), distance - low_distance - 1
    )
    return covering_masks(range(split_bit), low_distance) + high_masks


@dataclass(frozen=True)
class HammingSearch:
    """Finds distinct `bits` values with the same 16-bit prefix and at most `distance` differing bits.

    Values are compared only within cells, which act as blocking keys. A small bucket is a single
    cell. A larger one has a cell per mask and masked value, and matching values share at least one.
    At distance 6, 22 masks prune all but 1 in 400 of the non-matching comparisons, and for large
    buckets 127 masks prune all but 1 in 60,000. Only a large group of near duplicates skews a cell.
    """

    distance: int
    small_bucket: int = 256
    large_bucket: int = 1_000_000
    crowded_cell: int = 256

    def pairs(self, values: DataFrame) -> DataFrame:
        """Return the matching pairs `a` < `b` with their Hamming `distance`."""
        pairs, skewed_rows = self._compare_uncrowded(values)
        if skewed_rows is not None:
            candidates = tiled_self_join(
                skewed_rows.select("cell", "bits"), "cell", "bits"
            )
            matches = candidates.filter(self._close("a.bits", "b.bits"))
            pairs = pairs.union(matches.select("a.bits", "b.bits"))
        return pairs.distinct().withColumn(
            "distance", bit_count(_xor("a", "b")).cast("bigint")
        )

    def families(self, values: DataFrame) -> DataFrame:
        """Return the `connected_components` of matches without listing all pairs in skewed cells.

        Linking each value in a skewed cell to the next in sort order, if they match, connects most
        of a component at linear cost. Only values that are still unconnected are then compared.
        """
        edges, skewed_rows = self._compare_uncrowded(values)
        if skewed_rows is None:
            return connected_components(edges)
        salt = pmod(xxhash64("bits"), ceil(col("count") / _ROWS_PER_CHAIN))
        next_bits = lead("bits").over(Window.partitionBy("cell", salt).orderBy("bits"))
        chain_edges = (
            skewed_rows.select("bits", next_bits)
            .toDF("a", "b")
            .filter(self._close("a", "b"))
        )
        chain_components = materialize(
            connected_components(chain_edges).select("node", "component")
        )
        labeled_rows = join_lookup(
            skewed_rows, chain_components.toDF("bits", "part"), ["bits"]
        ).select("cell", "bits", coalesce("part", "bits").alias("part"))
        cross_edges = tiled_self_join(labeled_rows, "cell", "part").filter(
            self._close("a.bits", "b.bits")
        )
        return connected_components(
            edges.union(chain_components).union(cross_edges.select("a.part", "b.part"))
        )

    def _compare_uncrowded(
        self, values: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the matching `a`, `b` pairs of unskewed cells, and the rows of any skewed cells."""
        cells, skewed_rows = self._cells(values), None
        cell_sizes = cells.groupBy("cell").count()
        skewed_cells = materialize(cell_sizes.filter(col("count") > self.crowded_cell))
        if not skewed_cells.isEmpty():
            skewed_rows = materialize(
                join_lookup(cells, skewed_cells, ["cell"], "inner")
            )
            cells = join_lookup(cells, skewed_cells, ["cell"], "left_anti")
        cells = cells.repartition(get_shuffle_partitions(values), "cell")
        candidates = cells.toDF("cell", "a").join(
            cells.toDF("cell", "b").hint("merge"), "cell"
        )
        return (
            candidates.filter((col("a") < col("b")) & self._close("a", "b")).drop(
                "cell"
            ),
            skewed_rows,
        )

    def _cells(self, values: DataFrame) -> DataFrame:
        bucketed = values.select(
            "bits", shiftrightunsigned("bits", SUFFIX_BITS).alias("bucket")
        )
        bucket_size = col("count")
        bucket_sizes = bucketed.groupBy("bucket").count().filter(bucket_size > 1)
        masks = (
            when(bucket_size <= self.small_bucket, lit([0]))
            .when(
                bucket_size <= self.large_bucket, lit(build_half_masks(self.distance))
            )
            .otherwise(lit(covering_masks(range(SUFFIX_BITS), self.distance)))
        )
        cell_key = xxhash64("bucket", "mask", col("bits").bitwiseAND(col("mask")))
        return (
            join_lookup(bucketed, bucket_sizes, ["bucket"], "inner")
            .withColumn("mask", explode(masks))
            .select(cell_key.alias("cell"), "bits")
        )

    def _close(self, a: str, b: str) -> Column:
        same_bucket = shiftrightunsigned(_xor(a, b), SUFFIX_BITS) == 0
        return (bit_count(_xor(a, b)) <= self.distance) & same_bucket


def _xor(a: str, b: str) -> Column:
    return col(a).bitwiseXOR(col(b))
