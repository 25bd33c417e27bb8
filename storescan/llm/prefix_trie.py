"""Build a trie of shared conversation prefixes and measure the savings from prefix caching.

Turns are pivoted into positional columns, and a single ROLLUP over them aggregates all prefixes,
with `grouping_id` giving the prefix length. Conversations with more turns than columns are split
into blocks, each keyed by the node where the previous block ends. That key is a digest of all
preceding turns, so blocks at every depth are rolled up in parallel rather than sequentially.

No step collects a whole conversation, or all children or members of a node.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    grouping_id,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from storescan.llm.columns import content_digest, text_or_empty, split_words
from storescan.operators.relational import join_lookup, number_rows
from storescan.sources.scratch import MaterializationScope, materialize

BLOCK_TURNS = 8

# Maximum blocks per window partition, number of salt buckets for a node's children, and number
# of ids serialized per chunk.
_FAN_OUT = 64
_SALTS = 4096
_IDS_AT_ONCE = 4096

_COLUMNS = [f"turn_{i}" for i in range(BLOCK_TURNS)]


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, and `ends`, which maps each `conv_id` to its terminal `node`.

    A node is identified by `conv_id` (its smallest member) and `depth`; `node` is its key within
    one trie. Each node has a `parent_conv_id`, the `turn_id` of its last turn, a member count
    (`n_convs`) and a child count (`n_children`). `n_leaves` and `saved_tokens` are totals over its
    subtree, itself included: the leaf count, and the words saved by computing shared turns once.
    """

    nodes: DataFrame
    ends: DataFrame


def index_turns(conversations: DataFrame) -> DataFrame:
    """Return `conv_id`, zero-based `position`, `turn_id` and `n_words` for each turn.

    Expects `conv_id`, `turn`, `role` and `text`; other columns are ignored. A null role or text is
    treated as empty, and rows with a null `conv_id` are dropped. Turns are ordered by `turn`, nulls
    first, with ties broken by role and text. Duplicate rows count as separate turns. Texts are
    never truncated, but only those of tied turns are included in the sort.
    """
    turns = _with_turn_id(conversations).withColumn("slot", xxhash64("conv_id", "turn"))
    with MaterializationScope() as scope:
        tied_slots = scope.store(turns.groupBy("slot").count().filter(col("count") > 1))
        projected = join_lookup(turns, tied_slots, ["slot"]).select(
            "conv_id",
            "turn",
            when(isnotnull("count"), struct("role", "text")).alias("tie_break"),
            "turn_id",
            size(split_words(col("text"))).cast("bigint").alias("n_words"),
        )
        numbered = number_rows(
            scope.store(projected), ["conv_id"], ["turn", "tie_break"], "position"
        )
    return materialize(numbered.select("conv_id", "position", "turn_id", "n_words"))


def build_prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from the output of `index_turns`, with one node per distinct prefix.

    The root has depth 0 and contains all conversations, including any `conv_id` in `members` that
    has no turns. If there are no conversations, the trie has no nodes.
    """
    blocks = materialize(_blocks(turns, members))
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    hashed = blocks.withColumns(
        {"place": col("block"), "value": _combine_digests(col("turns.turn_id"))}
    )
    anchored = _with_exclusive_scan(
        hashed, last_block, _combine_digests
    ).withColumnRenamed("earlier", "anchor")
    blocks = materialize(anchored.select("conv_id", "block", "anchor", "turns"))
    nodes = materialize(_build_nodes(blocks))
    enriched = _with_parent_and_child_count(nodes).join(
        _compute_subtree_totals(blocks, nodes, last_block), "node"
    )
    columns = (
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "turn_id",
    )
    last_blocks = blocks.filter(size("turns") < BLOCK_TURNS)
    return PrefixTrie(
        enriched.select("conv_id", "depth", *columns, "node"),
        last_blocks.select("conv_id", _node_key(size("turns")).alias("node")),
    )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn; both are null for the root."""
    texts = (
        _with_turn_id(conversations)
        .select("turn_id", "role", "text")
        .dropDuplicates(["turn_id"])
    )
    return join_lookup(nodes, texts, ["turn_id"]).select(*nodes.columns, "role", "text")


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the sorted, comma-joined ids ending there.

    Hashing is sequential, so the ids are serialized into chunks in parallel, and one task per node
    streams the chunks through the hash without holding them all in memory.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    chunk_index = floor(col("conv_id") / _IDS_AT_ONCE).alias("run")
    chunks = trie.ends.groupBy("node", chunk_index).agg(joined_ids.alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "run")
    digests = sorted_chunks.mapInArrow(_hash_id_runs, "node binary, ends_sha256 string")
    nodes = trie.nodes.join(digests, "node", "left").select(
        *trie.nodes.columns, "ends_sha256"
    )
    return nodes.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _with_turn_id(conversations: DataFrame) -> DataFrame:
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    turns = conversations.filter(isnotnull("conv_id")).select(
        "conv_id", "turn", role, text
    )
    return turns.withColumn(
        "turn_id", content_digest(concat_ws(":", length("role"), "role", "text"))
    )


def _blocks(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Group each conversation's `turns` by `block`. The last block is never full and may be empty."""
    next_positions = turns.select("conv_id", (col("position") + 1).alias("position"))
    if members is not None:
        next_positions = next_positions.union(
            members.select("conv_id", lit(0)).dropna()
        )
    end_markers = next_positions.groupBy("conv_id").agg(
        F.max("position").alias("position")
    )
    turn = struct("position", struct("turn_id", "n_words").alias("turn"))
    sorted_turns = sort_array(collect_list(when(isnotnull("turn_id"), turn)))["turn"]
    return (
        turns.unionByName(end_markers, allowMissingColumns=True)
        .groupBy("conv_id", floor(col("position") / BLOCK_TURNS).alias("block"))
        .agg(sorted_turns.alias("turns"))
    )


def _rollup_prefixes(blocks: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate every block prefix per `anchor`, and add the prefix's `level` and `turns`."""
    columns = {name: get("turns", i) for i, name in enumerate(_COLUMNS)}
    level = BLOCK_TURNS - bit_count(grouping_id())
    return (
        blocks.withColumns(columns)
        .rollup("anchor", *_COLUMNS)
        .agg(level.alias("level"), *aggregates)
        # Drop the grand total and any prefixes that extend into the null padding.
        .filter(col("level") == sum(isnotnull(name).cast("int") for name in _COLUMNS))
        .withColumn("turns", F.slice(array(*_COLUMNS), 1, col("level")))
    )


def _build_nodes(blocks: DataFrame) -> DataFrame:
    """Aggregate block prefixes into one row per node.

    A node on a block boundary is rolled up in both blocks: one has its parent, one its children.
    """
    level = col("level")
    prefixes = _rollup_prefixes(
        blocks.withColumn("filled", size("turns")),
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.min("block").alias("block"),
        F.max("filled").alias("longest"),
    )
    depth = (col("block") * BLOCK_TURNS + level).alias("depth")
    last_turn = get("turns", level - 1)
    return prefixes.groupBy("conv_id", depth, "n_convs").agg(
        F.max(when(level < BLOCK_TURNS, _node_key(level))).alias("node"),
        F.max(when(level > 0, _node_key(level - 1))).alias("parent"),
        bool_and(col("longest") == level).alias("is_leaf"),
        F.max(last_turn["turn_id"]).alias("turn_id"),
        F.max(last_turn["n_words"]).alias("n_words"),
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Add `n_children` and `parent_conv_id`.

    The join is salted to avoid skew: each parent is replicated once per salt among its children.
    """
    salted = nodes.withColumn("salt", pmod(xxhash64("conv_id"), lit(_SALTS)))
    counts_by_salt = salted.groupBy(col("parent").alias("node"), "salt").count()
    child_stats = counts_by_salt.groupBy("node").agg(
        F.sum("count").alias("n_children"), collect_list("salt").alias("salts")
    )
    with_counts = salted.join(child_stats, "node", "left").fillna(0, ["n_children"])
    parents = with_counts.select("node", "conv_id", explode("salts"))
    return with_counts.join(
        parents.toDF("parent", "parent_conv_id", "salt"), ["parent", "salt"], "left"
    )


def _compute_subtree_totals(
    blocks: DataFrame, nodes: DataFrame, last_block: int
) -> DataFrame:
    """Compute `n_leaves` and `saved_tokens` for each `node` without traversing the trie.

    Each node is attributed to its smallest member. A subtree's total is then the sum of what was
    attributed to the members of its root from that depth onward, which a second ROLLUP computes.
    """
    saved_tokens = (col("n_convs") - 1) * col("n_words")
    level = col("depth") % BLOCK_TURNS
    savings_cols = [f"saved_from_{i}" for i in range(BLOCK_TURNS)]
    block_totals = nodes.groupBy(
        "conv_id", floor(col("depth") / BLOCK_TURNS).alias("block")
    ).agg(
        count_if("is_leaf").alias("leaves"),
        *(
            F.sum(when(level >= i, saved_tokens)).alias(name)
            for i, name in enumerate(savings_cols)
        ),
    )
    reversed_blocks = (
        blocks.join(block_totals, ["conv_id", "block"], "left")
        .fillna(0, ["leaves", *savings_cols])
        .withColumns(
            {
                "place": last_block - col("block"),
                "value": array("leaves", savings_cols[0]),
            }
        )
    )
    suffix_leaves, suffix_savings = (col("earlier")[i] for i in range(2))
    totals = _rollup_prefixes(
        _with_exclusive_scan(reversed_blocks, last_block, _sum_pairs),
        F.sum(suffix_leaves + col("leaves")).alias("n_leaves"),
        array(*(F.sum(suffix_savings + col(name)) for name in savings_cols)).alias(
            "saved"
        ),
    )
    return totals.filter(col("level") < BLOCK_TURNS).select(
        _node_key(col("level")).alias("node"),
        "n_leaves",
        get("saved", "level").alias("saved_tokens"),
    )


def _with_exclusive_scan(
    df: DataFrame, max_position: int, fold: Callable[[Column], Column]
) -> DataFrame:
    """Add `earlier`, the exclusive prefix scan of `value` per conversation, ordered by `place`.

    Window partitions hold at most `_FAN_OUT` positions; their totals are scanned recursively.
    """
    grouped = df.withColumn("group", floor(col("place") / _FAN_OUT))
    group_window = Window.partitionBy("conv_id", "group").orderBy("place")
    preceding = collect_list("value").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = grouped.withColumn("earlier", preceding).withColumn(
        "earlier", fold(col("earlier"))
    )
    if max_position < _FAN_OUT:
        return local_scan
    values = sort_array(collect_list(struct("place", "value")))["value"]
    totals = (
        grouped.groupBy("conv_id", "group")
        .agg(fold(values))
        .toDF("conv_id", "place", "value")
    )
    group_scan = _with_exclusive_scan(totals, max_position // _FAN_OUT, fold).select(
        "conv_id", "place", "earlier"
    )
    joined = local_scan.join(
        group_scan.toDF("conv_id", "group", "far"), ["conv_id", "group"]
    )
    return joined.withColumn("earlier", fold(array("far", "earlier")))


def _combine_digests(digests: Column) -> Column:
    return content_digest(aggregate(digests, lit(b""), lambda acc, x: concat(acc, x)))


def _sum_pairs(pairs: Column) -> Column:
    zeros = lit([0, 0]).cast("array<bigint>")
    return aggregate(pairs, zeros, lambda acc, x: array(acc[0] + x[0], acc[1] + x[1]))


def _node_key(level: Column) -> Column:
    """Return the key of the node reached after the first `level` of a block's `turns`."""
    return _combine_digests(concat(array("anchor"), F.slice("turns.turn_id", 1, level)))


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for node, node_chunks in groupby(chunks, itemgetter("node")):
            digest = hashlib.sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digest_rows = iter_digests()
    while batch_rows := list(islice(digest_rows, _IDS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(batch_rows)
