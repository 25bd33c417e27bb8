"""Column expressions for resolving overlapping text spans and replacing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_prepend,
    concat,
    element_at,
    exists,
    get,
    length,
    lit,
    reverse,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from storescan.functions.arrays import bind
from storescan.llm.columns import prefix_scan
from storescan.llm.feistel import interleave

_CHAIN_TYPE = "struct<total: int, earliness: int, previous: int, stop: int>"


def select_max_weight_spans(spans: Column) -> Column:
    """Select the non-overlapping subset of spans with the maximum total weight.

    Spans must be sorted by `start` and have `stop` and `weight` fields. This is weighted interval
    scheduling: each span extends the best chain that ends at or before its start, and the optimal
    chain is recovered by backtracking. Ties go to the earlier chain.
    """

    def extend_chains(chains: Column, index: Column) -> Column:
        span = spans[index]

        def extend_best(best: Column) -> Column:
            new_chain = struct(
                best.total + span.weight, -index, -best.earliness, span.stop
            ).cast(_CHAIN_TYPE)
            return concat(
                array(new_chain, best), F.filter(chains, lambda c: c.stop > span.start)
            )

        return bind(
            array_max(F.filter(chains, lambda c: c.stop <= span.start)), extend_best
        )

    def backtrack(states: Column) -> Column:
        def step_back(target: Column, index: Column) -> Column:
            return when(target > index, states[target][0].previous).otherwise(target)

        def filter_selected(targets: Column) -> Column:
            return F.filter(spans, lambda _, index: targets[index] == index)

        last_index = -array_max(element_at(states, -1)).earliness
        return bind(
            reverse(prefix_scan(reverse(indices), last_index, step_back)),
            filter_selected,
        )

    indices = transform(spans, lambda _, index: index)
    initial_chains = array(struct(*map(lit, (0, 1, -1, 0)))).cast(
        f"array<{_CHAIN_TYPE}>"
    )
    has_overlap = exists(
        indices, lambda index: get(spans, index + 1).start < spans[index].stop
    )
    return when(
        has_overlap,
        bind(prefix_scan(indices, initial_chains, extend_chains), backtrack),
    ).otherwise(spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the bytes of `text` from each span's `start` to `stop` with its `new` value."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(text_bytes))
        gaps = zip_with(starts, stops, lambda a, b: substring(text_bytes, a + 1, b - a))
        return gaps.cast("array<string>")

    return interleave(bind(text.cast("binary"), extract_gaps), spans["new"])
