"""Allow or block URLs using a broadcast trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from storescan.llm.columns import pack_row, unpack_row, text_or_empty

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_NODES = 2_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SMALL_LETTERS = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Host labels never contain a slash, so it can safely label the edge from a host to its paths.
_PATHS = "/"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = ""


class UrlTrie(NamedTuple):
    """A trie with `edges` keyed by (node ID, label) and `rules` by node ID and last path segment.

    The last segment is stored separately because it is matched as a prefix: `/sh` matches `/shop/`.
    """

    edges: dict[tuple[int, str], int]
    rules: dict[int, dict[str, tuple[str, str, str]]]
    longest_ending: int

    @classmethod
    def of(cls, rules: Iterable[UrlRule]) -> "UrlTrie":
        """Build the trie. Raise ValueError if a rule is invalid or it is too large to broadcast."""
        edges = {}
        rules_by_node = {}
        max_prefix_length = 0
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or _PATHS in host:
                raise ValueError(f"Not a rule: {verdict} {host} {path}")
            host = host.translate(_SMALL_LETTERS)
            *segments, last_segment = path.split("/")
            node = 0
            for label in (*reversed(host.split(".")), _PATHS, *segments):
                node = edges.setdefault((node, label), len(edges) + 1)
            if len(edges) > MAX_TRIE_NODES:
                raise ValueError(
                    f"The rules need more than {MAX_TRIE_NODES:,} trie nodes"
                )
            node_rules = rules_by_node.setdefault(node, {})
            if verdict == BLOCK or last_segment not in node_rules:
                node_rules[last_segment] = (verdict, host, path)
            max_prefix_length = max(max_prefix_length, len(last_segment))
        return cls(edges, rules_by_node, max_prefix_length)

    def best_rule(self, host: str, path: str) -> UrlRule | None:
        """Return the longest matching rule, breaking ties by the longer host."""
        matches = map(UrlRule._make, self._fitting(host, path))
        return max(
            matches, key=lambda r: (len(r.host + r.path), len(r.host)), default=None
        )

    def _fitting(self, host: str, path: str) -> Iterator[tuple[str, str, str]]:
        host_node, segments = 0, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := self.edges.get((host_node, label))) is None:
                return
            node = self.edges.get((host_node, _PATHS))
            for segment in segments:
                if node is None:
                    break
                if node_rules := self.rules.get(node):
                    prefix_lengths = range(min(len(segment), self.longest_ending) + 1)
                    yield from filter(
                        None,
                        (node_rules.get(segment[:length]) for length in prefix_lengths),
                    )
                node = self.edges.get((node, segment))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path (without query) after the first `://`.

    Any port or username remains part of the host.
    """
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and its `verdict`.

    Block takes precedence when the same rule is both allowed and blocked. If no rule matches,
    `rule` is null and the verdict is `default`. A URL that is null or has no `://` gets an empty
    host and path. Rows are evaluated independently, with no URL length limit and no shuffle. Other
    columns are preserved unless they share a name with an output column, and empty input produces
    empty output.
    """
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(tuple(UrlTrie.of(rules)))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(
                UrlTrie(*broadcast_trie.value).best_rule,
                hosts.to_pylist(),
                paths.to_pylist(),
            )
        )
        rule_names = pa.array(
            [rule and rule.host + rule.path for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    host, path = parse_host_and_path(text_or_empty("url"))
    evaluated = pack_row(pages, host=host, path=path).withColumn(
        "ruling", match_rules("host", "path")
    )
    output_cols = {
        "host": "host",
        "path": "path",
        "rule": "ruling.rule",
        "verdict": "ruling.verdict",
    }
    return unpack_row(evaluated, output_cols)
