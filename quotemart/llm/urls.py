"""Allow or block URLs by longest match against a rule list.

The rules are compiled into a trie keyed by host labels from right to left, followed by path segments.
The trie is broadcast, so matching needs no shuffle and its cost depends on URL length, not on the number of rules.
A rule list too large for one broadcast is split into several tries, each requiring one pass over the rows.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotemart.llm.expressions import unwrap, wrapped
from quotemart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Size limit per broadcast trie, based on its estimated memory use in a Python worker.
MAX_TRIE_BYTES = 128 * 1024**2
_BYTES_PER_NODE = 250

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sentinel keys for a host's path trie and the rules ending at a node. They cannot collide with a label or segment.
_PATHS, _RULES = 0, 1

# Tuple order defines precedence: longest rule host, then longest rule path, then block over allow.
Match = tuple[int, int, str, str]
_MATCH_TYPE = pa.struct(
    {
        "host": pa.int32(),
        "path": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (its host and path) and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    The rule with the longest host takes precedence, then the one with the longest path. An entry listed with both
    verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``. Rows are evaluated
    independently, including duplicates, and existing columns with these four names are replaced.
    """
    url = F.make_valid_utf8(F.coalesce(url_col, F.lit("")))
    result = pages.select(
        wrapped(),
        F.translate(
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(None).alias("match"),
    )
    broadcast_trie = None
    for trie in build_tries(rules):
        if broadcast_trie:
            result = materialize(result)
            broadcast_trie.unpersist()
        broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)
        result = result.withColumn(
            "match", F.greatest("match", _match_against_trie(broadcast_trie))
        )
    verdict = F.coalesce("match.verdict", F.lit(default))
    return unwrap(
        result,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("match.rule"),
        verdict=verdict,
    )


def build_tries(rules: Iterable[UrlRule]) -> Iterator[dict]:
    """Yield the rules as nested-dict tries, starting a new trie whenever one reaches ``MAX_TRIE_BYTES``."""
    trie, size = {}, 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host or path is None:
            raise ValueError(f"not a URL rule: {(verdict, host, path)}")
        if size >= MAX_TRIE_BYTES:
            yield trie
            trie, size = {}, 0
        host = host.encode().lower().decode()
        *segments, last_segment = path.split("/")
        node = trie
        for edge in [
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _RULES,
            len(last_segment),
        ]:
            size += 0 if edge in node else _BYTES_PER_NODE
            node = node.setdefault(edge, {})
        node[last_segment] = max(
            node.get(last_segment, ()), (len(host), len(path), verdict, host + path)
        )
        size += _BYTES_PER_NODE + 2 * len((host + path).encode())
    yield trie


def find_longest_match(trie: dict, host: str, path: str) -> Match | None:
    """Return the highest-precedence match for this host and path, or None if no rule matches."""
    segments = path.split("/")
    for host_node in reversed(list(_walk_trie(trie, reversed(host.split("."))))):
        path_nodes = _walk_trie(host_node.get(_PATHS, {}), segments)
        for node, segment in reversed(list(zip(path_nodes, segments, strict=False))):
            # A rule's last path segment is matched as a prefix. These prefixes are indexed by length.
            for length, prefixes in sorted(node.get(_RULES, {}).items(), reverse=True):
                if segment[:length] in prefixes:
                    return prefixes[segment[:length]]
    return None


def _match_against_trie(trie: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array(
            [find_longest_match(trie.value, *url) for url in urls], _MATCH_TYPE
        )

    return match_urls("host", "path")


def _walk_trie(node: dict, edges: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``edges``, stopping at the first missing edge."""
    yield node
    for edge in edges:
        if edge not in node:
            return
        node = node[edge]
        yield node
