"""URL filtering with allow/block rules and a domain blocklist, both looked up in a Bloom filter cascade."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.llm.bloom import BITS_PER_KEY, semi_join_array
from featuretable.llm.tasks import (
    sanitize_text,
    make_temp_column_name,
    with_struct_fields,
)
from featuretable.runtime import BROADCAST_BYTES, collect_lookup, materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Three entry types, hosts of up to 127 labels, and paths of up to 2,048 characters.
_MAX_PATTERN_SHAPES = 3 * 127 * 2049


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::\d*+)?\z", "")


def split_url(url_col: str) -> Column:
    """Extract the lowercased ``host`` and the ``path`` after the first ``://``. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _rule_entry(
    is_rule: Column, host: Column, path: Column, is_blocked: Column
) -> Column:
    """Build the struct for a rule or blocked domain. Among a URL's matches, the one sorting last takes precedence."""
    fields = {
        "is_rule": is_rule,
        "size": F.length(host) + F.length(path),
        "host_size": F.length(host),
    }
    fields |= {"blocks": is_blocked, "host": host, "path": path}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_rule_entries(
    rules: DataFrame, blocked_domains: DataFrame | None
) -> DataFrame:
    host = _ascii_lower(sanitize_text("host"))
    entries = rules.select(
        _rule_entry(
            F.lit(True),
            host,
            sanitize_text("path"),
            sanitize_text("verdict") != "allow",
        ).alias("key")
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(
                _rule_entry(F.lit(False), _normalize_host(host), F.lit(""), F.lit(True))
            )
        )
    return materialize(entries.filter("key.host != ''"))


def _candidate_entries(entries: DataFrame) -> Column:
    """Generate all entries that would match a URL's ``host`` and ``path``, for the shapes present in ``entries``."""
    shapes = entries.selectExpr(
        "key.is_rule", "key.blocks", "size(split(key.host, '[.]'))", "length(key.path)"
    )
    shapes_sql = ", ".join(
        str(tuple(row))
        for row in collect_lookup(
            shapes.distinct(), "shapes of rules", _MAX_PATTERN_SHAPES
        )
    )
    shape_type = (
        "STRUCT<is_rule: BOOLEAN, blocks: BOOLEAN, labels: INT, path_size: INT>"
    )
    applicable_shapes = F.expr(
        f"filter(CAST(array({shapes_sql}) AS ARRAY<{shape_type}>), s -> s.path_size <= length(path))"
    )

    def build_candidate(shape: Column) -> Column:
        host = F.when(shape["is_rule"], F.col("host")).otherwise(
            _normalize_host(F.col("host"))
        )
        host_suffix = F.call_function(
            "substring_index", host, F.lit("."), -shape["labels"]
        )
        return _rule_entry(
            shape["is_rule"],
            host_suffix,
            F.left("path", shape["path_size"]),
            shape["blocks"],
        )

    return F.transform(applicable_shapes, build_candidate)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns; any verdict other than ``allow`` blocks. A rule matches
    its host and all subdomains when its path (empty if null) is a prefix of the URL's path. The longest rule takes
    precedence, then the longer host, then ``block``. If no rule matches, a URL is blocked if its host equals or is a
    subdomain of a ``host`` in ``blocked_domains``, and allowed otherwise. Null and malformed URLs are allowed. Rules
    match the host as written, whereas blocked domains are matched after stripping the userinfo, port and trailing dot.
    Duplicate entries and entries without a host have no effect.

    All rows and other columns are preserved; existing columns named like the four new ones are overwritten. ``pages``
    must be deterministic, returning the same URLs on every read. See :func:`featuretable.llm.bloom.semi_join_array`
    for ``bits_per_key`` and ``max_bytes``.
    """
    entries = _build_rule_entries(rules, blocked_domains)
    matches_col = make_temp_column_name(pages)
    candidates_df = with_struct_fields(pages, split_url("url")).withColumn(
        matches_col, _candidate_entries(entries)
    )
    best_match = F.array_max(matches_col)
    decision = F.struct(
        F.when(
            best_match["is_rule"], F.concat(best_match["host"], best_match["path"])
        ).alias("rule"),
        F.when(best_match["blocks"], "block").otherwise("allow").alias("verdict"),
    )
    return with_struct_fields(
        semi_join_array(candidates_df, matches_col, entries, bits_per_key, max_bytes),
        decision,
    ).drop(matches_col)
