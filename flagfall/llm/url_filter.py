"""Allow or block pages by URL, using lists of any size without joining against the pages.

Each URL expands to a few candidate keys: its host and parent domains, each combined with prefixes of its path. The
keys of all pages form the universe of a Bloom filter cascade over the lists, which makes membership tests exact.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    instr,
    length,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from flagfall.llm.bloom_cascade import BloomCascade
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.scratch import materialize

# A cascade uses at most 12 bytes per listed key. Longer lists are sharded, with one pass over the pages per shard.
KEYS_PER_CASCADE = 8_000_000

# Hostname keywords that indicate gambling, pornography, drug sales, advertising or spam.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BLOCKLISTED = "listed"


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule`` and a ``verdict``.

    A rule (``verdict`` allow or block, ``host``, ``path``) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest match takes precedence, and block rules win ties. If no rule matches, a URL is
    blocked if its host or a parent domain is a ``host`` in the blocklist, and allowed otherwise.

    A null URL or one without ``://`` gets an empty host and path and is allowed. Entries with a null field or an empty
    host are ignored, and duplicate entries count once. Existing columns with the output names are overwritten. URLs
    may be of any length, duplicate rows get the same verdict, and any of the inputs may be empty.
    """
    entries = materialize(_build_rule_entries(rules, blocklist))
    hits_col = unique_column_name(pages, "hits")
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    result = pages.withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            hits_col: array().cast("array<string>"),
        }
    )
    keys = _candidate_keys(entries)
    num_shards = math.ceil(entries.count() / KEYS_PER_CASCADE)
    for shard_id in range(num_shards):
        if shard_id:
            result = materialize(result)
        shard_entries = entries.filter(
            pmod(xxhash64("key"), lit(num_shards)) == shard_id
        )
        cascade = BloomCascade.build(
            shard_entries, universe=result.select(explode(keys).alias("key"))
        )
        result = result.withColumn(
            hits_col, concat(hits_col, cascade.listed_among(pages.sparkSession, keys))
        )
    best_hit = array_max(transform(hits_col, _precedence))
    verdict = when(best_hit["kind"].isin("block", _BLOCKLISTED), "block").otherwise(
        "allow"
    )
    return result.withColumns(
        {"rule": when(best_hit["is_rule"], best_hit["entry"]), "verdict": verdict}
    ).drop(hits_col)


def find_suspect_hosts(
    pages: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Build a blocklist from the pages: each distinct ``host`` that contains one of the keywords as a token."""
    hosts = pages.select(
        _ascii_lower(regexp_extract("url", _HOST_AND_PATH, 1)).alias("host")
    ).distinct()
    return hosts.filter(
        exists(split("host", "[^a-z]+"), lambda token: token.isin(*keywords))
    )


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    entries = rules.filter(
        "verdict IN ('allow', 'block') AND left(path, 1) IN ('', '/')"
    )
    entries = entries.selectExpr("verdict AS kind", "host", "path")
    if blocklist is not None:
        entries = entries.union(blocklist.select(lit(_BLOCKLISTED), "host", lit("")))
    entries = entries.filter("host != ''")
    return entries.withColumn(
        "key", _rule_key(col("kind"), _ascii_lower(col("host")), col("path"))
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """Build a row's lookup keys: one per entry shape (kind, host label count, path length) that its URL can match."""
    shapes = entries.selectExpr(
        "kind", "size(split(host, '[.]')) AS labels", "length(path) AS letters"
    ).distinct()
    (shapes_json,) = shapes.selectExpr(
        "to_json(sort_array(collect_list(struct(*))))"
    ).first()
    host, path = col("host"), col("path")
    applicable_shapes = F.filter(
        from_json(
            lit(shapes_json), "array<struct<kind: string, labels: int, letters: int>>"
        ),
        lambda shape: shape["letters"] <= length(path),
    )

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape["labels"])
        return _rule_key(shape["kind"], domain, substring(path, 1, shape["letters"]))

    return transform(applicable_shapes, build_key)


def _rule_key(kind: Column, host: Column, path: Column) -> Column:
    return concat(kind, lit(" "), host, path)


def _precedence(key: Column) -> Column:
    """Parse a matched key into a sortable struct, where the greatest value has the highest precedence."""
    kind = substring_index(key, " ", 1)
    entry = substr(key, instr(key, " ") + 1)
    return struct(
        (kind != _BLOCKLISTED).alias("is_rule"),
        length(entry),
        kind.alias("kind"),
        entry.alias("entry"),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
