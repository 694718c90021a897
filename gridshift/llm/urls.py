"""Allow or block URLs using host and path rules, without joining the corpus to the rules.

Each URL yields one lookup key per rule shape, built from a host suffix and a path prefix. A Bloom
filter cascade built over all URL keys gives an exact membership test against the rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gridshift.functions.evaluation import prevent_pushdown
from gridshift.llm.cascade import build_cascade, estimated_bytes
from gridshift.llm.corpus import ascii_lower, unpack
from gridshift.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` for each row's ``url``.

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains
    if its path is a prefix of the URL's; a null path matches any path. The longest rule takes
    precedence, then the longer host, then "block". Unmatched URLs get a null rule and the
    ``default`` verdict. Rules without a host are ignored; other malformed rules raise an error.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. A URL
    that is null or has no ``://`` has an empty host and path. Duplicate rows get the same verdict,
    and empty input gives empty output. ``pages`` is read twice and must not change between reads.

    If the cascade would exceed ``max_cascade_bytes`` (about 30 million rules), a join is used
    instead of a broadcast, with identical results.
    """
    rules = _normalize_rules(rules)
    shapes, n_rules = _collect_rule_shapes(rules)
    rule_keys = rules.select(_rule_key(struct("rule", "verdict")).alias("key"))
    df = pages.select(struct("*").alias("row"), _parse_url(col("url")).alias("address"))
    df = df.withColumn(
        "candidates", prevent_pushdown(_build_candidate_rules(col("address"), shapes))
    )
    candidate_keys = transform("candidates", _rule_key)

    n_keys = pages.count() * len(shapes)
    if estimated_bytes(n_rules, n_keys) <= max_cascade_bytes:
        cascade = build_cascade(
            rule_keys, df.select(explode(candidate_keys).alias("key")), n_keys
        )
        matches = zip_with(
            "candidates", "listed", lambda rule, is_listed: when(is_listed, rule)
        )
        df = df.withColumn("listed", cascade.contains_each(candidate_keys))
        df = df.withColumn("best", array_max(matches))
    else:
        candidates = df.select("address", explode("candidates").alias("option"))
        matches = candidates.join(
            rule_keys, _rule_key(col("option")) == col("key"), "left_semi"
        )
        best_matches = matches.groupBy("address").agg(F.max("option").alias("best"))
        df = df.join(materialize(best_matches, "url-rules"), "address", "left")

    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    result = struct("address.host", "address.path", "best.rule", verdict)
    return unpack(df.select("row", result.alias("result")))


def _parse_url(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK) & ~host.contains("/") & path.rlike(r"^(/|\z)")
    )
    return rules.filter(host != "").select(
        concat(host, path).alias("rule"),
        when(is_valid, col("verdict")).alias("verdict"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )


def _collect_rule_shapes(rules: DataFrame) -> tuple[list[tuple[int, int, str]], int]:
    """Collect the distinct shapes and the rule count. Rule length bounds the number of shapes."""
    counts = rules.groupBy("n_labels", "path_length", "verdict").count().collect()
    if any(row.verdict is None for row in counts):
        raise ValueError(
            "a rule needs a host without /, a path from / on, and allow or block"
        )
    return sorted(row[:3] for row in counts), sum(row["count"] for row in counts)


def _build_candidate_rules(
    address: Column, shapes: list[tuple[int, int, str]]
) -> Column:
    """Build the one rule per shape that would match the URL, as structs that sort by precedence."""

    def build_candidate(shape: Column) -> Column:
        host = call_function(
            "substring_index", address["host"], lit("."), -shape["n_labels"]
        )
        rule = concat(host, left(address["path"], shape["path_length"]))
        return struct(
            length(rule).alias("length"),
            length(host).alias("host_length"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    shapes_literal = expr(f"array({', '.join(map(str, shapes))})")
    typed_shapes = shapes_literal.cast(
        "array<struct<n_labels: int, path_length: int, verdict: string>>"
    )
    return transform(typed_shapes, build_candidate)


def _rule_key(rule: Column) -> Column:
    return concat_ws(" ", rule["verdict"], rule["rule"])
