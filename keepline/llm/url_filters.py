"""Point-in-time URL filtering of crawl captures, using the blocklist and allowlist in effect at fetch time.

A list is a changelog of dated entries: `pattern`, `action` (block, allow or remove), `category`, `effective_on`.
A pattern is a domain, which also matches its subdomains, plus an optional path, which also matches its subpaths:
`example.com/ads` matches `https://m.example.com/ads/1?x` but not `example.com/adsense`. Scheme, user, port,
query and fragment are ignored, and hosts are case-insensitive.

Each URL is expanded into its few candidate patterns, so the as-of join becomes an equi-join on pattern and
year with a range condition. It is evaluated once per distinct URL and day, however many captures share them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
    year,
)

from keepline.llm.frames import checkpoint_and_release_shuffles
from keepline.operators.joins import join_lookup

# In ascending order of precedence, used to break ties between entries for the same pattern and day.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a changelog to rules: `pattern`, `action`, `category`, `valid_from`, `valid_to` (exclusive; null if open).

    An entry is valid from the start of its effective date until a different entry for the same pattern supersedes
    it. Repeated entries have no effect. Same-day ties are resolved by action (block, then allow, then remove)
    and then by the greatest category. Entries without a host, a date or a known action are ignored.
    """
    action = lower(trim("action"))
    precedence = array_position(lit(list(ACTIONS)), action)
    valid_entries = entries.select(
        concat(
            _extract_host("pattern"), _join_path(_extract_path_segments("pattern"))
        ).alias("pattern"),
        col("effective_on").try_cast("date").alias("valid_from"),
        struct(precedence.alias("rank"), action.alias("action"), "category").alias(
            "state"
        ),
    ).where("valid_from IS NOT NULL AND state.rank > 0 AND pattern RLIKE '^[^/]'")
    # Deduplicating to one row per pattern and day bounds the size of each window partition.
    daily_states = valid_entries.groupBy("pattern", "valid_from").agg(
        F.max("state").alias("state")
    )
    pattern_window = Window.partitionBy("pattern").orderBy("valid_from")
    changes = daily_states.withColumn(
        "before", lag("state").over(pattern_window)
    ).where("NOT (state <=> before)")
    valid_to = lead("valid_from").over(pattern_window).alias("valid_to")
    intervals = changes.select(
        "pattern", "state.action", "state.category", "valid_from", valid_to
    )
    return intervals.where("action != 'remove'")


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `host`, `blocked` and the matching `rule`, if any, to each capture (`url`, `fetched_at`).

    The most specific rule from `build_validity_intervals` that is active on the fetch date applies: longest
    domain first, then longest path. A capture without a host or timestamp matches no rule and is not blocked,
    and an empty list blocks nothing. All input rows, including duplicates, are preserved with their other
    columns. Existing columns named `host`, `blocked` or `rule` are replaced.
    """
    rules = checkpoint_and_release_shuffles(build_validity_intervals(entries))
    max_labels, max_segments, last_year = rules.agg(
        F.max(size(split(_extract_host("pattern"), r"\."))),
        F.max(size(_extract_path_segments("pattern"))),
        F.max(year(coalesce("valid_to", "valid_from"))),
    ).first()
    # Domain labels and path segments beyond the deepest pattern cannot affect a match, and no rule changes after the last year.
    max_labels = max_labels or 1
    max_segments = max_segments or 0
    last_year = lit(last_year or 0)
    host = _extract_host("url")
    keyed_captures = captures.select(
        struct("*").alias("row"),
        nullif(host, lit("")).alias("host"),
        when(host.rlike(_IP_ADDRESS_PATTERN), host)
        .otherwise(substring_index(host, ".", -max_labels))
        .alias("domain"),
        F.slice(_extract_path_segments("url"), 1, max_segments).alias("segments"),
        col("fetched_at").try_cast("date").alias("day"),
    )
    join_keys = ["domain", "segments", "day"]
    candidates = _explode_candidate_patterns(
        keyed_captures.select(join_keys).dropna().distinct()
    ).withColumn("year", least(year("day"), last_year))
    years = explode(sequence(year("valid_from"), coalesce(year("valid_to"), last_year)))
    matches = join_lookup(
        candidates, rules.withColumn("year", years), ["pattern", "year"], "inner"
    )
    active_matches = matches.where(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    best_matches = active_matches.groupBy(join_keys).agg(
        max_by(struct(*rules.columns), "specificity").alias("rule")
    )

    blocked = col("rule.action").eqNullSafe("block").alias("blocked")
    passthrough_names = [
        name
        for name in captures.columns
        if name.lower() not in ("host", "blocked", "rule")
    ]
    passthrough_columns = (col("row")[name].alias(name) for name in passthrough_names)
    return join_lookup(keyed_captures, best_matches, join_keys).select(
        *passthrough_columns, "host", blocked, "rule"
    )


def _extract_host(url_column: str) -> Column:
    return btrim(lower(regexp_extract(url_column, _URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url_column: str) -> Column:
    return array_remove(split(regexp_extract(url_column, _URL_PATTERN, 2), "/"), "")


def _join_path(segments: Column) -> Column:
    return concat_ws("/", lit(""), segments)


def _explode_candidate_patterns(urls: DataFrame) -> DataFrame:
    """Return one row per URL and candidate `pattern`, with its `specificity`. IP addresses have no parent domains."""
    labels = when(col("domain").rlike(_IP_ADDRESS_PATTERN), array("domain")).otherwise(
        split("domain", r"\.")
    )
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    domain = concat_ws(".", F.slice(labels, -n_labels, n_labels))
    pattern = concat(domain, _join_path(F.slice("segments", 1, n_segments)))
    return (
        urls.withColumn("n_labels", explode(sequence(lit(1), size(labels))))
        .withColumn("n_segments", explode(sequence(lit(0), size("segments"))))
        .withColumns({"pattern": pattern, "specificity": struct(n_labels, n_segments)})
    )
