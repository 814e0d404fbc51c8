"""Rule-based URL filtering using only native Spark expressions.

A rule has a `host`, a `path` and a `verdict`. It matches a URL on that host or any subdomain whose
path starts with the rule's path; `*` in either part is a wildcard. To avoid a cross join, rules
are stored in an inverted index. Each rule is indexed by one token (an alphanumeric run) that all
matching URLs must contain, choosing the token that occurs in the fewest URLs. URLs are joined
to the index on their tokens, and regular expressions run only on the resulting candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from vinledger.functions.columns import ColumnOrName
from vinledger.functions.text import null_to_empty
from vinledger.llm.documents import row_struct
from vinledger.operators.joins import balanced_join, semi_join
from vinledger.sources.scratch import materialize

VERDICTS = ("allow", "block")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip alphanumeric runs next to a wildcard, since they may be only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL so that rules with no tokens of their own still become candidates.
_MATCH_ALL_TOKEN = ""


def _lower_case(host: Column) -> Column:
    return translate(host, _UPPER, _UPPER.lower())


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'; '' if absent."""
    return _lower_case(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to '?' or '#'; '' if there is no host."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def _explode_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Explode into one row per distinct `token`, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(pattern), 0) for part in (host, path)
    )
    prefixed_tokens = transform(path_tokens, lambda token: concat(lit("/"), token))
    tokens = array_distinct(
        concat(host_tokens, prefixed_tokens, array(lit(_MATCH_ALL_TOKEN)))
    )
    return explode(tokens).alias("token")


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each `rule`, with its `verdict` and `regex`, by its rarest `token` in `url_tokens`."""
    host = _lower_case(null_to_empty("host"))
    path = null_to_empty("path")
    host = when(host == "", "*").otherwise(host)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _as_regex(host, "[^/]*"),
        lit(r"(?![^/])"),
        _as_regex(path, ".*?"),
    )
    rule_tokens = rules.filter(col("verdict").isin(*VERDICTS)).select(
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        _explode_tokens(host, concat(path, lit("*")), _WHOLE_TOKEN_PATTERN),
    )
    # Materialize for accurate size statistics, so a small rule set can be broadcast and the
    # URL tokens counted without first shuffling them.
    rule_tokens = materialize(rule_tokens)
    frequencies = semi_join(url_tokens, rule_tokens, "token").groupBy("token").count()
    with_counts = balanced_join(rule_tokens, frequencies, "token", "left").fillna(
        {"count": 0}
    )
    sort_key = struct("count", -length("token"), "token")
    return with_counts.groupBy("rule", "verdict", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its `url`, or `default` if none.

    Returns each input row as the struct `row`, with its `host`, `path`, matching `rule` (host
    and path concatenated, or null) and `verdict`. Entire rows are shuffled, so drop unneeded
    columns first.

    A null URL, or one without '://', has an empty host and path. Ties in rule length prefer
    'block', then the last rule in code point order. A null or empty rule host matches any host,
    and a null rule path matches any path. Rules with an unknown verdict are ignored. Duplicate
    pages are preserved, rules are deduplicated, and empty `pages` returns no rows.
    """
    url_keys = ["host", "path"]
    host = col("host")
    path = col("path")
    parsed = pages.select(row_struct(), url_host("url"), url_path("url")).toDF(
        "row", *url_keys
    )
    tokens = (
        parsed.select(url_keys)
        .distinct()
        .select(*url_keys, _explode_tokens(host, path, _TOKEN_PATTERN))
    )
    index = materialize(index_rules(rules, tokens.select("token")))

    candidates = balanced_join(tokens, index, "token")
    matches = candidates.filter(regexp_like(concat(host, path), col("regex")))
    best_match = F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    return balanced_join(
        parsed, matches.groupBy(url_keys).agg(best_match), url_keys, "left"
    ).select(
        "row",
        *url_keys,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict")
    )
