"""Classify URLs in pure Spark SQL, using pattern rules indexed by their rarest token.

Patterns are matched against a URL's host, path and query, and use ad-block filter syntax:

- a leading ``||`` matches the start of the host or of one of its labels,
- ``*`` matches any sequence of characters,
- ``^`` matches any character other than an ASCII letter or digit, or the start or end, and
- a trailing ``|`` matches the end.

A rule's regex is evaluated only for URLs that contain its index token, so a long rule list costs
little more than a short one. A rule without a whole token, such as ``/banner``, is indexed by its
rarest character trigram instead.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.llm.frames import ascii_lower, broadcast_if_small, typed_literal
from wattledger.session import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# A pattern token is guaranteed to be a whole URL token only if it is not next to a wildcard or an unanchored end.
_WHOLE_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"
_GRAM, _GRAM_MARK = "(?=([^*^]{3}))", "*"
_ANCHOR_PATTERN = r"\A\|\||\|\z"
# Fallback index token for rules with neither a whole token nor a literal trigram. It matches every URL.
_CATCH_ALL_TOKEN = ""


@dataclass(frozen=True)
class UrlRule:
    """A pattern and its verdict, ``allow`` or ``block``. Hosts are compared in lower case."""

    pattern: str
    verdict: str = "block"
    priority: int = 0
    match_case: bool = False


# Patterns for gambling, adult, pharmacy, spam and advertising sites, and for links with no text content.
DEFAULT_BLOCK_RULES = tuple(
    UrlRule(pattern)
    for pattern in (
        *(
            "^casino^",
            "^poker^",
            "^bets^",
            "^betting^",
            "^adult^",
            "^porn^",
            "^xxx^",
            "^viagra^",
            "^cheap^pills^",
        ),
        *(
            "^spam^",
            "||ads^",
            "||adserver^",
            "/wp-login.php",
            "/cart^*^add^",
            "^sessionid=",
            ".exe|",
            ".apk|",
        ),
    )
)


def make_site_rule(site: str, verdict: str) -> UrlRule:
    """Create a rule for a host, its subdomains and a path prefix, such as ``example.org/docs/``.

    Site rules take precedence over default-priority rules.
    """
    return UrlRule(f"||{site}", verdict, priority=1, match_case=True)


def create_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``classify_urls`` expects."""
    schema = "array<struct<pattern: string, verdict: string, priority: int, match_case: boolean>>"
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal([asdict(rule) for rule in rules], schema))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, winning ``pattern`` and ``verdict``.

    ``rules`` is a DataFrame of any size with the fields of ``UrlRule``. The matching rule with the highest
    ``priority`` wins, and its priority is also returned. Ties go to the longest pattern, then to ``block``.
    If no rule matches, the pattern is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. Rules with a null pattern or
    verdict are skipped. Long URLs are matched in full, once per candidate rule. Duplicate rows and
    null ids are classified like any other row, extra columns are ignored, and empty input produces
    empty output.
    """
    host, path, query = (
        F.regexp_extract(fill_null("url", ""), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = parsed.withColumn("target", F.concat("host", "path", query))
    tokens = urls.select(
        "target", F.explode(_extract_url_tokens(F.col("target"), rules)).alias("token")
    )
    matches = tokens.join(build_rule_index(rules, tokens), "token").where(
        F.regexp_like("target", "regex")
    )
    precedence = F.struct(
        "priority", F.length("pattern").alias("length"), "verdict", "pattern"
    )
    best_matches = materialize(
        matches.groupBy("target").agg(F.max(precedence).alias("rule"))
    )
    return urls.join(best_matches, "target", "left").select(
        *parsed.columns,
        "rule.pattern",
        "rule.priority",
        fill_null("rule.verdict", default).alias("verdict"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, keyed by the ``token`` in its pattern that occurs in the fewest URLs."""
    rules = rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern", "verdict", "priority", "match_case"
    )
    rule_tokens = rules.withColumn(
        "token", F.explode(_extract_rule_tokens(F.col("pattern")))
    )
    vocabulary = broadcast_if_small(
        rule_tokens.select("token"), F.octet_length("token")
    )
    token_counts = (
        url_tokens.join(vocabulary, "token", "left_semi").groupBy("token").count()
    )
    token = F.col("token")
    frequency_key = F.struct(fill_null("count", 0), -F.length(token), token)
    rarest_token = F.min_by(token, frequency_key).alias("token")
    keyed_rules = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rules.columns)
        .agg(rarest_token)
    )
    index = materialize(
        keyed_rules.withColumn(
            "regex", _pattern_to_regex(F.col("pattern"), F.col("match_case"))
        )
    )
    return broadcast_if_small(
        index, F.octet_length(F.concat("pattern", "regex", "token"))
    )


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower(text), F.lit(token_regex), 0)
    )


def _extract_ngrams(text: Column) -> Column:
    ngrams = F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit(_GRAM), 1))
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(_GRAM_MARK), ngram))


def _extract_rule_tokens(pattern: Column) -> Column:
    tokens = _extract_tokens(pattern, _WHOLE_TOKEN_PATTERN)
    ngrams = _extract_ngrams(F.regexp_replace(pattern, _ANCHOR_PATTERN, ""))
    return (
        F.when(F.size(tokens) > 0, tokens)
        .when(F.size(ngrams) > 0, ngrams)
        .otherwise(F.array(F.lit(_CATCH_ALL_TOKEN)))
    )


def _extract_url_tokens(target: Column, rules: DataFrame) -> Column:
    """Return a URL's whole tokens, adding trigrams or the catch-all token only if some rule needs them."""
    first_token = _extract_rule_tokens(F.col("pattern"))[0]
    fallback_flags = rules.dropna(subset="pattern").agg(
        F.bool_or(first_token.startswith(_GRAM_MARK)),
        F.bool_or(first_token == _CATCH_ALL_TOKEN),
    )
    fallback_tokens = compress(
        [_extract_ngrams(target), F.array(F.lit(_CATCH_ALL_TOKEN))],
        fallback_flags.first(),
    )
    return F.concat(_extract_tokens(target, _TOKEN_PATTERN), *fallback_tokens)


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    body = F.regexp_replace(
        F.regexp_replace(pattern, _ANCHOR_PATTERN, ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.replace(
        F.replace(body, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(r"(?:\P{Alnum}|\A|\z)"),
    )
    return F.concat_ws(
        "",
        F.when(match_case, "(?s)").otherwise("(?si)"),
        F.when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?"),
        body,
        F.when(pattern.endswith("|"), r"\z"),
    )
