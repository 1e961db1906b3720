"""URL filtering with site rules and mined association rules, using only DataFrame functions.

Site rules allow or block known hosts and paths. For other URLs, FP-growth mines the token itemsets
associated with blocked URLs, which are then matched through an inverted index.
"""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import skew_aware_join
from tapehouse.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
MAX_RULE_TOKENS = 3

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TOKENS_PER_BLOCK = 3


@dataclass(frozen=True)
class PruningThresholds:
    """Minimum support, blocked URL count and confidence required of a mined rule."""

    least_support: float = 0.002
    least_urls: int = 3
    least_confidence: float = 0.95


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS, group_index)


def extract_host() -> Column:
    return F.translate(_extract_url_part(1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_tokens() -> Column:
    """Return the distinct host, path and query tokens, such as ``host:casino`` or ``path:de``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _distinct_urls(pages: DataFrame) -> DataFrame:
    return pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct()


def match_site_rules(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` for each distinct URL that matches a site rule.

    A ``(host, path, verdict)`` rule matches by path prefix on its host and all subdomains. The
    longest rule takes precedence, with ties going to block rules. Rules with a null are ignored.
    """
    rules = site_rules.select(
        F.lower("host").alias("suffix"), "path", "verdict"
    ).dropna()
    max_host_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    suffixes = [
        F.substring_index("host", ".", -count)
        for count in range(1, max_host_labels + 1)
    ]
    urls = _distinct_urls(pages).withColumns(
        {"host": extract_host(), "url_path": _extract_url_part(2)}
    )
    candidates = urls.withColumn(
        "suffix", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    rule = F.concat("suffix", "path")
    return (
        skew_aware_join(candidates, rules, ["suffix"])
        .filter(F.col("url_path").startswith(F.col("path")))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
                "longest"
            )
        )
        .select("url", "longest.rule", "longest.verdict")
    )


def mine_block_rules(
    labelled: DataFrame, thresholds: PruningThresholds = PruningThresholds()
) -> DataFrame:
    """Mine ``tokens => block`` association rules with their ``support`` and ``confidence``.

    ``labelled`` has the columns ``url`` and ``blocked``. Rows with a null are dropped, and URLs are
    deduplicated, counting as blocked if any of their rows is. All frequent itemsets of up to
    `MAX_RULE_TOKENS` tokens are considered. A rule is pruned if a proper subset is also a rule.
    """
    by_url = labelled.select("url", "blocked").dropna().groupBy("url")
    urls = materialize_as_parquet(
        by_url.agg(F.max("blocked").alias("blocked")).withColumn(
            "held", _extract_url_tokens()
        )
    )
    url_count = urls.count()
    min_count = max(thresholds.least_urls, thresholds.least_support * url_count)
    hits = F.count_if("blocked")
    metrics = hits.alias("hits"), (hits / F.count("*")).alias("confidence")
    is_confident = F.col("confidence") >= thresholds.least_confidence

    url_tokens = urls.select("url", "blocked", F.explode("held").alias("token"))
    frequent_tokens = materialize_as_parquet(
        url_tokens.groupBy("token")
        .agg(
            *metrics,
            F.count("*").alias("urls"),
            F.bit_xor(F.xxhash64("url")).alias("extent"),
        )
        .filter(F.col("hits") >= min_count)
    )
    # Skip tokens that meet the confidence threshold alone, and keep one representative of tokens
    # that occur in exactly the same URLs. Neither changes which labelled URLs the rules match.
    equivalent_tokens = frequent_tokens.filter(~is_confident).groupBy("urls", "extent")
    candidate_tokens = equivalent_tokens.agg(F.min("token").alias("token"))
    candidate_url_tokens = skew_aware_join(
        url_tokens.filter("blocked"), candidate_tokens, ["token"]
    )
    itemsets = _mine_frequent_itemsets(candidate_url_tokens, min_count)
    itemset_stats = (
        _matches(urls, _with_rarest_token(itemsets, frequent_tokens))
        .groupBy("tokens", "anchor")
        .agg(*metrics)
    )
    singleton_stats = frequent_tokens.select(
        F.array("token"), "token", "hits", "confidence"
    )
    rules = materialize_as_parquet(
        itemset_stats.union(singleton_stats).filter(
            is_confident & (F.col("hits") >= min_count)
        )
    )
    subset_matches = _matches(rules.select(F.col("tokens").alias("held")), rules)
    redundant_rules = (
        subset_matches.filter(F.size("held") > F.size("tokens"))
        .select("held")
        .toDF("tokens")
    )
    return rules.join(redundant_rules, "tokens", "left_anti").select(
        "tokens", "anchor", (F.col("hits") / url_count).alias("support"), "confidence"
    )


def _mine_frequent_itemsets(url_tokens: DataFrame, min_count: float) -> DataFrame:
    """Return a superset of the two- and three-token itemsets in at least ``min_count`` URLs.

    FP-growth would enumerate every subset of a long, frequent URL, so each URL's tokens are split
    into blocks and every combination of three blocks forms a basket. Each short itemset still
    appears in a basket, but may appear in several, so the caller must recount its support.
    """
    tokens_by_url = url_tokens.groupBy("url").agg(
        F.sort_array(F.collect_list("token")).alias("held")
    )
    block_count = F.greatest(
        F.ceil(F.size("held") / _TOKENS_PER_BLOCK), F.lit(MAX_RULE_TOKENS)
    )
    block_index, blocks = F.lit(-1), []
    for i in range(MAX_RULE_TOKENS):
        next_indices = F.sequence(
            block_index + 1, block_count.cast("int") - MAX_RULE_TOKENS + i
        )
        tokens_by_url = tokens_by_url.withColumn(f"block_{i}", F.explode(next_indices))
        block_index = F.col(f"block_{i}")
        blocks.append(
            F.slice("held", block_index * _TOKENS_PER_BLOCK + 1, _TOKENS_PER_BLOCK)
        )
    baskets = materialize_as_parquet(
        tokens_by_url.select(F.concat(*blocks).alias("items"))
    )
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    short_itemsets = itemsets.filter(F.size("items").between(2, MAX_RULE_TOKENS))
    return short_itemsets.select(F.sort_array("items").alias("tokens"))


def _with_rarest_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Index each itemset by its rarest token (``anchor``) to keep the posting lists short."""
    itemset_tokens = itemsets.withColumn("token", F.explode("tokens"))
    rarest_token = F.min(F.struct("urls", "token"))["token"].alias("anchor")
    return materialize_as_parquet(
        skew_aware_join(itemset_tokens, frequent_tokens, ["token"])
        .groupBy("tokens")
        .agg(rarest_token)
    )


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules on ``anchor``, keeping pairs where ``held`` contains every rule token."""
    candidates = skew_aware_join(
        urls.withColumn("anchor", F.explode("held")), rules, ["anchor"]
    )
    return candidates.filter(F.size(F.array_except("tokens", "held")) == 0)


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, the site ``rule``, ``verdict`` and ``mined_rule`` to each row.

    A matching site rule takes precedence. Otherwise a URL is blocked if it contains all tokens of
    a mined rule, and the match with the highest confidence is reported. A ``url`` that is null or
    lacks ``://`` has an empty host and path and is allowed. All rows and other columns are
    preserved; existing columns with these five names are overwritten.
    """
    rule_priority = F.struct(
        "confidence", "support", F.array_join("tokens", " ").alias("name")
    )
    mined_matches = (
        _matches(
            _distinct_urls(pages).withColumn("held", _extract_url_tokens()),
            materialize_as_parquet(mined_rules),
        )
        .groupBy("url")
        .agg(F.max(rule_priority)["name"].alias("mined_rule"))
    )
    df = pages.select("url", F.struct("*").alias("row"))
    df = skew_aware_join(df, match_site_rules(pages, site_rules), ["url"], "left")
    df = skew_aware_join(df, mined_matches, ["url"], "left")
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    classified_row = (
        F.col("row")
        .withField("host", extract_host())
        .withField("path", _extract_url_part(2))
        .withField("rule", F.col("rule"))
        .withField("verdict", F.coalesce("verdict", mined_verdict))
        .withField("mined_rule", F.col("mined_rule"))
    )
    return df.select(classified_row.alias("row")).select("row.*")
