"""Rule-based URL classification, falling back to boosted trees on lexical features. Uses only built-in Spark functions."""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.filters.boosting import BoostedTrees, BoostingSettings, fit_trees
from loadwright.llm.frames import sample_by_hash
from loadwright.operators.projections import with_columns_evaluated_once
from loadwright.sources.scratch import Scratch

# Number of hash buckets for suffixes, which bounds the size of the broadcast statistics table.
SUFFIX_BUCKETS = 2**16
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 20
# Number of trailing host labels in each suffix type.
SUFFIX_DEPTHS = {"tld": 1, "domain": 2}

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[.]')",
    "path_depth": "regexp_count(path, '/[^/]')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*([?][^#]*)'), '[?&][^&]')",
    "entropy": """aggregate(
        transform(array_remove(array_distinct(split(url, '')), ''), c -> 1 - length(replace(url, c)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share))""",
}
FEATURES = [
    *LEXICAL_FEATURES,
    *(
        f"{suffix}_{metric}"
        for suffix in SUFFIX_DEPTHS
        for metric in ("urls", "block_rate")
    ),
]


def parse_host_and_path(url_col: str = "url") -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no '://'."""
    host, path = (
        F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (both null if no rule matches).

    A rule such as 'example.org/es/' matches that host and all its subdomains, with a prefix match on the path.
    """
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    if rules:
        sorted_rules = sorted(rules, key=lambda rule: (-len(rule), rule))
        best_match = F.coalesce(
            *(
                F.when(_matches_rule(rule), _build_verdict_struct(rule, rules[rule]))
                for rule in sorted_rules
            )
        )
    return pages.withColumns(parse_host_and_path()).withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(
        slash + path
    )


def _build_verdict_struct(rule: str, verdict: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts of labelled and blocked URLs per host suffix, plus the overall block rate."""

    counts: DataFrame
    block_rate: float

    @classmethod
    def of(
        cls, labelled_urls: DataFrame, block_rate: float, scratch: Scratch
    ) -> "SuffixStatistics":
        buckets = labelled_urls.select(
            "label",
            F.explode(F.array(*map(_suffix_bucket, SUFFIX_DEPTHS))).alias("bucket"),
        )
        counts = buckets.groupBy("bucket").agg(
            F.count("*").alias("urls"), F.sum("label").alias("blocked")
        )
        return cls(scratch.keep(counts), block_rate)

    def features(self, urls: DataFrame) -> DataFrame:
        """Add the FEATURES columns to a DataFrame with `url`, `host` and `path` columns."""
        for suffix in SUFFIX_DEPTHS:
            urls = urls.withColumn("bucket", _suffix_bucket(suffix)).join(
                F.broadcast(self.counts), "bucket", "left"
            )
            url_count = F.coalesce("urls", F.lit(0))
            blocked_count = F.coalesce("blocked", F.lit(0))
            # Treat rare suffixes as unseen to prevent target leakage from a URL's own label.
            is_frequent = url_count >= PRIOR_URLS
            rate = F.when(
                is_frequent,
                (blocked_count + PRIOR_URLS * self.block_rate)
                / (url_count + PRIOR_URLS),
            )
            metrics = {
                "urls": F.when(is_frequent, url_count).otherwise(0),
                "block_rate": rate.otherwise(self.block_rate),
            }
            urls = urls.withColumns(
                {f"{suffix}_{name}": value for name, value in metrics.items()}
            )
            urls = urls.drop("bucket", "urls", "blocked")
        return urls.withColumns(
            {name: F.expr(sql) for name, sql in LEXICAL_FEATURES.items()}
        )


def _suffix_bucket(suffix: str) -> Column:
    host_suffix = F.substring_index("host", ".", -SUFFIX_DEPTHS[suffix])
    return F.pmod(F.xxhash64(F.lit(suffix), host_suffix), F.lit(SUFFIX_BUCKETS))


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 100_000,
    settings: BoostingSettings = BoostingSettings(),
) -> UrlModel:
    """Train a URL classifier on (url, verdict) rows, ignoring null URLs and verdicts other than 'allow' or 'block'.

    Suffix statistics are computed over all examples. The trees are fitted on at most `max_examples` rows, sampled by
    URL hash. Examples are deduplicated. With no examples, the model blocks nothing.
    """
    scratch = Scratch(labelled_urls.sparkSession)
    examples = labelled_urls.filter(
        F.col("verdict").isin("allow", "block") & F.col("url").isNotNull()
    )
    examples = examples.select(
        "url", (F.col("verdict") == "block").cast("int").alias("label")
    ).distinct()
    examples = examples.withColumns(parse_host_and_path())
    examples, stats = scratch.keep_and_measure(
        examples, rows=F.count("*"), rate=F.avg("label")
    )
    suffix_stats = SuffixStatistics.of(examples, stats["rate"] or 0.0, scratch)
    sample = sample_by_hash(examples, "url", stats["rows"], max_examples)
    return UrlModel(
        suffix_stats, fit_trees(suffix_stats.features(sample), FEATURES, settings)
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` based on the `url` column, without a shuffle.

    A matching rule determines the verdict. Otherwise it is 'block' if the model's score exceeds `threshold` and
    'allow' if not. Null URLs are treated as empty strings. Rows are classified independently, and empty input
    returns an empty result.
    """
    pages_with_rules = apply_rules(pages.drop("block_score"), rules)
    urls = pages_with_rules.select(
        F.struct("*").alias("page"),
        F.coalesce("url", F.lit("")).alias("url"),
        "host",
        "path",
    )
    vectors = with_columns_evaluated_once(
        model.suffixes.features(urls), vector=model.trees.feature_vector()
    )
    scored = vectors.select(
        "page.*", model.trees.probability("vector").alias("block_score")
    )
    predicted_verdict = F.when(F.col("block_score") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
