"""Judging URLs by host and path rules, and by boosted trees where no rule fits.

URLs that a rule judges are the labelled examples. Gradient-boosted trees learn
from their lexical features and judge the rest. Everything is DataFrame expressions
and Spark's own classifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.plans.materialize import materialize

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Lexical features, as SQL over url, host and path.
FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "labels": "length(host) - length(replace(host, '.', ''))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "hyphens": "length(url) - length(replace(url, '-', ''))",
    "parameters": "if(instr(url, '?') > 0, 1 + length(url) - length(replace(url, '&', '')), 0)",
    "has_fragment": "int(instr(url, '#') > 0)",
    "secure": "int(url like 'https%')",
    "suffix_length": "length(substring_index(host, '.', -1))",
    "last_segment_length": "length(substring_index(path, '/', -1))",
    "entropy": "aggregate(transform(array_distinct(split(url, '')), c -> (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)),"
    " 0D, (total, share) -> total - if(share > 0, share * log2(share), 0D))",
}
SUFFIX_FEATURES = ("suffix_share", "suffix_blocked")


def rule_for(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null.

    A rule is written host/path. It fits its host and all subdomains when the path
    starts with the rule's. The rules become one expression, so they are meant to be
    a list of hand-kept exceptions, not a table.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most_examples: int = 20_000, trees: int = 20) -> DataFrame:
    """page_id, url, host, path, rule, verdict and `blocked_score` of every page.

    The host is lower-cased in A-Z only. Where a rule fits, it decides. Elsewhere the
    trees do, trained on up to `most_examples` URLs that a rule judges (those with the
    smallest hashes). How often URLs of a host suffix are blocked is counted on one half
    of the judged URLs and learned from on the other. If the rules judge no URL, or all
    the same way, there is nothing to learn and the rest take that verdict, else allow.
    A null or empty url, or one without ://, has an empty host and path.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", "url", F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER).alias("host"), F.regexp_extract(url, _PARTS, 2).alias("path"))
    fit = rule_for(rules, F.col("host"), F.col("path"))
    judged = parts.withColumn("_fit", fit).withColumn("suffix", F.substring_index("host", ".", -1))
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    blocked = (F.col("_fit.verdict") == BLOCK).cast("double")
    suffixes = judged.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(half == 0, blocked)).alias("_blocked"), F.count(F.when(half == 0, blocked)).alias("_judged")
    )
    totals = suffixes.agg(F.sum("_n").alias("_all"))
    suffixes = materialize(
        suffixes.join(totals, F.lit(True)).select(
            "suffix", (F.col("_n") / F.col("_all")).alias("suffix_share"), ((F.coalesce("_blocked", F.lit(0.0)) + 1) / (F.col("_judged") + 2)).alias("suffix_blocked")
        )
    )
    plain = {name: F.coalesce(F.expr(f"double({rule})"), F.lit(0.0)) for name, rule in FEATURES.items()}
    inputs = [*FEATURES, *SUFFIX_FEATURES]
    assemble = VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep")
    examples = (
        judged.where("_fit is not null and url is not null")
        .where(half == 1)
        .select("url", "host", "path", "suffix", blocked.alias("label"))
        .orderBy(F.xxhash64("url", F.lit(1)), "url")
        .limit(most_examples)
        .join(suffixes, "suffix")
        .withColumns(plain)
    )
    examples = materialize(assemble.transform(examples).select("_features", "label"))
    classes = [r[0] for r in examples.groupBy("label").count().collect()]
    if len(classes) < 2:
        default = BLOCK if classes == [1.0] else ALLOW
        scored = judged.withColumn("blocked_score", F.lit(float(default == BLOCK)))
    else:
        model = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="blocked_score", maxIter=trees, maxDepth=4, seed=1).fit(examples.coalesce(4))
        model = model.setRawPredictionCol("").setProbabilityCol("")
        scored = model.transform(assemble.transform(judged.join(suffixes, "suffix", "left").withColumns(plain)))
    verdict = F.coalesce("_fit.verdict", F.when(F.col("blocked_score") > 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "url", "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"), "blocked_score")
