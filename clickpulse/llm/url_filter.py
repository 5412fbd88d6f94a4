"""Allow or block URLs: hand-written rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. Its labelled table is a bounded sample of the URLs that the rules judge,
so it carries the rules' sense over to hosts that no rule names.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import new_run_dir
from clickpulse.llm.common import ascii_lower, stored

#: (verdict, host and path): a rule holds for its host and all subdomains.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: Column | str) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path between the host and the first ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=URL_RULES) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def char_ngrams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """Character n-grams of host and path, each marked with the part it is from."""

    def grams(part: Column, mark: str, n: int) -> Column:
        framed = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))

    return F.concat(*[grams(part, mark, n) for part, mark in ((host, "h "), (path, "p ")) for n in sizes])


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules=URL_RULES,
    training_urls: int = 20_000,
    features: int = 1 << 16,
) -> DataFrame:
    """Verdict on every URL: ``row, host, path, rule, verdict``.

    ``row`` is the input row as a struct. ``rule`` is null where the classifier
    decided. It learns from about ``training_urls`` of the distinct URLs that
    a rule judges, picked by hash. Null URLs and those without ``://`` have an
    empty host and path, and are judged like all others. If the rules judge no
    URL at all there is nothing to learn, and the rest is allowed.
    """
    parsed = pages.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = parsed.where("fit is not null").select("host", "path", (F.col("fit.verdict") == "block").cast("double").alias("label"))
    one_in = max(1, ruled.count() // training_urls)
    picked = ruled.where(F.pmod(F.xxhash64("host", "path"), F.lit(one_in)) == 0).distinct()
    table = stored(picked.coalesce(8).withColumn("grams", char_ngrams(F.col("host"), F.col("path"))), "url-labels")
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    seen = {r["label"] for r in table.select("label").distinct().collect()}
    rule, by_rule = F.col("fit.rule").alias("rule"), F.col("fit.verdict")
    if len(seen) < 2:
        only = "block" if seen == {1.0} else "allow"
        return parsed.select("row", "host", "path", rule, F.coalesce(by_rule, F.lit(only)).alias("verdict"))
    model = LogisticRegression(maxIter=25, regParam=1e-3).fit(hashed.transform(table).select("label", "features"))
    # read back without its training summary, which holds the session and can't be sent to tasks
    saved = f"{new_run_dir(pages.sparkSession, 'url-model')}/model"
    model.save(saved)
    model = LogisticRegressionModel.load(saved)
    # only URLs without a rule need their n-grams
    grams = F.when(F.col("fit").isNull(), char_ngrams(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>"))
    judged = model.transform(hashed.transform(parsed.withColumn("grams", grams)))
    by_model = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("row", "host", "path", rule, F.coalesce(by_rule, by_model).alias("verdict"))
