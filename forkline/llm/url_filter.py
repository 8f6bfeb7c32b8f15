"""Accept or reject web pages by their address.

Host and path rules decide what they cover.  Every other address is judged by
two character language models, one of accepted and one of rejected addresses.
The models are variable-order Markov chains: the chance of a character after
the ``order`` characters before it, smoothed towards ever shorter contexts.
An address is accepted if its mean log-likelihood ratio per character exceeds a
threshold calibrated on the addresses that the rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Verdict, host and path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """ASCII-lower-cased text between ``://`` and the path; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        rule = F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(addresses: DataFrame, order: int, *keep: str) -> DataFrame:
    """One row per character: the character after the ``order`` before it."""
    padded = F.concat(F.lit("\x02" * order), F.col("address"), F.lit("\x03"))
    starts = F.sequence(F.lit(1), F.char_length("address") + 1)
    return addresses.select(*keep, padded.alias("padded"), F.explode(starts).alias("at")).select(
        *keep, F.expr(f"substring(padded, at, {order + 1})").alias("gram")
    )


def gram_ratios(addresses: DataFrame, order: int, strength: float = 4.0) -> DataFrame:
    """log10 ratio of a character's chance under both models: (gram, ratio).

    ``addresses`` has address, accepted (null where unknown) and n, the number
    of pages.  Chances are smoothed from the shortest context on: each longer one adds
    its counts to ``strength`` pseudo-counts spread as the shorter one says.
    """
    counts = [F.coalesce(F.sum(F.when(F.col("accepted") == kind, F.col("n"))), F.lit(0)).alias(name)
              for name, kind in (("yes", True), ("no", False))]
    full = _grams(addresses, order, "accepted", "n").groupBy("gram").agg(*counts)
    level = None
    for length in range(1, order + 2):
        seen = full.groupBy(F.expr(f"right(gram, {length})").alias("gram")).agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no")
        )
        context = Window.partitionBy(F.expr(f"left(gram, {length - 1})"))
        seen = seen.withColumns({"all_yes": F.sum("yes").over(context), "all_no": F.sum("no").over(context)})
        if level is None:
            seen = seen.withColumns({"p_yes": F.lit(1.0 / 256), "p_no": F.lit(1.0 / 256)})
        else:
            shorter = level.withColumnRenamed("gram", "suffix")
            seen = seen.withColumn("suffix", F.expr(f"right(gram, {length - 1})")).join(shorter, "suffix")
        level = seen.select(
            "gram",
            ((F.col("yes") + strength * F.col("p_yes")) / (F.col("all_yes") + strength)).alias("p_yes"),
            ((F.col("no") + strength * F.col("p_no")) / (F.col("all_no") + strength)).alias("p_no"),
        )
    return level.select("gram", F.log10(F.col("p_yes") / F.col("p_no")).alias("ratio"))


def filter_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]] = RULES,
    order: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """A verdict for every page: allow or block.

    Returns the page id, host, path, rule (null if none fits), verdict and
    ratio (mean log10 likelihood ratio per character; above the threshold:
    accepted).  A null address or one without ``://`` has an empty host and path
    and is judged by the models like any other.  Without rule-decided addresses
    of both kinds the threshold is zero.  Repeated rows are kept.
    """
    url = F.col(f"`{url_col}`")
    judged = pages.select(F.col(f"`{id_col}`"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("address", F.concat("host", "path"))
    addresses = judged.groupBy("address").agg(
        F.count("*").alias("n"), F.first(F.col("found.verdict") == "allow").alias("accepted")
    )
    ratios = _grams(addresses, order, "address").join(gram_ratios(addresses, order), "gram")
    scored = ratios.groupBy("address").agg(F.avg("ratio").alias("ratio"))
    scored = scored.join(addresses.select("address", "accepted"), "address")
    shared_dir(pages.sparkSession)
    scored = scored.checkpoint()
    # Between the accepted addresses that look worst and the rejected that look best.
    low, high = scored.agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("ratio")), 0.05),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("ratio")), 0.95),
    ).first()
    threshold = 0.0 if low is None or high is None else (low + high) / 2
    verdict = F.when(F.col("ratio") > threshold, "allow").otherwise("block")
    return judged.join(scored.select("address", "ratio"), "address").select(
        F.col(f"`{id_col}`"), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), verdict).alias("verdict"), "ratio",
    )
