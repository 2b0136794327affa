"""Judges URLs by host and path rules, and the rest by two character models.

The URLs that a rule allows and those that a rule blocks train one model each: a
variable-order Markov model over characters with Witten-Bell smoothing, which
falls back from ``ORDER - 1`` characters of context to shorter ones.  A URL that
no rule fits is allowed or blocked by the difference of its two log-likelihoods
per character.  The threshold is calibrated on ruled URLs that were held out of
the training.

Everything is a DataFrame expression.  The models are tables of counts, and each
distinct run of ``ORDER`` characters is scored once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.decontamination import LOWER, UPPER
from wordloom.llm.tables import Scratch

ORDER = 5
START = "\u0002" * (ORDER - 1)
END = "\u0003"

#: Probability of any character without context, before counts: one of 2**16 codes.
BLANK = 1 / 65536


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both are empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _fitting(rules: list[tuple[str, str]], of: int) -> Column:
    """The rule (``of`` 0) or verdict (``of`` 1) of the longest rule that fits ``host`` and ``path``."""

    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        inside = (F.col("host") == domain) | F.endswith("host", F.lit(f".{domain}"))
        return inside & F.startswith("path", F.lit(f"/{start}"))

    longest_first = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    return F.coalesce(*[F.when(fits(r[0]), F.lit(r[of])) for r in longest_first], F.lit(None).cast("string"))


def _runs(texts: DataFrame, *keep: str) -> DataFrame:
    """Each character of a URL with the characters before it: ``run`` has ``ORDER`` characters."""
    whole = F.concat(F.lit(START), F.col("address"), F.lit(END))
    places = F.sequence(F.lit(1), F.length("address") + 1)
    return texts.select(*keep, "address", F.explode(places).alias("at")).select(
        *keep, "address", F.substring(whole, F.col("at"), F.lit(ORDER)).alias("run")
    )


def _log_ratios(ruled: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """``(run, ratio)``: log-likelihood of the last character under the accepted less the rejected model."""
    seen = _runs(ruled, "n", "verdict").groupBy("run").agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")]
    )
    orders = F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("k")
    grams = scratch.write(
        scratch.write(seen)
        .select("*", orders)
        .select(F.expr("right(run, k)").alias("gram"), "allow", "block")
        .groupBy("gram")
        .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    )
    contexts = grams.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context"), F.length("gram").alias("k")).agg(
        *[F.sum(v).alias(f"all_{v}") for v in ("allow", "block")],
        *[F.sum((F.col(v) > 0).cast("long")).alias(f"kinds_{v}") for v in ("allow", "block")],
    )
    steps = (
        wanted.select("run", orders)
        .select("run", "k", F.expr("right(run, k)").alias("gram"))
        .withColumn("context", F.expr("left(gram, k - 1)"))
        .join(contexts, ["context", "k"])
        .join(grams, "gram", "left")
        .na.fill(0, ["allow", "block"])
        .groupBy("run")
        .agg(F.sort_array(F.collect_list(F.struct("k", *[f"{a}{v}" for v in ("allow", "block") for a in ("", "all_", "kinds_")]))).alias("steps"))
    )

    def likelihood(v: str) -> str:
        step = f"(x.{v} + x.kinds_{v} * p) / (x.all_{v} + x.kinds_{v})"
        return f"ln(aggregate(steps, {BLANK}D, (p, x) -> if(x.all_{v} > 0, {step}, p)))"

    return steps.select("run", F.expr(f"{likelihood('allow')} - {likelihood('block')}").alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages (page_id, url)``.

    ``rules`` are pairs such as ``("example.com/en/", "block")``: a host, which
    also stands for its subdomains, and the start of a path.  The longest fitting
    rule decides.  Without one, ``verdict`` comes from the models, and ``score``
    is the log-likelihood difference per character less the threshold: negative
    scores are blocked.  Null URLs and URLs without ``://`` have an empty host
    and path and are judged by the models too.  If the rules do not yield
    examples of both kinds, all other URLs are allowed.  Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = url_parts(F.col("url"))
    pages = (
        pages.select("page_id", "url")
        .select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("url"))
        .withColumn("rule", _fitting(rules, 0))
        .withColumn("verdict", _fitting(rules, 1))
        # The models see all of the URL, query and fragment included.
        .withColumnRenamed("url", "address")
    )
    texts = scratch.write(pages.groupBy("address", "verdict").agg(F.count(F.lit(1)).alias("n")))
    held_out = F.pmod(F.crc32(F.col("address").cast("binary")), F.lit(5)) == 0
    ruled = texts.where("verdict is not null")
    judged = texts.where(F.col("verdict").isNull() | held_out)

    wanted = _runs(judged).select("run").distinct()
    ratios = scratch.write(_log_ratios(ruled.where(~held_out), wanted, scratch))
    scores = scratch.write(
        _runs(judged, "verdict", "n").join(ratios, "run").groupBy("address", "verdict", "n").agg(F.avg("ratio").alias("score"))
    )
    spread = {
        r["verdict"]: (r["mean"], r["sd"] or 0.0)
        for r in scores.where("verdict is not null")
        .groupBy("verdict")
        .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd"))
        .collect()
    }
    threshold = -math.inf
    if len(spread) == 2:
        (a, sa), (b, sb) = spread["allow"], spread["block"]
        threshold = (a * sb + b * sa) / (sa + sb) if sa + sb > 0 else (a + b) / 2
    scores = scores.where("verdict is null").select("address", (F.col("score") - F.lit(threshold)).alias("score"))
    left = pages.join(scores, "address", "left")
    score = F.when(F.col("verdict").isNull(), F.col("score"))
    by_model = F.when(F.col("score") < 0, "block").otherwise("allow")
    return left.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), score.alias("score"))
