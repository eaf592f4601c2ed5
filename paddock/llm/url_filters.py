"""URL filters: block and allow rules on hosts and paths.

A rule (host, path) fits the host and all its subdomains where the URL's path
starts with the rule's.  Each URL expands into every pair of a host suffix and
a path prefix, which meets the rules by equality of a short hash prefix; the
full digests then confirm the match.  The longest rule wins (of equally long
ones the longer host, then ``block``); a URL that no rule fits is allowed.

URLs are judged once per distinct host and path, so a page that a third of all
rows share is expanded once.

Edge cases: a null URL, or one without ``://``, has an empty host and path and
fits no rule with a host; repeated rows each keep their row; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("\n"), path), 256))


def _short(digest: str) -> Column:
    return F.substring(digest, 1, 4)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict) of every page.

    ``rules`` has the columns host, path and verdict (``block`` or ``allow``).
    """
    rules = (rules.select("host", "path", "verdict", F.concat("host", "path").alias("rule"))
             .withColumn("digest", _digest(F.col("host"), F.col("path"))))
    # A rule's path can only be as long as one of these, so no other prefix is expanded.
    lengths = rules.agg(F.coalesce(F.collect_set(F.char_length("path")), F.array())).first()[0]
    pages = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"),
                       lambda n: n <= F.char_length("path"))
    expressions = (pages.select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes))
                   .withColumn("prefix", F.explode(F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))))
                   .withColumn("own", _digest(F.col("suffix"), F.col("prefix")))
                   .select("host", "path", "own"))
    rules = rules.select("rule", "verdict", "digest", F.char_length("host").alias("host_length"))
    strength = F.struct(F.char_length("rule"), "host_length", "verdict", "rule")
    judged = (expressions.join(rules, (_short("own") == _short("digest")) & (F.col("own") == F.col("digest")))
              .groupBy("host", "path").agg(F.max(strength).alias("best"))
              .select("host", "path", "best.rule", "best.verdict"))
    return (pages.join(judged, ["host", "path"], "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))
