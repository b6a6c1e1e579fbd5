"""URL filter: explicit rules first, then a character language-model ratio.

Two Markov models of variable order learn how accepted and rejected URLs are written.  A URL that no rule
covers is blocked if the rejected model explains its characters better, by more than a margin that
nearly all accepted URLs of hosts held out from training keep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import staged

# Letters, one digit for all, common marks, and one sign for anything else: 32 in all.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_~"
ORDER = 4
# Words of a host name that show its subject; such pages are rejected examples, whatever a rule says.
REJECTED_WORDS = ("adult", "porn", "xxx", "casino", "bets", "gambling", "pills", "viagra", "spam", "ads")
# Kinds of examples; one in HELD_OUT accepted hosts only checks the models.
ACCEPTED, REJECTED, CHECKED = 0, 1, 2
HELD_OUT = 4


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and a path prefix, as in ``example.org/es/``; it covers subdomains as well."""

    verdict: str
    site: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of ``url``; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of verdict and site; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,site:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        name, slash, rest = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.site).alias("site"))).otherwise(found)
    return found


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each character's text number, and the number of the ORDER characters that end in it."""
    lookup = np.full(256, len(ALPHABET) - 1, np.int64)
    lookup[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
    lookup[48:58] = ALPHABET.index("0")
    data = [np.frombuffer((t or "").lower().encode(), np.uint8) for t in texts.to_pylist()]
    size = np.array([len(x) for x in data], np.int64)
    start = np.full(ORDER - 1, ord("~"), np.uint8)
    codes = lookup[np.concatenate([x for d in data for x in (start, d)])] if data else np.zeros(0, np.int64)
    gram = np.zeros(len(codes), np.int64)
    for back in range(ORDER):
        gram[back:] += codes[:len(codes) - back] << 5 * back
    text = np.repeat(np.arange(len(data)), size + ORDER - 1)
    first = np.repeat(np.cumsum(size + ORDER - 1) - size, size + ORDER - 1)
    inside = np.arange(len(codes)) >= first
    return text[inside], gram[inside]


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each gram's last character after the ones before it.

    A context backs off to its shorter ends the more, the more different characters have followed it.
    """
    share = np.full(len(ALPHABET), 1 / len(ALPHABET))
    for length in range(1, ORDER + 1):
        seen = counts.reshape(-1, len(ALPHABET) ** length).sum(axis=0).reshape(-1, len(ALPHABET))
        kinds = (seen > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(share.reshape(-1, len(ALPHABET)), (len(seen) // max(1, len(share) // len(ALPHABET)), 1))
        share = ((seen + np.maximum(kinds, 1) * shorter) / (seen.sum(axis=1, keepdims=True) + np.maximum(kinds, 1))).reshape(-1)
    return np.log(share).astype(np.float32)


def url_scores(url: Column, ratio: np.ndarray) -> Column:
    """Mean over the characters of ``url`` of how much likelier the rejected model finds them; 0 for an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        text, gram = _grams(texts)
        total = np.bincount(text, ratio[gram], len(texts))
        return pa.array(total / np.maximum(np.bincount(text, minlength=len(texts)), 1))
    return score(url)


def written_part(host: Column, path: Column, rules: list[Rule]) -> Column:
    """What the models read of a URL: all but the top-level domain and a first path segment that a rule names.

    Rules choose the examples by just these parts, which would look telling without saying anything about other
    URLs.  Each run of digits counts as one.
    """
    sections = {r.site.partition("/")[2].partition("/")[0] for r in rules} - {""}
    named = "|".join(re.escape(s) for s in sorted(sections)) or "(?!)"
    return F.regexp_replace(F.concat(F.regexp_replace(host, r"\.[^.]*$", ""), F.regexp_replace(path, rf"^/(?:{named})(?=/|$)", "")),
                            "[0-9]+", "0")


def judge_urls(pages: DataFrame, rules: list[Rule], rejected_words: tuple[str, ...] = REJECTED_WORDS,
               false_alarms: float = 0.001) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): host, path, rule, verdict (allow or block) and score.

    Rejected examples are URLs whose host has one of ``rejected_words`` between its dots and hyphens, or that a rule
    for a whole site blocks; accepted examples are the other URLs that a rule allows.  URLs that differ only in
    numbers count once, so one large site doesn't set the models.  A URL without a rule is blocked if the rejected model
    explains it better than the accepted one, and by more than for all but a share of ``false_alarms`` of the accepted
    examples on hosts held out from training.  Without examples of both kinds it is allowed.  Repeated rows are judged
    alike, a null URL has an empty host and path and is allowed, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    written = written_part(F.col("host"), F.col("path"), rules)
    bad = F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(rejected_words)).cast("array<string>"))
    bad = bad | F.coalesce((F.col("rule.verdict") == "block") & F.col("rule.site").rlike("^[^/]*/?$"), F.lit(False))
    part = F.when(bad, REJECTED).when(F.pmod(F.xxhash64("host"), F.lit(HELD_OUT)) == 0, CHECKED).otherwise(ACCEPTED)
    examples = staged(known.where(bad | (F.col("rule.verdict") == "allow")).select(written.alias("url"), part.alias("part"))
                      .where("url != ''").distinct(), "url-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, gram = _grams(batch.column(0))
            kind = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            cell, n = np.unique(kind[text] << 5 * ORDER | gram, return_counts=True)
            yield pa.record_batch({"cell": pa.array(cell), "n": pa.array(n.astype(np.int64))})

    # The alphabet bounds the number of grams, and so both the result and the models.
    grams = (examples.where(F.col("part") != CHECKED).mapInArrow(count, "cell bigint, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(2 << 5 * ORDER)
    counts[grams["cell"]] = grams["n"]
    accepted, rejected = counts.reshape(2, -1)
    ratio = log_probabilities(rejected) - log_probabilities(accepted)
    limit = None
    if accepted.any() and rejected.any():
        usual = examples.where(F.col("part") == CHECKED).select(url_scores(F.col("url"), ratio).alias("score")).agg(
            F.percentile_approx("score", 1 - false_alarms, 10_000)).first()[0]
        limit = max(usual or 0.0, 0.0)
    return known.select("page_id", "host", "path", F.col("rule.site").alias("rule"), F.col("rule.verdict").alias("verdict"),
                        url_scores(written, ratio).alias("score")).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") > F.lit(limit), "block").otherwise("allow")))
