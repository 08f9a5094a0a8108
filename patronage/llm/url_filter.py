"""Block or allow web pages by lists of hosts and paths.

Listed URLs are few beside the pages, so a Bloom filter settles most pages: each
key sets its bits within one 64-bit block, hence one memory access per test.
What passes may still be unlisted; an exact join with the list removes it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4  # set per key, out of the 64 of its block


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def block_and_bits(key: Column, n_blocks: int) -> tuple[Column, Column]:
    """The block of a key and the bits it sets there."""
    hashed, mask = F.xxhash64(key), F.lit(0).cast("long")
    for k in range(BITS):
        bit = F.shiftrightunsigned(hashed, 40 + 6 * k).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(hashed.bitwiseAND((1 << 40) - 1), F.lit(n_blocks)), mask


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", bits_per_rule: int = 16, most_blocks: int = 1 << 22) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (any columns, url among them).

    ``rules`` has host, path and verdict ("allow" or "block").  A rule holds for its
    host and all subdomains where the page's path starts with the rule's.  The
    longest rule wins, of equal ones that with the longer host, then "block".
    Pages without a rule, among them those without a host, get ``otherwise``.  The
    filter takes ``bits_per_rule`` bits a rule and 8 bytes x ``most_blocks`` at most;
    beyond that more pages reach the join and the result stays the same.  Rules
    without host are left out.  Columns of ``pages`` with the new names are replaced.
    """
    spark = pages.sparkSession
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    listed = rules.where("host <> ''").select(host.alias("_host"), F.coalesce("path", F.lit("")).alias("_path"), "verdict").distinct()
    listed = listed.withColumn("_key", F.concat("_host", "_path"))
    # path lengths are as few as the longest path has characters
    shape = listed.agg(F.count("*").alias("n"), F.collect_set(F.length("_path")).alias("lengths")).first()
    n_blocks = min(most_blocks, max(1, shape["n"] * bits_per_rule // 64))
    block, mask = block_and_bits(F.col("_key"), n_blocks)
    words = np.zeros(n_blocks, np.int64)
    for r in listed.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits")).toLocalIterator():
        words[r["block"]] = r["bits"]
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def may_be_listed(block: pd.Series, mask: pd.Series) -> pd.Series:
        return pd.Series(shared.value[block.to_numpy()] & mask.to_numpy() == mask.to_numpy())

    host, path = url_parts(F.col("_url"))
    urls = pages.select(F.col("url").alias("_url")).where("url is not null").distinct().select("_url", host.alias("_of"), path.alias("_at"))
    labels = F.split("_of", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*map(F.lit, sorted(shape["lengths"]))) if shape["lengths"] else F.array().cast("array<int>")
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("_at")), lambda n: F.left("_at", n))
    keys = urls.select("_url", "_at", F.explode(suffixes).alias("_host")).select("_url", "_host", F.explode(starts).alias("_path"))
    keys = keys.withColumn("_key", F.concat("_host", "_path"))
    block, mask = block_and_bits(F.col("_key"), n_blocks)
    hits = keys.where(may_be_listed(block, mask)).join(listed, ["_key", "_host", "_path"])
    order = F.struct(F.length("_key"), F.length("_host"), F.col("verdict"))
    best = hits.groupBy("_url").agg(F.max_by(F.struct("_key", "verdict"), order).alias("_best"))

    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    return pages.join(best, F.col("url") == F.col("_url"), "left").select(
        *pages.columns, host.alias("host"), path.alias("path"), F.col("_best._key").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
