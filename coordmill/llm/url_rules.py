"""URL rules applied without a join, by cascades of Bloom filters.

A rule covers a host with its subdomains and a start of the path.  Whether a
rule exists for some host and path is asked of a cascade: its first filter
holds the listed rules, the second those keys of the whole corpus that the
first wrongly accepts, the third the listed ones that the second wrongly
accepts, and so on until no error is left.  For the keys of that corpus the
answers are exact, and each task needs only the filters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordmill.llm.tables import stored
from coordmill.operators.lines import with_columns_once

#: Bits of one filter: every task holds the filters, so a longer list of rules must be split.
MOST_BITS = 1 << 30
#: Share of wrongly accepted keys in all filters but the first.
LATER_ERRORS = 0.01
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """An array of 64-bit words, given by a subquery that Spark runs once.

    A key sets six bits of one word for each of its probes.
    """

    words: Column
    size: int
    probes: int
    seed: int

    def accepts(self, key: str) -> Column:
        checks = [_probe(key, k, self.size, self.seed) for k in range(self.probes)]
        return reduce(Column.__and__, [F.get(self.words, at).bitwiseAND(bits) == bits for at, bits in checks])


def _probe(key: str, number: int, size: int, seed: int) -> tuple[Column, Column]:
    """The word that a probe of column ``key`` looks at and its six bits."""
    bits = [f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}, {number}, {seed}), {10 * k}) & 63))" for k in range(6)]
    return F.expr(f"int(pmod(xxhash64({seed}, {number}, {key}), {size}))"), F.expr(" | ".join(bits))


def bloom_filter(keys: DataFrame, count: int, errors: float, seed: int) -> BloomFilter:
    """Filter of the ``count`` keys in column ``key`` that accepts about a share ``errors`` of others.

    One probe lets about one key in a hundred pass and takes twelve bits per key.
    """
    probes = max(1, math.ceil(-math.log(errors, 100)))
    size = math.ceil(12 * probes * max(1, count) / 64)
    if 64 * size > MOST_BITS:
        raise ValueError(f"a filter of {count} rules needs {64 * size} bits, more than {MOST_BITS}: split the list")
    checks = [_probe("key", k, size, seed) for k in range(probes)]
    words = keys.select(F.inline(F.array(*[F.struct(at.cast("long").alias("id"), bits.alias("bits"))
                                           for at, bits in checks]))).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    whole = keys.sparkSession.range(size).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    row = whole.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda x: x["bits"]).alias("words"))
    return BloomFilter(stored(row, "bloom-filter").scalar(), size, probes, seed)


def cascade(listed: DataFrame, corpus: DataFrame, corpus_size: int) -> list[BloomFilter]:
    """Filters that tell the listed keys from all other keys of the corpus.

    Both tables have a column ``key``; ``corpus_size`` is at least the number of
    rows of ``corpus``.  It sets the errors of the first filter, so that as few keys
    stay for the second as are listed, however large the corpus is.
    """
    inside = stored(listed.select("key").where("key is not null").distinct(), "listed-keys")
    count = inside.count()
    outside, levels = corpus.select("key"), []
    errors = min(LATER_ERRORS, max(1, count) / max(1, corpus_size))
    while count:
        level = bloom_filter(inside, count, errors, len(levels))
        levels.append(level)
        wrong = outside.where(level.accepts("key"))
        if len(levels) == 1:
            wrong = wrong.distinct().join(inside, "key", "left_anti")
        inside, outside = stored(wrong, "false-positives"), inside
        count, errors = inside.count(), LATER_ERRORS
    return levels


def is_listed(levels: list[BloomFilter], key: str) -> Column:
    """Whether a key of the corpus, given by its column, is listed: an odd number of filters accept it before one doesn't."""
    answer = F.lit(len(levels) % 2 == 1)
    for k, level in reversed(list(enumerate(levels))):
        answer = F.when(level.accepts(key), answer).otherwise(F.lit(k % 2 == 1))
    return answer


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow", url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to each row of ``pages``.

    ``rules`` has host, path and verdict (allow or block).  A rule fits its host
    and all subdomains where the URL's path starts with the rule's; of several
    the longest counts, of equally long ones that with the longer host.  ``rule``
    is its host and path, null where none fits; the verdict is then ``unlisted``.
    Columns of those four names are replaced.  Null URLs have an empty host and
    path.  A rule listed as both is a block.
    """
    key = F.concat("host", "path")
    rules = rules.select(key.alias("key"), "verdict", F.size(F.split("host", "[.]")).alias("labels"),
                         F.length("path").alias("start"))
    # The ways to cut a URL that some rule needs: few, however long the list is.
    cuts = sorted(tuple(r) for r in rules.select("labels", "start").distinct().collect())
    host, path = host_and_path(F.col(url_col))
    cut_urls = with_columns_once(pages.drop("host", "path", "rule", "verdict"), {"host": host, "path": path})
    if not cuts:
        return cut_urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    def candidate(labels: int, start: int) -> Column:
        """The URL's host and path cut as some rule is, the rule itself if that fits."""
        domain = F.substring_index("host", ".", -labels)
        return F.when(F.length("path") >= start, F.struct(
            (F.length(domain) + start).alias("length"), F.length(domain).alias("domain"),
            F.concat(domain, F.substring("path", 1, start)).alias("key")))

    names = [f"_cut{k}" for k in range(len(cuts))]
    keyed = with_columns_once(cut_urls, {name: candidate(*cut) for name, cut in zip(names, cuts, strict=True)})
    corpus = keyed.select(F.explode(F.array(*[f"{name}.key" for name in names])).alias("key")).where("key is not null")
    size = pages.count() * len(cuts)
    blocked, allowed = [cascade(rules.where(F.col("verdict") == verdict), corpus, size) for verdict in ("block", "allow")]

    def fitting(name: str) -> Column:
        key = f"{name}.key"
        return F.when(is_listed(blocked, key), F.struct(f"{name}.*", F.lit("block").alias("verdict"))).when(
            is_listed(allowed, key), F.struct(f"{name}.*", F.lit("allow").alias("verdict")))

    judged = with_columns_once(keyed, {name + "_fit": fitting(name) for name in names})
    best = with_columns_once(judged, {"_best": F.greatest(*[name + "_fit" for name in names], F.lit(None))})
    return best.select(*cut_urls.columns, F.col("_best.key").alias("rule"),
                       F.coalesce("_best.verdict", F.lit(unlisted)).alias("verdict"))
