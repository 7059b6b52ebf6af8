"""Secret scans that look at every distinct text once per rule version.

Texts are addressed by their content: all paths and historical versions with
the same text are one blob.  A ledger keeps, for each blob and rule version
scanned so far, the spans that were found, none included.  A scan runs only the
pairs that the ledger lacks and joins the findings back to all paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordmill.llm.spans import SPANS
from coordmill.llm.tables import stored

#: Rule name, version, pattern, and the group that must have so many characters.
#: ``hex`` and ``access`` state their least length in the pattern: their runs
#: end at the same place either way.
RULES = [
    ("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                  r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", 1, r"[0-9a-f]{32,}", 0, 32),
]

LEDGER = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"


def blob(text: Column) -> Column:
    """The address of a text; a null text has that of an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _spans(text: Column, hits: Column, marks: Column, least: int, pattern: str) -> Column:
    """Start and end, in code points, of each hit whose marked group is long enough.

    The text between the hits gives their distances.
    """
    gaps = F.split(text, pattern, -1)
    steps = F.transform(F.arrays_zip(hits.alias("hit"), F.slice(gaps, 1, F.size(hits)).alias("gap"),
                                     marks.alias("mark")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
                                           (F.length(x["mark"]) >= least).alias("counts")))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["hit"]).alias("at"),
            F.when(x["counts"], F.concat(done["found"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"),
                (done["at"] + x["gap"] + x["hit"]).alias("end"))))).otherwise(done["found"]).alias("found")),
        lambda done: done["found"])


def scan(versions: DataFrame, ledger: DataFrame | None = None,
         rules: list[tuple] = RULES) -> DataFrame:
    """Ledger rows for the blobs of ``versions`` (path, text) that ``ledger`` lacks.

    A null text reads as empty, and a path may have several versions.  Append the
    result to the ledger to make the next scan skip these blobs.
    """
    texts = versions.select(F.col("path").alias("at"), blob(F.col("text")).alias("address"),
                            F.coalesce("text", F.lit("")).alias("text"))
    todo = texts.groupBy(F.col("address").alias("blob")).agg(F.min("at").alias("path"))
    known = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(version).alias("version"))
                      for name, version, *_ in rules])
    if ledger is not None:
        todo = (todo.select("blob", "path", F.inline(known))
                .join(ledger, ["blob", "rule", "version"], "left_anti")
                .groupBy("blob", "path").agg(F.collect_set("rule").alias("rules")))
    else:
        todo = todo.withColumn("rules", F.array(*[F.lit(r[0]) for r in rules]))
    found = texts.join(todo, (F.col("address") == F.col("blob")) & F.col("at").eqNullSafe(F.col("path")))
    for name, _, pattern, group, _ in rules:
        wanted = F.array_contains("rules", name)
        found = found.withColumn(name, F.when(wanted, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
        if group:
            found = found.withColumn(f"{name}_mark", F.when(F.size(name) > 0, F.regexp_extract_all(
                "text", F.lit(pattern), F.lit(group))))
    none = F.array().cast("array<struct<start:int,end:int>>")
    rows = [F.when(F.array_contains("rules", name), F.struct(
        F.lit(name).alias("rule"), F.lit(version).alias("version"),
        F.when(F.size(name) > 0, _spans(F.col("text"), F.col(name),
                                        F.col(f"{name}_mark" if group else name), least, pattern))
        .otherwise(none).alias("spans"))) for name, version, pattern, group, least in rules]
    return found.select("blob", F.inline(F.array_compact(F.array(*rows))))


def findings(versions: DataFrame, ledger: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """(path, findings) of every row of ``versions`` from a ledger that covers them.

    ``findings`` holds them in order of start, then of the rules.  Ledger rows
    that were written twice count once.
    """
    order = F.create_map(*[F.lit(x) for k, rule in enumerate(rules) for x in (rule[0], k)])
    spans = (ledger.where(F.size("spans") > 0)
             .where(F.concat_ws(" ", "rule", "version").isin([f"{r[0]} {r[1]}" for r in rules]))
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(F.transform(
                 "spans", lambda s: F.struct(s["start"].alias("start"), order[F.col("rule")].alias("rank"),
                                             F.col("rule").alias("kind"), s["end"].alias("end")))))).alias("findings")))
    paths = versions.select("path", blob(F.col("text")).alias("blob"))
    none = F.array().cast(SPANS)
    return paths.join(spans, "blob", "left").select(
        "path", F.coalesce("findings", none).alias("findings"))


def scan_all(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Scan what the ledger lacks, then return :func:`findings` for every path."""
    new = stored(scan(versions, ledger), "secret-ledger")
    return findings(versions, new if ledger is None else ledger.unionByName(new))
