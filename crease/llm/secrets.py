"""Secret scans with a ledger of texts already seen.

Every version of a document is addressed by the SHA-256 of its text. A ledger
keeps the findings of each text under each version of the rules, so a scan
reads only pairs it has not met. It also keeps which document had which text
at any scan, so a secret that was edited out since is still reported for every
document that once had it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import stored
from crease.session import fresh_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters.

    ``hint`` is a cheaper pattern, in Java's syntax, that every text with such a match contains.
    """

    kind: str
    pattern: str
    shortest: int
    hint: str
    group: int = 0
    any_case: bool = False


NAMES = "(password|passwd|secret|token|api_?key)"
BASE = (
    Rule("assign", NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, "(?i)" + NAMES + r"""["']?\x20*[:=]""", group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 20, "AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 24, "[0-9a-f]{24}"),
)
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1, "PRIVATE KEY-----"),
    Rule("forge", r"\bgh[pousr]_[A-Za-z0-9]+", 40, "gh[pousr]_"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]+", 20, "xox[abprs]-"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]*://[^/\s:@]+:[^/\s:@]+@", 1, "://[^/\\s:@]+:[^/\\s:@]+@"),
)
RULES = BASE + MORE

#: Where a ledger keeps its pairs of document and text. Readers of the findings beside it pass over the underscore.
HISTORY = "_documents"
FOUND = "array<struct<start: long, place: int, kind: string, end: long>>"


def version_of(rules: Sequence[Rule]) -> str:
    """A name that changes whenever a rule does."""
    return sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def spans(text: str, rules: Sequence[Rule]) -> list[tuple[int, int, str, int]]:
    """(start, place of the rule, kind, end) of all matches, in code points, by start and then in the rules' order."""
    found = []
    for place, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if m.end(rule.group) - m.start(rule.group) >= rule.shortest:
                found.append((m.start(), place, rule.kind, m.end()))
    return sorted(found)


def scan(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, blob (the text's address) and found, an array that is empty without findings.

    Texts that the ledger in folder ``ledger`` does not have under these rules are scanned once each, however
    many documents share them, and added. Null texts count as empty; repeated rows and null ids are kept.
    Texts without any rule's hint are entered as clean without being scanned. Pairs of id and text that the ledger does
    not know are added for ``exposures``.
    """
    spark, version = docs.sparkSession, version_of(rules)
    body = F.coalesce(F.col(text), F.lit(""))
    suspect = F.when(body.rlike("|".join(f"(?:{r.hint})" for r in rules)), body)
    versions = stored(docs.select(F.col(id_col).alias("id"), F.sha2(body, 256).alias("blob"), suspect.alias("body")), "versions")
    path = f"{ledger}/rules={version}"
    schema = f"blob string, found {FOUND}"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)  # the first scan finds an empty ledger

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[dict(zip(("start", "place", "kind", "end"), s)) for s in spans(t, rules)] for t in batch["body"]]
            yield pd.DataFrame({"blob": batch["blob"], "found": found})

    unseen = versions.join(spark.read.schema(schema).parquet(path), "blob", "left_anti")
    clean = unseen.filter("body is null").select("blob").distinct().withColumn("found", F.array().cast(FOUND))
    # a text that many documents share is reduced to one before it moves
    suspects = unseen.filter("body is not null").dropDuplicates(["blob"]).select("blob", "body")
    clean.unionByName(suspects.mapInPandas(scanned, schema)).write.mode("append").parquet(path)

    pairs = versions.select("id", "blob")
    history = f"{ledger}/{HISTORY}"
    pairs.limit(0).write.mode("append").parquet(history)
    known = spark.read.schema(pairs.schema).parquet(history).select(F.col("id").alias("known_id"), F.col("blob").alias("known_blob"))
    new = pairs.distinct().join(known, F.col("id").eqNullSafe(F.col("known_id")) & (F.col("blob") == F.col("known_blob")), "left_anti")
    new.write.mode("append").parquet(history)

    findings = spark.read.schema(schema).parquet(path).filter("size(found) > 0")
    return versions.drop("body").join(findings, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found"))


def exposures(spark: SparkSession, ledger: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id") -> DataFrame:
    """Every text with a finding that a document had at any scan of the ledger: id, blob and found.

    Only texts scanned under ``rules`` are known to hold anything; a document that had several such texts has several rows.
    """
    findings = spark.read.schema(f"blob string, found {FOUND}").parquet(f"{ledger}/rules={version_of(rules)}").filter("size(found) > 0")
    return spark.read.parquet(f"{ledger}/{HISTORY}").join(findings, "blob").select(F.col("id").alias(id_col), "blob", "found")


def listed(found: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found with an empty ledger: counts by kind and all places."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["place"] < len(BASE))
    return found.select("doc_id", *[count(r.kind) for r in BASE], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
