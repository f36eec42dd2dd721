"""Quality rules learned from labelled statistics, applied as one ordered Spark expression.

Every text is reduced to a few counts. Sequential covering then learns a
decision list from labelled documents: a rule grows condition by condition
towards the low-quality ones, is pruned on documents it has not seen, and the
documents that it covers leave before the next rule is grown.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import free_name, stored, with_row_keys, without_rows

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: What the rules can look at: shares, so that they mean the same for short and long texts.
FEATURES = ("symbol_share", "mark_share", "upper_share", "mean_word", "dup_line_share", "repeat_share", "n_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _windows(hashes: Column) -> Column:
    """A 64-bit hash of each run of WINDOW words."""
    last = F.size(hashes) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more: sort by hash, keep equal neighbours, add up their union."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        equal = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(s, lambda x, i: equal(x, i + 1) | ((i > 0) & equal(x, F.greatest(i - 1, F.lit(0))))), lambda x: x["i"])

    starts = F.sort_array(_let(placed, repeated))
    return _let(starts, lambda p: _total(F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))))


def repeat_words(words: Column) -> Column:
    """How many words lie in WINDOW-word runs that the same text has twice or more, the first one included."""
    count = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(_windows(h), count))


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks, n_upper and base_failed.

    A null or empty text has no words, so all counts are 0 and base_failed is true.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, lines = free_name(docs, "words"), free_name(docs, "lines")
    rows = docs.withColumn(words, F.array_remove(F.split(body, WHITE_SPACE), ""))
    rows = rows.withColumn(lines, F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    rows = rows.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": _occurrences(body, "[#*$%&|<>]").cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeat_words(F.col(words)).cast("long"),
        "n_marks": _occurrences(body, "[!?]").cast("long"),
        "n_upper": _occurrences(body, "\\p{Lu}").cast("long"),
        "n_lines": F.size(lines).cast("long"),
    }).drop(words, lines)
    return rows.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper", "n_lines", "base_failed")


def _feature(name: str) -> Column:
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "n_words"), "mark_share": share("n_marks", "n_words"), "upper_share": share("n_upper", "word_chars"),
        "mean_word": share("word_chars", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words"),
        "n_words": F.col("n_words").cast("double"),
    }[name]


@dataclass(frozen=True)
class Condition:
    """``feature`` lies above (or not above) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, value: Callable[[str], Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.column(value(c.feature)) for c in rule], F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """False for the documents that a rule rejects: the rules as one CASE expression, in their order."""
    case = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        case = case.when(_holds(rule, _feature), F.lit(False))
    return case.otherwise(F.lit(True))


def learn_rules(
    statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality",
    max_rules: int = 8, max_conditions: int = 3, cuts: int = 40, min_precision: float = 0.9, min_covered: int = 5,
) -> list[Rule]:
    """Rules that single out documents labelled 0, most telling first.

    All labelled rows count; each step asks Spark for at most features x cuts x 2 counts. Documents without a
    label, labels without a document, null labels and ids with contradicting labels are left out. A rule enters
    the list only if, on rows held back from its growing, ``min_precision`` of what it covers is labelled 0.
    Without labelled rows of both kinds the list is empty, which rejects nothing.
    """
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(F.min(label).alias("label"), F.max(label).alias("_most")).filter("label = _most").drop("_most")
    facts = statistics.select(F.col(id_col).alias("_id"), *[_feature(f).alias(f) for f in FEATURES], (F.crc32(F.col(id_col).cast("string")) % 3 == 0).alias("held"))
    rows = stored(facts.join(marks, "_id").drop("_id"), "labelled-statistics")
    spots = [k / cuts for k in range(1, cuts)]
    quantiles = rows.groupBy("label").agg(*[F.percentile_approx(f, spots, 1000).alias(f) for f in FEATURES]).collect()
    thresholds = {f: sorted({x for r in quantiles for x in r[f] or []}) for f in FEATURES}
    if len(quantiles) < 2:
        return []
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule = _pruned(left, _grown(left.filter("not held"), thresholds, max_conditions), min_precision, min_covered)
        if not rule:
            break
        rules.append(rule)
        left = left.filter(~_holds(rule, F.col))
    return rules


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda x: x < value))


def _grown(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the most information gained, until only documents labelled 0 are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bins = [F.struct(F.lit(f).alias("feature"), _bin(F.col(f), t).alias("bin")) for f, t in thresholds.items() if t]
        counted = rows.filter(_holds(rule, F.col)).select(F.explode(F.array(*bins)).alias("b"), "label").groupBy("b.feature", "b.bin")
        counts = counted.agg(F.sum((F.col("label") == 0).cast("int")).alias("bad"), F.count(F.lit(1)).alias("n")).collect()
        best, gain = None, 1e-9
        for feature, cut in thresholds.items():
            own = [r for r in counts if r["feature"] == feature]
            bad, n = sum(r["bad"] for r in own), sum(r["n"] for r in own)
            if not bad or bad == n:
                continue
            for k, threshold in enumerate(cut):
                low = [r for r in own if r["bin"] <= k]
                p, q = sum(r["bad"] for r in low), sum(r["n"] for r in low)
                for above, some, of in ((False, p, q), (True, bad - p, n - q)):
                    if some and (g := some * (math.log2(some / of) - math.log2(bad / n))) > gain:
                        best, gain = Condition(feature, above, threshold), g
        if best is None:
            break
        rule = (*rule, best)
    return rule


def _pruned(rows: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The beginning of ``rule`` that does best on the rows held back; none if all are too imprecise or rare."""
    if not rule:
        return ()
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = []
    for k, part in enumerate(parts):
        covers = _holds(part, F.col)
        sums += [F.sum((covers & (F.col("label") == 0)).cast("int")).alias(f"bad{k}"), F.sum(covers.cast("int")).alias(f"n{k}")]
    found = rows.filter("held").agg(*sums).first()
    worth = {part: (2 * (found[f"bad{k}"] or 0) - found[f"n{k}"]) / found[f"n{k}"] for k, part in enumerate(parts) if (found[f"n{k}"] or 0) >= min_covered}
    best = max(worth, key=lambda part: (round(worth[part], 2), -len(part)), default=())
    return best if best and (worth[best] + 1) / 2 >= min_precision else ()


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and the learned rules; same columns."""
    rows, key = with_row_keys(docs, id_col)
    facts = with_statistics(rows.select(F.col(key).alias("key"), F.col(id_col).alias("id"), F.col(text).alias("body")), "body")
    facts = stored(facts.drop("body"), "text-statistics")
    marks = labels.select(F.col(id_col).alias("id"), "quality")
    kept = ~F.col("base_failed") & verdict(learn_rules(facts, marks, "id"))
    return without_rows(rows, facts.filter(~kept).select("key"), key)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the limits and the rules learned from the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = stored(with_statistics(docs).drop("text"), "text-statistics")
    rules = learn_rules(rows, spark.read.parquet(f"{data_dir}/labels.parquet"))
    kept = ~F.col("base_failed") & verdict(rules)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
