"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget is split down the tree by weight. Where a branch has fewer
tokens than its share, what it lacks goes to its siblings first and only what
they cannot take to the siblings of its parent. Each source then takes a
prefix of its documents, in a seeded order of its own for every pass over them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.tables import free_name, stored, with_row_keys

#: Parts into which a source's documents are dealt by their random order; only one part of each source is ever sorted.
PARTS = 4096

#: Half of the tokens from curated sources, English and the other languages at 3 to 1.
TREE = ("domain", "lang", "source")
WEIGHTS = {("curated",): 0.5, ("crawl",): 0.5, ("curated", "en"): 3.0, ("crawl", "en"): 3.0}


def _path(levels: Sequence[str], depth: int) -> Column:
    """The branch of a row, as text, so that null levels are branches too."""
    return F.to_json(F.array(*[F.col(c) for c in levels[:depth]]))


def allocate(available: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for each leaf: at most what it has, in all as much of ``budget`` as there is.

    ``available`` has the tokens of each leaf by its path; ``weights`` those of branches and leaves, 1 where missing.
    Siblings with weight 0 get nothing.
    """
    tree: dict[tuple, dict[tuple, float]] = {}
    held: dict[tuple, float] = {}
    for leaf, tokens in available.items():
        usable = all(weights.get(leaf[:k], 1.0) > 0 for k in range(1, len(leaf) + 1))
        for k in range(len(leaf) + 1):
            held[leaf[:k]] = held.get(leaf[:k], 0.0) + (tokens if usable else 0.0)
            if k:
                tree.setdefault(leaf[: k - 1], {})[leaf[:k]] = weights.get(leaf[:k], 1.0)
    given: dict[tuple, float] = {}

    def split(node: tuple, tokens: float) -> None:
        if node not in tree:
            given[node] = tokens
            return
        open_, share = {c: w for c, w in tree[node].items() if w > 0 and held[c] > 0}, dict.fromkeys(tree[node], 0.0)
        left = min(tokens, held[node])
        while open_:
            total = sum(open_.values())
            short = [c for c, w in open_.items() if left * w / total >= held[c]]
            for c in short or open_:
                share[c] = held[c] if short else left * open_[c] / total
            if not short:
                break
            left -= sum(held[c] for c in short)
            open_ = {c: w for c, w in open_.items() if c not in short}
        for child, part in share.items():
            split(child, part)

    split((), budget)
    return given


def whole_budget(held: Mapping[tuple, float], weights: Mapping[tuple, float], max_epochs: int) -> float:
    """The least budget that takes every leaf whole, when none is passed over more than ``max_epochs`` times."""
    most = {k: v * max_epochs for k, v in held.items()}
    usable = allocate(most, weights, sum(most.values()))
    low, high = 0.0, sum(usable.values())
    while high - low > 1e-5 + 1e-12 * high:
        middle = (low + high) / 2
        given = allocate(most, weights, middle)
        if all(given[k] >= held[k] for k in held if usable[k] > 0):
            high = middle
        else:
            low = middle
    return high


def mix(
    docs: DataFrame, tokens: str, levels: Sequence[str], weights: Mapping[tuple, float], budget_share: float | None = 1.0,
    max_epochs: int = 1, seed: int = 17, id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``copies`` (``_copies`` if there is such a column): how often each document is taken, 0 included.

    The budget is ``budget_share`` of all tokens, or with None the least that leaves no document out, and no source is passed over more than ``max_epochs`` times.
    The documents of a source are taken in a random order until its share is reached; the one that crosses the
    line is the last. Null ids, and null levels, which form branches of their own, are handled as any other.
    The order follows from the seed and the ids, however the table is stored; only rows with a null id, or equal in
    id and tokens, are told apart by where they lie in it. Documents without tokens (null or 0) come with the others
    of their place in the order.
    The driver sees one row per source, never per document.
    """
    path = _path(levels, len(levels)).alias("leaf")
    own = docs.select(F.struct("*").alias("doc"), path, F.coalesce(F.col(tokens), F.lit(0)).alias("size"), F.col(id_col).alias("id"))
    leaves = docs.groupBy(path, *levels).agg(F.sum(F.coalesce(F.col(tokens), F.lit(0))).alias("held")).collect()
    held = {tuple(r[c] for c in levels): float(r["held"]) for r in leaves}
    budget = whole_budget(held, weights, max_epochs) if budget_share is None else budget_share * sum(held.values())
    given = allocate({k: v * max_epochs for k, v in held.items()}, weights, budget)
    passes = {k: int(min(max_epochs, (given[k] + 1e-6 * held[k]) // held[k])) if held[k] else 0 for k in held}
    wanted = [(r["leaf"], passes[k], round(given[k] - passes[k] * held[k], 3)) for r in leaves for k in [tuple(r[c] for c in levels)]]
    shares = docs.sparkSession.createDataFrame(wanted, "leaf string, full int, rest double")

    # every pass has an order of its own, and only the last, partial one needs it
    placed = own.join(F.broadcast(shares), "leaf").withColumn("row", F.monotonically_increasing_id())
    placed = placed.withColumn("place", F.xxhash64(F.lit(seed), "full", "id", "size", F.when(F.col("id").isNull(), F.col("row"))))
    placed = stored(placed.withColumn("part", F.pmod("place", F.lit(PARTS)).cast("int")).drop("id"), "placed")
    parts = placed.groupBy("leaf", "part").agg(F.sum("size").alias("in_part"))
    earlier = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
    placed = placed.join(parts, ["leaf", "part"])
    cut = F.expr("before < rest and before + in_part > rest")
    within = Window.partitionBy("leaf", "part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.filter(~cut).withColumn("taken", F.expr("before < rest"))
    split = placed.filter(cut).withColumn("taken", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) < F.col("rest"))
    copies = (F.col("full") + F.col("taken").cast("int")).alias(free_name(docs, "copies"))
    return whole.unionByName(split).select("doc.*", copies)


def with_domain(docs: DataFrame, crawl: Sequence[str] = ("src0",)) -> DataFrame:
    """``docs`` with ``domain``: crawl for the sources named, curated for all others."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*crawl), "crawl").otherwise("curated"))


def n_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")).cast("long")


def mixed(docs: DataFrame, max_epochs: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as a mix by the standard weights takes it; same columns.

    Every row is there at least once. Sources short of their weight are repeated, at most ``max_epochs`` times in all.
    The repeated rows of each further pass follow those of the pass before, so copies don't lie side by side.
    """
    rows, key = with_row_keys(docs, id_col)
    counted = with_domain(rows.select(F.col(key).alias("key"), "lang", "source", n_words(F.col(text)).alias("n_tokens")))
    copies = free_name(rows, "copies")
    more = mix(counted, "n_tokens", TREE, WEIGHTS, None, max_epochs, id_col="key").filter("copies > 1").select(F.col("key").alias(key), F.col("copies").alias(copies))
    again = stored(rows.join(more, key).drop(key), "repeated")
    passes = [again.filter(F.col(copies) > k).drop(copies) for k in range(1, max_epochs)]
    return reduce(DataFrame.unionByName, passes, rows.drop(key))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix as large as the corpus, with at most four passes over a source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = with_domain(docs.select("doc_id", "lang", "source", n_words(F.col("text")).alias("n_tokens")))
    return mix(counted, "n_tokens", TREE, WEIGHTS, max_epochs=4)
