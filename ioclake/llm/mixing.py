"""Mixing document sources to target weights under one token budget.

Documents sit in a tree of domain, language and source. The budget runs down
the tree in proportion to the weights. A node that has fewer tokens than its
share, counted over all permitted epochs, takes what it has, and its siblings
share the rest by their weights; only what a whole subtree lacks goes to the
siblings of the parent. Each leaf then takes whole epochs of its documents
and, in one more epoch, the prefix of a seeded random order that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.llm.storage import written

# Target weights among siblings; a value that is not listed has weight 1.
TARGETS: dict[str, dict[str, float]] = {
    "domain": {"short": 2.0, "article": 5.0, "long": 3.0},
    "lang": {"en": 3.0},
    "source": {},
}
MAX_EPOCHS = 4
SEED = 17


def text_domain(text: Column) -> Column:
    """Domain of a text by its form: short (under 1,000 characters), article, or long (10,000 and more)."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 1_000, "short").when(length < 10_000, "article").otherwise("long")


def count_tokens(text: Column) -> Column:
    """Tokens of a text for budgeting: its words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, targets: dict[str, float]) -> Column:
    weight = F.lit(1.0)
    for value, w in targets.items():
        weight = F.when(F.col(level).eqNullSafe(value), float(w)).otherwise(weight)
    return weight


def _shared_out(nodes: DataFrame, parents: list[str], level: str, targets: dict[str, float]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by weight, none above its ``capacity``.

    With the children in order of capacity per weight, those that cannot fill
    their share come first. ``_fill`` is the budget per unit of weight once the
    children before are full; its largest value is the final one.
    """
    siblings = Window.partitionBy(*parents)
    ordered = siblings.orderBy(F.col("capacity") / F.col("_w"), level)
    earlier = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("_w").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("_w", _weight(level, targets)).where("_w > 0")
            .withColumn("_fill", (F.col("budget") - earlier) / weight_left)
            .withColumn("budget", F.least(F.col("capacity").cast("double"),
                                          F.max("_fill").over(siblings) * F.col("_w")))
            .drop("_w", "_fill"))


def leaf_budgets(leaves: DataFrame, total: Column, targets: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """Token budget of every leaf.

    ``leaves`` has one row per leaf: the levels named by ``targets``, from the
    root down, ``n_docs`` and ``n_tokens``. ``total`` is an aggregate over all
    leaves. Leaves without tokens or below a node of weight 0 or less get nothing.
    """
    levels = list(targets)
    leaves = leaves.where("n_tokens > 0")
    budgets = leaves.agg(total.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        parents = levels[:depth]
        nodes = leaves.groupBy(*levels[:depth + 1]).agg((F.sum("n_tokens") * max_epochs).alias("capacity"))
        if parents:
            above = budgets.select(*[F.col(p).alias(f"_{p}") for p in parents], "budget")
            match = F.lit(True)
            for p in parents:
                match = match & F.col(p).eqNullSafe(F.col(f"_{p}"))
            nodes = nodes.join(above, match).drop(*[f"_{p}" for p in parents])
        else:
            nodes = nodes.crossJoin(budgets)  # one row: the total
        budgets = _shared_out(nodes, parents, level, targets[level])
    sizes = leaves.select(*[F.col(c).alias(f"_{c}") for c in levels], "n_docs", "n_tokens")
    same = F.lit(True)
    for c in levels:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return budgets.join(sizes, same).select(*levels, "n_docs", "n_tokens", F.floor("budget").alias("budget"))


def _same_leaf(levels: list[str]) -> Column:
    match = F.lit(True)
    for c in levels:
        match = match & F.col(f"_mix.{c}").eqNullSafe(F.col(f"_leaf_{c}"))
    return match


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Documents of the mix, one row per document and epoch that it is taken in.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. All its columns
    are returned as ``row``, beside ``domain``, ``lang``, ``source``, ``n_tokens``
    and ``epoch`` (from 0). The budget is ``share`` of all tokens. A null
    language or source is a node of its own. Documents without words are never
    taken, as they add nothing to any budget. Repeated ids with different texts
    are different documents; fully repeated rows are taken or left together.
    An empty input gives an empty mix.
    """
    targets = TARGETS if targets is None else targets
    levels = list(targets)
    spark = docs.sparkSession
    tree = F.struct(text_domain(docs["text"]).alias("domain"), docs["lang"].alias("lang"),
                    docs["source"].alias("source"), count_tokens(docs["text"]).alias("n_tokens"),
                    F.xxhash64(docs["doc_id"], docs["text"]).alias("key")).alias("_mix")
    # Everything about the budget reads this narrow table; the texts are not read again until the end.
    narrow = written(docs.select(tree), "mix_documents").where("_mix.n_tokens > 0")
    leaves = narrow.groupBy(*[F.col(f"_mix.{c}").alias(c) for c in levels]).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("_mix.n_tokens").alias("n_tokens"))
    budgets = written(leaf_budgets(leaves, F.sum("n_tokens") * share, targets, max_epochs), "mix_budgets").select(
        *[F.col(c).alias(f"_leaf_{c}") for c in levels], "n_docs",
        F.floor(F.col("budget") / F.col("n_tokens")).alias("full_epochs"),
        (F.col("budget") % F.col("n_tokens")).alias("rest"))

    place = F.xxhash64(F.lit(seed), F.col("full_epochs"), F.col("_mix.key"))
    # A leaf of n documents is cut into about sqrt(n) ranges of the random order, so
    # neither the ranges of a leaf nor the documents of a range are many.
    part = F.floor((place.cast("double") / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.sqrt("n_docs")))
    placed = (narrow.join(budgets, _same_leaf(levels)).where("rest > 0")
              .select(*[f"_leaf_{c}" for c in levels], "rest", "_mix.n_tokens",
                      place.alias("place"), part.alias("part")))
    leaf = [f"_leaf_{c}" for c in levels]
    parts = placed.groupBy(*leaf, "rest", "part").agg(F.sum("n_tokens").alias("n"))
    before = Window.partitionBy(*leaf).orderBy("part")
    cut = (parts.withColumn("upto", F.sum("n").over(before)).where(F.col("upto") > F.col("rest"))
           .groupBy(*leaf).agg(F.min_by(F.struct("part", (F.col("upto") - F.col("n")).alias("taken")), "part").alias("c"))
           .select(*[F.col(c).alias(f"_cut{c}") for c in leaf], "c.*"))
    match = F.col("part") == F.col("cut_part")
    for c in leaf:
        match = match & F.col(c).eqNullSafe(F.col(f"_cut{c}"))
    in_order = Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The first document of the random order that no longer fits.
    stops = (placed.join(cut.withColumnRenamed("part", "cut_part"), match)
             .withColumn("upto", F.col("taken") + F.sum("n_tokens").over(in_order))
             .where(F.col("upto") > F.col("rest")).groupBy(*leaf).agg(F.min("place").alias("stop"))
             .select(*[F.col(c).alias(f"_stop{c}") for c in leaf], "stop"))
    found = F.lit(True)
    for c in leaf:
        found = found & F.col(c).eqNullSafe(F.col(f"_stop{c}"))
    plan = written(budgets.join(stops, found, "left").select(*leaf, "full_epochs", "rest", "stop"), "mix_plan")

    extra = (F.col("rest") > 0) & (F.col("stop").isNull() | (place < F.col("stop")))
    copies = F.col("full_epochs") + extra.cast("long")
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), tree)
            .where("_mix.n_tokens > 0").join(plan, _same_leaf(levels)).where(copies > 0)
            .select("row", "_mix.domain", "_mix.lang", "_mix.source", "_mix.n_tokens",
                    F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("epoch")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to the default targets: which documents are taken, and in which epochs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix(docs).select("row.doc_id", "domain", "lang", "source", "n_tokens", "epoch")
