"""Mixing of sources to target weights over a domain, language and source tree.

A token budget enters at the root and is shared among a node's children by their
weights.  No child gets more than its whole subtree can supply in the allowed
number of epochs; what it cannot use goes to its siblings first, and leaves the
parent only when the siblings are exhausted too, because the parent's own limit
is the sum of theirs.  Each leaf then gives whole epochs of its documents and,
in a last epoch, the first documents of a seeded order up to its tokens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.store import keep
from tidemill.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 4
SEED = 1

#: Which sources form a domain; others are in the domain "other".
DOMAINS = {
    "web": ["src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7", "src8", "src9"],
    "reference": ["src10", "src11", "src12", "src13", "src14"],
    "forums": ["src15", "src16", "src17", "src18", "src19"],
}
#: Weight of a node among its siblings, by its path from the root; a node that is not named has weight 1.
WEIGHTS = {
    "web": 0.6, "reference": 0.25, "forums": 0.15,
    "web/en": 0.6, "web/de": 0.15, "web/fr": 0.15, "web/es": 0.1,
    "reference/en": 0.6, "reference/de": 0.15, "reference/fr": 0.15, "reference/es": 0.1,
    "forums/en": 0.6, "forums/de": 0.15, "forums/fr": 0.15, "forums/es": 0.1,
}


def source_domain(source: str = "source") -> Column:
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col(source).isin(sources), name).otherwise(domain)
    return domain


def share_budget(leaves: DataFrame, levels: list[str], weights: Mapping[str, float], budget: Column) -> DataFrame:
    """Give every leaf its tokens: ``leaves`` has the level columns and ``supply``; the result adds ``granted``.

    Siblings with weights w and limits c get min(c, w * x), with the one x that
    spends their parent's grant; x is the largest of the values that follow from
    taking the siblings with the smallest c / w as full, one after another.
    """
    named = F.create_map(*[F.lit(v) for k, w in weights.items() for v in (k, float(w))]) if weights else None
    granted = leaves.agg(F.least(F.sum("supply"), budget).alias("granted"))
    above: list[str] = []
    for i, level in enumerate(levels):
        path = levels[: i + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("supply").alias("supply"))
        weight = F.coalesce(F.element_at(named, F.concat_ws("/", *path)), F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight).where("weight > 0 AND supply > 0")
        if above:
            parents = granted.select(*[F.col(c).alias(f"_{c}") for c in above], "granted")
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in above]
            nodes = nodes.join(parents, same).drop(*[f"_{c}" for c in above])
        else:
            nodes = nodes.crossJoin(granted)  # one row: the root's grant
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        by_need = siblings.orderBy(F.col("supply") / F.col("weight"), level)
        full = F.coalesce(F.sum("supply").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("x", (F.col("granted") - full) / open_weight).withColumn("x", F.max("x").over(siblings))
        granted = nodes.select(*path, F.least(F.col("supply").cast("double"), F.col("weight") * F.col("x")).alias("granted"), "supply")
        above = path
    return granted


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    epoch_name: str = "epoch",
) -> DataFrame:
    """The chosen input rows with their ``epoch`` (from 0), a row once for each epoch that takes it.

    ``levels`` names the tree's levels from the root down and the expressions that
    give them; ``budget_share`` is the budget as a share of the table's words.
    Null levels are branches of their own.  A leaf without words, and one with
    weight 0, gives no rows.  Rows with equal id and text go together, so a last
    epoch may end a little below its tokens; it never exceeds them.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    paths = dict(zip(names, levels.values()))
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = keep(docs.select(*[c.alias(n) for n, c in paths.items()], key.alias("key"), words.alias("words")), "mix-rows")

    sizes = rows.groupBy(*names).agg(F.sum("words").alias("leaf_words"))
    leaves = sizes.withColumn("supply", F.col("leaf_words") * max_epochs)
    total = rows.agg(F.sum("words")).first()[0] or 0
    plan = keep(
        share_budget(leaves, names, weights, F.lit(total * budget_share))
        .withColumn("leaf_words", F.col("supply") / max_epochs)
        # a share that rounding leaves a hair below whole epochs is whole epochs
        .withColumn("whole", F.floor(F.col("granted") / F.col("leaf_words") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("granted") - F.col("whole") * F.col("leaf_words")))
        .select(*names, "whole", "rest"),
        "mix-plan",
    )

    def of_plan(table: DataFrame, plan: DataFrame) -> DataFrame:
        renamed = plan.select(*[F.col(n).alias(f"{n}_p") for n in names], *[c for c in plan.columns if c not in names])
        return table.join(renamed, [F.col(n).eqNullSafe(F.col(f"{n}_p")) for n in names]).drop(*[f"{n}_p" for n in names])

    # the order of the last, partial epoch; its upper bits cut each leaf into 4,096 slices
    order = lambda k, whole="whole": F.xxhash64(F.lit(seed), F.col(whole), k)
    ordered = of_plan(rows, plan).where("rest > 0").withColumn("place", order(F.col("key"))).withColumn("slice", F.shiftright("place", 52))
    slices = ordered.groupBy(*names, "slice").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy(*names).orderBy("slice"))
    slices = slices.withColumn("upto", upto)
    split = slices.where("upto > rest AND upto - words <= rest").select(*names, F.col("slice").alias("at"), (F.col("upto") - F.col("words")).alias("before"))
    inside = of_plan(ordered, split).where("slice = at")
    inside = inside.withColumn("upto", F.col("before") + F.sum("words").over(Window.partitionBy(*names).orderBy("place")))
    ends = of_plan(plan, split).select(*names, F.shiftleft(F.col("at").cast("long"), 52).alias("start"))
    lasts = inside.where("upto <= rest").groupBy(*names).agg(F.max("place").alias("last"))
    cuts = ends.join(
        lasts.select(*[F.col(n).alias(f"{n}_c") for n in names], "last"), [F.col(n).eqNullSafe(F.col(f"{n}_c")) for n in names], "left"
    ).select(*names, F.coalesce("last", F.col("start") - 1).alias("cut"))
    full = plan.join(
        cuts.select(*[F.col(n).alias(f"{n}_c") for n in names], "cut"), [F.col(n).eqNullSafe(F.col(f"{n}_c")) for n in names], "left"
    ).select(*names, "whole", F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(2**63 - 1))).alias("cut"))
    full = keep(full, "mix-cuts")

    docs = docs.drop(epoch_name)
    # the documents may have columns of the same names
    chosen = of_plan(docs.withColumns(paths), full.withColumnsRenamed({"whole": "_mix_whole", "cut": "_mix_cut"}))
    epochs = F.col("_mix_whole") + F.when(order(key, "_mix_whole") <= F.col("_mix_cut"), 1).otherwise(0)
    return chosen.where(epochs > 0).select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(0), epochs - 1)).alias(epoch_name))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed to the target weights of domains, languages and sources."""
    levels = {"domain": source_domain(), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, WEIGHTS)


def weighted_document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids, sources and epochs of the documents that the target weights choose, with whole texts."""
    return mixed_documents(read_table(spark, tables_dir, "documents"))
