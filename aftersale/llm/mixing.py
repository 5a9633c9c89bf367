"""Temperature mixing of sources, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent, normalised. Exponent 1 keeps the corpus as it is
and 0 weighs all sources alike. A token here is a word, so no tokenizer is needed.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from aftersale.llm.corpus import WORD_PATTERN, coalesce_empty, materialize
from aftersale.operators.joins import join_lookup, null_safe_join


def solve_exponent(
    sizes: Mapping[int, int], target_entropy: float, max_epochs: float, budget: float
) -> float:
    """The greatest exponent up to 1 that reaches the entropy, raised if need be to respect the repetition limit.

    ``sizes`` tells how many sources have each positive token count. Entropy is a share of the greatest possible.
    """
    n_sources = sum(sizes.values())
    total = sum(size * sources for size, sources in sizes.items())
    if len(sizes) < 2:
        return 1.0

    def even_enough(exponent: float) -> bool:
        scale = _normalizing_constant(sizes, exponent)
        weights = ((size**exponent / scale, sources) for size, sources in sizes.items())
        entropy = -math.fsum(
            sources * weight * math.log(weight) for weight, sources in weights
        )
        return entropy >= target_entropy * math.log(n_sources)

    def within_limit(exponent: float) -> bool:
        return (
            budget
            * total
            * min(sizes) ** (exponent - 1)
            / _normalizing_constant(sizes, exponent)
            <= max_epochs
        )

    return max(
        _bisect(even_enough, holds=0.0, wanted=1.0),
        _bisect(within_limit, holds=1.0, wanted=0.0),
    )


def plan_mixture(
    docs: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """A row for each time that a document is drawn, for a mixture of ``budget`` times the corpus's tokens.

    Columns: ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (from 0), ``block``, ``block_order`` (sort by it to read
    the blocks in their permuted order), the source's ``weight`` and ``source_budget``, and the ``exponent``.

    A source of n documents is hashed into sqrt(n) blocks, which are permuted anew for each epoch. Whole epochs take
    every block. The last takes blocks in permuted order until the budget is spent, to within half a document. No task
    sees more than one block's documents or one source's block totals together.

    A null source is a source of its own. Null and wordless texts hold no tokens and are never drawn; long ones count
    whole. Rows with the same doc_id (null included) and source are drawn as one document. Other columns are ignored,
    and an empty table gives no rows. The result does not depend on partitioning.
    """
    if not (0 <= target_entropy <= 1 and 0 < budget <= max_epochs):
        raise ValueError("Need 0 <= target_entropy <= 1 and 0 < budget <= max_epochs")
    words = regexp_count(coalesce_empty("text"), lit(WORD_PATTERN))
    counted = (
        docs.groupBy("doc_id", "source")
        .agg(F.sum(words).alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    counted = materialize(counted, "token-counts")
    sources = counted.groupBy("source").agg(
        F.sum("n_tokens").alias("size"), F.count("*").alias("n_docs")
    )
    # Positive sizes that add up to T tokens take fewer than sqrt(2T) values, however many sources there are.
    sizes = dict(sources.groupBy("size").count().collect())
    exponent = solve_exponent(sizes, target_entropy, max_epochs, budget)
    weight = F.pow("size", lit(exponent)) / (
        _normalizing_constant(sizes, exponent) or 1.0
    )
    tokens = budget * sum(size * count for size, count in sizes.items())
    budgets = sources.withColumns(
        {"weight": weight, "source_budget": F.round(weight * tokens).cast("long")}
    )

    lot = xxhash64("doc_id", lit(seed))
    dealt = null_safe_join(counted, budgets, ["source"]).withColumns(
        {
            "block": pmod(lot, ceil(sqrt("n_docs"))),
            "whole_epochs": expr("source_budget div size"),
        }
    )
    # A struct equals itself even if the source in it is null.
    dealt = dealt.withColumn("key", struct("source", "block", "whole_epochs"))
    last_epoch = Window.partitionBy("key.source").orderBy(
        xxhash64("key", lit(seed)), "key.block"
    )
    blocks = dealt.groupBy("key").agg(F.sum("n_tokens").alias("tokens"))
    blocks = blocks.select(
        "key", (F.sum("tokens").over(last_epoch) - col("tokens")).alias("before")
    )
    end = col("before") + F.sum("n_tokens").over(
        Window.partitionBy("key").orderBy(lot, "doc_id")
    )
    in_last_epoch = 2 * end - col("n_tokens") <= 2 * (
        col("source_budget") % col("size")
    )
    drawn = join_lookup(dealt, blocks, "key").withColumn(
        "draws", col("whole_epochs") + in_last_epoch.cast("long")
    )
    epochs = drawn.filter("draws > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("draws") - 1))
    )
    return epochs.withColumns(
        {
            "block_order": xxhash64("source", "block", "epoch", lit(seed)),
            "exponent": lit(exponent),
        }
    ).select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "block_order",
        "weight",
        "source_budget",
        "exponent",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs``, with all its columns, as many times as the plan draws it."""
    rows = docs.select("doc_id", "source", struct("*").alias("row"))
    return null_safe_join(
        rows, plan.select("doc_id", "source"), ["doc_id", "source"]
    ).select("row.*")


def _normalizing_constant(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(sources * size**exponent for size, sources in sizes.items())


def _bisect(test: Callable[[float], bool], holds: float, wanted: float) -> float:
    """The point nearest to ``wanted`` that passes a monotonic test, which is known to pass at ``holds``."""
    if test(wanted):
        return wanted
    for _ in range(50):
        middle = (holds + wanted) / 2
        holds, wanted = (middle, wanted) if test(middle) else (holds, middle)
    return holds
