"""Mix sources to target weights, using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006):
selecting documents in ascending order of an exponential variate divided by their weight gives a
weighted sample without replacement.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.llm.frames import packed, materialise, text_or_empty, unpack_rows
from tillhouse.operators.running import group_sum, group_and_order, sum_before

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Null text gives 0."""
    return regexp_count(text_or_empty(text), lit(_WORD_PATTERN)).cast("long")


def prose_ratio(text: ColumnOrName) -> Column:
    """Return the fraction of letters and whitespace in a text, as a simple quality weight."""
    non_prose_count = length(regexp_replace(text_or_empty(text), r"[\p{L}\s]++", ""))
    return 1 - non_prose_count / (length(text_or_empty(text)) + 1)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    order_by = [col("source").isNull(), "source"]
    ranked = group_and_order(sources, [], order_by).add(place=sum_before(lit(1))).rows
    weight = lit([float(weight) for weight in weight_cycle])[
        col("place") % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    quality: ColumnOrName | None = None,
    size: ColumnOrName | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A total of `budget` times the corpus size is allocated according to `weights`, a DataFrame of
    `source` and `weight`. Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed by weight. Each source contributes as many full epochs as fit its
    target. Documents are then sampled, weighted by `quality`, until the total is closest to the
    target, so the error is at most half a document. `size` defaults to the word count.

    Adds `size`, `source_size`, `target`, `copies` and `taken` (size times copies). Only keys and
    sizes are sorted, in slices, so heavily skewed sources are supported. The random values depend
    only on the seed, id and text.

    Null is treated as a regular source, and sources without a positive weight get no copies. A
    null text or size counts as 0. Documents without a positive quality are sampled last. Rows with
    the same id, text and quality are sampled together, as one document of their combined size.
    Other columns pass through unless they share a name with an output column. Empty input gives
    empty output.
    """
    doc_size = word_count(text_col) if size is None else column(size).cast("long")
    rows = packed(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        source=struct(column(source_col).alias("name")),
        size=greatest(doc_size, lit(0)),
        key=_sampling_key(
            xxhash64(lit(seed), column(id_col), text_or_empty(text_col)), quality
        ),
    )
    key_sizes = materialise(
        rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    sources = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialise(_compute_source_targets(sources, weights, budget, max_epochs))

    ranked = (
        group_and_order(key_sizes, ["source"], ["key"])
        .add(before=sum_before("size"))
        .rows
    )
    reduces_error = "epochs * source_size + before + size / 2 < target"
    sampled = ranked.join(targets, "source").filter(reduces_error)
    cutoff_keys = sampled.groupBy("source").agg(F.max("key").alias("last_key"))
    plan = materialise(targets.join(cutoff_keys, "source", "left"))
    copies = expr("epochs + IF(key <= last_key, 1, 0)")
    return unpack_rows(
        rows.join(plan, "source"),
        size="size",
        source_size="source_size",
        target="target",
        taken=copies * col("size"),
        copies=copies,
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `epoch`."""
    epochs = sequence(lit(1).cast("long"), "copies")
    return mixed_docs.withColumn("epoch", explode(when(col("copies") > 0, epochs)))


def _sampling_key(random_bits: Column, quality: ColumnOrName | None) -> Column:
    """Build a sort key from an exponential variate divided by the weight.

    Rows without a positive weight sort last, ordered by the unscaled variate.
    """
    exponential = -log((shiftrightunsigned(random_bits, 12) + 0.5) / float(1 << 52))
    weight = (
        lit(1.0) if quality is None else nanvl(column(quality).cast("double"), lit(0.0))
    )
    scaled = when(weight > 0, exponential / weight).otherwise(float("inf"))
    return struct(scaled.alias("scaled"), exponential.alias("plain"))


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` size and the number of full `epochs` that fit in it.

    Uses water-filling to find the level (size per unit weight) at which the capped targets sum to
    the budget. Sources reach their caps in order of size per unit weight, so that level is the
    maximum of the levels obtained by capping each prefix of this order.
    """
    weights_by_source = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        struct(col("source").alias("name")).alias("source")
    )
    sources = materialise(
        sources.join(
            weights_by_source.agg(F.sum("weight").alias("weight")), "source", "left"
        )
    )
    order_by = [col("source_size") / col("weight"), "source"]
    running_totals = group_and_order(
        sources.filter("weight IS NOT NULL"), [], order_by
    ).add(
        size_before=sum_before("source_size"),
        weight_before=sum_before("weight"),
        all_weight=group_sum("weight"),
    )
    total_target = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_weight = greatest(col("all_weight") - col("weight_before"), "weight")
    levels = (
        float(total_target) - float(max_epochs) * col("size_before")
    ) / remaining_weight
    level = running_totals.rows.agg(F.max(levels)).first()[0] or 0.0

    target = least(level * zeroifnull("weight"), float(max_epochs) * col("source_size"))
    epochs = floor(target / greatest("source_size", lit(1)))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
