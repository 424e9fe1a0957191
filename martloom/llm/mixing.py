"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source sampled at a rate of 1.4 contributes every document once, and a second time with probability
0.4. Independent Bernoulli sampling would miss the target by many documents. The pivotal method
(Deville and Tillé, 1998) instead pairs two undecided documents and randomly transfers mass
(probability times size) between them until one is included or excluded. This preserves each
document's expected number of copies and their total mass. Documents are processed in small blocks,
and each block passes its undecided document to the next level of a reduction tree, until a source
has one undecided document left.

Every random draw is a hash of the seed and an id, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.operators.frames import materialise, summarise, union_all, work_tables
from martloom.operators.ranking import with_position

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

FAN_IN = 64

_WORD = r"[^\x20\x09-\x0D]+"


def explicit_weights(weights: DataFrame) -> WeightFunction:
    """Look up weights in a table of ``source`` and ``weight``. Duplicates are summed; unlisted sources get 0."""
    source_weights = summarise(weights, ["source"], weight="sum(weight)")
    return lambda sources: _join_null_safe(sources, source_weights, ["source"])


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.col("source").asc_nulls_last())
        numbered = materialise(
            ordered.withColumns(
                {"serial": F.monotonically_increasing_id(), "one": F.lit(1)}
            )
        )
        weight_index = (F.col("position") % len(weights)).cast("int")
        weight = F.lit([float(value) for value in weights])[weight_index]
        return with_position(numbered, ["one"], "serial").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Sizes are word counts, split on ASCII whitespace. A budget of ``share`` times the total word count is
    allocated to the sources by weight. Each target is capped at ``max_copies`` times its source's size,
    and the excess is redistributed by weight. The word count sampled from a source differs from its
    target by at most half the size of its largest document.

    Returns ``doc_id, source, size, source_size, target, copies, taken``. A null source is treated as a
    separate source, and a null or negative weight counts as 0. Null and empty texts have size 0, and their
    copy count is their source's sampling rate, rounded to the nearest integer. Rows with the same id
    (including null) and source count as one document with their total size. Other columns are ignored;
    empty input gives empty output.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("needs share >= 0, max_copies >= 1 and fan_in >= 2")
    with work_tables(docs.sparkSession) as store:
        word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        doc_sizes = store(
            docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
        )
        sources = store(
            weight_fn(
                summarise(
                    doc_sizes, ["source"], source_size="sum(size)", documents="count(*)"
                )
            )
        )
        targets = _with_targets(sources, share, max_copies)
        rate = f"least(coalesce(try_divide(target, source_size), 0), {max_copies})"
        candidates = _join_null_safe(doc_sizes, targets, ["source"]).selectExpr(
            "struct(source, source_size, target) AS origin",
            "documents AS rivals",
            f"struct(doc_id, size, floor({rate}) AS copies, {rate} % 1 * size AS mass) AS doc",
        )
        decided = union_all(_reduction_tree(candidates, store, seed, fan_in))
        return materialise(
            decided.selectExpr("doc.*", "origin.*")
            .withColumn(
                "copies",
                F.expr(
                    f"int(IF(size = 0, round({rate}), copies + round(mass / size)))"
                ),
            )
            .selectExpr(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "copies",
                "copies * size AS taken",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs``, unchanged, by its copy count from ``plan_mix``."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    # The plan has one row per document, so prevent a broadcast join, however well it happens to compress.
    copy_counts = (
        plan.filter("copies > 0").select("doc_id", "source", "copies").hint("merge")
    )
    selected = _join_null_safe(rows, copy_counts, ["doc_id", "source"], "inner")
    return selected.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * max_copies
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level


def _reduction_tree(
    candidates: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    seed: int,
    fan_in: int,
) -> Iterator[DataFrame]:
    """Yield the documents decided at each level of the reduction tree.

    ``rivals`` is an upper bound on the number of undecided documents in a source. They are hashed into
    blocks of about ``fan_in``, regardless of source size, and each block passes one document to the next
    level. A block is processed in descending size order, so that the last undecided document, whose
    rounding is the only error, tends to be small.
    """
    is_undecided = F.expr("rivals > 1 AND doc.mass > 0 AND doc.mass < doc.size")
    for level in count():
        num_blocks = F.ceil(F.col("rivals") / fan_in)
        id_hash = F.xxhash64("doc.doc_id", F.lit(seed), F.lit(level))
        random_draw = F.shiftrightunsigned(F.xxhash64(id_hash), 11) / 2.0**53
        entry = F.struct(
            F.expr("-doc.size AS turn"),
            id_hash.alias("seat"),
            random_draw.alias("luck"),
            "doc",
        )
        level_result = store(
            candidates.groupBy(
                "origin", num_blocks.alias("rivals"), F.pmod(id_hash, num_blocks)
            )
            .agg(F.sort_array(F.collect_list(entry)).alias("block"))
            .select(
                "origin",
                "rivals",
                F.explode(_pivotal_sample_block(F.col("block"))).alias("doc"),
            )
        )
        yield level_result.filter(~is_undecided)
        candidates = level_result.filter(is_undecided)
        if candidates.isEmpty():
            return


def _pivotal_sample_block(block: Column) -> Column:
    """Apply sequential pivotal sampling to a block, pairing each document with the one left undecided so far."""

    def merge(acc: Column, entry: Column) -> Column:
        result = _pivotal_step(acc["survivor"], entry["doc"], entry["luck"])
        decided = F.concat(acc["decided"], F.array(result["decided"]))
        return F.struct(result["survivor"].alias("survivor"), decided.alias("decided"))

    first_doc = block[0]["doc"]
    initial = F.struct(
        first_doc.alias("survivor"), F.array_repeat(first_doc, 0).alias("decided")
    )
    return F.aggregate(
        F.slice(block, 2, F.size(block)),
        initial,
        merge,
        lambda acc: F.array_append(acc["decided"], acc["survivor"]),
    )


def _pivotal_step(left: Column, right: Column, random_draw: Column) -> Column:
    """Transfer as much mass as possible between two documents, in a random direction that preserves expected mass."""
    total_mass = left["mass"] + right["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        def build_result(
            decided: Column, decided_mass: Column, undecided: Column
        ) -> Column:
            return F.struct(
                decided.withField("mass", decided_mass).alias("decided"),
                undecided.withField("mass", total_mass - decided_mass).alias(
                    "survivor"
                ),
            )

        capacity = recipient["size"].cast("double")
        return F.when(
            total_mass >= capacity, build_result(recipient, capacity, donor)
        ).otherwise(build_result(donor, F.lit(0.0), recipient))

    gain = F.least(left["size"] - left["mass"], right["mass"])
    loss = F.least(right["size"] - right["mass"], left["mass"])
    return F.when(
        random_draw * (gain + loss) < loss, transfer_mass(left, right)
    ).otherwise(transfer_mass(right, left))


def _join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality. Adaptive query execution splits skewed keys in ``left``."""
    aliases = {name: f"matched_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
