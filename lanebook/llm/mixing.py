"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

The mix is a sequence of blocks with a fixed word count. Blocks are allocated to the sources with
the highest quotients ``target / (2 * blocks already allocated + 1)``. Every prefix of the sequence
is itself a proportional allocation, so splitting it into shards gives each shard integer quotas
that follow the weights.

Each source fills its blocks by concatenating its documents in a seeded random order, starting a
new epoch when they are exhausted. Usage counts within a source therefore differ by at most one,
and only the last document sampled from each source is truncated.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from lanebook.llm.corpus import columns_with_replacements, unique_column_name
from lanebook.operators.joins import broadcast_if_small, join_on, lookup_join
from lanebook.operators.ordering import number_rows, running_totals, smallest_first
from lanebook.runtime.parallel import run_concurrently
from lanebook.runtime.scratch import materialise

_WORD_PATTERN = r"\S+"
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"
_QUOTIENTS_PER_TASK = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """Document sampling and block allocation for a data mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` (word count),
    ``source_size``, ``target`` (per source), ``taken`` (words sampled, including repeats),
    ``offset`` (word offset within the shuffled source) and the key ``doc``. ``blocks`` has one row
    per block: ``seat`` (0-based position in the mix), ``shard``, ``source`` and ``block_no`` (index
    within the source).
    """

    documents: DataFrame
    blocks: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of blocks per shard and source."""
        return _compute_shard_quotas(self.blocks)

    def pieces(self) -> DataFrame:
        """Return each block's spans: ``n_words`` words of ``doc_id`` from 0-based ``first_word``."""
        start = col("start")
        end = col("start") + col("n_words")
        block_words = self.block_words
        block_indices = sequence(
            _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
        )
        spans = self.copies().withColumn("block_no", explode(block_indices))
        span_start = greatest(start, col("block_no") * block_words)
        span_end = least(end, (col("block_no") + 1) * block_words)
        return join_on(
            spans, self.blocks, ["source", "block_no"], null_safe=True
        ).select(
            *("shard", "seat", "source", "doc_id", "epoch"),
            (span_start - start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )

    def copies(self) -> DataFrame:
        """Return one row per document sample: ``epoch``, ``n_words`` and ``start`` in the source."""
        size = col("size")
        sampled_words = col("taken")
        epoch = col("epoch")
        epochs = explode(
            sequence(lit(0), _integer_divide(sampled_words - 1, size).cast("int"))
        )
        samples = self.documents.filter(sampled_words > 0).withColumn("epoch", epochs)
        return samples.select(
            *("doc", "doc_id", "source", "size", "epoch"),
            least(size, sampled_words - epoch * size).alias("n_words"),
            (epoch * col("source_size") + col("offset")).alias("start"),
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    max_block_words: int = 1024,
    min_blocks: int = 50_000,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, which needs a ``source`` column.

    ``weights`` has ``source`` and ``weight``. Weights are summed per source, and sources without a
    positive weight are not sampled. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed by weight. Each source's sampled word count is within about one
    block of its target. Small mixes use smaller blocks so there are ``min_blocks`` to allocate.

    Words are delimited by ASCII whitespace. Null or empty text has size 0 and is not sampled. Null
    is a valid source, duplicate rows are separate documents, and ids may be null. Ties between
    quotients are broken by source sort order. An empty corpus yields an empty mix.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialise(docs.select(_mix_doc_key(), "source", size.alias("size")))
    sources, n_words = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    block_words = max(1, min(max_block_words, int(n_words // min_blocks)))

    random_order = [*smallest_first("source"), xxhash64(lit(seed), "doc"), "doc"]
    blocks, (ordered_docs, _) = run_concurrently(
        docs.sparkSession,
        lambda: _allocate_blocks(
            sources, round(n_words / block_words), block_words, blocks_per_shard
        ),
        lambda: running_totals(doc_sizes, random_order, {"words_so_far": col("size")}),
    )

    block_counts = (
        _compute_shard_quotas(blocks)
        .groupBy("source")
        .agg(F.sum("n_blocks").alias("n_blocks"))
    )
    allocated_words = least(coalesce("n_blocks", lit(0)) * block_words, col("capacity"))
    allocations = join_on(
        sources, block_counts, ["source"], "left", null_safe=True
    ).withColumn("won", allocated_words)
    joined = lookup_join(
        ordered_docs,
        materialise(allocations),
        ["source"],
        null_safe=True,
        salt_by=["doc"],
    )

    size = col("size")
    epoch_size = greatest("source_size", lit(1))
    offset = col("words_so_far") - size - (col("source_end") - col("source_size"))
    partial_epoch_words = greatest(
        lit(0), least(size, col("won") % epoch_size - offset)
    )
    documents = joined.select(
        col("doc.id").alias("doc_id"),
        *("source", "size", "source_size", "target"),
        (_integer_divide(col("won"), epoch_size) * size + partial_epoch_words).alias(
            "taken"
        ),
        offset.alias("offset"),
        "doc",
    )
    return MixPlan(documents, blocks, block_words)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of ``docs`` as planned, truncating the last copy to its allocated words.

    Adds or replaces two columns: ``epoch`` (0-based) and ``n_words``. If several rows share the
    same id, text and source, their other columns all come from one of those rows.
    """
    key_col = unique_column_name(docs, "key")
    sample_col = unique_column_name(docs, "use")
    copies = materialise(plan.copies().select("doc", "size", "epoch", "n_words"))
    samples = broadcast_if_small(copies).select(
        col("doc").alias(key_col), struct("*").alias(sample_col)
    )
    sampled_docs = (
        docs.withColumn(key_col, _mix_doc_key())
        .dropDuplicates([key_col])
        .join(samples, key_col)
    )

    n_words = col(sample_col)["n_words"]
    truncated_text = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )
    text = when(n_words < col(sample_col)["size"], truncated_text).otherwise(
        col("text")
    )
    return sampled_docs.select(
        *columns_with_replacements(docs.drop("epoch", "n_words"), text=text),
        col(sample_col)["epoch"].alias("epoch"),
        n_words.alias("n_words"),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sorted sources, with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "no", smallest_first("source"), start=0
    )
    weight = lit(list(cycle))[(col("no") % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def _mix_doc_key() -> Column:
    digest = xxhash64("text", isnull("source"), "source")
    return struct(col("doc_id").alias("id"), digest.alias("digest")).alias("doc")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_shard_quotas(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("shard", "source").agg(count("*").alias("n_blocks"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size, end offset, capacity and target, plus the total target.

    Uses water-filling: the words per unit of weight increase until the uncapped sources absorb the
    excess from the capped ones. Every iteration but the last caps another source.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    capacity = col("capacity")
    source_stats = join_on(
        source_sizes, source_weights, ["source"], "left", null_safe=True
    ).withColumns(
        {
            "weight": greatest(weight, lit(0.0)),
            "capacity": max_epochs * col("source_size"),
        }
    )
    sources, totals = running_totals(
        source_stats, smallest_first("source"), {"source_end": col("source_size")}
    )
    target_words = share * totals["source_end"]
    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        agg_exprs = (F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight)))
        capped_words, uncapped_weight = (
            s or 0 for s in sources.filter(weight > 0).agg(*agg_exprs).first()
        )
        next_scale = (
            (target_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale < scale or math.isclose(next_scale, scale, rel_tol=1e-12):
            break
        scale = next_scale
    targets = sources.withColumn(
        "target", least(capacity.cast("double"), scale * weight)
    )
    return targets, target_words if uncapped_weight else capped_words


def _allocate_blocks(
    sources: DataFrame, n_blocks: int, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Select the ``n_blocks`` highest quotients, with one candidate per block a source can fill."""
    last_block = least(_integer_divide(col("capacity") - 1, block_words), lit(n_blocks))
    eligible_sources = sources.filter(col("target") > 0).select(
        "source", "target", last_block.alias("last")
    )
    # Explode in two steps to spread a very large source's candidates across many tasks.
    chunk_starts = explode(sequence(lit(0), "last", lit(_QUOTIENTS_PER_TASK)))
    chunks = eligible_sources.withColumn("first", chunk_starts).repartition(
        int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "source",
        "first",
    )
    block_indices = sequence(
        "first", least("last", col("first") + _QUOTIENTS_PER_TASK - 1)
    )
    candidates = chunks.select(
        "source", "target", explode(block_indices).alias("block_no")
    )
    quotient = col("target") / (2 * col("block_no") + 1)
    order = [quotient.desc(), *smallest_first("source", "block_no")]
    allocated_blocks = number_rows(candidates, "seat", order, start=0).filter(
        col("seat") < n_blocks
    )
    shard = _integer_divide(col("seat"), blocks_per_shard).alias("shard")
    return allocated_blocks.select("seat", shard, "source", "block_no")
