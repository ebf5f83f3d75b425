"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

The mix consists of blocks with equal word counts. The highest-quotient method allocates blocks to sources, then to each
source's shards. Each shard sorts its documents in a seeded order and fills its quota with full passes over them, followed
by a contiguous run of blocks chosen by the seed. Unlike scattered blocks, a contiguous run splits at most two documents.

A source with n documents has about sqrt(n) / 2 shards, which keeps both shard size and shard count small. Only the
per-source table, which is as small as the list of weights, is processed by a single task. To avoid skew, heavily
duplicated rows are collapsed to one row with a count while offsets are computed, then expanded across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    regexp_count,
    split,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from staffweave.functions.columns import map_lookup
from staffweave.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from staffweave.llm.corpus import (
    DOC_KEY,
    input_row_hash,
    prefix_input_columns,
    doc_key,
    in_box,
    restore_input_columns,
    text_or_empty,
)
from staffweave.llm.words import WORD
from staffweave.operators.sequences import numbered
from staffweave.operators.skew import (
    HOT_ROWS,
    hot_keys,
    largest_keys,
    lookup,
    salted_lookup,
)
from staffweave.storage import materialize

MAX_REPEATS = 3
BLOCK_WORDS = 2048

Weights = Mapping[str | None, float] | Sequence[float]

# The block size is reduced until the smallest target spans this many blocks, to limit rounding error.
_BLOCKS_PER_TARGET = 1000
_AMOUNT_COLUMNS = ("copies", "part_start", "part_size")
_DUPLICATE_KEY = [*DOC_KEY, "source_hash"]
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Plan how much of each document to sample for a mix of `budget` times the corpus word count.

    `weights` maps each `source` to its weight, defaulting to 0. A list of weights is assigned round-robin to the
    sources in code point order. Null counts as its own source and sorts last. Each target is capped at `max_repeats`
    times its source's size, and the excess is redistributed to the other sources by weight.

    Returns per row: `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, the `shard` and its
    `quota` of blocks of `block_size` words, and `taken`, the number of words sampled. The sample consists of `copies`
    full copies of the text plus `part_size` words starting at word `part_start`. Null or blank texts are never sampled.
    Duplicate rows count as separate documents. The same rows and seed give the same plan, regardless of partitioning.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(
            col("doc_id").cast("long"),
            *doc_key(),
            col("source").cast("string"),
            word_count,
        )
    )
    source_quotas = materialize(
        _source_quotas(doc_sizes, weights, budget, max_repeats, block_words)
    )

    doc_hash = xxhash64(lit(seed), *DOC_KEY)
    hot_hashes = list(hot_keys(doc_sizes, doc_hash))
    counted = (
        doc_sizes.filter(doc_hash.isin(hot_hashes))
        .groupBy(*doc_sizes.columns)
        .agg(count("*").alias("repeats"))
    )
    counted = counted.union(
        doc_sizes.filter(~doc_hash.isin(hot_hashes)).withColumn("repeats", lit(1))
    )
    sharded = salted_lookup(counted, source_quotas, "source").withColumn(
        "shard", pmod(doc_hash, "shards")
    )
    total_words = expr("size * repeats")
    shards = sharded.groupBy("source", "blocks", "shard").agg(
        F.sum(total_words).alias("shard_size")
    )
    shard_quotas = allocate_sainte_lague(
        shards, col("shard_size"), col("blocks"), col("shard"), house=col("source")
    )

    shard_window = (
        Window.partitionBy("source", "shard")
        .orderBy(doc_hash, *DOC_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    doc_offsets = sharded.withColumn(
        "before", zeroifnull(F.sum(total_words).over(shard_window))
    )
    doc_offsets = lookup(doc_offsets, shard_quotas.drop("blocks"), ["source", "shard"])
    selected = _with_selection(
        _explode_repeats(doc_offsets) if hot_hashes else doc_offsets, max_repeats, seed
    )
    return selected.select(
        *(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "shard",
            "quota",
            "block_size",
        ),
        expr("copies * size + part_size").alias("taken"),
        *("copies", "part_start", "part_size", *DOC_KEY),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row once per planned copy, plus once with `text` sliced to its partial selection, if any.

    Copies keep their id and all other columns. Rows with the same id, text and source are interchangeable.
    """
    source_hash = xxhash64(col("source").cast("string")).alias("source_hash")
    # Duplicate rows are adjacent within one shard, so any number of them has at most four distinct sample amounts.
    amounts = plan.groupBy(*DOC_KEY, source_hash, *_AMOUNT_COLUMNS).agg(
        count("*").alias("repeats")
    )
    last_repeat = F.sum("repeats").over(
        Window.partitionBy(*_DUPLICATE_KEY).orderBy(*_AMOUNT_COLUMNS)
    )
    amounts = materialize(amounts.withColumn("last_repeat", last_repeat))
    copy_flags_sql = "concat(array_repeat(true, int(copies)), if(part_size > 0, array(false), array()))"
    exploded = (
        _with_amounts(prefix_input_columns(docs, *doc_key(), source_hash), amounts)
        .filter("repeat > last_repeat - repeats AND repeat <= last_repeat")
        .withColumn("is_whole", explode(expr(copy_flags_sql)))
    )
    words_with_whitespace = split(concat(lit(" "), in_box("text")), _WORD_START_PATTERN)
    word_slice = F.slice(
        words_with_whitespace,
        col("part_start").cast("int") + 2,
        col("part_size").cast("int"),
    )
    return restore_input_columns(
        exploded,
        text=when(col("is_whole"), in_box("text")).otherwise(
            array_join(word_slice, "")
        ),
    )


def _explode_repeats(doc_offsets: DataFrame) -> DataFrame:
    """Expand each row into `repeats` rows with consecutive offsets, repartitioning in chunks first to avoid skew."""
    n_partitions = int(
        doc_offsets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        doc_offsets.withColumn(
            "first", expr(f"explode(sequence(0L, repeats - 1, {HOT_ROWS}L))")
        )
        .repartition(n_partitions, *DOC_KEY, "first")
        .withColumn(
            "repeat",
            expr(f"explode(sequence(first, least(first + {HOT_ROWS}, repeats) - 1))"),
        )
        .withColumn("before", expr("before + repeat * size"))
    )


def _with_amounts(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add a 1-based `repeat` number within each group of duplicates, and join each row to all of its group's amounts.

    Rows with hot keys are numbered by a range-partitioned sort. `largest_keys` bounds the number of hot keys, so their
    amounts can be broadcast.
    """
    key_hash = xxhash64(*_DUPLICATE_KEY)
    row_hash = input_row_hash(rows)
    hot_hashes = list(largest_keys(amounts.select(key_hash, "repeats"), HOT_ROWS))
    row_number = F.row_number().over(
        Window.partitionBy(*_DUPLICATE_KEY).orderBy(row_hash)
    )
    cold_joined = (
        rows.filter(~key_hash.isin(hot_hashes))
        .withColumn("repeat", row_number)
        .join(amounts.hint("merge"), _DUPLICATE_KEY)
    )
    if not hot_hashes:
        return cold_joined
    hot_rows = numbered(
        rows.filter(key_hash.isin(hot_hashes)), "place", *_DUPLICATE_KEY, row_hash
    )
    group_starts = hot_rows.groupBy(*_DUPLICATE_KEY).agg(F.min("place").alias("first"))
    hot_joined = hot_rows.join(
        broadcast(
            group_starts.join(amounts.filter(key_hash.isin(hot_hashes)), _DUPLICATE_KEY)
        ),
        _DUPLICATE_KEY,
    )
    return cold_joined.unionByName(
        hot_joined.withColumn("repeat", expr("place - first + 1")).drop(
            "place", "first"
        )
    )


def _source_quotas(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: int,
    block_words: int,
) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*")) / 2).alias("shards")
    )
    global_window = Window.partitionBy()
    word_budget = budget * F.sum("source_size").over(global_window)
    targets = allocate_capped_shares(
        sources, _source_weight(weights), max_repeats * col("source_size"), word_budget
    )

    max_block_size = floor(
        F.min(nullifzero("target")).over(global_window) / _BLOCKS_PER_TARGET
    )
    targets = targets.withColumn(
        "block_size", greatest(least(max_block_size, lit(block_words)), lit(1))
    )
    n_blocks = F.round(F.sum("target").over(global_window) / col("block_size")).cast(
        "long"
    )
    quotas = allocate_sainte_lague(
        targets, col("target"), n_blocks, col("source"), house=lit("mix")
    )
    return quotas.withColumnRenamed("quota", "blocks")


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none can be negative")
    if isinstance(weights, Mapping):
        weight_by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        mapped_weight = zeroifnull(map_lookup("source", weight_by_source, "double"))
        return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    source_index = F.row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(values)[source_index % len(values)]


def _with_selection(doc_offsets: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Add `copies`, `part_start` and `part_size` to each document.

    They combine the shard's full passes with the overlap between its selected run of blocks and the document's word
    span, which starts at offset `before`.
    """
    first_block = f"pmod(xxhash64({seed}, source, shard), (shard_size - run_size) div block_size + 1)"
    overlap = "least(before + size, run_start + run_size) - greatest(before, run_start)"
    return (
        doc_offsets.withColumn(
            "quota_size", expr(f"least(quota * block_size, {max_repeats} * shard_size)")
        )
        .withColumn("passes", expr("quota_size div greatest(shard_size, 1)"))
        .withColumn("run_size", expr("quota_size - passes * shard_size"))
        .withColumn("run_start", expr(f"block_size * {first_block}"))
        .withColumn("in_run", expr(f"greatest({overlap}, 0)"))
        .withColumn("copies", expr("if(size = 0, 0, passes + if(in_run = size, 1, 0))"))
        .withColumn("part_size", expr("if(in_run = size, 0, in_run)"))
        .withColumn(
            "part_start", expr("if(part_size = 0, 0, greatest(run_start - before, 0))")
        )
    )
