"""Jobs that run each operator on the corpus tables in a directory and return one compact row per result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, lpad, sha2

from staffweave.llm import bottom_k
from staffweave.llm.conversation_repair import repair_conversations, build_repair_report
from staffweave.llm.corpus import (
    in_fold,
    read_benchmark,
    read_conversations,
    read_documents,
    read_embeddings,
    read_labels,
)
from staffweave.llm.importance import fit_importance_model, with_draw, with_weights
from staffweave.llm.language_id import identify_languages, fit_language_models
from staffweave.llm.licenses import scan_licenses
from staffweave.llm.line_dedup import remove_repeated_lines
from staffweave.llm.mixing import plan_mix
from staffweave.llm.packing import pack_pieces
from staffweave.llm.ppm import bits_per_symbol, build_ppm_table
from staffweave.llm.quality import score_quality, fit_quality_model
from staffweave.llm.simhash import find_near_duplicate_groups
from staffweave.llm.substring_dedup import remove_repeated_passages
from staffweave.llm.token_sums import sum_over_tokens
from staffweave.llm.tokenizing import load_tokenizer, tokenize_into_chunks
from staffweave.llm.top_k import quantize, top_k
from staffweave.llm.unigram import build_unigram_table

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY = 100


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document; return word counts and the remaining text's hash."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and a unigram baseline, holding out 10% from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    baseline, train_tokens = build_unigram_table(docs, ~held_out)
    return sum_over_tokens(docs, baseline, build_ppm_table(docs, ~held_out)).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", bits_per_symbol().alias("bits_per_symbol")),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 25% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line sequences that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k sketch and its estimated number of distinct shingles."""
    sketches = bottom_k.with_sketches(read_documents(spark, data_dir))
    return sketches.select(
        "doc_id",
        bottom_k.sketch_to_hex(col("sketch")).alias("fingerprint"),
        "distinct_shingles",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return the position of each chunk."""
    return pack_pieces(checksummed_pieces(read_documents(spark, data_dir)).drop("ids"))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Run `tokenize_into_chunks` with the default tokenizer and add a checksum of each chunk's token ids."""
    chunks = tokenize_into_chunks(docs, load_tokenizer())
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find the 10 other vectors with the highest inner product."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized mix, cycling source weights through 5, 2, 1."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "quota",
        "block_size",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The three base phrases are counted separately, even when suppressed."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", expr("filter(detections, each -> each.kind = 'phrase')")
    ).selectExpr(
        *("doc_id", "n_words", "bigint(size(base)) AS n_base"),
        *("array_min(base.start) AS first_word", "array_max(base.start) AS last_word"),
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that make its turn order valid."""
    return build_repair_report(
        repair_conversations(read_conversations(spark, data_dir))
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark texts, then sample 25% by weight and rank the sample."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    weighted = with_weights(
        docs, fit_importance_model(docs, read_benchmark(spark, data_dir))
    )
    return with_draw(weighted.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(0, 5)
    return score_quality(
        docs, fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("quality", held_out.alias("held_out")),
    )
