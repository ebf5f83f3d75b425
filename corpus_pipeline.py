"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All but the last return exactly
the `documents` schema, with `n_chars` recomputed if the stage can modify the text. Handling of nulls, duplicate
rows and empty tables is documented on each stage's underlying operator.

Stages that send text to Python workers lower the session's Arrow batch size limit to `BATCH_BYTES`. They are
evaluated lazily, so the limit stays in effect after a stage is called on its own. `run` restores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staffweave.llm.corpus import DOCUMENT_COLUMNS, read_documents
from staffweave.llm.jobs import SOURCE_WEIGHTS, checksummed_pieces
from staffweave.llm.language_id import filter_known_languages, fit_language_models
from staffweave.llm.line_dedup import remove_repeated_lines
from staffweave.llm.mixing import apply_mix, plan_mix
from staffweave.llm.packing import pack_pieces
from staffweave.llm.simhash import drop_near_duplicates
from staffweave.session import ARROW_BATCH_LIMIT, limit_arrow_batches, session_settings
from staffweave.storage import (
    OutputFolder,
    keep_only,
    materialize,
    releases_intermediates,
)

# Spark's default batch is 10,000 full texts, up to 64 MB. The JVM and the Python workers each make several off-heap
# copies, which cannot spill to disk, and their allocators retain that memory through the later stages.
BATCH_BYTES = 2 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is in none of the corpus languages.

    Multilingual documents are kept. Unlabeled rows are excluded from training but filtered like any other row.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    return filter_known_languages(
        docs.select(*DOCUMENT_COLUMNS), fit_language_models(docs)
    ).select(*DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Rows are kept even if the text is null or ends up empty."""
    limit_arrow_batches(spark, BATCH_BYTES)
    return _recompute_n_chars(remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Exact duplicates form one cluster, as do all texts with no words. The previous stage removes the lines that
    near-duplicates share, so their original texts in `documents` are compared as well.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    original_docs = (
        read_documents(spark, sf_dir)
        if OutputFolder(spark, f"{sf_dir}/documents.parquet").exists()
        else None
    )
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), uncut=original_docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate or repeat documents to match the target source weights.

    Repeated documents keep their id. Documents with no words are dropped.
    """
    return _recompute_n_chars(
        apply_mix(docs.select(*DOCUMENT_COLUMNS), plan_mix(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of every row, including duplicates, a position in a sequence.

    A null text yields only the end token. Each piece includes its token `ids`, so `packing.assemble_sequences`
    needs no other input to build the sequences.
    """
    limit_arrow_batches(spark, BATCH_BYTES)
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


@releases_intermediates
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output stays in shared storage until the next is materialized."""
    docs = read_documents(spark, sf_dir)
    with session_settings(
        spark, {ARROW_BATCH_LIMIT: spark.conf.get(ARROW_BATCH_LIMIT)}
    ):
        for _name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            keep_only(docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
