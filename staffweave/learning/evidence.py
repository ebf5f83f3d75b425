"""Feature extraction and train/test splitting shared by the models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    unwrap_udt,
    when,
)

# Caps model size regardless of the number of employees.
NUM_FEATURES = 1 << 17
_BIAS_FEATURE = "=anyone"


def feature_tokens(fields: Sequence[str]) -> Column:
    """Return an array of the distinct role words, a constant bias token, and `field=value` for each non-null field."""
    role_tokens = regexp_extract_all(
        lower(coalesce("role", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    field_tokens = (
        concat(lit(f"{name}="), lower(col(name).cast("string"))) for name in fields
    )
    return concat(
        array_distinct(role_tokens),
        array_compact(array(lit(_BIAS_FEATURE), *field_tokens)),
    )


def fact_vectorizer(training: DataFrame, features: int = NUM_FEATURES) -> Transformer:
    """Build a transformer that vectorizes the tokens in `facts` into `features`, with no minimum token frequency.

    Tokens are hashed into buckets, and each bucket seen in the training data becomes a feature.
    """
    bucketizer = _FeatureBucketizer(features)
    vocabulary = (
        bucketizer.transform(training)
        .select(explode("buckets"))
        .distinct()
        .toArrow()
        .column(0)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted(vocabulary.to_pylist()), "buckets", "features"
    )
    return PipelineModel([bucketizer, vectorizer])


def holdout_split(
    is_labelled: Column, id_col: str = "row_no", unanswered: str = "unknown"
) -> Column:
    """Assign labelled rows to `test` if `id_col` is divisible by five, else `train`. Other rows get `unanswered`."""
    return when(
        is_labelled, when(col(id_col) % 5 == 0, "test").otherwise("train")
    ).otherwise(unanswered)


class _FeatureBucketizer(Transformer):
    """Adds a `buckets` column with the hash bucket indices of each row's tokens, as strings."""

    def __init__(self, num_buckets: int):
        super().__init__()
        self._hashing = HashingTF(
            numFeatures=num_buckets, inputCol="facts", outputCol="buckets"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indices = unwrap_udt("buckets")["indices"].cast("array<string>")
        return self._hashing.transform(dataset).withColumn("buckets", indices)
