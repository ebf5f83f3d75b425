"""Entity resolution jobs that match records of the same person across different IDs."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.model import AC_HRIS, GT_HRIS
from staffweave.plans import identities, matching
from staffweave.plans.changes import find_new_hires
from staffweave.plans.person_keys import PersonKeys
from staffweave.plans.staging import (
    with_namespaced_ids,
    with_standard_names,
    cast_columns,
)
from staffweave.session import run_concurrently
from staffweave.sinks.review import REVIEW_PAIRS
from staffweave.sources.tables import LATER_EXPORT_PREFIX
from staffweave.storage import materialize, releases_intermediates, scoped_intermediates


@releases_intermediates
def probable_match_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write review pairs for golden employees with similar names who were hired in the same month."""
    exports = Exports(spark, data_dir)
    return _write_review_pairs(
        matching.find_same_month_matches(exports.workforce(), exports.rules), out_dir
    )


def day_window_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster pairs with similar names and hire dates within 30 days, including across month boundaries."""
    exports = Exports(spark, data_dir)
    return matching.day_window_matches(exports.roster(), exports.rules)


@releases_intermediates
def incremental_match_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match new hires from the change feed against the roster and each other, and write the review pairs."""
    exports = Exports(spark, data_dir)
    roster = exports.roster()
    pairs = matching.find_new_hire_matches(
        find_new_hires(exports.changes(), roster), roster, exports.rules
    )
    return _write_review_pairs(pairs, out_dir)


def approx_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest name match in the parent company for each acquired employee, regardless of hire date."""
    exports = Exports(spark, data_dir)
    return matching.find_closest_parent_names(exports.roster(), exports.rules)


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the name similarity and hire date difference in days for each pair in `match_reviews`."""
    return _score_reviews(Exports(spark, data_dir)).select(
        "review_id", "name_1", "name_2", "similarity_score", "hire_date_diff_days"
    )


def match_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each similarity threshold against HR's decisions, for threshold tuning."""
    return matching.compute_threshold_curve(_score_reviews(Exports(spark, data_dir)))


@releases_intermediates
def review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the `probable_match_review` pairs into cases, so each group of likely duplicates is reviewed once."""
    exports = Exports(spark, data_dir)
    return identities.build_review_cases(
        matching.find_same_month_matches(exports.workforce(), exports.rules)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group HRIS records into connected components linked by shared IDs and email addresses."""
    return identities.record_clusters(
        with_namespaced_ids(Exports(spark, data_dir).personnel())
    )


def stable_person_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist person keys for the first export, carry them over to the later one and return the ID-to-key mapping."""
    person_keys = PersonKeys(
        resolve_output_folder(spark, out_dir, "person-keys") / "person_keys"
    )

    def build_clusters(prefix: str) -> DataFrame:
        return identities.cluster_ids(
            with_namespaced_ids(Exports(spark, data_dir, prefix).personnel())
        )

    with scoped_intermediates():
        for clusters in run_concurrently(
            spark,
            lambda: build_clusters(""),
            lambda: build_clusters(LATER_EXPORT_PREFIX),
        ):
            person_keys.update(clusters)
    return person_keys.read()


@releases_intermediates
def merge_confirmed_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each employee ID to its surviving ID, based on matches confirmed by HR."""
    exports = Exports(spark, data_dir)
    id_mapping = identities.resolve_confirmed_persons(
        exports.tables["match_reviews"], with_namespaced_ids(exports.personnel())
    )
    return resolve_output_folder(spark, out_dir, "confirmed-matches").write_table(
        "surviving_ids", id_mapping
    )


def _score_reviews(exports: Exports) -> DataFrame:
    typed_records = (
        cast_columns(exports.reviewed(source), exports.rules)
        for source in (GT_HRIS, AC_HRIS)
    )
    parent, acquired = map(with_standard_names, typed_records)
    return matching.score_pairs(exports.tables["match_reviews"], parent, acquired)


def _write_review_pairs(pairs: DataFrame, out_dir: str | None) -> DataFrame:
    pairs = materialize(pairs)
    resolve_output_folder(pairs.sparkSession, out_dir, "review").write_csv(
        REVIEW_PAIRS, pairs
    )
    return pairs
