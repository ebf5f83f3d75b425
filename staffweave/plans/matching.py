"""Fuzzy name matching to find probable duplicates, which are sent for HR review and never merged automatically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    lower,
    sequence,
    struct,
    when,
    zeroifnull,
)

from staffweave.functions.dates import day_number, days_between, month_number
from staffweave.functions.names import display_name
from staffweave.functions.similarity import similarity
from staffweave.functions.text import empty_to_null
from staffweave.model import ACQUIRED, PARENT
from staffweave.operators.name_join import find_similar_names, find_similar_records
from staffweave.operators.skew import hot_keys, lookup, salted_lookup
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import materialize

RECOMMENDED_ACTION = "HR review"

# Width of a hire date block, in match windows. Wider blocks replicate fewer rows into the next block.
_WINDOWS_PER_BLOCK = 4


def find_same_month_matches(
    employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find all pairs with similar names hired in the same month and within the match window. Ids must be unique."""
    records = materialize(_prepare_match_input(employees, month_number("hire_date")))
    return _to_review_pairs(
        find_similar_records(records, threshold=rules.match_threshold), rules
    )


def day_window_matches(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find matches like `find_same_month_matches`, but ignore calendar month boundaries.

    Hire dates are split into fixed-width blocks. Records within one window of a block's end are replicated to the next.
    """
    span_days = rules.match_window_days + 1

    def blocking_key(date_col: str, offset_days: int = 0) -> Column:
        return floor(
            (day_number(date_col) + offset_days) / (span_days * _WINDOWS_PER_BLOCK)
        )

    blocks = sequence(blocking_key("hire_date"), blocking_key("hire_date", span_days))
    with_block = employees.withColumn("_block", explode_outer(blocks))
    records = materialize(
        _prepare_match_input(
            with_block,
            col("_block"),
            at_home=col("_block") == blocking_key("hire_date"),
        )
    )
    pairs = find_similar_records(records, threshold=rules.match_threshold)
    return _to_review_pairs(pairs.filter("record_1.at_home OR record_2.at_home"), rules)


def find_new_hire_matches(
    new_hires: DataFrame, existing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `find_same_month_matches` pairs over both tables that involve at least one new hire.

    Existing employees are not compared with each other, and those hired in a month with no new hires are skipped.
    """
    month = month_number("hire_date")
    new_records = materialize(_prepare_match_input(new_hires, month, is_new=lit(True)))
    candidates = _prepare_match_input(existing, month, is_new=lit(False)).join(
        new_records.select("block").distinct(), "block", "left_semi"
    )
    pairs = find_similar_records(
        new_records,
        materialize(candidates).unionByName(new_records),
        threshold=rules.match_threshold,
    )
    return _to_review_pairs(
        pairs.filter("NOT record_2.is_new OR record_1 < record_2"), rules
    )


def find_closest_parent_names(
    roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each acquired employee's best name match in the parent company, if any meets the threshold.

    The search is exact. It runs on distinct names and skips those that already have an identical match.
    """
    employees = materialize(
        roster.filter("name != ''").selectExpr(
            "employee_id", "company_origin", "lower(name) AS name"
        )
    )
    acquired = employees.filter(col("company_origin") == ACQUIRED)
    names = materialize(
        employees.groupBy("name").agg(
            F.min(when(col("company_origin") == PARENT, col("employee_id"))).alias(
                "gt_employee_id"
            ),
            bool_or(col("company_origin") == ACQUIRED).alias("wanted"),
            lit(0).alias("block"),
        )
    )
    parent_names = names.filter("gt_employee_id IS NOT NULL")
    unmatched = names.filter("gt_employee_id IS NULL")
    fuzzy_matches = find_similar_names(
        unmatched, parent_names, threshold=rules.match_threshold, best_only=True
    )
    best_matches = (
        lookup(
            fuzzy_matches,
            parent_names.selectExpr("name AS name_2", "gt_employee_id"),
            "name_2",
        )
        .selectExpr("name_1 AS name", "gt_employee_id", "score")
        .union(
            parent_names.filter("wanted").selectExpr("name", "gt_employee_id", "100D")
        )
    )
    return salted_lookup(acquired, best_matches, "name", "inner").selectExpr(
        "employee_id AS ac_employee_id", "gt_employee_id", "score AS similarity_score"
    )


def with_both_records(
    pairs: DataFrame, parent: DataFrame, acquired: DataFrame
) -> DataFrame:
    """Join the records referenced by `hris_row_no` and `acquired_row_no` as structs `one` and `two`, with a `name`.

    A single record may appear in a large share of the pairs, so the join keys are sampled for skew first.
    """

    def join_record(
        df: DataFrame, employees: DataFrame, join_key: str, alias: str
    ) -> DataFrame:
        with_name = employees.withColumn("name", empty_to_null(display_name()))
        records = with_name.selectExpr(f"row_no AS {join_key}", f"struct(*) AS {alias}")
        return salted_lookup(df, records, join_key, hot=hot_keys(pairs, join_key))

    return join_record(
        join_record(pairs, parent, "hris_row_no", "one"),
        acquired,
        "acquired_row_no",
        "two",
    )


def score_pairs(pairs: DataFrame, parent: DataFrame, acquired: DataFrame) -> DataFrame:
    """Add both names, their similarity score and the hire date difference in days to each record pair."""
    columns = ("row_no", "first_name", "last_name", "hire_date")
    return with_both_records(
        pairs, parent.select(*columns), acquired.select(*columns)
    ).select(
        *pairs.columns,
        col("one.name").alias("name_1"),
        col("two.name").alias("name_2"),
        similarity(lower("one.name"), lower("two.name")).alias("similarity_score"),
        days_between("one.hire_date", "two.hire_date").alias("hire_date_diff_days"),
    )


def compute_threshold_curve(
    scored_pairs: DataFrame, min_threshold: int = 50
) -> DataFrame:
    """Compute precision and recall for each integer threshold from `min_threshold` to 100, using `same_person` labels."""
    # Integer thresholds only need floored scores, so aggregate to about 200 rows before exploding by threshold.
    histogram = scored_pairs.groupBy(
        "same_person", zeroifnull(floor("similarity_score")).alias("score")
    ).count()
    zero_count_row = scored_pairs.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0L AS count"
    )
    counts = (
        histogram.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("threshold", explode(sequence(lit(min_threshold), lit(100))))
        .groupBy("threshold")
        .agg(
            expr(
                "sum(if(same_person AND score >= threshold, count, 0)) AS true_matches"
            ),
            expr(
                "sum(if(NOT same_person AND score >= threshold, count, 0)) AS false_matches"
            ),
            expr(
                "sum(if(same_person AND score < threshold, count, 0)) AS missed_matches"
            ),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_matches, true_matches + false_matches) AS match_precision",
        "try_divide(true_matches, true_matches + missed_matches) AS match_recall",
    )


def _prepare_match_input(
    employees: DataFrame, block: Column, **extra_cols: Column
) -> DataFrame:
    """Build the input for the name similarity join. The `record` struct sorts by id, nulls last."""
    name = display_name()
    record = struct(
        col("employee_id").isNull().alias("has_no_id"),
        "employee_id",
        name.alias("name"),
        "hire_date",
        *(column.alias(alias) for alias, column in extra_cols.items()),
    )
    return employees.select(
        block.alias("block"), lower(name).alias("name"), record.alias("record")
    )


def _to_review_pairs(pairs: DataFrame, rules: Rules) -> DataFrame:
    ordered = pairs.selectExpr(
        "least(record_1, record_2) AS one",
        "greatest(record_1, record_2) AS two",
        "score",
    )
    diff_days = days_between("one.hire_date", "two.hire_date")
    return (
        ordered.withColumn("hire_date_diff_days", diff_days)
        .filter(F.abs("hire_date_diff_days") <= rules.match_window_days)
        .selectExpr(
            "one.employee_id AS record_1_id",
            "two.employee_id AS record_2_id",
            "one.name AS name_1",
            "two.name AS name_2",
            "score AS similarity_score",
            "hire_date_diff_days",
            f"'{RECOMMENDED_ACTION}' AS recommended_action",
        )
    )
