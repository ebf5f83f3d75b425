"""Organization hierarchy derived from the roster's employee-manager relationships."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from staffweave.operators.hierarchy import Hierarchy
from staffweave.operators.skew import hot_keys, salted_lookup
from staffweave.storage import materialize, releases_intermediates


@releases_intermediates
def reporting_lines(roster: DataFrame) -> DataFrame:
    """Classify each employee's reporting line as `complete`, `broken` (unknown manager), `in_cycle` or `under_cycle`."""
    edges = materialize(
        roster.selectExpr("employee_id AS node", "manager_id AS parent")
    )
    status = (
        when(col("in_cycle"), "in_cycle")
        .when(col("depth").isNull(), "under_cycle")
        .when(col("top_label").isNull(), "complete")
        .otherwise("broken")
    )
    with_root = Hierarchy(edges, label="parent").tops().withColumn("status", status)
    return with_root.selectExpr(
        "node AS employee_id",
        "parent AS manager_id",
        "status",
        "top AS top_id",
        "int(depth) AS depth",
    )


@releases_intermediates
def cost_rollup(roster: DataFrame, current_pay: DataFrame) -> DataFrame:
    """Roll up headcount and annual salary over each manager's direct and indirect reports, excluding the manager."""
    with_salary = roster.join(
        current_pay.select("employee_id", "salary_usd_annual"), "employee_id", "left"
    )
    edges = materialize(
        with_salary.selectExpr(
            "employee_id AS node", "manager_id AS parent", "salary_usd_annual"
        )
    )
    totals = Hierarchy(edges).totals_below("salary_usd_annual")
    return totals.selectExpr(
        "node AS manager_id",
        "children AS direct_reports",
        "descendants AS total_reports",
        "int(levels) AS levels_below",
        "amount AS salary_usd_total",
    )


@releases_intermediates
def proposed_managers(golden: DataFrame, roster: DataFrame) -> DataFrame:
    """Propose the nearest golden ancestor in the roster hierarchy for golden employees whose manager is not golden.

    Only employees missing from the golden table are traversed: each path ends at the first golden employee it reaches.
    """
    golden, roster = (
        materialize(df.select("employee_id", "manager_id")) for df in (golden, roster)
    )
    survivors = golden.selectExpr(
        "employee_id AS manager_id", "employee_id AS survivor"
    ).dropna()
    dropped = roster.join(golden, "employee_id", "left_anti")
    edges = salted_lookup(
        dropped, survivors, "manager_id", hot=hot_keys(roster, "manager_id")
    )

    with_root = Hierarchy(
        materialize(edges.toDF("node", "parent", "survivor")), label="survivor"
    ).tops()
    golden_ancestors = with_root.selectExpr(
        "node AS manager_id", "top_label AS survivor", "int(depth + 1) AS steps"
    )
    manager_lookup = golden_ancestors.union(survivors.withColumn("steps", lit(0)))
    resolved = salted_lookup(
        golden.filter("manager_id IS NOT NULL"), manager_lookup, "manager_id"
    )
    return resolved.filter("NOT steps <=> 0").selectExpr(
        "employee_id",
        "manager_id",
        "nullif(survivor, employee_id) AS proposed_manager_id",
        "if(nullif(survivor, employee_id) IS NULL, NULL, steps) AS steps_up",
    )
