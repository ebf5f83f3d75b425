"""Map department spelling variants to standard names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, lower, when

from staffweave.functions.columns import map_lookup
from staffweave.functions.text import squeezed
from staffweave.operators.name_join import find_similar_names
from staffweave.operators.pick import first_per_key
from staffweave.operators.skew import lookup

MAX_INLINE_SPELLINGS = 200
SUGGESTION_THRESHOLD = 75


class Taxonomy:
    """A lookup table that maps each unique `spelling` to its standard `department`.

    A small table is inlined into the projection to avoid a join. A larger one is joined.
    """

    def __init__(self, aliases_df: DataFrame, max_inline: int = MAX_INLINE_SPELLINGS):
        self._aliases = aliases_df.select("spelling", "department")
        rows = self._aliases.take(max_inline + 1)
        self._inline = dict(sorted(rows)) if len(rows) <= max_inline else None

    def standardize(self, df: DataFrame, column: str = "department") -> DataFrame:
        """Replace `column` with its standard name, or null if it is unmapped.

        After normalizing whitespace, try an exact match, then a lowercase match, and finally keep the value if it is
        already a standard name. Lowercase aliases therefore match case-insensitively, while codes are case-sensitive.
        """
        normalized_df = df.withColumn("_spelling", squeezed(column))
        spelling = col("_spelling")
        if self._inline is not None:
            fallback_name = when(
                spelling.isin(sorted(set(self._inline.values()))), spelling
            )
            standard_name = coalesce(
                map_lookup(spelling, self._inline),
                map_lookup(lower(spelling), self._inline),
                fallback_name,
            )
            return normalized_df.withColumn(column, standard_name).drop("_spelling")

        names_df = self._aliases.select(
            col("department").alias("_spelling"), col("department").alias("_own_name")
        )
        exact_lookup_df = self._aliases.toDF("_spelling", "_exact").join(
            names_df.distinct(), "_spelling", "full"
        )
        joined_df = lookup(normalized_df, exact_lookup_df, "_spelling").withColumn(
            "_spelling", lower(spelling)
        )
        joined_df = lookup(
            joined_df, self._aliases.toDF("_spelling", "_lowered"), "_spelling"
        )
        candidate_cols = ("_exact", "_lowered", "_own_name")
        return joined_df.withColumn(column, coalesce(*candidate_cols)).drop(
            "_spelling", *candidate_cols
        )

    def suggest(
        self,
        spellings_df: DataFrame,
        column: str,
        threshold: float = SUGGESTION_THRESHOLD,
    ) -> DataFrame:
        """Add the known spelling closest to `column`, ignoring case, if it meets `threshold`. Pass materialized input."""
        known_df = self._aliases.selectExpr(
            "0 AS block", "lower(spelling) AS name", "spelling", "department"
        )
        query_df = spellings_df.withColumns({"block": lit(0), "name": lower(column)})
        candidates_df = find_similar_names(
            query_df, known_df, threshold=threshold
        ).join(known_df, expr("name_2 = name"))
        best_match_df = first_per_key(
            candidates_df, "name_1", [-col("score"), "spelling"]
        ).selectExpr(
            "name_1 AS name",
            "spelling AS closest_spelling",
            "department",
            "score AS similarity_score",
        )
        return lookup(query_df, best_match_df, "name").drop("block", "name")
