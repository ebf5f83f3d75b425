"""A q-gram prefix filter that guarantees a shared join key for any two sufficiently similar long names.

Deleting a character destroys q of a name's q-grams and inserting one destroys q - 1, so the threshold bounds how many
q-grams can be missing from a matching name. If q-grams are sorted in one global order, the rank of the first one that
two matching names share is within that bound in both lists. Each name is therefore joined only on that prefix. Sorting
by ascending frequency excludes the q-grams of common words (Chaudhuri, Ganti and Kaushik, 2006; Xiao, Wang and Lin,
2008).

A name has fewer join keys than q-grams, regardless of block size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, count, expr, length, lit, split

from staffweave.functions.signatures import max_edit_ratio
from staffweave.operators.skew import HotKeys, salted_lookup

_MAX_GRAM_LENGTH = 8


@dataclass(frozen=True)
class GramPrefixFilter:
    """Q-gram prefix filter for a given similarity threshold."""

    threshold: float

    @property
    def gram_size(self) -> int:
        """The largest q for which a name still shares q-grams with its shortest and longest possible matches."""
        edit_ratio = max_edit_ratio(self.threshold)
        del_ratio = 2 * edit_ratio / (1 + edit_ratio)
        ins_ratio = 2 * edit_ratio / (1 - edit_ratio)
        return max(
            q
            for q in range(1, _MAX_GRAM_LENGTH + 1)
            if q == 1 or max(q * del_ratio, (q - 1) * ins_ratio) < 1
        )

    def of(self, names: DataFrame, hot_grams: HotKeys | None = None) -> DataFrame:
        """Return one row per `gram` in the prefix of each `name`. Requires a unique `id`; `name` is not shuffled.

        `rank` is the number of the name's q-grams that sort before this one, and `first` and `last` are its first and
        last positions in the name. Names to be compared must be passed together, because the global order depends on
        their q-gram frequencies.
        """
        q = self.gram_size
        padding = lit(" " * (q - 1))
        chars = names.select(
            "id",
            length("name").alias("size"),
            split(concat(padding, "name", padding), ""),
        )
        gram_expr = f"posexplode(transform(sequence(1, size + {q - 1}), start -> xxhash64(slice(letters, start, {q}))))"
        grams = (
            chars.toDF("id", "size", "letters")
            .selectExpr("id", "size", f"{gram_expr} AS (place, gram)")
            .groupBy("id", "size", "gram")
            .agg(
                count("*").alias("copies"),
                F.min("place").alias("first"),
                F.max("place").alias("last"),
            )
        )
        frequencies = grams.groupBy("gram").agg(F.sum("copies").alias("frequency"))
        frequency_window = Window.partitionBy("id").orderBy("frequency", "gram")
        ranked = salted_lookup(
            grams, frequencies, "gram", "inner", hot=hot_grams
        ).withColumn(
            "rank", (F.sum("copies").over(frequency_window) - col("copies")).cast("int")
        )
        prefixes = ranked.filter(col("rank") <= self._most_lost(col("size")))
        return prefixes.select("id", "gram", "rank", "first", "last")

    def can_be_first_kept(self) -> Column:
        """Return whether the q-gram that joined two names can be their first preserved q-gram, given their lengths.

        Requires the columns `size`, `rank`, `first` and `last` for each name, suffixed with `_1` and `_2`.
        """
        min_overlap = ceil(
            expr("size_1 + size_2") * ((1 - max_edit_ratio(self.threshold)) / 2)
        )
        max_deletions = col("size_1") - min_overlap
        max_insertions = col("size_2") - min_overlap
        q = self.gram_size
        return (
            (col("rank_1") <= q * max_deletions + (q - 1) * max_insertions)
            & (col("rank_2") <= q * max_insertions + (q - 1) * max_deletions)
            & (expr("first_1 - last_2") <= max_deletions)
            & (expr("first_2 - last_1") <= max_insertions)
        )

    def _most_lost(self, name_length: Column) -> Column:
        """Return the maximum number of q-grams that edits within the threshold can destroy.

        The loss is linear in the other name's length, so it peaks when the edits are all deletions or all insertions.
        """
        edit_ratio = max_edit_ratio(self.threshold)
        q = self.gram_size
        return name_length * (
            2 * edit_ratio * max(q / (1 + edit_ratio), (q - 1) / (1 - edit_ratio))
        )
