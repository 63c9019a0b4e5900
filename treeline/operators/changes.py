"""What changed between two exports of a table, by record id and field.

A record may have several rows; a field's value in an export is then the set of its
non-null values over them, so repeated rows and their order don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In which exports a row or id occurs, as bits.
OLD, NEW, BOTH = 1, 2, 3


def export_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """(key, change, field, old_values, new_values): one row per id added or removed and per field changed.

    Rows that both exports hold are collapsed where they are read, and only ids with a row in
    one export alone are compared field by field.
    """
    fields = [c for c in old.columns if c != key]
    both = old.select(key, *fields, F.lit(OLD).alias("_in")).unionByName(new.select(key, *fields, F.lit(NEW).alias("_in")))
    rows = both.groupBy(key, *fields).agg(F.bit_or("_in").alias("_in"))
    per_id = rows.groupBy(key).agg(F.bit_or("_in").alias("_id_in"), F.min("_in").alias("_least"))
    no_values = F.lit(None).cast("array<string>")
    whole = per_id.where(F.col("_id_in") != BOTH).select(
        key,
        F.when(F.col("_id_in") == NEW, "added").otherwise("removed").alias("change"),
        F.lit(None).cast("string").alias("field"),
        no_values.alias("old_values"),
        no_values.alias("new_values"),
    )
    # An id of both exports is unchanged if all of its rows are in both.
    differing = per_id.where((F.col("_id_in") == BOTH) & (F.col("_least") != BOTH)).select(key)
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    of_export = lambda bit: F.sort_array(F.collect_set(F.when(F.col("_in").bitwiseAND(bit) != 0, F.col("value"))))
    changed = (
        rows.join(differing, key)
        .select(key, "_in", F.inline(values))
        .groupBy(key, "field")
        .agg(of_export(OLD).alias("old_values"), of_export(NEW).alias("new_values"))
        .where(F.col("old_values") != F.col("new_values"))
    )
    return whole.unionByName(changed.select(key, F.lit("changed").alias("change"), "field", "old_values", "new_values"))
