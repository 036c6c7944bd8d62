"""Loading rows into a table whose columns are stricter than those of the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StringType, StructField, StructType, VarcharType

from tidemill.targets.catalog import CatalogTarget


def misfit(field: StructField) -> Column:
    """Whether the column's value would not come through unchanged: a NULL where none may be, too long a text, or another value after conversion."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (VarcharType, CharType)):
        wrong = F.char_length(value) > field.dataType.length
    elif isinstance(field.dataType, StringType):
        wrong = F.lit(False)
    else:
        wrong = ~value.try_cast(field.dataType).eqNullSafe(value)
    return F.when(value.isNull(), F.lit(not field.nullable)).otherwise(wrong)


def load_strict(rows: DataFrame, columns: StructType, target: CatalogTarget, quarantine: CatalogTarget) -> tuple[int, int]:
    """Rows that fit into ``target``, the others with all their columns and the sorted names of those at ``faults`` into ``quarantine``.

    ``columns`` are the target's, with their nullability and ``varchar`` lengths in characters.  Nothing is cut, rounded or
    replaced.  Returns both counts, which add up to the source's rows.
    """
    faults = F.array_sort(F.array_compact(F.array(*[F.when(misfit(f), F.lit(f.name)) for f in columns.fields])))
    judged = rows.withColumn("faults", faults)
    plain = lambda f: StringType() if isinstance(f.dataType, (VarcharType, CharType)) else f.dataType
    fitting = judged.where(F.size("faults") == 0).select(*[F.col(f"`{f.name}`").cast(plain(f)).alias(f.name) for f in columns.fields])
    return target.append(fitting), quarantine.append(judged.where(F.size("faults") > 0))
