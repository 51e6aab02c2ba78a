"""Encode class labels as indices by falling frequency.

Index 0 is the commonest label; ties go to the label that sorts first in code
point order. This is the encoding every classifier here uses, so predictions
and metrics can refer to classes by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideml.session import literal_table

# Largest number of distinct classes a classifier will accept.
MAX_CLASSES = 10_000


def label_index(df: DataFrame, label_col: str = "label", keep_missing: bool = False) -> DataFrame:
    """One row per distinct label: ``label, records, share, label_index``.

    Rows without a label are left out. With ``keep_missing`` they get a row
    with a null label and one more index, after those of all labels.

    Counting is one partial aggregation; only the distinct labels (one per
    class) meet in the final ordering window.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("records"))
    if not keep_missing:
        counts = counts.where(F.col(label_col).isNotNull())
    order = Window.orderBy(F.col(label_col).isNull(), F.desc("records"), F.asc(label_col))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label_col).alias("label"),
        F.col("records"),
        (F.col("records") / F.sum("records").over(everything)).alias("share"),
        (F.row_number().over(order) - 1).cast("double").alias("label_index"),
    )


def class_names(index: DataFrame) -> list[str]:
    """Labels in index order, read to the driver (one row per class)."""
    rows = index.orderBy("label_index").select("label").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    return [r[0] for r in rows]


def class_table(spark: SparkSession, classes: list[str], label_col: str = "label",
                index_col: str = "class_index") -> DataFrame:
    """A broadcast lookup ``(label, class_index)`` built from the class list."""
    schema = T.StructType(
        [T.StructField(label_col, T.StringType()), T.StructField(index_col, T.IntegerType())]
    )
    return literal_table(spark, [(c, i) for i, c in enumerate(classes)], schema)


def with_class_index(df: DataFrame, classes: list[str], label_col: str = "label",
                     index_col: str = "class_index") -> DataFrame:
    """Attach the integer class index of each row's label (inner join)."""
    lookup = class_table(df.sparkSession, classes, label_col, index_col)
    return df.join(lookup, on=label_col, how="inner")
