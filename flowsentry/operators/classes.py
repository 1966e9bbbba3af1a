"""Label encoding of traffic classes for training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    format_string,
    lit,
    posexplode,
    raise_error,
    row_number,
    when,
)

from flowsentry.operators.cleaning import count_by_class
from flowsentry.operators.relational import create_literal_df

# Higher cardinality usually means the column does not contain class labels.
MAX_CLASSES = 1_000


def index_classes(flows_df: DataFrame) -> DataFrame:
    """Return each ``label`` with its ``class_index`` (0-based, by code point) and flow count."""
    class_index = (
        row_number().over(Window.orderBy("label")) - 1
    )  # Only one row per class.
    return count_by_class(flows_df).select(
        "label", class_index.alias("class_index"), "flow_count"
    )


@dataclass(frozen=True)
class ClassDictionary:
    """Class names sorted by code point; each name's position is its class index."""

    names: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, max_classes: int = MAX_CLASSES) -> "ClassDictionary":
        """Build a dictionary from the ``label`` column of flows or of a stored dictionary."""
        labels = df.select("label").dropna().distinct().limit(max_classes + 1).collect()
        if len(labels) > max_classes:
            raise ValueError(f"The labels form more than {max_classes} classes")
        return cls(tuple(sorted(row.label for row in labels)))

    def encode(self, label: Column) -> Column:
        """Map a label to its class index. An unknown label fails the query."""
        position = array_position(lit(list(self.names)), label)
        error = raise_error(
            format_string("Label '%s' is not in the class dictionary", label)
        )
        return when(position > 0, position - 1).otherwise(error).cast("int")

    def decode(self, class_index: Column) -> Column:
        """Map a class index back to its label."""
        return lit(list(self.names))[class_index]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the dictionary as a DataFrame of ``label`` and ``class_index``."""
        entries = posexplode(lit(list(self.names))).alias("class_index", "label")
        return create_literal_df(spark, entries).select("label", "class_index")
