"""Non-standard measures discovered from export headers.

They have two representations. Individual columns with sanitised names are used for cleaning and
training. The ``further_measures`` array keeps the original header names and fits a fixed schema.
"""

import re
from collections.abc import Iterable, Mapping
from itertools import chain, compress, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bool_or, col, expr, lit
from pyspark.sql.types import ArrayType, DoubleType, StringType

from flowsentry.functions.numbers import is_finite
from flowsentry.functions.ratios import RATIOS
from flowsentry.schema import FLOW_COLUMNS, build_schema

LIST_COLUMN = "further_measures"
LIST_TYPE = ArrayType(build_schema(feature=StringType(), value=DoubleType()))

# Column names already used by flow tables at some stage of the pipeline.
_RESERVED_NAMES = """
    file file_name position text header header_cells standard_order positions cells numbers has_junk
    copies chosen split generation place body status prediction confidence further_measures
""".split()


def map_headers_to_columns(header_names: Iterable[str]) -> dict[str, str]:
    """Map sanitised column names to headers, in code point order. Collisions get a numeric suffix."""
    reserved = {*FLOW_COLUMNS, *RATIOS, *_RESERVED_NAMES}
    columns = {}
    for header in sorted(header_names):
        base_name = "_".join(re.findall("[a-z0-9]+", header.lower())) or "measure"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        columns[
            next(
                name
                for name in candidates
                if name not in reserved and name not in columns
            )
        ] = header
    return columns


def columns_with_finite_values(
    flows: DataFrame, columns: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``columns`` with at least one finite value."""
    if not columns:
        return {}
    has_finite = flows.agg(
        *(bool_or(is_finite(col(column))) for column in columns)
    ).first()
    return dict(compress(columns.items(), has_finite))


def pack_measures(columns: Mapping[str, str]) -> Column:
    """Pack the finite values of ``columns``, in order, into an array of (header, value) structs."""
    values = expr(f"array({', '.join(f'`{column}` + 0D' for column in columns)})")
    entries = arrays_zip(lit(list(columns.values())), values).cast(LIST_TYPE)
    return F.filter(entries, lambda entry: is_finite(entry["value"])).alias(LIST_COLUMN)


def unpack_measures(flows: DataFrame) -> DataFrame:
    """Expand the array into columns. Assumes all rows list the same names, as in cleaned flows."""
    if LIST_COLUMN not in flows.columns:
        return flows
    first_row = flows.select(col(LIST_COLUMN)["feature"]).first()
    columns = map_headers_to_columns(first_row[0] if first_row else [])
    values = {
        column: col(LIST_COLUMN)[index]["value"] for index, column in enumerate(columns)
    }
    return flows.withColumns(values).drop(LIST_COLUMN)
