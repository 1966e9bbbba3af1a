"""Parse CSV export lines into typed flow records and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StringType

from flowsentry.functions.numbers import is_complete
from flowsentry.operators.relational import select_without_pushdown
from flowsentry.schema import FLOW_COLUMNS, build_schema
from flowsentry.sources.exports import Exports

# All other columns are numeric.
TEXT_COLUMNS = ("flow_id", "source_ip", "destination_ip", "flow_ts", "label")
LOADED_FLOWS_SCHEMA = build_schema(
    **{
        name: StringType() if name in TEXT_COLUMNS else DoubleType()
        for name in FLOW_COLUMNS
    }
)

# Cell values treated as null.
MISSING_CELLS = ("", "NA", "NaN", "nan", "null")
# Stricter than Spark's cast, which also accepts "12d", "0x1p3" and "NAN".
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
NUMBER_PATTERN = rf"\A\s*+[+-]?+(?:{_DECIMAL}|(?i:inf|infinity))\s*+\z"

OK = "ok"
TOO_MANY_CELLS = "too_many_cells"
_LINE_COLUMNS = ("file", "position", "file_name", "text")


def _parse_lines(exports: Exports) -> DataFrame:
    """Parse lines into ``cells`` and typed columns, flagging malformed numbers in ``has_junk``."""
    indices = {name: index for index, name in enumerate(exports.columns)}
    numeric_cols = [name for name in indices if name not in TEXT_COLUMNS]

    def cell_sql(name: str) -> str:
        return f"get(cells, get(positions, {indices[name]}))"

    def parse_column(name: str) -> Column:
        if name in TEXT_COLUMNS:
            return expr(
                f"if({cell_sql(name)} IN {MISSING_CELLS}, NULL, {cell_sql(name)}) AS `{name}`"
            )
        return expr(f"get(numbers, {numeric_cols.index(name)}) AS `{name}`")

    # One expression per numeric column would generate a method too large for the JVM to compile.
    numeric_cells = expr(f"array({', '.join(map(cell_sql, numeric_cols))})")
    numbers = transform(
        numeric_cells,
        lambda text: when(text.rlike(NUMBER_PATTERN), text.cast("double")),
    )
    malformed = zip_with(
        numeric_cells,
        "numbers",
        lambda text, number: number.isNull() & ~text.isin(*MISSING_CELLS),
    )
    df = select_without_pushdown(
        exports.lines, exports.lines.columns, split("text", ",").alias("cells")
    )
    return select_without_pushdown(df, df.columns, numbers.alias("numbers")).select(
        *df.columns,
        *map(parse_column, indices),
        array_contains(malformed, True).alias("has_junk"),
    )


def supplied_columns(exports: Exports) -> list[str]:
    """Return the standard columns present in at least one header."""
    present_indices = (
        exports.headers.select(posexplode("positions").alias("column", "cell"))
        .filter("cell >= 0")
        .agg(collect_set("column"))
        .first()[0]
    )
    return [name for index, name in enumerate(FLOW_COLUMNS) if index in present_indices]


def load_flows(exports: Exports) -> DataFrame:
    """Return typed rows with their ``file_name``, skipping lines with more cells than the header.

    Absent columns, missing values and malformed numbers become null.
    """
    parsed_df = _parse_lines(exports).filter("size(cells) <= header_cells")
    return parsed_df.select("file_name", *exports.columns)


def lines_with_extra_cells(exports: Exports) -> DataFrame:
    """Return the lines that `load_flows` skips, with the same schema as `validate_lines`."""
    rejected_df = exports.lines.filter(size(split("text", ",")) > col("header_cells"))
    return rejected_df.select(*_LINE_COLUMNS, lit(TOO_MANY_CELLS).alias("status"))


def validate_lines(exports: Exports) -> DataFrame:
    """Return each line's location, ``text`` and ``status`` (``ok`` or the first failed check)."""
    parsed_df = _parse_lines(exports)
    cell_count = size("cells")
    status = (
        when(cell_count > col("header_cells"), TOO_MANY_CELLS)
        .when(cell_count < col("header_cells"), "too_few_cells")
        .when(octet_length("text") == cell_count - 1, "blank")
        .when(col("text") == col("header"), "repeated_header")
        .when(is_complete(parsed_df.schema[name] for name in exports.columns), OK)
        .when(col("has_junk"), "bad_number")
        .otherwise("incomplete")
    )
    return select_without_pushdown(parsed_df, _LINE_COLUMNS, status.alias("status"))


def count_lines_per_file(exports: Exports) -> DataFrame:
    """Return the export ``headers`` with each file's ``data_lines`` count."""
    counts_df = exports.lines.groupBy("file").agg(count("*").alias("data_lines"))
    return exports.headers.join(counts_df, "file", "left").fillna(0, "data_lines")


def header_check(exports: Exports) -> DataFrame:
    """Report each file's header size, line count, missing columns and standard-order flag."""
    missing = F.filter(
        lit(list(exports.columns)), lambda _, index: col("positions")[index] < 0
    )
    return count_lines_per_file(exports).select(
        "file_name",
        "header_cells",
        "data_lines",
        sort_array(missing).alias("missing_columns"),
        "standard_order",
    )
