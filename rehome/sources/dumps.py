r"""Read and write tab-separated table dumps in the format that database servers export.

Each line holds one record. Within a field, backslash, tab, line feed and carriage return are escaped as
``\\``, ``\t``, ``\n`` and ``\r``, and a field containing only ``\N`` is null. Unlike quoted multi-line CSV,
this format is splittable at any line boundary and distinguishes between null, '' and the string 'NULL'.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    nullif,
    split,
    transform,
    when,
)

from rehome.functions.text import replace_each
from rehome.schema import Table, columns

DELIMITER = "\t"
NULL_FIELD = r"\N"
BACKSLASH = "\\"
CONTROL_ESCAPES = (("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))


def quarantine_table(table: Table) -> Table:
    """Return the quarantine table definition, which holds each malformed raw record and its rejection reason."""
    return Table(f"{table.name}_quarantine", columns(record="string", problem="string"))


def write_dump(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame as dump files. The output directory must not already exist."""
    escapes = [(BACKSLASH, 2 * BACKSLASH), *CONTROL_ESCAPES]
    fields = [
        coalesce(
            (
                replace_each(name, escapes)
                if dtype == "string"
                else col(name).cast("string")
            ),
            lit(NULL_FIELD),
        )
        for name, dtype in df.dtypes
    ]
    df.select(concat_ws(DELIMITER, *fields)).write.text(output_dir)


def read_dump(
    spark: SparkSession, path: str, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records, cast to the table's declared schema, and the malformed ones as quarantine rows.

    A record is malformed if it is not valid UTF-8, has the wrong number of fields, or contains a value that
    cannot be cast to its column's type.
    """
    lines_df = (
        spark.read.schema("record string")
        .text(path)
        .withColumn("fields", split("record", DELIMITER))
    )
    reason = when(expr("NOT is_valid_utf8(record)"), "not UTF-8").when(
        expr(f"size(fields) != {len(table.columns)}"), "wrong number of fields"
    )
    typed_columns = []
    for position, (name, dtype) in enumerate(table.columns.items()):
        raw_value = nullif(get("fields", position), lit(NULL_FIELD))
        if dtype == "string":
            typed_columns.append(_unescape(raw_value).alias(name))
        else:
            typed_columns.append(raw_value.try_cast(dtype).alias(name))
            reason = reason.when(
                raw_value.isNotNull() & raw_value.try_cast(dtype).isNull(),
                f"{name} is no {dtype}",
            )
    # The explode blocks pushdown of the filters below, which would otherwise re-split the line for every field.
    records_df = lines_df.select(
        "record", "fields", explode(array(reason)).alias("problem")
    )
    quarantine_df = records_df.filter("problem IS NOT NULL").selectExpr(
        "make_valid_utf8(record) AS record", "problem"
    )
    return records_df.filter("problem IS NULL").select(*typed_columns), quarantine_df


def _unescape(text: Column) -> Column:
    """Unescape a field, splitting on escaped backslashes first so a following 'n' is not read as a line feed."""
    unescapes = [(escape, character) for character, escape in CONTROL_ESCAPES]
    parts = transform(split(text, r"\\\\"), lambda part: replace_each(part, unescapes))
    return when(text.contains(2 * BACKSLASH), array_join(parts, BACKSLASH)).otherwise(
        replace_each(text, unescapes)
    )
