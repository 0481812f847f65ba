"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute cumulative sums or maxima of an array of counts, using recursive doubling to avoid quadratic time."""

    def combine_shifted(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, combine_shifted
        )

    return bind_once(values, scan)


def named_struct(**fields: Column) -> Column:
    """Build a struct with the fields in the given order, which also determines how it sorts."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
