"""Columns that users define by arithmetic formulas, such as ``price / (inches * inches)``.

Formulas are read with Python's own expression grammar and turned into Spark columns. Only
arithmetic, numbers, column names and the functions below are allowed, so a formula can neither
run other code nor read other tables.
"""

from __future__ import annotations

import ast
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.columns import nan_to_null, qcol

OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: F.try_divide,
    ast.Pow: F.pow,
}
FUNCTIONS = {"ln": F.ln, "log10": F.log10, "sqrt": F.sqrt, "exp": F.exp, "abs": F.abs}


def _number(df: DataFrame, name: str) -> Column:
    c = qcol(name)
    if not isinstance(df.schema[name].dataType, T.NumericType):
        c = c.cast("string").try_cast("double")
    return c.cast("double")


def _column(node: ast.expr, values: Mapping[str, Column]) -> Column:
    """The formula as a column. Raises ValueError for anything but arithmetic."""
    match node:
        case ast.Constant(value=int() | float() as number) if not isinstance(number, bool):
            return F.lit(float(number))
        case ast.Name(id=name):
            return values[name.lower()]
        case ast.UnaryOp(op=ast.USub(), operand=inner):
            return -_column(inner, values)
        case ast.BinOp(left=left, op=op, right=right) if type(op) in OPERATORS:
            return OPERATORS[type(op)](_column(left, values), _column(right, values))
        case ast.Call(func=ast.Name(id=name), args=[inner], keywords=[]) if name.lower() in FUNCTIONS:
            return FUNCTIONS[name.lower()](_column(inner, values))
    raise ValueError(f"not arithmetic: {ast.unparse(node)}")


class _AnyColumn(dict):
    """Stands in for the real columns while only the form of a formula is checked."""

    def __missing__(self, name: str) -> Column:
        self[name] = F.lit(0.0)
        return self[name]


def add_formulas(df: DataFrame, formulas: Mapping[str, str]) -> tuple[DataFrame, dict[str, str | None]]:
    """``df`` with one double column per valid formula, and each formula's error.

    All formulas are checked before any is applied. Errors are 'syntax', 'unknown_column' and
    'name_taken', in this order; null means valid. Formulas see the columns of ``df``, not each
    other, and names ignore case as in Spark. Text columns count as the number they hold.
    Division by zero and logarithms of numbers not above 0 give null.
    """
    values = {c.lower(): _number(df, c) for c in df.columns}
    taken = set(values)
    errors: dict[str, str | None] = {}
    added: dict[str, Column] = {}
    for name, text in formulas.items():
        used = _AnyColumn()
        try:
            body = ast.parse(text.strip(), mode="eval").body
            _column(body, used)
        except (SyntaxError, ValueError, OverflowError, RecursionError):
            errors[name] = "syntax"
            continue
        if not used.keys() <= values.keys():
            errors[name] = "unknown_column"
        elif name.lower() in taken:
            errors[name] = "name_taken"
        else:
            errors[name] = None
            taken.add(name.lower())
            added[name] = nan_to_null(_column(body, values))
    return df.withColumns(added), errors
