"""Translate user-defined expressions, such as ``ln(1 + stress) if peak > 860 else 0``, to SQL.

Expressions use Python syntax, so they are parsed with ``ast`` and then translated to Spark SQL.
Only arithmetic, comparisons, conditionals and the allowlisted functions are accepted, so a formula
table cannot make Spark run arbitrary code. Names that are not valid identifiers must be quoted.
Every value is a double, with booleans represented as 1 or 0. Undefined operations, such as
division by zero or the logarithm of a negative number, return null, which propagates to the result.
"""

import ast
from itertools import pairwise

_OPERATORS = {
    ast.Add: "({} + {})",
    ast.Sub: "({} - {})",
    ast.Mult: "({} * {})",
    ast.Div: "try_divide({}, {})",
    ast.Pow: "nanvl(pow({}, {}), NULL)",
    ast.UAdd: "{}",
    ast.USub: "negative({})",
    ast.Not: "double({} = 0)",
}
_COMPARISONS = {
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
    ast.Eq: "=",
    ast.NotEq: "!=",
}
_FUNCTIONS = {
    "abs": "abs({})",
    "exp": "exp({})",
    "ln": "ln({})",
    "log10": "log10({})",
    "sqrt": "nanvl(sqrt({}), NULL)",
}
# least and greatest skip nulls. To propagate them, sort_array puts nulls first and array_sort last.
_MIN_MAX_FUNCTIONS = {
    "min": "sort_array(array({}))[0]",
    "max": "element_at(array_sort(array({})), -1)",
}


class ExpressionError(ValueError):
    """Raised when an expression is malformed or uses unsupported syntax."""


def translate(expression: str) -> tuple[str, list[str]]:
    """Return a SQL template and the names that its ``{0}``, ``{1}``, ... placeholders refer to."""
    name_to_index: dict[str, int] = {}

    def to_sql(node: ast.expr) -> str:
        match node:
            case ast.Name(name) | ast.Constant(str(name)):
                return f"{{{name_to_index.setdefault(name, len(name_to_index))}}}"
            case ast.Constant(int(number) | float(number)):
                return f"double('{float(number)!r}')"
            case ast.BinOp(left, operator, right) if type(operator) in _OPERATORS:
                return _OPERATORS[type(operator)].format(to_sql(left), to_sql(right))
            case ast.UnaryOp(operator, operand) if type(operator) in _OPERATORS:
                return _OPERATORS[type(operator)].format(to_sql(operand))
            case ast.Compare(first, operators, rest) if {*map(type, operators)} <= {
                *_COMPARISONS
            }:
                comparisons = zip(operators, pairwise(map(to_sql, [first, *rest])))
                terms = (
                    f"double({a} {_COMPARISONS[type(op)]} {b})"
                    for op, (a, b) in comparisons
                )
                return f"({' * '.join(terms)})"
            case ast.BoolOp(operator, operands):
                sql_op = " * " if isinstance(operator, ast.And) else " + "
                return f"sign({sql_op.join(f'double({to_sql(part)} != 0)' for part in operands)})"
            case ast.IfExp(condition, if_true, if_false):
                template = "CASE {} != 0 WHEN true THEN {} WHEN false THEN {} END"
                return template.format(
                    to_sql(condition), to_sql(if_true), to_sql(if_false)
                )
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return _FUNCTIONS[name].format(to_sql(argument))
            case ast.Call(ast.Name(name), [_, *_] as arguments, []) if (
                name in _MIN_MAX_FUNCTIONS
            ):
                return _MIN_MAX_FUNCTIONS[name].format(
                    ", ".join(map(to_sql, arguments))
                )
        raise ExpressionError(f"{ast.unparse(node)} is not allowed")

    try:
        return to_sql(ast.parse(expression.strip(), mode="eval").body), list(
            name_to_index
        )
    except (SyntaxError, OverflowError, RecursionError) as error:
        raise ExpressionError(error.args[0]) from error
