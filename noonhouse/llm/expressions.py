"""Spark SQL expression builders for per-row array operations."""

from collections.abc import Iterable


def literal(text: str | None) -> str:
    """Build an escaped SQL string literal, or a typed NULL for None."""
    if text is None:
        return "string(NULL)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def bind_variables(body: str, **bindings: str) -> str:
    """Bind variables in ``body``. Each is evaluated once and may reference earlier bindings.

    A column alias is not enough: the optimizer may inline it into a lambda that runs per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(func_name: str, array_expr: str) -> str:
    """Build an inclusive prefix scan of a numeric array with a binary function, in log n passes."""
    stride = "shiftleft(1, power)"
    combine_expr = f"if(at < {stride}, item, {func_name}(item, done[at - {stride}]))"
    return bind_variables(
        "aggregate(sequence(0, int(log2(size(items) + 1))), items,"
        f" (done, power) -> transform(done, (item, at) -> {combine_expr}))",
        items=array_expr,
    )
