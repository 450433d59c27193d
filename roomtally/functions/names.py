"""Quoting and escaping for SQL identifiers and string literals.

Expressions applied to every column of a table are built as SQL strings, which need one JVM call
each instead of the dozens the Column API makes.
"""


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
