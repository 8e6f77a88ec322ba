"""Safe quoting of SQL identifiers and string literals."""


def quote_name(name: str) -> str:
    """Quote a column or table name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
