"""Unicode-aware trimming."""

from __future__ import annotations

# Code points with the Unicode White_Space property. Spark's ``trim`` only strips U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_SQL = "'" + "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE) + "'"


def trim_sql(column: str, usual: tuple[str, ...] = ()) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace.

    Trimming is slow, so a fast path skips values that are already trimmed: those listed in ``usual``
    if provided, otherwise those that start and end with a visible ASCII character.
    """
    if usual:
        is_trimmed = f"{column} IN ({', '.join(map(repr, usual))})"
    else:
        first_byte, last_byte = (
            f"substring(binary({column}), {pos}, 1)" for pos in (1, -1)
        )
        is_trimmed = f"{first_byte} > X'20' AND {first_byte} < X'7F' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {column}, btrim({column}, {_WHITE_SPACE_SQL}))"
