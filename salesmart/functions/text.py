"""Text normalisation for ERP extract values.

ERP exports pad codes with spaces, tabs and no-break spaces and write missing
values as a handful of placeholder words.  Every text column of an extract goes
through :func:`normalize_text` before it is compared, grouped or joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: the Unicode White_Space set
# (tab to carriage return, space, NEL, no-break space, ogham space mark, the
# en quad to hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) plus the four ASCII
# information separators U+001C to U+001F.
STRIP_CHARACTERS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder words that mean "no value" after stripping; the list of tokens
# that pandas' CSV reader treats as missing by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal, every character written as a \\u escape."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


def _strip_sql(name: str) -> str:
    c = f"`{name}`"
    chars = ", ".join(_sql_literal(ch) for ch in STRIP_CHARACTERS)
    padded = f"substring({c}, 1, 1) IN ({chars}) OR substring({c}, -1, 1) IN ({chars})"
    return f"CASE WHEN {padded} THEN btrim({c}, {_sql_literal(STRIP_CHARACTERS)}) ELSE {c} END"


def _null_tokens_sql(name: str) -> str:
    c = f"`{name}`"
    tokens = ", ".join(_sql_literal(t) for t in NULL_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping case and inner text.

    Most values carry no padding, so the trim only runs when the first or
    last character is one of the white-space characters.  A column given by
    name is built as one SQL expression, which the JVM parses in one call.
    """
    if isinstance(col, str):
        return F.expr(_strip_sql(col))
    padded = col.substr(1, 1).isin(*STRIP_CHARACTERS) | F.substring(col, -1, 1).isin(*STRIP_CHARACTERS)
    return F.when(padded, F.btrim(col, F.lit(STRIP_CHARACTERS))).otherwise(col)


def null_tokens_to_null(col: Column | str) -> Column:
    """Turn placeholder words of an already stripped value into NULL."""
    if isinstance(col, str):
        return F.expr(_null_tokens_sql(col))
    return F.when(~col.isin(*NULL_TOKENS), col)


def normalize_text(col: Column | str) -> Column:
    """Strip a text value and turn placeholder words into NULL.

    Case and Unicode form are kept: ``Mid Market`` and ``mid market`` stay
    different values, as they are in the source system.
    """
    if isinstance(col, str):
        return F.expr(_null_tokens_sql(col).replace(f"`{col}`", f"({_strip_sql(col)})"))
    return null_tokens_to_null(strip_text(col))


def fold_code(col: Column | str) -> Column:
    """Case- and padding-insensitive form of a code, used to find spelling variants."""
    return F.lower(strip_text(col))
