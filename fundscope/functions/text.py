"""Text rules: missing-value tokens, white-space stripping and the duplicate-matching name key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that tabular readers treat as "missing" (the default NA list of the common CSV readers).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space of any kind: the Unicode White_Space characters plus the ASCII separators U+001C-U+001F.
WS_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WS_CHARS = "".join(chr(c) for c in WS_CODE_POINTS)
WS_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# Legal-form words dropped from issuer names before duplicate matching.
LEGAL_WORDS = ("LLC", "LP", "LTD", "INC", "CORP", "FUND", "PARTNERS", "CAPITAL", "GROUP", "CO")

# White space other than single spaces, which stay as they are.
_UNEVEN_WS = rf"{WS_CLASS}{{2,}}|[{WS_CLASS}&&[^ ]]"
_WORD_CHAR = r"[\p{L}\p{N}_]"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_missing_tokens_sql(expr: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """SQL text: NULL when ``expr`` is exactly one of ``tokens`` (case and spaces count), else ``expr``."""
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {expr} IN ({listed}) THEN NULL ELSE {expr} END"


def null_missing_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the text is exactly one of ``tokens`` (case and spaces count), else unchanged."""
    if isinstance(c, str):
        return F.expr(null_missing_tokens_sql(quote_name(c), tokens))
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def _ws_sql_literal() -> str:
    return "'" + "".join(f"\\u{c:04X}" for c in WS_CODE_POINTS) + "'"


def strip_ws_sql(expr: str) -> str:
    """SQL text: ``expr`` without leading and trailing white space of any kind."""
    return f"btrim({expr}, {_ws_sql_literal()})"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner text is kept as is."""
    if isinstance(c, str):
        return F.expr(strip_ws_sql(quote_name(c)))
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank_sql(expr: str) -> str:
    return f"coalesce({strip_ws_sql(f'CAST({expr} AS STRING)')} = '', true)"


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty after stripping white space; never NULL."""
    if isinstance(c, str):
        return F.expr(is_blank_sql(quote_name(c)))
    return F.coalesce(strip_ws(c.cast("string")) == F.lit(""), F.lit(True))


def _legal_words_pattern(words: tuple[str, ...]) -> str:
    """Whole legal words with a directly following dot; the first letter is tested first, which rules out most places."""
    first = "".join(sorted({w[0] for w in words}))
    return rf"(?=[{first}])(?<!{_WORD_CHAR})(?:{'|'.join(words)})(?!{_WORD_CHAR})\.?"


def normalise_name_sql(expr: str, legal_words: tuple[str, ...] = LEGAL_WORDS) -> str:
    """SQL text of the duplicate-matching key (see ``normalise_name``)."""
    step1 = strip_ws_sql(f"upper({expr})")
    step2 = f"regexp_replace({step1}, r'{_legal_words_pattern(legal_words)}', '')"
    step3 = f"regexp_replace({step2}, r'[^A-Z0-9\\p{{IsWhite_Space}}\\x{{1C}}-\\x{{1F}}]', '')"
    step4 = strip_ws_sql(f"regexp_replace({step3}, r'{_UNEVEN_WS}', ' ')")
    return f"coalesce({step4}, '')"


def normalise_name(name: Column | str, legal_words: tuple[str, ...] = LEGAL_WORDS) -> Column:
    """Duplicate-matching key of an issuer name.

    Upper-case and strip; drop whole legal words (with a directly following dot); drop every
    character other than A-Z, 0-9 and white space; collapse white space. NULL gives ''.
    """
    if isinstance(name, str):
        return F.expr(normalise_name_sql(quote_name(name), legal_words))
    step1 = strip_ws(F.upper(name))
    step2 = F.regexp_replace(step1, _legal_words_pattern(legal_words), "")
    step3 = F.regexp_replace(step2, rf"[^A-Z0-9\p{{IsWhite_Space}}\x{{1C}}-\x{{1F}}]", "")
    step4 = strip_ws(F.regexp_replace(step3, _UNEVEN_WS, " "))
    return F.coalesce(step4, F.lit(""))
