"""Column expressions that type and normalize raw export text.

Each rule is written as Spark SQL expression text (``*_sql`` functions taking
and returning SQL text), and exposed as a ``Column`` through ``F.expr``.  The
expressions run in the JVM inside whole-stage codegen; composing them as text
also keeps plan construction to one call into the JVM per output column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw text that means "no value"; exact matches only ('NA' and ' ' are values).
NULL_TOKENS = ["", "nan", "None"]

_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def lit_sql(value) -> str:
    """A SQL literal for a Python str, int, float, bool or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def in_list_sql(c: str, values: list) -> str:
    return f"{c} IN ({', '.join(lit_sql(v) for v in values)})"


def null_tokens_sql(c: str, tokens: list[str] | None = None) -> str:
    """NULL for the exact missing-value tokens, the text itself otherwise."""
    return f"CASE WHEN {in_list_sql(c, tokens or NULL_TOKENS)} THEN NULL ELSE {c} END"


def norm_sql(c: str) -> str:
    """Lower-cased, trimmed text: the form used for case-insensitive tests."""
    return f"lower(trim({c}))"


def _ymd_sql(y: str, m: str, d: str) -> str:
    return f"try_to_date(concat_ws('-', {y}, lpad({m}, 2, '0'), lpad({d}, 2, '0')), 'yyyy-MM-dd')"


def _part(c: str, pattern: str, i: int) -> str:
    return f"regexp_extract({c}, '{pattern}', {i})"


def iso_date_sql(c: str) -> str:
    """Year-month-day text (one- or two-digit month and day, trailing time ignored)."""
    return f"CASE WHEN {c} RLIKE '{_ISO}' THEN try_cast({c} AS DATE) END"


def day_first_sql(c: str) -> str:
    """Read slash text a/b/yyyy as day a, month b (NULL when impossible)."""
    a, b, y = (_part(c, _SLASH, i) for i in (1, 2, 3))
    return f"CASE WHEN {c} RLIKE '{_SLASH}' THEN {_ymd_sql(y, b, a)} END"


def month_first_sql(c: str) -> str:
    """Read slash text a/b/yyyy as month a, day b (NULL when impossible)."""
    a, b, y = (_part(c, _SLASH, i) for i in (1, 2, 3))
    return f"CASE WHEN {c} RLIKE '{_SLASH}' THEN {_ymd_sql(y, a, b)} END"


def mixed_date_sql(c: str) -> str:
    """First valid reading as ISO, then day/month/year, then month/day/year."""
    slash = f"coalesce({day_first_sql(c)}, {month_first_sql(c)})"
    return f"CASE WHEN {c} RLIKE '{_ISO}' THEN try_cast({c} AS DATE) ELSE {slash} END"


def is_ambiguous_slash_sql(c: str) -> str:
    """Slash date whose first two numbers are both 1-12 and differ."""
    # The casts run only on text the pattern matched (one or two digits), never on failures.
    a = f"CAST({_part(c, _SLASH, 1)} AS INT)"
    b = f"CAST({_part(c, _SLASH, 2)} AS INT)"
    return (f"coalesce(CASE WHEN {c} RLIKE '{_SLASH}' THEN {a} BETWEEN 1 AND 12 AND {b} BETWEEN 1 AND 12 "
            f"AND {a} <> {b} ELSE FALSE END, FALSE)")


def flag_sql(c: str) -> str:
    """True only when the trimmed, lower-cased text is 'true'; NULL is false."""
    return f"coalesce({norm_sql(c)} = 'true', FALSE)"


def digits_int_sql(c: str) -> str:
    """Integer when the trimmed text is digits only ('1.0' and 'N/A' are NULL)."""
    return f"CASE WHEN trim({c}) RLIKE '^[0-9]+$' THEN try_cast(trim({c}) AS INT) END"


def plain_decimal_sql(c: str, dtype: str = "decimal(12,2)") -> str:
    """Decimal when the trimmed text is a plain decimal number ('150500', '38500.00')."""
    return f"CASE WHEN trim({c}) RLIKE '^-?[0-9]+([.][0-9]+)?$' THEN try_cast(trim({c}) AS {dtype}) END"


def whole_count_sql(c: str) -> str:
    """Number rounded to one decimal, then truncated: '50.96' is 51, '50.7' is 50."""
    return f"try_cast(try_cast({c} AS decimal(10,1)) AS INT)"


# Currency marks, ISO codes (any case), commas and white space removed from amounts.
_CURRENCY = r"(?i)(EUR|GBP|USD|PLN|€|£|[$]|,|\\s)"


def amount_text_sql(c: str) -> str:
    """Numeric text left after removing currency marks, codes, spaces and commas, a
    trailing k, and a thousands dot (a dot before exactly three final digits, no comma)."""
    no_k = f"regexp_replace(regexp_replace({c}, '{_CURRENCY}', ''), '[kK]$', '')"
    thousands = f"(NOT contains({c}, ',') AND {no_k} RLIKE '[.][0-9]{{3}}$')"
    return f"CASE WHEN {thousands} THEN regexp_replace({no_k}, '[.]', '') ELSE {no_k} END"


def amount_sql(c: str) -> str:
    """Offer amount as decimal(12,2) from currency-marked, k-suffixed or dotted text."""
    text = amount_text_sql(c)
    number = f"CASE WHEN {text} RLIKE '^-?[0-9]+([.][0-9]+)?$' THEN try_cast({text} AS decimal(14,2)) END"
    scale = f"CASE WHEN regexp_replace({c}, '{_CURRENCY}', '') RLIKE '[kK]$' THEN 1000 ELSE 1 END"
    return f"try_cast({number} * {scale} AS decimal(12,2))"


def amount_flag_sql(c: str) -> str:
    """'AMOUNT_PARSE_ERROR' for a present amount that is still no number, else ''."""
    return f"CASE WHEN {c} IS NOT NULL AND ({amount_sql(c)}) IS NULL THEN 'AMOUNT_PARSE_ERROR' ELSE '' END"


def map_sql(mapping: dict) -> str:
    """A literal SQL map."""
    return "map(" + ", ".join(f"{lit_sql(k)}, {lit_sql(v)}" for k, v in mapping.items()) + ")"


def lookup_sql(mapping: dict, key: str) -> str:
    """Literal map lookup; NULL when the key is absent or NULL."""
    return f"try_element_at({map_sql(mapping)}, {key})"


# Column forms -------------------------------------------------------------------

def expr(sql: str) -> Column:
    return F.expr(sql)


def null_tokens(c: str, tokens: list[str] | None = None) -> Column:
    return expr(null_tokens_sql(c, tokens))


def norm(c: str) -> Column:
    return expr(norm_sql(c))


def iso_date(c: str) -> Column:
    return expr(iso_date_sql(c))


def mixed_date(c: str) -> Column:
    return expr(mixed_date_sql(c))


def day_first(c: str) -> Column:
    return expr(day_first_sql(c))


def month_first(c: str) -> Column:
    return expr(month_first_sql(c))


def is_ambiguous_slash(c: str) -> Column:
    return expr(is_ambiguous_slash_sql(c))


def flag(c: str) -> Column:
    return expr(flag_sql(c))


def digits_int(c: str) -> Column:
    return expr(digits_int_sql(c))


def plain_decimal(c: str, dtype: str = "decimal(12,2)") -> Column:
    return expr(plain_decimal_sql(c, dtype))


def whole_count(c: str) -> Column:
    return expr(whole_count_sql(c))


def amount(c: str) -> Column:
    return expr(amount_sql(c))


def amount_flag(c: str) -> Column:
    return expr(amount_flag_sql(c))


def lookup(mapping: dict, key: str) -> Column:
    return expr(lookup_sql(mapping, key))
