"""Expressions that split CSV lines and cast their fields without raising on malformed input.

They are built as SQL strings because they are applied to dozens of columns at once, which then
takes one JVM call instead of thousands.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'

MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DECIMAL_PATTERN = rf"\A *{MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)? *\z"
# Integers are parsed through decimal arithmetic, which cannot handle very large exponents.
BOUNDED_EXPONENT_DECIMAL_PATTERN = (
    rf"\A *{MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,3}})? *\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Pseudo-type for a double that may also be NaN or infinite.
ANY_DOUBLE = "any_double"


def split_sql(line: str) -> str:
    """Build SQL that splits a CSV line into an array of fields, preserving their quotes.

    The slower regex is only used for lines that contain a quote.
    """
    regex_split = f"regexp_extract_all(concat({line}, ','), r'{CSV_FIELD_PATTERN}')"
    return f"""IF(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def unquote_sql(fields: str) -> str:
    """Build SQL that unquotes an array of CSV fields and converts empty fields to null."""
    return f"""transform({fields}, field -> CASE
        WHEN NOT startswith(field, '"') THEN IF(field = '', NULL, field)
        WHEN field = '"' OR NOT endswith(field, '"') THEN field
        WHEN field != '""' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
    END)"""


def parse_sql(text: str, dtype: str) -> str:
    """Build SQL that parses the expression ``text`` as ``dtype``, returning null if invalid.

    Numbers may have a sign, a fraction, an exponent and surrounding spaces. Integer types accept
    in-range integral values in any of these forms. Dates must be valid and in yyyy-MM-dd format.
    """
    if dtype == "string":
        return f"IF({text} = '', NULL, {text})"
    if dtype == "date":
        return f"IF({text} RLIKE r'{DATE_PATTERN}', try_cast({text} AS date), NULL)"
    if dtype == ANY_DOUBLE:
        return f"try_cast({text} AS double)"
    if dtype == "double":
        number = f"try_cast({text} AS double)"
        return f"IF({text} RLIKE r'{DECIMAL_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"
    if dtype in ("int", "bigint"):
        # Cast via decimal because a double cannot represent every bigint exactly.
        return f"""CASE
            WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {dtype})
            WHEN {text} RLIKE r'{BOUNDED_EXPONENT_DECIMAL_PATTERN}' AND {_is_integral_sql(text)}
                THEN try_cast(try_cast({text} AS decimal(19)) AS {dtype})
        END"""
    raise ValueError(f"Cannot parse text as {dtype}")


def infer_narrowest_type(text: str) -> Column:
    """Infer each value's type as the first match among int, bigint, double, date and string."""
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN CASE
                WHEN try_cast({text} AS bigint) IS NULL THEN 'double'
                WHEN try_cast({text} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 'int'
                ELSE 'bigint'
            END
            WHEN {text} RLIKE r'{DECIMAL_PATTERN}' OR {text} = 'NaN' THEN 'double'
            WHEN {parse_sql(text, "date")} IS NOT NULL THEN 'date'
            ELSE 'string'
        END""")


def _is_integral_sql(text: str) -> str:
    """Build SQL that checks a decimal has no fractional part once its exponent is applied."""
    digits = f"replace(regexp_extract({text}, '[0-9.]+', 0), '.')"
    int_length = f"length(regexp_extract({text}, '^[ +-]*([0-9]*)'))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)') AS int), 0)"
    )
    return f"length(trim(TRAILING '0' FROM {digits})) <= greatest({int_length} + {exponent}, 0)"
