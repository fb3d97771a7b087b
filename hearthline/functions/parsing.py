"""Strict SQL parsers for string fields in logs and exports. Malformed input yields null.

Spark's casts accept formats the plant never writes ('2025-4', 'NaN', '1d'), so each parser
validates the format first and leaves calendar and range checks to the cast.
"""

_TIMESTAMP_PATTERN = (
    r"r'^ *(?!0000)\d{4}[-.]\d\d?[-.]\d\d?(?: \d\d?:\d\d(?::\d\d)?)? *\z'"
)
_INTEGER_PATTERN = r"r'^ *+[+-]?\d++ *+\z'"
_DECIMAL_PATTERN = r"r'^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z'"

# In column headers, separators are replaced with underscores and punctuation is removed.
_SEPARATORS = " /"
_PUNCTUATION = ".()"


def parse_timestamp(text: str) -> str:
    """Parse a ``Y-M-D[ H:mm[:ss]]`` timestamp, accepting dots or dashes as date separators."""
    cast = f"try_cast(replace({text}, '.', '-') AS timestamp_ntz)"
    return f"CASE WHEN {text} RLIKE {_TIMESTAMP_PATTERN} THEN {cast} END"


def parse_date(text: str) -> str:
    """Return the date part of ``parse_timestamp``."""
    return f"date({parse_timestamp(text)})"


def format_timestamp(timestamp: str) -> str:
    """Format a whole-second timestamp as ``2025-03-09 07:05:00`` in any session time zone."""
    return f"left(string({timestamp}), 19)"


def parse_double(text: str) -> str:
    """Parse a finite double from a decimal string with an optional sign and exponent."""
    finite = f"nullif(nullif(double({text}), double('inf')), double('-inf'))"
    return f"CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN {finite} END"


def parse_bigint(text: str) -> str:
    """Parse a bigint from a decimal string such as ``12``, ``12.0`` or ``1.2e1``.

    A double cannot represent every bigint, so the value is rounded as a decimal. It is accepted
    as an integer only if rounding leaves its significant digits unchanged.
    """
    rounded = f"try_cast(try_cast({text} AS decimal(20, 0)) AS bigint)"
    digits = _significant_digits(text)
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS bigint)
        WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN CASE
            WHEN {digits} = '' THEN 0
            WHEN abs(double({text})) NOT BETWEEN 1 AND 1e19 THEN NULL
            WHEN {digits} = {_significant_digits(f"string({rounded})")} THEN {rounded}
        END
    END"""


def _significant_digits(text: str) -> str:
    return f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"


def clean_name_expr(text: str) -> str:
    """A header field as a column name: ``dryer temp. (1)`` is ``dryer_temp_1``."""
    return (
        f"translate({text}, '{_SEPARATORS}{_PUNCTUATION}', '{'_' * len(_SEPARATORS)}')"
    )


def clean_name(name: str) -> str:
    """Normalize a schema field name. This is the Python equivalent of ``clean_name_expr``."""
    return name.translate(
        str.maketrans(_SEPARATORS, "_" * len(_SEPARATORS), _PUNCTUATION)
    )
