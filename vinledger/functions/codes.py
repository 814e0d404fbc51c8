"""Normalize dealer and phone codes, which spreadsheets turn into '0412', '412.0' or '4.12E+2'.

A valid number is an ASCII decimal string with magnitude below 10^18 and optional sign,
fraction, exponent and surrounding spaces. Its code is the number truncated toward zero
and formatted as a plain integer.

Rounding in a cast can carry into the integer part, but only through a long run of nines.
Such runs are broken up first, at digits that can't affect the outcome, so results are exact.
The expressions are also kept short: with four code fields per row, longer ones would make
the generated code too large for the JVM to compile.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, substring_index, when

_NUMBER_PATTERN = r"\A *[+-]?(?=\.?[0-9])[0-9]*+(\.[0-9]*+)?([eE][+-]?[0-9]++)? *\z"
# Fast path for nearly all values: the code is the text before the decimal point.
_SIMPLE_NUMBER_PATTERN = r"\A[1-9][0-9]{0,17}(\.[0-9]*+)?\z"


def parse_code(value: Column) -> Column:
    """Parse a numeric string into its code, or null if the value is missing or invalid."""
    # Zero a nine that follows 18 nines to stop a rounding carry; it is beyond a code's 18 digits.
    rounding_safe = regexp_replace(value, "(?<nines>(?:9[.]?){18})9", "${nines}0")
    return (
        when(value.rlike(_SIMPLE_NUMBER_PATTERN), substring_index(value, ".", 1))
        .when(~value.rlike(_NUMBER_PATTERN), None)
        .when(F.abs(value.cast("double")) < 0.5, "0")
        .otherwise(
            rounding_safe.try_cast("decimal(38, 20)").cast("bigint").cast("string")
        )
    )


def is_invalid_code(value: Column) -> Column:
    """Check whether the value is neither empty nor a valid number. Return null for null input."""
    # Replacing runs of nines with eights avoids rounding up to the next order of magnitude.
    magnitude = F.abs(replace(value, lit("9" * 8), lit("8" * 8)).cast("double"))
    return when(value.rlike(_NUMBER_PATTERN), magnitude >= 1e18).otherwise(value != "")
