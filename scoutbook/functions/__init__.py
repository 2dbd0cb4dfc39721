"""Column expressions: text parsing, exact rounding and domain recodings.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python in
the data path.
"""
from scoutbook.functions.text import (
    WHITESPACE,
    WHITESPACE_CHARS,
    first_token,
    is_decimal,
    last_token,
    norm_name,
    to_decimal,
    to_integer,
    utrim,
)

__all__ = [
    "WHITESPACE",
    "WHITESPACE_CHARS",
    "first_token",
    "is_decimal",
    "last_token",
    "norm_name",
    "to_decimal",
    "to_integer",
    "utrim",
]
