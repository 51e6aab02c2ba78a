"""Column expressions shared by the sources, operators and plans."""

from wideml.functions.parse import parsed_double, strip_blanks, valid_decimal
from wideml.functions.split import fold_of, hash_bucket, part_of

__all__ = [
    "fold_of",
    "hash_bucket",
    "parsed_double",
    "part_of",
    "strip_blanks",
    "valid_decimal",
]
