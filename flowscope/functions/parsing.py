"""Strict conversion of text fields to integers.

A regex guards each cast, because a cast alone accepts any control character as padding.
"""


def parse_padded_bigint(text: str) -> str:
    """Parse a 64-bit feed integer (ASCII digits, optional sign and padding); null if invalid."""
    return rf"if({text} RLIKE r'\A\s*+[+-]?[0-9]++\s*+\z', try_cast({text} AS BIGINT), NULL)"


def parse_strict_int(text: str) -> str:
    """Parse a 32-bit archive integer (ASCII digits, optional sign, no padding); null if invalid."""
    return rf"if({text} RLIKE r'\A[+-]?[0-9]++\z', try_cast({text} AS INT), NULL)"


def all_fit_int32(*columns: str) -> str:
    """Build a predicate that checks that all columns are in the signed 32-bit range."""
    return " AND ".join(
        f"{column} >= {-(2**31)} AND {column} < {2**31}" for column in columns
    )
