"""Filesystem-safe folder names for user-named resources such as queues and consumers.

Any string maps to a short ASCII name: a readable prefix plus a hash of the full string. Names that
differ only in case, look like numbers or contain slashes stay distinct on every file system.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, sha2, substring

_UNSAFE_CHAR_PATTERN = "[^A-Za-z0-9]"
_PREFIX_LENGTH = 40
_DIGEST_LENGTH = 32


def folder_name(name: str) -> str:
    prefix = re.sub(_UNSAFE_CHAR_PATTERN, "-", name)[:_PREFIX_LENGTH]
    return f"{prefix}-{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def folder_name_column(name: Column) -> Column:
    """Compute :func:`folder_name` as a column expression."""
    prefix = substring(
        regexp_replace(name, _UNSAFE_CHAR_PATTERN, "-"), 1, _PREFIX_LENGTH
    )
    return concat(prefix, lit("-"), substring(sha2(name, 256), 1, _DIGEST_LENGTH))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
