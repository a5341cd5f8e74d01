"""Quoting and validation for identifiers and literals used in SQL statements and paths."""

from __future__ import annotations

import hashlib
import re


def quoted(*parts: str) -> str:
    """Quote each part with backticks and join the parts into a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def validate_id(identifier: str) -> str:
    """Validate that a publish or commit ID is safe to use as a non-hidden folder name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", identifier):
        raise ValueError(
            f"an id needs a letter or digit first, then those or . _ - only: {identifier!r}"
        )
    return identifier


def make_scoped_id(identifier: str, *scope: str | None) -> str:
    """Build a commit ID from `identifier` and a hash of `scope` to avoid collisions between jobs sharing a table."""
    return f"{validate_id(identifier)}-{hashlib.sha256(repr(scope).encode()).hexdigest()[:16]}"
