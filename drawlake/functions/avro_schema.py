"""Supported Avro message schemas: flat records of strings, ints and int arrays, each optionally nullable."""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib.resources.abc import Traversable
from pathlib import Path

STRING = "string"
INT = "int"
INT_ARRAY = "array<int>"


class UnsupportedSchema(ValueError):
    """The encoder and decoder don't support the schema. Raised at planning time, before any row is read."""


@dataclass(frozen=True)
class Field:
    """A record field. `kind` is its Spark type; `null_branch` is the index of null in its Avro union."""

    name: str
    kind: str
    null_branch: int | None = None

    @property
    def required(self) -> bool:
        return self.null_branch is None


@dataclass(frozen=True)
class RecordSchema:
    """The fields of a message, in serialization order."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @classmethod
    def parse(cls, schema_json: str) -> RecordSchema:
        """Parse a schema from a JSON string."""
        match json.loads(schema_json):
            case {"type": "record", "fields": [_, *_] as field_defs}:
                fields = tuple(_parse_field(field_def) for field_def in field_defs)
            case _:
                raise UnsupportedSchema(
                    "a message schema must be a record with at least one field"
                )
        if len({field.name.lower() for field in fields}) < len(fields):
            raise UnsupportedSchema("a message schema must not name a field twice")
        if not all(
            field.name.isascii() and field.name.isidentifier() for field in fields
        ):
            raise UnsupportedSchema(
                "a field's name may hold only letters, digits and underscores"
            )
        return cls(fields)

    @classmethod
    def from_file(cls, path: str | Traversable) -> RecordSchema:
        """Read a schema from an `.avsc` file."""
        return cls.parse(
            (Path(path) if isinstance(path, str) else path).read_text(encoding="utf-8")
        )


def _parse_field(field_def: object) -> Field:
    match field_def:
        case {"name": str(name), "type": ["null", avro_type]}:
            return Field(name, _parse_type(name, avro_type), null_branch=0)
        case {"name": str(name), "type": [avro_type, "null"]}:
            return Field(name, _parse_type(name, avro_type), null_branch=1)
        case {"name": str(name), "type": avro_type}:
            return Field(name, _parse_type(name, avro_type))
    raise UnsupportedSchema(f"a field needs a name and a type: {field_def!r}")


def _parse_type(field_name: str, avro_type: object) -> str:
    if isinstance(avro_type, dict) and "logicalType" in avro_type:
        raise UnsupportedSchema(f"field {field_name} has a logical type: {avro_type!r}")
    match avro_type:
        case "string" | {"type": "string"}:
            return STRING
        case "int" | {"type": "int"}:
            return INT
        case {"type": "array", "items": item_type} if (
            _parse_type(field_name, item_type) == INT
        ):
            return INT_ARRAY
    raise UnsupportedSchema(
        f"field {field_name} has an unsupported type: {avro_type!r}"
    )
