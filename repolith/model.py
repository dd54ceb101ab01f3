"""Declarative record models.

A :class:`RecordModel` lists the fields a record must carry, their kind,
whether they are required, a length limit and cleaners. The validation
operator compiles a model into Spark column expressions, so a caller can
validate any JSON record shape without writing a Python UDF.

Cleaners are ``Column -> Column`` functions. ``pre`` cleaners see the member
as text when it is a JSON string, before it is coerced to the field's kind;
``post`` cleaners see the coerced value. Length limits apply after cleaning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column

from repolith.functions.text import clean_description, strip_unicode

Cleaner = Callable[[Column], Column]

INT = "int"
FLOAT = "float"
BOOL = "bool"
STR = "str"
DATETIME = "datetime"

_SPARK_TYPES = {INT: "bigint", FLOAT: "double", BOOL: "boolean", STR: "string", DATETIME: "timestamp"}
KINDS = tuple(_SPARK_TYPES)


@dataclass(frozen=True)
class Field:
    """One declared record member.

    A ``default`` fills in for an absent member only: null in a required field stays a fault.
    """

    name: str
    kind: str
    required: bool = True
    max_length: int | None = None
    pre: tuple[Cleaner, ...] = field(default=())
    post: tuple[Cleaner, ...] = field(default=())
    default: int | float | bool | str | datetime | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"field {self.name!r}: kind must be one of {KINDS}, not {self.kind!r}")

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class RecordModel:
    """An ordered set of fields; ``key`` names the field records merge on."""

    fields: tuple[Field, ...]
    key: str = "id"

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.spark_type}" for f in self.fields)


# The repository record: ten members, as the REST API returns them and as the
# repository table stores them.
REPO_MODEL = RecordModel(
    fields=(
        Field("id", INT),
        Field("name", STR, max_length=255, post=(strip_unicode,)),
        Field("full_name", STR, max_length=512, post=(strip_unicode,)),
        Field("description", STR, required=False, pre=(clean_description,)),
        Field("stargazers_count", INT),
        Field("forks_count", INT),
        Field("language", STR, required=False, max_length=100),
        Field("created_at", DATETIME),
        Field("updated_at", DATETIME),
        Field("html_url", STR, max_length=512),
    ),
    key="id",
)

REPO_COLUMNS = REPO_MODEL.names
