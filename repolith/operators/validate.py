"""Record validation compiled to Spark expressions.

Records arrive as JSON text (the landed feed) or as VARIANT elements (unwrapped
API pages). Both are handled through one VARIANT column: every member is read
with ``variant_get`` and its JSON type with ``schema_of_variant``, and the
field rules of a :class:`~repolith.model.RecordModel` become ``when``
expressions. No Python runs per row.

Coercion follows a lax-but-safe rule set:

* int: a JSON integer; a number with zero fraction; a string holding an
  integer, optionally followed by ``.`` and zeros; a boolean (1/0).
* float: a finite JSON number, a boolean (1/0), or a string holding a decimal number.
* bool: a JSON boolean, the number 1 or 0, or a usual word for either in any case.
* str: a JSON string only.
* datetime: ISO 8601 text naming a real instant (no zone means UTC), or a
  JSON number of epoch seconds (milliseconds above 2e10).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolith.functions.timeparse import epoch_to_timestamp, parse_iso_utc
from repolith.model import BOOL, DATETIME, FLOAT, INT, REPO_MODEL, STR, Field, RecordModel


DOC = "_doc"
IS_OBJECT = "_is_object"
ERRORS = "errors"
RECORD_ERROR = "record"
_PARTS = "_parts"
_END = "#end"

_INT_TEXT = r"^[+-]?\d+(\.0*)?\z"
_INT_PART = r"^([+-]?\d+)"
# JSON insignificant whitespace, then the opening brace of an object.
_OBJECT_TEXT = r"^[ \t\n\r]*\{"
_INT64_LIMIT = 9.223372036854775e18
_FLOAT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Words read as true and as false.
_TRUE_TEXT = ("true", "t", "yes", "y", "on", "1")
_FALSE_TEXT = ("false", "f", "no", "n", "off", "0")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Bind an expensive expression to a column that Spark computes once per row.

    Catalyst pushes a filter below the projection that defines its columns,
    substituting their definitions, so a filter on anything derived from a
    parsed record would parse it again for every reference. A generator's
    output is never substituted, so the expression is evaluated exactly once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_strict(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Bind the VARIANT of a JSON text to ``name``; NULL if the text is anything but one JSON value.

    The parser itself ignores what follows the first value. So the text is
    read as the first element of an array that ends in a mark.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    parts = evaluate_once(df, _PARTS, F.try_variant_get(framed, "$", "array<variant>"))
    mark = F.try_variant_get(F.get(_PARTS, F.lit(1)), "$", "string")
    whole = (F.size(_PARTS) == 2) & (mark == _END)
    return evaluate_once(parts, name, F.when(whole, F.get(_PARTS, F.lit(0)))).drop(_PARTS)


def parse_json_text(df: DataFrame, text_col: str = "record") -> DataFrame:
    """Add the parsed record (VARIANT, NULL when not JSON) and an is-object flag."""
    parsed = parse_strict(df, DOC, F.col(text_col))
    return parsed.withColumn(
        IS_OBJECT, F.coalesce(F.col(DOC).isNotNull() & F.col(text_col).rlike(_OBJECT_TEXT), F.lit(False)))


def with_variant(df: DataFrame, variant_col: str, model: RecordModel = REPO_MODEL) -> DataFrame:
    """Use an existing VARIANT column as the record.

    A cast to a one-field struct succeeds only for objects, so objects are
    told apart without rendering the record's whole schema.
    """
    v = F.col(variant_col)
    probe = F.try_variant_get(v, "$", f"struct<`{model.key}`: variant>")
    return df.withColumns({DOC: v, IS_OBJECT: F.coalesce(probe.isNotNull(), F.lit(False))})


def _coerce_int(raw: Column, typ: Column, text: Column) -> Column:
    as_double = F.try_variant_get(raw, "$", "double")
    number_text = F.to_json(raw)
    return (
        F.when(typ == "BIGINT", F.try_variant_get(raw, "$", "bigint"))
        .when(typ.startswith("DECIMAL") & number_text.rlike(r"^-?\d+$"), number_text.try_cast("bigint"))
        .when((typ == "DOUBLE") & (F.floor(as_double) == as_double) & (F.abs(as_double) < _INT64_LIMIT),
              as_double.cast("bigint"))
        .when(typ == "BOOLEAN", F.when(F.try_variant_get(raw, "$", "boolean"), 1).otherwise(0).cast("bigint"))
        .when((typ == "STRING") & text.rlike(_INT_TEXT), F.regexp_extract(text, _INT_PART, 1).try_cast("bigint"))
    )


def _is_number(typ: Column) -> Column:
    return typ.isin("BIGINT", "DOUBLE") | typ.startswith("DECIMAL")


def _coerce_float(raw: Column, typ: Column, text: Column) -> Column:
    value = (
        F.when(_is_number(typ), F.try_variant_get(raw, "$", "double"))
        .when(typ == "BOOLEAN", F.try_variant_get(raw, "$", "boolean").cast("double"))
        .when((typ == "STRING") & text.rlike(_FLOAT_TEXT), text.try_cast("double"))
    )
    return F.when(F.abs(value) < float("inf"), value)


def _coerce_bool(raw: Column, typ: Column, text: Column) -> Column:
    number, word = F.try_variant_get(raw, "$", "double"), F.lower(text)
    return (
        F.when(typ == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
        .when(_is_number(typ) & number.isin(0.0, 1.0), number == 1.0)
        .when((typ == "STRING") & word.isin(*_TRUE_TEXT, *_FALSE_TEXT), word.isin(*_TRUE_TEXT))
    )


def _coerce_datetime(raw: Column, typ: Column, text: Column) -> Column:
    number = F.when(_is_number(typ), F.try_variant_get(raw, "$", "decimal(38,6)"))
    return (
        F.when(typ == "STRING", parse_iso_utc(text, trim=False))
        .when(number.isNotNull(), epoch_to_timestamp(number))
    )


MEMBERS = "_members"


def _t(name: str) -> str:
    return f"_type_{name}"


def _s(name: str) -> str:
    return f"_text_{name}"


def _bad(name: str) -> str:
    return f"_bad_{name}"


def _internal(model: RecordModel) -> list[str]:
    return [MEMBERS] + [c for n in model.names for c in (_t(n), _s(n), _bad(n))]


def extract_members(df: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    """Pull every declared member out of the record once, with its JSON type and text.

    ``variant_get`` to a struct of VARIANT fields reads the object a single
    time; each member's JSON type (``schema_of_variant``) and string value are
    then bound to their own columns, so the coercion rules below read
    attributes instead of re-walking the record in every branch.
    """
    ddl = "struct<" + ", ".join(f"`{n}`: variant" for n in model.names) + ">"
    members = evaluate_once(df, MEMBERS, F.try_variant_get(F.col(DOC), "$", ddl))
    typed = members.withColumns({_t(n): F.schema_of_variant(F.col(MEMBERS)[n]) for n in model.names})
    texts = {}
    for f in model.fields:
        raw = F.col(MEMBERS)[f.name]
        text = F.when(F.col(_t(f.name)) == "STRING", F.variant_get(raw, "$", "string"))
        for clean in f.pre:
            text = clean(text)
        texts[_s(f.name)] = text
    return typed.withColumns(texts)


def _coerced(f: Field) -> Column:
    raw, typ, text = F.col(MEMBERS)[f.name], F.col(_t(f.name)), F.col(_s(f.name))
    if f.kind == STR:
        value = text
    elif f.kind == INT:
        value = _coerce_int(raw, typ, text)
    elif f.kind == FLOAT:
        value = _coerce_float(raw, typ, text)
    elif f.kind == BOOL:
        value = _coerce_bool(raw, typ, text)
    elif f.kind == DATETIME:
        value = _coerce_datetime(raw, typ, text)
    else:
        raise ValueError(f.kind)
    return value


def _value(f: Field) -> Column:
    value = _coerced(f)
    for clean in f.post:
        value = clean(value)
    value = value.cast(f.spark_type)
    if f.default is not None:
        value = F.when(F.col(_t(f.name)).isNull(), F.lit(f.default).cast(f.spark_type)).otherwise(value)
    return F.when(F.col(IS_OBJECT), value)


def _failed(f: Field) -> Column:
    typ, value = F.col(_t(f.name)), F.col(f.name)
    present = typ.isNotNull() & (typ != "VOID")
    failed = present & value.isNull()
    if f.required:
        failed = failed | (~present if f.default is None else typ.eqNullSafe("VOID"))
    else:
        # A null that a cleaner made of a good value is a valid missing value.
        if f.pre:
            failed = failed & ~((typ == "STRING") & F.col(_s(f.name)).isNull())
        if f.post:
            failed = failed & _coerced(f).isNull()
    if f.max_length is not None:
        failed = failed | F.coalesce(F.length(value) > f.max_length, F.lit(False))
    return failed


def coerce_members(df: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    """Typed, cleaned member columns (NULL where the rule fails) next to the extracted members."""
    return extract_members(df, model).withColumns({f.name: _value(f) for f in model.fields})


def validate(df: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    """Add the model's typed, cleaned columns and an ``errors`` array.

    ``df`` must carry the DOC and IS_OBJECT columns (see :func:`parse_json_text`
    and :func:`with_variant`). A record is valid when ``errors`` is empty; a
    record that is not a JSON object has ``errors == ['record']``. The
    extracted members stay available to :func:`reject_id`; drop them with
    :func:`drop_internal`. Raises ValueError if a field of the model has the
    name of a column of ``df`` or of the errors column.
    """
    taken = {ERRORS, *df.columns}.intersection(model.names)
    if taken:
        raise ValueError(f"record fields named like existing columns: {sorted(taken)}")
    coerced = coerce_members(df, model)
    flagged = coerced.withColumns({_bad(f.name): _failed(f) for f in model.fields})
    per_field = F.array(*[F.when(F.col(_bad(n)), F.lit(n)) for n in model.names])
    errors = F.when(F.col(IS_OBJECT), F.array_sort(F.array_compact(per_field))).otherwise(
        F.array(F.lit(RECORD_ERROR)))
    return flagged.withColumn(ERRORS, errors)


def drop_internal(df: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    return df.drop(*_internal(model), DOC, IS_OBJECT)


def _plain_decimal(raw: Column) -> Column:
    """A number that JSON holds with an exponent, written out; NULL if it has too many digits for that."""
    number = F.try_variant_get(raw, "$", "double")
    fraction = F.rtrim(number.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
    return F.when(F.floor(number) == number, number.try_cast("decimal(38,0)").cast("string")).otherwise(fraction)


def reject_id(model: RecordModel = REPO_MODEL) -> Column:
    """The key member as text: a string as is, a number in decimal, anything else as JSON; NULL if absent or null."""
    raw, typ = F.col(MEMBERS)[model.key], F.col(_t(model.key))
    text = (F.when(typ == "STRING", F.variant_get(raw, "$", "string"))
            .when(typ == "DOUBLE", F.coalesce(_plain_decimal(raw), F.to_json(raw)))
            .otherwise(F.to_json(raw)))
    return F.when(F.col(IS_OBJECT) & typ.isNotNull() & (typ != "VOID"), text)


def is_valid() -> Column:
    return F.size(F.col(ERRORS)) == 0


def split(validated: DataFrame, columns: list, valid: bool = True) -> DataFrame:
    """The valid (or the rejected) rows of a validated DataFrame, with ``columns``.

    The split is a generator rather than a filter, so the validation
    expressions are evaluated once and never copied into a pushed-down filter.
    """
    cond = is_valid() if valid else ~is_valid()
    picked = F.when(cond, F.array(F.struct(*columns)))
    return validated.select(F.inline(picked))


def project_fields(df: DataFrame, model: RecordModel = REPO_MODEL) -> DataFrame:
    """Object records only, each declared member as JSON text (NULL when absent or null)."""
    members = extract_members(df, model)
    cols = {n: F.when(F.col(_t(n)) != "VOID", F.to_json(F.col(MEMBERS)[n])) for n in model.names}
    return members.filter(F.col(IS_OBJECT)).withColumns(cols)


def coerce_fields(df: DataFrame, model: RecordModel = REPO_MODEL, kinds=(INT, DATETIME)) -> DataFrame:
    """Object records only, the members of the given kinds coerced (NULL when unsafe), uncleaned."""
    bare = _uncleaned(model)
    coerced = coerce_members(df, bare)
    return coerced.filter(F.col(IS_OBJECT))


def member_type(name: str) -> Column:
    """JSON type name of an extracted member ('STRING', 'BIGINT', 'VOID', ...); NULL when absent."""
    return F.col(_t(name))


def member_text(name: str) -> Column:
    """An extracted member's string value (after pre-cleaners), NULL unless it is a JSON string."""
    return F.col(_s(name))


def _uncleaned(model: RecordModel) -> RecordModel:
    return RecordModel(
        fields=tuple(Field(f.name, f.kind, f.required, None) for f in model.fields), key=model.key)
