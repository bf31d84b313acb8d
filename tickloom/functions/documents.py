"""Strict JSON parsing on top of ``from_json``, which on its own accepts malformed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tickloom.functions.columns import prevent_inlining

_CORRUPT_RECORD_COLUMN = "text_with_errors"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# ``parse_untyped_objects`` prefixes each string with a space. Any first character not listed here indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def with_parsed_json(df: DataFrame, text: Column, data_type: DataType) -> DataFrame:
    """Parse ``text`` as ``data_type``, adding a ``well_formed`` flag and the ``content`` (null for malformed JSON).

    A field of the wrong type becomes null without affecting the other fields.
    """
    # The parser stops after the first value, so append a sentinel field to detect trailing content.
    wrapped = F.concat(F.lit('{"content":'), text, F.lit(',"complete":true}'))
    schema = (
        StructType()
        .add("content", data_type)
        .add("complete", "boolean")
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    parsed = df.withColumn(
        "_parsed", prevent_inlining(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    )

    # The parser tolerates both syntax errors and type mismatches. Reparsing only the sentinel distinguishes them.
    syntax_only = F.from_json(
        wrapped, StructType([schema["complete"]]), _STRICT_JSON_OPTIONS
    )
    full_parse = F.col("_parsed")
    is_complete = F.when(
        full_parse[_CORRUPT_RECORD_COLUMN].isNull(), full_parse["complete"]
    ).otherwise(syntax_only["complete"])

    # The text could inject fields into the wrapper or close it early, but then it cannot parse as one array element.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), text, F.lit("]"))
    ).eqNullSafe(1)
    validated = parsed.withColumn(
        "well_formed", prevent_inlining(is_complete.isNotNull() & is_single_value)
    )
    return validated.withColumn(
        "content", F.when(F.col("well_formed"), full_parse["content"])
    ).drop("_parsed")


def is_json_array(text: Column) -> Column:
    """Return whether well-formed JSON text is an array."""
    return text.rlike(r"\A\s*\[")


def encode_json(record: Column) -> Column:
    """Serialize a struct to UTF-8 JSON, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def parse_untyped_objects(text: Column) -> Column:
    """Parse a JSON array of objects with unknown keys into maps for use with the functions below.

    Parsed as strings, ``"12"`` and ``12`` are indistinguishable, so a space is inserted after every double quote. It
    is ignored between tokens, but gives each string a first character that no other JSON type has.
    """
    return F.from_json(
        F.replace(text, F.lit('"'), F.lit('" ')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )


def json_entries(json_map: Column) -> Column:
    """Return the ``key``/``value`` entries of a ``parse_untyped_objects`` map. Duplicate keys keep their last value."""
    keys = F.map_keys(json_map)
    entries = F.map_entries(json_map)
    size = F.size(json_map)
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == size - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(
        deduplicated
    )


def decode_json_key(key: Column) -> Column:
    """Restore the original key by removing the spaces inserted by ``parse_untyped_objects``."""
    return F.replace(F.substr(key, F.lit(2)), F.lit('" '), F.lit('"'))


def json_value_type(value: Column) -> Column:
    """Return the JSON type of a value from ``parse_untyped_objects``."""
    json_type = F.when(value.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(character), type_name)
    return json_type.otherwise("number")
