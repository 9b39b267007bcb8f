"""JSON payload parsing and serialization using Spark's built-in parser.

String and binary payloads are parsed into a variant, and all fields are read from that variant.
All three input types therefore decode identically, and a variant payload is never reserialized.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    coalesce,
    create_map,
    from_json,
    lit,
    map_filter,
    map_values,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from leadline.functions.columns import ColumnOrName, column
from leadline.functions.conversion import (
    AnyTimestampType,
    conform_to_schema,
    from_epoch_ms,
    coalesce_with_default,
    to_epoch_ms_type,
)

INTEGER_PATTERN = r"\A-?[0-9]+\z"


class Node(NamedTuple):
    """A node in a parsed JSON tree, with ``kind`` as its expected data type.

    ``found`` is the value :func:`extract_fields` returned for this path. The variant is only queried
    again if that value is ambiguous, since one lookup costs as much as all the checks on a value.
    """

    kind: DataType
    found: Column
    tree: Column
    path: str = "$"

    @classmethod
    def of(cls, dtype: DataType, variant: Column) -> "Node":
        return cls(dtype, extract_fields(variant, dtype), variant)

    def read(self) -> Column:
        """Decode the value, assuming :meth:`fault` is null. Scalars may be quoted or unquoted."""
        match self.kind:
            case StructType(fields=fields):
                values = (
                    coalesce_with_default(self._at(field).read(), field).alias(
                        field.name
                    )
                    for field in fields
                )
                return when(self.found.isNotNull(), struct(*values))
            case ArrayType(elementType=item_type):
                return transform(
                    self.found, lambda item: Node.of(item_type, item).read()
                )
            case MapType(valueType=item_type):
                return transform_values(
                    self.found, lambda _, item: Node.of(item_type, item).read()
                )
            case TimestampType() | TimestampNTZType():
                return from_epoch_ms(self.found.try_cast("long"), self.kind)
            case BinaryType():
                return try_to_binary(self.found, lit("base64"))
            case StringType() | VariantType():
                return self.found
        return self.found.try_cast(self.kind)

    def fault(self) -> Column:
        """Return ``bad_number`` or ``bad_type`` for a type mismatch at any depth, otherwise null."""
        match self.kind:
            case StructType(fields=fields):
                nested_error = coalesce(
                    *(self._at(field).fault() for field in fields), lit(None)
                )
            case ArrayType(elementType=item_type):
                nested_error = _find_element_error(self.found, item_type)
            case MapType(valueType=item_type):
                nested_error = _find_element_error(map_values(self.found), item_type)
            case _:
                is_number = isinstance(self.kind, NumericType | AnyTimestampType)
                is_invalid = self.found.isNotNull() & ~self._is_such_a_scalar()
                return when(is_invalid, "bad_number" if is_number else "bad_type")
        has_raw_value = try_variant_get(self.tree, self.path, "string").isNotNull()
        return when(self.found.isNotNull(), nested_error).when(
            has_raw_value, "bad_type"
        )

    def _is_such_a_scalar(self) -> Column:
        """Validate a scalar strictly. Spark's casts trim whitespace and accept 1 or "yes" as true."""
        match self.kind:
            case BooleanType():
                return self.found.isin("true", "false")
            case StringType():
                actual_type = schema_of_variant(
                    try_variant_get(self.tree, self.path, "variant")
                )
                may_be_json = self.found.startswith("{") | self.found.startswith("[")
                return when(may_be_json, actual_type == "STRING").otherwise(True)
            case IntegralType() | TimestampType() | TimestampNTZType():
                return self.found.rlike(INTEGER_PATTERN) & self.read().isNotNull()
        return self.read().isNotNull()

    def _at(self, field: StructField) -> "Node":
        quote = "'" if '"' in field.name else '"'
        path = f"{self.path}[{quote}{field.name}{quote}]"
        return Node(field.dataType, self.found[field.name], self.tree, path)


def parse_payload(payload: ColumnOrName, payload_type: DataType) -> Column:
    """Parse a string, UTF-8 binary or variant payload into a variant, or null for invalid JSON."""
    if isinstance(payload_type, VariantType):
        return column(payload)
    return try_parse_json(column(payload).cast("string"))


def extract_fields(variant: Column, schema: DataType) -> Column:
    """Extract the schema's fields from a variant in one pass, with null where the structure differs.

    Scalars are returned as strings, so ``3`` and ``"3"`` are equivalent and ``3.5`` is not rounded.
    Array elements and map values remain variants.
    """

    def build_ddl(dtype: DataType) -> str:
        match dtype:
            case StructType():
                names = ("`" + name.replace("`", "``") + "`" for name in dtype.names)
                fields = (
                    f"{name}: {build_ddl(field.dataType)}"
                    for name, field in zip(names, dtype)
                )
                return f"struct<{', '.join(fields)}>"
            case ArrayType():
                return "array<variant>"
            case MapType(keyType=StringType()):
                return "map<string, variant>"
            case MapType():
                raise TypeError(
                    f"the keys of a JSON object are text, not {dtype.keyType}"
                )
        return "variant" if isinstance(dtype, VariantType) else "string"

    return try_variant_get(variant, "$", build_ddl(schema))


def to_payload(record: ColumnOrName, schema: DataType) -> Column:
    """Serialize a record to compact JSON in field order, omitting null fields.

    A null record gives a null payload. Timestamps at any depth are written as epoch milliseconds.
    """
    wire_schema = to_epoch_ms_type(schema)
    if wire_schema.simpleString() != schema.simpleString():
        record = conform_to_schema(column(record), schema, wire_schema)
    return to_json(record, {"ignoreNullFields": "true"})


def drop_json_field(payload: ColumnOrName, name: str) -> Column:
    """Remove one top-level field from a JSON object, keeping all others, including unknown ones."""
    fields = from_json(payload, "MAP<STRING, VARIANT>")
    return to_json(map_filter(fields, lambda key, _: key != name))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def _find_element_error(variants: Column, item_type: DataType) -> Column:
    return array_min(transform(variants, lambda item: Node.of(item_type, item).fault()))
