"""Recursive type conversion, with nested fields matched by name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    struct,
    timestamp_millis,
    transform,
    transform_keys,
    transform_values,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from leadline.functions.times import epoch_ms
from leadline.schemas import DEFAULT_VALUE_KEY

ContainerType = StructType | ArrayType | MapType
AnyTimestampType = TimestampType | TimestampNTZType

FIRST_MS = epoch_ms("0001-01-01")
LAST_MS = epoch_ms("9999-12-31 23:59:59.999")
LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def conform_to_schema(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value to ``target``, matching fields by exact name, including in arrays and maps.

    Extra fields are dropped. A field that is missing, null or cannot be cast gets its declared
    default, or null if it has none. A null struct, array or map stays null. Integers and timestamps
    are converted via epoch milliseconds, as in a JSON round trip.
    """
    match source, target:
        case StructType(), StructType():
            fields = (
                _conform_field(value, source, field).alias(field.name)
                for field in target
            )
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return transform(
                value, lambda element: conform_to_schema(element, from_type, to_type)
            )
        case MapType(valueType=from_type), MapType(valueType=to_type):
            if source.keyType != target.keyType:
                key_types = source.keyType, target.keyType
                value = transform_keys(
                    value, lambda k, _: conform_to_schema(k, *key_types)
                )
            return transform_values(
                value, lambda _, v: conform_to_schema(v, from_type, to_type)
            )
        case IntegralType(), TimestampType() | TimestampNTZType():
            return from_epoch_ms(value, target)
        case TimestampType() | TimestampNTZType(), IntegralType():
            return to_epoch_ms(value, source).try_cast(target)
    if isinstance(source, ContainerType) or isinstance(target, ContainerType):
        return lit(None).cast(target)
    return value if source == target else value.try_cast(target)


def coalesce_with_default(value: Column, field: StructField) -> Column:
    """Replace null with the field's default, if it declares one."""
    if DEFAULT_VALUE_KEY not in field.metadata:
        return value
    default = lit(field.metadata[DEFAULT_VALUE_KEY])
    if isinstance(field.dataType, AnyTimestampType):
        return coalesce(value, from_epoch_ms(default, field.dataType))
    return coalesce(value, default.cast(field.dataType))


def to_epoch_ms_type(dtype: DataType) -> DataType:
    """Recursively replace every timestamp type with ``LongType``."""
    match dtype:
        case StructType():
            fields = [
                StructField(field.name, to_epoch_ms_type(field.dataType))
                for field in dtype
            ]
            return StructType(fields)
        case ArrayType():
            return ArrayType(to_epoch_ms_type(dtype.elementType))
        case MapType():
            return MapType(
                to_epoch_ms_type(dtype.keyType), to_epoch_ms_type(dtype.valueType)
            )
    return LongType() if isinstance(dtype, AnyTimestampType) else dtype


def from_epoch_ms(ms: Column, dtype: AnyTimestampType) -> Column:
    """Convert epoch milliseconds to a timestamp (UTC for NTZ), or null outside years 1 to 9999."""
    in_range = when(ms.between(FIRST_MS, LAST_MS), ms)
    if isinstance(dtype, TimestampType):
        return timestamp_millis(in_range)
    return expr(LOCAL_EPOCH) + expr("INTERVAL '0.001' SECOND") * in_range


def to_epoch_ms(timestamp: Column, dtype: AnyTimestampType) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    if isinstance(dtype, TimestampType):
        return unix_millis(timestamp)
    return floor((timestamp - expr(LOCAL_EPOCH)).cast("decimal(20, 6)") * 1000).cast(
        "long"
    )


def _conform_field(record: Column, source: StructType, field: StructField) -> Column:
    if field.name not in source.names:
        return coalesce_with_default(lit(None).cast(field.dataType), field)
    value = conform_to_schema(
        record[field.name], source[field.name].dataType, field.dataType
    )
    return coalesce_with_default(value, field)
