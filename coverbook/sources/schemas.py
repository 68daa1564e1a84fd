"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POLICY_KEY = ["customer_id", "vehicle_id"]
POLICY_TERMS = ["tenure_years", "purchase_date", "start_date", "end_date", "premium"]
POLICY_COLUMNS = [*POLICY_KEY, *POLICY_TERMS]
CLAIM_FEEDS = {"defect": "defect_claim_feed", "term": "term_claim_feed"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MONEY = DecimalType(18, 2)
_KEY = {"customer_id": LongType(), "vehicle_id": LongType()}
_TERMS = {
    "tenure_years": IntegerType(),
    "purchase_date": DateType(),
    "start_date": DateType(),
    "end_date": DateType(),
    "premium": _MONEY,
}

SCHEMAS = {
    "policies": _build_schema(**_KEY, **_TERMS),
    "claims": _build_schema(
        **_KEY,
        claim_date=DateType(),
        claim_amount=_MONEY,
        claim_type=IntegerType(),
        reported_at=TimestampNTZType(),
        note=StringType(),
    ),
    "defect_claim_feed": _build_schema(
        **_KEY,
        claim_amount=IntegerType(),
        claim_date=DateType(),
        claim_type=IntegerType(),
        reported_at=TimestampNTZType(),
    ),
    "term_claim_feed": _build_schema(
        **_KEY,
        claim_date=StringType(),
        claim_amount=_MONEY,
        claim_type=IntegerType(),
        reported_at=TimestampNTZType(),
    ),
    "policy_orders": _build_schema(
        order_id=LongType(),
        **_KEY,
        tenure_years=IntegerType(),
        purchase_date=StringType(),
        received_at=TimestampNTZType(),
    ),
    "policy_changes": _build_schema(
        change_id=LongType(),
        **_KEY,
        changed_at=TimestampNTZType(),
        cancelled=BooleanType(),
        **_TERMS,
    ),
    "vehicles": _build_schema(
        vehicle_id=LongType(),
        customer_id=LongType(),
        model_id=LongType(),
        build_date=DateType(),
        territory=StringType(),
        annual_km=IntegerType(),
    ),
    "vehicle_models": _build_schema(
        model_id=LongType(),
        maker=StringType(),
        model_name=StringType(),
        segment=StringType(),
        list_price=_MONEY,
    ),
}


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` and return only the declared columns of ``table``, in schema order.

    Raises ``SchemaMismatchError`` listing every column that is missing or has the wrong type.
    """
    expected = SCHEMAS[table]
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df if list(actual_types) == expected.names else df.select(*expected.names)
