"""Source table schemas and schema enforcement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_MOMENT = TimestampNTZType()

# Fields of an employer's payroll report. A revision restates all of them.
REPORT_FIELDS = {
    "value": _MONEY,
    "value_type_code": _INT,
    "industry_branch_code": _TEXT,
    "payroll_year": _INT,
    "payroll_quarter": _INT,
    "employer_id": _LONG,
}


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "payroll": _schema(payroll_id=_LONG, **REPORT_FIELDS, loaded_at=_MOMENT),
    "payroll_revisions": _schema(
        revision_id=_LONG,
        payroll_id=_LONG,
        change_type=_TEXT,
        **REPORT_FIELDS,
        revised_at=_MOMENT,
    ),
    "price_obs": _schema(
        obs_id=_LONG,
        value=_MONEY,
        category_code=_LONG,
        region_code=_TEXT,
        date_from=DateType(),
        outlet_id=_LONG,
        loaded_at=_MOMENT,
    ),
    "price_export": _schema(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT),
    "employers": _schema(employer_id=_LONG, region_code=_TEXT),
    "industries": _schema(code=_TEXT, name=_TEXT),
    "categories": _schema(code=_LONG, name=_TEXT),
    "regions": _schema(code=_TEXT, name=_TEXT),
    "economies": _schema(
        country=_TEXT, year=_INT, gdp=_MONEY, gini=DoubleType(), population=_LONG
    ),
    "countries": _schema(country=_TEXT, continent=_TEXT, government_type=_TEXT),
}

# Maps each target type to the source types that may be cast to it.
_CASTABLE = {
    IntegerType: (IntegralType,),
    LongType: (IntegralType,),
    DecimalType: (NumericType,),
    DoubleType: (NumericType,),
    StringType: (StringType,),
    DateType: (DateType, TimestampNTZType, TimestampType),
    TimestampNTZType: (TimestampNTZType, TimestampType),
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, source_name: str, untyped: bool = False
) -> DataFrame:
    """Select the columns declared for ``source_name`` and cast them to their declared types.

    Column matching is case-insensitive, and extra columns are dropped. Set ``untyped`` to skip
    the type compatibility check for formats that store every value as a string.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    columns, errors = [], []
    for expected in SCHEMAS[source_name]:
        field = actual_fields.get(expected.name)
        if field is None:
            errors.append(f"column {expected.name} is missing")
        elif (field.name, field.dataType) == (expected.name, expected.dataType):
            columns.append(field.name)
        elif untyped or isinstance(field.dataType, _CASTABLE[type(expected.dataType)]):
            columns.append(
                F.col(field.name).cast(expected.dataType).alias(expected.name)
            )
        else:
            actual_type = field.dataType.simpleString()
            expected_type = expected.dataType.simpleString()
            errors.append(
                f"column {expected.name} is {actual_type}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"source {source_name}: {'; '.join(errors)}")
    return df.select(*columns)
