"""Schemas for the flat inspection record and the relational model."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return columns(**dict.fromkeys(schema.names, TEXT))


# Maps each column to its header in source files, exports and recipes, in export order.
COLUMN_TO_HEADER = {
    "station_name": "TEHNOYLEVAATUSPUNKT",
    "station_code": "PUNKTI_KOOD",
    "employee_id": "TOOTAJA",
    "inspected_on": "YV_KUUPAEV",
    "kind": "YLEVAATUSLIIK",
    "decision": "YLEVAATUSOTSUS",
    "defects": "RIKKED",
    "vehicle_id": "SOIDUK_ID",
    "first_reg_year": "ESMANE_REG_AASTA",
    "make": "MARK",
    "model": "MUDEL",
    "make_model": "mark&model",
    "category": "KATEGOORIA",
    "body_type": "KERETYYP",
}
HEADER_TO_COLUMN = {header: name for name, header in COLUMN_TO_HEADER.items()}

# The only decision value that counts as a pass, and the delimiter of a record's defect list.
PASS_DECISION = "KORRAS"
DEFECT_SEPARATOR = ";"

CLEANED_RECORD_SCHEMA = columns(
    station_name=TEXT,
    station_code=TEXT,
    employee_id=LONG,
    inspected_on=TEXT,
    kind=TEXT,
    decision=TEXT,
    defects=TEXT,
    vehicle_id=LONG,
    first_reg_year=INT,
    make=TEXT,
    model=TEXT,
    make_model=TEXT,
    category=TEXT,
    body_type=TEXT,
)
RECORD_SCHEMA = StructType(
    [field for field in CLEANED_RECORD_SCHEMA if field.name != "make_model"]
)

# Spark does not preserve row order, so each record stores its unique position in the source.
ORDERED_RECORD_SCHEMA = concat_schemas(columns(src_order=LONG), RECORD_SCHEMA)

VEHICLE_ATTRIBUTES = ("make", "model", "first_reg_year", "category", "body_type")

# A visit is identified by station, inspector, vehicle and date. It can include several
# inspections, such as a failed test and its re-test.
VISIT_KEY = ("station_code", "employee_id", "vehicle_id", "inspected_on")
VERDICT_COLUMNS = ("vehicle_id", "decision", "inspected_on", "kind")
INSPECTION_KEY = ("station_code", "employee_id", *VERDICT_COLUMNS)

# The relational model, parent tables first. Each table's first column is its primary key.
MODEL_SCHEMAS = {
    "vehicles": columns(
        vehicle_id=LONG,
        make=TEXT,
        model=TEXT,
        first_reg_year=INT,
        category=TEXT,
        body_type=TEXT,
    ),
    "stations": columns(station_id=LONG, station_name=TEXT, station_code=TEXT),
    "employees": columns(employee_id=LONG),
    "station_employees": columns(
        station_employee_id=LONG, employee_id=LONG, station_id=LONG
    ),
    "inspections": columns(
        inspection_id=LONG,
        station_employee_id=LONG,
        vehicle_id=LONG,
        decision=TEXT,
        inspected_on=TEXT,
        kind=TEXT,
    ),
    "defects": columns(defect_id=LONG, defect_code=TEXT),
    "inspection_defects": columns(
        inspection_defect_id=LONG, defect_id=LONG, inspection_id=LONG
    ),
}
PRIMARY_KEY = {table: schema.names[0] for table, schema in MODEL_SCHEMAS.items()}

# The tables that each table references. Foreign keys are named after the parent's primary key.
PARENT_TABLES = {
    "station_employees": ("employees", "stations"),
    "inspections": ("station_employees", "vehicles"),
    "inspection_defects": ("defects", "inspections"),
}

# Tables with a natural key from the source records. All others use generated surrogate keys.
NATURAL_KEY_TABLES = ("vehicles", "employees")
