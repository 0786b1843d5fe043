"""Schema definitions for source files and lake tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


MONTH = columns(year=INT, month=INT)
SOURCE_MONTH = columns(source_year=INT, source_month=INT)
LINEAGE = columns(ingestion_timestamp=TimestampType(), source_file=STRING)
TRIP_MEASURES = columns(
    trip_duration_minutes=DOUBLE, pickup_hour=INT, fare_per_mile=DOUBLE
)
ZONE_NAMES = columns(
    pickup_borough=STRING,
    pickup_zone=STRING,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
)

# Sources

_AMOUNTS_AFTER_FARE = columns(
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)

# The twenty columns of a raw trip file.
RAW_TRIP = concat_schemas(
    columns(
        vendorid=BIGINT,
        tpep_pickup_datetime=TIMESTAMP_NTZ,
        tpep_dropoff_datetime=TIMESTAMP_NTZ,
        passenger_count=DOUBLE,
        trip_distance=DOUBLE,
        ratecodeid=DOUBLE,
        store_and_fwd_flag=STRING,
        pulocationid=BIGINT,
        dolocationid=BIGINT,
        payment_type=BIGINT,
        fare_amount=DOUBLE,
    ),
    _AMOUNTS_AFTER_FARE,
)

# A raw trip plus its source file's month, using the extract's and the lake's column names respectively.
TRIP_WITH_SOURCE_MONTH = concat_schemas(RAW_TRIP, SOURCE_MONTH)
PARTITIONED_TRIP = concat_schemas(RAW_TRIP, MONTH)

ZONE_LOOKUP = columns(
    locationid=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
)
PAYMENT_TYPES = columns(payment_type_id=BIGINT, payment_type_description=STRING)
HOLIDAY_DATES = columns(holiday_date=DATE, holiday_name=STRING)
LOOKUPS = {
    "zone_lookup": ZONE_LOOKUP,
    "payment_types": PAYMENT_TYPES,
    "holiday_dates": HOLIDAY_DATES,
}

RUN_REQUESTS = columns(
    run_id=STRING, logical_date=TIMESTAMP_NTZ, param_year=INT, param_month=INT
)

# Lake tables

# Counts and codes that arrive as doubles and are truncated to integers during cleaning.
INTEGER_COLUMNS = columns(passenger_count=INT, ratecodeid=INT)

KEYED_TRIP = concat_schemas(
    StructType(
        [
            INTEGER_COLUMNS[f.name] if f.name in INTEGER_COLUMNS.names else f
            for f in RAW_TRIP
        ]
    ),
    MONTH,
    columns(trip_key=STRING),
)
VALID_TRIP = concat_schemas(KEYED_TRIP, TRIP_MEASURES, ZONE_NAMES)
FAILED_TRIP = concat_schemas(KEYED_TRIP, columns(failure_reasons=ArrayType(STRING)))

BRONZE = concat_schemas(PARTITIONED_TRIP, LINEAGE)
SILVER = concat_schemas(VALID_TRIP, LINEAGE)
QUARANTINE = concat_schemas(FAILED_TRIP, LINEAGE)

FACT = concat_schemas(
    columns(
        trip_id=STRING,
        vendor_id=BIGINT,
        pickup_datetime=TIMESTAMP_NTZ,
        dropoff_datetime=TIMESTAMP_NTZ,
        pickup_date=DATE,
        pickup_hour=INT,
        passenger_count=INT,
        trip_distance=DOUBLE,
        trip_duration_minutes=DOUBLE,
        rate_code_id=INT,
        store_and_fwd_flag=STRING,
        pickup_location_id=BIGINT,
        dropoff_location_id=BIGINT,
        payment_type_id=BIGINT,
        fare_amount=DOUBLE,
        fare_per_mile=DOUBLE,
    ),
    _AMOUNTS_AFTER_FARE,
    MONTH,
)

RUN_COUNTS = columns(
    records_ingested=BIGINT,
    records_processed=BIGINT,
    records_quarantined=BIGINT,
    records_loaded=BIGINT,
)
RUN_LOG = concat_schemas(
    columns(run_id=STRING, run_date=TIMESTAMP_NTZ),
    SOURCE_MONTH,
    RUN_COUNTS,
    columns(run_status=STRING, processing_time_seconds=DOUBLE),
)

TEST_SUMMARIES = concat_schemas(
    columns(
        column_name=STRING,
        test_name=STRING,
        value=STRING,
        amount=BIGINT,
        fact_version=STRING,
    ),
    MONTH,
)

TRIP_CLUSTERS = columns(
    trip_id=STRING,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    trip_duration_minutes=DOUBLE,
    cluster=INT,
)
