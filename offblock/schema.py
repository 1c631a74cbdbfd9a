"""Explicit schemas for the flight tables, so that types are never inferred from file contents."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The nine columns of a prepared flight, in the order of the headerless CSV copy.
_FLIGHT_TYPES = {
    "month": IntegerType(),
    "op_unique_carrier": StringType(),
    "op_carrier_fl_num": IntegerType(),
    "origin": StringType(),
    "dest": StringType(),
    "dep_delay": DoubleType(),
    "arr_delay": DoubleType(),
    "cancelled": IntegerType(),
    "cancellation_code": StringType(),
}
FLIGHT_SCHEMA = _struct(**_FLIGHT_TYPES)
FLIGHT_COLUMNS = tuple(_FLIGHT_TYPES)

CARRIER = "op_unique_carrier"
CARRIER_ORIGIN = (CARRIER, "origin")
ORIGIN_MONTH = ("origin", "month")
ROUTE = ("origin", "dest")

# Natural key of a flight in the source records.
FLIGHT_KEY = ("fl_date", CARRIER, "op_carrier_fl_num", "origin")

# Official cancellation codes mapped to their causes ("nas": air traffic system).
CANCELLATION_CAUSES = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}

# Delay causes. The source column "<cause>_delay" holds the minutes attributed to each.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

TABLE_SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "flight_files": _struct(
        file_id=LongType(), file_name=StringType(), csv_text=StringType()
    ),
    "flight_lines": _struct(line_id=LongType(), line_text=StringType()),
    "flight_records": _struct(
        record_id=LongType(),
        received_at=TimestampNTZType(),
        fl_date=DateType(),
        **_FLIGHT_TYPES,
        crs_dep_time=IntegerType(),
        crs_elapsed_time=IntegerType(),
        taxi_out=IntegerType(),
        air_time=IntegerType(),
        taxi_in=IntegerType(),
        distance=IntegerType(),
        diverted=IntegerType(),
        **{f"{cause}_delay": IntegerType() for cause in DELAY_CAUSES},
    ),
    "flight_changes": _struct(
        change_id=LongType(),
        record_id=LongType(),
        changed_at=TimestampNTZType(),
        change_kind=StringType(),
        **_FLIGHT_TYPES,
    ),
    "aircraft_legs": _struct(
        leg_id=LongType(),
        received_at=TimestampNTZType(),
        aircraft_id=LongType(),
        fl_date=DateType(),
        **_FLIGHT_TYPES,
        crs_dep_time=IntegerType(),
        crs_elapsed_time=IntegerType(),
        diverted=IntegerType(),
    ),
    "airports": _struct(
        airport_code=StringType(), city_name=StringType(), state_name=StringType()
    ),
    "carriers": _struct(
        carrier_code=StringType(), carrier_name=StringType(), carrier_group=StringType()
    ),
}
