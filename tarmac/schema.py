"""Schemas for raw records, clean flights, live events and Kafka messages."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

# The 109 columns of a Bureau of Transportation Statistics (BTS) on-time file, in file order.
RAW_COLUMNS = (
    "Year",
    "Quarter",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "FlightDate",
    "Reporting_Airline",
    "DOT_ID_Reporting_Airline",
    "IATA_CODE_Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "OriginAirportID",
    "OriginAirportSeqID",
    "OriginCityMarketID",
    "Origin",
    "OriginCityName",
    "OriginState",
    "OriginStateFips",
    "OriginStateName",
    "OriginWac",
    "DestAirportID",
    "DestAirportSeqID",
    "DestCityMarketID",
    "Dest",
    "DestCityName",
    "DestState",
    "DestStateFips",
    "DestStateName",
    "DestWac",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "DepDelayMinutes",
    "DepDel15",
    "DepartureDelayGroups",
    "DepTimeBlk",
    "TaxiOut",
    "WheelsOff",
    "WheelsOn",
    "TaxiIn",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "ArrDelayMinutes",
    "ArrDel15",
    "ArrivalDelayGroups",
    "ArrTimeBlk",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Flights",
    "Distance",
    "DistanceGroup",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "FirstDepTime",
    "TotalAddGTime",
    "LongestAddGTime",
    "DivAirportLandings",
    "DivReachedDest",
    "DivActualElapsedTime",
    "DivArrDelay",
    "DivDistance",
    "Div1Airport",
    "Div1AirportID",
    "Div1AirportSeqID",
    "Div1WheelsOn",
    "Div1TotalGTime",
    "Div1LongestGTime",
    "Div1WheelsOff",
    "Div1TailNum",
    "Div2Airport",
    "Div2AirportID",
    "Div2AirportSeqID",
    "Div2WheelsOn",
    "Div2TotalGTime",
    "Div2LongestGTime",
    "Div2WheelsOff",
    "Div2TailNum",
    "Div3Airport",
    "Div3AirportID",
    "Div3AirportSeqID",
    "Div3WheelsOn",
    "Div3TotalGTime",
    "Div3LongestGTime",
    "Div3WheelsOff",
    "Div3TailNum",
    "Div4Airport",
    "Div4AirportID",
    "Div4AirportSeqID",
    "Div4WheelsOn",
    "Div4TotalGTime",
    "Div4LongestGTime",
    "Div4WheelsOff",
    "Div4TailNum",
    "Div5Airport",
    "Div5AirportID",
    "Div5AirportSeqID",
    "Div5WheelsOn",
    "Div5TotalGTime",
    "Div5LongestGTime",
    "Div5WheelsOff",
    "Div5TailNum",
)


class Field(NamedTuple):
    """A clean column's name, SQL type and raw source column."""

    name: str
    type: str
    raw: str


# The 35 reported columns retained in the clean table, in table order.
REPORTED_FIELDS = (
    Field("FL_DATE", "date", "FlightDate"),
    Field("OP_CARRIER", "string", "IATA_CODE_Reporting_Airline"),
    Field("OP_CARRIER_FL_NUM", "string", "Flight_Number_Reporting_Airline"),
    Field("ORIGIN", "string", "Origin"),
    Field("OriginCityName", "string", "OriginCityName"),
    Field("OriginStateName", "string", "OriginStateName"),
    Field("DEST", "string", "Dest"),
    Field("DestCityName", "string", "DestCityName"),
    Field("DestStateName", "string", "DestStateName"),
    Field("CRSDepTime", "string", "CRSDepTime"),
    Field("DepTime", "string", "DepTime"),
    Field("DEP_DELAY", "float", "DepDelay"),
    Field("DepDelayMinutes", "float", "DepDelayMinutes"),
    Field("DepDel15", "float", "DepDel15"),
    Field("TAXI_OUT", "float", "TaxiOut"),
    Field("WheelsOff", "string", "WheelsOff"),
    Field("WheelsOn", "string", "WheelsOn"),
    Field("TAXI_IN", "float", "TaxiIn"),
    Field("CRSArrTime", "string", "CRSArrTime"),
    Field("ArrTime", "string", "ArrTime"),
    Field("ARR_DELAY", "float", "ArrDelay"),
    Field("ArrDelayMinutes", "float", "ArrDelayMinutes"),
    Field("ArrDel15", "float", "ArrDel15"),
    Field("CANCELLED", "int", "Cancelled"),
    Field("CANCELLATION_CODE", "string", "CancellationCode"),
    Field("DIVERTED", "int", "Diverted"),
    Field("CRSElapsedTime", "float", "CRSElapsedTime"),
    Field("ACTUAL_ELAPSED_TIME", "float", "ActualElapsedTime"),
    Field("AIR_TIME", "float", "AirTime"),
    Field("DISTANCE", "float", "Distance"),
    Field("CARRIER_DELAY", "float", "CarrierDelay"),
    Field("WEATHER_DELAY", "float", "WeatherDelay"),
    Field("NAS_DELAY", "float", "NASDelay"),
    Field("SECURITY_DELAY", "float", "SecurityDelay"),
    Field("LATE_AIRCRAFT_DELAY", "float", "LateAircraftDelay"),
)
FIELDS_BY_NAME = {field.name: field for field in REPORTED_FIELDS}
REQUIRED_RAW_COLUMNS = tuple(field.raw for field in REPORTED_FIELDS)

# Reported columns that can be derived from an airport code or a delay. Download form extracts omit them.
LOCATION_NAME_COLUMNS = {
    "ORIGIN": ("OriginCityName", "OriginStateName"),
    "DEST": ("DestCityName", "DestStateName"),
}
DELAY_DETAIL_COLUMNS = {
    "DEP_DELAY": ("DepDelayMinutes", "DepDel15"),
    "ARR_DELAY": ("ArrDelayMinutes", "ArrDel15"),
}
_NON_FORM_COLUMNS = {
    name
    for names in (LOCATION_NAME_COLUMNS | DELAY_DETAIL_COLUMNS).values()
    for name in names
}
FORM_FIELDS = tuple(
    field for field in REPORTED_FIELDS if field.name not in _NON_FORM_COLUMNS
)

# Integer columns derived from FL_DATE and ARR_DELAY during cleaning.
DERIVED_COLUMNS = ("YEAR", "MONTH", "DAYOFMONTH", "DAYOFWEEK", "IS_DELAY")
FLIGHT_COLUMNS = (*FIELDS_BY_NAME, *DERIVED_COLUMNS)

# Live event fields. Types match the clean table, except that FL_DATE is a string.
EVENT_COLUMNS = (
    "FL_DATE",
    "OP_CARRIER",
    "OP_CARRIER_FL_NUM",
    "ORIGIN",
    "DEST",
    "DEP_DELAY",
    "ARR_DELAY",
    "CANCELLED",
    "DIVERTED",
    "DISTANCE",
    "TAXI_OUT",
    "TAXI_IN",
    "AIR_TIME",
)
EVENT_FIELDS = (
    FIELDS_BY_NAME["FL_DATE"]._replace(type="string"),
    *(FIELDS_BY_NAME[name] for name in EVENT_COLUMNS[1:]),
)

# A leg is one scheduled flight segment on one day. Its key is not unique: a leg can be reported several times.
LEG_KEYS = ("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST")
ROUTE_KEYS = ("ORIGIN", "DEST")
CARRIER_MONTH_KEYS = ("OP_CARRIER", "YEAR", "MONTH")
MESSAGE_ID_COLUMNS = ("topic", "partition", "offset")


def get_fields(names: Iterable[str]) -> list[Field]:
    """Look up reported fields by clean column name, for parsing a subset of a record's columns."""
    return [FIELDS_BY_NAME[name] for name in names]


def _ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
FLIGHT_SCHEMA = ", ".join(
    [_ddl(REPORTED_FIELDS), *(f"{name} int" for name in DERIVED_COLUMNS)]
)
EVENT_SCHEMA = _ddl(EVENT_FIELDS)
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, columns: list[str]):
        super().__init__(f"input lacks required columns: {', '.join(columns)}")
        self.columns = columns


def missing_columns(df: DataFrame, required_columns: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``. Matching is case-insensitive, as in Spark."""
    existing_columns = {name.lower() for name in df.columns}
    return [name for name in required_columns if name.lower() not in existing_columns]


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast if required columns are missing, listing them all in one ``MissingColumnsError``."""
    if missing := missing_columns(df, required_columns):
        raise MissingColumnsError(missing)
