"""Provider document schemas, mapping JSON fields to columns and data types."""

from dataclasses import dataclass

from skyledger.functions.json_fields import (
    EPOCH_SECONDS,
    IDENTIFIER,
    ISO_TEXT,
    ISO_TIME,
    NUMBER,
    TEXT,
    INTEGER,
    Field,
)


@dataclass(frozen=True)
class DocumentSchema:
    """Schema of a document type: its ``fields`` and, if it has an array at ``items_key``, the fields of each item."""

    provider: str
    fields: tuple[Field, ...]
    items_key: str | None = None
    item_fields: tuple[Field, ...] = ()


# The JSON paths below are defined by the providers' wire formats.

PROVENANCE_FIELDS = (
    Field("extracted_at", "extracted_at", ISO_TIME),
    Field("source", "source", TEXT),
)

MEASUREMENT_FIELDS = (
    Field("temperature", "main.temp", NUMBER),
    Field("feels_like", "main.feels_like", NUMBER),
    Field("temp_min", "main.temp_min", NUMBER),
    Field("temp_max", "main.temp_max", NUMBER),
    Field("pressure", "main.pressure", INTEGER),
    Field("humidity", "main.humidity", INTEGER),
    Field("visibility", "visibility", INTEGER, required=False),
    Field("wind_speed", "wind.speed", NUMBER),
    Field("wind_deg", "wind.deg", INTEGER, required=False),
    Field("clouds_all", "clouds.all", INTEGER),
    Field("weather_main", "weather[0].main", TEXT),
    Field("weather_description", "weather[0].description", TEXT),
)

DOCUMENT_SCHEMAS = {
    "current": DocumentSchema(
        provider="openweathermap",
        fields=(
            Field("id", "id", IDENTIFIER),
            Field("city_name", "name", TEXT),
            Field("country_code", "sys.country", TEXT),
            Field("latitude", "coord.lat", NUMBER),
            Field("longitude", "coord.lon", NUMBER),
            *MEASUREMENT_FIELDS,
            Field("dt", "dt", EPOCH_SECONDS),
            Field("timezone", "timezone", INTEGER),
            Field("sunrise", "sys.sunrise", EPOCH_SECONDS),
            Field("sunset", "sys.sunset", EPOCH_SECONDS),
            *PROVENANCE_FIELDS,
        ),
    ),
    "forecast": DocumentSchema(
        provider="openweathermap",
        fields=(
            Field("city_id", "city.id", IDENTIFIER),
            Field("city_name", "city.name", TEXT),
            Field("country_code", "city.country", TEXT),
            Field("latitude", "city.coord.lat", NUMBER),
            Field("longitude", "city.coord.lon", NUMBER),
            *PROVENANCE_FIELDS,
        ),
        items_key="list",
        item_fields=(
            Field("forecast_time", "dt", EPOCH_SECONDS),
            *MEASUREMENT_FIELDS,
            Field("pop", "pop", NUMBER, required=False, default="0"),
            Field("rain_3h", "rain.3h", NUMBER, required=False, default="0"),
            Field("snow_3h", "snow.3h", NUMBER, required=False, default="0"),
        ),
    ),
    "climate": DocumentSchema(
        provider="noaa_cdo",
        fields=(
            Field(
                "queried_location_id", "query_params.locationid", TEXT, required=False
            ),
            Field("location_id", "location_id", TEXT, required=False),
            *PROVENANCE_FIELDS,
        ),
        items_key="data",
        item_fields=(
            Field("station_id", "station", TEXT),
            Field("date_text", "date", ISO_TEXT),
            Field("datatype", "datatype", TEXT),
            Field("value", "value", NUMBER),
            Field("attributes", "attributes", TEXT, required=False, default="''"),
        ),
    ),
}

# Fields of a list item in an air-quality document. These documents are processed per item and never quarantined.
AIR_QUALITY_FIELDS = (
    Field("dt", "dt", EPOCH_SECONDS),
    Field("aqi", "main.aqi", INTEGER),
    Field("pm2_5", "components.pm2_5", NUMBER, required=False),
)
