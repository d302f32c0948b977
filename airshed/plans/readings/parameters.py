"""Parameter codes and the definitions of the daily and hourly reading cadences."""

from __future__ import annotations

from dataclasses import dataclass

PM25_STANDARD_METHOD = "88101"
PM25_OTHER_METHOD = "88502"
PM25 = (PM25_STANDARD_METHOD, PM25_OTHER_METHOD)
WIND_SPEED = "70201"
WIND_DIRECTION = "70202"

POLLUTANTS = {
    "pm25": PM25,
    "pm10": ("81102",),
    "ozone": ("44201",),
    "co": ("42101",),
    "no2": ("42602",),
    "so2": ("42401",),
}
WEATHER = {
    "temperature": ("70101",),
    "wind_speed": (WIND_SPEED,),
    "pressure": ("70301",),
    "humidity": ("70401",),
}
PM25_COMPONENTS = {
    "organic_carbon": ("72101",),
    "potassium": ("72102",),
    "sulphate": ("72103",),
}

# The 24-hour health standard for PM2.5, in micrograms per cubic metre. Values above it are high.
HIGH_PM25_THRESHOLD = 35.0


@dataclass(frozen=True)
class Cadence:
    """A reporting frequency, with its source table and the names of its mean and maximum columns."""

    name: str
    table: str
    mean: str
    peak: str


DAILY = Cadence("daily", "daily_readings", "arithmetic_mean", "first_max_value")
HOURLY = Cadence(
    "hourly", "hourly_readings", "sample_measurement", "sample_measurement"
)
CADENCES = (DAILY, HOURLY)
