"""Column names of the raw exports and the description of a keyed series."""

from __future__ import annotations

from dataclasses import dataclass, field

METER = "meter"
TIME_TEXT = "x_timestamp"
TIME = "x_timestamp"
KWH = "t_kwh"
VOLTAGE = "z_avg_voltage_volt"
CURRENT = "z_avg_current_amp"
FREQ = "y_freq_hz"

MEASURES = [KWH, VOLTAGE, CURRENT, FREQ]
RAW_COLUMNS = [METER, TIME_TEXT, KWH, VOLTAGE, CURRENT, FREQ]

WEATHER_TIME = "Timestamp"
WEATHER_MEASURES = ["Temperature", "Humidity", "Precipitation", "WindSpeed", "SurfacePressure"]

SEQ = "seq"

# Formats of the raw time text.
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WEATHER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


@dataclass(frozen=True)
class SeriesSpec:
    """A keyed time series: rows grouped by ``keys``, ordered by ``time`` and then ``tiebreak``.

    ``value`` is the measured column the history features and targets are built from.
    ``seq`` names the 1-based position of a row inside its key once the series is numbered.
    """

    keys: tuple[str, ...] = (METER,)
    time: str = TIME
    value: str = KWH
    tiebreak: tuple[str, ...] = (KWH, VOLTAGE, CURRENT, FREQ)
    seq: str = SEQ
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def order(self) -> list[str]:
        """Columns that order the rows of one key, time first."""
        out = [self.time]
        for c in self.tiebreak:
            if c not in out:
                out.append(c)
        return out


READINGS = SeriesSpec()
