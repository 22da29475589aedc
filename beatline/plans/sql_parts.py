"""DuckDB SQL fragments shared by the SQL statements of the analyses.

The statements run over views named after the tables (``incidents_2010s``,
``incidents_2020s``, ``geocodes``, ``zip_income``, ``police_stations``,
``report_lines``) and state what each analysis returns.
"""

# Both extracts, every row.
INCIDENTS_ALL = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"

# A strict MM/dd/yyyy hh:mm:ss a date, NULL for anything else.
_DATE_SHAPE = r"'[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)'"


def duck_date(col: str) -> str:
    """DuckDB expression parsing a report/occurrence date column."""
    return (
        f"(CASE WHEN regexp_full_match({col}, {_DATE_SHAPE}) "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END)"
    )


def duck_clock(col: str) -> str:
    """Time text as a whole number of ASCII digits, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS DECIMAL(38,0)) END)"


def duck_part_of_day(col: str) -> str:
    v = duck_clock(col)
    return (
        f"(CASE WHEN {v} BETWEEN 500 AND 1159 THEN 'Morning' "
        f"WHEN {v} BETWEEN 1200 AND 1659 THEN 'Afternoon' "
        f"WHEN {v} BETWEEN 1700 AND 2059 THEN 'Evening' ELSE 'Night' END)"
    )


def duck_valid_hhmm(col: str) -> str:
    return (
        f"(regexp_full_match(coalesce({col}, ''), '[0-9]{{1,4}}') "
        f"AND TRY_CAST({col} AS INT) // 100 <= 23 AND TRY_CAST({col} AS INT) % 100 <= 59)"
    )


def duck_event_minute() -> str:
    """Minutes from 1970 to an incident's date and time, NULL if either is unreadable."""
    t = "TRY_CAST(time_occ AS INT)"
    return (
        f"(CASE WHEN {duck_valid_hhmm('time_occ')} THEN date_diff('day', DATE '1970-01-01', {duck_date('date_occ')}) * 1440 "
        f"+ {t} // 100 * 60 + {t} % 100 END)"
    )


def duck_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(12742.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


def duck_cosine_law(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    x = (
        f"(sin(radians({lat1})) * sin(radians({lat2})) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* cos(radians({lon2}) - radians({lon1})))"
    )
    return f"(6371.0 * acos(CASE WHEN {x} > 1 THEN 1.0 WHEN {x} < -1 THEN -1.0 ELSE {x} END))"


def duck_zip(col: str) -> str:
    return f"regexp_replace({col}, '([0-9]+).*', '\\1', 's')"


def duck_income(col: str) -> str:
    return f"TRY_CAST(regexp_replace({col}, '[^0-9]', '', 'g') AS INT)"


def duck_located(lat: str = "lat", lon: str = "lon") -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} <> 0 AND {lon} <> 0)"


def duck_firearm(col: str = "weapon_used_cd") -> str:
    return f"coalesce(starts_with({col}, '1'), false)"
