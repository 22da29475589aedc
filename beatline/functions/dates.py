"""Report and occurrence dates: ``MM/dd/yyyy hh:mm:ss a`` text to DateType."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of both date columns in the extracts (12-hour clock, AM/PM marker).
REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_report_date(c: Column | str) -> Column:
    """Parse a report/occurrence date; any other text gives NULL, never an error.

    ``try_to_date`` uses Spark's strict resolver, so impossible dates
    (``02/30/2021``), ISO text, unpadded fields and trailing blanks are NULL
    whatever the ANSI setting. The time of day is validated and dropped; no
    time zone is involved, so the session zone cannot move a date.
    """
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, REPORT_DATE_FORMAT)
