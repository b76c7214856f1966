"""CSV line parsing with the same rules as Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import PEOPLE_DDL

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_field_count(line: Column) -> Column:
    """Number of fields in a CSV line, counting only commas outside double quotes."""
    return F.size(F.split(line, FIELD_SEPARATOR))


def parse_people_line(line: Column) -> Column:
    """The line parsed as ``Name, Age, Country`` by Spark's CSV parser (a struct)."""
    return F.from_csv(line, PEOPLE_DDL)
