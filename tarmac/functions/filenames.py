"""File naming conventions for downloaded and stored monthly data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name formats: a stored monthly archive, and the CSV inside it (groups: year, month).
ARCHIVE_NAME_FORMAT = "bts_ontime_%04d_%02d.zip"
DOWNLOAD_NAME_PATTERN = r"(?is)^On_Time_Reporting_Carrier_On_Time_Performance(?:_.*)?_(\d{4})_(\d\d?)\.csv\z"


def file_name(path: Column | str) -> Column:
    """Return the basename of a path (the part after the last slash)."""
    return F.substring_index(path, "/", -1)


def archive_name(year: Column, month: Column) -> Column:
    """Return the file name of the stored archive for a given month."""
    return F.format_string(ARCHIVE_NAME_FORMAT, year, month)
