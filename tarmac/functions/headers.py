"""CSV line splitting and header validation against the supported layouts."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import FORM_FIELDS, RAW_COLUMNS, REQUIRED_RAW_COLUMNS

_BOM_OR_EMPTY_LAST_FIELD = r'^\x{FEFF}|,("")?\z'
_CSV_FIELD_PATTERN = r'"?((?<=")[^"]*+(?:""[^"]*+)*+(?=",)|(?<!")[^,]*+)"?,'


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields and strip enclosing quotes. Doubled quotes are not unescaped."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def parse_header_names(header: Column) -> Column:
    """Parse a header into unquoted, lowercase names, dropping a byte-order mark and one trailing empty field."""
    return split_csv_fields(
        F.lower(F.regexp_replace(header, _BOM_OR_EMPTY_LAST_FIELD, ""))
    )


@dataclass(frozen=True)
class HeaderLayout:
    """A CSV header layout accepted by a reader. Its methods take the output of ``parse_header_names``.

    ``columns`` maps each expected header name to its raw column. A ``fixed`` layout requires exactly these
    names in order. Otherwise the ``required`` columns may appear in any position, and the first occurrence
    of a duplicate name is used. Matching is case-insensitive and strips the ``ignored`` character.
    """

    columns: Mapping[str, str]
    required: tuple[str, ...]
    fixed: bool = False
    ignored: str = ""

    def verdict(self, header_names: Column) -> dict[str, Column]:
        """Validate a header, returning STATUS (``ok``, ``missing_columns`` or ``other_layout``) and MISSING_COLUMNS."""
        present_columns = F.array_intersect(
            self._comparable(_name_array(self.required)), self._comparable(header_names)
        )
        missing_columns = F.aggregate(
            present_columns,
            _name_array(self.required),
            lambda acc, name: F.filter(
                acc, lambda required_name: self._plain(required_name) != name
            ),
        )
        matches_layout = (
            header_names == self._comparable(_name_array(self.columns))
            if self.fixed
            else F.lit(True)
        )
        status = F.when(
            F.size(present_columns) < len(self.required), "missing_columns"
        ).when(matches_layout, "ok")
        return {
            "STATUS": status.otherwise("other_layout"),
            "MISSING_COLUMNS": F.array_join(missing_columns, ","),
        }

    def accepts(self, header_names: Column) -> Column:
        return self.verdict(header_names)["STATUS"] == "ok"

    def positions(self, header_names: Column) -> Column:
        """Return each column's zero-based header index (-1 if absent), or null for a fixed-order layout."""
        if self.fixed:
            return F.lit(None).cast("array<int>")
        expected_names = self._comparable(_name_array(self.columns))
        actual_names = self._comparable(header_names)
        return F.zip_with(
            F.array_repeat(actual_names, len(self.columns)),
            expected_names,
            lambda header, name: F.array_position(header, name).cast("int") - 1,
        )

    def _plain(self, name: Column) -> Column:
        return F.replace(F.lower(name), F.lit(self.ignored))

    def _comparable(self, names: Column) -> Column:
        return F.transform(names, lambda name: self._plain(name))


def _name_array(names: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(names)), ",")


# Layouts for the published monthly files, any file with the columns required for cleaning, and download form extracts.
STANDARD_LAYOUT = HeaderLayout(
    {name: name for name in RAW_COLUMNS}, REQUIRED_RAW_COLUMNS, fixed=True
)
BY_NAME_LAYOUT = HeaderLayout(STANDARD_LAYOUT.columns, REQUIRED_RAW_COLUMNS)
FORM_EXTRACT_LAYOUT = HeaderLayout(
    {field.name: field.raw for field in FORM_FIELDS},
    tuple(field.name for field in FORM_FIELDS),
    ignored="_",
)
