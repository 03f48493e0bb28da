"""Slow, pure Python reference implementations for logic SQL cannot express. They share no logic with the library."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser
from urllib.parse import parse_qsl, urlsplit

from tests.helpers import read_table_rows

# Strings that represent a missing answer in the CSV files.
NULL_VALUES = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None"}

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


def parse_csv_records(text):
    records, record, offset = [], [], 0
    while offset < len(text) or record:
        field = _CSV_FIELD_PATTERN.match(text, offset)
        record.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        offset = field.end()
        if field[3] != ",":
            if len(record) > 1 or field[2] != "":
                records.append(record)
            record = []
    return records


def to_snake_case(text):
    return text and text[0].lower() + "".join(
        "_" * ("A" <= char <= "Z") + char.lower() for char in text[1:]
    )


def as_integer(text):
    return int(text) if text and re.fullmatch("[-+]?[0-9]{1,18}", text) else None


def as_number(text):
    try:
        return float(text) if text and set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def as_time(text):
    try:
        return (
            datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            if text and len(text) == 19
            else None
        )
    except ValueError:
        return None


PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "bigint": as_integer,
    "double": as_number,
    "timestamp_ntz": as_time,
}


class ParsedCsv:
    """A parsed CSV member: its header, records keyed by number, short record count and rejected record numbers."""

    def __init__(self, member, content):
        self.member = member
        self.header, *rows = parse_csv_records(content.decode("ISO-8859-2")) or [[]]
        num_columns = len(self.header)
        self.names = []
        for ordinal in range(num_columns):
            self.names.append(self._name(ordinal))
        self.short = sum(len(row) < num_columns for row in rows)
        self.rejected = [
            number for number, row in enumerate(rows, 1) if len(row) > num_columns
        ]
        self.records = {
            number: [None if text in NULL_VALUES else text for text in row]
            + [None] * (num_columns - len(row))
            for number, row in enumerate(rows, 1)
            if len(row) <= num_columns
        }

    def _name(self, ordinal):
        text = self.header[ordinal]
        base_name = (
            f"col_{ordinal}_unnamed"
            if text == "" or "Unnamed" in text
            else to_snake_case(text)
        )
        candidates = [
            base_name,
            *(f"{base_name}.{suffix}" for suffix in range(1, ordinal + 1)),
        ]
        return next(name for name in candidates if name not in self.names)

    def named_records(self):
        return {
            number: dict(zip(self.names, fields))
            for number, fields in self.records.items()
        }

    def filled(self):
        return sum(
            text is not None for fields in self.records.values() for text in fields
        )


class ParsedArchive:
    """A downloaded archive with its metadata and parsed CSV members."""

    def __init__(self, row, is_current):
        self.id = row["download_id"]
        self.file_name = row["file_name"]
        self.is_current = is_current
        self.order = (row["landed_at"], self.id)
        year_suffix = self.file_name.replace("survey_", "").replace(".zip", "")[-4:]
        self.year = int(year_suffix) if re.fullmatch("[0-9]{4}", year_suffix) else None
        self.entries = []
        self.sheets = {}
        self.broken = False
        if is_current and self.year is not None:
            try:
                self._open(zipfile.ZipFile(io.BytesIO(row["file_bytes"])))
            except zipfile.BadZipFile:
                self.entries = []
                self.sheets = {}
                self.broken = True
        self.responses, questions = self.sheets.get("responses"), self.sheets.get(
            "questions"
        )
        self.questions = questions if questions and len(questions.header) == 2 else None

    def _open(self, archive):
        yearly_pattern = rf"{self.year} (Survey Results|(Developer |Survey Results/{self.year} )?Survey Responses)"
        patterns = {
            "responses": rf"(survey_results_public|{yearly_pattern})\.csv",
            "questions": r"survey_results_schema\.csv",
        }
        for position, entry in reversed(list(enumerate(archive.infolist()))):
            kind = next(
                (
                    kind
                    for kind, pattern in patterns.items()
                    if re.fullmatch(pattern, entry.filename)
                ),
                "other",
            )
            is_selected = kind != "other" and kind not in self.sheets
            self.entries.append(
                (
                    self.id,
                    position,
                    self.year,
                    entry.filename,
                    entry.file_size,
                    kind,
                    is_selected,
                )
            )
            if is_selected:
                self.sheets[kind] = ParsedCsv(entry.filename, archive.read(entry))


def read_landed_archives(data_dir):
    rows = sorted(
        read_table_rows(data_dir, "survey_archives"),
        key=lambda row: (row["landed_at"], row["download_id"]),
    )
    latest_by_file_name = {row["file_name"]: row for row in rows}
    return [
        ParsedArchive(row, latest_by_file_name[row["file_name"]] is row) for row in rows
    ]


def read_archives_with_responses(data_dir, year=None):
    return [
        archive
        for archive in read_landed_archives(data_dir)
        if archive.responses and year in (None, archive.year)
    ]


def values_by_column(data_dir):
    """Return the non-null values of each header column, keyed by ``(year, column name)``."""
    values = defaultdict(list)
    for archive in read_archives_with_responses(data_dir):
        for ordinal, name in enumerate(archive.responses.names):
            column = (fields[ordinal] for fields in archive.responses.records.values())
            values[archive.year, name] += filter(None, column)
    return values


def infer_narrowest_type(values):
    compatible_types = [
        dtype
        for dtype in ("bigint", "double", "string")
        if None not in map(PARSERS_BY_TYPE[dtype], values)
    ]
    return compatible_types[0] if values else "double"


def read_archive_responses(data_dir, wave, as_year=None):
    """Return the records loaded from a wave's archives as typed responses."""
    return [
        {
            "year": as_year or wave.year,
            **{
                question: PARSERS_BY_TYPE[wave.layout[name]](record.get(name))
                for question, name in wave.sources.items()
            },
        }
        for archive in read_archives_with_responses(data_dir, wave.year)
        for record in archive.responses.named_records().values()
    ]


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.open, self.text = [], None, ""

    def handle_starttag(self, tag, attributes):
        self.open, self.text = dict(reversed(attributes)) if tag == "a" else None, ""

    def handle_data(self, data):
        self.text += data

    def handle_endtag(self, tag):
        if tag == "a" and self.open is not None:
            self.found.append((self.open, self.text))
        self.open = None


def extract_page_links(html):
    """Yield ``(survey id, year)`` for each download link, using the standard library's HTML and URL parsers."""
    parser = _AnchorParser()
    parser.feed(html or "")
    for attributes, text in parser.found:
        if text == "Download Full Data Set (CSV)":
            year = (attributes.get("data-year") or "").strip()
            query_params = dict(parse_qsl(urlsplit(attributes.get("href") or "").query))
            yield query_params.get("id"), (
                int(year) if re.fullmatch("[0-9]{1,9}", year) else None
            )


def dollar_label(amount):
    magnitude = Context(3, ROUND_HALF_EVEN).create_decimal(abs(amount))
    suffix_index = max(magnitude.adjusted(), 0) // 3
    if suffix_index > 4:
        return None
    scaled = Decimal(
        format(float(magnitude.scaleb(-3 * suffix_index)), ".6f")
    ).normalize()
    return f"${'-' * (amount < 0)}{scaled:f}{' KMBT'[suffix_index]}".strip()


def in_cents(number):
    rounded = Decimal(repr(number)).quantize(
        Decimal("0.01"), context=Context(400, ROUND_HALF_UP)
    )
    return f"{rounded:f}" if rounded else "0.00"


def clean_choices(choices):
    return {choice.strip(" ") for choice in choices} - {"", "Unset"}
