"""CSV parsing with Spark column expressions, shared by ingestion (for any file size) and file audits.

Spark's built-in CSV reader does not cover all of these cases: it cannot split files with multiline quoted fields,
trims control characters, does not expose record numbers, and does not distinguish empty fields from missing ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# Pattern placeholders: <d> is the delimiter, <q> the quote and <p> optional padding. A quote opens a quoted field
# only at the start of the field, and only if a closing quote follows. Possessive quantifiers keep matching linear.
_QUOTED_TEXT = "(?:[^<q>]++|<q><q>)*+"
_FIELD = rf"(?:<p><q>{_QUOTED_TEXT}<q>)?+[^<d>\n]*+"
_UNTERMINATED_FIELD = rf"<p><q>{_QUOTED_TEXT}\z"
_LINE_WITHOUT_QUOTES = r"(?>[^<q>\n]*)(?!<q>)"
_SKIP_BLANK_LINES = r"(?:<p>\r?\n)*+(?!<p>\r?\z)"
_NEXT_RECORD = f"{_SKIP_BLANK_LINES}({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:<d>{_FIELD})*+)"


@dataclass(frozen=True)
class CsvGrammar:
    """CSV dialect with LF or CRLF line endings and optional quoting. Padding (spaces, tabs) is trimmed from fields."""

    delimiter: str = ","
    quote: str = '"'

    def __post_init__(self) -> None:
        chars = self.delimiter + self.quote
        if (
            len(self.quote) != 1
            or len(chars) != 2
            or len(set(chars + "\r\n")) != 4
            or self.quote.isspace()
        ):
            raise ValueError(
                "The delimiter and the quote must be two different characters, and no line ends."
            )

    def is_blank(self, line: Column) -> Column:
        """Return whether the line is empty or contains only padding."""
        return line.rlike(self._pattern(r"\A<p>\r?\z"))

    def ends_inside_quotes(self, line: Column, starts_inside: bool = False) -> Column:
        """Return whether the line ends inside a quoted field, given whether it starts inside one."""
        text = F.concat(F.lit(self.quote), line) if starts_inside else line
        is_open = text.rlike(
            self._pattern(
                rf"\A(?:(?!{_UNTERMINATED_FIELD}){_FIELD}<d>)*+{_UNTERMINATED_FIELD}"
            )
        )
        return F.when(line.contains(self.quote), is_open).otherwise(starts_inside)

    def closes_quotes(self, line: Column) -> Column:
        """Return whether the line would close a quoted field left open by a previous line."""
        return line.contains(self.quote) & line.rlike(
            self._pattern(rf"\A{_QUOTED_TEXT}<q>")
        )

    def split_pieces(self, text: Column, max_records: int) -> Column:
        """Split the text into an array of chunks of up to `max_records` records each."""
        return F.regexp_extract_all(
            text, F.lit(self._pattern(rf"\G(?:{_NEXT_RECORD}){{1,{max_records}}}+")), 0
        )

    def split_records(self, text: Column) -> Column:
        """Split the text into an array of records, skipping blank lines."""
        return F.regexp_extract_all(text, F.lit(self._pattern(rf"\G{_NEXT_RECORD}")), 1)

    def split_fields(self, record: Column) -> Column:
        """Split a record into an array of fields, removing outer padding and enclosing quotes."""
        record = F.when(
            record.endswith("\r"), F.left(record, F.length(record) - 1)
        ).otherwise(record)
        delimiter = F.lit(self.delimiter)
        quoted = F.regexp_extract_all(
            F.concat(record, delimiter), F.lit(self._pattern(f"({_FIELD})<d>")), 1
        )
        # Java's split has a fast path that skips the regex engine for a single escaped character.
        plain = F.split(
            self._unpadded(record),
            self.delimiter if self.delimiter.isalnum() else f"\\{self.delimiter}",
        )
        fields = F.when(
            record.contains(self.quote),
            F.transform(F.transform(quoted, self._unpadded), self._unquoted),
        )
        for pad_char in self._padding:
            is_padded = record.contains(pad_char + self.delimiter) | record.contains(
                self.delimiter + pad_char
            )
            fields = fields.when(is_padded, F.transform(plain, self._unpadded))
        return fields.otherwise(plain)

    @property
    def _padding(self) -> str:
        return " \t".replace(self.delimiter, "")

    def _pattern(self, template: str) -> str:
        delimiter, quote = (
            rf"\x{{{ord(char):x}}}" for char in (self.delimiter, self.quote)
        )
        return (
            template.replace("<d>", delimiter)
            .replace("<q>", quote)
            .replace("<p>", f"[{self._padding}]*+")
        )

    def _unpadded(self, field: Column) -> Column:
        return F.btrim(field, F.lit(self._padding))

    def _unquoted(self, field: Column) -> Column:
        content = F.regexp_extract(field, self._pattern(f"<q>({_QUOTED_TEXT})"), 1)
        unescaped = F.replace(content, F.lit(2 * self.quote), F.lit(self.quote))
        return F.when(field.startswith(self.quote), unescaped).otherwise(field)


def strip_byte_order_mark(file_text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if any, so the text can be parsed."""
    return F.when(
        file_text.startswith(BYTE_ORDER_MARK), F.substr(file_text, F.lit(2))
    ).otherwise(file_text)
