"""Reading supplier CSV files line by line, so that a damaged line costs only itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import INVOICE_FILE

FIELDS, MISSING, AMOUNT, DATE = "fields", "missing", "amount", "date"
FILE_COLUMNS = ("invoice_id", "vendor", "category", "amount_czk", "issued_on", "due_on", "po_number", "cost_center", "approver")
REQUIRED = ("invoice_id", "vendor", "issued_on", "approver")

# A field is quoted as a whole, or starts with something else than a quote, or is empty.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^",][^,]*+|(?=,|\z))'


def split_fields(line: Column) -> Column:
    """The fields of a comma-separated line, without their quotes; null where a quote is left open."""
    after_comma = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(after_comma, F.lit(f",({_FIELD})"), F.lit(1))
    plain = F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(after_comma.rlike(rf"\A(?:,{_FIELD})+\z"), plain)


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Invoices of supplier files, or why a line isn't one.

    ``lines`` has ``file_id``, ``line_no`` (1 is the header) and ``line``. Columns go by
    header name; unknown ones are ignored and absent ones null. Lines without characters
    are skipped. ``reason`` is null for good lines. Else it is the first that applies:
    ``fields`` (no header, another number of fields, an open quote), ``missing`` (a required
    field is empty), ``amount`` or ``date`` (not in plain notation, or not a real day).
    """
    headers = lines.where("line_no = 1").select("file_id", split_fields(F.col("line")).alias("names"))
    rows = (lines.where("line_no > 1 and line != ''").join(headers, "file_id", "left")
            .withColumn("fields", split_fields(F.col("line"))))
    fits = F.coalesce(F.size("fields") == F.size("names"), F.lit(False)) & F.col("names").isNotNull() & F.col("fields").isNotNull()
    place = {c: F.array_position("names", F.lit(c)).cast("int") for c in FILE_COLUMNS}
    values = rows.select("file_id", "line_no", "line", fits.alias("fits"), *(
        F.when(fits & (place[c] > 0), F.nullif(F.get("fields", place[c] - 1), F.lit(""))).alias(c) for c in FILE_COLUMNS))

    def wrong_day(name: str) -> Column:
        return F.col(name).isNotNull() & ~(F.col(name).rlike(r"\A\d{4}-\d{2}-\d{2}\z") & F.col(name).try_cast("date").isNotNull())

    reason = (F.when(~F.col("fits"), FIELDS)
              .when(F.greatest(*(F.col(c).isNull() for c in REQUIRED)), MISSING)
              .when(~F.col("amount_czk").rlike(r"\A-?\d+(\.\d+)?\z"), AMOUNT)
              .when(wrong_day("issued_on") | wrong_day("due_on"), DATE))
    judged = values.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return judged.select(
        F.col("file_id").alias("batch_id"), "line_no", "reason", F.when(~good, F.col("line")).alias("bad_line"),
        *(F.when(good, F.col(c).try_cast(INVOICE_FILE[c].dataType)).alias(c) for c in FILE_COLUMNS))


def newest_lines(parsed: DataFrame) -> DataFrame:
    """One row for each invoice of the good lines: that of the greatest file, then line number."""
    rest = [c for c in FILE_COLUMNS if c != "invoice_id"]
    best = F.max(F.struct("batch_id", "line_no", *rest)).alias("_v")
    return parsed.where("reason is null").groupBy("invoice_id").agg(best).select("invoice_id", "_v.batch_id", *(f"_v.{c}" for c in rest))
