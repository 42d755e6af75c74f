"""Texts for reviewers and text models: a vendor's history and an invoice with its findings.

A ``Wording`` holds every phrase, with ``{slots}`` for the facts, so callers can pass their
own. Everything is a JVM-side string expression, so the texts of a whole batch are built
inside the scan stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("invoice_id", "vendor", "amount_czk", "category", "issued_on", "due_on", "po_number", "approver")


@dataclass(frozen=True)
class Wording:
    """The phrases of the texts; a history has one line for each entry of ``history``."""

    first_invoice: str = "{vendor} has no earlier or other invoice to compare with."
    history_heading: str = "Compared with {n} other invoices from {vendor}:"
    history: tuple[str, ...] = (
        "amounts: half are under {median} CZK, one in ten under {p10}, one in ten over {p90}, none over {max}",
        "usual category: {category}, {category_share} of them",
        "without purchase order: {no_po_share}",
        "issued on a Saturday or Sunday: {weekend_share}",
        "whole ten thousands: {round_share}",
        "latest one issued {last_seen}",
    )
    far_from_median: str = "this invoice is {multiple} times the middle amount"
    instructions: str = (
        "You write the note beside an invoice in a payment review list, in Czech. Its reader has the invoice open and "
        "must decide whether to pay or to ask back. Name what stands out and how far it is from what is usual for this "
        "vendor. Use only facts and figures from the message. If no rule matched, say that the invoice's overall "
        "pattern is rare. Two sentences of plain text are enough."
    )
    score: str = "model score {score}; invoices above 0 are flagged"
    rules: str = "rules that matched:"
    no_rule: str = "rules that matched: none"


def grouped_int(x: Column) -> Column:
    """A number as a half-even rounded integer with thousands grouped by spaces (1 234 566)."""
    return F.translate(F.format_number(x, 0), ",", " ")


def share(part: Column, total: Column) -> Column:
    """``part/total`` as text."""
    return F.concat(part.cast("string"), F.lit("/"), total.cast("string"))


def fill(template: str, values: dict[str, Column]) -> Column:
    """Fill the ``{name}`` slots of a template with column values; null leaves a slot empty."""
    pieces: list[Column] = []
    for i, piece in enumerate(part for head in template.split("{") for part in head.split("}", 1)):
        # after the text before the first slot, names and texts take turns
        if i % 2:
            pieces.append(F.coalesce(values[piece].cast("string"), F.lit("")))
        elif piece:
            pieces.append(F.lit(piece))
    return F.concat(*pieces) if pieces else F.lit("")


def _bullets(lines: list[Column]) -> list[Column]:
    return [F.concat(F.lit("* "), line) for line in lines]


def history_block(vendor: Column, h: dict[str, Column], multiple: Column | None = None,
                  wording: Wording = Wording()) -> Column:
    """The vendor history as text: one sentence for a new vendor, else a heading and a line for each fact.

    ``h`` maps the history statistics (n, is_new_vendor, amount_median, ...) to
    columns. A last line appears when the invoice is at least twice, or at most half,
    the vendor's median.
    """
    n = h["n"]
    facts = {
        "vendor": vendor, "n": n,
        "median": grouped_int(h["amount_median"]), "p10": grouped_int(h["amount_p10"]),
        "p90": grouped_int(h["amount_p90"]), "max": grouped_int(h["amount_max"]),
        "category": F.coalesce(h["typical_category"], F.lit("-")),
        "category_share": share(F.coalesce(h["typical_category_count"], F.lit(0)), n),
        "no_po_share": share(h["missing_po_count"], n), "weekend_share": share(h["weekend_count"], n),
        "round_share": share(h["round_sum_count"], n), "last_seen": F.date_format(h["last_seen"], "yyyy-MM-dd"),
    }
    lines = _bullets([fill(line, facts) for line in wording.history])
    if multiple is not None:
        far = fill(wording.far_from_median, facts | {"multiple": F.format_string("%.1f", F.bround(multiple, 1))})
        lines += [F.when((multiple >= 2) | (multiple <= 0.5), line) for line in _bullets([far])]
    known = F.concat_ws("\n", fill(wording.history_heading, facts), *lines)
    return F.when(h["is_new_vendor"], fill(wording.first_invoice, facts)).otherwise(known)


def field_text(name: str, col: Column) -> Column:
    """One invoice field as text; amounts with two decimals, dates as ISO days."""
    if name == "amount_czk":
        return F.format_string("%.2f", col)
    if name in ("issued_on", "due_on"):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def invoice_block(row: dict[str, Column], score: Column, reasons: Column, history: Column | None,
                  wording: Wording = Wording()) -> Column:
    """The message about one invoice: its filled fields, the score to 3 decimals, matched rules, history."""
    fields = []
    for name in FIELDS:
        if name in row:
            text = field_text(name, row[name])
            fields.append(F.when(text != "", F.concat(F.lit(f"{name} = "), text)))
    rules = F.array_join(F.transform(reasons, lambda code: F.concat(F.lit("\n* "), code)), "")
    parts = [*fields, fill(wording.score, {"score": F.format_string("%.3f", score)}),
             F.when(F.size(reasons) > 0, F.concat(F.lit(wording.rules), rules)).otherwise(F.lit(wording.no_rule))]
    return F.concat_ws("\n", *parts, *([] if history is None else [history]))
