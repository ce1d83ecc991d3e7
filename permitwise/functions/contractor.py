"""Column expressions that split multi-line contractor text.

A contractor cell looks like::

    ACME BUILDERS ** c/o: Pat Doe
    State Lic: CT12345
    ID: 77

The first line is the company name, ``State Lic:`` introduces the licence and
``ID:`` an internal numeric id. Licences and ids share one key space: the key
is the licence, else the id, but the id only counts when the primary name is
real (shared placeholder ids would otherwise pool unrelated filings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitwise.functions.text import col_or_name, is_blank, na_to_null, strip_ends

LICENCE_PATTERN = r"(?iU)State\s+Lic:\s*([A-Za-z0-9]+)"
ID_PATTERN = r"(?iU)\bID:\s*(\d+)"
CARE_OF_PATTERN = r"(?isU)\s+c/o:.*$"
TRAILING_JUNK_PATTERN = r"(?U)[\s*]+$"
# Placeholder names that mean "no contractor".
EMPTY_NAMES = ["NONE", "N/A", ""]


def _present(raw: Column) -> Column:
    return raw.isNotNull() & ~is_blank(raw)


def primary_name(raw) -> Column:
    """Trimmed first line without a ``c/o:`` tail or trailing asterisks; placeholders → null."""
    raw = na_to_null(raw)
    first = strip_ends(F.substring_index(raw, "\n", 1))
    name = F.regexp_replace(F.regexp_replace(first, CARE_OF_PATTERN, ""), TRAILING_JUNK_PATTERN, "")
    return F.when(_present(raw) & ~F.upper(name).isin(EMPTY_NAMES), name)


def licence(raw) -> Column:
    """First alphanumeric run after ``State Lic:``; the gap may span lines."""
    raw = na_to_null(raw)
    return F.when(_present(raw) & raw.rlike(LICENCE_PATTERN), F.regexp_extract(raw, LICENCE_PATTERN, 1))


def contractor_id(raw) -> Column:
    """Digits after a word-initial ``ID:``."""
    raw = na_to_null(raw)
    return F.when(_present(raw) & raw.rlike(ID_PATTERN), F.regexp_extract(raw, ID_PATTERN, 1))


def trade_name(c) -> Column:
    """A trade contractor column's trimmed value unless empty or exactly ``NONE``."""
    v = strip_ends(na_to_null(c))
    return F.when(~v.isin("NONE", ""), v)


def contractor_columns(contractor="contractor", electrical="contractorelectrical", plumbing="contractorplumbing"):
    """Return name, licence, contractor_id, primary_name and contractor_key columns."""
    prim = primary_name(contractor)
    lic = licence(contractor)
    cid = contractor_id(contractor)
    parts = [prim]
    for c in (electrical, plumbing):
        if c is not None:
            parts.append(trade_name(c))
    name = F.coalesce(*parts)
    key = F.coalesce(lic, F.when(prim.isNotNull(), cid))
    return {
        "name": name,
        "licence": lic,
        "contractor_id": cid,
        "primary_name": prim,
        "contractor_key": key,
    }
