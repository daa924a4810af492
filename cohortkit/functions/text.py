"""Text rules: key matching, configuration flags, blank and year tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.months import ColumnLike, _col

# Setting keys that the billing measures read, lower-cased.
STATEMENT_KEY = "accountandstatementenabled"
BILLING_CENTRAL_KEY = "billingcentralenabled"
BILLING_CENTRAL_EXPIRY_KEY = "billingcentralenabledexpdt"
BILLING_TYPE_KEYS = ("iubillingtypevalue", "iubillingtype")

# Substrings of a link's configuration text that turn its flags on.
IMPORT_MARKERS = ("importtype=1", "importtype=2")
INVOICE_DOWNLOAD_MARKER = "isinvoicedownload=true"


def norm_text(c: ColumnLike) -> Column:
    """Lower case without trailing spaces: equality that ignores case and padding."""
    return F.lower(F.rtrim(_col(c)))


def contains_ci(c: ColumnLike, needle: str) -> Column:
    """Case-insensitive substring test; NULL text gives false."""
    return F.coalesce(F.lower(_col(c)).contains(needle.lower()), F.lit(False))


def import_enabled(configuration: ColumnLike) -> Column:
    """Import flag of a link: the configuration mentions import type 1 or 2.

    This is a substring test, so 'importtype=10' also turns it on.
    """
    out = F.lit(False)
    for marker in IMPORT_MARKERS:
        out = out | contains_ci(configuration, marker)
    return out


def invoice_download(configuration: ColumnLike) -> Column:
    """Invoice-download flag of a link, read from its configuration text."""
    return contains_ci(configuration, INVOICE_DOWNLOAD_MARKER)


def is_blank(c: ColumnLike) -> Column:
    """NULL, empty or white space only (any Unicode white space)."""
    x = _col(c)
    return x.isNull() | x.rlike(r"(?U)^\s*$")


def has_four_digits(c: ColumnLike) -> Column:
    """Contains four consecutive ASCII digits anywhere; NULL is false."""
    return F.coalesce(_col(c).rlike(r"[0-9]{4}"), F.lit(False))
