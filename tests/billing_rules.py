"""The billing rules in plain Python, row by row, to compare the library's results with."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict

import duckdb

TABLES = ("accountants", "accountant_billing", "accountant_subscriptions", "accountant_organizations",
          "organizations", "organization_history", "subscriptions", "settings", "setting_changes")
VERSIONED = ("subscription_start_at", "subscription_end_at", "docs_enabled", "docs_enabled_at")
MEASURES = ("billable", "subscribed", "billing_central", "statement", "docs")


def load(root: str) -> dict[str, list[dict]]:
    """All billing tables under ``root`` as lists of rows."""
    out = {}
    for name in TABLES:
        table = duckdb.sql(f"FROM read_parquet('{root}/{name}.parquet')")
        out[name] = [dict(zip(table.columns, row)) for row in table.fetchall()]
    return out


def tables_at(now: dict[str, list[dict]], time: dt.datetime) -> dict[str, list[dict]]:
    """The tables as they stood at ``time``, built one row at a time."""
    def undone(row, field):
        return row | {field: row[field] if row[field] and row[field] <= time else None}
    old = {}
    for v in sorted(now["organization_history"], key=lambda r: r["replaced_at"], reverse=True):
        if v["replaced_at"] > time:
            old[v["organization_id"]] = {c: v[c] for c in VERSIONED}
    return now | {
        "accountants": [undone(a, "deleted_at") for a in now["accountants"] if a["created_at"] <= time],
        "organizations": [undone(o, "deleted_at") | old.get(o["organization_id"], {})
                          for o in now["organizations"] if o["created_at"] <= time],
        "accountant_organizations": [undone(r, "deleted_at") for r in now["accountant_organizations"]],
        "subscriptions": [undone(r, "cancelled_at") for r in now["subscriptions"]],
        "settings": [c for c in now["setting_changes"] if not c["removed"] and c["changed_at"] <= time],
    }


def month(time: dt.datetime | None) -> str | None:
    return time and time.strftime("%Y/%m")


def same(text: str | None) -> str | None:
    """Keys and switches compare without regard to case and trailing spaces."""
    return None if text is None else text.rstrip(" ").lower()


def by(rows: list[dict], field: str) -> dict[str, list[dict]]:
    out = defaultdict(list)
    for row in rows:
        out[row[field]].append(row)
    return out


class Billing:
    """The report's parts at one time."""

    def __init__(self, tables: dict[str, list[dict]], as_of: dt.datetime):
        self.tables, self.as_of = tables, as_of
        statuses = by(tables["accountant_billing"], "accountant_id")
        self.paying = [a for a in tables["accountants"] if a["deleted_at"] is None
                       for b in statuses[a["accountant_id"]] if b["billing_status"] == 1]
        self.settings = by(tables["settings"], "reference_id")

    def portfolio(self) -> list[dict]:
        links = by(self.tables["accountant_organizations"], "accountant_id")
        organizations = {o["organization_id"]: o for o in self.tables["organizations"]}
        subscriptions = by(self.tables["subscriptions"], "organization_id")
        out = []
        for a in self.paying:
            for link in links[a["accountant_id"]] or [{}]:
                org = organizations.get(link.get("organization_id"), {})
                for sub in subscriptions[org.get("organization_id")] or [{}]:
                    if sub.get("cancelled_at") or link.get("deleted_at") or org.get("deleted_at"):
                        continue
                    text = (link.get("configuration") or "").lower()
                    out.append({
                        "accountant_id": a["accountant_id"], "cohort": month(a["created_at"]),
                        "accountant_created_at": a["created_at"], "organization_id": link.get("organization_id"),
                        "subscription_type": link.get("subscription_type"), "subscription_id": sub.get("subscription_id"),
                        **{c: org.get(c) for c in ("created_at", "trial_end_at", *VERSIONED)},
                        "import_enabled": "importtype=1" in text or "importtype=2" in text,
                        "invoice_download": "isinvoicedownload=true" in text, "exists": bool(org)})
        return out

    def counted(self) -> dict[str, Counter]:
        """For each category, how often it counts each (accountant, organization, cohort, month)."""
        back = (self.as_of.year * 12 + self.as_of.month - 4)
        year, number = back // 12, back % 12 + 1
        day = min(self.as_of.day, calendar.monthrange(year, number)[1])
        cutoff = self.as_of.replace(year=year, month=number, day=day) + dt.timedelta(days=1)
        today = self.as_of.strftime("%Y-%m-%d")
        out = {m: Counter() for m in MEASURES}
        for p in self.portfolio():
            who = (p["accountant_id"], p["organization_id"], p["cohort"])
            created = who + (month(p["created_at"]),)
            rows = [(same(s["setting_key"]), s["setting_value"]) for s in self.settings[p["organization_id"]]]
            if (p["subscription_type"] == 0 and p["subscription_id"] and p["subscription_end_at"]
                    and p["subscription_end_at"] >= cutoff):
                out["subscribed"][created] += 1
            if p["subscription_type"] == 1 and not any(
                    k == "billingcentralenabledexpdt" and v is not None and v >= today for k, v in rows):
                out["billing_central"][created] += sum(k == "billingcentralenabled" for k, _ in rows)
            for key, value in rows:
                on = key == "accountandstatementenabled" and same(value) == "true"
                if p["exists"] and not p["docs_enabled"] and on:
                    out["statement"][created] += 1
                if p["exists"] and p["docs_enabled"] and (on or p["import_enabled"]):
                    out["docs"][who + (month(p["docs_enabled_at"]),)] += 1
                ended = (not p["import_enabled"] and p["subscription_type"] == 1 and p["trial_end_at"] is not None
                         and p["trial_end_at"] < self.as_of)
                if (key in ("accountandstatementenabled", "iubillingtype", "iubillingtypevalue")
                        and not p["invoice_download"] and (ended or on)):
                    out["billable"][created] += 1
        return {m: +c for m, c in out.items()}

    def counts(self, firm: bool = False) -> dict[str, dict[tuple, int | None]]:
        """Each category by cohort and month, with the other two taken off billable; by accountant too if ``firm``."""
        out = {}
        for name, rows in self.counted().items():
            out[name] = Counter()
            for (accountant, _, cohort, when), n in rows.items():
                out[name][(accountant, cohort, when) if firm else (cohort, when)] += n
        less = lambda k: None if k not in out["statement"] or k not in out["docs"] else out["statement"][k] + out["docs"][k]
        out["billable"] = {k: None if less(k) is None else n - less(k) for k, n in out["billable"].items()}
        return out

    def months(self, start: str) -> list[str]:
        first, last = (int(t[:4]) * 12 + int(t[5:]) - 1 for t in (start, month(self.as_of)))
        return [f"{m // 12}/{m % 12 + 1:02}" for m in range(first, last + 1)]

    def report(self) -> list[tuple]:
        """A row for every cohort and later month since the first paying accountant."""
        months = self.months(min(month(a["created_at"]) for a in self.paying)) if self.paying else []
        counts = self.counts()
        out = []
        for i, cohort in enumerate(months):
            for age, when in enumerate(months[i:]):
                values = [counts[m].get((cohort, when)) or 0 for m in MEASURES]
                out.append((cohort, when, age, *values, sum(values)))
        return out

    def report_by_accountant(self) -> list[tuple]:
        counts = self.counts(firm=True)
        out = []
        for accountant, cohort in {(a["accountant_id"], month(a["created_at"])) for a in self.paying}:
            for age, when in enumerate(self.months(cohort)):
                values = [counts[m].get((accountant, cohort, when)) or 0 for m in MEASURES]
                out.append((accountant, cohort, when, age, *values, sum(values)))
        return out
