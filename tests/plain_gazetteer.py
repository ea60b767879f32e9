"""What the gazetteer jobs return, worked out one property at a time in plain Python."""

from __future__ import annotations

import hashlib
import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from functools import cached_property

import pyarrow.parquet as pq

SPACES = "\x20\xa0              　"
LABELS = {1: "APPROVED", 3: "ALTERNATIVE", 6: "PROVISIONAL", 8: "HISTORICAL"}
SOURCES = ["LPI", "ORGANISATION", "DELIVERY_POINT", "CUSTOM_LEVEL"]
FLOORS = ["BASEMENT", "GROUND", "FIRST", "SECOND", "THIRD", "FOURTH", "FIFTH", "SIXTH"]
SCHEME = "National Gazetteer Classification Scheme"
LARGE_SITE = 100000000042

FACTS = ("postcode", "logical_status", "official_flag", "blpu_state", "postal_address_code", "parent_uprn", "hierarchy_level")
DATES = ("start_date", "end_date", "last_update_date")
STREET = ("street_description", "locality", "town_name")
VARIANT = (
    "uprn", "postcode", "raw_address", "source", "logical_status", "official_flag", "blpu_state",
    "postal_address_code", "parent_uprn", "hierarchy_level", "variant_label", "is_primary",
)
SHOWN = ("uprn", "address_concat", "postcode", "source", "variant_label", "is_primary", "classification_code", "udprn")


def last(value):
    """Ascending, with None after every value."""
    return value is None, value if value is not None else 0


def newest(row):
    """Open or latest-ending rows first, then those updated last."""
    return -(row["end_date"] or date.max).toordinal(), -(row["last_update_date"] or date.min).toordinal()


def joined(*parts):
    return " ".join(str(p) for p in parts if p not in (None, "")).strip(SPACES)


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]].append(r)
    return groups


def part(row, side):
    get = lambda name: row[f"{side}_{name}"]
    number = ""
    if get("start_number") is not None:
        number = f"{get('start_number')}{get('start_suffix') or ''}"
        if get("end_number") is not None:
            number += f"-{get('end_number')}{get('end_suffix') or ''}"
    return joined(get("text"), number)


def floor(level):
    number = level.split(",")[0]
    if re.fullmatch("-?[0-9]+", number) and -1 <= int(number) <= 6:
        return FLOORS[int(number) + 1]
    return None


def key_text(text):
    return re.sub("[ \t\n\f\r]+", " ", text.replace("'", ""), count=1)


class Gazetteer:
    """The expected rows of each job over a folder of record tables: columns and dicts."""

    def __init__(self, folder):
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.lpi, self.blpu, self.streets, self.points, self.organisations, self.classes = map(
            read, ("lpi", "blpu", "street_descriptor", "delivery_point", "organisation", "classification")
        )

    # Streets

    @cached_property
    def streets_by_language(self):
        order = lambda r: (*newest(r), *[last(r[c]) for c in STREET])
        return {k: min(rows, key=order) for k, rows in grouped(self.streets, "usrn", "language").items()}

    @cached_property
    def streets_by_number(self):
        order = lambda r: (*newest(r), r["language"] != "ENG", last(r["language"]), *[last(r[c]) for c in STREET])
        return {k: min(rows, key=order) for k, rows in grouped(self.streets, "usrn").items()}

    def street_of(self, row):
        known = row["usrn"] is not None
        own = self.streets_by_language.get((row["usrn"], row["language"]), {}) if known and row["language"] is not None else {}
        other = self.streets_by_number.get(row["usrn"], {}) if known else {}
        return [own.get(c) if own.get(c) is not None else other.get(c) for c in STREET]

    # Addresses

    @cached_property
    def children(self):
        return Counter(r["parent_uprn"] for r in self.blpu if r["parent_uprn"] is not None)

    def level_of(self, row):
        return "C" if row["parent_uprn"] is not None else "P" if row["uprn"] in self.children else "S"

    @cached_property
    def eligible(self):
        properties = grouped([b for b in self.blpu if b["addressbase_postal"] != "N" and b["uprn"] is not None], "uprn")
        return [(a, b) for a in self.lpi if a["logical_status"] in LABELS for b in properties.get(a["uprn"], ())]

    @cached_property
    def base(self):
        rows = []
        for a, b in self.eligible:
            street = self.street_of(a)
            rows.append(a | {
                "postcode": b["postcode_locator"], "blpu_state": b["blpu_state"], "parent_uprn": b["parent_uprn"],
                "postal_address_code": b["addressbase_postal"], "hierarchy_level": self.level_of(b),
                **dict(zip(("street_description", "locality_name", "town_name"), street, strict=True)),
                "base_address": joined(joined(part(a, "sao"), part(a, "pao")), *street),
                "status_rank": list(LABELS).index(a["logical_status"]),
            })
        return rows

    @cached_property
    def distinct(self):
        columns = ("uprn", "base_address", *FACTS, *DATES, "status_rank")
        return [dict(zip(columns, r, strict=True)) for r in {tuple(a[c] for c in columns) for a in self.base if a["base_address"]}]

    @staticmethod
    def preferred(a):
        return a["status_rank"], newest(a)[1], a["base_address"], last(a["official_flag"])

    @cached_property
    def best_current(self):
        current = grouped([a for a in self.distinct if a["logical_status"] != 8], "uprn")
        tie = lambda a: tuple(last(a[c]) for c in ("postcode", "blpu_state", "postal_address_code", "parent_uprn", "hierarchy_level"))
        return {u: min(rows, key=lambda a: (*self.preferred(a), *tie(a))) for u, rows in current.items()}

    # Variants

    @cached_property
    def names(self):
        rows = []
        for o in self.organisations:
            trading, legal = ((o[c] or "").strip(SPACES) for c in ("organisation", "legal_name"))
            for kind, name in (("ORGANISATION", trading), ("LEGAL_NAME", legal if legal != trading else "")):
                if name:
                    rows.append(o | {"name_source": kind, "name_value": name})
        return rows

    def variant(self, source, label, text, facts, primary=False):
        return dict.fromkeys(VARIANT) | {k: facts[k] for k in ("uprn", *FACTS) if k in facts} | {
            "source": source, "variant_label": label, "raw_address": text, "is_primary": primary,
        }

    @cached_property
    def official(self):
        return [self.variant("LPI", LABELS[a["logical_status"]], a["base_address"], a, a["logical_status"] == 1) for a in self.distinct]

    def named(self, when, name, address):
        label = f"BUSINESS_{when}" + ("_LEGAL" if name["name_source"] == "LEGAL_NAME" else "")
        return self.variant("ORGANISATION", label, f"{name['name_value']} {address['base_address']}".strip(SPACES), address)

    @cached_property
    def open_business(self):
        return [self.named("CURRENT", n, self.best_current[n["uprn"]]) for n in self.names if n["end_date"] is None and n["uprn"] in self.best_current]

    @cached_property
    def ended_business(self):
        homes, chosen, rows = grouped(self.distinct, "uprn"), {}, []
        for n in self.names:
            if n["end_date"] is None or n["uprn"] not in homes:
                continue
            period = n["uprn"], n["start_date"], n["end_date"]
            if period not in chosen:
                fits = lambda a: (a["start_date"] is None or n["end_date"] >= a["start_date"]) and (
                    a["end_date"] is None or (n["start_date"] is not None and n["start_date"] <= a["end_date"])
                )
                chosen[period] = min(homes[n["uprn"]], key=lambda a: (not fits(a), *self.preferred(a)))
            rows.append(self.named("HISTORICAL", n, chosen[period]))
        return rows

    def point_line(self, p):
        house = ("department_name", "organisation_name", "sub_building_name", "building_name", "building_number")
        place = ("dependent_thoroughfare", "thoroughfare", "double_dependent_locality", "dependent_locality", "post_town")
        return joined(" ".join(str(p[c]) for c in house if p[c] is not None).strip(SPACES), *[p[c] for c in place])

    @cached_property
    def postal(self):
        lines = [(p, self.point_line(p)) for p in self.points if p["postcode"] is not None]
        return [self.variant("DELIVERY_POINT", "DELIVERY", t, {"uprn": p["uprn"], "postcode": p["postcode"]}) for p, t in lines if t]

    @cached_property
    def floors(self):
        levelled = [(a, floor(a["level"])) for a in self.base if a["level"] is not None and a["base_address"]]
        return [
            self.variant("CUSTOM_LEVEL", "CUSTOM_LEVEL", f"{w} {a['base_address']}".strip(SPACES), {"uprn": a["uprn"], "postcode": a["postcode"]})
            for a, w in levelled if w
        ]

    @cached_property
    def variants(self):
        return self.official + self.open_business + self.ended_business + self.postal + self.floors

    # The flat table

    @cached_property
    def deduped(self):
        status = lambda v: list(LABELS).index(v["logical_status"]) if v["logical_status"] in LABELS else 9
        order = lambda v: (not v["is_primary"], status(v), SOURCES.index(v["source"]), v["variant_label"], last(v["postcode"]))
        texts = defaultdict(list)
        for v in self.variants:
            if v["uprn"] is not None:
                texts[v["uprn"], key_text(v["raw_address"])].append(v)
        return [min(rows, key=order) | {"address_concat": text} for (_, text), rows in texts.items()]

    @cached_property
    def elected(self):
        rows = []
        for own in grouped(self.deduped, "uprn").values():
            if not any(v["is_primary"] for v in own):
                first = min(own, key=lambda v: (SOURCES.index(v["source"]), v["variant_label"], v["address_concat"]))
                own = [v | {"is_primary": v is first} for v in own]
            rows += own
        return rows

    @cached_property
    def codes(self):
        order = lambda r: (r["class_scheme"] != SCHEME, *newest(r), last(r["classification_code"]), last(r["class_scheme"]))
        return {u: min(rows, key=order) for u, rows in grouped(self.classes, "uprn").items()}

    @cached_property
    def post_ids(self):
        points = [p for p in self.points if p["udprn"] is not None and p["uprn"] is not None]
        return {u: min(rows, key=lambda p: (*newest(p), p["udprn"])) for u, rows in grouped(points, "uprn").items()}

    @cached_property
    def flat(self):
        code = lambda u: self.codes.get(u, {}).get("classification_code")
        return [v | {"classification_code": code(v["uprn"]), "udprn": self.post_ids.get(v["uprn"], {}).get("udprn")} for v in self.elected]

    @cached_property
    def sizes(self):
        return Counter(v["uprn"] for v in self.flat)

    @cached_property
    def largest(self):
        return sorted(self.sizes.items(), key=lambda s: (-s[1], s[0]))[:100]

    def drawn(self, uprns):
        return min(uprns, key=lambda u: hashlib.md5(f"0:{u}".encode()).hexdigest())

    def shown(self, uprn, **more):
        return [v | more for v in self.flat if v["uprn"] == uprn]

    # Results by job

    def expected(self, job, columns):
        """The rows of a job, as tuples of its columns."""
        rows = getattr(self, f"rows_of_{job}")()
        return Counter(tuple(r[c] for c in columns) for r in rows)

    def unique(self, rows, *columns):
        return [dict(zip(columns, r, strict=True)) for r in {tuple(r[c] for c in columns) for r in rows}]

    def rows_of_address_components(self):
        parts = [a | {"sao_part": part(a, "sao"), "pao_part": part(a, "pao")} for a in self.lpi]
        parts = [a | {"base_parts": f"{a['sao_part']} {a['pao_part']}".strip(SPACES)} for a in parts]
        return self.unique(parts, "lpi_key", "sao_part", "pao_part", "base_parts")

    def rows_of_eligible_addresses(self):
        return [a | {"addressbase_postal": b["addressbase_postal"]} for a, b in self.eligible]

    def rows_of_street_fallback(self):
        keys = self.unique(self.lpi, "lpi_key", "usrn", "language")
        return [k | dict(zip(STREET, self.street_of(k), strict=True)) for k in keys]

    def rows_of_street_keys(self):
        return self.unique([a for a in self.lpi if a["usrn"] is not None], "usrn", "language")

    def rows_of_referenced_streets(self):
        pairs = {(a["usrn"], a["language"]) for a in self.lpi if a["usrn"] is not None}
        used = {usrn for usrn, _ in pairs}
        return [s | {"pair_referenced": s["language"] is not None and (s["usrn"], s["language"]) in pairs} for s in self.streets if s["usrn"] in used]

    def rows_of_parent_keys(self):
        return [{"parent_uprn": u, "children": n} for u, n in self.children.items()]

    def rows_of_floor_level(self):
        return [a | {"level_word": floor(a["level"])} for a in self.base if a["level"] is not None and a["base_address"]]

    def rows_of_delivery_address(self):
        return [p | {"raw_address": self.point_line(p)} for p in self.points]

    def rows_of_normalize_address(self):
        return [{"raw_address": t, "address_concat": key_text(t)} for t in {v["raw_address"] for v in self.variants}]

    def rows_of_flatfile_statistics(self):
        sizes, total = list(self.sizes.values()), len(self.flat)
        return [{
            "total_uprns": len(sizes), "total_variants": total, "mean_variants": int(Fraction(total * 100, len(sizes)) + Fraction(1, 2)) / 100,
            "median_variants": float(statistics.median(sizes)), "min_variants": min(sizes), "max_variants": max(sizes),
        }]

    def rows_of_variant_uplift(self):
        n, total = len(self.sizes), len(self.flat)
        return [{"uprns": n, "rows": total, "uplift_percent": (total - n) / n * 100.0}]

    def rows_of_uprn_conservation(self):
        homes = {a["uprn"] for a in self.distinct}
        assert homes <= set(self.sizes)
        return [{"uprn": u, "status": "ADDED"} for u in set(self.sizes) - homes]

    def rows_of_random_large_uprn(self):
        uprn = self.drawn([u for u, _ in self.largest])
        return self.shown(uprn, variant_count=self.sizes[uprn])

    rows_of_best_street_by_language = lambda self: self.streets_by_language.values()
    rows_of_best_street_any = lambda self: self.streets_by_number.values()
    rows_of_address_base = lambda self: self.base
    rows_of_distinct_addresses = lambda self: self.distinct
    rows_of_best_current_address = lambda self: self.best_current.values()
    rows_of_hierarchy_levels = lambda self: [b | {"hierarchy_level": self.level_of(b)} for b in self.blpu]
    rows_of_best_delivery_point = lambda self: self.post_ids.values()
    rows_of_best_classification = lambda self: self.codes.values()
    rows_of_business_names = lambda self: self.names
    rows_of_lpi_variants = lambda self: self.official
    rows_of_business_current_variants = lambda self: self.open_business
    rows_of_business_historical_variants = lambda self: self.ended_business
    rows_of_business_variants = lambda self: self.open_business + self.ended_business
    rows_of_delivery_variants = lambda self: self.postal
    rows_of_level_variants = lambda self: self.floors
    rows_of_all_variants = lambda self: self.variants
    rows_of_dedupe_variants = lambda self: self.deduped
    rows_of_elect_primary = lambda self: self.elected
    rows_of_address_flatfile = rows_of_sorted_flatfile = lambda self: self.flat
    rows_of_uprn_variants = lambda self: self.shown(LARGE_SITE)
    rows_of_random_uprn = lambda self: self.shown(self.drawn(self.sizes))
    rows_of_top_uprns = lambda self: [{"uprn": u, "variant_count": n} for u, n in self.largest]
