"""The page and sheet rules worked out row by row in plain Python, as a check on the jobs."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from html.parser import HTMLParser

from homeledger.schemas import CARD_KEY, MASTER_TYPES, PAGE_TEXTS_SCHEMA, RECORD_FIELDS
from tests.support.frames import read_rows

LATENESS_THRESHOLD = timedelta(seconds=600)
VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}
# Each wording of the furnishing that has a standard label.
FURNISHING_LABELS = {
    "yes": "Furnished",
    "furnish": "Furnished",
    "full": "Fully Furnished",
    "fully": "Fully Furnished",
    "full furnish": "Fully Furnished",
    "full furnished": "Fully Furnished",
    "no": "Unfurnished",
    "no furnish": "Unfurnished",
    "un-furnish": "Unfurnished",
    "semi": "Semi Furnished",
    "semi furnish": "Semi Furnished",
    "semi-furnished": "Semi Furnished",
    "semi frunished": "Semi Furnished",
}

FETCH_COLUMNS = ["capture_id", "run_id", "url", "currency", "attempt", "final_url"]
SCRAPE_QUERIES = [
    "union_categories",
    "scrape_villas_for_sale",
    "scrape_villas_for_rent",
    "scrape_land",
]
# The columns that each query must have. The rows worked out below carry more.
COLUMNS_BY_QUERY = {
    "last_page_numbers": "run_id start_ord start_url last_page".split(),
    "page_frontier": "run_id start_ord page_no url".split(),
    "listing_links": [*CARD_KEY, "url", "category"],
    "run_gaps": "run_id start_ord page_no url gap".split(),
    "last_page_losses": [*CARD_KEY, "url"],
    "resume_crawl": "run_id kind url next_attempt".split(),
    "page_layouts": (
        "run_id layout n_pages share example_capture_id first_run_id has_required".split()
    ),
    "ingest_captures": "run_id status n_captures n_urls html_bytes n_late".split(),
    "compact_page_store": "capture_id run_id url kept_as html_bytes".split(),
    "import_sheet": ["row_no", *MASTER_TYPES, "bad_cells"],
    "export_view": list(MASTER_TYPES),
    **dict.fromkeys(
        ["extract_fragments", "stream_extract_fragments"],
        FETCH_COLUMNS + PAGE_TEXTS_SCHEMA.names,
    ),
    **dict.fromkeys(SCRAPE_QUERIES, CARD_KEY + RECORD_FIELDS),
    **dict.fromkeys(
        ["refresh_master", "rebuild_master", "refresh_incremental"], [*MASTER_TYPES]
    ),
    **dict.fromkeys(["refresh_sheet", "export_sheet"], ["row_no", *MASTER_TYPES]),
}


class Node:
    """An element, or without a name a text or comment."""

    def __init__(self, name=None, attributes=(), source="", own_text=""):
        self.name = name
        self.attributes = dict(attributes)
        self.children = []
        self.source, self.own_text = source, own_text
        self.classes = set((self.attributes.get("class") or "").split())

    def descendants(self) -> list["Node"]:
        return [
            node for child in self.children for node in (child, *child.descendants())
        ]

    def select(self, *classes: str, name: str | None = None) -> list["Node"]:
        found = [
            node for node in self.descendants() if node.classes.issuperset(classes)
        ]
        return [node for node in found if name in (None, node.name)]

    def by_id(self, value: str) -> "Node | None":
        return next(
            (n for n in self.descendants() if n.attributes.get("id") == value), None
        )

    def text(self) -> str:
        return self.own_text + "".join(child.text() for child in self.children)

    def markup(self) -> str:
        return "|".join([self.source, *(child.markup() for child in self.children)])


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, attrs, self.get_starttag_text()))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.name == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        text = data
        if self.path[-1].name in ("script", "style"):
            text = ""
        elif re.fullmatch(r"[ \t\n\r\f]+", data):
            text = "\n" if "\n" in data else " "
        self.path[-1].children.append(Node(source=data, own_text=text))

    def handle_comment(self, data):
        self.path[-1].children.append(Node(source=data))


def parse_html(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def extract_detail_texts(html: str) -> dict:
    root = parse_html(html)

    def stripped(nodes):
        return [node.text().strip() for node in nodes]

    def paragraphs(*classes):
        return [item for box in root.select(*classes) for item in box.select(name="p")]

    return {
        "title": [*stripped(root.select("name")), None][0],
        "code": [*stripped(root.select("code")), None][0],
        "price_text": [*stripped(root.select("regular-price")), None][0],
        "facts": stripped(root.select("colswidth20")),
        "desc_items": stripped(paragraphs("property-description-row", "flexbox")),
        "room_nodes": stripped(
            node for box in root.select("available") for node in box.children
        ),
        "facilities": [
            p.text() for p in paragraphs("flexbox-wrap") if "available" in p.markup()
        ],
    }


def extract_index_texts(html: str) -> dict:
    root = parse_html(html)
    pagination = root.by_id("pagination")
    box = root.by_id("box")
    items = pagination.select("page-item", name="li") if pagination else []
    cards = box.select("box", "property-item") if box else []
    hrefs = [
        [*card.select(name="a"), Node()][0].attributes.get("href") for card in cards
    ]
    return {
        "last_page_label": items[-2].text().strip() if items[1:] else None,
        "hrefs": hrefs if box else None,
    }


def parse_or_default(read, fallback=None):
    try:
        return read()
    except (ValueError, IndexError, TypeError, AttributeError):
        return fallback


def whole(text: str, bits: int = 32) -> int:
    limit = 2 ** (bits - 1)
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -limit <= int(text) < limit:
        raise ValueError(text)
    return int(text)


def number(text: str) -> float:
    if not re.fullmatch(r"[0-9eE.+-]+", text) or math.isinf(float(text)):
        raise ValueError(text)
    return float(text)


def parse_price(text: str | None, category: str) -> tuple[int, str]:
    def read():
        lines = text.split("\n")
        if category == "sale":
            digits, period = text, "one time"
        elif category == "rent":
            digits = text.split("/")[0]
            period = lines[:2][-1].split("/")[1].strip()
        else:
            digits, period = [*lines[0].split("/"), "one time"][:2]
        return whole(re.sub(r"[^0-9.]", "", digits), 64), period

    return parse_or_default(read, (0, "on request"))


def parse(usd: dict, idr: dict, category: str) -> dict:
    """The record of a pair of pages. Raises if a required field is missing."""

    def value(item: int) -> str:
        return idr["desc_items"][item].split("\n")[1].strip()

    status = idr["facts"][1].split("\n")
    tenure = status[2].split(" ")[0] + "hold"
    years = (
        whole(status[3].split("/ ")[1].split(" y")[0].strip())
        if tenure == "leasehold"
        else 0
    )
    place = idr["facts"][0].split("\n")[-1]
    prices = [usd["price_text"], idr["price_text"]]
    if None in [idr["title"], idr["code"], *(prices if category != "sale" else [])]:
        raise ValueError("a required element is missing")
    row = {
        "title": idr["title"],
        "code": idr["code"],
        "listed": "Listed" if idr["final_url"] == idr["url"] else "Unlisted",
        "location": "Unknown" if "-" in place else place,
        "type_of_sale": tenure,
        "lease_years": years,
        "year_built": "Unknown",
    }
    for currency, text in zip(("usd", "idr"), prices):
        row[f"last_price_{currency}"], row[f"payment_period_{currency}"] = parse_price(
            text, category
        )
    if category == "land":
        row |= {"property_type": "land", "pool": "No", "furnished": "Unfurnished"}
        row |= {"bedrooms": 0, "bathrooms": 0, "building_size_sqm": 0.0}
        return row | {"land_size_are": parse_or_default(lambda: number(value(3)), 0.0)}
    row |= {
        "property_type": "villa",
        "bedrooms": whole(idr["room_nodes"][3].split("\n")[1].strip()),
        "bathrooms": whole(idr["room_nodes"][5]),
        "pool": "yes" if "\npoolPool" in idr["facilities"] else "no",
        "land_size_are": number(value(3)),
    }
    if category == "rent":
        building = parse_or_default(lambda: number(value(4)))
        row |= {"type_of_sale": "Unknown", "lease_years": 0, "furnished": "Unknown"}
        return row | {
            "building_size_sqm": number(value(5)) if building is None else building
        }
    shift = int("Year Built" in idr["desc_items"][5])
    if shift:
        row["year_built"] = idr["desc_items"][5].split(": ")[1]
    wording = parse_or_default(lambda: value(6 + shift), "Unknown")
    capitalised = re.sub("[^ ]+", lambda word: word[0].capitalize(), wording)
    row["furnished"] = FURNISHING_LABELS.get(wording.lower(), capitalised)
    return row | {"building_size_sqm": number(value(5 + shift))}


def merge(master: list[dict], batch: list[dict], run_ts: datetime) -> list[dict]:
    before = {row["code"]: row for row in master}
    after = {code: row | {"listed": "Unlisted"} for code, row in before.items()}
    for record in sorted(
        batch, key=lambda row: [row[name] for name in CARD_KEY], reverse=True
    ):
        row = {name: record[name] for name in RECORD_FIELDS} | {
            "last_scrape_date": run_ts
        }
        for name, fresh in (
            ("first_scrape_date", run_ts),
            ("original_price_usd", row["last_price_usd"]),
            ("original_price_idr", row["last_price_idr"]),
        ):
            known = before.get(row["code"], {}).get(name)
            row[name] = fresh if known is None else known
        after[row["code"]] = row
    return list(after.values())


def as_cells(row: dict) -> dict:
    def cell(value) -> str:
        if isinstance(value, float):
            digits = format(Decimal(repr(value)), "f")
            return digits if "." in digits else f"{digits}.0"
        if isinstance(value, datetime):
            return value.isoformat(" ", "seconds")
        return "Unlisted" if value is None else str(value)

    return {name: cell(row[name]) for name in MASTER_TYPES}


def to_sheet_rows(master: list[dict]) -> list[dict]:
    ordered = sorted(master, key=lambda row: row["code"])
    ordered.sort(key=lambda row: row["first_scrape_date"] or datetime.min, reverse=True)
    return [as_cells(row) | {"row_no": row_no} for row_no, row in enumerate(ordered, 2)]


CELL_PARSERS = {
    "timestamp_ntz": lambda text: datetime.fromisoformat(
        re.fullmatch(r"\d{4}-\d\d-\d\d [012]\d(?<!24):\d\d:\d\d", text, re.ASCII)[0]
    ),
    "bigint": lambda text: whole(text.removesuffix(".0"), 64),
    "int": lambda text: whole(text.removesuffix(".0")),
    "double": number,
}


class ReferenceQueries:
    """For a data folder, one method per query whose result SQL cannot state."""

    def __init__(self, folder: str):
        self._folder = folder
        self._starts = read_rows(folder, "start_urls")
        self._master = read_rows(folder, "listing_master")
        self._manifest = read_rows(folder, "crawl_runs")
        self._times = {row["run_id"]: row["run_ts"] for row in self._manifest}
        self._captures = list(
            {r["capture_id"]: r for r in read_rows(folder, "captures")}.values()
        )
        self._runs = sorted({row["run_id"] for row in self._captures})
        self._fetches = defaultdict(list)
        for row in sorted(
            self._captures, key=lambda row: (row["attempt"], row["capture_id"])
        ):
            self._fetches[row["run_id"], row["url"]].append(row)

    def rows(self, query: str) -> list[dict]:
        return [
            {name: row[name] for name in COLUMNS_BY_QUERY[query]}
            for row in getattr(self, query)()
        ]

    def _pages(self, run_id: int, url: str, currency: str | None) -> list[dict]:
        fetches = self._fetches[run_id, url]
        return [
            row
            for row in fetches
            if row["currency"] == currency and row["html"] is not None
        ]

    def _hrefs(self, run_id: int, url: str) -> list | None:
        found = [
            extract_index_texts(row["html"])["hrefs"]
            for row in self._pages(run_id, url, None)
        ]
        return next((hrefs for hrefs in found if hrefs is not None), None)

    def _pairs(self, run_id: int, url: str) -> list[tuple[dict, dict]]:
        usd, idr = (
            {
                row["attempt"]: row
                for row in reversed(self._pages(run_id, url, currency))
            }
            for currency in ("USD", "IDR")
        )
        return [(usd[n], idr[n]) for n in range(21) if n in usd and n in idr]

    def last_page_numbers(self) -> list[dict]:
        def last_page(run_id: int, url: str) -> int | None:
            pages = self._pages(run_id, url, None)
            labels = [
                extract_index_texts(row["html"])["last_page_label"] for row in pages
            ]
            numbers = [
                parse_or_default(lambda label=label: whole(label)) for label in labels
            ]
            return next((n for n in numbers if n is not None), None)

        return [
            start
            | {"run_id": run_id, "last_page": last_page(run_id, start["start_url"])}
            for run_id in self._runs
            for start in self._starts
        ]

    def page_frontier(self) -> list[dict]:
        return [
            row | {"page_no": page_no, "url": f"{row['start_url']}?page={page_no}"}
            for row in self.last_page_numbers()
            for page_no in range(1, row["last_page"] or 0)
        ]

    def listing_links(self) -> list[dict]:
        marks = {
            "villas-for-sale": "sale",
            "villas-for-rent": "rent",
            "land": "land",
            "": None,
        }
        return [
            page
            | {"link_pos": link_pos, "url": url}
            | {
                "category": next(
                    name for mark, name in marks.items() if mark in page["start_url"]
                )
            }
            for page in self.page_frontier()
            for link_pos, url in enumerate(
                self._hrefs(page["run_id"], page["url"]) or []
            )
            if url is not None
        ]

    def run_gaps(self) -> list[dict]:
        gaps = [
            row | {"page_no": 0, "url": row["start_url"], "gap": "pagination"}
            for row in self.last_page_numbers()
            if row["last_page"] is None
        ]
        for page in self.page_frontier():
            hrefs = self._hrefs(page["run_id"], page["url"])
            if hrefs is None or None in hrefs:
                gaps.append(
                    page | {"gap": "index_page" if hrefs is None else "card_link"}
                )
        return gaps

    def last_page_losses(self) -> list[dict]:
        found = {(link["run_id"], link["url"]) for link in self.listing_links()}
        losses = []
        for row in self.last_page_numbers():
            if (row["last_page"] or 0) >= 1:
                hrefs = self._hrefs(
                    row["run_id"], f"{row['start_url']}?page={row['last_page']}"
                )
                losses += [
                    row
                    | {
                        "url": url,
                        "page_no": row["last_page"],
                        "link_pos": hrefs.index(url),
                    }
                    for url in set(hrefs or []) - {None}
                    if (row["run_id"], url) not in found
                ]
        return losses

    def compact_page_store(self) -> list[dict]:
        def first(run_id: int, url: str, read) -> list[int]:
            pages = self._pages(run_id, url, None)
            values = [
                parse_or_default(lambda row=row: read(extract_index_texts(row["html"])))
                for row in pages
            ]
            return [
                row["capture_id"] for row, own in zip(pages, values) if own is not None
            ][:1]

        pairs = [pair for key in list(self._fetches) for pair in self._pairs(*key)]
        details = {row["capture_id"] for pair in pairs for row in pair}
        starts = []
        indexes = []
        for row in self.last_page_numbers():
            run_id, url = row["run_id"], row["start_url"]
            starts += first(run_id, url, lambda texts: whole(texts["last_page_label"]))
            for page_no in range(1, (row["last_page"] or 0) + 1):
                indexes += first(
                    run_id, f"{url}?page={page_no}", lambda texts: texts["hrefs"]
                )
        stopped = {
            row["capture_id"]
            for row in self._captures
            if row["run_id"] not in self._times
        }
        kept = {
            "detail": details,
            "index": indexes,
            "start": starts,
            "unfinished": stopped,
        }
        reasons = {
            capture_id: reason for reason, ids in kept.items() for capture_id in ids
        }
        return [
            row | {"kept_as": reason, "html_bytes": len((row["html"] or "").encode())}
            for row in self._captures
            if (reason := reasons.get(row["capture_id"]))
        ]

    def resume_crawl(self) -> list[dict]:
        kinds = {"pagination": "start", "index_page": "index"}
        gaps = [gap for gap in self.run_gaps() if gap["gap"] in kinds]
        wanted = {(gap["run_id"], kinds[gap["gap"]], gap["url"]) for gap in gaps}
        wanted |= {
            (link["run_id"], "detail", link["url"])
            for link in self.listing_links()
            if link["category"] and not self._pairs(link["run_id"], link["url"])
        }
        rows = []
        for run_id, kind, url in wanted:
            tried = {row["attempt"] for row in self._fetches[run_id, url]} & set(
                range(21)
            )
            if run_id not in self._times and 20 not in tried:
                following = max(tried, default=-1) + 1
                rows.append(
                    {
                        "run_id": run_id,
                        "kind": kind,
                        "url": url,
                        "next_attempt": following,
                    }
                )
        return rows

    @cached_property
    def _fragments(self) -> dict[int, dict]:
        return {
            row["capture_id"]: row | extract_detail_texts(row["html"])
            for row in self._captures
            if row["currency"] in ("USD", "IDR") and row["html"] is not None
        }

    def extract_fragments(self) -> list[dict]:
        return list(self._fragments.values())

    stream_extract_fragments = extract_fragments

    def page_layouts(self) -> list[dict]:
        groups = defaultdict(list)
        for row in self._fragments.values():
            if row["currency"] == "IDR":
                nodes = parse_html(row["html"]).descendants()
                tokens = {token for node in nodes for token in node.classes}
                groups[row["run_id"], frozenset(tokens)].append(row["capture_id"])
        return [
            {
                "run_id": run_id,
                "layout": " ".join(sorted(tokens)),
                "n_pages": len(ids),
                "share": len(ids)
                / sum(len(v) for (run, _), v in groups.items() if run == run_id),
                "example_capture_id": min(ids),
                "first_run_id": min(run for run, other in groups if other == tokens),
                "has_required": tokens >= {"name", "code", "colswidth20"},
            }
            for (run_id, tokens), ids in groups.items()
        ]

    def ingest_captures(self) -> list[dict]:
        groups = defaultdict(list)
        for row in self._captures:
            statuses = {
                "bad_url": not row["url"].startswith(("http://", "https://")),
                "bad_currency": row["currency"] not in (None, "USD", "IDR"),
                "bad_attempt": row["attempt"] not in range(21),
                "no_page": not row["html"],
                "index": row["currency"] is None,
                "detail": True,
            }
            groups[row["run_id"], next(filter(statuses.get, statuses))].append(row)
        return [
            {
                "run_id": run_id,
                "status": status,
                "n_captures": len(rows),
                "n_urls": len({row["url"] for row in rows}),
                "html_bytes": sum(len((row["html"] or "").encode()) for row in rows),
                "n_late": sum(
                    row["stored_at"] - row["fetched_at"] > LATENESS_THRESHOLD
                    for row in rows
                ),
            }
            for (run_id, status), rows in groups.items()
        ]

    @cached_property
    def _records(self) -> list[dict]:
        records = []
        for link in (link for link in self.listing_links() if link["category"]):
            for pair in self._pairs(link["run_id"], link["url"]):
                views = [
                    *(self._fragments[row["capture_id"]] for row in pair),
                    link["category"],
                ]
                if fields := parse_or_default(lambda views=views: parse(*views)):
                    records.append(link | fields)
                    break
        return records

    def union_categories(self) -> list[dict]:
        return self._records

    def scrape_villas_for_sale(self) -> list[dict]:
        return [row for row in self._records if row["category"] == "sale"]

    def scrape_villas_for_rent(self) -> list[dict]:
        return [row for row in self._records if row["category"] == "rent"]

    def scrape_land(self) -> list[dict]:
        return [row for row in self._records if row["category"] == "land"]

    def _merge_runs(self, master: list[dict], run_ids: list[int]) -> list[dict]:
        incomplete = {gap["run_id"] for gap in self.run_gaps()}
        highest = -math.inf
        for run_id in run_ids:
            batch = [row for row in self._records if row["run_id"] == run_id]
            if batch and run_id not in incomplete and run_id > highest:
                master = merge(master, batch, self._times[run_id])
                highest = run_id
        return master

    def _finished(self) -> list[int]:
        return [run_id for run_id in self._runs if run_id in self._times]

    def refresh_master(self) -> list[dict]:
        return self._merge_runs(self._master, self._finished()[-1:])

    def rebuild_master(self) -> list[dict]:
        return self._merge_runs([], self._finished())

    def refresh_incremental(self) -> list[dict]:
        arrivals = sorted(
            (row["announced_at"], row["run_id"]) for row in self._manifest
        )
        return self._merge_runs(self._master, [run_id for _, run_id in arrivals])

    def refresh_sheet(self) -> list[dict]:
        return to_sheet_rows(
            self._merge_runs(self.import_sheet(), self._finished()[-1:])
        )

    def export_sheet(self) -> list[dict]:
        return to_sheet_rows(self._master)

    export_view = export_sheet

    def import_sheet(self) -> list[dict]:
        imported = {}
        for cells in sorted(
            read_rows(self._folder, "sheet_rows"), key=lambda row: row["row_no"]
        ):
            if cells["code"] is None or (cells["title"], cells["code"]) == (
                "Title",
                "Code",
            ):
                continue
            row = cells | {"bad_cells": 0}
            for name, kind in MASTER_TYPES.items():
                if read := CELL_PARSERS.get(kind.simpleString()):
                    row[name] = parse_or_default(
                        lambda read=read, cell=cells[name]: read(cell.strip(" "))
                    )
                    filled = cells[name] not in (None, "", "Unlisted")
                    row["bad_cells"] += filled and row[name] is None
            imported.setdefault(row["code"], row)
        return list(imported.values())
