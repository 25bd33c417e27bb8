"""Small random tables sampled from edge-case values, so that keys collide and edge cases combine.

All sites, tools and text are fictional, and the malformed bodies are intentional.
"""

import math
import random
from hashlib import sha256
from pathlib import Path

from storescan.sources import schemas
from storescan.sources.layout import Layout
from tests.building import (
    PLATFORM_HEADER,
    days_ago,
    hours_ago,
    make_page,
    write_parquet,
)

_BASE_DOMAINS = [f"shop{number}.example" for number in range(14)] + [
    "лавка.example",
    "café.test",
]
_STORE_IDS = [sha256(name.encode()).hexdigest() for name in _BASE_DOMAINS] + [
    "",
    "not-a-hash",
]
_DOMAIN_TEMPLATES = ["{}"] * 6 + [
    "www.{}",
    "WWW.{}",
    "www.www.{}",
    "{}.",
    " {}",
    "{}:80",
]
_DOMAINS = [
    template.format(name) for name in _BASE_DOMAINS for template in _DOMAIN_TEMPLATES
] + [
    *map(str.upper, _BASE_DOMAINS),
    *["a.myvendrel.example", "B.MYVENDREL.EXAMPLE", ""] * 3,
]
_URL_TEMPLATES = ["https://{}/p"] * 4 + [
    "HTTP://{}",
    "{}?q=a/b",
    "//{}/",
    "\u2003{}#x\n",
    "x://u@{}",
]
_URLS = [template.format(domain) for domain in _DOMAINS for template in _URL_TEMPLATES]
_CRAWLS = ["CC-MAIN-2025-05", "CC-MAIN-2025-13"] * 4 + [
    "CC-MAIN-2025-9",
    "CC-MAIN-2031",
    "other",
]
_FILES = [f"crawl-data/part {number}.wat.gz" for number in range(9)]
_APPS = ["postwren", "deskmarten", "refillox", "Postwren"]
_TEXTS = [
    "Leather WALLET",
    "wallets, leather",
    "leather_wallet²",
    "wallet—leather wallet",
    "",
    "ñ",
]
_BIT_FLIP_MASKS = [0, 0x1, 0x3F, 0x7F, 0xFFF, 0x3FFFF, 0x1 << 48, 0xFF00FF00]
_HASHES = [
    f"{base ^ mask:016x}"
    for base in (0xAB, 0xFFFF00001111AAAA)
    for mask in _BIT_FLIP_MASKS
]

_VALUES_BY_TYPE = {
    "string": ["a", "b", "B", "", "\U0001f600", "\uff5e"],
    "long": [-1, 0, 0, 1, 2, 3, 50],
    "double": [-10.5, -10.0, 0.0, 5.0, 10.0, 10.25, 99.0, math.nan],
    "boolean": [True, True, False],
    "date": [days_ago(days) for days in (-1, 0, 0, 7, 8, 30, 31, 400)],
    "timestamp": [
        hours_ago(hours) for hours in (-2, 0, 0.5, 47, 47.5, 191, 743, 744, 4000)
    ],
    "array": [[], [None], ["UK", None], ["uk", "Wallet"], ["wallet", "United Kingdom"]],
}
_VALUES_BY_COLUMN = {
    "store_id": _STORE_IDS,
    "domain": _DOMAINS,
    "crawl_id": _CRAWLS,
    "source_crawl": _CRAWLS,
    "line": [
        template.format(path)
        for path in _FILES[1:]
        for template in ("{}", "{}", "\t{} \r", "\xa0")
    ],
    "file_path": _FILES[:-1],
    "rec_type": ["metadata"] * 8 + ["Metadata", "warcinfo"],
    "target_uri": _URLS,
    "final_url": _URLS,
    "confidence": [1.0, 1.0, 0.9, 0.8999999999999999, math.nan],
    "discovery_method": [
        "header",
        "script_src",
        "meta_tag",
        "platform_link",
        "inline_js",
    ],
    "status": ["pending", "processing", "completed", "failed", "PENDING"],
    "snapshot_type": ["new_store", "daily"],
    "http_status": [199, 200, 200, 299, 300, 404, 503],
    "detection_type": ["app", "app", "pixel", "technology", "APP"],
    "entity_id": [f"tool{number}" for number in range(6)],
    "entity_name": _APPS,
    "entity_category": [
        "email",
        "Email",
        "sms",
        "bnpl",
        "advertising",
        "analytics",
        "heatmap",
    ],
    "entity_identifier": ["", *map(str, range(25))],
    "detection_method": ["script_src", *["cookie"] * 9],
    "detection_pattern": [
        "",
        "J",
        "(.*)",
        "TOOLS.example/é",
        "cdn.vendrel.example/app.js?long",
    ],
    "product_id": [f"product{number}" for number in range(7)],
    "title": _TEXTS,
    "description_text": _TEXTS,
    "product_type": ["Bags > Wallets", " bags > wallets ", "Home", "\thome", " "],
    "phash": [
        *_HASHES,
        _HASHES[-1].upper(),
        _HASHES[0][:-1],
        _HASHES[0] + "\n",
        "not hex",
        "",
    ],
    "change_type": [
        "tool_added",
        "tool_removed",
        "price_change",
        "price_change",
        "PRICE_CHANGE",
    ],
}
_TABLE_SIZE_FACTORS = [
    (schemas.CRAWL_MANIFEST, 3),
    (schemas.RECORDS, 40),
    (schemas.STAGING, 12),
    (schemas.STORES, 3),
    (schemas.QUEUE, 3),
    (schemas.SNAPSHOTS, 5),
    (schemas.DETECTIONS, 50),
    (schemas.PRODUCTS, 60),
    (schemas.IMAGES, 30),
    (schemas.CHANGES, 8),
    (schemas.FETCH_STATE, 4),
    (schemas.WATCHED_STORES, 1),
]

_TAG_VALUES = [
    *(
        "/app.js",
        "//CDN.Vendrel.Example/a.js",
        "/vendrelcloud/j",
        "https://tools.example/É(.*)",
    ),
    *(
        "content='Vendrel\"",
        "Vendrel",
        "https://a-1.myvendrel.example/",
        "//.myvendrel.example",
    ),
    *("", "", None, None, 7, True, ["vendrelcdn"], {"url": "vendrelcdn"}),
    *(f"https://{name}/" for name in _BASE_DOMAINS),
]
_HEADERS = [
    PLATFORM_HEADER,
    [["Vary", "x-vendrel-STAGE"]],
    "x-vendrel-stage",
    None,
    *[{"Server": "a"}] * 8,
]
_BODY_MUTATIONS = [
    *[lambda body: body] * 14,
    lambda body: f"\u2003\r\n{body}\x0b",
    lambda body: body.replace("e", "\\u0065")
    .replace("tru\\u0065", "true")
    .replace("/", "\\/"),
    lambda body: body[:-1],
    lambda body: body + "}",
    lambda body: f"{body},{body}",
    lambda body: f"[{body}]",
    lambda body: body.replace('"', "'"),
    lambda body: f"{body}\r\n\r\nWARC/1.0\r\n\ufffd",
    lambda body: "",
]


def _generate_body(rng: random.Random) -> str:
    def generate_tag() -> object:
        attributes = rng.sample(["url", "src", "href", "content", "URL"], 3)
        return rng.choice(
            [{name: rng.choice(_TAG_VALUES) for name in attributes}] * 6 + [None, "a"]
        )

    def generate_tag_lists() -> dict:
        variants = [
            [],
            None,
            3,
            "vendrelcdn",
            generate_tag(),
            [generate_tag()],
            [generate_tag(), generate_tag(), generate_tag()],
        ]
        return {name: rng.choice(variants) for name in ("Scripts", "Metas", "Links")}

    extra_fields = rng.choice(
        [{"Title": "Vendrel shop"}] * 6 + [{"A": [{"vendrel.SHOP": 1}]}]
    )
    head = rng.choice(
        [generate_tag_lists() | extra_fields] * 6
        + [None, "Vendrel.shop", ["Vendrel.shop"]]
    )
    url = rng.choice([rng.choice(_URLS)] * 12 + [None, 12.345, ["shop1.example"]])
    return rng.choice(_BODY_MUTATIONS)(
        make_page(url, rng.choice(_HEADERS), {"Head": head, **generate_tag_lists()})
    )


def _rows(layout: Layout, count: int, rng: random.Random) -> list[dict]:
    def generate_value(column, row_index: int) -> object:
        if column.nullable and rng.random() < 0.15:
            return None
        if column.name in ("line_no", "record_no"):
            return row_index * 40_000 - 100_000
        if column.name == "body":
            return _generate_body(rng)
        return rng.choice(
            _VALUES_BY_COLUMN.get(column.name)
            or _VALUES_BY_TYPE[column.dataType.typeName()]
        )

    rows = [
        {column.name: generate_value(column, i) for column in layout.schema}
        for i in range(count)
    ]
    if layout not in (schemas.CRAWL_MANIFEST, schemas.RECORDS):
        rows += rng.sample(rows, count // 5)
    rng.shuffle(rows)
    return rows


def write_tables(directory: Path, size: int = 10, seed: int = 1) -> str:
    """Write all twelve input tables; a `size` of 0 leaves them empty."""
    rng = random.Random(seed)
    for layout, size_factor in _TABLE_SIZE_FACTORS:
        write_parquet(
            directory / f"{layout.name}.parquet",
            layout,
            _rows(layout, size_factor * size, rng),
        )
    return str(directory)
