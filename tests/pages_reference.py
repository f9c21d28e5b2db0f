"""Plain-Python statements of the page-body results, used as brute-force references."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

API = ("id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
       "state_province", "postal_code", "longitude", "latitude", "phone", "website_url",
       "street", "country", "state")


class Num(str):
    pass


def load_pages(tables_dir):
    return pq.read_table(f"{tables_dir}/listing_pages.parquet").to_pylist()


def decode(body):
    def bad(name):
        raise ValueError(name)
    return json.loads(body, parse_float=Num, parse_int=Num, parse_constant=bad)


def kind(body):
    if body is None:
        return "null", None
    try:
        d = decode(body)
    except ValueError:
        return "invalid", None
    return ("array" if isinstance(d, list) else "other"), d


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str.__str__(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def counted(pages):
    best = {}
    for p in pages:
        if p["http_status"] == 200 and (p["page"] not in best or p["fetch_id"] > best[p["page"]]["fetch_id"]):
            best[p["page"]] = p
    return best
