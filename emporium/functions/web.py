"""Expressions over web request fields: addresses, paths, referers, agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A dotted IPv4 address: four decimal parts of one to three digits.
_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def ipv4_number(ip) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; null unless every part is 0-255."""
    ip = _col(ip)
    parts = [F.regexp_extract(ip, _IPV4, i).cast("long") for i in range(1, 5)]
    valid = ip.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(valid, number)


def url_path(path) -> Column:
    """The path up to, not including, the first '?' (byte for byte, undecoded)."""
    return F.substring_index(_col(path), "?", 1)


def route(path) -> Column:
    """Route template of a request path.

    Query strings are cut, runs of three or more digits become ``{id}``, and
    anything under ``/static/`` collapses to ``/static/*``.
    """
    p = url_path(path)
    return F.when(p.startswith("/static/"), F.lit("/static/*")).otherwise(
        F.regexp_replace(p, r"[0-9]{3,}", "{id}"))


def referer_domain(referer) -> Column:
    """Lower-cased host between '://' and the next '/', '?', ':' or the end; null without '://'."""
    r = _col(referer)
    host = F.regexp_extract(r, r"://([^/?:]*)", 1)
    return F.when(r.contains("://"), F.lower(host))


def client_type(user_agent) -> Column:
    """bot, app, mobile or desktop, first matching rule wins."""
    ua = _col(user_agent)
    return (F.when(ua.rlike(r"(?i)(bot|spider|crawl|fetch)"), "bot")
            .when(ua.startswith("ShopApp/"), "app")
            .when(ua.rlike("Mobile|Android|iPhone"), "mobile")
            .otherwise("desktop"))


def is_page_view(method, status, path) -> Column:
    """A GET answered 200 or 304 for anything but a static file."""
    return ((_col(method) == "GET") & _col(status).isin(200, 304)
            & ~_col(path).startswith("/static/"))
