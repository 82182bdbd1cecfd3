"""IPv4 network membership, callable by name from rule text."""

from __future__ import annotations

import ipaddress
import re

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DOTTED = re.compile(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})")


def _ipv4_int(text):
    m = _DOTTED.fullmatch(text)
    if not m:
        return None
    parts = [int(p) for p in m.groups()]
    if any(p > 255 for p in parts):
        return None
    return (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]


def _network(text):
    try:
        net = ipaddress.IPv4Network(text.strip(), strict=False)
    except (ValueError, AttributeError):
        return None
    return int(net.network_address), int(net.netmask)


@F.pandas_udf(T.BooleanType())
def in_cidr(ips: pd.Series, nets: pd.Series) -> pd.Series:
    """True when ``ip`` (spaces trimmed) is a dotted IPv4 address inside the
    IPv4 network ``net`` (a.b.c.d/n); false for IPv6 or unparsable text;
    NULL when ``ip`` is NULL."""
    cache = {}
    out = np.empty(len(ips), dtype=object)
    for i, (ip, net) in enumerate(zip(ips, nets)):
        if ip is None:
            out[i] = None
            continue
        if net not in cache:
            cache[net] = _network(net) if net is not None else None
        parsed = cache[net]
        addr = _ipv4_int(ip.strip(" "))
        out[i] = bool(parsed is not None and addr is not None and (addr & parsed[1]) == parsed[0])
    return pd.Series(out, index=ips.index)


def register(spark: SparkSession) -> None:
    """Make ``in_cidr(ip, net)`` callable from rule text."""
    spark.udf.register("in_cidr", in_cidr)
