"""URL parsing and allow/block rule matching."""

import string
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`, or an empty string if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Iterable[UrlRule]
) -> Column:
    """Return a (rule, verdict) struct for the longest matching rule (first on ties), or null."""
    candidates = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
