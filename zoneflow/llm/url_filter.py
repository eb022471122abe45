"""URL filtering by many rules, each looked up by its rarest literal token.

A rule can only fit a URL that holds all of the rule's literal tokens, so a rule is filed
under the one that fewest URLs have.  A URL's tokens fetch the rules filed under
them, and only those run their regular expressions.  The index is one constant of
the query: no join, no shuffle, and no Python while rows are judged.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for no token: rules without a literal token are filed here, and every URL has it.
ANY = ""


@dataclass(frozen=True)
class Rule:
    """``text`` is a host and a path prefix (``example.org/en/``), fitting the host and its subdomains.

    With ``anywhere`` it is a pattern that may fit at any place; ``*`` then stands for any characters.
    """

    action: str
    text: str
    anywhere: bool = False

    @property
    def regex(self) -> str:
        if self.anywhere:
            return ".*".join(re.escape(part) for part in self.text.split("*"))
        return r"^(?:[^/]*\.)?" + re.escape(self.text)

    @property
    def tokens(self) -> list[str]:
        """Runs of letters and digits that any fitting URL has between other characters."""
        text = self.text.translate(str.maketrans(_UPPER, _LOWER))
        found = re.finditer(r"(?<![a-z0-9])[a-z0-9]+(?=[^a-z0-9*])", text)
        return [m[0] for m in found if not self.anywhere or m.start() and text[m.start() - 1] != "*"]


#: Host names built from words of mass advertising.
SPAM_PATTERNS = tuple(Rule("block", text, anywhere=True) for text in ("-pills.", "-farm.", "-casino.", "free-money.", "-loans."))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _place(token: str, size: int) -> int:
    return zlib.crc32(token.encode()) % size


def _bucket(token: Column, size: int) -> Column:
    return (F.crc32(token) % size).cast("int")


def _url_tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.concat(F.translate(address, _UPPER, _LOWER), F.lit("/")), "[^a-z0-9]+"))


def _constant(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _token_counts(addresses: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How many addresses have each token that occurs in a rule; as many rows as such tokens at most."""
    tokens = sorted({t for r in rules for t in r.tokens})
    if not tokens:
        return {}
    size = 2 * len(tokens)
    table: list[list[str]] = [[] for _ in range(size)]
    for t in tokens:
        table[_place(t, size)].append(t)
    known = _constant(table, "array<array<string>>")
    own = F.filter(_url_tokens(F.col("address")), lambda t: F.array_contains(F.get(known, _bucket(t, size)), t))
    return {r["token"]: r["count"] for r in addresses.select(F.explode(own).alias("token")).groupBy("token").count().collect()}


def filter_urls(
    pages: DataFrame,
    rules: list[Rule],
    patterns: tuple[Rule, ...] = SPAM_PATTERNS,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """A verdict on every URL: id_col, host, path, rule, verdict, pattern.

    ``rule`` is the longest of ``rules`` that fits (the first listed among equals), and
    the verdict is its action.  Where none fits, ``rule`` is null and the longest fitting
    one of ``patterns`` decides; else the verdict is ``default``.

    A null URL, and one without ``://``, has an empty host and path.  One row comes out for
    each row, repeated or not, also with a null id; other columns are not read.
    """
    every = [*rules, *patterns]
    addresses = pages.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("address", F.concat("host", "path"))
    counts = _token_counts(addresses, every)
    size = 2 * len(every) + 1
    index: list[list[dict]] = [[] for _ in range(size)]
    for i, rule in enumerate(every):
        key = min(rule.tokens, key=lambda t: counts.get(t, 0), default=ANY)
        index[_place(key, size)].append(
            {"listed": i < len(rules), "length": len(rule.text), "order": -i, "text": rule.text, "action": rule.action, "token": key, "regex": rule.regex}
        )
    table = _constant(index, "array<array<struct<listed boolean, length int, order int, text string, action string, token string, regex string>>>")
    tokens = F.array_union(_url_tokens(F.col("address")), F.array(F.lit(ANY)))
    fitting = F.flatten(
        F.transform(
            tokens,
            lambda t: F.filter(F.get(table, _bucket(t, size)), lambda r: (r["token"] == t) & F.rlike(F.col("address"), r["regex"])),
        )
    )
    best = addresses.withColumn("best", F.array_max(fitting))
    return best.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.when(F.col("best.listed"), F.col("best.text")).alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
        F.when(~F.col("best.listed"), F.col("best.text")).alias("pattern"),
    )
