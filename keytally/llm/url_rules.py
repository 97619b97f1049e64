"""URL filters: allow and block rules, found through an index on their literal tokens.

A rule is a regular expression over ``host/path``. It is filed under whichever of its literal
tokens occurs in the fewest URLs. A URL's own tokens fetch the rules filed under them, and
only those few expressions run. The rules are part of the configuration and travel inside
the query as one constant, dealt into buckets by their tokens' checksums, so that a URL costs
the same however many rules there are. All work on URLs is built-in column expressions, row by
row, without a shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.operators.joins import join_checked_small

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_TOKEN = r"[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` over ``host/path``, the literal ``tokens`` that any match holds, and the verdict.

    Tokens are whole runs of a-z and 0-9 of the lower-cased URL. Of several matching rules the
    one with the highest ``rank`` decides, then the first by name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0
    general: bool = field(default=False, kw_only=True)


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule like ``example.org/en/``: the host with its subdomains, and how the path begins.

    The longest matching site rule decides.
    """
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/]*\.)?{_quoted(host)}{_quoted(slash + path) or '(?:/|$)'}"
    whole = path[: path.rfind("/") + 1]  # the last part of a path may go on in a URL
    tokens = re.findall("[a-z0-9]+", f"{host}/{whole}".lower())
    return UrlRule(site, verdict, pattern, tuple(tokens), rank=len(site))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for URLs with ``word`` (one or more tokens in a row) anywhere in them.

    Such general rules decide only where no other rule matches.
    """
    tokens = tuple(re.findall("[a-z0-9]+", word.lower()))
    pattern = rf"(?i)(?:^|[^a-z0-9]){'[^a-z0-9]'.join(tokens)}(?:[^a-z0-9]|$)"
    return UrlRule(word, verdict, pattern, tokens, general=True)


#: Words that mark hosts and paths of spam, betting and adult sites.
SPAM_WORDS = ("adult", "betting", "casino", "cheap-pills", "free-money", "payday-loan", "pills", "poker", "porn", "spam", "viagra", "xxx")


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.split(F.translate(F.concat(host, path), _UPPER, _LOWER), _NO_TOKEN))


_ENTRY = "specific: int, rank: int, blocks: int, name: string, pattern: string, token: string"


def _constant(value: list, kind: str) -> Column:
    """A nested value as a single constant, where ``F.lit`` would build an expression of every element."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _token_counts(urls: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many of ``urls`` (``host``, ``path``) each of ``tokens`` occurs."""
    wanted = urls.sparkSession.range(1).select(F.explode(_constant(tokens, "array<string>")).alias("token"))
    found = urls.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    counts = join_checked_small(found, wanted, "token").groupBy("token").count().collect()
    return dict.fromkeys(tokens, 0) | {row["token"]: row["count"] for row in counts}


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``urls`` (``url``); columns of these names are replaced.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as
    a-z; the path follows up to ``?``, ``#`` or the end. Both are empty without ``://`` or for a
    null URL. ``rule`` names the specific rule that decided, if one did; otherwise the general
    rules do (any that blocks), then ``default``.
    """
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    urls = urls.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
        }
    )
    if not rules:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    counts = _token_counts(urls, sorted({token for rule in rules for token in rule.tokens}))
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules))]
    for rule in rules:
        token = min(rule.tokens, key=lambda token: (counts[token], token))
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(
            {
                "specific": int(not rule.general),
                "rank": rule.rank,
                "blocks": int(rule.verdict == BLOCK),
                "name": rule.name,
                "pattern": rule.pattern,
                "token": token,
            }
        )
    index = _constant(buckets, f"array<array<struct<{_ENTRY}>>>")

    def filed_under(token: Column) -> Column:
        bucket = F.crc32(token.cast("binary")) % len(buckets)
        return F.filter(F.get(index, bucket.cast("int")), lambda rule: rule["token"] == token)

    candidates = F.flatten(F.transform(_tokens(F.col("host"), F.col("path")), filed_under))
    site = F.concat("host", "path")
    best = F.array_max(F.filter(candidates, lambda rule: F.regexp_like(site, rule["pattern"])))
    return (
        urls.withColumn("best", best)
        .withColumns(
            {
                "rule": F.expr("if(best.specific = 1, best.name, null)"),
                "verdict": F.expr(f"case when best.blocks = 1 then '{BLOCK}' when best.blocks = 0 then '{ALLOW}' else '{default}' end"),
            }
        )
        .drop("best")
    )
