"""URL classification using host and path rules, with a weighted vocabulary as the fallback.

A single Aho-Corasick pass finds all vocabulary terms in a URL. Matches adjacent to a letter are
ignored, so `sex` does not match `essex`. A URL is blocked if the weights of its distinct terms sum
to at least 1, which by default requires one strict term or two soft terms.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, when

from tagmill.functions.arrays import bind_once
from tagmill.functions.strings import ascii_lower
from tagmill.llm.batches import map_texts
from tagmill.llm.columns import with_struct_fields
from tagmill.llm.words import null_to_empty

# Terms sufficient on their own to flag adult, gambling, drug-selling, piracy or spam sites.
STRICT_TERMS = """adult video, adult x, camgirl, camgirls, casino, casinos, cialis, hentai, keygen,
link farm, milf, nsfw, porn, porno, pornography, spam farm, sportsbook, viagra, warez, x rated,
xxx"""
# Terms that are common on such sites, but harmless alone.
SOFT_TERMS = """ads, adult, affiliate, bet, bets, betting, bonus, cheap, click, crack, dating,
erotic, escort, fetish, free, gamble, gambling, hookup, jackpot, loan, loans, lottery, naked, nude,
payday, pharmacy, pills, poker, popup, prize, replica, roulette, sex, sexy, slots, spam, torrent,
track, tracker, webcam, win"""
VOCABULARY = {
    term.strip(): weight
    for terms, weight in ((STRICT_TERMS, 1.0), (SOFT_TERMS, 0.5))
    for term in terms.split(",")
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict is allow or block")

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )

    def __str__(self) -> str:
        return self.host + self.path


def _normalize_text(text: str) -> str:
    """Case-fold `text`, replace each sequence of non-letters with one space, and trim."""
    return _NON_LETTER_PATTERN.sub(" ", text.casefold()).strip()


class TermFinder:
    """Vocabulary matcher that returns a URL's sorted, distinct terms and their total weight."""

    def __init__(self, vocabulary: Mapping[str, float]) -> None:
        self._weights = {
            _normalize_text(term): weight for term, weight in vocabulary.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in self._weights:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, url: str) -> tuple[list[str], float]:
        text = f" {_normalize_text(unquote(url))} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        terms = {
            term
            for end, term in matches
            if text[end - len(term)] == text[end + 1] == " "
        }
        return sorted(terms), math.fsum(map(self._weights.get, terms))


def _match_longest_rule(rules: Iterable[UrlRule], host: Column, path: Column) -> Column:
    case_expr = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(str(r)), r.verdict != "block", str(r))
    ):
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(rule.fits(host, path), rule_struct)
    return case_expr


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    vocabulary: Mapping[str, float] = VOCABULARY,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Classify URLs, adding `host`, `path`, `rule`, `verdict`, matched `terms` and `term_weight`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    follows it and ends at `?` or `#`. Both are empty if the URL is null or has no `://`.

    The longest matching rule sets the verdict (`allow` or `block`), and block rules take precedence
    on ties. If no rule matches, `rule` is null and the verdict comes from vocabulary matches in the
    full, percent-decoded URL. A null or empty URL has no terms and is allowed.
    """
    url = null_to_empty(url_column)
    weights = dict(vocabulary)
    matches = map_texts(
        url, lambda: TermFinder(weights), "terms array<string>, weight double"
    )
    parsed = struct(
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        matches.alias("hits"),
    )

    def classify(parsed_url: Column) -> Column:
        rule = _match_longest_rule(rules, parsed_url["host"], parsed_url["path"])
        matches = parsed_url["hits"]
        term_verdict = when(matches["weight"] >= 1, "block").otherwise("allow")
        return struct(
            parsed_url["host"].alias("host"),
            parsed_url["path"].alias("path"),
            rule["name"].alias("rule"),
            coalesce(rule["verdict"], term_verdict).alias("verdict"),
            matches["terms"].alias("terms"),
            matches["weight"].alias("term_weight"),
        )

    return with_struct_fields(pages, bind_once(parsed, classify))
