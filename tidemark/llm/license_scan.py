"""Finding licence statements with ordered signature rules.

A rule is a regular expression over a text's words, in lower case and with one
space between them.  Texts without any keyword are never matched.  In the
others, a rule is tried only where its first word stands.  Rules have an order:
what one finds is suppressed if it lies within the words that an earlier rule
found, or a longer match of its own rule, so "GNU General Public License version 3" isn't also reported as some
general public licence.  All of it is DataFrame functions on single rows:
nothing is shuffled, and one text can't hold up more than its own task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A text without one of these matches no rule.
KEYWORDS = ("licen", "gpl", "cc by", "cc0", "public domain", "rights reserved")
#: Words that one rule can match at most.
LONGEST = 24
FOUND = "array<struct<start: bigint, end: bigint, rank: int, label: string, confidence: double, kind: string, suppressed: boolean>>"
NOT_WORDS = r"[\x00-/:-`{-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """What to report, how sure that is, and the ways it is written, each beginning with a plain word."""

    label: str
    confidence: float
    forms: tuple[str, ...]
    kind: str

    def __post_init__(self):
        for form in self.forms:
            if not re.match(r"[a-z0-9]+(?= |$)", form) or not any(k in form for k in KEYWORDS):
                raise ValueError(f"{form}: a form must begin with a plain word and hold a keyword")


def version(number: str) -> str:
    """A version number behind a name: "version 2 0", "v2 0", "2"."""
    major, _, minor = number.partition(".")
    return rf" (?:version |v ?)?{major}" + (rf" {minor}" if minor not in ("", "0") else "(?: 0)?")


LICENCE = "licen[cs]e"
ANY_LATER = "(?: or (?:any )?later(?: version)?)?"


def gnu(name: str, short: str, number: str) -> tuple[str, ...]:
    named = f"{name} {LICENCE}(?: {short})?{version(number)}{ANY_LATER}"
    return f"gnu {named}", named, f"gnu {short}{version(number)}", f"{short}{version(number)}", f"{short}v{number[0]}"


def creative(parts: str, number: str) -> tuple[str, ...]:
    words = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s", "sa": "share ?alike"}
    long = " ".join(words[p] for p in parts.split())
    return f"cc {parts}{version(number)}", f"creative commons {long}{version(number)}(?: international| unported)? {LICENCE}"


#: Identifier of each licence, and how its name is written.
NAMES: dict[str, tuple[str, ...]] = {
    "gpl-1.0": gnu("general public", "gpl", "1"),
    "gpl-2.0": gnu("general public", "gpl", "2"),
    "gpl-3.0": gnu("general public", "gpl", "3"),
    "lgpl-2.0": gnu("library general public", "lgpl", "2.0"),
    "lgpl-2.1": gnu("lesser general public", "lgpl", "2.1"),
    "lgpl-3.0": gnu("lesser general public", "lgpl", "3"),
    "agpl-3.0": gnu("affero general public", "agpl", "3"),
    "gfdl-1.2": (f"gnu free documentation {LICENCE}{version('1.2')}",),
    "gfdl-1.3": (f"gnu free documentation {LICENCE}{version('1.3')}",),
    "apache-1.1": (f"apache (?:software )?{LICENCE}{version('1.1')}",),
    "apache-2.0": (f"apache (?:software )?{LICENCE}{version('2.0')}",),
    "mit": (f"mit {LICENCE}", f"expat {LICENCE}"),
    "mit-0": (f"mit no attribution {LICENCE}",),
    "bsd-2-clause": (f"bsd 2 clause {LICENCE}", f"simplified bsd {LICENCE}", f"freebsd {LICENCE}"),
    "bsd-3-clause": (f"bsd 3 clause {LICENCE}", f"new bsd {LICENCE}", f"modified bsd {LICENCE}"),
    "bsd-4-clause": (f"bsd 4 clause {LICENCE}", f"original bsd {LICENCE}"),
    "0bsd": (f"zero clause bsd {LICENCE}", f"0bsd {LICENCE}"),
    "isc": (f"isc {LICENCE}",),
    "zlib": (f"zlib {LICENCE}", f"zlib libpng {LICENCE}"),
    "libpng": (f"libpng {LICENCE}",),
    "mpl-1.1": (f"mozilla public {LICENCE}{version('1.1')}",),
    "mpl-2.0": (f"mozilla public {LICENCE}{version('2.0')}",),
    "epl-1.0": (f"eclipse public {LICENCE}{version('1.0')}",),
    "epl-2.0": (f"eclipse public {LICENCE}{version('2.0')}",),
    "cddl-1.0": (f"common development and distribution {LICENCE}{version('1.0')}",),
    "cpl-1.0": (f"common public {LICENCE}{version('1.0')}",),
    "eupl-1.2": (f"european union public {LICENCE}{version('1.2')}",),
    "artistic-1.0": (f"artistic {LICENCE}{version('1.0')}",),
    "artistic-2.0": (f"artistic {LICENCE}{version('2.0')}",),
    "bsl-1.0": (f"boost software {LICENCE}{version('1.0')}", f"boost software {LICENCE}"),
    "busl-1.1": (f"business source {LICENCE}{version('1.1')}",),
    "python-2.0": (f"python software foundation {LICENCE}", f"psf {LICENCE}"),
    "postgresql": (f"postgresql {LICENCE}",),
    "php-3.01": (f"php {LICENCE}",),
    "ruby": (f"ruby {LICENCE}",),
    "unlicense": ("the unlicense", "unlicense"),
    "wtfpl": (f"do what the fuck you want to public {LICENCE}",),
    "ofl-1.1": (f"sil open font {LICENCE}", f"open font {LICENCE}"),
    "odbl-1.0": (f"open database {LICENCE}", f"open data commons open database {LICENCE}"),
    "odc-by-1.0": (f"open data commons attribution {LICENCE}",),
    "ogl-uk-3.0": (f"open government {LICENCE}{version('3.0')}",),
    "ncsa": (f"university of illinois ncsa open source {LICENCE}",),
    "ms-pl": (f"microsoft public {LICENCE}",),
    "ms-rl": (f"microsoft reciprocal {LICENCE}",),
    "osl-3.0": (f"open software {LICENCE}{version('3.0')}",),
    "afl-3.0": (f"academic free {LICENCE}{version('3.0')}",),
    "cc0-1.0": ("cc0 1 0", "cc0", f"creative commons zero(?: 1 0)? {LICENCE}", "public domain dedication"),
    **{
        f"cc-{parts.replace(' ', '-')}-{number}": creative(parts, number)
        for parts in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
        for number in ("2.0", "2.5", "3.0", "4.0")
    },
}
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
#: Reported whatever else is found at the same place.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def signature_rules() -> list[Rule]:
    """All rules in their order: tags, grants, names of licences, then general statements."""
    tags, grants, names = [], [], []
    for label, forms in sorted(NAMES.items(), key=lambda x: -len(x[0])):  # "mit-0" before "mit"
        tag = re.sub("[^a-z0-9]+", " ", label)
        tags.append(Rule(label, 1.0, (rf"spdx license identifier {tag}(?: only| or later)?",), "tag"))
        grants.append(Rule(label, 0.95, tuple(f"{v} under (?:the )?(?:terms of )?(?:the )?(?:{'|'.join(forms)})" for v in VERBS), "grant"))
        names.append(Rule(label, 0.8, forms, "name"))
    general = [
        Rule("public-domain", 0.6, ("in the public domain", "public domain"), "general"),
        Rule("proprietary", 0.6, (f"proprietary {LICENCE}", f"commercial {LICENCE}", f"end user {LICENCE} agreement"), "general"),
        Rule("unnamed", 0.4, (f"{LICENCE[:5]}sed under", f"this {LICENCE}", f"see the {LICENCE}"), "general"),
    ]
    phrases = [Rule(label, 0.5, (phrase,), "phrase") for label, phrase in PHRASES.items()]
    return [*tags, *grants, *names, *phrases, *general]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, also where the body uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def normal(text: Column) -> Column:
    """The words of a text with one space between them, A-Z in lower case; every character beyond ASCII is part of a word."""
    # The Kelvin sign is the one other character whose lower case is plain ASCII.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ")))
    return F.trim(F.regexp_replace(lowered, NOT_WORDS, " "))


def word_count(words: Column) -> Column:
    """How many words a text has that `normal` returned."""
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "", 0).otherwise(spaces + 1).cast("bigint")


def by_first_word(rules: Iterable[Rule]) -> Column:
    """A constant map from a word to the rules with forms that begin with it."""
    found: dict[str, list[dict]] = {}
    for rank, rule in enumerate(rules):
        forms: dict[str, list[str]] = {}
        for form in rule.forms:
            forms.setdefault(form.split(" ")[0], []).append(form)
        for word, own in forms.items():
            entry = {"rank": rank, "form": f"^(?:{'|'.join(own)})(?= )", "label": rule.label, "confidence": rule.confidence, "kind": rule.kind}
            found.setdefault(word, []).append(entry)
    return F.from_json(F.lit(json.dumps(found)), "map<string, array<struct<rank: int, form: string, label: string, confidence: double, kind: string>>>")


def detections(words: Column, rules: list[Rule]) -> Column:
    """What the rules find in an array of words, in the order of the text; `suppressed` marks what an earlier rule covers."""
    starts = sorted({form.split(" ")[0] for rule in rules for form in rule.forms})
    known = by_first_word(rules)

    def at(words: Column, place: Column) -> Column:
        following = F.concat(F.array_join(F.slice(words, place + 1, F.lit(LONGEST)), " "), F.lit(" "))

        def matched(following: Column) -> Column:
            def tried(rule: Column) -> Column:
                text = F.call_function("regexp_extract", following, rule["form"], F.lit(0))
                return F.struct(
                    place.cast("bigint").alias("start"), (place + let(text, word_count)).alias("end"),
                    *(rule[n].alias(n) for n in ("rank", "label", "confidence", "kind")),
                )

            return F.filter(F.transform(known[words[place]], tried), lambda d: d["end"] > d["start"])

        return let(following, matched)

    def marked(found: Column) -> Column:
        def of_place(own: Column, k: Column) -> Column:
            # Whatever covers a detection begins at one of the LONGEST words up to it.
            near = F.flatten(F.slice(found, F.greatest(k + 2 - LONGEST, F.lit(1)), F.least(k + 1, F.lit(LONGEST))))
            longer = lambda e, d: (e["rank"] == d["rank"]) & (e["end"] - e["start"] > d["end"] - d["start"])
            covers = lambda e, d: (e["start"] <= d["start"]) & (e["end"] >= d["end"]) & ((e["rank"] < d["rank"]) | longer(e, d))
            return let(near, lambda near: F.transform(own, lambda d: d.withField("suppressed", F.exists(near, lambda e: covers(e, d)))))

        return F.flatten(F.transform(found, of_place))

    def scanned(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(starts), i)), lambda i: i.isNotNull())
        return let(F.filter(F.transform(places, lambda i: at(words, i)), lambda d: F.size(d) > 0), marked)

    return let(words, scanned)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """All columns of `docs`, the number of words of `text`, and the licence statements found in it.

    `detections` has start and end (words from 0, the end excluded), label,
    confidence, kind, rank (the rule's position) and suppressed.  A null or
    empty text has no words and no detections.  Columns named n_words or
    detections are replaced; repeated rows give repeated results.
    """
    rules = signature_rules() if rules is None else rules
    docs = docs.select(*(c for c in docs.columns if c not in ("n_words", "detections")))
    # Both columns below need the words, so Spark computes them once.
    words = docs.select("*", normal(F.col("text").cast("string")).alias("_words"))
    mentioned = F.lit(False)
    for keyword in KEYWORDS:
        mentioned |= F.contains("_words", F.lit(keyword))
    found = detections(F.split("_words", " "), rules)
    return words.select(
        *docs.columns, word_count(F.col("_words")).alias("n_words"), F.when(mentioned, found).otherwise(F.array().cast(FOUND)).alias("detections")
    )
