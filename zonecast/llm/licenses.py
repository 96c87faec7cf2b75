"""License scan: ordered signature rules over whole texts, in DataFrame functions only.

Texts are reduced to lower-case words with single spaces between them, so the signatures needn't
care for punctuation and line breaks. A text is first searched for a few word stems, then for
the keyword of each rule; only rules whose keyword occurs are matched. Of overlapping
detections, those that lie inside another of the same or a higher priority are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are counted by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Every signature has one of these in it.
STEMS = ("licen", "copyright", " reserved ", " spdx ", "creativecommons", " public domain ", " cc ", " gpl", "lgpl", "agpl", "without restriction", "redistribution and use",
         " bsd ", " apache ", " cc0 ", " attribution ", "unencumbered", "mozilla org", "held liable")

TAG, VERSIONED, NAMED = 3, 2, 1

#: label, keyword, pattern of the name, versions (a space stands for the dot). Names are as their
#: stewards write them, in lower case.
FAMILIES = (
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", ("1", "2", "3")),
    ("gpl", " gpl", "(?:gnu )?gpl", ("1", "2", "3")),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[sc]e", ("2", "2 1", "3")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1", "3")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1", "3")),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache", "apache (?:software )?licen[sc]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1 0", "2 0")),
    ("cpl", "common public", "common public licen[sc]e", ("1 0",)),
    ("cddl", "common development", "common development and distribution licen[sc]e", ("1 0", "1 1")),
    ("eupl", "european union", "european union public licen[sc]e", ("1 0", "1 1", "1 2")),
    ("afl", "academic free", "academic free licen[sc]e", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("osl", "open software", "open software licen[sc]e", ("1 0", "1 1", "2 0", "2 1", "3 0")),
    ("artistic", "artistic", "artistic licen[sc]e", ("1 0", "2 0")),
    ("bsl", "boost", "boost software licen[sc]e", ("1 0",)),
    ("busl", "business source", "business source licen[sc]e", ("1 1",)),
    ("sspl", "server side public", "server side public licen[sc]e", ("1",)),
    ("zpl", "zope", "zope public licen[sc]e", ("1 1", "2 0", "2 1")),
    ("psf", "python", "python software foundation licen[sc]e", ("2",)),
    ("php", " php ", "php licen[sc]e", ("3 0", "3 01")),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", ("1 0", "1 1")),
    ("odbl", "open database", "open database licen[sc]e", ("1 0",)),
    ("odc-by", "open data commons", "open data commons attribution licen[sc]e", ("1 0",)),
    ("lppl", "latex", "latex project public licen[sc]e", ("1 0", "1 1", "1 2", "1 3")),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", ()),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", ()),
    ("mit", " mit ", "mit licen[sc]e", ()),
    ("isc", " isc ", "isc licen[sc]e", ()),
    ("bsd", " bsd ", "(?:(?:two|three|four|2|3|4) clause )?bsd(?: (?:two|three|four|2|3|4) clause)? licen[sc]e", ()),
    ("zlib", " zlib ", "zlib(?: libpng)? licen[sc]e", ()),
    ("wtfpl", "what the", "do what the [a-z]+ you want to public licen[sc]e", ("1", "2")),
)

#: Conditions of the Creative Commons licenses: as in their tags, and written out.
COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

#: label, keyword, priority and pattern of sentences from license texts and notices.
SENTENCES = (
    ("mit", "without restriction", VERSIONED, "deal in the software without restriction including without limitation the rights to use copy modify"),
    ("bsd", "redistribution and use", VERSIONED, "redistribution and use in source and binary forms(?: with or without modification)? (?:are|is) permitted"),
    ("isc", "permission to use copy modify", VERSIONED, "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("public-domain", "public domain", NAMED, "(?:released|placed|dedicated|is) (?:in|into|to) the public domain(?! of )"),
    ("cc0", " cc0 ", NAMED, "cc0.{0,20}? public domain"),
    ("reserved", "rights reserved", NAMED, "(?:copyright (?:c )?[0-9]{4} .{0,80}? )?all rights reserved"),
    ("reserved", "without permission", NAMED, "copyright.{0,80}? may not be (?:copied|reproduced|distributed) without permission"),
    ("other", "licensed under", NAMED, "licen[sc]ed under the terms"),
)

#: What follows a license's name where a file states which version it is under.
PUBLISHED = "as published by the free software foundation(?: either)? version"
LATER = "(?: of the licen[sc]e)?(?: or at your option any later version)?"

#: Short names, notices and addresses as projects write them: label, keyword, priority and pattern.
NOTICES = (
    # Short names without the word license, and usual variants.
    ("apache-2.0", " apache ", VERSIONED, "apache 2 0(?! [0-9])(?: licen[sc]ed?)?"),
    ("bsd-2-clause", " bsd ", VERSIONED, "bsd (?:2|two) clause(?: licen[sc]e)?"),
    ("bsd-3-clause", " bsd ", VERSIONED, "bsd (?:3|three) clause(?: licen[sc]e)?"),
    ("bsd-4-clause", " bsd ", VERSIONED, "bsd (?:4|four) clause(?: licen[sc]e)?"),
    ("bsd-2-clause", " bsd ", VERSIONED, "(?:(?:2|two) clause|simplified) bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", " bsd ", VERSIONED, "(?:(?:3|three) clause|modified|revised) bsd(?: licen[sc]e)?"),
    ("bsd-4-clause", " bsd ", VERSIONED, "(?:4|four) clause bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", " spdx ", TAG, "spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", " spdx ", TAG, "spdx license identifier bsd 3 clause"),
    ("mit", " mit ", NAMED, "mit (?:x11|expat) licen[sc]e"),
    ("mit", " mit ", NAMED, "mit licen[sc]ed"),
    ("mit", " mit ", NAMED, "licen[sc]ed under (?:the )?mit"),
    ("mit", " expat ", NAMED, "expat licen[sc]e"),
    ("cc0-1.0", " cc0 ", VERSIONED, "cc0 1 0(?: universal)?"),
    ("cc0-1.0", " spdx ", TAG, "spdx license identifier cc0 1 0"),
    ("unlicense", "unlicense", NAMED, "(?:the )?unlicense"),
    # Creative Commons names without the steward's.
    ("cc-by-4.0", " attribution ", VERSIONED, "attribution 4 0 international"),
    ("cc-by-3.0", " attribution ", VERSIONED, "attribution 3 0 unported"),
    ("cc-by-sa-4.0", " attribution ", VERSIONED, "attribution share ?alike 4 0(?: international)?"),
    ("cc-by-sa-3.0", " attribution ", VERSIONED, "attribution share ?alike 3 0(?: unported)?"),
    ("cc-by-nc-4.0", " attribution ", VERSIONED, "attribution non ?commercial 4 0(?: international)?"),
    ("cc-by-nd-4.0", " attribution ", VERSIONED, "attribution no ?deriv(?:ative)?s 4 0(?: international)?"),
    ("cc-by-nc-sa-4.0", " attribution ", VERSIONED, "attribution non ?commercial share ?alike 4 0(?: international)?"),
    ("cc-by-nc-nd-4.0", " attribution ", VERSIONED, "attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?"),
    # Notices at the head of source files, and the first words of whole license texts.
    ("gpl-2", "general public", VERSIONED, f"(?:gnu )?general public licen[sc]e {PUBLISHED} 2{LATER}"),
    ("gpl-3", "general public", VERSIONED, f"(?:gnu )?general public licen[sc]e {PUBLISHED} 3{LATER}"),
    ("lgpl-2.1", "general public", VERSIONED, f"(?:gnu )?lesser general public licen[sc]e {PUBLISHED} 2 1{LATER}"),
    ("lgpl-3", "general public", VERSIONED, f"(?:gnu )?lesser general public licen[sc]e {PUBLISHED} 3{LATER}"),
    ("agpl-3", "affero", VERSIONED, f"(?:gnu )?affero general public licen[sc]e {PUBLISHED} 3{LATER}"),
    ("unlicense", "unencumbered", VERSIONED, "this is free and unencumbered software released into the public domain"),
    ("zlib", "held liable", VERSIONED, "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("bsl-1.0", "accompanying documentation covered", VERSIONED, "obtaining a copy of the software and accompanying documentation covered by this license"),
    # Addresses of license texts.
    ("apache-2.0", "apache org", TAG, "apache org licenses license 2 0(?: txt| html)?"),
    ("apache-2.0", "opensource org", TAG, "opensource org licenses? apache 2 0"),
    ("mit", "opensource org", TAG, "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource org", TAG, "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org", TAG, "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", TAG, "opensource org licenses? bsd 3 clause"),
    ("gpl-2", "opensource org", TAG, "opensource org licenses? gpl 2 0"),
    ("gpl-3", "opensource org", TAG, "opensource org licenses? gpl 3 0"),
    ("gpl-3", "gnu org", TAG, "gnu org licenses gpl 3 0(?: txt| html)?"),
    ("lgpl-3", "gnu org", TAG, "gnu org licenses lgpl 3 0(?: txt| html)?"),
    ("agpl-3", "gnu org", TAG, "gnu org licenses agpl 3 0(?: txt| html)?"),
    ("mpl-2.0", "mozilla org", TAG, "mozilla org mpl 2 0"),
    ("cc0-1.0", "creativecommons", TAG, "creativecommons org publicdomain zero 1 0"),
)


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    keyword: str
    priority: int
    pattern: str


def signature_rules() -> list[Rule]:
    """All rules: for each license its plain name, its versions, and their machine-readable tags."""
    rules = []
    for label, keyword, name, versions in FAMILIES:
        rules.append(Rule(f"{label}: name {keyword.strip()}", label, keyword, NAMED, name))
        for v in versions:
            number = v.removesuffix(" 0") + "(?: 0)?" if v.endswith(" 0") or " " not in v else v
            own = f"{label}-{v.replace(' ', '.')}"
            rules.append(Rule(f"{own}: name {keyword.strip()}", own, keyword, VERSIONED, f"{name} ?(?:v|version |v )?{number}(?: or (?:any )?later(?: version)?)?"))
            rules.append(Rule(f"{own}: tag {keyword.strip()}", own, " spdx ", TAG, f"spdx license identifier {label.replace('-', ' ')} {number}(?: only| or later)?"))
        rules.append(Rule(f"{label}: tag {keyword.strip()}", label, " spdx ", TAG, f"spdx license identifier {label.replace('-', ' ')}"))
    for tag, words in COMMONS.items():
        label = f"cc-{tag.replace(' ', '-')}"
        rules.append(Rule(f"{label}: short", label, " cc ", NAMED, f"cc {tag}"))
        rules.append(Rule(f"{label}: name", label, "creative commons", NAMED, f"creative commons {words}(?: licen[sc]e)?"))
        for v in COMMONS_VERSIONS:
            own = f"{label}-{v.replace(' ', '.')}"
            rules.append(Rule(f"{own}: short", own, " cc ", VERSIONED, f"cc {tag} {v}"))
            rules.append(Rule(f"{own}: name", own, "creative commons", VERSIONED, f"creative commons {words} {v}(?: [a-z]+)? licen[sc]e"))
            rules.append(Rule(f"{own}: address", own, "creativecommons", TAG, f"creativecommons org licenses {tag} {v}"))
            rules.append(Rule(f"{own}: tag", own, " spdx ", TAG, f"spdx license identifier cc {tag} {v}"))
    rules += [Rule(f"{label}: sentence {i}", label, keyword, priority, p) for i, (label, keyword, priority, p) in enumerate(SENTENCES + NOTICES)]
    return rules


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column, label: Column, priority: Column) -> Column:
    """Every match of a pattern: label, priority, first and last word, counted from 0."""
    gaps, matches = F.split(words, pattern, -1), F.regexp_extract_all(words, pattern, F.lit(0))
    kind = "array<struct<first: int, last: int, label: string, priority: int>>"

    def add(done: Column, pair: Column) -> Column:
        first = done["next"] + _spaces(pair["gap"]) - 1
        after = first + _spaces(pair["match"]) + 1
        place = F.struct(first.alias("first"), (after - 1).alias("last"), label.alias("label"), priority.alias("priority"))
        return F.struct(after.alias("next"), F.concat(done["found"], F.array(place)).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    start = F.struct(F.lit(0).alias("next"), F.array().cast(kind).alias("found"))
    return F.aggregate(pairs, start, add, lambda done: done["found"])


def _outermost(places: Column) -> Column:
    """Drop every place inside another of the same or a higher priority.

    Going by first word, a place is inside an earlier one if that one's last word is as far or
    farther; reach holds the farthest last word seen for each priority and those above it.
    """
    order = F.array_sort(F.transform(places, lambda p: F.struct(p["first"], (-p["priority"]).alias("rank"), (-p["last"]).alias("end"), p["label"])))

    def sweep(done: Column, p: Column) -> Column:
        priority, last = -p["rank"], -p["end"]
        place = F.struct(p["first"].alias("first"), last.alias("last"), p["label"].alias("label"), priority.alias("priority"))
        reach = F.transform(done["reach"], lambda r, i: F.when(i < priority, F.greatest(r, last)).otherwise(r))
        inside = F.element_at(done["reach"], priority) >= last
        return F.struct(reach.alias("reach"), F.when(inside, done["kept"]).otherwise(F.concat(done["kept"], F.array(place))).alias("kept"))

    kind = "array<struct<first: int, last: int, label: string, priority: int>>"
    start = F.struct(F.array(*[F.lit(-1)] * TAG).alias("reach"), F.array().cast(kind).alias("kept"))
    return F.aggregate(order, start, sweep, lambda done: done["kept"])


def scan_licenses(documents: DataFrame, *, text: str = "text", phrases: dict[str, str] = PHRASES, rules: list[Rule] | None = None) -> DataFrame:
    """Replace the text by n_words, what its phrases give, and detections.

    n_phrases counts the places of all phrases, first_phrase and last_phrase are the word
    numbers of the first and last (null if none), phrase_labels their sorted labels. A
    detection has a label, a priority (1 to 3), and its first and last word. Null and wordless
    texts have none of these. Phrases must not overlap one another. Columns with the added
    names are replaced; all others stay.
    """
    added = ["n_words", "n_phrases", "first_phrase", "last_phrase", "phrase_labels", "detections"]
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in (text, *added)]
    # lower() changes letters beyond ASCII too, which no phrase or signature has.
    core = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    frame = documents.select(*rest, F.concat(F.lit(" "), core, F.lit(" ")).alias("_words"))
    words = F.col("_words")

    phrase = F.lit(_whole_words("|".join(phrases)))
    any_phrase = F.lit(False)
    for p in phrases:
        any_phrase = any_phrase | words.contains(f" {p} ")
    found = F.when(any_phrase, F.regexp_extract_all(words, phrase, F.lit(0))).otherwise(F.array().cast("array<string>"))
    gaps = F.split(words, phrase, -1)
    named = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])

    any_stem = F.lit(False)
    for stem in STEMS:
        any_stem = any_stem | words.contains(stem)
    table = [F.struct(*[F.lit(v).alias(n) for n, v in (("label", r.label), ("keyword", r.keyword), ("priority", r.priority), ("pattern", _whole_words(r.pattern)))]) for r in rules or signature_rules()]
    active = F.filter(F.array(*table), lambda r: F.contains(words, r["keyword"]))
    places = F.flatten(F.transform(active, lambda r: _places(words, r["pattern"], r["label"], r["priority"])))
    none = F.array().cast("array<struct<first: int, last: int, label: string, priority: int>>")

    n_words = F.when(words == "  ", 0).otherwise(_spaces(words) - 1)
    out = frame.withColumns({"n_words": n_words.cast("bigint"), "_found": found, "detections": F.when(any_stem, _outermost(places)).otherwise(none)})
    some = F.size("_found") > 0
    last_size = _spaces(F.element_at("_found", -1)) + 1
    return out.withColumns(
        {
            "n_phrases": F.size("_found").cast("bigint"),
            "first_phrase": F.when(some, _spaces(gaps[0]) - 1).cast("bigint"),
            "last_phrase": F.when(some, F.col("n_words") - (_spaces(F.element_at(gaps, -1)) - 1) - last_size).cast("bigint"),
            "phrase_labels": F.array_sort(F.array_distinct(F.transform("_found", lambda m: named[m]))),
        }
    ).select(*rest, *added)
