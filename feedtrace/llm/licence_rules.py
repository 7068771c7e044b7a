"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns match normalised text: lower-case words and version numbers separated by single spaces, with "licence"
rewritten as "license" and "v3" as "version 3".
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A licence, its kind, and the sequence of consecutive sentence ids that identifies it."""

    licence: str
    kind: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
LICENCE_KINDS = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
RIGHTS_RESERVED = "reserved"

# Used as a prefilter: every known sentence contains at least one of these keywords.
LEGAL_KEYWORDS = tuple(
    "licen under governed rights permission distribut software advertising domain".split()
)

_GRANT = (
    r"(?:(?:licensed|released|distributed|available|published|provided|offered) under|governed by"
    r"|spdx license identifier|^ ?license)(?: \S+){0,7}?"
)
_GNU_TERMS = r"you can redistribute it and or modify it under the terms of the"
_CC = r"(?:cc|creative commons) (?:by|attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"
_CC_VARIANTS = {
    "BY-NC-ND": (_NC + _ND, "non_commercial"),
    "BY-NC-SA": (_NC + _SA, "non_commercial"),
    "BY-NC": (_NC, "non_commercial"),
    "BY-ND": (_ND, "no_derivatives"),
    "BY-SA": (_SA, "copyleft"),
    "BY": ("", "permissive"),
}
_GNU_NAMES = {
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.1", "3.0"),
    ),
    "GPL": (r"(?:gnu general public license|gpl)", ("2.0", "3.0")),
}


def _build_version_patterns(
    family: str, name_pattern: str, versions: tuple[str, ...], kind: str
) -> dict[str, tuple[str, str]]:
    """Build a (pattern, kind) entry for each version, plus a ``family`` fallback for unlisted or missing versions."""
    version_patterns = {
        version: version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
        for version in versions
    }
    version_prefix = r"(?:(?: [a-z]+){0,9}? version)?"
    entries = {
        f"{family}-{version}": (f"{name_pattern}{version_prefix} {pattern}", kind)
        for version, pattern in version_patterns.items()
    }
    return entries | {
        family: (
            f"{name_pattern}(?!{version_prefix} (?:{'|'.join(version_patterns.values())}) )",
            kind,
        )
    }


# Maps each licence to the pattern for its name in a grant sentence, and to its kind.
_LICENCE_NAMES = {
    "MIT": (r"mit(?= license| or | and | $)", "permissive"),
    "ISC": (r"isc(?= license| or | and | $)", "permissive"),
    "Apache-2.0": (
        r"apache(?: software)?(?: license)?(?: version)? 2(?:\.0)?",
        "permissive",
    ),
    "BSD-3-Clause": (
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "permissive",
    ),
    "BSD-2-Clause": (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "MPL-2.0": (r"(?:mozilla public license|mpl)(?: version)? 2(?:\.0)?", "copyleft"),
    "CC0-1.0": (r"(?:cc0|creative commons zero)", "public_domain"),
    "Unlicense": (r"unlicense", "public_domain"),
}
for _family, (_name, _numbers) in _GNU_NAMES.items():
    _LICENCE_NAMES |= _build_version_patterns(_family, _name, _numbers, "copyleft")
for _variant, (_name, _kind) in _CC_VARIANTS.items():
    _LICENCE_NAMES |= _build_version_patterns(
        f"CC-{_variant}",
        f"{_CC}{_name}(?!(?:{_NC}|{_ND}|{_SA}) )",
        ("3.0", "4.0"),
        _kind,
    )

# Patterns for the opening words of sentences in standard licence texts and headers.
SENTENCE_PATTERNS = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice(?: \w+){0,5} shall be included in all copies",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "as_is": r"(?:the|this) software is provided(?: by(?: \S+){1,12}?)? as is",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the(?: above)? copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the(?: above)? copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"to endorse or promote products derived from this software without(?: \w+){0,3} permission",
    "mpl_notice": r"this source code form is subject to the terms of the mozilla public license version 2\.0",
    "unencumbered": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"(?:this \w+ (?:is|has been)|hereby)(?: \w+ed)? (?:in|into|to) the public domain",
    "rights_reserved": r"all rights reserved",
} | {
    f"under_{licence}": f"(?:{_GRANT}|{_GNU_TERMS}) {name_pattern}"
    for licence, (name_pattern, _) in _LICENCE_NAMES.items()
}

# Matches negated grants such as "not licensed under ...", which must not count as grants.
NEGATION_PATTERN = r" (?:not|never|no longer|isn t|aren t|wasn t)(?: \w+)? (?:\w+ under|governed by)(?: (?!but )\S+){0,9}"

# Order matters: rules consume the sentences they match, so a longer rule takes precedence over one that is its prefix.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenceRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenceRule("MPL-2.0", "copyleft", ("mpl_notice",)),
    LicenceRule("Unlicense", "public_domain", ("unencumbered",)),
    *(
        LicenceRule(licence, kind, (f"under_{licence}",))
        for licence, (_, kind) in _LICENCE_NAMES.items()
    ),
    LicenceRule("public-domain", "public_domain", ("public_domain",)),
    LicenceRule("all-rights-reserved", RIGHTS_RESERVED, ("rights_reserved",)),
)
