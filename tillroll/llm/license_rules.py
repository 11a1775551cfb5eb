"""Sentence patterns for common licences, and rules that map sentence sequences to licences."""

from collections.abc import Collection
from typing import NamedTuple

from tillroll.settings import SettingError

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Rule(NamedTuple):
    """A licence, its terms, and the consecutive sentence ids that identify it. A ``?`` suffix marks an optional id."""

    license: str
    terms: str
    sentences: str

    def pattern(self, known_ids: Collection[str]) -> str:
        """Build a regex that matches this rule against a sequence of sentence ids, each encoded as ``<id>``."""
        steps = [
            (step.removesuffix("?"), step.endswith("?"))
            for step in self.sentences.split()
        ]
        if unknown_ids := [name for name, _ in steps if name not in known_ids]:
            raise SettingError(
                f"The rule for {self.license} names unknown sentences: {', '.join(unknown_ids)}"
            )
        return "".join(f"(?:<{name}>){'?' * optional}" for name, optional in steps)


# Prefilter: every known sentence contains one of these keywords, so texts and sentences without any can be skipped.
KEYWORDS = "licen[cs]|right|permission|distribut|released|available|published|domain|subject|modify|endorse"

_GRANT_PHRASE_PATTERN = r"\b(?:licensed|released|distributed|available|published|modify it) under|subject to|spdx license identifier"
# A grant can list several licences. \G anchors at the end of the previous match; the lookbehind prevents a denial
# or "all rights reserved" from starting a list.
_LIST_CONTINUATION_PATTERN = r"\G(?<!under|reserved)(?: (?:\d+|only|later|international|license|and|or|under)){0,8}"
_GRANT = rf"(?:{_GRANT_PHRASE_PATTERN}|{_LIST_CONTINUATION_PATTERN})(?: the terms of)?(?: the| an?)? "
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GPL = r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
_ATTRIBUTION = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"

# Matched against normalised, lowercase sentences. If several match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer)(?: be| been)? (?:licensed|released|distributed|available|published) under",
    "apache_2": rf"{_GRANT}apache(?: software)?(?: license)?{_VERSION}2\b",
    "mit_name": rf"{_GRANT}(?:mit|expat)\b",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc_name": rf"{_GRANT}isc\b",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_2_name": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd_3_name": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": r"used to endorse or promote products derived from this software without specific prior",
    "mpl_2": rf"{_GRANT}(?:mozilla public license|mpl){_VERSION}2\b",
    "agpl_3": rf"{_GRANT}(?:gnu )?(?:affero general public license|agpl){_VERSION}3\b",
    "lgpl_3": rf"{_GRANT}{_LGPL}{_VERSION}3\b",
    "lgpl_2_1": rf"{_GRANT}{_LGPL}{_VERSION}2 1\b",
    "lgpl": rf"{_GRANT}{_LGPL}\b",
    "gpl_3": rf"{_GRANT}{_GPL}{_VERSION}3\b",
    "gpl_2": rf"{_GRANT}{_GPL}{_VERSION}2\b",
    "gpl": rf"{_GRANT}{_GPL}\b",
    "cc_by_nc_sa": rf"{_GRANT}{_ATTRIBUTION}{_NON_COMMERCIAL}{_SHARE_ALIKE}\b",
    "cc_by_nc_nd": rf"{_GRANT}{_ATTRIBUTION}{_NON_COMMERCIAL}{_NO_DERIVATIVES}\b",
    "cc_by_nc": rf"{_GRANT}{_ATTRIBUTION}{_NON_COMMERCIAL}\b",
    "cc_by_sa": rf"{_GRANT}{_ATTRIBUTION}{_SHARE_ALIKE}\b",
    "cc_by_nd": rf"{_GRANT}{_ATTRIBUTION}{_NO_DERIVATIVES}\b",
    "cc_by": rf"{_GRANT}{_ATTRIBUTION}\b",
    "cc_zero": rf"{_GRANT}(?:cc0|creative commons (?:cc0|zero))\b",
    "unlicense": rf"{_GRANT}unlicense\b|free and unencumbered software released into the public domain",
    "public_domain": r"\b(?:released into|dedicated to|placed in|work is in) the public domain\b",
    "reserved": r"\ball rights reserved\b",
}

# "All rights reserved" immediately before a grant is part of the copyright line and does not restrict the grant.
RULES = (
    Rule(
        "BSD-3-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source? bsd_binary bsd_endorse",
    ),
    Rule("BSD-2-Clause", "permissive", "reserved? bsd_grant bsd_source? bsd_binary"),
    Rule("BSD-3-Clause", "permissive", "reserved? bsd_3_name"),
    Rule("BSD-2-Clause", "permissive", "reserved? bsd_2_name"),
    Rule("MIT", "permissive", "reserved? mit_grant mit_notice"),
    Rule("MIT", "permissive", "reserved? mit_name"),
    Rule("ISC", "permissive", "reserved? isc_grant"),
    Rule("ISC", "permissive", "reserved? isc_name"),
    Rule("Apache-2.0", "permissive", "reserved? apache_2"),
    Rule("MPL-2.0", "copyleft", "reserved? mpl_2"),
    Rule("AGPL-3.0", "copyleft", "reserved? agpl_3"),
    Rule("LGPL-3.0", "copyleft", "reserved? lgpl_3"),
    Rule("LGPL-2.1", "copyleft", "reserved? lgpl_2_1"),
    Rule("LGPL", "copyleft", "reserved? lgpl"),
    Rule("GPL-3.0", "copyleft", "reserved? gpl_3"),
    Rule("GPL-2.0", "copyleft", "reserved? gpl_2"),
    Rule("GPL", "copyleft", "reserved? gpl"),
    Rule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    Rule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    Rule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    Rule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    Rule("CC-BY-SA", "copyleft", "cc_by_sa"),
    Rule("CC-BY", "permissive", "cc_by"),
    Rule("CC0-1.0", "public_domain", "cc_zero"),
    Rule("Unlicense", "public_domain", "unlicense"),
    Rule("Public-Domain", "public_domain", "public_domain"),
    Rule("All-Rights-Reserved", "reserved", "reserved"),
)
