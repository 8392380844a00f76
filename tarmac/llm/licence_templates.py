"""Licence name and standard notice templates used by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice with required phrases in square brackets. Matching ignores case and punctuation."""

    label: str
    text: str


# Name-only templates for the most common licences.
LICENCE_NAMES = (
    LicenceTemplate("mit", "[MIT License]"),
    LicenceTemplate("apache", "[Apache License]"),
    LicenceTemplate("gpl", "[General Public License]"),
)

# The opening text of each licence's standard notice.
STANDARD_NOTICES = (
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU [Affero General Public License] as published by",
    ),
    LicenceTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenceTemplate("apache-2.0", "Licensed under the [Apache License], [Version 2.0]"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met: Redistributions of source code must retain the above "
        "copyright notice, this list of conditions and the following disclaimer.",
    ),
    LicenceTemplate("cc0", "[CC0 1.0] Universal"),
    LicenceTemplate(
        "epl", "made available under the terms of the [Eclipse Public License]"
    ),
    LicenceTemplate("gfdl", "under the terms of the [GNU Free Documentation License]"),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU [Lesser General Public License] as published by",
    ),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    ),
    LicenceTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
)

_GPL_VERSIONS = tuple(
    LicenceTemplate(
        f"gpl-{version}.0",
        f"GNU [General Public License]{publisher} [version {version}]",
    )
    for version in (2, 3)
    for publisher in (",", " as published by the [Free Software Foundation], either")
)

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS = tuple(
    LicenceTemplate(f"cc-{abbreviation.lower()}-{version}", f"[{name} {version}]")
    for abbreviation, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version in ("3.0", "4.0")
    for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
)

TEMPLATES = (*LICENCE_NAMES, *STANDARD_NOTICES, *_GPL_VERSIONS, *_CREATIVE_COMMONS)
