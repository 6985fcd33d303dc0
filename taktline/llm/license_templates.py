"""License notice templates used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice, with each required key phrase (two or more words) in brackets.

    A word matches if it is within ``slack`` positions of its position in the template.
    """

    label: str
    wording: str
    slack: int = 4


# Exact-match phrases that identify a license on their own.
CORE_PHRASES = (
    LicenseTemplate("mit", "[under the MIT license]", slack=0),
    LicenseTemplate("apache-2", "[Apache License, Version 2]", slack=0),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]", slack=0),
)

# Standard headers and short references for common public licenses.
TEMPLATES = (
    *CORE_PHRASES,
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate("gpl", "under the [GNU General Public License]"),
    LicenseTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenseTemplate("lgpl", "under the GNU [Lesser General Public License]"),
    LicenseTemplate("agpl", "under the GNU [Affero General Public License]"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate("epl", "under the terms of the [Eclipse Public License]"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)
