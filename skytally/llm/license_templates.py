"""Text templates for the notices that grant or name common licences.

Key phrases are enclosed in braces, and a notice must contain all of them to match. The remaining
words only contribute to the match score. Matching ignores case and punctuation.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template for the licence named by `label`. Matches of `base` templates are reported separately."""

    label: str
    wording: str
    base: bool = False


TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT License}", base=True),
    LicenseTemplate("apache-2", "{Apache License, Version 2}", base=True),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}", base=True),
    LicenseTemplate(
        "agpl-3", "licensed under the {GNU Affero General Public License}, version 3"
    ),
    LicenseTemplate("agpl-3", "{SPDX-License-Identifier: AGPL-3.0}"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate(
        "bsl-1", "Distributed under the {Boost Software License}, Version 1.0"
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    LicenseTemplate("cc-by", "licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
    LicenseTemplate("cc-by-nc-nd", "licensed under {CC BY-NC-ND} 4.0"),
    LicenseTemplate("cc-by-nc-sa", "licensed under {CC BY-NC-SA} 4.0"),
    LicenseTemplate("cc-by-nd", "licensed under {CC BY-ND} 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a {Creative Commons Attribution-ShareAlike} 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", "licensed under {CC BY-SA} 4.0"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenseTemplate(
        "epl", "made available under the terms of the {Eclipse Public License}"
    ),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate(
        "gpl-2", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate(
        "gpl-2",
        "{GNU General Public License} as published by the Free Software Foundation; {either version 2}",
    ),
    LicenseTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate(
        "gpl-3", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate(
        "gpl-3",
        "{GNU General Public License} as published by the Free Software Foundation, {either version 3}",
    ),
    LicenseTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy}",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
