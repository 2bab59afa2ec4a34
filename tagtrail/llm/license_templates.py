"""Phrases and notice templates used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. A match must contain all keywords in ``names``, which distinguish it from similar notices."""

    label: str
    text: str
    names: str = ""


# License names that match wherever their words appear consecutively.
PHRASES = {
    "GNU General Public License": "gpl",
    "Apache License": "apache",
    "CC BY": "cc-by",
    "MIT License": "mit",
}

# Short notices and the standard wording prescribed by the licenses themselves.
TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", "Affero"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache", "Apache"),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    LicenseTemplate("bsd", "Licensed under the BSD License", "BSD"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", "BSD"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "Licensed under a Creative Commons Attribution License",
        "Commons Attribution",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    LicenseTemplate(
        "epl", "Available under the terms of the Eclipse Public License", "Eclipse"
    ),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", "GPL"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", "GNU 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", "GNU 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "fee",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", "Lesser"),
    LicenseTemplate("mit", "Released under the MIT License", "MIT"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", "MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)
