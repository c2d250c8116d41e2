"""Default license notice templates, used when the caller does not provide any."""

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common names and excerpts of each license's text, keyed by SPDX identifier.
STANDARD_NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        f"CC-{abbr}-{version}": (
            f"CC {abbr} {version}",
            f"Creative Commons {name} {version}",
        )
        for abbr, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}
